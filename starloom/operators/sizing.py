"""Task sizing for high-cardinality aggregations, where nearly every row is its own group."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from starloom.session import settings, get_shuffle_partitions

_SPLIT_BYTES = 24 * 1024**2
# Approximate ratio of a split's aggregated shuffle output to its input size.
_SHUFFLE_GROWTH = 5
_MOST_PARTITIONS = 2**15
# Spark's estimate exceeds this value when the size of a DataFrame is unknown.
_UNKNOWN_BYTES = 2**55
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without scanning the data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def limit_task_size(
    *sources: DataFrame, weight: int = 1
) -> AbstractContextManager[None]:
    """Cap the task size for actions in a ``with`` block, so larger ``sources`` get more tasks.

    A row takes about fifteen times more space in a hash table than in Parquet, so a default-sized
    split can use gigabytes. This limits tasks on both sides of a shuffle, although a Parquet row
    group is never split. Session settings that already give smaller tasks are preserved.

    For rows that need ``weight`` times as much memory, the task size is divided by ``weight``.
    """
    spark = sources[0].sparkSession
    input_bytes = sum(map(estimated_bytes, sources))
    split_bytes = _SPLIT_BYTES // weight
    limits = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": split_bytes,
    }
    overrides = {
        key: str(limit)
        for key, limit in limits.items()
        if limit < _get_conf_bytes(spark, key)
    }
    required_partitions = min(
        _SHUFFLE_GROWTH * input_bytes // split_bytes, _MOST_PARTITIONS
    )
    current_partitions = int(
        spark.conf.get(_FIRST_PARTITIONS, None) or get_shuffle_partitions(spark)
    )
    if input_bytes < _UNKNOWN_BYTES and required_partitions > current_partitions:
        overrides[_FIRST_PARTITIONS] = str(required_partitions)
    return settings(spark, overrides)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark size setting, such as ``64MB``, in bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
