"""Window specs optimized for high-cardinality partition keys."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import xxhash64


def partition_window(*key_cols: str) -> WindowSpec:
    """Return a window partitioned by a composite key, prefixed with its hash for faster sorting.

    Spark sorts on an eight-byte prefix of the first column and compares full rows only on ties.
    String keys often share a prefix, so the hash reduces ties without changing the grouping.
    """
    return Window.partitionBy(xxhash64(*key_cols), *key_cols)
