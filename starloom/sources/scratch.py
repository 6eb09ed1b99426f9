"""Store intermediate results on shared storage so that they survive executor loss.

All results are written under the folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import StarloomError
from starloom.sources.files import Files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scratch_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder, which must be configured except in local mode.

    In local mode, it defaults to a temporary folder that is deleted when the process exits.
    """
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise StarloomError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            temp_dir = tempfile.mkdtemp(prefix="starloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Create a persistent scratch folder for results that are read after the call returns."""
    return Files(spark).new_folder(get_scratch_root(spark), prefix).path


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty scratch folder and delete it when the block exits."""
    folder = Files(spark).new_folder(get_scratch_root(spark), "work")
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(
    df: DataFrame, work_dir: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet under ``work_dir`` (the scratch root by default) and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics, so it can choose
    a broadcast join before shuffling the other side.
    """
    spark = df.sparkSession
    path = f"{work_dir or get_scratch_root(spark)}/rows-{uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
