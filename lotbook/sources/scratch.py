"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotbook.sources.storage import resolve_hadoop_path, literal_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    It is required except in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{Path(_get_process_temp_dir().name).as_posix()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that plans can reuse it without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet, so the planner knows its size and can broadcast it if it is small."""
    return _write_and_read_back(new_scratch_path(df.sparkSession, "rows"), df)


class Scratch:
    """Context manager that stores intermediate tables in a dedicated directory and deletes it on exit.

    Results needed afterwards must be materialized inside the block, with `checkpoint_to_parquet` or in a warehouse.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, path = resolve_hadoop_path(self._spark, self._own_folder)
        fs.delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        return _write_and_read_back(f"{self._own_folder}/{uuid.uuid4().hex}", df)


def _write_and_read_back(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created on first use and removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="lotbook-", ignore_cleanup_errors=True)
