"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lapsebook.sources.files import TemporaryFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")
_LOCAL_FOLDER_LOCK = Lock()


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary folder that is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="lapsebook-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    spark_context = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark_context.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    with _LOCAL_FOLDER_LOCK:
        return f"file:{_get_local_temp_folder().name}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the checkpoint folder. It is deleted on scope or application exit."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), label)
    _SCOPE.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in streaming jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _SCOPE.set(created_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also makes an aggregate
    safe to join to skewed data: Spark sees its actual size and broadcasts it only if it is small.
    Otherwise it gets its own shuffle, which AQE needs in order to split a skewed join.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
