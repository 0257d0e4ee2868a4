"""Staging tables in the cluster's shared folder.

A staging table truncates the lineage of an expensive or non-repeatable step. Unlike a cache, it
survives executor loss, and downstream steps read only the columns they need.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from perigee.runtime.folders import Folder, TemporaryFolder

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "staged", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_CONF, None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir) / "perigee"
    if spark.sparkContext.master.startswith("local"):
        return Folder(spark, _get_local_temp_folder())
    raise RuntimeError(
        f"set {SHARED_FOLDER_CONF} to a folder that all executors can reach"
    )


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="perigee-")


def new_output_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique subfolder of the shared folder, for jobs with no output path."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `df` to a staging table and read it back, using `spark` if given.

    The table is deleted when the enclosing `staging_scope` exits or, without one, at shutdown.
    """
    spark = spark or df.sparkSession
    folder = TemporaryFolder(get_shared_folder(spark))
    scope = _staged_in_scope.get()
    if scope is not None:
        scope.append(folder)
    df.write.parquet(folder.path)
    if scope is None:
        folder.delete_when_application_ends()
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit. Also usable as a decorator."""
    folders: list[TemporaryFolder] = []
    token = _staged_in_scope.set(folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in folders:
            folder.delete()
