"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barwright.runtime.files import ScratchFolder

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_location(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` or application ends."""
    folder = ScratchFolder(spark, get_checkpoint_dir(spark))
    folder.remove_on_exit()
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.location


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage and snapshots the rows. Unlike a checkpoint, the table supports
    column pruning and gives Spark accurate size statistics. It is deleted when the enclosing
    `scratch_scope` or the application ends.
    """
    spark = df.sparkSession
    location = create_scratch_location(spark)
    df.write.mode("append").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit so they do not accumulate in long-running jobs."""
    scoped_folders: list[ScratchFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()
