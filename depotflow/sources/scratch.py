"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from depotflow.sources.files import Folder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch folders")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="depotflow-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder under the shared folder and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = TemporaryFolder(Folder(spark, shared_folder(spark)), f"depotflow-{label}")
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Required for long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    This truncates the lineage like ``checkpoint()``, and also gives the planner accurate size
    statistics, so that it broadcasts the result only if it really is small.
    """
    spark = rows.sparkSession
    path = f"{scratch_path(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist them on exit.

    After a shuffle, prefer ``materialize``: caching stops Spark from coalescing small partitions.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
