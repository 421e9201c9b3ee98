"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet. That cuts the lineage and survives lost executors, as a checkpoint
does, and it also gives later steps true sizes and column pruning.
"""

import tempfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import TillrollError
from tillroll.sources.filesystem import ManagedFolder

_scratch_folders_by_app: dict[str, list[ManagedFolder]] = defaultdict(list)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder shared by all executors. It is kept until :func:`release_scratch`."""
    folder = _create_folder(spark, purpose)
    _scratch_folders_by_app[spark.sparkContext.applicationId].append(folder)
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage to avoid recomputing reused or iterative results."""
    return write_and_reload(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def temporarily_materialized(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch copy on exit."""
    folder = _create_folder(rows.sparkSession, "rows")
    try:
        yield write_and_reload(rows, folder.path, reader)
    finally:
        folder.remove()


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folders. Call only after their results are consumed."""
    for folder in _scratch_folders_by_app.pop(spark.sparkContext.applicationId, []):
        folder.remove()


def write_and_reload(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a new scratch path and read them back, in session ``reader`` if given."""
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def _create_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    return ManagedFolder(
        spark, _get_scratch_root(spark).rstrip("/"), f"tillroll-{purpose}-"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise TillrollError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    # In local mode, every task can access this machine's temp directory.
    return f"file:{tempfile.gettempdir()}"
