"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, supports
column pruning, and gives Spark accurate size statistics for deciding whether to broadcast it.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from kitroom.observing import write_observed

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="kitroom-"))
    return context.getCheckpointDir()


def _generate_unique_path(spark: SparkSession, purpose: str) -> str:
    return f"{_get_shared_root(spark).rstrip('/')}/kitroom-{purpose}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a new persistent path in shared storage."""
    return output or _generate_unique_path(spark, "output")


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new folder path in shared storage, deleted when the current scratch scope exits."""
    path = _generate_unique_path(spark, purpose)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders and tables created inside the block and delete them on exit."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            _delete_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so they are computed only once."""
    return _stored_at(allocate_scratch_folder(rows.sparkSession, "table"), rows)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate metrics during the write."""
    return write_observed(rows, materialize, **aggregates)


def materialize_result(
    operator: Callable[..., DataFrame], *inputs: DataFrame
) -> DataFrame:
    """Materialize an operator's result and delete its intermediate tables."""
    spark = inputs[0].sparkSession
    path = allocate_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _stored_at(path, operator(*inputs))


def materialize_result_with_metrics(
    operator: Callable[..., DataFrame], /, *inputs: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize_result``, but also collect aggregate metrics during the write."""
    spark = inputs[0].sparkSession
    write = partial(_stored_at, allocate_scratch_folder(spark, "table"))
    with scratch_scope(spark):
        return write_observed(operator(*inputs), write, **aggregates)


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            _delete_folder(table.sparkSession, folder)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC to clear old shuffle files from executors before the next large shuffle.

    Spark deletes a shuffle's files once its plan is garbage collected, and by default triggers a
    GC only every 30 minutes.
    """
    spark._jvm.System.gc()


def _stored_at(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_folders[table] = path
    return table


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(own_folder)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
