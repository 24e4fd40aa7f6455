"""Write a stream to a store with exactly-once semantics for each micro-batch."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kitroom.operators.batches import compute_batch_boundaries, split_at_boundaries
from kitroom.schema import TABLE_SCHEMAS
from kitroom.scratch import materialize, scratch_scope
from kitroom.sources.store import Store, Transaction

BatchStep = Callable[[Transaction, DataFrame], object]


def create_inbox_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age, since moved files keep their mtime."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_feed(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream the Parquet files under ``<inbox>/<table>`` using the table's declared schema."""
    reader = create_inbox_reader(spark).schema(TABLE_SCHEMAS[table])
    return reader.parquet(f"{inbox}/{table}", recursiveFileLookup=True)


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    step: BatchStep,
    every: str | None = None,
    rows_per_commit: int | None = None,
    output_mode: str = "append",
) -> None:
    """Apply ``step`` to each micro-batch and commit its changes together with the batch ID.

    A batch larger than ``rows_per_commit`` is committed in chunks, in ascending ``seq`` order.
    Unlike ``maxFilesPerTrigger``, this preserves ordering however a backlog is spread over files.
    """
    commit = partial(_commit_batch, store, name, step, rows_per_commit)
    for_each_batch(stream, store, name, commit, every, output_mode)


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` on each micro-batch with at-least-once semantics.

    Runs indefinitely if ``every`` sets a trigger interval, and otherwise stops once all available
    data is processed.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/_checkpoints/{name}")
        .foreachBatch(batch_handler)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _commit_batch(
    store: Store,
    name: str,
    step: BatchStep,
    rows_per_commit: int | None,
    batch: DataFrame,
    batch_id: int,
) -> None:
    last_committed_id = store.mark(name)
    resume_key = f"{name}_resumes_at"
    if last_committed_id is not None and batch_id <= last_committed_id:
        # Spark saves streaming state only when the batch is consumed, so a replay must consume it.
        batch.write.format("noop").mode("append").save()
        return
    if (resume_seq := store.mark(resume_key)) is not None:
        batch = batch.filter(batch["seq"] >= resume_seq)
    with scratch_scope(store.spark):
        for chunk, next_start_seq in _split_batch(batch, rows_per_commit):
            with scratch_scope(store.spark), store.transaction() as changes:
                step(changes, chunk)
                changes.set_mark(resume_key, next_start_seq)
                if next_start_seq is None:
                    changes.set_mark(name, batch_id)


def _split_batch(
    batch: DataFrame, rows_per_commit: int | None
) -> list[tuple[DataFrame, int | None]]:
    """Split a batch into chunks, each with the next one's starting ``seq`` (None for the last)."""
    num_chunks = math.ceil(batch.count() / rows_per_commit) if rows_per_commit else 1
    if num_chunks <= 1:
        return [(batch, None)]
    sorted_batch = materialize(batch.orderBy("seq"))
    boundaries = compute_batch_boundaries(sorted_batch, "seq", num_chunks)
    return list(
        zip(split_at_boundaries(sorted_batch, "seq", boundaries), [*boundaries, None])
    )
