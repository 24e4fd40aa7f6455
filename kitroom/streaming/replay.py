"""Replay the archived feeds in a data folder through the streaming jobs, as in a backfill.

Each feed lands in an inbox in consecutive batches. The job is restarted for every batch, so it
always resumes from only its checkpoint and its tables. Batches are published atomically, so an
interrupted replay can be completed by rerunning it.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kitroom.folders import Folder
from kitroom.league import DEFAULT_CUTOFF
from kitroom.operators.batches import compute_batch_boundaries, split_at_boundaries
from kitroom.scratch import resolve_output_folder
from kitroom.sources.deliveries import restore_deliveries
from kitroom.sources.tables import read_table
from kitroom.streaming.aggregates import follow_analysis, follow_feed_quality
from kitroom.streaming.capacity import follow_capacity
from kitroom.streaming.intake import (
    follow_inserts,
    follow_number_requests,
    follow_roster_files,
)
from kitroom.streaming.pairing import follow_request_matches
from kitroom.streaming.transfers import follow_transfers

NUM_BATCHES = 3
_BATCH_BOUNDARIES_FILE = "_cuts.json"


def _replay(
    job: Callable[[SparkSession, str, str], DataFrame],
    tables: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    output = resolve_output_folder(spark, output)
    inbox = f"{output}/inbox"
    feeds = [
        _ArchivedFeed(read_table(spark, data_dir, table), table, inbox)
        for table in tables
    ]
    for batch_index in range(NUM_BATCHES):
        for feed in feeds:
            feed.land(batch_index)
        result = job(spark, inbox, output)
    return result


class _ArchivedFeed:
    """A table split into batches. Boundaries are approximate, so they are persisted for reruns."""

    def __init__(self, rows: DataFrame, table: str, inbox: str):
        self._as_files = table == "roster_lines"
        split_column, feed_name = (
            ("file_id", "roster_files") if self._as_files else ("seq", table)
        )
        self._folder = Folder(rows.sparkSession, f"{inbox}/{feed_name}")
        if not self._folder.has(_BATCH_BOUNDARIES_FILE):
            self._folder.publish_text(
                _BATCH_BOUNDARIES_FILE,
                json.dumps(compute_batch_boundaries(rows, split_column, NUM_BATCHES)),
            )
        self._batches = split_at_boundaries(
            rows,
            split_column,
            json.loads(self._folder.read_text(_BATCH_BOUNDARIES_FILE)),
        )

    def land(self, number: int) -> None:
        """Publish a batch to the inbox, unless it already exists."""
        batch_name = f"batch-{number}"
        batch = self._batches[number]
        if not self._folder.has(batch_name):
            write_batch = (
                partial(restore_deliveries, batch)
                if self._as_files
                else batch.write.parquet
            )
            self._folder.publish_folder(batch_name, write_batch)


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the insert feed onto the stored tables. Returns the players it adds."""
    job = partial(follow_inserts, data_dir=data_dir)
    return _replay(job, ["player_inserts"], spark, data_dir, output)


def stream_number_guard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the number requests onto the stored tables. Returns the full number table."""
    job = partial(follow_number_requests, data_dir=data_dir)
    return _replay(job, ["number_requests"], spark, data_dir, output)


def stream_roster_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the delivered files into an empty registry. Returns the players they add."""
    return _replay(follow_roster_files, ["roster_lines"], spark, data_dir, output).drop(
        "file_name"
    )


def stream_player_analysis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Replay the stored players into a continuously updated analysis."""
    job = partial(follow_analysis, data_dir=data_dir, cutoff=cutoff)
    return _replay(job, ["players"], spark, data_dir, output)


def stream_violation_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the insert feed into daily counts of rows and rule violations."""
    return _replay(follow_feed_quality, ["player_inserts"], spark, data_dir, output)


def stream_capacity_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the insert feed and emit one alert per team when it exceeds 88 names."""
    job = partial(follow_capacity, data_dir=data_dir)
    return _replay(job, ["player_inserts"], spark, data_dir, output)


def stream_match_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay both feeds and match requests for unknown players to their inserts."""
    job = partial(follow_request_matches, data_dir=data_dir)
    return _replay(job, ["number_requests", "player_inserts"], spark, data_dir, output)


def stream_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the transfers into a table of each transferred player's current team and value."""
    job = partial(follow_transfers, data_dir=data_dir)
    return _replay(job, ["transfers"], spark, data_dir, output)
