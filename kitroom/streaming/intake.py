"""Streaming ingestion into the registry.

The stored tables hold the streams' state: names are unique across all teams, shirt numbers are
unique within a team, and neither expires. A new registry is initialized from the tables in
``data_dir``, or starts empty. It is clustered by key once, so a small batch reads only the pages
that contain its names and teams.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from kitroom.operators.records import RECORD_LOCATION_COLUMNS
from kitroom.operators.squads import with_numbers
from kitroom.plans.file_intake import (
    BYTES_PER_COMMIT,
    FILES_PER_COMMIT,
    LoadOptions,
    load_new_files,
)
from kitroom.plans.intake import take_in_inserts, take_in_requests
from kitroom.plans.loading import read_loaded_players
from kitroom.schema import PLAYER_COLUMNS
from kitroom.sources.deliveries import DeliveryFolder
from kitroom.sources.registry import NUMBERS, PLAYERS, Registry
from kitroom.streaming.runner import (
    for_each_batch,
    create_inbox_reader,
    read_feed,
    run_stream,
)


def _open_registry(spark: SparkSession, output: str, data_dir: str | None) -> Registry:
    registry = Registry(spark, output, data_dir)
    registry.lay_out()
    return registry


def follow_inserts(
    spark: SparkSession,
    inbox: str,
    output: str,
    data_dir: str | None = None,
    every: str | None = None,
    rows_per_commit: int | None = None,
) -> DataFrame:
    """Validate, number and store incoming players. Returns the players added so far."""
    registry = _open_registry(spark, output, data_dir)
    inserts = read_feed(spark, inbox, "player_inserts")
    ingest_batch = partial(take_in_inserts, registry)
    run_stream(inserts, registry, "inserts", ingest_batch, every, rows_per_commit)
    inserted_players = registry.written(PLAYERS).filter(isnotnull("insert_seq"))
    return with_numbers(inserted_players, registry.written(NUMBERS)).select(
        col("insert_seq").alias("seq"), *PLAYER_COLUMNS, "dorsal"
    )


def follow_number_requests(
    spark: SparkSession,
    inbox: str,
    output: str,
    data_dir: str | None = None,
    every: str | None = None,
    rows_per_commit: int | None = None,
) -> DataFrame:
    """Apply incoming number requests, enforcing uniqueness per team. Returns the number table."""
    registry = _open_registry(spark, output, data_dir)
    requests = read_feed(spark, inbox, "number_requests")
    ingest_batch = partial(take_in_requests, registry)
    run_stream(
        requests, registry, "number_requests", ingest_batch, every, rows_per_commit
    )
    return registry.numbers()


def follow_roster_files(
    spark: SparkSession,
    inbox: str,
    output: str,
    data_dir: str | None = None,
    every: str | None = None,
    multi_line: bool = False,
    by_name: bool = False,
    files_per_commit: int = FILES_PER_COMMIT,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> DataFrame:
    """Atomically load each file that lands in ``<inbox>/roster_files``.

    Files must be fully written before they are moved in. The stream does not detect empty files or
    in-place changes; run ``load_files`` on the same folders to pick those up. Returns the players
    added so far.
    """
    registry = _open_registry(spark, output, data_dir)
    folder = DeliveryFolder(spark, f"{inbox}/roster_files")
    options = LoadOptions(multi_line, by_name, files_per_commit, bytes_per_commit)

    def load_batch(new_files: DataFrame, batch_id: int) -> None:
        load_new_files(registry, folder, options, new_files)

    for_each_batch(
        folder.scan(create_inbox_reader(spark)),
        registry,
        "roster_files",
        load_batch,
        every,
    )
    return read_loaded_players(registry).select(
        *RECORD_LOCATION_COLUMNS, "nombre", "equipo", "dorsal"
    )
