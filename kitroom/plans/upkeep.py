"""Maintenance jobs that import, export or compact a registry without changing its data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kitroom.folders import Folder
from kitroom.operators.batches import compute_batch_boundaries, split_at_boundaries
from kitroom.operators.skew import spread
from kitroom.operators.squads import with_numbers
from kitroom.scratch import (
    resolve_output_folder,
    allocate_scratch_folder,
    scratch_scope,
)
from kitroom.sources.exports import (
    get_next_export_path,
    read_players_csv,
    write_players_csv,
)
from kitroom.sources.layout import SLOT, KeyLayout
from kitroom.sources.registry import PLAYERS, Registry, count_and_bounds, open_registry
from kitroom.sources.store import LEFTOVER, Store, StoredFolder
from kitroom.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)

_IMPORTED_SEQ_KEY = "imported_up_to_seq"
_FOLDER_REPORT_SCHEMA = (
    "table_name string, path string, state string, files bigint, bytes bigint"
)


def csv_multiline_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all players to a new version of ``<output>/players_csv`` and read them back."""
    folder = get_next_export_path(
        spark, f"{resolve_output_folder(spark, output)}/players_csv"
    )
    write_players_csv(spread(read_table(spark, data_dir, "players")), folder)
    return read_players_csv(spark, folder)


def compact_table(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Compact a stored table fragmented by many small commits."""
    store = Store(spark, store_dir)
    with store.transaction() as txn:
        txn.compact(table)
    store.sweep()
    return store.read(table)


def import_registry(
    spark: SparkSession, source: str, output: str, commits: int = 1
) -> DataFrame:
    """Import players and their numbers from a data folder into a registry bucketed by key.

    Rows are written in ``commits`` batches by ascending ``seq``. A rerun imports only rows above
    the committed high-water mark. Numbers with no matching player are skipped. Returns all stored
    players.
    """
    registry = Registry(spark, output)
    players, numbers = read_tables(spark, source, "players", "shirt_numbers")
    if (last_imported_seq := registry.mark(_IMPORTED_SEQ_KEY)) is not None:
        players = players.filter(col("seq") > last_imported_seq)
    elif registry.paths(PLAYERS):
        raise FileExistsError(
            f"{registry.path} already has players, and an import checks no names"
        )
    with scratch_scope(spark):
        numbered = _materialize_bucketed_players(
            players, numbers, registry.reserve(players.count())
        )
        for batch in split_at_boundaries(
            numbered, "seq", compute_batch_boundaries(numbered, "seq", commits)
        ):
            batch_stats = batch.agg(count_and_bounds(["seq"])).first()[0]
            if batch_stats["rows"]:
                with registry.transaction() as txn:
                    registry.add_players(txn, batch, ["seq"], batch_stats)
                    txn.set_mark(_IMPORTED_SEQ_KEY, max(*batch_stats["bounds"]))
    return with_numbers(*read_tables(spark, output, "players", "shirt_numbers"))


def _materialize_bucketed_players(
    players: DataFrame, numbers: DataFrame, layout: KeyLayout
) -> DataFrame:
    """Join players and numbers into a scratch table. One shuffle covers the join and all writes."""
    numbered = with_numbers(
        players.repartition(layout.buckets, "nombre"),
        numbers.repartition(layout.buckets, "jugador"),
    )
    folder = Folder(
        players.sparkSession, allocate_scratch_folder(players.sparkSession, "table")
    ).path
    layout.write(numbered, folder)
    return layout.read(players.sparkSession, numbered.schema, [folder]).drop(SLOT)


def compact_registry(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Compact each registry table into one folder, and report files and bytes before and after.

    All tables change in one atomic commit and nothing is deleted before it, so an interruption
    leaves the registry consistent. This run's leftover folders are then deleted. Those from other
    runs are kept, counted in ``bytes_left_over``, and listed by ``list_stored_folders``.
    """
    registry = open_registry(spark, registry_dir)
    before = registry.folders()
    registry.compact()
    registry.sweep()
    after = registry.folders()
    logger.info(
        "Compacted %d files of %d bytes to %d of %d",
        *_sum_files_and_bytes(before),
        *_sum_files_and_bytes(after),
    )

    def summarize_table(table: str) -> tuple:
        old, new = (
            [folder for folder in folders if folder.table == table]
            for folders in (before, after)
        )
        leftover_bytes = sum(folder.bytes for folder in new if folder.state == LEFTOVER)
        return (
            table,
            *_sum_files_and_bytes(old),
            *_sum_files_and_bytes(new),
            leftover_bytes,
        )

    return spark.createDataFrame(
        [
            summarize_table(table)
            for table in sorted({folder.table for folder in before + after})
        ],
        """table_name string, files_before bigint, bytes_before bigint,
           files_after bigint, bytes_after bigint, bytes_left_over bigint""",
    )


def list_stored_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List a store's subfolders as ``live``, ``leftover`` or ``pending``, with their sizes.

    A leftover is superseded, or was never committed and no longer can be; it is safe to delete once
    its readers have finished. A pending folder may belong to an active writer.
    """
    return spark.createDataFrame(
        list(map(tuple, Store(spark, store_dir).folders())), _FOLDER_REPORT_SCHEMA
    )


def _sum_files_and_bytes(folders: list[StoredFolder]) -> tuple[int, int]:
    return sum(folder.files for folder in folders), sum(
        folder.bytes for folder in folders
    )
