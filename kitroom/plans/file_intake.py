"""Incremental file ingestion into the registry, with a ledger of each file's outcome.

Every load attempt is recorded with the file's size and modification time, in the same commit as
its players. Only new or modified files are processed, so an interrupted load resumes where it
stopped and a rejected file can be corrected in place. If a file changes after its players are
stored, the change is recorded but the file is not reloaded.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    max_by,
    struct,
    unix_micros,
    zeroifnull,
)

from kitroom.operators.allocation import allocate
from kitroom.operators.file_admission import LOADED, file_outcomes, select_file_records
from kitroom.operators.quoted_lines import join_quoted_lines
from kitroom.operators.records import HEADER_LINE, RECORD_ORDER, check_lines
from kitroom.scratch import materialize, materialize_result_with_metrics, scratch_scope
from kitroom.sources.deliveries import DeliveryFolder, with_ordinals
from kitroom.sources.registry import Registry
from kitroom.sources.store import Transaction

DELIVERIES = "deliveries"
SIFTED = "sifted"
RESENT = "resent"
FILES_PER_COMMIT = 10_000
BYTES_PER_COMMIT = 1 << 40

_UNLIMITED = 2**63 - 1
_LEDGER_SCHEMA = """
    attempt bigint, run int, file_name string, file_id bigint, bytes bigint, modified timestamp,
    records bigint, outcome string, cause string
"""
_FILE_EXTENT_SQL = """
    struct(nvl(sum(records), 0) AS rows,
           array(array(min(attempt), max(attempt)), array(0, max(last_line))) AS bounds)
"""
_LAST_ATTEMPT_KEY = "last_attempt"
_LAST_RUN_KEY = "last_run"

Parser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading a delivery folder.

    Attributes:
        multi_line: allow line breaks in quoted fields, at the cost of two extra passes.
        by_name: sort files by name in code point order. Otherwise sort by the name's numeric
            suffix first, placing files without one last.
        files_per_commit, bytes_per_commit: limit the size of a commit, and therefore the work
            lost if the load is interrupted.
    """

    multi_line: bool = False
    by_name: bool = False
    files_per_commit: int = _UNLIMITED
    bytes_per_commit: int = _UNLIMITED

    def place(self) -> Column:
        """Return the sort key that determines file load order."""
        file_number = lit(0) if self.by_name else coalesce("file_id", lit(_UNLIMITED))
        return struct(file_number.cast("long").alias("number"), "file_name")


@dataclass(frozen=True)
class FileBatch:
    """Consecutive load ``attempts`` committed together, and a scan that covers their files."""

    folder: DeliveryFolder
    scanned: DataFrame
    attempts: DataFrame
    multi_line: bool
    marks: dict[str, int]

    def records(self, parse: Parser) -> DataFrame:
        """Return the batch's parsed records, excluding resent files that were already loaded."""
        pending_attempts = self.attempts.filter("NOT is_resent")
        return read_records(
            self.folder, self.scanned, parse, self.multi_line, pending_attempts
        )

    def enter(self, changes: Transaction, outcomes: DataFrame) -> None:
        """Append all attempts to the ledger.

        An attempt missing from ``outcomes`` had no records to reject.
        """
        entries = self.attempts.join(outcomes, "attempt", "left").selectExpr(
            *("attempt", "run", "file_name", "file_id", "bytes", "modified"),
            "if(is_resent, NULL, nvl(records, 0)) AS records",
            f"if(is_resent, '{RESENT}', nvl(outcome, '{LOADED}')) AS outcome",
            "cause",
        )
        changes.append(DELIVERIES, entries)
        for name, value in self.marks.items():
            changes.set_mark(name, value)


def read_delivery_ledger(registry: Registry) -> DataFrame:
    """Return one row per file load attempt, with its ``outcome`` and any rejection ``cause``."""
    return registry.read(DELIVERIES, if_new=_LEDGER_SCHEMA)


def read_records(
    folder: DeliveryFolder,
    scan_df: DataFrame,
    parse: Parser,
    multi_line: bool,
    attempts: DataFrame | None = None,
) -> DataFrame:
    """Apply the row-wise ``parse`` to a scan and return records with their file and line number."""
    lines = with_ordinals(scan_df)
    if multi_line:
        return materialize(parse(join_quoted_lines(folder.numbered(lines, attempts))))
    parsed_df = parse(lines.drop("line_end").withColumn("is_blank", col("line") == ""))
    numbered_df = folder.numbered(parsed_df, attempts)
    return numbered_df.filter(f"line_no != {HEADER_LINE} AND NOT is_blank").drop(
        "is_blank"
    )


def load_new_files(
    registry: Registry,
    folder: DeliveryFolder,
    options: LoadOptions,
    incoming_df: DataFrame | None = None,
) -> None:
    """Atomically load each new or corrected file from the folder or the ``incoming_df`` scan."""
    with scratch_scope(registry.spark):
        for batch in iter_new_file_batches(registry, folder, options, incoming_df):
            with scratch_scope(registry.spark), registry.transaction() as changes:
                _ingest_batch(registry, changes, batch)


def iter_new_file_batches(
    registry: Registry,
    folder: DeliveryFolder,
    options: LoadOptions,
    incoming_df: DataFrame | None = None,
) -> Iterator[FileBatch]:
    """Yield batches of new or modified files in order, collecting only each batch's bounds."""
    run_id = (registry.mark(_LAST_RUN_KEY) or 0) + 1
    attempts = _build_new_attempts(
        registry, folder.files(incoming_df), options
    ).withColumn("run", lit(run_id))
    attempts = materialize(attempts)
    sort_key = options.place()
    batch_bounds = (
        attempts.coalesce(1)
        .groupBy("portion")
        .agg(
            F.max("attempt"),
            F.min(sort_key),
            F.max(sort_key),
            unix_micros(F.min("begun")),
        )
    )
    batch_bounds = sorted(batch_bounds.collect())
    has_multiple_batches = len(batch_bounds) > 1
    if has_multiple_batches:
        registry.lay_out()
    scan_df = (
        folder.scan() if has_multiple_batches or incoming_df is None else incoming_df
    )
    for batch_id, last_attempt, min_key, max_key, min_modified_micros in batch_bounds:
        file_filter = unix_micros("modified") >= min_modified_micros
        if has_multiple_batches:
            file_filter &= sort_key.between(
                _build_file_cursor(*min_key), _build_file_cursor(*max_key)
            )
        yield FileBatch(
            folder,
            folder.only(scan_df, file_filter),
            attempts.filter(col("portion") == batch_id),
            options.multi_line,
            {_LAST_RUN_KEY: run_id, _LAST_ATTEMPT_KEY: last_attempt},
        )


def _build_file_cursor(number: int, file_name: str) -> Column:
    return struct(
        lit(number).cast("long").alias("number"), lit(file_name).alias("file_name")
    )


def _build_new_attempts(
    registry: Registry, files: DataFrame, options: LoadOptions
) -> DataFrame:
    """Assign an attempt number and a batch to each new or modified file.

    The unpartitioned window has one row per file, which is no more than Spark's own file listing
    holds on the driver.
    """
    fingerprint = struct("bytes", "modified")
    is_stored = col("outcome").isin(LOADED, SIFTED) & (col("records") > 0)
    history = (
        read_delivery_ledger(registry)
        .groupBy("file_name")
        .agg(
            max_by(fingerprint, "attempt").alias("seen"),
            F.max(is_stored).alias("stored"),
        )
    )

    window = Window.orderBy(options.place()).rowsBetween(Window.unboundedPreceding, -1)
    files_before = count("*").over(window)
    bytes_before = F.sum("bytes").over(window)
    return (
        files.join(history, "file_name", "left")
        .filter(~fingerprint.eqNullSafe(col("seen")))
        .select(
            *files.columns,
            col("stored").eqNullSafe(True).alias("is_resent"),
            (files_before + (registry.mark(_LAST_ATTEMPT_KEY) or 0) + 1).alias(
                "attempt"
            ),
            (
                floor(files_before / options.files_per_commit)
                + floor(zeroifnull(bytes_before) / options.bytes_per_commit)
            ).alias("portion"),
        )
    )


def _ingest_batch(registry: Registry, changes: Transaction, batch: FileBatch) -> None:
    records = batch.records(
        lambda lines: check_lines(lines).drop("line", "malformed", "failed")
    )
    assigned_numbers = registry.held_by_teams_of(records)
    players = registry.players_among(records.select("nombre"))
    outcomes, metrics = materialize_result_with_metrics(
        file_outcomes, records, players, assigned_numbers, extent=expr(_FILE_EXTENT_SQL)
    )
    accepted_df = select_file_records(
        outcomes.filter(col("outcome") == LOADED), records
    )
    numbered_df = allocate(accepted_df, RECORD_ORDER, assigned_numbers, all_fit=True)
    registry.add_players(changes, numbered_df, RECORD_ORDER, metrics["extent"])
    batch.enter(changes, outcomes)
