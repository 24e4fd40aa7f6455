"""Ingestion jobs for a folder of delivered roster files.

Jobs that write take ``start_from``, a data folder with the initial players and numbers. Without
it, a new registry starts empty and an existing registry in ``output`` keeps its current state.
See ``file_intake.LoadOptions`` for ``multi_line`` and ``by_name``.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from kitroom.days import parse_date
from kitroom.league import DEFAULT_CUTOFF
from kitroom.operators import reports
from kitroom.operators.file_admission import LOADED
from kitroom.operators.record_admission import (
    compute_record_outcomes,
    find_record_violations,
)
from kitroom.operators.records import (
    RECORD_ORDER,
    RECORD_LOCATION_COLUMNS,
    check_lines,
    convert_lines,
    split_lines,
)
from kitroom.operators.rendering import render_report
from kitroom.operators.skew import broadcast_if_small
from kitroom.operators.squads import with_numbers
from kitroom.operators.validation import require_no_shared_numbers
from kitroom.plans.file_intake import (
    BYTES_PER_COMMIT,
    FILES_PER_COMMIT,
    RESENT,
    SIFTED,
    LoadOptions,
    Parser,
    FileBatch,
    read_delivery_ledger,
    load_new_files,
    iter_new_file_batches,
    read_records,
)
from kitroom.schema import PLAYER_COLUMNS
from kitroom.scratch import materialize_with_metrics, scratch_scope
from kitroom.sources.deliveries import DeliveryFolder
from kitroom.sources.exports import get_next_export_path, write_text
from kitroom.sources.registry import NUMBERS, PLAYERS, Registry, count_and_bounds

QUARANTINE = "quarantine"
VIOLATIONS = "load_violations"

_LOCATION_SCHEMA = "file_name string, file_id bigint, line_no bigint"
_QUARANTINE_SCHEMA = (
    f"{_LOCATION_SCHEMA}, line string, nombre string, equipo string, outcome string"
)
_VIOLATION_SCHEMA = (
    f"{_LOCATION_SCHEMA}, rule string, column_name string, bad_value string"
)


def read_text_records(
    spark: SparkSession, deliveries: str, multi_line: bool = False
) -> DataFrame:
    """Read each record as nine string fields, with its file, line number and malformed flag."""
    records = _read_delivery_records(spark, deliveries, split_lines, multi_line)
    return records.select(*RECORD_LOCATION_COLUMNS, *PLAYER_COLUMNS, "malformed")


def read_typed_records(
    spark: SparkSession, deliveries: str, multi_line: bool = False
) -> DataFrame:
    """Read well-formed records as the declared types, listing the fields that failed conversion."""
    records = _read_delivery_records(spark, deliveries, convert_lines, multi_line)
    return records.filter("NOT malformed").select(
        *RECORD_LOCATION_COLUMNS, *PLAYER_COLUMNS, "failed"
    )


def _read_delivery_records(
    spark: SparkSession, deliveries: str, parse: Parser, multi_line: bool
) -> DataFrame:
    folder = DeliveryFolder(spark, deliveries)
    return read_records(
        folder, folder.scan(), lambda lines: parse(lines).drop("line"), multi_line
    )


def load_files(
    spark: SparkSession,
    deliveries: str,
    output: str,
    start_from: str | None = None,
    multi_line: bool = False,
    by_name: bool = False,
    files_per_commit: int = FILES_PER_COMMIT,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> DataFrame:
    """Load each file atomically, in order, and return all players loaded from files.

    Rerunning resumes an interrupted load, picks up new files, and revalidates rejected files that
    have changed. An interruption loses at most the commit in progress.
    """
    registry = Registry(spark, output, start_from)
    options = LoadOptions(multi_line, by_name, files_per_commit, bytes_per_commit)
    load_new_files(registry, DeliveryFolder(spark, deliveries), options)
    return read_loaded_players(registry)


def read_loaded_players(registry: Registry) -> DataFrame:
    """Return the players loaded from files, with their source location and shirt number."""
    ledger = broadcast_if_small(read_delivery_ledger(registry))
    players = registry.written(PLAYERS).filter(isnotnull("attempt"))
    numbered = with_numbers(players, registry.written(NUMBERS)).join(ledger, "attempt")
    return numbered.select("run", *RECORD_LOCATION_COLUMNS, *PLAYER_COLUMNS, "dorsal")


def account_for_files(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Reconcile each file's latest load outcome with its stored player and number row counts."""
    registry = Registry(spark, registry_dir)
    stored_counts = (
        read_loaded_players(registry)
        .groupBy("file_name")
        .agg(count("*").alias("players"), count("dorsal").alias("numbers"))
    )
    return (
        read_delivery_ledger(registry)
        .filter(col("outcome") != RESENT)
        .groupBy("file_name")
        .agg(max_by(struct("file_id", "records", "outcome"), "attempt").alias("last"))
        .join(stored_counts, "file_name", "left")
        .select(
            "file_name",
            "last.*",
            zeroifnull("players").alias("players_added"),
            zeroifnull("numbers").alias("numbers_added"),
        )
    )


def load_and_analyse(
    spark: SparkSession,
    deliveries: str,
    output: str,
    cutoff: str = DEFAULT_CUTOFF,
    multi_line: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """Run end to end: create the tables, load the files, assign numbers and analyse the result.

    The analysis is saved as a table and returned. The text report is written to a new version of
    ``<output>/report_text``.
    """
    cutoff_date = parse_date(cutoff)
    registry = Registry(spark, output)
    options = LoadOptions(multi_line, by_name, FILES_PER_COMMIT, BYTES_PER_COMMIT)
    load_new_files(registry, DeliveryFolder(spark, deliveries), options)
    players = registry.players()
    numbers = registry.numbers()
    require_no_shared_numbers(players, numbers)
    analysis = registry.save(
        "analysis", reports.build_analysis(players, numbers, cutoff_date)
    )
    write_text(
        render_report(analysis), get_next_export_path(spark, f"{output}/report_text")
    )
    return analysis


def load_sound_records(
    spark: SparkSession,
    deliveries: str,
    output: str,
    start_from: str | None = None,
    multi_line: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """Load the valid records from new files and write the rest to ``quarantine``.

    Returns the outcome of every stored or quarantined record. Each file is processed only once.
    """
    registry = Registry(spark, output, start_from)
    folder = DeliveryFolder(spark, deliveries)
    is_stored = col("outcome") == "stored"
    output_columns = ("nombre", "equipo", "outcome")
    with scratch_scope(spark):
        for batch in iter_new_file_batches(
            registry, folder, LoadOptions(multi_line, by_name)
        ):
            evaluated, batch_stats = _evaluate_batch(
                registry, batch, claims_name=isnull("defect")
            )
            rejected = evaluated.filter(~is_stored).select(
                *RECORD_LOCATION_COLUMNS, "line", *output_columns
            )
            with registry.transaction() as txn:
                registry.add_players(
                    txn, evaluated.filter(is_stored), RECORD_ORDER, batch_stats
                )
                txn.append(QUARANTINE, rejected)
                batch.enter(txn, _summarize_per_file(evaluated, SIFTED))
    return (
        read_loaded_players(registry)
        .withColumn("outcome", lit("stored"))
        .unionByName(
            registry.read(QUARANTINE, if_new=_QUARANTINE_SCHEMA),
            allowMissingColumns=True,
        )
        .select(*RECORD_LOCATION_COLUMNS, *output_columns, "dorsal")
    )


def load_all_or_nothing(
    spark: SparkSession,
    deliveries: str,
    output: str,
    start_from: str | None = None,
    multi_line: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """Load all new files only if every record passes validation. Save and return all violations.

    A rejected load does not record its files in the ledger, so the next run retries all of them.
    """
    registry = Registry(spark, output, start_from)
    folder = DeliveryFolder(spark, deliveries)
    with scratch_scope(spark), registry.transaction() as txn:
        txn.drop(VIOLATIONS)
        for batch in iter_new_file_batches(
            registry, folder, LoadOptions(multi_line, by_name)
        ):
            evaluated, batch_stats = _evaluate_batch(registry, batch, ~col("malformed"))
            txn.append(VIOLATIONS, find_record_violations(evaluated))
            if txn.read(VIOLATIONS).isEmpty():
                registry.add_players(txn, evaluated, RECORD_ORDER, batch_stats)
                batch.enter(txn, _summarize_per_file(evaluated, LOADED))
    return registry.read(VIOLATIONS, if_new=_VIOLATION_SCHEMA)


def _evaluate_batch(
    registry: Registry, batch: FileBatch, claims_name: Column
) -> tuple[DataFrame, Row]:
    records = batch.records(check_lines)
    held_numbers = registry.held_by_teams_of(records)
    players = registry.players_among(records.select("nombre"))
    outcomes = compute_record_outcomes(records, players, held_numbers, claims_name)
    evaluated, metrics = materialize_with_metrics(
        outcomes, extent=count_and_bounds(RECORD_ORDER)
    )
    return evaluated, metrics["extent"]


def _summarize_per_file(records: DataFrame, outcome: str) -> DataFrame:
    record_counts = records.groupBy("attempt").agg(count("*").alias("records"))
    return record_counts.selectExpr(
        "*", f"'{outcome}' AS outcome", "string(NULL) AS cause"
    )
