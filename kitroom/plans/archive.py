"""File ingestion jobs for deliveries archived line by line in the ``roster_lines`` table.

The archive is restored to a folder of files, which is then read like any other delivery.
"""

from pyspark.sql import DataFrame, SparkSession

from kitroom.league import DEFAULT_CUTOFF
from kitroom.operators.records import count_date_formats
from kitroom.operators.skew import spread
from kitroom.plans import loading
from kitroom.scratch import (
    resolve_output_folder,
    allocate_scratch_folder,
    scratch_scope,
)
from kitroom.sources.deliveries import restore_deliveries
from kitroom.sources.tables import read_table


def restored_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived files to a new folder in shared storage, and return its path."""
    delivery_dir = allocate_scratch_folder(spark, "deliveries")
    restore_deliveries(read_table(spark, data_dir, "roster_lines"), delivery_dir)
    return delivery_dir


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster files into nine string columns, flagging malformed records."""
    return loading.read_text_records(spark, restored_deliveries(spark, data_dir)).drop(
        "file_name"
    )


def typed_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast well-formed records to the declared types and list the fields that fail to cast."""
    return loading.read_typed_records(spark, restored_deliveries(spark, data_dir)).drop(
        "file_name"
    )


def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date formats per file to detect month-first files before they are misparsed."""
    return count_date_formats(spread(read_table(spark, data_dir, "roster_lines")))


def load_roster_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each file atomically into the stored tables, assigning numbers to new players."""
    with scratch_scope(spark):
        delivery_dir, output = restored_deliveries(
            spark, data_dir
        ), resolve_output_folder(spark, output)
        return loading.load_files(spark, delivery_dir, output, data_dir).drop(
            "run", "file_name"
        )


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid records into the stored tables and quarantine the rest with a reason."""
    with scratch_scope(spark):
        delivery_dir, output = restored_deliveries(
            spark, data_dir
        ), resolve_output_folder(spark, output)
        return loading.load_sound_records(spark, delivery_dir, output, data_dir).drop(
            "file_name"
        )


def load_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Attempt one atomic load of all files and list every violation that blocks it."""
    with scratch_scope(spark):
        delivery_dir, output = restored_deliveries(
            spark, data_dir
        ), resolve_output_folder(spark, output)
        return loading.load_all_or_nothing(spark, delivery_dir, output, data_dir).drop(
            "file_name"
        )


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build a registry from the files alone, then analyse it and write the text report."""
    with scratch_scope(spark):
        delivery_dir = restored_deliveries(spark, data_dir)
        return loading.load_and_analyse(
            spark, delivery_dir, resolve_output_folder(spark, output), cutoff
        )
