"""Reports on the players signed on or after a ``cutoff``, which is a day-first or ISO date."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from kitroom.days import parse_date
from kitroom.functions.conversion import to_date
from kitroom.league import DEFAULT_CUTOFF
from kitroom.operators import reports, signings
from kitroom.operators.allocation import allocate
from kitroom.operators.rendering import render_report
from kitroom.operators.squads import with_numbers
from kitroom.scratch import resolve_output_folder
from kitroom.sources.exports import get_next_export_path, write_by_month, write_text
from kitroom.sources.store import Store
from kitroom.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)


def player_analysis(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarise recent signings by foot and month, by team and by shirt number."""
    players, numbers = read_tables(spark, data_dir, "players", "shirt_numbers")
    return reports.build_analysis(players, numbers, parse_date(cutoff))


def report_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the analysis as fixed-width text to a new version of ``<output>/report_text``."""
    lines = render_report(player_analysis(spark, data_dir, cutoff))
    write_text(
        lines,
        get_next_export_path(
            spark, f"{resolve_output_folder(spark, output)}/report_text"
        ),
    )
    return lines


def report_by_foot_month(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarise recent signings by dominant foot and signing month."""
    return reports.summarize_by_foot_and_month(
        read_table(spark, data_dir, "players"), parse_date(cutoff)
    )


def report_by_team(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarise recent signings per team, ranking teams by their most valuable signing."""
    return reports.summarize_by_team(
        read_table(spark, data_dir, "players"), parse_date(cutoff)
    )


def report_by_number(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarise recent signings per shirt number 1 to 12, ranked by maximum market value."""
    players, numbers = read_tables(spark, data_dir, "players", "shirt_numbers")
    return reports.summarize_by_number(
        with_numbers(players, numbers, "inner"), parse_date(cutoff)
    )


def allocate_and_report(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the shirt number report as if all numbers were reallocated from scratch."""
    return reports.summarize_by_number(
        allocate(read_table(spark, data_dir, "players")), parse_date(cutoff)
    )


def analysis_for_many_cutoffs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the analysis per ``report_cutoffs`` row. Invalid dates go to ``unreadable_cutoffs``."""
    requests, players, numbers = read_tables(
        spark, data_dir, "report_cutoffs", "players", "shirt_numbers"
    )
    requests = requests.withColumn("cutoff", to_date("dia"))
    invalid_requests = requests.filter(isnull("cutoff")).drop("cutoff")
    store = Store(spark, resolve_output_folder(spark, output))
    if not store.save("unreadable_cutoffs", invalid_requests).isEmpty():
        logger.warning(
            "Requests without a readable date are in %s/unreadable_cutoffs", store.path
        )
    return reports.build_analysis_per_request(players, numbers, requests)


def report_exclusions(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Count the players included in and excluded from each section of the analysis."""
    players, numbers = read_tables(spark, data_dir, "players", "shirt_numbers")
    return reports.count_exclusions(players, numbers, parse_date(cutoff))


def signed_since_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Export recent signings to a new version of ``<output>/signings``, partitioned by month."""
    players, numbers = read_tables(spark, data_dir, "players", "shirt_numbers")
    extract = signings.signings_with_numbers(players, numbers, parse_date(cutoff))
    return write_by_month(
        extract,
        get_next_export_path(spark, f"{resolve_output_folder(spark, output)}/signings"),
    )


def top_valued_players(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, per_team: int = 3
) -> DataFrame:
    """Return each team's most valuable recent signings, with their shirt numbers."""
    players, numbers = read_tables(spark, data_dir, "players", "shirt_numbers")
    return signings.get_top_signings(players, numbers, parse_date(cutoff), per_team)


def signing_balance(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare each team's recent signings with its departures."""
    return signings.compute_transfer_balance(
        read_table(spark, data_dir, "players"), parse_date(cutoff)
    )
