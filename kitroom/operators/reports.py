"""Reports on recent signings: by foot and month, by team and by shirt number.

Each signing produces one entry for every report section that includes it. Entries are aggregated
into one row of totals per group, and the totals are ranked to produce numbered report lines.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_diff,
    date_sub,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from kitroom.functions.measures import (
    MEASURES,
    has_measure_inputs,
    compute_measures,
    merge_totals,
    player_totals,
    signed_since,
    signing_month,
)
from kitroom.league import FALLBACK_NUMBERS
from kitroom.operators import windows
from kitroom.operators.squads import with_numbers
from kitroom.scratch import materialize

BY_FOOT, BY_TEAM, BY_NUMBER = SECTIONS = (1, 2, 3)
ANALYSIS_SCHEMA = (
    "section int, label string, fecha date, qty bigint, prom_edad decimal(5, 1),"
    " prom_alt decimal(5, 2), max_valor decimal(15, 0), line_num bigint"
)
ANALYSIS_COLUMNS = ("section", "label", "fecha", *MEASURES, "line_num")

_MAX_BROADCAST_ROWS = 500_000
_GROUP_COLUMNS = ("section", "label", "mes_fichaje", "dorsal")


def filter_recent_signings(players: DataFrame, cutoff: date | None) -> DataFrame:
    """Return players signed since the cutoff who have all inputs required by the measures."""
    return players.filter(signed_since(cutoff) & has_measure_inputs())


def _build_entries(
    signings: DataFrame,
    section: int,
    label: str,
    month: str = "NULL",
    number: str = "NULL",
) -> DataFrame:
    return signings.filter(isnotnull(label)).select(
        expr(f"{section} AS section"),
        expr(f"CAST({label} AS string) AS label"),
        expr(f"CAST({month} AS date) AS mes_fichaje"),
        expr(f"CAST({number} AS int) AS dorsal"),
        *player_totals(),
    )


def _build_foot_entries(signings: DataFrame) -> DataFrame:
    return _build_entries(
        signings.withColumn("month", signing_month()), BY_FOOT, "pie", month="month"
    )


def _build_team_entries(signings: DataFrame) -> DataFrame:
    return _build_entries(signings, BY_TEAM, "equipo")


def _build_number_entries(numbered_signings: DataFrame) -> DataFrame:
    low_number_signings = numbered_signings.filter(col("dorsal") < FALLBACK_NUMBERS[0])
    return _build_entries(low_number_signings, BY_NUMBER, "dorsal", number="dorsal")


def build_section_entries(signings: DataFrame, numbers: DataFrame) -> DataFrame:
    """Build the entries for all three sections.

    Only the third section needs a join, and only against the low shirt numbers.
    """
    numbered_signings = with_numbers(signings, numbers, "inner")
    sections = (
        _build_foot_entries(signings),
        _build_team_entries(signings),
        _build_number_entries(numbered_signings),
    )
    return reduce(DataFrame.unionByName, sections)


def aggregate_group_totals(entries: DataFrame, *within: str) -> DataFrame:
    """Aggregate entries into one row of exact totals per group. Supports streaming DataFrames."""
    return entries.groupBy(*within, *_GROUP_COLUMNS).agg(*merge_totals())


def _build_report_lines(totals: DataFrame, *within: str) -> DataFrame:
    """Convert totals to report lines, to be numbered per section and ``foot``.

    ``foot`` is null outside the first section.
    """
    return totals.select(
        *within,
        *_GROUP_COLUMNS,
        when(col("section") == BY_FOOT, col("label")).alias("foot"),
        coalesce("mes_fichaje", "fecha_min").alias("fecha"),
        *compute_measures(),
    )


def _line_order() -> list[Column | str]:
    return ["mes_fichaje", desc("max_valor"), "dorsal", "label"]


def rank_report_lines(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Convert totals to ranked report lines.

    The number of teams grows with the data, so the ranking is distributed across tasks.
    """
    return windows.with_window_columns(
        materialize(_build_report_lines(totals, *within)),
        group=[*within, "section", "foot"],
        order=_line_order(),
        line_num=windows.row_number(),
    ).select(*within, *ANALYSIS_COLUMNS)


def _rank_small_section(entries: DataFrame) -> DataFrame:
    """Aggregate and rank a section with a plain window.

    This is safe when the line count is bounded by the calendar or the low shirt numbers.
    """
    line_num = row_number().over(Window.partitionBy("foot").orderBy(*_line_order()))
    return _build_report_lines(aggregate_group_totals(entries)).withColumn(
        "line_num", line_num.cast("long")
    )


def summarize_by_foot_and_month(players: DataFrame, cutoff: date | None) -> DataFrame:
    """Build section 1: measures per foot and signing month, numbered within each foot."""
    lines = _rank_small_section(
        _build_foot_entries(filter_recent_signings(players, cutoff))
    )
    return lines.select(col("label").alias("pie"), "mes_fichaje", *MEASURES, "line_num")


def summarize_by_team(players: DataFrame, cutoff: date | None) -> DataFrame:
    """Build section 2: measures per team, ranked by maximum market value."""
    return rank_teams(compute_team_totals(players, cutoff))


def compute_team_totals(players: DataFrame, cutoff: date | None) -> DataFrame:
    """Compute the totals used by :func:`summarize_by_team`, with the team in ``label``."""
    return aggregate_group_totals(
        _build_team_entries(filter_recent_signings(players, cutoff))
    )


def compute_team_measures(players: DataFrame, cutoff: date | None) -> DataFrame:
    """Compute the measures of :func:`summarize_by_team` without the cost of ranking them."""
    return compute_team_totals(players, cutoff).select(
        col("label").alias("equipo"), *compute_measures()
    )


def rank_teams(totals: DataFrame) -> DataFrame:
    """Build the ranked team report from the output of :func:`compute_team_totals`."""
    return rank_report_lines(totals).select(
        col("label").alias("equipo"),
        col("fecha").alias("fecha_min"),
        *MEASURES,
        "line_num",
    )


def summarize_by_number(numbered_players: DataFrame, cutoff: date | None) -> DataFrame:
    """Build section 3: measures per low shirt number across all teams, ranked by maximum value."""
    lines = _rank_small_section(
        _build_number_entries(filter_recent_signings(numbered_players, cutoff))
    )
    return lines.select(
        "dorsal", col("fecha").alias("fecha_min"), *MEASURES, "line_num"
    )


def build_analysis(
    players: DataFrame, numbers: DataFrame, cutoff: date | None
) -> DataFrame:
    """Build all three report sections for a single cutoff."""
    return rank_report_lines(
        aggregate_group_totals(
            build_section_entries(filter_recent_signings(players, cutoff), numbers)
        )
    )


def build_analysis_per_request(
    players: DataFrame, numbers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build the analysis for every ``(cutoff_id, cutoff)`` request, aggregating each player once.

    The cutoffs divide the calendar into periods. Players are aggregated per period, and a running
    total in descending period order gives the totals since each cutoff. The number of periods is
    bounded by the calendar, so they can be sorted in a single task.
    """
    cutoff_window = Window.orderBy("cutoff")
    periods = (
        requests.select("cutoff")
        .dropna()
        .distinct()
        .withColumn("period", row_number().over(cutoff_window))
        .withColumn(
            "last_day",
            coalesce(date_sub(lead("cutoff").over(cutoff_window), 1), "cutoff"),
        )
    )
    period_days = periods.select(
        "period", explode(sequence("cutoff", "last_day")).alias("day")
    )
    min_cutoff_expr = F.min("cutoff")
    max_cutoff_expr = F.max("cutoff")
    min_cutoff, max_cutoff, day_count, request_count = requests.agg(
        min_cutoff_expr,
        max_cutoff_expr.cast("string"),
        zeroifnull(date_diff(max_cutoff_expr, min_cutoff_expr)),
        count("*"),
    ).first()
    period_requests = periods.join(requests, "cutoff").select(
        "period", "cutoff_id", "cutoff"
    )
    period_days = (
        broadcast(period_days) if day_count < _MAX_BROADCAST_ROWS else period_days
    )
    period_requests = (
        broadcast(period_requests)
        if request_count < _MAX_BROADCAST_ROWS
        else period_requests
    )
    entries = (
        build_section_entries(filter_recent_signings(players, min_cutoff), numbers)
        .withColumn("day", least("fecha_min", lit(max_cutoff).cast("date")))
        .join(period_days, "day")
    )

    period_desc_window = Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("period"))
    # Backfill each group's totals into the preceding periods in which it has no signings.
    covered_periods = sequence(
        lead("period", 1, 0).over(period_desc_window) + 1, "period"
    )
    totals = (
        aggregate_group_totals(entries, "period")
        .select(
            *_GROUP_COLUMNS,
            *merge_totals(period_desc_window),
            covered_periods.alias("span"),
        )
        .withColumn("period", explode("span"))
    )
    return (
        rank_report_lines(totals, within=["period"])
        .join(period_requests, "period")
        .select("cutoff_id", "cutoff", *ANALYSIS_COLUMNS)
    )


def count_exclusions(players: DataFrame, numbers: DataFrame, cutoff: date) -> DataFrame:
    """Count the players each section includes, and those it excludes for each reason."""
    common_reason = (
        when(isnull("fichado"), "no_date")
        .when(~signed_since(cutoff), "before_cutoff")
        .when(isnull("valor_mercado"), "no_value")
        .when(isnull("altura"), "no_height")
    )
    is_high_number = col("dorsal") >= FALLBACK_NUMBERS[0]
    reasons_by_section = {
        BY_FOOT: common_reason.when(isnull("pie"), "no_foot"),
        BY_TEAM: common_reason.when(isnull("equipo"), "no_team"),
        BY_NUMBER: common_reason.when(isnull("dorsal"), "no_number").when(
            is_high_number, "high_number"
        ),
    }
    reason_columns = [
        reason.otherwise("counted").alias(str(section))
        for section, reason in reasons_by_section.items()
    ]
    # Only players not already excluded for a common reason need the shirt number join.
    return (
        with_numbers(players.filter(common_reason.isNull()), numbers)
        .unionByName(
            players.filter(common_reason.isNotNull()), allowMissingColumns=True
        )
        .groupBy(*reason_columns)
        .count()
        .unpivot("count", None, "section", "reason")
        .groupBy(col("section").cast("int").alias("section"), "reason")
        .agg(F.sum("count").alias("qty"))
    )
