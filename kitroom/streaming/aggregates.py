"""Streaming aggregations. No watermark is set, because late data must always be counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from kitroom.days import parse_date
from kitroom.functions.rules import PLAYER_RULES, violates_any
from kitroom.league import DEFAULT_CUTOFF
from kitroom.operators import reports
from kitroom.sources.store import Store, Transaction
from kitroom.sources.tables import read_table
from kitroom.streaming.runner import read_feed, run_stream

ANALYSIS = "analysis"
DAILY_QUALITY = "daily_quality"


def follow_analysis(
    spark: SparkSession,
    inbox: str,
    output: str,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    every: str | None = None,
) -> DataFrame:
    """Update the analysis from the player stream, using the shirt numbers in ``data_dir``.

    The streaming state holds exact totals per group. A single signing can change every rank, so
    each micro-batch re-ranks and rewrites all groups.
    """
    store = Store(spark, output)
    signings = reports.filter_recent_signings(
        read_feed(spark, inbox, "players"), parse_date(cutoff)
    )
    numbers = read_table(spark, data_dir, "shirt_numbers")
    totals = reports.aggregate_group_totals(
        reports.build_section_entries(signings, numbers)
    )

    def write_batch(txn: Transaction, all_totals: DataFrame) -> None:
        txn.replace(ANALYSIS, reports.rank_report_lines(all_totals))

    run_stream(totals, store, ANALYSIS, write_batch, every, output_mode="complete")
    return store.read(ANALYSIS, if_new=reports.ANALYSIS_SCHEMA)


def follow_feed_quality(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> DataFrame:
    """Count total and invalid inserts per ``sent_at`` date, with a breakdown by rule type."""
    store = Store(spark, output)
    daily_counts = (
        read_feed(spark, inbox, "player_inserts")
        .groupBy(col("sent_at").cast("date").alias("sent_day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(violates_any(PLAYER_RULES)).alias("invalid_rows"),
            count_if(violates_any(PLAYER_RULES, "not_null")).alias("null_rows"),
            count_if(violates_any(PLAYER_RULES, "domain")).alias("domain_rows"),
            count_if(violates_any(PLAYER_RULES, "range")).alias("range_rows"),
        )
    )

    def write_batch(txn: Transaction, updated_counts: DataFrame) -> None:
        txn.upsert(DAILY_QUALITY, updated_counts, "sent_day")

    run_stream(
        daily_counts, store, DAILY_QUALITY, write_batch, every, output_mode="update"
    )
    return store.read(DAILY_QUALITY, if_new=daily_counts.schema)
