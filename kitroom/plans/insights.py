"""Approximate aggregations, ML models and graph metrics computed from the registry."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kitroom.days import parse_date
from kitroom.league import DEFAULT_CUTOFF
from kitroom.operators import clustering, estimation, network, reports, sketches
from kitroom.schema import PLAYER_COLUMNS
from kitroom.scratch import resolve_output_folder, scratch_scope
from kitroom.sources.store import Store
from kitroom.sources.tables import read_table

logger = logging.getLogger(__name__)

# Midpoint of 0.4% and 0.5%, to allow for sketch error: every team above 0.5% is reported, and no
# team below 0.4% is.
_HEAVY_HITTER_THRESHOLD = 0.0045


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate outlier-robust middle and upper quantiles of recent signings' market values."""
    return sketches.estimate_value_quantiles(
        read_table(spark, data_dir, "players"), parse_date(cutoff)
    )


def approx_teams_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct teams signed players in each month, and since each month."""
    return sketches.estimate_teams_by_month(read_table(spark, data_dir, "players"))


def approx_crowded_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter teams, usually placeholders, that make up about 0.5% or more of the feed."""
    inserts = read_table(spark, data_dir, "player_inserts")
    return sketches.estimate_frequent_values(inserts, "equipo", _HEAVY_HITTER_THRESHOLD)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and distinct value counts per player column before the feed is loaded."""
    return sketches.profile_columns(
        read_table(spark, data_dir, "player_inserts"), PLAYER_COLUMNS
    )


def estimate_market_value(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each player's market value and write the holdout error to ``value_model_quality``."""
    store = Store(spark, resolve_output_folder(spark, output))
    players = read_table(spark, data_dir, "players")
    with scratch_scope(spark):
        estimates = store.save("value_estimates", estimation.estimate_values(players))
    metrics = store.save(
        "value_model_quality", estimation.evaluate_value_estimates(estimates)
    )
    logger.info("Market value model: %s", metrics.first().asDict())
    return estimates


def estimate_foot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each player's preferred foot and write holdout accuracy to ``foot_model_quality``."""
    store = Store(spark, resolve_output_folder(spark, output))
    players = read_table(spark, data_dir, "players")
    estimates = store.save("foot_estimates", estimation.estimate_feet(players))
    metrics = store.save(
        "foot_model_quality", estimation.evaluate_foot_estimates(estimates)
    )
    logger.info("Foot model: %s", metrics.first().asDict())
    return estimates


def squad_clusters(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, clusters: int = 6
) -> DataFrame:
    """Cluster the teams in the team report into signing profiles by age, height and top value."""
    teams = reports.compute_team_measures(
        read_table(spark, data_dir, "players"), parse_date(cutoff)
    )
    return clustering.cluster_teams(
        teams.select("equipo", *clustering.FEATURE_COLUMNS), clusters
    )


def signing_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clubs into transfer markets, the connected components of the signing graph."""
    return network.find_transfer_markets(read_table(spark, data_dir, "players"))


def signing_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clubs with PageRank, so signings from clubs that attract players carry more weight."""
    return network.compute_club_pagerank(read_table(spark, data_dir, "players"))
