"""Detection of spelling variants in player names, teams and positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by

from kitroom.functions.names import normalize_name
from kitroom.functions.positions import normalize_position, preferred_numbers
from kitroom.league import POSITIONS
from kitroom.operators.skew import join_aggregate
from kitroom.operators.squads import worn_numbers
from kitroom.scratch import materialize


def summarize_position_spellings(inserts: DataFrame) -> DataFrame:
    """Count rows per position spelling, with its preferred numbers and whether it is allowed."""
    return (
        inserts.filter(isnotnull("posicion"))
        .groupBy("posicion")
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "normalized": normalize_position("posicion"),
                "preferred": preferred_numbers("posicion"),
                "allowed": col("posicion").isin(*POSITIONS),
            }
        )
    )


def find_name_variants(players: DataFrame) -> DataFrame:
    """Find players who share a normalized name, along with its earliest spelling."""
    normalized_names = materialize(
        players.select("seq", "nombre", normalize_name("nombre").alias("folded"))
    )
    duplicate_names = (
        normalized_names.groupBy("folded")
        .agg(
            count("*").alias("variants"), min_by("nombre", "seq").alias("first_nombre")
        )
        .filter(col("variants") > 1)
    )
    variants = join_aggregate(normalized_names, duplicate_names, "folded", how="inner")
    return variants.select("nombre", "folded", "variants", "first_nombre")


def find_team_spelling_conflicts(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Find shirt numbers assigned under multiple spellings of the same team."""
    return (
        worn_numbers(players, numbers)
        .groupBy("equipo", "dorsal")
        .agg(F.sum("holders").alias("holders"))
        .groupBy(normalize_name("equipo").alias("folded"), "dorsal")
        .agg(count("*").alias("spellings"), F.sum("holders").alias("holders"))
        .filter(col("spellings") > 1)
    )
