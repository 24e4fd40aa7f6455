"""Repair the number table: backfill missing numbers and resolve duplicates within a team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from kitroom.operators.allocation import allocate
from kitroom.operators.skew import join_aggregate
from kitroom.operators.squads import collect_held_numbers, with_numbers
from kitroom.scratch import materialize


def _join_numbers(players: DataFrame, numbers: DataFrame, how: str) -> DataFrame:
    projected = players.select("seq", "nombre", "equipo", "posicion")
    return materialize(with_numbers(projected, numbers, how))


def number_the_unnumbered(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Allocate a number to each player without one, skipping numbers in use in their team."""
    all_players = _join_numbers(players, numbers, "left")
    unnumbered = all_players.filter(isnull("dorsal")).drop("dorsal")
    return allocate(unnumbered, held=collect_held_numbers(all_players)).select(
        "nombre", "equipo", "dorsal"
    )


def renumber_later_holders(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Allocate a new number to each player whose number duplicates an earlier teammate's."""
    holders = _join_numbers(players.filter(isnotnull("equipo")), numbers, "inner")
    duplicate_numbers = (
        holders.groupBy("equipo", "dorsal")
        .agg(F.min("seq").alias("keeper"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    to_renumber = (
        join_aggregate(holders, duplicate_numbers, "equipo", "dorsal", how="inner")
        .filter(col("seq") > col("keeper"))
        .withColumnRenamed("dorsal", "old_dorsal")
    )
    renumbered = allocate(to_renumber, held=collect_held_numbers(holders))
    return renumbered.select("nombre", "equipo", "old_dorsal", "dorsal")
