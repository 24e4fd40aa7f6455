"""Queries on the individual signings underlying the reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from kitroom.functions.measures import signed_since, signing_month
from kitroom.operators.reports import filter_recent_signings
from kitroom.operators.skew import top_n_per_group
from kitroom.operators.squads import with_numbers
from kitroom.schema import PLAYER_COLUMNS

_MONEY_TOTAL_TYPE = "decimal(30, 2)"


def signings_with_numbers(
    players: DataFrame, numbers: DataFrame, cutoff: date
) -> DataFrame:
    """Return the players eligible for the reports, with signing month and shirt number."""
    return with_numbers(filter_recent_signings(players, cutoff), numbers).select(
        *PLAYER_COLUMNS, signing_month().alias("mes_fichaje"), "dorsal"
    )


def get_top_signings(
    players: DataFrame, numbers: DataFrame, cutoff: date, n: int
) -> DataFrame:
    """Return each team's ``n`` most valuable recent signings, breaking ties by name."""
    signings = filter_recent_signings(players, cutoff).filter(isnotnull("equipo"))
    top_signings = top_n_per_group(
        signings, ["equipo"], [desc("valor_mercado"), "nombre"], n
    )
    return with_numbers(top_signings, numbers).select(
        "equipo", "place", "nombre", "valor_mercado", "dorsal"
    )


def compute_transfer_balance(players: DataFrame, cutoff: date) -> DataFrame:
    """Compare each team's recent arrivals and departures by player count and market value."""
    is_recent_transfer = signed_since(cutoff) & ~col("equipo").eqNullSafe(
        col("equipo_anterior")
    )
    team_by_direction = create_map(lit(True), "equipo", lit(False), "equipo_anterior")
    is_arrival = col("arrives")
    market_value = col("valor_mercado").cast("decimal(20, 2)")
    return (
        players.filter(is_recent_transfer)
        .select("valor_mercado", explode(team_by_direction).alias("arrives", "equipo"))
        .filter(isnotnull("equipo"))
        .groupBy("equipo")
        .agg(
            count_if(is_arrival).alias("arrivals"),
            count_if(~is_arrival).alias("departures"),
            zeroifnull(F.sum(when(is_arrival, market_value)))
            .cast(_MONEY_TOTAL_TYPE)
            .alias("value_in"),
            zeroifnull(F.sum(when(~is_arrival, market_value)))
            .cast(_MONEY_TOTAL_TYPE)
            .alias("value_out"),
        )
        .withColumn(
            "balance", (col("value_in") - col("value_out")).cast(_MONEY_TOTAL_TYPE)
        )
    )
