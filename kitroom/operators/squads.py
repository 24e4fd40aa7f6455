"""Squads and their shirt number assignments.

The number table has no team column, so querying a team's numbers requires a join with the players.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from kitroom.functions.number_sets import (
    free_in_pool,
    free_in_range,
    collect_number_set,
)
from kitroom.league import FALLBACK_NUMBERS, LOW_NUMBERS, POOLS
from kitroom.operators import windows
from kitroom.scratch import materialize


def with_numbers(
    players: DataFrame, numbers: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each player's ``dorsal``. Unnumbered players get null or are dropped by an inner join."""
    return players.join(
        numbers.selectExpr("jugador AS nombre", "dorsal"), "nombre", how
    )


def to_number_table(numbered_players: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``(jugador, dorsal)`` rows for the players who have a shirt number."""
    return numbered_players.filter(isnotnull("dorsal")).select(
        col("nombre").alias("jugador"), "dorsal", *extra_columns
    )


def replace_numbers(numbers: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the number table, deleting rows whose new ``dorsal`` is null."""
    unchanged = numbers.join(
        updates.withColumnRenamed("nombre", "jugador"), "jugador", "left_anti"
    )
    return unchanged.unionByName(to_number_table(updates), allowMissingColumns=True)


def worn_numbers(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Return ``(equipo, dorsal, holders)`` rows summing to the player count per team and number."""
    team_players = with_numbers(players.filter(isnotnull("equipo")), numbers, "inner")
    return team_players.selectExpr("equipo", "dorsal", "1L AS holders")


def collect_held_numbers(assignments: DataFrame) -> DataFrame:
    """Aggregate ``(equipo, dorsal)`` rows into one set of assigned shirt numbers per team."""
    team_assignments = assignments.filter(isnotnull("equipo"))
    return team_assignments.groupBy("equipo").agg(
        collect_number_set("dorsal").alias("held")
    )


def _aggregate_squads(players: DataFrame, numbers: DataFrame) -> DataFrame:
    return (
        with_numbers(players.filter(isnotnull("equipo")), numbers)
        .groupBy("equipo")
        .agg(
            count("*").alias("squad"),
            count_if(isnull("dorsal")).alias("unnumbered"),
            collect_number_set("dorsal").alias("held"),
        )
    )


def find_free_numbers(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Return each team's squad size and its free numbers in the low and fallback ranges."""
    return _aggregate_squads(players, numbers).select(
        "equipo",
        "squad",
        "unnumbered",
        free_in_range(LOW_NUMBERS).alias("free_low"),
        free_in_range(FALLBACK_NUMBERS).alias("free_high"),
    )


def find_next_free_numbers(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Return the number the next signing would get, and its ``kind``, for each team and pool."""
    kind = (
        when(isnotnull("preferred"), "preferred")
        .when(isnotnull("fallback"), "fallback")
        .otherwise("none")
    )
    return (
        _aggregate_squads(players, numbers)
        .withColumn("fallback", get(free_in_range(FALLBACK_NUMBERS), 0))
        .withColumn("pool", explode(lit(sorted(POOLS))))
        .withColumn("preferred", get(free_in_pool("pool"), 0))
        .withColumns({"dorsal": coalesce("preferred", "fallback"), "kind": kind})
        .select("equipo", "pool", "dorsal", "kind")
    )


def build_squad_lists(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """List each team's players, ranked by shirt number with unnumbered players last."""
    team_players = players.filter(isnotnull("equipo")).select(
        "equipo", "nombre", "posicion"
    )
    return windows.with_window_columns(
        materialize(with_numbers(team_players, numbers)),
        group=["equipo"],
        order=[asc_nulls_last("dorsal"), "nombre"],
        line_num=windows.row_number(),
        squad=windows.group_size(),
    ).select("equipo", "line_num", "dorsal", "nombre", "posicion", "squad")
