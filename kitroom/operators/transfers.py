"""Processing of transfer events, which may arrive late, duplicated or out of order.

Transfers are applied by date, then by report sequence. Duplicates are counted once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from kitroom.operators import windows
from kitroom.operators.skew import join_aggregate
from kitroom.operators.squads import with_numbers
from kitroom.scratch import materialize

MOVE_ORDER = ("fichado", "seq")


def _has_player_and_date() -> Column:
    return isnotnull("fichado") & isnotnull("nombre")


def deduplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Return the distinct transfers that have both a player and a date."""
    valid_transfers = transfers.filter(_has_player_and_date())
    return valid_transfers.select(
        "seq", "nombre", "fichado", "equipo", "valor_mercado"
    ).distinct()


def with_previous_team(transfers: DataFrame) -> DataFrame:
    """Deduplicate transfers and add the ``equipo`` of the player's previous one in ``before``."""
    distinct_transfers = materialize(deduplicate_transfers(transfers))
    return windows.with_window_columns(
        distinct_transfers,
        ["nombre"],
        MOVE_ORDER,
        before=windows.previous_row("equipo"),
    )


def ignored_transfers(transfers: DataFrame, players: DataFrame) -> DataFrame:
    """Return the transfers that cannot be applied, with the ``reason``."""
    known_players = players.select("nombre", lit(True).alias("known"))
    reason = when(isnull("fichado"), "no_date").when(isnull("known"), "unknown_player")
    return (
        transfers.join(known_players, "nombre", "left")
        .select(*transfers.columns, reason.alias("reason"))
        .filter(isnotnull("reason"))
        .distinct()
    )


def to_player_states(transfers: DataFrame) -> DataFrame:
    """Convert each dated transfer to a player state with ``last_move`` and ``last_value``."""
    value_update = when(
        isnotnull("valor_mercado"), struct(*MOVE_ORDER, "valor_mercado")
    )
    return transfers.filter(_has_player_and_date()).withColumns(
        {"last_move": struct(*MOVE_ORDER, "equipo"), "last_value": value_update}
    )


def merge_states(states: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Reduce to the latest state per player.

    Input order and duplicates do not affect the state, so batches can be merged incrementally.
    """
    return states.groupBy("nombre").agg(
        F.max("last_move").alias("last_move"),
        F.max("last_value").alias("last_value"),
        *extra_aggregates,
    )


def post_transfer_columns() -> dict[str, Column]:
    """Return expressions for the columns transfers update, for players joined to their state."""
    has_moved = isnotnull("last_move")
    return {
        "equipo": when(has_moved, col("last_move.equipo")).otherwise(col("equipo")),
        "fichado": coalesce("last_move.fichado", "fichado"),
        "valor_mercado": coalesce("last_value.valor_mercado", "valor_mercado"),
    }


def apply_transfers(players: DataFrame, transfers: DataFrame) -> DataFrame:
    """Apply all transfers to the players, adding each player's transfer count as ``applied``."""
    changes_team = isnotnull("before") & ~col("before.equipo").eqNullSafe(col("equipo"))
    states = merge_states(
        to_player_states(with_previous_team(transfers)),
        F.max(when(changes_team, struct(*MOVE_ORDER, "before"))).alias("last_change"),
        count("*").alias("applied"),
    )
    updated_columns = post_transfer_columns()
    previous_team = (
        when(isnotnull("last_change"), col("last_change.before.equipo"))
        .when(~updated_columns["equipo"].eqNullSafe(col("equipo")), col("equipo"))
        .otherwise(col("equipo_anterior"))
    )
    return (
        join_aggregate(players, states, "nombre")
        .withColumns({**updated_columns, "equipo_anterior": previous_team})
        .select(*players.columns, zeroifnull("applied").alias("applied"))
    )


def find_post_transfer_conflicts(
    players: DataFrame, numbers: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Find numbers an arrival would share with a teammate if transferred players kept theirs."""
    stored_team = col("equipo")
    final_team = post_transfer_columns()["equipo"]
    is_same_team = stored_team.eqNullSafe(final_team)

    def build_membership(team: Column, before: Column | bool, after: bool) -> Column:
        return struct(
            team.alias("equipo"), lit(before).alias("before"), lit(after).alias("after")
        )

    memberships = array(
        build_membership(final_team, before=is_same_team, after=True),
        when(~is_same_team, build_membership(stored_team, before=True, after=False)),
    )
    return (
        with_numbers(players, numbers, "inner")
        .join(merge_states(to_player_states(transfers)), "nombre", "left")
        .select("dorsal", inline(memberships))
        .filter(isnotnull("equipo"))
        .groupBy("equipo", "dorsal")
        .agg(
            count_if("after").alias("holders"),
            count_if(~col("before")).alias("arrivals"),
            count_if("before").alias("holders_before"),
        )
        .filter((col("holders") > 1) & (col("arrivals") > 0))
    )


def build_team_history(players: DataFrame, transfers: DataFrame) -> DataFrame:
    """Build each player's team history as SCD Type 2 rows covering ``[valid_from, valid_to)``.

    Only the last transfer of a day counts, so a player's window has at most one row per day.
    """
    latest_daily_transfers = (
        transfers.filter(_has_player_and_date())
        .groupBy("nombre", col("fichado").alias("valid_from"))
        .agg(max_by("equipo", "seq").alias("equipo"))
    )
    player_window = Window.partitionBy("nombre").orderBy(asc_nulls_first("valid_from"))
    is_stored_player = first("valid_from").over(player_window).isNull()
    changes_team = ~lag("equipo").over(player_window).eqNullSafe(col("equipo"))
    return (
        players.select("nombre", "equipo")
        .unionByName(latest_daily_transfers, allowMissingColumns=True)
        .withColumn(
            "opens_spell", isnull("valid_from") | (is_stored_player & changes_team)
        )
        .filter("opens_spell")
        .select(
            "nombre",
            row_number().over(player_window).cast("long").alias("spell"),
            "equipo",
            "valid_from",
            lead("valid_from").over(player_window).alias("valid_to"),
        )
    )


def get_squads_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return team members as of the given date, from the output of :func:`build_team_history`."""
    date_literal = f"DATE '{as_of_date.isoformat()}'"
    return history.filter(
        f"equipo IS NOT NULL AND (valid_from > {date_literal} OR valid_to <= {date_literal}) IS NOT TRUE"
    ).select("equipo", "nombre", "valid_from", "valid_to")
