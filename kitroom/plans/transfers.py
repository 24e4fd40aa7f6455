"""Jobs that process the season's transfers."""

from pyspark.sql import DataFrame, SparkSession

from kitroom.days import parse_date
from kitroom.operators import renumbering, transfers
from kitroom.operators.squads import replace_numbers
from kitroom.schema import PLAYER_COLUMNS
from kitroom.scratch import materialize_result, resolve_output_folder
from kitroom.sources.registry import NUMBERS, PLAYERS, Registry
from kitroom.sources.store import Store
from kitroom.sources.tables import read_table, read_tables


def merge_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge transfers into the player table, leaving shirt numbers unchanged.

    Transfers without a date or a matching player are appended to ``ignored_transfers``.
    """
    registry = Registry(spark, resolve_output_folder(spark, output), data_dir)
    players = registry.players()
    transfer_events = read_table(spark, data_dir, "transfers")
    merged = materialize_result(transfers.apply_transfers, players, transfer_events)
    with registry.transaction() as txn:
        registry.rewrite(txn, PLAYERS, merged)
        txn.append(
            "ignored_transfers", transfers.ignored_transfers(transfer_events, players)
        )
    return merged.select(*PLAYER_COLUMNS, "applied")


def conflicts_after_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the conflicts that arise when transferred players keep their shirt numbers."""
    return transfers.find_post_transfer_conflicts(
        *read_tables(spark, data_dir, "players", "shirt_numbers", "transfers")
    )


def transfer_and_renumber(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply transfers, releasing each player's old number and allocating one in the new team."""
    registry = Registry(spark, resolve_output_folder(spark, output), data_dir)
    players = registry.players()
    numbers = registry.numbers()
    transfer_events = read_table(spark, data_dir, "transfers")
    moves = materialize_result(
        renumbering.replay_transfers, players, numbers, transfer_events
    )
    last_moves = moves.filter("is_last")
    with registry.transaction() as txn:
        registry.rewrite(
            txn, PLAYERS, renumbering.with_final_teams(players, last_moves)
        )
        registry.rewrite(txn, NUMBERS, replace_numbers(numbers, last_moves))
    return moves.drop("is_last")


def player_team_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each player's team membership periods to ``team_history`` for point-in-time queries."""
    history = transfers.build_team_history(
        *read_tables(spark, data_dir, "players", "transfers")
    )
    return Store(spark, resolve_output_folder(spark, output)).save(
        "team_history", history
    )


def squads_as_of(
    spark: SparkSession, data_dir: str, day: str = "01/01/2024"
) -> DataFrame:
    """List every team's players as of ``day``, a day-first or ISO date."""
    history = transfers.build_team_history(
        *read_tables(spark, data_dir, "players", "transfers")
    )
    return transfers.get_squads_as_of(history, parse_date(day))
