"""Jobs that allocate shirt numbers, repair the number table or report on current assignments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kitroom.operators import allocation, policies, repairs, squads
from kitroom.operators.inserts import get_first_new_inserts
from kitroom.operators.validation import require_no_shared_numbers
from kitroom.scratch import materialize, materialize_result, resolve_output_folder
from kitroom.sources.registry import NUMBERS, Registry
from kitroom.sources.store import Store
from kitroom.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)


def allocate_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reallocate numbers to all players in arrival order and overwrite the number table."""
    registry = Registry(spark, resolve_output_folder(spark, output), data_dir)
    numbered = allocation.allocate(registry.players())
    numbered = materialize(numbered.select("nombre", "equipo", "dorsal"))
    with registry.transaction() as txn:
        registry.rewrite(txn, NUMBERS, squads.to_number_table(numbered))
    return numbered


def allocate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each team's free numbers to new players in the feed, without saving the result."""
    inserts, players, numbers = read_tables(
        spark, data_dir, "player_inserts", "players", "shirt_numbers"
    )
    held_numbers = squads.collect_held_numbers(squads.worn_numbers(players, numbers))
    return allocation.allocate(
        get_first_new_inserts(inserts, players), held=held_numbers
    ).drop("posicion")


def allocate_exhausted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teams that would run out of numbers in a bulk load, and at which player."""
    return allocation.find_exhausted_teams(read_table(spark, data_dir, "players"))


def allocate_by_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per team which position groups overflow their number pool into the fallback pool."""
    return allocation.allocation_by_pool(read_table(spark, data_dir, "players"))


def allocate_custom_policies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Number all players under each valid policy. Invalid policies go to ``refused_policies``."""
    players, proposed_policies = read_tables(
        spark, data_dir, "players", "number_policies"
    )
    store = Store(spark, resolve_output_folder(spark, output))
    if not store.save(
        "refused_policies", policies.find_policy_violations(proposed_policies)
    ).isEmpty():
        logger.warning(
            "Policies with impossible numbers are in %s/refused_policies", store.path
        )
    return policies.allocate_under_policies(players, proposed_policies)


def backfill_missing_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign any available numbers to players without one, preserving existing assignments."""
    registry = Registry(spark, resolve_output_folder(spark, output), data_dir)
    players = registry.players()
    numbers = registry.numbers()
    numbered = materialize_result(repairs.number_the_unnumbered, players, numbers)
    with registry.transaction() as txn:
        registry.add_numbers(txn, squads.to_number_table(numbered, "equipo"))
    return numbered


def repair_number_conflicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Renumber all but the earliest holder of each shared number, and verify before committing."""
    registry = Registry(spark, resolve_output_folder(spark, output), data_dir)
    players = registry.players()
    numbers = registry.numbers()
    renumbered = materialize_result(repairs.renumber_later_holders, players, numbers)
    with registry.transaction() as txn:
        registry.rewrite(txn, NUMBERS, squads.replace_numbers(numbers, renumbered))
        require_no_shared_numbers(players, txn.read(NUMBERS))
    return renumbered


def free_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's free numbers and remaining capacity."""
    return squads.find_free_numbers(
        *read_tables(spark, data_dir, "players", "shirt_numbers")
    )


def first_free_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next number to be allocated for each team and position group."""
    return squads.find_next_free_numbers(
        *read_tables(spark, data_dir, "players", "shirt_numbers")
    )


def team_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every team's squad in shirt-number order."""
    return squads.build_squad_lists(
        *read_tables(spark, data_dir, "players", "shirt_numbers")
    )


def preference_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per position how far the stored numbers deviate from the allocation rule."""
    return allocation.preference_fit(
        *read_tables(spark, data_dir, "players", "shirt_numbers")
    )
