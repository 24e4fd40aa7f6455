"""Registry queries by player name: point lookups without a full scan, and shuffle-free joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    when,
)

from kitroom.operators.skew import join_aggregate
from kitroom.operators.squads import with_numbers
from kitroom.plans.upkeep import import_registry
from kitroom.schema import PLAYER_COLUMNS
from kitroom.scratch import materialize, materialize_result, resolve_output_folder
from kitroom.sources.registry import NUMBERS, PLAYERS, Registry, open_registry
from kitroom.sources.tables import read_table


def look_up(registry: Registry, names: DataFrame) -> DataFrame:
    """Return a ``found`` flag and player details for each distinct name in single-column ``names``.

    Matches include their ``dorsal`` and ``team_numbers``, the team's assigned numbers in ascending
    order (empty for a player without a team). Names are matched exactly and nulls are ignored.
    """

    def fetch_players(lookup_keys: DataFrame) -> DataFrame:
        players, numbers = registry.search(lookup_keys, PLAYERS, NUMBERS)
        stored = with_numbers(
            players.select(*PLAYER_COLUMNS, lit(True).alias("found")), numbers
        )
        results = materialize(lookup_keys.join(stored, "nombre", "left"))
        team_numbers = (
            registry.worn_in_teams_of(results)
            .groupBy("equipo")
            .agg(sort_array(collect_set("dorsal")).alias("worn"))
        )
        return join_aggregate(results, team_numbers, "equipo").select(
            "nombre",
            isnotnull("found").alias("found"),
            *PLAYER_COLUMNS[1:],
            "dorsal",
            when(col("found"), coalesce("worn", array())).alias("team_numbers"),
        )

    return materialize_result(fetch_players, names.toDF("nombre").dropna().distinct())


def find_player(spark: SparkSession, registry_dir: str, name: str) -> DataFrame:
    """Look up one player and their team's numbers, reading only a page or two of each table."""
    return look_up(
        open_registry(spark, registry_dir), spark.range(0, 1, 1, 1).select(lit(name))
    )


def find_players(spark: SparkSession, registry_dir: str, names_file: str) -> DataFrame:
    """Look up the players listed in a text file, one name per line."""
    return look_up(open_registry(spark, registry_dir), spark.read.text(names_file))


def lookup_players(
    spark: SparkSession, data_dir: str, output: str | None = None, commits: int = 3
) -> DataFrame:
    """Import a data folder into a registry and look up every player who requested a number."""
    output = resolve_output_folder(spark, output)
    import_registry(spark, data_dir, output, commits)
    requests = read_table(spark, data_dir, "number_requests")
    return look_up(open_registry(spark, output), requests.select("jugador"))


def join_players_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None, commits: int = 2
) -> DataFrame:
    """Import a data folder into a registry and join its players to their shirt numbers.

    Both tables are bucketed identically, so each task joins a few files without a shuffle.
    """
    output = resolve_output_folder(spark, output)
    import_registry(spark, data_dir, output, commits)
    registry = open_registry(spark, output)
    return with_numbers(
        registry.players().select(*PLAYER_COLUMNS), registry.numbers(), "inner"
    )
