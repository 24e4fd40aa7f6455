"""Jobs that apply the player insert feed and the external shirt number request feed.

They update the registry in ``output``, which is seeded from the tables in ``data_dir``. Rows that
an earlier run stored or rejected there are included in the result but are not reapplied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from kitroom.functions.rules import PLAYER_RULES, violates_any
from kitroom.operators.inserts import merge_inserts
from kitroom.operators.number_requests import enrich_requests, find_request_violations
from kitroom.plans.intake import (
    read_insert_history,
    read_request_history,
    ingest_both_feeds,
    take_in_inserts,
    take_in_requests,
)
from kitroom.schema import PLAYER_COLUMNS
from kitroom.scratch import resolve_output_folder
from kitroom.sources.registry import PLAYERS, Registry
from kitroom.sources.tables import read_table, read_tables


def insert_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate inserts in order, assign shirt numbers and store the accepted players.

    A rejected insert reserves neither a name nor a number.
    """
    registry = Registry(spark, resolve_output_folder(spark, output), data_dir)
    inserts = read_table(spark, data_dir, "player_inserts")
    history = read_insert_history(registry)
    with registry.transaction() as changes:
        outcomes = take_in_inserts(
            registry, changes, _filter_unprocessed(inserts, history, "nombre")
        )
    return history.unionByName(outcomes.select(history.columns))


def insert_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each requested number in order, unless a teammate holds it or it violates a rule."""
    registry = Registry(spark, resolve_output_folder(spark, output), data_dir)
    requests = read_table(spark, data_dir, "number_requests")
    history = read_request_history(registry)
    with registry.transaction() as changes:
        outcomes = take_in_requests(
            registry, changes, _filter_unprocessed(requests, history, "jugador")
        )
    return history.unionByName(outcomes.select(history.columns))


def apply_both_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply inserts and number requests in send-time order, so each sees earlier changes from both.

    Ties are broken by applying inserts first, then by ``seq``.
    """
    registry = Registry(spark, resolve_output_folder(spark, output), data_dir)
    inserts, requests = read_tables(
        spark, data_dir, "player_inserts", "number_requests"
    )
    insert_history = read_insert_history(registry)
    request_history = read_request_history(registry)
    unprocessed = _filter_unprocessed(
        inserts, insert_history, "nombre"
    ), _filter_unprocessed(requests, request_history, "jugador")
    with registry.transaction() as changes:
        inserts, requests = ingest_both_feeds(registry, changes, *unprocessed)
    inserts = insert_history.unionByName(inserts.select(insert_history.columns))
    requests = request_history.unionByName(requests.select(request_history.columns))
    requests = requests.withColumnRenamed("jugador", "nombre")
    return inserts.selectExpr("'player_inserts' AS source", "*").unionByName(
        requests.selectExpr("'number_requests' AS source", "*")
    )


def _filter_unprocessed(feed: DataFrame, history: DataFrame, name: str) -> DataFrame:
    processed_keys = history.selectExpr("seq AS seen_seq", f"{name} AS seen_name")
    return feed.join(
        processed_keys, expr(f"seq = seen_seq AND {name} <=> seen_name"), "left_anti"
    )


def check_number_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the requested numbers only if all are valid, and return every violation."""
    registry = Registry(spark, resolve_output_folder(spark, output), data_dir)
    requests = read_table(spark, data_dir, "number_requests")
    players = registry.players()
    enriched_requests = enrich_requests(
        requests, players, registry.numbers(), registry.worn_in_teams_of
    )
    with registry.transaction() as changes:
        changes.replace(
            "request_violations", find_request_violations(enriched_requests)
        )
        if changes.read("request_violations").isEmpty():
            teams = players.select(col("nombre").alias("jugador"), "equipo")
            numbers = requests.withColumnRenamed("seq", "request_seq").join(
                teams, "jugador"
            )
            registry.add_numbers(changes, numbers)
    return registry.read("request_violations")


def upsert_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert players from the feed, assigning numbers to new players and skipping invalid rows."""
    registry = Registry(spark, resolve_output_folder(spark, output), data_dir)
    inserts = read_table(spark, data_dir, "player_inserts")
    existing_df, new_df = merge_inserts(inserts, registry.players(), registry.numbers())
    numbered_df = new_df.filter(isnotnull("dorsal"))
    invalid_df = inserts.filter(violates_any(PLAYER_RULES)).withColumn(
        "outcome", lit("invalid")
    )
    unnumbered_df = new_df.filter(isnull("dorsal")).withColumn(
        "outcome", lit("no_number")
    )
    with registry.transaction() as changes:
        registry.rewrite(changes, PLAYERS, existing_df)
        registry.add_players(
            changes, numbered_df.withColumn("insert_seq", col("seq")), ["seq"]
        )
        changes.append(
            "refused_upserts",
            invalid_df.unionByName(unnumbered_df.select(invalid_df.columns)),
        )
    output_columns = [*PLAYER_COLUMNS, "dorsal", "action"]
    return existing_df.select(output_columns).unionByName(
        numbered_df.select(output_columns)
    )
