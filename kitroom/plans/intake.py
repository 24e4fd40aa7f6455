"""Feed ingestion into the registry, shared by the batch and streaming jobs.

Each ingestion function validates one batch against the registry's last committed state and writes
both accepted and rejected rows to the transaction ``changes``.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, format_string, isnotnull, when

from kitroom.league import NO_NUMBER_MESSAGE, NUMBER_TAKEN_MESSAGE
from kitroom.operators.both_feeds import compute_interleaved_outcomes
from kitroom.operators.inserts import insert_outcomes
from kitroom.operators.number_requests import enrich_requests, compute_request_outcomes
from kitroom.operators.squads import with_numbers
from kitroom.scratch import materialize_result, materialize_result_with_metrics
from kitroom.sources.registry import NUMBERS, PLAYERS, Registry, count_and_bounds
from kitroom.sources.store import Transaction

REFUSED_INSERTS = "refused_inserts"
REFUSED_REQUESTS = "refused_requests"


def take_in_inserts(
    registry: Registry, changes: Transaction, inserts: DataFrame
) -> DataFrame:
    """Validate and store player inserts, assigning shirt numbers. Return each with its outcome."""

    def compute_outcomes(df: DataFrame) -> DataFrame:
        players = registry.players_among(df.select("nombre"))
        return insert_outcomes(df, players, registry.held_by_teams_of(df))

    outcomes, metrics = materialize_result_with_metrics(
        compute_outcomes, inserts, extent=count_and_bounds(["seq"])
    )
    _store_inserts(registry, changes, outcomes, metrics["extent"])
    return outcomes


def take_in_requests(
    registry: Registry, changes: Transaction, requests: DataFrame
) -> DataFrame:
    """Validate and store external number requests. Return each with its team and outcome."""

    def compute_outcomes(df: DataFrame) -> DataFrame:
        state = _read_stored_state(registry, df.select("jugador"))
        return compute_request_outcomes(enrich_requests(df, *state))

    outcomes = materialize_result(compute_outcomes, requests)
    _store_requests(registry, changes, outcomes)
    return outcomes


def ingest_both_feeds(
    registry: Registry, changes: Transaction, inserts: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply both feeds in send-time order and return each feed's rows with their outcomes."""

    def compute_outcomes(*feeds: DataFrame) -> DataFrame:
        names = inserts.select("nombre").union(requests.select("jugador"))
        return compute_interleaved_outcomes(
            *feeds, *_read_stored_state(registry, names)
        )

    outcomes, metrics = materialize_result_with_metrics(
        compute_outcomes, inserts, requests, extent=count_and_bounds(["seq"])
    )
    is_request = col("is_request")
    insert_results = outcomes.filter(~is_request).select(
        *inserts.columns, "outcome", "dorsal"
    )
    request_results = outcomes.filter(is_request).select(
        *requests.columns, "equipo", "outcome"
    )
    _store_inserts(registry, changes, insert_results, metrics["extent"])
    _store_requests(registry, changes, request_results)
    return insert_results, request_results


def read_insert_history(registry: Registry) -> DataFrame:
    """Return every stored or rejected insert, with its outcome and shirt number."""
    players = registry.written(PLAYERS).filter(isnotnull("insert_seq"))
    accepted_df = with_numbers(players, registry.written(NUMBERS)).selectExpr(
        "insert_seq AS seq", "nombre", "equipo", "'stored' AS outcome", "dorsal"
    )
    rejected_df = registry.read(REFUSED_INSERTS, if_new=accepted_df.schema)
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True).select(
        accepted_df.columns
    )


def read_request_history(registry: Registry) -> DataFrame:
    """Return every stored or rejected number request, with its team and outcome."""
    accepted_df = (
        registry.written(NUMBERS)
        .filter(isnotnull("request_seq"))
        .join(
            registry.players().selectExpr("nombre AS jugador", "equipo"),
            "jugador",
            "left",
        )
        .selectExpr(
            "request_seq AS seq", "jugador", "dorsal", "equipo", "'stored' AS outcome"
        )
    )
    rejected_df = registry.read(REFUSED_REQUESTS, if_new=accepted_df.schema)
    return accepted_df.unionByName(rejected_df.select(accepted_df.columns))


def _read_stored_state(registry: Registry, names: DataFrame) -> tuple:
    return *registry.search(names, PLAYERS, NUMBERS), registry.worn_in_teams_of


def _store_inserts(
    registry: Registry, changes: Transaction, outcomes: DataFrame, extent: Row
) -> None:
    is_accepted = col("outcome") == "stored"
    accepted_df = outcomes.filter(is_accepted).withColumn("insert_seq", col("seq"))
    registry.add_players(changes, accepted_df, ["insert_seq"], extent)
    message = _format_outcome_message(
        "no_number", NO_NUMBER_MESSAGE, "nombre", "equipo"
    )
    changes.append(
        REFUSED_INSERTS,
        outcomes.filter(~is_accepted).drop("dorsal").select("*", message),
    )


def _store_requests(
    registry: Registry, changes: Transaction, outcomes: DataFrame
) -> None:
    is_accepted = col("outcome") == "stored"
    registry.add_numbers(
        changes, outcomes.filter(is_accepted).withColumnRenamed("seq", "request_seq")
    )
    message = _format_outcome_message("taken", NUMBER_TAKEN_MESSAGE, "dorsal", "equipo")
    changes.append(REFUSED_REQUESTS, outcomes.filter(~is_accepted).select("*", message))


def _format_outcome_message(outcome: str, template: str, *columns: str) -> Column:
    return when(col("outcome") == outcome, format_string(template, *columns)).alias(
        "message"
    )
