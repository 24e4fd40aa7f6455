"""Apply player inserts and external shirt-number requests together, ordered by send time.

The feeds interact only through each team's numbers. A new player holds a number as soon as they
are stored, so only requests from existing players can be granted. Inserts are therefore resolved
against those requests first, and all requests are resolved afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from kitroom.operators.inserts import insert_outcomes
from kitroom.operators.number_requests import (
    TeamNumbersLookup,
    get_eligible_requests,
    enrich_requests,
    compute_request_outcomes,
)
from kitroom.operators.skew import prefilter_by_keys
from kitroom.operators.squads import collect_held_numbers
from kitroom.scratch import materialize, materialize_result


def compute_interleaved_outcomes(
    inserts: DataFrame,
    requests: DataFrame,
    players: DataFrame,
    numbers: DataFrame,
    lookup_team_numbers: TeamNumbersLookup,
) -> DataFrame:
    """Return both feeds' rows with ``is_request`` and the outcome of applying them sequentially."""
    events = _interleave_feeds(inserts, requests)
    inserts = events.filter("NOT is_request").select(
        "is_request", "feed_seq", *inserts.columns
    )
    requests = events.filter("is_request").select(
        "is_request", "feed_seq", *requests.columns
    )

    requesters = prefilter_by_keys(
        players, requests.selectExpr("jugador AS nombre"), "nombre"
    )
    teams = materialize(
        inserts.select("equipo").union(requesters.select("equipo")).distinct()
    )
    team_numbers = materialize(lookup_team_numbers(teams))

    enriched_requests = enrich_requests(
        requests, players, numbers, lambda _: team_numbers
    )
    eligible_requests = get_eligible_requests(enriched_requests).select(
        "contest.equipo", "seq", "jugador", "dorsal"
    )
    resolved_inserts = materialize_result(
        insert_outcomes,
        inserts,
        players,
        materialize(collect_held_numbers(team_numbers)),
        materialize(eligible_requests),
    )

    new_players = resolved_inserts.filter("outcome = 'stored'")
    allocations = new_players.selectExpr("seq", "nombre AS jugador", "equipo", "dorsal")
    enriched_requests = enriched_requests.join(
        allocations.selectExpr("jugador", "seq AS stored_seq"), "jugador", "left"
    )
    new_player_requests = enriched_requests.filter("seq > stored_seq").select(
        requests.columns
    )
    enriched_requests = (
        enriched_requests.filter("stored_seq IS NULL OR seq < stored_seq")
        .drop("stored_seq")
        .unionByName(
            enrich_requests(
                new_player_requests,
                new_players,
                numbers.limit(0),
                lambda _: team_numbers,
            )
        )
    )
    outcomes = resolved_inserts.unionByName(
        compute_request_outcomes(enriched_requests, allocations),
        allowMissingColumns=True,
    )
    return outcomes.withColumn("seq", col("feed_seq")).drop("feed_seq")


def _interleave_feeds(inserts: DataFrame, requests: DataFrame) -> DataFrame:
    """Union both feeds with a global, non-contiguous ``seq``; ``feed_seq`` keeps the original."""
    events = inserts.withColumn("is_request", lit(False)).unionByName(
        requests.withColumn("is_request", lit(True)), allowMissingColumns=True
    )
    events = events.withColumnRenamed("seq", "feed_seq").orderBy(
        "sent_at", "is_request", "feed_seq"
    )
    return materialize(events.withColumn("seq", monotonically_increasing_id()))
