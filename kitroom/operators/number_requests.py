"""Validate and resolve explicit shirt number requests. Numbers must be unique within a team."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from kitroom.functions.rules import NUMBER_RULES, ValidationRule, violates_any
from kitroom.league import SHIRT_NUMBERS
from kitroom.operators.skew import (
    top_n_per_group,
    join_aggregate,
    prefilter_by_keys,
    bloom_filter_by_keys,
)
from kitroom.operators.validation import find_violations
from kitroom.scratch import materialize

# Returns the numbers in use for the teams that appear in the given DataFrame.
TeamNumbersLookup = Callable[[DataFrame], DataFrame]

_CONTEXT_COLUMNS = ("first_seq", "is_known", "has_number", "is_taken")


def enrich_requests(
    requests: DataFrame,
    players: DataFrame,
    numbers: DataFrame,
    get_team_numbers: TeamNumbersLookup,
) -> DataFrame:
    """Add ``equipo``, validation flags from the stored tables, and each player's ``first_seq``."""
    teams = players.select(
        col("nombre").alias("jugador"), "equipo", lit(True).alias("known")
    )
    current_numbers = numbers.select("jugador", col("dorsal").alias("own_number"))
    requesters = materialize(
        requests.groupBy("jugador")
        .agg(F.min("seq").alias("first_seq"))
        .join(prefilter_by_keys(teams, requests, "jugador"), "jugador", "left")
        .join(
            prefilter_by_keys(current_numbers, requests, "jugador"), "jugador", "left"
        )
    )
    with_teams = materialize(requests.join(requesters, "jugador", "left"))
    holder_counts = (
        bloom_filter_by_keys(
            get_team_numbers(requesters), with_teams, "equipo", "dorsal"
        )
        .groupBy("equipo", "dorsal")
        .agg(F.sum("holders").alias("holders"))
    )
    held_by_requester = col("own_number").eqNullSafe(col("dorsal")).cast("int")
    return materialize(
        join_aggregate(with_teams, holder_counts, "equipo", "dorsal").select(
            *requests.columns,
            "equipo",
            "first_seq",
            isnotnull("known").alias("is_known"),
            isnotnull("own_number").alias("has_number"),
            (zeroifnull("holders") > held_by_requester).alias("is_taken"),
        )
    )


def _get_earliest_requests(
    requests: DataFrame, group_key: str, limit: int
) -> DataFrame:
    """Return the earliest request of each of the first ``limit`` players per group and number."""
    first_requests = requests.groupBy(group_key, "dorsal", "jugador").agg(
        F.min("seq").alias("seq")
    )
    return top_n_per_group(first_requests, [group_key, "dorsal"], ["seq"], limit)


def find_request_violations(enriched: DataFrame) -> DataFrame:
    """Return every rule violation, treating all requests, valid or not, as a single batch."""
    # Two players per number are enough: at least one of them is not the current requester.
    competing_requests = (
        _get_earliest_requests(
            enriched.dropna(subset=["equipo", "dorsal"]), "equipo", 2
        )
        .groupBy("equipo", "dorsal")
        .agg(collect_list(struct("seq", "jugador")).alias("rivals"))
    )
    already_requested = _exists_earlier_sql("rivals", "other.jugador != jugador")
    rules = [
        *NUMBER_RULES,
        ValidationRule("primary_key", "jugador", "has_number OR seq > first_seq"),
        ValidationRule(
            "foreign_key", "jugador", "jugador IS NOT NULL AND NOT is_known"
        ),
        ValidationRule("taken", "dorsal", f"is_taken OR {already_requested}"),
    ]
    return find_violations(
        join_aggregate(enriched, competing_requests, "equipo", "dorsal"), ["seq"], rules
    )


def get_eligible_requests(enriched: DataFrame) -> DataFrame:
    """Return the requests that can be granted, as ``(contest, seq, jugador, dorsal)``.

    Requests conflict only within a contention key (``contest``): a team, or a single player with no
    team. At most 98 players can have been assigned another number, so a number always goes to one
    of its first 99 requesters. This caps each key at 99 x 99 requests, regardless of input size.
    """
    is_ineligible = violates_any(NUMBER_RULES) | col("has_number") | col("is_taken")
    eligible = enriched.filter(col("is_known") & ~is_ineligible).select(
        "*", _contention_key()
    )
    return _get_earliest_requests(eligible, "contest", len(SHIRT_NUMBERS)).drop("place")


def _contention_key() -> Column:
    teamless_player = when(isnull("equipo"), col("jugador"))
    return struct("equipo", teamless_player.alias("teamless")).alias("contest")


def compute_request_outcomes(
    enriched: DataFrame, allocated: DataFrame | None = None
) -> DataFrame:
    """Return each request with ``equipo`` and its ``outcome``, as if applied sequentially.

    ``allocated`` holds the ``seq``, ``jugador``, ``equipo`` and ``dorsal`` of numbers assigned by
    other operations interleaved with the requests.
    """
    candidates = get_eligible_requests(enriched)
    if allocated is not None:
        candidates = candidates.unionByName(
            allocated.select(_contention_key(), "seq", "jugador", "dorsal")
        )

    number_taken = _exists_earlier_sql(
        "grants", "other.dorsal = dorsal AND other.jugador != jugador"
    )
    player_assigned = _exists_earlier_sql("grants", "other.jugador = jugador")
    outcome = (
        when(expr(f"is_taken OR {number_taken}"), "taken")
        .when(violates_any(NUMBER_RULES, "not_null"), "not_null")
        .when(violates_any(NUMBER_RULES, "range"), "range")
        .when(expr(f"has_number OR {player_assigned}"), "primary_key")
        .when(~col("is_known"), "foreign_key")
        .otherwise("stored")
    )
    with_grants = join_aggregate(
        enriched.select("*", _contention_key()), _grant_in_order(candidates), "contest"
    )
    return with_grants.select(
        *enriched.drop(*_CONTEXT_COLUMNS).columns, outcome.alias("outcome")
    )


def _exists_earlier_sql(array_column: str, condition: str) -> str:
    """Build a SQL predicate: an earlier ``other`` in ``array_column`` satisfies ``condition``."""
    return f"exists({array_column}, other -> other.seq < seq AND {condition})"


def _grant_in_order(candidates: DataFrame) -> DataFrame:
    """Grant requests in order per contention key, skipping already assigned players and numbers."""
    grants_sql = """
        aggregate(queue, slice(queue, 1, 0), (grants, request) ->
          if(array_contains(grants.jugador, request.jugador)
               OR array_contains(grants.dorsal, request.dorsal),
             grants,
             array_append(grants, request)))
    """
    queue = sort_array(collect_list(struct("seq", "jugador", "dorsal")))
    return (
        candidates.groupBy("contest")
        .agg(queue.alias("queue"))
        .selectExpr("contest", f"{grants_sql} AS grants")
    )
