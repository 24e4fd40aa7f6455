"""Apply a feed of single-player inserts to the registry."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from kitroom.functions.number_sets import count_free
from kitroom.functions.positions import get_position_pool
from kitroom.functions.rules import PLAYER_RULES, violates_any
from kitroom.league import FALLBACK_NUMBERS
from kitroom.operators.allocation import (
    allocate,
    allocate_with_requests,
    find_exhausted_pools,
)
from kitroom.operators.skew import join_aggregate, semi_join
from kitroom.operators.squads import collect_held_numbers, with_numbers
from kitroom.schema import PLAYER_COLUMNS
from kitroom.scratch import materialize, materialize_with_metrics, release

_CANDIDATE_COLUMNS = ("seq", "nombre", "equipo", "posicion")
_ATTEMPT_FLAG_EXPRS = (
    "seq = nvl(first_seq, seq) AS takes",
    "seq < last_seq AS has_next",
)
_NON_KEY_COLUMNS = [column for column in PLAYER_COLUMNS if column != "nombre"]


def get_first_new_inserts(inserts: DataFrame, players: DataFrame) -> DataFrame:
    """Return the first insert for each new name, as ``(seq, nombre, equipo, posicion)``."""
    return (
        inserts.filter(isnotnull("nombre"))
        .groupBy("nombre")
        .agg(F.min(struct("seq", "equipo", "posicion")).alias("first"))
        .join(players, "nombre", "left_anti")
        .select("first.seq", "nombre", "first.equipo", "first.posicion")
    )


def insert_outcomes(
    inserts: DataFrame,
    players: DataFrame,
    held: DataFrame,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Add the ``outcome`` and ``dorsal`` that applying the inserts sequentially would produce.

    ``requests`` holds existing players' number requests ``(equipo, seq, jugador, dorsal)``, which
    are interleaved with the inserts and compete for the same numbers.
    """
    is_invalid = violates_any(PLAYER_RULES)
    valid_inserts = inserts.filter(~is_invalid).select(*_CANDIDATE_COLUMNS)
    oversubscribed = materialize(
        _find_oversubscribed_teams(valid_inserts, held, requests)
    )
    candidates, metrics = materialize_with_metrics(
        _candidates(valid_inserts, players, oversubscribed),
        unsure=count_if(expr("is_contested AND is_live")),
    )
    resolved = candidates.withColumn("stored_seq", col("sure_seq"))
    if metrics["unsure"]:
        winners = _find_winning_inserts(
            candidates.filter("is_live"), oversubscribed, requests
        )
        resolved = join_aggregate(candidates, winners, "nombre")
        resolved = resolved.withColumn("stored_seq", coalesce("won_seq", "sure_seq"))
    allocations = _assign_numbers(
        resolved, held, expr("NOT is_contested OR seq = stored_seq"), requests
    )
    outcome = expr(
        "if(seq > stored_seq, 'duplicate', nvl2(dorsal, 'stored', 'no_number'))"
    )
    rejection_reason = when(is_invalid, "invalid").otherwise("duplicate")
    return inserts.join(
        allocations["seq", outcome.alias("outcome"), "dorsal"], "seq", "left"
    ).select(
        *inserts.columns,
        coalesce("outcome", rejection_reason).alias("outcome"),
        "dorsal",
    )


def _assign_numbers(
    df: DataFrame, held: DataFrame, is_eligible: Column, requests: DataFrame | None
) -> DataFrame:
    if requests is None:
        return allocate(df, held=held, eligible=is_eligible)
    return allocate_with_requests(df, held, is_eligible, requests)


def _candidates(
    valid_inserts: DataFrame, players: DataFrame, oversubscribed: DataFrame
) -> DataFrame:
    """Return the inserts for new names, flagging conflicts between inserts of the same name.

    For a name that ``is_contested``, ``sure_seq`` is its first insert into a team that cannot run
    out of numbers. An insert ``is_live`` if it precedes that one and its team is oversubscribed.
    """
    flagged = valid_inserts.join(
        oversubscribed.selectExpr("equipo", "true AS is_tight"), "equipo", "left"
    )
    existing = semi_join(
        players.selectExpr("nombre", "true AS is_stored"), valid_inserts, "nombre"
    )
    name_conflicts = (
        flagged.unionByName(existing, allowMissingColumns=True)
        .groupBy("nombre")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            expr("min(if(is_tight, NULL, seq)) AS sure_seq"),
            bool_or("is_stored").alias("is_stored"),
        )
        .filter("is_stored OR first_seq < last_seq")
    )
    return (
        join_aggregate(flagged, name_conflicts, "nombre")
        .filter("is_stored IS NULL")
        .selectExpr(
            *_CANDIDATE_COLUMNS,
            *_ATTEMPT_FLAG_EXPRS,
            "sure_seq",
            "first_seq IS NOT NULL AS is_contested",
            "is_tight IS NOT NULL AND nvl(seq < sure_seq, true) AS is_live",
        )
    )


def _find_winning_inserts(
    candidates: DataFrame, oversubscribed: DataFrame, requests: DataFrame | None
) -> DataFrame:
    """Return ``won_seq`` for each contested name that gets a number in an oversubscribed team.

    An insert that gets no number frees its name for a later insert, possibly in another team, where
    it may displace another player. This is deferred acceptance: each name's first insert is tried,
    and whenever it ends up without a number the next one that could get one is tried. Additional
    attempts can only reduce the available numbers, so rejections are final.

    Each iteration drops inserts that can no longer get a number, and teams with no pending inserts.
    """
    displaced_count = count_if(expr("takes AND has_next AND dorsal IS NULL"))
    winners = []
    while True:
        allocations = _assign_numbers(
            candidates, oversubscribed, col("takes"), requests
        )
        allocations, metrics = materialize_with_metrics(
            allocations, displaced=displaced_count
        )
        if not metrics["displaced"]:
            break
        allocatable = materialize(
            _flag_pending_teams(
                _filter_allocatable_inserts(allocations, oversubscribed)
            )
        )
        release(allocations)
        winners.append(allocatable.filter("NOT is_open"))
        candidates = _get_next_attempts(allocatable)
    winners.append(allocations.filter("is_contested AND takes AND dorsal IS NOT NULL"))
    return reduce(
        DataFrame.union, (df.selectExpr("nombre", "seq AS won_seq") for df in winners)
    )


def _find_oversubscribed_teams(
    inserts: DataFrame, held: DataFrame, requests: DataFrame | None
) -> DataFrame:
    """Return teams whose demand exceeds their free fallback numbers, with the numbers they hold."""
    demand = inserts.select("equipo")
    if requests is not None:
        demand = demand.unionByName(requests.select("equipo"))
    return (
        demand.dropna()
        .groupBy("equipo")
        .count()
        .join(held, "equipo", "left")
        .filter(col("count") > count_free(FALLBACK_NUMBERS))
        .select("equipo", "held")
    )


def _flag_pending_teams(allocatable: DataFrame) -> DataFrame:
    """Set ``is_open`` for teams with a pending insert. Keep only contested names in other teams."""
    pending_teams = allocatable.filter("NOT has_number").select("equipo").distinct()
    flagged = join_aggregate(
        allocatable, pending_teams.withColumn("is_open", lit(True)), "equipo"
    )
    return flagged.fillna({"is_open": False}).filter("is_open OR is_contested")


def _get_next_attempts(allocatable: DataFrame) -> DataFrame:
    """Return the inserts in pending teams whose name has not been accepted elsewhere.

    The earliest insert for each name is marked as eligible for a number.
    """
    attempts_by_name = (
        allocatable.filter("is_contested")
        .groupBy("nombre")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            bool_and("is_open").alias("is_unsettled"),
        )
    )
    return (
        join_aggregate(allocatable.filter("is_open"), attempts_by_name, "nombre")
        .filter("is_unsettled IS NOT FALSE")
        .selectExpr(*_CANDIDATE_COLUMNS, *_ATTEMPT_FLAG_EXPRS, "is_contested")
    )


def _filter_allocatable_inserts(allocations: DataFrame, held: DataFrame) -> DataFrame:
    """Keep the inserts that have a number or would get one if attempted."""
    exhausted_pools = find_exhausted_pools(allocations, held).withColumn(
        "is_closed", lit(True)
    )
    inserts = allocations.filter("takes IS NOT NULL").withColumn(
        "pool", get_position_pool("posicion")
    )
    return (
        join_aggregate(inserts, exhausted_pools, "equipo", "pool")
        .filter("if(takes, dorsal IS NOT NULL, is_closed IS NULL OR seq < closed_at)")
        .selectExpr(*_CANDIDATE_COLUMNS, "is_contested", "takes AS has_number")
    )


def merge_inserts(
    inserts: DataFrame, players: DataFrame, numbers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest valid insert for each name into the players.

    Returns the existing players with updates applied, and the inserts for new names. Both have
    ``dorsal`` and ``action``; a new player's number is null if none was left after the updates.
    """
    latest = F.max(struct("sent_at", "seq", *_NON_KEY_COLUMNS)).alias("latest")
    latest_inserts = (
        inserts.filter(~violates_any(PLAYER_RULES)).groupBy("nombre").agg(latest)
    )
    existing = with_numbers(players, numbers).withColumn("is_stored", lit(True))
    joined = materialize(existing.join(latest_inserts, "nombre", "full"))

    incoming = {column: col(f"latest.{column}") for column in _NON_KEY_COLUMNS}
    has_changes = isnotnull("latest") & ~struct(*incoming.values()).eqNullSafe(
        struct(*_NON_KEY_COLUMNS)
    )
    is_updated = col("action") == "updated"
    updated = (
        joined.filter("is_stored")
        .withColumn("action", when(has_changes, "updated").otherwise("kept"))
        .withColumns(
            {
                name: when(is_updated, value).otherwise(col(name))
                for name, value in incoming.items()
            }
        )
        .select(*players.columns, "dorsal", "action")
    )
    new_players = joined.filter(isnull("is_stored")).select("nombre", "latest.*")
    inserted = allocate(new_players, held=collect_held_numbers(updated))
    return updated, materialize(inserted.withColumn("action", lit("inserted")))
