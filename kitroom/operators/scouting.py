"""Entity resolution of external scouting reports against stored players.

Both sides are first deduplicated into profiles (normalized name, age, height and foot), so a person
reported many times is resolved only once. Profiles are matched by exact name first, and only the
unmatched ones fall back to fuzzy matching at an edit distance of one or two. Stored profiles carry
just a row ID, and the full record is fetched only for matched players.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from kitroom.functions.names import normalize_name
from kitroom.functions.rules import PLAYER_RULES, violates_any
from kitroom.operators.near_names import find_similar_names
from kitroom.operators.skew import join_aggregate, bloom_filter_by_keys
from kitroom.schema import PLAYER_COLUMNS
from kitroom.scratch import materialize

_MATCH_ATTRIBUTES = ("edad", "altura", "pie")
# Comparisons with a missing value evaluate to null; only a false comparison rules out a match.
_MATCH_CONDITION = """
    (abs(profile.edad - known.edad) <= 1
     AND abs(profile.altura - known.altura) <= 0.02
     AND profile.pie = known.pie) IS NOT FALSE
"""


def reconcile(reports: DataFrame, players: DataFrame) -> DataFrame:
    """Match reports to players, returning each report's ``seq``, ``nombre`` and ``outcome``.

    The outcome is ``no_name`` if the name is missing; ``matched`` if exactly one compatible player
    has the smallest edit distance; ``ambiguous`` if several tie; ``namesake`` if none is compatible
    but one has the same normalized name; otherwise ``new``. Matched reports also get ``jugador``
    and ``differs``, the columns whose valid, non-null reported value differs from the stored one.
    """
    profiled_reports = materialize(
        reports.select("seq", *PLAYER_COLUMNS, _build_profile().alias("profile"))
    )
    profiled_players = materialize(
        players.select(
            _build_profile().alias("known"),
            struct(*PLAYER_COLUMNS).alias("player"),
            monotonically_increasing_id().alias("row"),
        )
    ).filter("known.name != ''")
    profiles = materialize(
        profiled_reports.select("profile").filter("profile.name != ''").distinct()
    )

    exact_candidates = profiles.selectExpr(
        "profile", "profile.name AS stored", "0 AS edits"
    )
    exact_matches = materialize(
        _find_closest_matches(exact_candidates, profiled_players)
    )
    unresolved = materialize(
        profiles.join(
            exact_matches.filter("nearest IS NOT NULL"), "profile", "left_anti"
        )
    )
    similar_names = find_similar_names(
        materialize(unresolved.select("profile.name").distinct()),
        materialize(profiled_players.select("known.name").distinct()),
    )
    query_profiles = unresolved.withColumn("asked", col("profile.name"))
    fuzzy_candidates = materialize(
        join_aggregate(query_profiles, similar_names, "asked", how="inner").drop(
            "asked"
        )
    )
    fuzzy_matches = materialize(
        _find_closest_matches(fuzzy_candidates, profiled_players)
    )
    matches = exact_matches.filter("nearest IS NOT NULL").unionByName(fuzzy_matches)
    return _with_outcomes(
        join_aggregate(
            profiled_reports,
            _join_matched_players(matches, profiled_players),
            "profile",
        )
    )


def _null_if_invalid(column: str) -> Column:
    """Return the column's value, or null where it violates a validation rule."""
    rules = [rule for rule in PLAYER_RULES if rule.column == column]
    return when(~violates_any(rules), col(column)) if rules else col(column)


def _build_profile() -> Column:
    return struct(
        normalize_name("nombre").alias("name"),
        *(_null_if_invalid(column).alias(column) for column in _MATCH_ATTRIBUTES)
    )


def _find_closest_matches(
    candidates: DataFrame, profiled_players: DataFrame
) -> DataFrame:
    """Find the ``nearest`` compatible players for each profile and add a ``has_namesake`` flag."""
    is_compatible = expr(_MATCH_CONDITION)
    stored_profiles = (
        bloom_filter_by_keys(
            profiled_players.withColumn("stored", col("known.name")),
            candidates,
            "stored",
        )
        .groupBy("known")
        .agg(count("*").alias("bearers"), F.min("row").alias("row"))
    )
    return (
        candidates.join(
            stored_profiles.hint("merge"), col("stored") == col("known.name")
        )
        .groupBy("profile", "edits")
        .agg(
            F.sum(when(is_compatible, col("bearers"))).alias("bearers"),
            F.min(when(is_compatible, col("row"))).alias("row"),
        )
        .groupBy("profile")
        .agg(
            expr("min(if(bearers > 0, struct(edits, bearers, row), NULL)) AS nearest"),
            expr("min(edits) = 0 AS has_namesake"),
        )
    )


def _join_matched_players(matches: DataFrame, profiled_players: DataFrame) -> DataFrame:
    """Add the full ``player`` record of the ``nearest`` match, where there is one."""
    matched = matches.filter("nearest IS NOT NULL").withColumn(
        "row", col("nearest.row")
    )
    players = bloom_filter_by_keys(
        profiled_players.select("row", "player"), matched, "row"
    )
    return matched.join(players.hint("merge"), "row").unionByName(
        matches.filter("nearest IS NULL"), allowMissingColumns=True
    )


def _with_outcomes(reports: DataFrame) -> DataFrame:
    is_matched = col("nearest.bearers") == 1
    player = col("player")
    outcome = (
        when(coalesce("profile.name", lit("")) == "", "no_name")
        .when(is_matched, "matched")
        .when(isnotnull("nearest"), "ambiguous")
        .when(col("has_namesake"), "namesake")
        .otherwise("new")
    )
    differing_columns = (
        when(
            _null_if_invalid(column).isNotNull()
            & ~col(column).eqNullSafe(player[column]),
            column,
        )
        for column in PLAYER_COLUMNS
    )
    return reports.select(
        "seq",
        "nombre",
        outcome.alias("outcome"),
        when(is_matched, player["nombre"]).alias("jugador"),
        when(is_matched, array_compact(array(*differing_columns))).alias("differs"),
    )
