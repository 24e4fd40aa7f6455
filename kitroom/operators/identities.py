"""Entity resolution: determine which player records describe the same person.

A name alone is not enough: different people can share one, and one person's name can have several
spellings. Two records match if either of these holds:

* their names have the same words, ignoring case, accents, punctuation and order, and
  - three of position, age, height, signing date and previous team match, or
  - position and height match and they share a current or previous club, as happens when a player
    is registered again after a transfer, or
  - all five of those attributes are equal under null-safe comparison;
* their names differ by a typo in one word, and position, age, height and signing date all match.

No rule matches records whose heights differ by more than the tolerance, and placeholder values do
not count as a previous team.

Each rule produces a *match key* of two hashes. Records with the same key and height are linked to
the one with the smallest ID rather than pairwise. A person is a connected component of the match
graph, under one cannot-link constraint: transitive matches must not join records whose heights
differ by more than the tolerance. A component that exceeds it is split into height bands, and only
edges within a band are kept.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    xxhash64,
)

from kitroom.functions.names import club_or_null, normalize_name, remove_char_at
from kitroom.operators.components import connected_components
from kitroom.operators.skew import join_aggregate, join_sparse, bloom_filter_by_keys
from kitroom.schema import HEIGHT_TYPE
from kitroom.scratch import materialize, materialize_with_metrics

_PROFILE_COLUMNS = ("posicion", "edad", "altura", "fichado")
_MATCH_ATTRIBUTES = (*_PROFILE_COLUMNS, "previous_club")
_MIN_MATCHING_ATTRIBUTES = 3
# Maximum difference, in metres, between two height measurements of the same person.
_HEIGHT_TOLERANCE = 0.04


def resolve_identities(records: DataFrame) -> DataFrame:
    """Add ``person_id`` (the person's smallest ``record_id``) and the person's record count.

    ``records`` has the player columns and a unique string ``record_id``. A record without a name is
    treated as a separate person.
    """
    words = array_remove(split(normalize_name("nombre"), r"[^\p{L}\p{N}]+"), "")
    tokenized = materialize(records.withColumn("words", sort_array(words)))
    named_records = tokenized.filter(size("words") > 0)
    keys = materialize(
        _build_exact_name_keys(named_records).unionByName(
            _build_fuzzy_name_keys(named_records)
        )
    )
    edges = materialize(_build_match_edges(keys).distinct())
    components = _find_constrained_components(edges).withColumnRenamed(
        "node", "record_id"
    )
    return join_sparse(tokenized, components, "record_id").select(
        *records.columns,
        coalesce("component", "record_id").alias("person_id"),
        coalesce("size", lit(1)).alias("records"),
    )


def _find_constrained_components(edges: DataFrame) -> DataFrame:
    """Find components of edges ``(a, b)`` whose endpoint ``heights`` stay within the tolerance."""
    unconstrained = materialize(connected_components(edges))
    component_edges = edges.join(
        unconstrained.selectExpr("node AS a", "component"), "a"
    )
    components_to_split, metrics = materialize_with_metrics(
        _compute_height_bands(component_edges), components=count("*")
    )
    if not metrics["components"]:
        return unconstrained
    in_band = "array_min(heights) >= band[0] AND array_max(heights) <= band[1]"
    is_valid_edge = expr(f"heights IS NULL OR exists(bands, band -> {in_band})")
    valid_edges = (
        component_edges.join(components_to_split, "component")
        .filter(is_valid_edge)
        .select("a", "b")
    )
    valid_components = unconstrained.join(components_to_split, "component", "left_anti")
    return materialize(
        valid_components.unionByName(connected_components(materialize(valid_edges)))
    )


def _compute_height_bands(edges: DataFrame) -> DataFrame:
    """Compute the ``[min, max]`` height ``bands`` of each component that needs more than one.

    Heights are assigned to the first band that fits, most frequent first, so that splits fall
    between people rather than between one person's measurements. The number of heights collected
    per component is bounded by the number of values the height type can represent.
    """
    widened_band = "array(least(band[0], next.height), greatest(band[1], next.height))"
    fit_flags = f"transform(bands, band -> {widened_band}[1] - {widened_band}[0] <= {_HEIGHT_TOLERANCE})"
    bands = f"""
        aggregate(heights, CAST(array() AS array<array<{HEIGHT_TYPE.simpleString()}>>), (bands, next) ->
          if(array_contains({fit_flags}, true),
             transform(bands, (band, n) ->
               if(n + 1 = array_position({fit_flags}, true), {widened_band}, band)),
             array_append(bands, array(next.height, next.height))))
    """
    return (
        edges.select("component", explode("heights").alias("height"))
        .groupBy("component", "height")
        .agg((-count("*")).alias("rank"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("rank", "height"))).alias("heights"))
        .selectExpr("component", f"{bands} AS bands")
        .filter(size("bands") > 1)
    )


def _build_match_edges(keys: DataFrame) -> DataFrame:
    """Link each record to the representative of every height within tolerance, per match key.

    A record with a null height could merge two people with the same name, so it is linked to only
    one representative: preferably one with a height, then the one sharing the most keys.
    """
    representatives = (
        keys.groupBy("block", "key", "altura")
        .agg(F.min("record_id").alias("b"), count("*").alias("records"))
        .groupBy("block", "key")
        .agg(
            collect_list(struct(col("altura").alias("height"), "b")).alias("leaders"),
            F.sum("records").alias("records"),
        )
        .filter("records > 1")
    )
    within_tolerance = (
        f"filter(leaders, leader -> abs(leader.height - altura) <= {_HEIGHT_TOLERANCE})"
    )
    candidates = materialize(
        join_aggregate(keys, representatives, "block", "key", how="inner")
        .selectExpr(
            "record_id AS a",
            "altura",
            f"inline(nvl2(altura, {within_tolerance}, array(array_max(leaders))))",
        )
        .filter("a != b")
    )
    match_priority = struct(isnotnull("height"), "count", "b")
    edges_without_height = (
        candidates.filter("altura IS NULL")
        .groupBy("a", "b", "height")
        .count()
        .groupBy("a")
        .agg(max_by("b", match_priority).alias("b"))
    )
    edges_with_height = candidates.dropna().select(
        "a", "b", array("altura", "height").alias("heights")
    )
    return edges_with_height.unionByName(edges_without_height, allowMissingColumns=True)


def _blocking_key_sql(rule_id: int, *columns: str) -> str:
    """Build SQL that hashes the rule ID and columns, or yields null if any column is null."""
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"if({is_complete}, xxhash64({rule_id}, {', '.join(columns)}), NULL)"


def _drop_singleton_blocks(
    df: DataFrame, blocking_key: Column, value_col: Column
) -> DataFrame:
    """Keep rows whose block has multiple distinct ``value_col`` values. Most are singletons."""
    blocked = df.withColumn("block", xxhash64(blocking_key))
    shared_blocks = materialize(
        blocked.groupBy("block")
        .agg(
            (F.min(xxhash64(value_col)) < F.max(xxhash64(value_col))).alias("is_shared")
        )
        .filter("is_shared")
        .select("block")
    )
    return bloom_filter_by_keys(blocked, shared_blocks, "block").join(
        shared_blocks, "block", "left_semi"
    )


def _build_exact_name_keys(named_records: DataFrame) -> DataFrame:
    rules = [
        *combinations(_MATCH_ATTRIBUTES, _MIN_MATCHING_ATTRIBUTES),
        ("all_traits",),
    ]
    keys = [
        _blocking_key_sql(rule_id, *attributes)
        for rule_id, attributes in enumerate(rules)
    ]
    keys += [
        _blocking_key_sql(len(rules), "posicion", "altura", club)
        for club in ("club", "previous_club")
    ]
    derived_cols = {
        "all_traits": to_json(struct(*_PROFILE_COLUMNS, "equipo_anterior")),
        "club": club_or_null("equipo"),
        "previous_club": club_or_null("equipo_anterior"),
    }
    return (
        _drop_singleton_blocks(named_records, col("words"), col("record_id"))
        .withColumns(derived_cols)
        .selectExpr(
            "record_id", "altura", "block", f"explode(array({', '.join(keys)})) AS key"
        )
        .filter(isnotnull("key"))
    )


def _build_fuzzy_name_keys(named_records: DataFrame) -> DataFrame:
    """Build keys that match words which are equal after deleting at most one letter from each."""
    word, offset = col("word"), col("offset")
    exploded_words = (
        named_records.filter(size("words") > 1)
        .dropna(subset=list(_PROFILE_COLUMNS))
        .withColumn("word", explode("words"))
    )
    return (
        _drop_singleton_blocks(
            exploded_words, struct(array_remove("words", word), *_PROFILE_COLUMNS), word
        )
        .withColumn("offset", explode(sequence(lit(0), length(word))))
        .withColumn("key", xxhash64(remove_char_at(word, offset)))
        .select("record_id", "altura", "block", "key")
    )
