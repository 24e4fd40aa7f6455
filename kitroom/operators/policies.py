"""Allocate shirt numbers under arbitrary preference policies.

Preference lists may overlap each other and the fallback range, so rank-based allocation does not
apply. A team has only 99 numbers, though: at most its first 99 players of each position can get
one, and that bounded set is processed sequentially with an array fold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from kitroom.functions.positions import normalize_position
from kitroom.league import FALLBACK_NUMBERS, SHIRT_NUMBERS
from kitroom.operators.allocation import first_candidate
from kitroom.operators.skew import broadcast_if_few_rows, top_n_per_group, anti_join
from kitroom.scratch import materialize

_MAX_BROADCAST_ROWS = 10_000


def find_policy_violations(policies: DataFrame) -> DataFrame:
    """Return the preference lists that invalidate a policy, with their invalid shirt numbers."""

    def is_invalid_number(number: Column) -> Column:
        return number.isNull() | ~number.between(SHIRT_NUMBERS[0], SHIRT_NUMBERS[-1])

    return policies.select(
        "policy_name",
        "posicion",
        F.filter("preferred", is_invalid_number).alias("impossible"),
    ).filter(size("impossible") > 0)


def allocate_under_policies(players: DataFrame, policies: DataFrame) -> DataFrame:
    """Return one row per valid policy and player, with the number a bulk load would assign.

    Team queues are built once and then replicated per policy, so no shuffle grows with the number
    of policies. Each policy multiplies the output, so they are assumed few enough to index with an
    unpartitioned window.
    """
    valid_policies = materialize(
        anti_join(policies, find_policy_violations(policies), "policy_name")
        .groupBy("policy_name")
        .agg(
            map_from_entries(collect_list(struct("posicion", "preferred"))).alias(
                "lists"
            )
        )
        .withColumn("policy", row_number().over(Window.orderBy("policy_name")))
    )
    policy_ids = explode(sequence(lit(1), lit(valid_policies.count())))
    valid_policies = broadcast_if_few_rows(valid_policies, _MAX_BROADCAST_ROWS)

    def cross_join_policies(df: DataFrame) -> DataFrame:
        return df.withColumn("policy", policy_ids).join(valid_policies, "policy")

    players = _normalize_position(players, policies)
    team_members = players.filter(isnotnull("equipo")).select(
        "seq", "nombre", "equipo", "posicion"
    )
    candidates = materialize(
        top_n_per_group(
            team_members, ["equipo", "posicion"], ["seq"], len(SHIRT_NUMBERS)
        )
    )

    preferred = try_element_at("lists", "posicion")
    queue = sort_array(collect_list(struct("seq", "nombre", "posicion")))
    allocated = (
        cross_join_policies(candidates.groupBy("equipo").agg(queue.alias("queue")))
        .withColumns(
            {"nombre": col("queue.nombre"), "dorsal": _allocate_queue_numbers()}
        )
        .select("policy_name", "equipo", inline(arrays_zip("nombre", "dorsal")))
    )
    unqueued = cross_join_policies(players.join(candidates, "seq", "left_anti")).select(
        "policy_name",
        "nombre",
        "equipo",
        when(isnull("equipo"), first_candidate(preferred)).alias("dorsal"),
    )
    return unqueued.unionByName(allocated)


def _normalize_position(players: DataFrame, policies: DataFrame) -> DataFrame:
    """Normalize ``posicion``. Positions that no policy lists are equivalent and map to null."""
    policy_positions = policies.select(
        "posicion", col("posicion").alias("normalized")
    ).distinct()
    players = players.withColumn("normalized", normalize_position("posicion")).drop(
        "posicion"
    )
    return players.join(
        broadcast_if_few_rows(policy_positions, _MAX_BROADCAST_ROWS),
        "normalized",
        "left",
    )


def _allocate_queue_numbers() -> Column:
    """Allocate numbers to the players in ``queue`` using the preferences in ``lists``.

    With *n* numbers assigned, the lowest free fallback number is among the first *n* + 1.
    """
    first = FALLBACK_NUMBERS[0]
    last = FALLBACK_NUMBERS[-1]
    free_preferred = "filter(lists[position], n -> array_position(given, n) = 0)"
    free_fallback = (
        f"array_except(sequence({first}, least({first} + size(given), {last})), given)"
    )
    return expr(f"""
        aggregate(queue.posicion, CAST(array() AS array<int>), (given, position) ->
          array_append(given, coalesce(get({free_preferred}, 0), get({free_fallback}, 0))))
    """)
