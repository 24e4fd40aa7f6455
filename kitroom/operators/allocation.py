"""Shirt-number allocation: first come, first served within each team.

A new player gets the first free number in their pool, or else the lowest free fallback number.
Pools are disjoint, so ranking replaces a search: a player preceded by *n* teammates in the same
pool gets its (n+1)th free number, and a player preceded by *k* teammates who also needed a fallback
gets the (k+1)th free fallback number.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kitroom.functions.number_sets import empty_set, free_in_pool, free_in_range
from kitroom.functions.positions import (
    NUMBERS_BY_POOL,
    pool_numbers,
    get_position_pool,
    preferred_numbers,
)
from kitroom.league import FALLBACK_NUMBERS, NO_NUMBER_MESSAGE, POOLS, SHIRT_NUMBERS
from kitroom.operators.skew import top_n_per_group, semi_join
from kitroom.operators.squads import with_numbers
from kitroom.scratch import materialize
from kitroom.session import get_shuffle_partitions

_MAX_NUMBERS_PER_POOL = max(map(len, POOLS.values())) + len(FALLBACK_NUMBERS)
_MIN_SALT_BUCKETS = 8
_MOST_LANES_PER_QUEUE = 256
_FALLBACK_NUMBERS_SQL = f"sequence({FALLBACK_NUMBERS[0]}Y, {FALLBACK_NUMBERS[-1]}Y)"


def first_candidate(preferred: Column) -> Column:
    """Return the first preferred number, or the first fallback number if there is none."""
    return coalesce(get(preferred, 0), lit(FALLBACK_NUMBERS[0]))


def teamless_number() -> Column:
    """Return a teamless player's number, which depends only on position; null for other players."""
    return when(isnull("equipo"), first_candidate(preferred_numbers("posicion")))


def allocate(
    new_players: DataFrame,
    order_by: Sequence[str] = ("seq",),
    held: DataFrame | None = None,
    eligible: Column | None = None,
    all_fit: bool = False,
) -> DataFrame:
    """Add ``dorsal`` to every new player: their shirt number, or null if none is available.

    Args:
        new_players: rows with ``equipo`` and ``posicion``.
        order_by: columns that uniquely identify a row and define the arrival order.
        held: the numbers that teams already hold, from ``squads.collect_held_numbers``.
        eligible: predicate for the rows to number; defaults to all. Others pass through unnumbered.
        all_fit: set if no team runs out of numbers. No team is then large, which saves a shuffle.
    """
    pool = (
        get_position_pool("posicion")
        if eligible is None
        else when(eligible, get_position_pool("posicion"))
    )
    queues = _build_allocation_queues(
        new_players.withColumn("_pool", pool), order_by, screen=not all_fit
    )
    if held is None:
        queues = queues.withColumns({"held": empty_set(), "_fallback": lit(None)})
    else:
        free_fallbacks = free_in_range(FALLBACK_NUMBERS).cast("array<tinyint>")
        held = held.withColumns(
            {"_queue": xxhash64("equipo"), "_fallback": free_fallbacks}
        )
        queues = queues.join(held, ["_queue", "equipo"], "left")

    fallback = get(coalesce("_fallback", expr(_FALLBACK_NUMBERS_SQL)), "_missed_ahead")
    is_teamless = isnull("equipo") & isnotnull("_pool")
    number = when(is_teamless, first_candidate(pool_numbers("_pool"))).when(
        col("_in_time"), coalesce("_preferred", fallback)
    )
    team_keys = ("_queue", "equipo")
    return (
        queues.withColumn(
            "_pool_ahead", _count_preceding([*team_keys, "_pool"], order_by)
        )
        .withColumn("_preferred", get(free_in_pool("_pool"), "_pool_ahead"))
        .withColumn(
            "_missed_ahead", _count_preceding(team_keys, order_by, "_preferred IS NULL")
        )
        .select(*new_players.columns, number.alias("dorsal"))
    )


def _count_preceding(
    partition_by: Sequence[str], order_by: Sequence[str], condition: str = "true"
) -> Column:
    return expr(f"""
        count_if({condition}) OVER (
          PARTITION BY {", ".join(partition_by)} ORDER BY {", ".join(order_by)}
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """)


def _build_allocation_queues(
    new_players: DataFrame, order_by: Sequence[str], screen: bool
) -> DataFrame:
    """Co-locate teammates who can still get a number, leaving the rest spread across partitions.

    Each team and pool is first salted into buckets. A player ranked beyond the pool's capacity in
    their bucket is also beyond it in their team, so only the top rows of each bucket enter the
    team's queue, regardless of team size. On a large cluster that queue would still be skewed, so
    those rows are pruned again with fewer buckets. The leading hash key also lets the sorts compare
    numbers instead of strings.
    """

    def build_salted_key(n_buckets: int) -> Column:
        return xxhash64("equipo", "_pool", pmod(xxhash64(*order_by), lit(n_buckets)))

    def flag_candidates(df: DataFrame) -> DataFrame:
        n_preceding = _count_preceding(["_lane", "equipo", "_pool"], order_by)
        is_candidate = col("_in_time") & (n_preceding < _MAX_NUMBERS_PER_POOL)
        return df.repartition("_lane").withColumn("_in_time", is_candidate)

    n_salt_buckets = max(
        get_shuffle_partitions(new_players.sparkSession) // 4, _MIN_SALT_BUCKETS
    )
    has_team_and_pool = isnotnull("equipo") & isnotnull("_pool")
    salted = new_players.withColumns(
        {"_lane": build_salted_key(n_salt_buckets), "_in_time": has_team_and_pool}
    )
    if screen:
        salted = flag_candidates(salted)
    if screen and n_salt_buckets > _MOST_LANES_PER_QUEUE:
        coarse_key = when(col("_in_time"), build_salted_key(math.isqrt(n_salt_buckets)))
        salted = flag_candidates(
            salted.withColumn("_lane", coalesce(coarse_key, "_lane"))
        )
    queues = salted.withColumn("_queue", expr("if(_in_time, xxhash64(equipo), _lane)"))
    return queues.repartition("_queue", "equipo")


def allocate_with_requests(
    new_players: DataFrame, held: DataFrame, eligible: Column, requests: DataFrame
) -> DataFrame:
    """Like :func:`allocate`, but with ``requests`` for specific numbers interleaved by ``seq``.

    A granted request leaves a gap that ranks cannot express, so each team's queue is processed
    sequentially. The caller must limit the number of requests per team. Granted requests are
    returned as extra rows with only ``seq``, ``equipo`` and ``dorsal`` populated.
    """
    team_players = new_players.filter(eligible & isnotnull("equipo"))
    candidates = team_players.select(
        "equipo", "seq", get_position_pool("posicion").alias("pool")
    )
    events = top_n_per_group(
        candidates, ["equipo", "pool"], ["seq"], _MAX_NUMBERS_PER_POOL
    ).unionByName(semi_join(requests, new_players, "equipo"), allowMissingColumns=True)
    candidate_numbers_sql = f"nvl({NUMBERS_BY_POOL}[turn.pool] || {_FALLBACK_NUMBERS_SQL}, array(turn.dorsal))"
    first_free_sql = f"slice(array_intersect({candidate_numbers_sql}, array_except(free, given.dorsal)), 1, 1)"
    allocation_sql = f"""
        aggregate(queue, CAST(array() AS array<struct<seq: bigint, jugador: string, dorsal: int>>),
          (given, turn) -> if(array_contains(given.jugador, turn.jugador), given,
            given || transform({first_free_sql}, dorsal ->
              named_struct('seq', turn.seq, 'jugador', turn.jugador, 'dorsal', dorsal))))
    """
    queue = sort_array(collect_list(struct("seq", "pool", "jugador", "dorsal")))
    allocations = (
        events.groupBy("equipo")
        .agg(queue.alias("queue"))
        .join(held, "equipo", "left")
        .withColumn("free", free_in_range(SHIRT_NUMBERS))
        .selectExpr("equipo AS given_in", f"inline({allocation_sql})")
    )
    merged_columns = {
        "equipo": coalesce("equipo", "given_in"),
        "dorsal": coalesce("dorsal", when(eligible, teamless_number())),
    }
    return new_players.join(allocations, "seq", "full").withColumns(merged_columns)[
        [*new_players.columns, "dorsal"]
    ]


def find_exhausted_pools(allocated_players: DataFrame, held: DataFrame) -> DataFrame:
    """Return each team's pools with no number left after allocating to ``allocated_players``.

    ``closed_at`` is the ``seq`` of the player who got the last number, or null if none was free.
    """
    allocations = (
        allocated_players.dropna(subset=["equipo", "dorsal"])
        .groupBy("equipo")
        .agg(collect_list(struct("dorsal", "seq")).alias("given"))
    )
    is_fallback = f"shirt.dorsal >= {FALLBACK_NUMBERS[0]}"
    is_candidate = f"{is_fallback} OR array_contains(own, shirt.dorsal)"
    return (
        held.join(allocations, "equipo", "full")
        .withColumn("given", coalesce("given", array()))
        .withColumn("spare", size(free_in_range(FALLBACK_NUMBERS)))
        .filter(f"size(filter(given, shirt -> {is_fallback})) = spare")
        .withColumn("pool", explode(map_keys(expr(NUMBERS_BY_POOL))))
        .withColumn("own", free_in_pool("pool"))
        .withColumn("taken", expr(f"filter(given, shirt -> {is_candidate})"))
        .filter("size(taken) = size(own) + spare")
        .selectExpr("equipo", "pool", "array_max(taken.seq) AS closed_at")
    )


def find_exhausted_teams(players: DataFrame) -> DataFrame:
    """Return teams that run out of numbers in a bulk load, with their first unnumbered player."""
    team_sizes = players.groupBy("equipo").count()
    large_teams = materialize(team_sizes.filter(col("count") > len(FALLBACK_NUMBERS)))
    is_unnumbered = isnull("dorsal")
    return (
        allocate(semi_join(players, large_teams, "equipo"))
        .groupBy("equipo")
        .agg(
            count("*").alias("squad"),
            count_if(is_unnumbered).alias("unnumbered"),
            min_by("nombre", when(is_unnumbered, col("seq"))).alias("nombre"),
        )
        .filter(col("unnumbered") > 0)
        .withColumn("message", format_string(NO_NUMBER_MESSAGE, "nombre", "equipo"))
    )


def allocation_by_pool(players: DataFrame) -> DataFrame:
    """Count the players per team and pool who get a preferred number, a fallback number or none."""
    number = col("dorsal")
    return (
        allocate(players.filter(isnotnull("equipo")))
        .groupBy("equipo", get_position_pool("posicion").alias("pool"))
        .agg(
            count_if(number < FALLBACK_NUMBERS[0]).alias("preferred"),
            count_if(number >= FALLBACK_NUMBERS[0]).alias("fallback"),
            count_if(number.isNull()).alias("unnumbered"),
        )
    )


def preference_fit(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per position, count stored numbers by category and how many match :func:`allocate`."""
    stored = col("dorsal")
    preferred = preferred_numbers("posicion")
    categories = {
        "unnumbered": stored.isNull(),
        "first_choice": stored == get(preferred, 0),
        "second_choice": stored == get(preferred, 1),
        "other_low": (stored < FALLBACK_NUMBERS[0])
        & ~array_contains(preferred, stored),
        "fallback": stored >= FALLBACK_NUMBERS[0],
    }
    number_counts = (
        with_numbers(
            allocate(players).withColumnRenamed("dorsal", "allocated"), numbers
        )
        .groupBy("posicion", "dorsal")
        .agg(
            count("*").alias("qty"), count_if(stored == col("allocated")).alias("agree")
        )
    )
    return number_counts.groupBy("posicion").agg(
        F.sum("qty").alias("qty"),
        *(
            F.sum(when(condition, col("qty")).otherwise(0)).alias(name)
            for name, condition in categories.items()
        ),
        F.sum("agree").alias("as_allocated"),
    )
