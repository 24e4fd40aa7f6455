"""Replay transfers, releasing each transferred player's shirt number and allocating a new one.

Team membership does not depend on numbers, so transfers are first converted to *tenures*, each with
an arrival and a departure time. Teams can then be replayed independently: a team's entire state is
the release time of each of its numbers.

A team with very many arrivals is split into *chunks* (``stretch``) that are replayed in parallel,
each from an estimated initial state (``opening``). A chunk is recomputed whenever the preceding
chunks imply a different initial state. The first chunk is always correct and every pass corrects at
least one more. In practice this converges in two or three passes, since a high-turnover team soon
either runs out of numbers or stops depending on its earlier state.
"""

from collections.abc import Iterable
from decimal import Decimal
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from kitroom.functions.positions import pool_numbers, get_position_pool
from kitroom.league import FALLBACK_NUMBERS, NO_POOL, POOLS, SHIRT_NUMBERS
from kitroom.operators import windows
from kitroom.operators.allocation import first_candidate
from kitroom.operators.skew import join_aggregate, join_sparse, prefilter_by_keys
from kitroom.operators.squads import with_numbers
from kitroom.operators.transfers import with_previous_team
from kitroom.scratch import materialize
from kitroom.session import get_max_group_rows

# Event time packs (fichado, seq) into one number. The day multiplier exceeds the range of seq.
_EVENT_TIME_TYPE = "decimal(31, 0)"
_ONE_DAY = Decimal(10**20)
_MAX_EVENT_TIME = Decimal(10**30)


def replay_transfers(
    players: DataFrame, numbers: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return one row per transfer that changes a player's team, with the old and new number.

    ``is_last`` marks each player's final transfer.
    """
    tenures = materialize(_build_team_tenures(players, numbers, transfers))
    arrivals = tenures.filter(isnotnull("equipo"))
    replayed = _replay_team_allocations(
        _chunk_arrivals(arrivals), _get_stored_release_times(players, numbers, tenures)
    )
    teamless = tenures.filter(isnull("equipo")).select(
        "arrives", first_candidate(pool_numbers("pool")).alias("dorsal")
    )
    allocations = (
        _explode_allocations(replayed).select("arrives", "dorsal").unionByName(teamless)
    )
    is_first = isnull("arrived_before")
    old_number = when(is_first, col("stored_number")).otherwise(col("number_before"))
    return (
        tenures.join(allocations, "arrives")
        # Join each player's first transfer to itself to avoid skew on a null join key.
        .withColumn("lookup", coalesce("arrived_before", "arrives"))
        .join(allocations.toDF("lookup", "number_before"), "lookup")
        .select(
            "seq",
            "nombre",
            "old_equipo",
            old_number.alias("old_dorsal"),
            "equipo",
            "dorsal",
            (col("leaves") == _MAX_EVENT_TIME).alias("is_last"),
        )
    )


def with_final_teams(players: DataFrame, latest_transfers: DataFrame) -> DataFrame:
    """Update each player's current and previous team from their latest transfer, if any."""
    teams = struct("equipo", col("old_equipo").alias("equipo_anterior")).alias("move")
    updates = {
        column: when(isnull("move"), col(column)).otherwise(col(f"move.{column}"))
        for column in ("equipo", "equipo_anterior")
    }
    joined = join_sparse(players, latest_transfers.select("nombre", teams), "nombre")
    return joined.withColumns(updates).drop("move")


def _build_team_tenures(
    players: DataFrame, numbers: DataFrame, transfers: DataFrame
) -> DataFrame:
    players = prefilter_by_keys(players, transfers, "nombre")
    numbers = prefilter_by_keys(
        numbers, transfers.selectExpr("nombre AS jugador"), "jugador"
    )
    stored_players = with_numbers(players, numbers).select(
        "nombre",
        get_position_pool("posicion").alias("pool"),
        col("equipo").alias("stored_team"),
        col("dorsal").alias("stored_number"),
    )
    old_team = when(isnull("before"), col("stored_team")).otherwise(
        col("before.equipo")
    )
    event_time = (unix_date("fichado") * _ONE_DAY + col("seq")).cast(_EVENT_TIME_TYPE)
    team_changes = (
        join_aggregate(
            with_previous_team(transfers), stored_players, "nombre", how="inner"
        )
        .withColumns({"old_equipo": old_team, "arrives": event_time})
        .filter(~col("old_equipo").eqNullSafe(col("equipo")))
        .select(
            "seq", "nombre", "pool", "old_equipo", "equipo", "stored_number", "arrives"
        )
    )
    return windows.with_window_columns(
        materialize(team_changes),
        group=["nombre"],
        order=["arrives"],
        before=windows.previous_row("arrives"),
        after=windows.next_row("arrives"),
    ).select(
        *team_changes.columns,
        col("before.arrives").alias("arrived_before"),
        coalesce("after.arrives", lit(_MAX_EVENT_TIME)).alias("leaves"),
    )


def _collect_release_times() -> Column:
    return sort_array(collect_list(struct("dorsal", "leaves")))


def _get_stored_release_times(
    players: DataFrame, numbers: DataFrame, tenures: DataFrame
) -> DataFrame:
    """Return the time each number's last stored holder leaves, for every team with arrivals."""
    players = prefilter_by_keys(players, tenures, "equipo")
    departures = tenures.filter(isnull("arrived_before")).select("nombre", "arrives")
    return (
        with_numbers(players.filter(isnotnull("equipo")), numbers, "inner")
        .filter(col("dorsal").between(SHIRT_NUMBERS[0], SHIRT_NUMBERS[-1]))
        .join(departures, "nombre", "left")
        .groupBy("equipo", "dorsal")
        .agg(F.max(coalesce("arrives", lit(_MAX_EVENT_TIME))).alias("leaves"))
        .groupBy("equipo")
        .agg(_collect_release_times().alias("opening"))
    )


def _chunk_arrivals(arrivals: DataFrame) -> DataFrame:
    """Split each team's tenures, ordered by arrival, into consecutive chunks of bounded size."""
    chunk_size = lit(get_max_group_rows(arrivals.sparkSession))
    ranked = windows.with_window_columns(
        arrivals,
        ["equipo"],
        ["arrives"],
        place=windows.row_number(),
        size=windows.group_size(),
    )
    return ranked.groupBy(
        "equipo",
        call_function("div", col("place") - 1, chunk_size).alias("stretch"),
        call_function("div", col("size") - 1, chunk_size).alias("last_stretch"),
    ).agg(sort_array(collect_list(struct("arrives", "leaves", "pool"))).alias("stays"))


def _replay_team_allocations(
    chunks: DataFrame, stored_releases: DataFrame
) -> DataFrame:
    first_pass = materialize(
        _allocate_chunk_numbers(chunks.join(stored_releases, "equipo", "left"))
    )
    is_multi_chunk = col("last_stretch") > 0
    replayed = first_pass.filter(is_multi_chunk)
    converged = replayed.isEmpty()
    while not converged:
        propagated = materialize(_propagate_initial_state(replayed))
        stale = propagated.filter("is_stale")
        converged = stale.isEmpty()
        replayed = propagated.filter(~col("is_stale")).unionByName(
            materialize(_allocate_chunk_numbers(stale))
        )
        replayed = replayed.drop("is_stale")
    return first_pass.filter(~is_multi_chunk).unionByName(replayed)


def _explode_allocations(chunks: DataFrame) -> DataFrame:
    return chunks.select(
        "equipo", "stretch", "last_stretch", inline(arrays_zip("stays", "dorsal"))
    ).select(
        "equipo", "stretch", "last_stretch", "stays.arrives", "stays.leaves", "dorsal"
    )


def _propagate_initial_state(chunks: DataFrame) -> DataFrame:
    """Recompute each chunk's ``opening`` from the preceding chunks and flag stale chunks."""
    chunk_index = col("stretch")
    last_index = col("last_stretch")
    stored_state = chunks.filter(chunk_index == 0).select(
        "equipo", lit(-1).alias("stretch"), "last_stretch", inline("opening")
    )
    number_window = Window.partitionBy("equipo", "dorsal").orderBy("stretch")
    effective_range = sequence(
        chunk_index + 1, coalesce(lead(chunk_index).over(number_window), last_index)
    )
    derived_states = (
        stored_state.unionByName(
            _explode_allocations(chunks.filter(chunk_index < last_index)).drop(
                "arrives"
            )
        )
        .filter(isnotnull("dorsal"))
        .groupBy("equipo", "dorsal", "stretch", "last_stretch")
        .agg(F.max("leaves").alias("leaves"))
        .withColumns(
            {"leaves": F.max("leaves").over(number_window), "in_force": effective_range}
        )
        .withColumn("stretch", explode("in_force"))
        .groupBy("equipo", "stretch")
        .agg(_collect_release_times().alias("implied"))
    )

    def filter_unreleased(state_column: str) -> Column:
        chunk_start = get("stays", 0)["arrives"]
        return F.filter(
            coalesce(state_column, array()), lambda entry: entry["leaves"] > chunk_start
        )

    return (
        chunks.join(derived_states, ["equipo", "stretch"], "left")
        .withColumn(
            "is_stale", filter_unreleased("implied") != filter_unreleased("opening")
        )
        .withColumn("opening", col("implied"))
        .drop("implied")
    )


def _allocate_chunk_numbers(chunks: DataFrame) -> DataFrame:
    """Set ``dorsal`` to the array of numbers allocated to each chunk's tenures."""
    candidates = {
        pool: (*numbers, *FALLBACK_NUMBERS)
        for pool, numbers in {**POOLS, NO_POOL: ()}.items()
    }

    def allocate_chunk(
        tenures: Iterable[tuple[int, int, int]], release_times: dict
    ) -> list[int | None]:
        numbers = []
        for arrival, departure, pool in tenures:
            available = (
                number
                for number in candidates[pool]
                if release_times.get(number, 0) < arrival
            )
            numbers.append(next(available, None))
            release_times[numbers[-1]] = departure
        return numbers

    def to_dense_ranks(*event_times: pa.Array) -> list[list[int]]:
        """Rank event times: only order matters, and ints are far cheaper than Python decimals."""
        ranks = pc.rank(pa.concat_arrays(event_times), tiebreaker="dense").to_numpy()
        end_offsets = np.cumsum([len(part) for part in event_times])
        return [part.tolist() for part in np.split(ranks, end_offsets[:-1])]

    @arrow_udf("array<int>")
    def allocate_chunks_udf(tenures: pa.Array, initial_states: pa.Array) -> pa.Array:
        arrivals, departures, pools = tenures.flatten().flatten()
        numbers, release_times = initial_states.flatten().flatten()
        arrivals, departures, release_times = to_dense_ranks(
            arrivals, departures, release_times
        )
        tenure_iter = zip(arrivals, departures, pools.to_numpy().tolist())
        state_iter = zip(numbers.to_numpy().tolist(), release_times)
        sizes = zip(
            tenures.value_lengths().to_pylist(),
            initial_states.value_lengths().to_pylist(),
        )
        allocations = [
            allocate_chunk(
                islice(tenure_iter, tenure_count),
                dict(islice(state_iter, state_size or 0)),
            )
            for tenure_count, state_size in sizes
        ]
        return pa.array(allocations, pa.list_(pa.int32()))

    return chunks.withColumn("dorsal", allocate_chunks_udf("stays", "opening"))
