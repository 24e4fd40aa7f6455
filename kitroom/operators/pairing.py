"""Match number requests to inserts with the same player name within a time window.

A join on the name would emit every pair. Instead, time is bucketed into blocks as long as the
window. Any window then covers the end of one block and the start of the next, so its matches come
from two running totals: one backward from a block's end and one forward from a block's start.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_diff,
)

from kitroom.operators import windows
from kitroom.scratch import materialize


def match_requests(
    requests: DataFrame, inserts: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add the number of ``matches``, and the ``insert_seq`` and ``equipo`` of the first match.

    An insert matches if it has the request's name and was sent within ``tolerance`` on either side.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    sent_at_us = timestamp_diff(
        "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), "sent_at"
    )

    def explode_positions(backward_time: Column, forward_time: Column) -> Column:
        def build_position(time: Column, direction: int) -> Column:
            offset = pmod(time, lit(2 * tolerance_us))
            return struct(
                (time - offset).alias("block"),
                lit(direction).alias("direction"),
                (offset * direction).alias("offset"),
            )

        return inline(
            array(build_position(backward_time, -1), build_position(forward_time, 1))
        )

    request_bounds = requests.select(
        col("jugador").alias("nombre"),
        "seq",
        explode_positions(sent_at_us - tolerance_us, sent_at_us + tolerance_us),
    )
    insert_events = inserts.filter(isnotnull("nombre")).select(
        "nombre",
        struct("seq", "equipo").alias("insert"),
        explode_positions(sent_at_us, sent_at_us),
    )
    # Inserts have a null seq here, so they sort before requests on ties: bounds are inclusive.
    running_totals = windows.with_window_columns(
        materialize(
            insert_events.unionByName(request_bounds, allowMissingColumns=True)
        ),
        group=["nombre", "block", "direction"],
        order=["offset", asc_nulls_first("seq"), "insert.seq"],
        matches=windows.running_sum(isnotnull("insert").cast("int")),
        first=windows.running_min(col("insert")),
    )
    matches = (
        running_totals.filter(isnotnull("seq"))
        .groupBy("seq")
        .agg(F.sum("matches").alias("matches"), F.min("first").alias("first"))
    )
    return requests.join(matches, "seq").select(
        *requests.columns,
        "matches",
        col("first.seq").alias("insert_seq"),
        "first.equipo"
    )
