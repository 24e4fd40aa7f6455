"""Reassemble CSV records whose quoted fields span multiple lines.

A line starts inside quotes if and only if the preceding lines contain an odd number of quotes. That
is a running sum, so multiline files can still be read in parallel. Records are also validated by
summing over their lines, so the lines after an unmatched quote are never collected into one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_count,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    when,
)

from kitroom.operators import windows
from kitroom.operators.records import HEADER_LINE, is_record
from kitroom.operators.skew import broadcast_if_few_rows, join_aggregate
from kitroom.schema import PLAYER_COLUMNS
from kitroom.scratch import materialize

_QUOTED_TEXT_PATTERN = r'"[^"]*+"?'
_MAX_BROADCAST_BLOCKS = 500_000


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Return each record after a file's header as one ``line``, with its first ``line_no``.

    A record with an unclosed quote, or without exactly nine fields, is left as separate lines.
    The first of them has an unclosed quote and so parses as malformed, even if it is the header.
    """
    file_window = ["file_name"], ["line_no"]
    quote_parity = expr("""if(contains(line, '"'), regexp_count(line, '"') % 2, 0)""")
    with_parity = _with_quote_parity(lines, quote_parity)
    starts_record = (col("flipped") - quote_parity) % 2 == 0
    is_single_line = starts_record & (quote_parity == 0)

    record_start = windows.running_max(when(starts_record, col("line_no")))
    fragments = materialize(
        windows.with_window_columns(
            with_parity.filter(~is_single_line), *file_window, start=record_start
        )
    )
    requoted_line = concat(when(starts_record, "").otherwise('"'), "line")
    delimiter_count = regexp_count(
        regexp_replace(requoted_line, _QUOTED_TEXT_PATTERN, ""), lit(";")
    )
    record_stats = fragments.groupBy("file_name", "start").agg(
        (F.sum(quote_parity) % 2 == 0).alias("is_closed"),
        (F.sum(delimiter_count) + 1).alias("fields"),
    )
    is_header = col("is_closed") & (col("start") == HEADER_LINE)
    fragments = join_aggregate(fragments, record_stats, "file_name", "start").filter(
        ~is_header
    )

    is_well_formed = col("is_closed") & (col("fields") == len(PLAYER_COLUMNS))
    text = concat("line", when(col("flipped") % 2 == 1, col("line_end")).otherwise(""))
    sorted_fragments = sort_array(collect_list(struct("line_no", text.alias("text"))))
    multiline_records = (
        fragments.filter(is_well_formed)
        .groupBy(*lines.drop("line_no", "line", "line_end").columns, "start")
        .agg(array_join(sorted_fragments["text"], "").alias("line"))
        .withColumnRenamed("start", "line_no")
    )
    single_line_records = with_parity.filter(is_single_line & is_record()).select(
        multiline_records.columns
    )
    malformed_lines = fragments.filter(~is_well_formed & (col("line") != "")).select(
        multiline_records.columns
    )
    return single_line_records.unionByName(malformed_lines).unionByName(
        multiline_records
    )


def _with_quote_parity(lines: DataFrame, quote_parity: Column) -> DataFrame:
    """Add ``flipped``, which is odd if the line ends inside quotes.

    The running sum is computed over bitmasks of 64 lines, one bit per line, without the line text.
    Only blocks that start inside quotes or contain a line with an odd quote count are joined back.
    """
    with_block = lines.withColumn("block", shiftright("line_no", 6))
    line_bit = when(
        quote_parity == 1, expr("shiftleft(1L, int(line_no & 63))")
    ).otherwise(0)
    bitmasks = materialize(
        with_block.groupBy("file_name", "block").agg(bit_or(line_bit).alias("bits"))
    )
    running_count = windows.running_sum(bit_count("bits"))
    quoted_blocks = materialize(
        windows.with_window_columns(
            bitmasks, ["file_name"], ["block"], so_far=running_count
        )
        .selectExpr(
            "file_name", "block", "bits", "(so_far - bit_count(bits)) % 2 AS carried"
        )
        .filter("bits != 0 OR carried = 1")
    )
    parity_sql = "nvl(carried + bit_count(shiftleft(bits, 63 - int(line_no & 63))), 0) AS flipped"
    return with_block.join(
        broadcast_if_few_rows(quoted_blocks, _MAX_BROADCAST_BLOCKS),
        ["file_name", "block"],
        "left",
    ).selectExpr(*lines.columns, parity_sql)
