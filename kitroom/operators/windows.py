"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in one task. :func:`with_window_columns` first counts the rows
per group and range-partitions oversized groups into consecutive slices. Each function is evaluated
within its slice, then combined with a carryover computed from one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from kitroom.operators.skew import fits_single_task
from kitroom.scratch import materialize
from kitroom.session import get_max_group_rows, get_shuffle_partitions

_SLICE_COLUMN = "_slice"
_RANK_COLUMN = "_rank_in_slice"


@dataclass(frozen=True)
class SlicedFunction:
    """A window function decomposed so that it can be computed slice by slice.

    Attributes:
        within_slice: evaluates the function over the rows of one slice.
        summary: the per-slice aggregate that other slices depend on.
        across_slices: computes a slice's carryover from the slice summaries of its group.
        combine: merges the within-slice result with the carryover, which may be null.
    """

    within_slice: Callable[[WindowSpec], Column]
    summary: Column
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> SlicedFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return SlicedFunction(
        within_slice=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=F.sum(value),
        across_slices=lambda slice_sum, window: F.sum(slice_sum).over(
            _preceding_frame(window)
        ),
        combine=lambda partial, carryover: partial + zeroifnull(carryover),
    )


def running_min(value: Column) -> SlicedFunction:
    """Return the cumulative minimum, including the current row."""
    return SlicedFunction(
        within_slice=lambda window: F.min(value).over(_cumulative_frame(window)),
        summary=F.min(value),
        across_slices=lambda slice_min, window: F.min(slice_min).over(
            _preceding_frame(window)
        ),
        combine=least,
    )


def running_max(value: Column) -> SlicedFunction:
    """Return the cumulative maximum, including the current row."""
    return SlicedFunction(
        within_slice=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=F.max(value),
        across_slices=lambda slice_max, window: F.max(slice_max).over(
            _preceding_frame(window)
        ),
        combine=greatest,
    )


def row_number() -> SlicedFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def group_size() -> SlicedFunction:
    """Return the number of rows in the group."""
    return SlicedFunction(
        within_slice=lambda window: count("*").over(_whole(window)),
        summary=count("*"),
        across_slices=lambda slice_size, window: F.sum(slice_size).over(_whole(window)),
        combine=lambda partial, carryover: coalesce(carryover, partial),
    )


def previous_row(*columns: str) -> SlicedFunction:
    """Return a struct of the previous row's columns, or null for the group's first row."""
    values = struct(*columns)
    return SlicedFunction(
        within_slice=lambda window: lag(values).over(window),
        summary=max_by(values, _RANK_COLUMN),
        across_slices=lambda last_row, window: lag(last_row).over(window),
        combine=coalesce,
    )


def next_row(*columns: str) -> SlicedFunction:
    """Return a struct of the next row's columns, or null for the group's last row."""
    values = struct(*columns)
    return SlicedFunction(
        within_slice=lambda window: lead(values).over(window),
        summary=min_by(values, _RANK_COLUMN),
        across_slices=lambda first_row, window: lead(first_row).over(window),
        combine=coalesce,
    )


def with_window_columns(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    **functions: SlicedFunction,
) -> DataFrame:
    """Add one window column per keyword, partitioned by ``group`` and ordered by ``order``.

    ``rows`` is read more than once, so it should be a scan or a materialized table.
    """
    skewed_hashes = _find_skewed_groups(rows, group)
    if not skewed_hashes:
        return _apply_within_slices(rows, group, order, functions)

    is_skewed = xxhash64(*group).isin(skewed_hashes)
    unskewed_df = _apply_within_slices(rows.filter(~is_skewed), group, order, functions)
    return unskewed_df.unionByName(
        with_sliced_window_columns(rows.filter(is_skewed), group, order, **functions)
    )


def with_sliced_window_columns(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    **functions: SlicedFunction,
) -> DataFrame:
    """Add window columns like :func:`with_window_columns`, but skip skew detection.

    Use this when most rows are known to be in large groups.
    """
    sliced_df = materialize(
        rows.orderBy(*group, *order).withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                _RANK_COLUMN: monotonically_increasing_id(),
            }
        )
    )
    return (
        _apply_within_slices(
            sliced_df.drop(_RANK_COLUMN), [*group, _SLICE_COLUMN], order, functions
        )
        .withColumn(_SLICE_COLUMN, struct(*group, _SLICE_COLUMN))
        .join(
            _compute_slice_carryover(sliced_df, group, functions), _SLICE_COLUMN, "left"
        )
        .select(
            *rows.columns,
            *(
                function.combine(col(name), col(f"_carried_{name}")).alias(name)
                for name, function in functions.items()
            ),
        )
    )


def _find_skewed_groups(rows: DataFrame, group: Sequence[str]) -> list[int]:
    """Return key hashes of the largest oversized groups, capped at the shuffle partition count.

    Any group beyond that cap is no larger than an average partition. Counting is skipped when
    the table's files are small enough for a single task.
    """
    spark = rows.sparkSession
    if fits_single_task(rows):
        return []
    largest_groups = (
        rows.groupBy(xxhash64(*group).alias("hash"))
        .count()
        .filter(col("count") > get_max_group_rows(spark))
        .orderBy(desc("count"))
        .take(get_shuffle_partitions(spark))
    )
    return [row["hash"] for row in largest_groups]


def _apply_within_slices(
    rows: DataFrame,
    partition_keys: Sequence[str],
    order: Sequence[str | Column],
    functions: dict[str, SlicedFunction],
) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy(*order)
    return rows.withColumns(
        {name: function.within_slice(window) for name, function in functions.items()}
    )


def _compute_slice_carryover(
    sliced_df: DataFrame, group: Sequence[str], functions: dict[str, SlicedFunction]
) -> DataFrame:
    """Compute each slice's carryover from the other slices in its group.

    Only groups that span a range partition boundary need a carryover. Their total slice count is
    always less than twice the number of shuffle partitions, so the result is safe to broadcast.
    """
    window = Window.partitionBy(*group).orderBy(_SLICE_COLUMN)
    summaries = sliced_df.groupBy(*group, _SLICE_COLUMN).agg(
        *(function.summary.alias(name) for name, function in functions.items())
    )
    return broadcast(
        summaries.withColumn("_slices", count("*").over(_whole(window)))
        .filter(col("_slices") > 1)
        .select(
            *(
                function.across_slices(col(name), window).alias(f"_carried_{name}")
                for name, function in functions.items()
            ),
            struct(*group, _SLICE_COLUMN).alias(_SLICE_COLUMN),
        )
    )
