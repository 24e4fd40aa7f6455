"""Approximate data profiling that shuffles fixed-size sketches instead of distinct values."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from kitroom.functions.measures import signed_since, signing_month

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# The quantile rank error is at most 1 / accuracy of a group's row count.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the error in a frequent value's count is below 0.03% of the row count.
_MAX_TRACKED_ITEMS = 10_000


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the column's non-null values.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)


def estimate_value_quantiles(players: DataFrame, cutoff: date) -> DataFrame:
    """Estimate the median and upper quantiles of recent signings' market values per position."""
    quantiles = percentile_approx(
        "valor_mercado", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        players.filter(signed_since(cutoff) & isnotnull("valor_mercado"))
        .groupBy("posicion")
        .agg(
            count("*").alias("qty"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_teams_by_month(players: DataFrame) -> DataFrame:
    """Estimate how many distinct teams made a signing in each month, and from that month onward.

    The running union processes one sketch per calendar month, so it always fits in a single task.
    """
    month_desc_window = Window.orderBy(desc("mes_fichaje"))
    cumulative_sketch = hll_union_agg("sketch").over(month_desc_window)
    return (
        players.filter(isnotnull("fichado") & isnotnull("equipo"))
        .groupBy(signing_month().alias("mes_fichaje"))
        .agg(count("*").alias("qty"), _distinct_sketch("equipo").alias("sketch"))
        .select(
            "mes_fichaje",
            "qty",
            hll_sketch_estimate("sketch").alias("teams"),
            hll_sketch_estimate(cumulative_sketch).alias("teams_since"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_fraction: float
) -> DataFrame:
    """Return values estimated to make up at least ``min_fraction`` of a column's non-null rows."""
    top_k = call_function(
        "approx_top_k", col(column), lit(int(2 / min_fraction)), lit(_MAX_TRACKED_ITEMS)
    )
    return (
        df.filter(isnotnull(column))
        .agg(top_k.alias("most"), count("*").alias("total"))
        .select("total", inline("most").alias(column, "n_rows"))
        .filter(col("n_rows") >= min_fraction * col("total"))
        .drop("total")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null, empty and approximate distinct counts for each column in one pass."""

    def build_column_stats(column: str) -> Column:
        is_string = df.schema[column].dataType == StringType()
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(column)).alias("null_rows"),
            count_if(col(column) == "" if is_string else lit(False)).alias(
                "empty_rows"
            ),
            hll_sketch_estimate(_distinct_sketch(column)).alias("distinct_values"),
        )

    return df.agg(array(*map(build_column_stats, columns)).alias("all")).select(
        inline("all")
    )
