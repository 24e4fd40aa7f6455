"""Skew-resistant joins and per-group limits for tables with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from kitroom.session import (
    get_broadcast_threshold,
    get_max_group_rows,
    get_shuffle_partitions,
)

_MAX_BROADCAST_FILE_BYTES = 16 << 20
_MIN_BYTES_PER_ROW = 8
# The Bloom filter uses pages of 64-bit words, totalling at most 16 MB for any number of keys.
_SIEVE_PAGES = 1 << 17
_WORDS_PER_PAGE = 16


def broadcast_if_few_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it has at most ``max_rows`` rows.

    Larger DataFrames are left to a shuffle join.
    """
    return broadcast(df) if df.count() <= max_rows else df


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its files are small, without running a Spark job."""
    return (
        broadcast(table)
        if estimate_size_bytes(table) <= _MAX_BROADCAST_FILE_BYTES
        else table
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a stored table, this is the size of its files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_single_task(df: DataFrame) -> bool:
    """Estimate whether ``df`` is small enough for a single task, without running a Spark job."""
    return estimate_size_bytes(df) <= _MIN_BYTES_PER_ROW * get_max_group_rows(
        df.sparkSession
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores for costly per-row work, unless it has enough splits."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    num_splits = scan.rdd.getNumPartitions()
    # Splits of a single file may be empty, but splits of different files each keep a core busy.
    has_enough_splits = (
        num_splits > num_cores
        or 2 * min(num_splits, len(scan.inputFiles())) > num_cores
    )
    return scan if has_enough_splits else scan.repartition(num_cores)


def forget_partitioning(df: DataFrame) -> DataFrame:
    """Force the next join or aggregation to plan its own shuffle. This call moves no data.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and no downstream operator relies on the join's output partitioning.
    """
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, *key_columns: str, how: str = "left"
) -> DataFrame:
    """Join an aggregate with one row per key onto ``df``, which may have hot keys.

    Spark broadcasts the aggregate if it is small, and otherwise splits the skewed partitions.
    """
    return df.join(forget_partitioning(aggregate_df), list(key_columns), how)


def join_sparse(df: DataFrame, aggregate_df: DataFrame, *key_columns: str) -> DataFrame:
    """Perform a left :func:`join_aggregate` in which most unmatched rows skip the shuffle.

    Both sides are read more than once, so they should be scans or materialized tables.
    """
    if not _should_use_bloom_filter(df, aggregate_df):
        return join_aggregate(df, aggregate_df, *key_columns)
    joined = join_aggregate(
        _apply_bloom_filter(df, aggregate_df, key_columns, "left_semi"),
        aggregate_df,
        *key_columns,
    )
    return joined.unionByName(
        _apply_bloom_filter(df, aggregate_df, key_columns, "left_anti"),
        allowMissingColumns=True,
    )


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, *key_columns: str
) -> DataFrame:
    """Keep rows whose key occurs in ``keys_df``, plus false positives, without shuffling ``df``.

    The keys are hashed into a fixed-size Bloom filter, which is broadcast. The false positive rate
    grows with the number of keys: about 1% for a million, and 50% for a hundred million.
    """
    return (
        df
        if fits_single_task(df)
        else _apply_bloom_filter(df, keys_df, key_columns, "left_semi")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, *key_columns: str
) -> DataFrame:
    """Filter like :func:`bloom_filter_by_keys`, but by exact keys if Spark can broadcast them."""
    if _should_use_bloom_filter(df, keys_df.select(*key_columns)):
        return _apply_bloom_filter(df, keys_df, key_columns, "left_semi")
    return _exact_semi_join(df, keys_df, key_columns)


def semi_join(df: DataFrame, keys_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``keys_df``.

    If ``keys_df`` is small, Spark filters ``df`` during the scan and never shuffles it. Otherwise
    only the rows that pass a Bloom filter of the keys are shuffled.
    """
    if _should_use_bloom_filter(df, keys_df.select(*key_columns)):
        df = _apply_bloom_filter(df, keys_df, key_columns, "left_semi")
    return _exact_semi_join(df, keys_df, key_columns)


def anti_join(df: DataFrame, keys_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the rows of ``df`` that :func:`semi_join` drops, including those with a null key."""
    distinct_keys = keys_df.select(*key_columns).distinct()
    return join_aggregate(df, distinct_keys, *key_columns, how="left_anti").selectExpr(
        df.columns
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in a ``place`` column.

    For ``n`` up to 1000, Spark applies the limit in every task before the shuffle, so a large
    group is never shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _exact_semi_join(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    distinct_keys = keys_df.select(*key_columns).distinct()
    return join_aggregate(df, distinct_keys, *key_columns, how="left_semi").selectExpr(
        df.columns
    )


def _should_use_bloom_filter(df: DataFrame, keys_df: DataFrame) -> bool:
    return estimate_size_bytes(keys_df) > get_broadcast_threshold(
        df.sparkSession
    ) and not fits_single_task(df)


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    # Cast to string so that equal keys hash identically even if one side has a wider integer type.
    key_hash = xxhash64(*(col(column).cast("string") for column in key_columns)).alias(
        "_hash"
    )
    page_index = f"shiftright(_hash, 32) & {_SIEVE_PAGES - 1}"
    word_index = f"int(shiftright(_hash, 6) & {_WORDS_PER_PAGE - 1})"
    bit_mask = "shiftleft(1L, int(_hash & 63))"
    word_aggregates = ", ".join(
        f"bit_or(if(word = {n}, bit, 0L))" for n in range(_WORDS_PER_PAGE)
    )
    filter_pages = (
        keys_df.select(key_hash)
        .selectExpr(
            f"{page_index} AS _page", f"{word_index} AS word", f"{bit_mask} AS bit"
        )
        .groupBy("_page")
        .agg(expr(f"array({word_aggregates}) AS _words"))
    )
    is_bit_set = expr(
        f"_page = ({page_index}) AND (_words[{word_index}] & {bit_mask}) != 0"
    )
    return (
        df.select("*", key_hash)
        .join(broadcast(filter_pages), is_bit_set, how)
        .drop("_hash")
    )
