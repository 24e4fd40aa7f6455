"""Fuzzy join of names within an edit distance of two, without comparing all pairs.

Two edits affect at most two of a stored name's five segments. With those removed, the remaining
text appears unchanged in the query name, and its hash is the *block* used as the join key. Blocks
with many names, such as those sharing a common prefix, are split again on the removed text. A Bloom
filter drops blocks that contain no query name before the stored names are shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    left,
    length,
    levenshtein,
    substr,
    xxhash64,
)

from kitroom.operators.skew import bloom_filter_by_keys
from kitroom.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2

_NUM_SEGMENTS = 5
_MAX_NAMES_PER_BLOCK = 64
# A split gives the start and end segments of two gaps, then each gap's length change due to edits.
# Edits in the same or adjacent segments share the first gap and leave the second empty.
_SPLITS = [
    (first, first + 2, first + 2, first + 2, length_delta, 0)
    for first in range(_NUM_SEGMENTS - 1)
    for length_delta in range(-MAX_EDITS, MAX_EDITS + 1)
] + [
    (first, first + 1, second, second + 1, *length_deltas)
    for first, second in combinations(range(_NUM_SEGMENTS), 2)
    if second > first + 1
    for length_deltas in product((-1, 0, 1), repeat=2)
]
_STORED_SPLITS = [split for split in _SPLITS if split[-2:] == (0, 0)]


def find_similar_names(queries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return all ``(asked, stored)`` name pairs within two ``edits`` of each other.

    Each input is a single column of distinct names. An edit inserts, deletes or replaces one code
    point.
    """
    queries, stored = (
        names.toDF("name").selectExpr("name", "0L AS block", "name AS rest")
        for names in (queries, stored)
    )
    candidate_pairs = []
    while True:
        queries, stored = _refine_blocks(queries, _SPLITS), _refine_blocks(
            stored, _STORED_SPLITS
        )
        stored = bloom_filter_by_keys(stored, queries, "block")
        oversized_blocks, metrics = materialize_with_metrics(
            _find_oversized_blocks(stored), blocks=count("*")
        )
        small_blocks = stored.join(oversized_blocks, "block", "left_anti").selectExpr(
            "block", "name AS stored"
        )
        candidate_pairs.append(
            queries.selectExpr("block", "name AS asked").join(
                small_blocks.hint("merge"), "block"
            )
        )
        if not metrics["blocks"]:
            break
        queries, stored = (
            materialize(names.join(oversized_blocks, "block", "left_semi").distinct())
            for names in (queries, stored)
        )
    edit_distance = levenshtein("asked", "stored", MAX_EDITS).alias("edits")
    scored_pairs = reduce(DataFrame.union, candidate_pairs).select(
        "asked", "stored", edit_distance
    )
    return scored_pairs.filter("edits >= 0").distinct()


def _find_oversized_blocks(stored: DataFrame) -> DataFrame:
    """Find blocks over the size limit whose names can still differ by more than ``MAX_EDITS``."""
    block_sizes = stored.filter(length("rest") > MAX_EDITS).groupBy("block").count()
    return block_sizes.filter(col("count") > _MAX_NAMES_PER_BLOCK).select("block")


def _refine_blocks(names: DataFrame, splits: Sequence[tuple[int, ...]]) -> DataFrame:
    """Emit a finer ``block`` for each split of ``rest``, with the gap text as the new ``rest``."""
    split, remainder = col("cut"), col("rest")
    stored_length = length(remainder) - split[4] - split[5]
    shifts = (0, split[4], split[4], split[4] + split[5])
    start1, end1, start2, end2 = (
        floor(stored_length * split[i] / _NUM_SEGMENTS) + shift
        for i, shift in enumerate(shifts)
    )

    def slice_remainder(start: Column, end: Column) -> Column:
        return substr(remainder, start + 1, end - start)

    key_parts = (
        left(remainder, start1),
        slice_remainder(end1, start2),
        substr(remainder, end2 + 1),
    )
    exploded_splits = expr(
        f"explode(array({', '.join(f'array{spec}' for spec in splits)}))"
    )
    return (
        names.withColumn("cut", exploded_splits)
        .filter((stored_length >= 0) & (start1 <= end1) & (start2 <= end2))
        .select(
            "name",
            xxhash64("block", stored_length, split[0], split[3], *key_parts).alias(
                "block"
            ),
            concat(slice_remainder(start1, end1), slice_remainder(start2, end2)).alias(
                "rest"
            ),
        )
    )
