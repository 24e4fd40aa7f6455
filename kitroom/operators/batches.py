"""Split a feed into consecutive batches."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def compute_batch_boundaries(df: DataFrame, column: str, n_batches: int) -> list[int]:
    """Return the split points of a non-null integer column for ``n_batches`` of similar size."""
    quantiles = percentile_approx(column, [i / n_batches for i in range(n_batches)])
    return (df.agg(quantiles).first()[0] or [0] * n_batches)[1:]


def split_at_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``column``; each boundary starts a new batch."""
    lower_bound_checks = [
        lit(True),
        *(col(column) >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        df.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(lower_bound_checks)
    ]
