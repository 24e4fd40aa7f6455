"""Shirt number bitsets, stored as two 64-bit words.

A team's numbers fit in 16 bytes. They aggregate in generated code with a fixed-size buffer and
can be joined to every player on the team with little increase in row size. A null bitset, as
produced by an outer join, is treated as empty.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from kitroom.functions.positions import NUMBERS_BY_POOL
from kitroom.league import SHIRT_NUMBERS


def empty_set() -> Column:
    """Return an empty bitset, represented as a typed null."""
    return expr("CAST(NULL AS struct<low: bigint, high: bigint>)")


def collect_number_set(number_col: str) -> Column:
    """Aggregate a group's valid shirt numbers into a bitset."""

    def build_word_sql(first: int, last: int) -> str:
        return f"bit_or(if({number_col} BETWEEN {first} AND {last}, shiftleft(1L, {number_col} % 64), 0L))"

    low = build_word_sql(SHIRT_NUMBERS[0], 63)
    high = build_word_sql(64, SHIRT_NUMBERS[-1])
    return expr(f"named_struct('low', {low}, 'high', {high})")


def _filter_free_numbers(numbers_sql: str, bitset_col: str) -> Column:
    is_free = f"bit_get(if(n < 64, {bitset_col}.low, {bitset_col}.high), n % 64) = 0"
    return expr(
        f"if({bitset_col} IS NULL, {numbers_sql}, filter({numbers_sql}, n -> {is_free}))"
    )


def free_in_range(numbers: range, bitset_col: str = "held") -> Column:
    """Return the numbers in a range that are not in the bitset, in ascending order."""
    return _filter_free_numbers(f"sequence({numbers[0]}, {numbers[-1]})", bitset_col)


def count_free(numbers: range, bitset_col: str = "held") -> Column:
    """Count the numbers in a range that are not in the bitset, without building an array."""
    high_mask, low_mask = divmod(sum(1 << number for number in numbers), 1 << 64)
    signed_low_mask = low_mask - (low_mask >> 63 << 64)
    num_assigned = f"bit_count({bitset_col}.low & {signed_low_mask}L) + bit_count({bitset_col}.high & {high_mask}L)"
    return expr(f"{len(numbers)} - nvl({num_assigned}, 0)")


def free_in_pool(pool: str, bitset_col: str = "held") -> Column:
    """Return the numbers in a pool that are not in the bitset, in preference order."""
    return _filter_free_numbers(f"{NUMBERS_BY_POOL}[{pool}]", bitset_col)
