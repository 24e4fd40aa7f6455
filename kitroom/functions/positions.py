"""Lookups from player position to preferred shirt numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, lower, trim, try_element_at

from kitroom.league import NO_POOL, POOLS, PREFERRED_NUMBERS


def _sql_map(entries: dict) -> str:
    return f"map({', '.join(f'{key!r}, {value}' for key, value in entries.items())})"


_POOLS = {position: numbers[0] for position, numbers in PREFERRED_NUMBERS.items()}
_POOL_BY_POSITION = _sql_map(_POOLS)
_POOL_BY_NORMALIZED_POSITION = _sql_map(
    {position.lower(): pool for position, pool in _POOLS.items()}
)
NUMBERS_BY_POOL = _sql_map(
    {
        pool: f"array({', '.join(map(str, POOLS.get(pool, ())))})"
        for pool in (*POOLS, NO_POOL)
    }
)


def normalize_position(position_col: str) -> Column:
    """Lowercase and trim the position."""
    return trim(lower(position_col))


def get_position_pool(position_col: str) -> Column:
    """Look up a position's number pool, returning ``NO_POOL`` if the position is null or unknown.

    Nearly all positions match exactly, so normalization only runs when the exact lookup misses.
    """
    return coalesce(
        try_element_at(expr(_POOL_BY_POSITION), position_col),
        try_element_at(
            expr(_POOL_BY_NORMALIZED_POSITION), normalize_position(position_col)
        ),
        lit(NO_POOL),
    )


def pool_numbers(pool: Column | str) -> Column:
    """Return a pool's numbers in preference order, or an empty array for ``NO_POOL``."""
    return try_element_at(expr(NUMBERS_BY_POOL), pool)


def preferred_numbers(position_col: str) -> Column:
    """Return a position's numbers in preference order, or an empty array if null or unknown."""
    return pool_numbers(get_position_pool(position_col))
