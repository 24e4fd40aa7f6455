"""Normalization and fuzzy matching helpers for player and team names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    left,
    lower,
    regexp_replace,
    substr,
    trim,
    when,
)

from kitroom.league import NO_CLUB_VALUES


def _normalize_nfd(text: Column | str) -> Column:
    """Apply Unicode NFD normalization with a vectorized Arrow UDF, as Spark has no built-in."""

    @arrow_udf("string")
    def nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return nfd(text)


def normalize_name(name: Column | str) -> Column:
    """Strip accents, lowercase, and trim and collapse whitespace."""
    unaccented = regexp_replace(_normalize_nfd(name), r"\p{Mn}+", "")
    return trim(regexp_replace(lower(unaccented), r"\p{IsWhite_Space}+", " "))


def remove_char_at(name: Column, offset: Column) -> Column:
    """Remove the code point at the 0-based ``offset``. An offset past the end is a no-op."""
    return concat(left(name, offset), substr(name, offset + 2))


def club_or_null(team_col: str) -> Column:
    """Return the team name, or null if it is a "no club" placeholder."""
    return when(~col(team_col).isin(*NO_CLUB_VALUES), col(team_col))
