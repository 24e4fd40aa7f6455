"""Strict parsing of string columns into numbers and dates.

Surrounding spaces are ignored and invalid input becomes null. Formats are validated before casting
because Spark's casts also accept tabs, non-ASCII digits and dates with trailing text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

# Reject year 0, which Spark accepts but is not a valid calendar year.
DAY_FIRST_DATE = r" *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-](?!0000)([0-9]{4}) *"
ISO_DATE = r" *(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) *"
_INTEGER = r" *[+-]?[0-9]+ *"
_DECIMAL = r" *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *"

DATE_STYLES = ("missing", "iso", "ambiguous", "day_first", "month_first", "unreadable")


def _if_matches(column: str, pattern: str, value_sql: str) -> str:
    return rf"if({column} RLIKE r'\A{pattern}\z', {value_sql}, NULL)"


def to_integer(column: str) -> Column:
    """Parse an optional sign followed by digits as a 32-bit integer."""
    return expr(_if_matches(column, _INTEGER, f"try_cast({column} AS int)"))


def to_decimal(column: str, target_type: DecimalType) -> Column:
    """Parse a decimal with optional sign, point and exponent, rounding half away from zero."""
    # Spark's cast rejects zeros like 0e50, is slow on 1e-999999999 and throws on 1e2147483647. The
    # mantissa shifts the magnitude by less than the string length, so an extreme exponent alone
    # determines underflow or overflow.
    exponent = f"try_cast(regexp_extract({column}, '[eE]([+-]?[0-9]+)') AS double)"
    sanitized_sql = f"""
        CASE
          WHEN NOT (contains({column}, 'e') OR contains({column}, 'E')) THEN {column}
          WHEN {column} RLIKE '^[ +.0-]+[eE]' THEN '0'
          WHEN -{exponent} > length({column}) + {target_type.scale} THEN '0'
          WHEN {exponent} <= length({column}) + {target_type.precision} THEN {column}
        END
    """
    cast_sql = f"try_cast({sanitized_sql} AS {target_type.simpleString()})"
    return expr(_if_matches(column, _DECIMAL, cast_sql))


def _parse_iso_date(column: str) -> str:
    return _if_matches(column, ISO_DATE, f"try_cast({column} AS date)")


def _parse_year_last_date(column: str, month: int, day: int) -> str:
    """Build SQL to parse a year-last date, given the 1-based positions of its month and day."""
    iso_sql = f"regexp_replace({column}, r'{DAY_FIRST_DATE}', '$3-${month}-${day}')"
    return _if_matches(column, DAY_FIRST_DATE, f"try_cast({iso_sql} AS date)")


def to_date(column: str) -> Column:
    """Parse a valid date with a four-digit year: day-first with ``/``, ``-`` or ``.``, or ISO."""
    return expr(
        f"coalesce({_parse_year_last_date(column, day=1, month=2)}, {_parse_iso_date(column)})"
    )


def convert_to_type(column: str, target_type: DataType) -> Column:
    """Convert a string column to ``target_type``, returning null for unparseable values."""
    match target_type:
        case IntegerType():
            return to_integer(column)
        case DecimalType():
            return to_decimal(column, target_type)
        case DateType():
            return to_date(column)
    raise TypeError(f"No conversion from text to {target_type.simpleString()}")


def classify_date_style(column: str) -> Column:
    """Classify the format of a date string as one of :data:`DATE_STYLES`.

    A date is ambiguous if swapping day and month gives a different valid date, and month-first if
    it is valid only when they are swapped.
    """
    day_first = _parse_year_last_date(column, day=1, month=2)
    month_first = _parse_year_last_date(column, month=1, day=2)
    return expr(f"""
        CASE
          WHEN {column} IS NULL THEN 'missing'
          WHEN {_parse_iso_date(column)} IS NOT NULL THEN 'iso'
          WHEN {day_first} != {month_first} THEN 'ambiguous'
          WHEN {day_first} IS NOT NULL THEN 'day_first'
          WHEN {month_first} IS NOT NULL THEN 'month_first'
          ELSE 'unreadable'
        END
    """)
