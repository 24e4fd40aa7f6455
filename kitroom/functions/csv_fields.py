"""Parsing of roster CSV lines into fields.

Roster files allow a quoted segment anywhere in a field and distinguish null (an empty field) from
the empty string (``""``). Spark's CSV reader supports neither, so lines are parsed with regular
expressions instead. Lines and fields without quotes take a fast path that skips them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_TERMINATED_FIELD = r'\G((?:[^;"]++|"[^"]*+")*+);'
_QUOTED_SEGMENT = r'"((?:[^"]++|"")*+)"'


def split_fields(line_col: str) -> Column:
    """Split a line into unquoted fields, returning null for unbalanced quotes or invalid UTF-8."""
    raw_fields_sql = f"""
        CASE
          WHEN NOT is_valid_utf8({line_col}) THEN NULL
          WHEN NOT contains({line_col}, '"') THEN split({line_col}, ';')
          WHEN regexp_count({line_col}, '"') % 2 = 0
            THEN regexp_extract_all({line_col} || ';', r'{_TERMINATED_FIELD}')
        END
    """
    unquote_sql = f"""
        CASE
          WHEN contains(field, '"')
            THEN replace(regexp_replace(field, r'{_QUOTED_SEGMENT}', '$1'), '""', '"')
          WHEN field != '' THEN field
        END
    """
    return expr(f"transform({raw_fields_sql}, field -> {unquote_sql})")
