"""Parse roster file lines into validated player records. Every parsing step is row-wise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, count_if, expr, greatest, size, when
from pyspark.sql.types import StringType

from kitroom.functions.conversion import (
    DATE_STYLES,
    convert_to_type,
    classify_date_style,
)
from kitroom.functions.csv_fields import split_fields
from kitroom.functions.rules import PLAYER_RULES, violates_any
from kitroom.schema import PLAYER_COLUMNS, PLAYER_TYPES

# Each time a file is processed counts as an attempt. Attempts are numbered sequentially.
RECORD_ORDER = ("attempt", "line_no")
RECORD_LOCATION_COLUMNS = ("file_name", "file_id", "line_no")
HEADER_LINE = 1

CONVERTED_COLUMNS = tuple(
    name for name, dtype in PLAYER_TYPES.items() if dtype != StringType()
)


def is_record() -> Column:
    """Return a predicate that excludes header lines and empty lines."""
    return expr(f"line_no != {HEADER_LINE} AND line != ''")


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the nine player columns as strings and a ``malformed`` flag. If set, all nine are null."""
    return (
        lines.withColumn("_fields", split_fields("line"))
        .withColumn("malformed", ~array_size("_fields").eqNullSafe(len(PLAYER_COLUMNS)))
        .withColumn("_fields", when(~col("malformed"), col("_fields")))
        .selectExpr(
            *lines.columns,
            *(
                f"get(_fields, {index}) AS {name}"
                for index, name in enumerate(PLAYER_COLUMNS)
            ),
            "malformed",
        )
    )


def convert_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`split_lines` and cast the fields. ``failed`` lists those that failed to cast."""
    converted = split_lines(lines).withColumns(
        {
            f"_{name}": convert_to_type(name, PLAYER_TYPES[name])
            for name in CONVERTED_COLUMNS
        }
    )
    failures_sql = ", ".join(
        f"if({name} IS NOT NULL AND _{name} IS NULL, '{name}', '')"
        for name in CONVERTED_COLUMNS
    )
    return converted.selectExpr(
        *lines.columns,
        *(
            f"_{name} AS {name}" if name in CONVERTED_COLUMNS else name
            for name in PLAYER_COLUMNS
        ),
        "malformed",
        f"array_remove(array({failures_sql}), '') AS failed",
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`convert_lines` and add ``defect``: the error category, or null if valid."""
    defect = (
        when(col("malformed"), "malformed")
        .when(size("failed") > 0, "bad_type")
        .when(violates_any(PLAYER_RULES), "invalid")
    )
    return convert_lines(lines).withColumn("defect", defect)


def count_date_formats(lines: DataFrame) -> DataFrame:
    """Count the well-formed records in each file by signing date format."""
    date_style = when(~col("malformed"), classify_date_style("fichado"))
    return (
        split_lines(lines.filter(is_record()))
        .select("file_id", date_style.alias("style"))
        .groupBy("file_id")
        .agg(*(count_if(col("style") == name).alias(name) for name in DATE_STYLES))
        .filter(greatest(*DATE_STYLES) > 0)
    )
