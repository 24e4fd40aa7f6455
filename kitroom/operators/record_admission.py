"""Accept or reject individual roster file records within a single load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from kitroom.functions.csv_fields import split_fields
from kitroom.functions.rules import PLAYER_RULES, ValidationRule
from kitroom.operators.allocation import allocate
from kitroom.operators.records import (
    CONVERTED_COLUMNS,
    RECORD_ORDER,
    RECORD_LOCATION_COLUMNS,
)
from kitroom.operators.validation import find_violations, flag_duplicate_names
from kitroom.schema import PLAYER_COLUMNS


def compute_record_outcomes(
    records: DataFrame,
    players: DataFrame,
    held_numbers: DataFrame,
    dedup_filter: Column,
) -> DataFrame:
    """Add ``outcome``, ``is_duplicate`` and, for accepted records, ``dorsal``.

    Args:
        records: validated records, from ``records.check_lines``.
        players: the stored players.
        held_numbers: the numbers already in use in each team.
        dedup_filter: selects the records that make later records with the same name duplicates.
    """
    is_duplicate = expr("is_stored OR is_repeat")
    flagged = flag_duplicate_names(records.filter(dedup_filter), players, RECORD_ORDER)
    allocated = allocate(
        flagged, RECORD_ORDER, held_numbers, eligible=isnull("defect") & ~is_duplicate
    )
    results = allocated.select(
        *RECORD_ORDER, is_duplicate.alias("is_duplicate"), "dorsal"
    )
    outcome = (
        when(isnotnull("defect"), col("defect"))
        .when(col("is_duplicate"), "duplicate")
        .when(isnull("dorsal"), "no_number")
        .otherwise("stored")
    )
    return records.join(results, list(RECORD_ORDER), "left").withColumn(
        "outcome", outcome
    )


def find_record_violations(outcomes: DataFrame) -> DataFrame:
    """Return every rule violation of each rejected record, with the offending raw value."""
    column_rules = [
        rule._replace(
            broken_if=f"NOT malformed AND NOT array_contains(failed, '{rule.column}')"
            f" AND ({rule.broken_if})"
        )
        for rule in PLAYER_RULES
    ]
    rules = [
        ValidationRule("malformed", "line", "malformed"),
        *(
            ValidationRule("type", name, f"array_contains(failed, '{name}')")
            for name in CONVERTED_COLUMNS
        ),
        *column_rules,
        ValidationRule("primary_key", "nombre", "is_duplicate"),
        ValidationRule("no_number", "dorsal", "outcome = 'no_number'"),
    ]
    rejected = outcomes.filter(col("outcome") != "stored").withColumn(
        "fields", split_fields("line")
    )
    raw_value_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(PLAYER_COLUMNS)
    }
    return find_violations(
        rejected, RECORD_LOCATION_COLUMNS, rules, shown_as=raw_value_exprs
    )
