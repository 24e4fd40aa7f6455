"""Data-quality checks: column rules, primary and foreign keys, and shirt number uniqueness."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from kitroom.functions.rules import (
    NUMBER_RULES,
    PLAYER_RULES,
    ValidationRule,
    violates_any,
)
from kitroom.league import NUMBER_TAKEN_MESSAGE
from kitroom.operators.skew import join_aggregate, semi_join
from kitroom.operators.squads import with_numbers, worn_numbers
from kitroom.schema import PLAYER_COLUMNS


class SharedNumberError(RuntimeError):
    """Raised when a shirt number is not unique within a team."""


def find_violations(
    df: DataFrame,
    key_columns: Sequence[str],
    rules: Sequence[ValidationRule],
    shown_as: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per input row and violated rule, in a single pass without a shuffle.

    ``bad_value`` is the rule's column cast to a string. ``shown_as`` can map a column to a SQL
    expression to report instead.
    """
    shown_as = shown_as or {}
    violations_sql = ", ".join(
        f"""if({rule.broken_if}, named_struct(
              'rule', '{rule.kind}',
              'column_name', '{rule.column}',
              'bad_value', CAST({shown_as.get(rule.column, rule.column)} AS string)), NULL)"""
        for rule in rules
    )
    return (
        df.filter(violates_any(rules))
        .selectExpr(*key_columns, f"inline(array({violations_sql}))")
        .filter(isnotnull("rule"))
    )


def flag_duplicate_names(
    df: DataFrame, players: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Flag incoming rows that duplicate the name primary key. Null names are never flagged.

    Adds ``is_stored`` (the name is in ``players``), ``is_repeat`` (an earlier row has it) and
    ``is_contested`` (it is already stored or appears more than once).
    """
    sort_key = struct(*order) if len(order) > 1 else col(*order)
    stored_names = semi_join(players.select("nombre"), df, "nombre").withColumn(
        "_stored", lit(True)
    )
    duplicate_names = (
        df.filter(isnotnull("nombre"))
        .groupBy("nombre")
        .agg(F.min(sort_key).alias("_first"), count("*").alias("_claims"))
        .join(stored_names, "nombre", "left")
        .filter("_stored OR _claims > 1")
    )
    return join_aggregate(df, duplicate_names, "nombre").select(
        *df.columns,
        isnotnull("_stored").alias("is_stored"),
        (sort_key > col("_first")).eqNullSafe(True).alias("is_repeat"),
        isnotnull("_first").alias("is_contested"),
    )


def find_duplicate_names(inserts: DataFrame, players: DataFrame) -> DataFrame:
    """Return inserts that repeat a stored or earlier name, flagging exact duplicates."""
    values = struct(*(column for column in PLAYER_COLUMNS if column != "nombre"))
    is_stored = isnotnull("stored")
    incoming = inserts.filter(isnotnull("nombre")).select(
        "seq", "nombre", values.alias("values")
    )
    originals = (
        incoming.groupBy("nombre")
        .agg(
            F.min("seq").alias("first_seq"),
            min_by("values", "seq").alias("first"),
            count("*").alias("claims"),
        )
        .join(players.select("nombre", values.alias("stored")), "nombre", "left")
        .filter(is_stored | (col("claims") > 1))
    )
    return (
        join_aggregate(incoming, originals, "nombre", how="inner")
        .filter(is_stored | (col("seq") > col("first_seq")))
        .select(
            "seq",
            "nombre",
            when(is_stored, "stored").otherwise("feed").alias("clash"),
            when(~is_stored, col("first_seq")).alias("first_seq"),
            col("values").eqNullSafe(coalesce("stored", "first")).alias("identical"),
        )
    )


def find_unknown_names(
    df: DataFrame, name_column: str, players: DataFrame, *group: str
) -> DataFrame:
    """Count rows per ``group`` for each non-null name that has no match in ``players``."""
    return (
        df.filter(isnotnull(name_column))
        .groupBy(*group, name_column)
        .agg(count("*").alias("n_rows"))
        .join(
            players.select(col("nombre").alias(name_column)), name_column, "left_anti"
        )
        .select(*group, name_column, "n_rows")
    )


def find_shared_numbers(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Return shirt numbers duplicated within a team, with their earliest and latest holders."""
    return (
        with_numbers(players.filter(isnotnull("equipo")), numbers, "inner")
        .groupBy("equipo", "dorsal")
        .agg(
            count("*").alias("holders"),
            min_by("nombre", "seq").alias("first_holder"),
            max_by("nombre", "seq").alias("last_holder"),
        )
        .filter(col("holders") > 1)
    )


def count_registry_violations(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Count constraint violations in the stored rows by table, rule and column.

    For a duplicate key, or a duplicate number within a team, all rows but one are counted.
    """

    def check_rules(
        table: str, df: DataFrame, rules: Sequence[ValidationRule]
    ) -> DataFrame:
        return find_violations(df, [], rules).select(
            lit(table), "rule", "column_name", lit(1)
        )

    def count_duplicates(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.dropna(subset=keys).groupBy(*keys).agg((count("*") - 1).alias("n_rows"))
        )

    assigned_numbers = worn_numbers(players, numbers)
    key_violations = {
        ("players", "primary_key", "nombre"): count_duplicates(players, "nombre"),
        ("shirt_numbers", "primary_key", "jugador"): count_duplicates(
            numbers, "jugador"
        ),
        ("shirt_numbers", "foreign_key", "jugador"): find_unknown_names(
            numbers, "jugador", players
        ),
        ("shirt_numbers", "taken", "dorsal"): count_duplicates(
            assigned_numbers, "equipo", "dorsal"
        ),
    }
    violation_dfs = [
        check_rules("players", players, PLAYER_RULES),
        check_rules("shirt_numbers", numbers, NUMBER_RULES),
        *(
            df.select(*map(lit, labels), "n_rows")
            for labels, df in key_violations.items()
        ),
    ]
    return (
        reduce(DataFrame.union, violation_dfs)
        .toDF("table_name", "rule", "column_name", "n_rows")
        .filter(col("n_rows") > 0)
        .groupBy("table_name", "rule", "column_name")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def require_no_shared_numbers(players: DataFrame, numbers: DataFrame) -> None:
    """Raise :class:`SharedNumberError` if any teammates share a shirt number."""
    for conflict in (
        find_shared_numbers(players, numbers).select("dorsal", "equipo").take(1)
    ):
        raise SharedNumberError(
            NUMBER_TAKEN_MESSAGE % (conflict.dorsal, conflict.equipo)
        )
