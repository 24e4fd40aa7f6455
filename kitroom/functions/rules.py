"""Column validation rules that each row must pass before it is stored."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from kitroom.league import FEET, POSITIONS, SHIRT_NUMBERS


class ValidationRule(NamedTuple):
    """A constraint of a given ``kind`` on a ``column``, with a SQL predicate matching violations.

    A null predicate result counts as passing, so a null value only violates ``not_null``.
    """

    kind: str
    column: str
    broken_if: str


def required(column: str) -> ValidationRule:
    """Require the column to be non-null."""
    return ValidationRule("not_null", column, f"{column} IS NULL")


def one_of(column: str, values: Sequence[str]) -> ValidationRule:
    """Require the column to exactly match one of ``values``."""
    return ValidationRule(
        "domain", column, f"{column} NOT IN ({', '.join(map(repr, values))})"
    )


def in_range(column: str, *bounds: str) -> ValidationRule:
    """Require the column to satisfy all bounds, each a SQL comparison such as ``"> 0"``."""
    return ValidationRule(
        "range",
        column,
        f"NOT ({' AND '.join(f'{column} {bound}' for bound in bounds)})",
    )


PLAYER_RULES = (
    required("nombre"),
    required("posicion"),
    one_of("posicion", POSITIONS),
    required("edad"),
    in_range("edad", "> 0", "< 100"),
    in_range("altura", "> 0", "< 3"),
    one_of("pie", FEET),
    in_range("valor_mercado", ">= 0"),
)

NUMBER_RULES = (
    required("jugador"),
    required("dorsal"),
    in_range("dorsal", f">= {SHIRT_NUMBERS[0]}", f"<= {SHIRT_NUMBERS[-1]}"),
)


def violates_any(rules: Iterable[ValidationRule], kind: str | None = None) -> Column:
    """Return whether the row violates any rule, optionally filtered by ``kind``. Never null."""
    violation_sql = " OR ".join(
        f"({rule.broken_if})" for rule in rules if kind in (None, rule.kind)
    )
    return expr(f"({violation_sql}) IS TRUE")
