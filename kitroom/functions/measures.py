"""Report measures: count, mean age, mean height, maximum market value and earliest signing date.

Groups are first reduced to exact partial aggregates (totals), which can be merged across batches
or cutoffs. Rounding happens only once, when the final measures are computed.
"""

from datetime import date

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

MEASURES = ("qty", "prom_edad", "prom_alt", "max_valor")

# Total name -> (per-player expression, aggregate function used to merge it).
_TOTALS = {
    "qty": ("1", "sum"),
    "years": ("edad", "sum"),
    "centimetres": ("CAST(altura * 100 AS int)", "sum"),
    "top_value": ("valor_mercado", "max"),
    "fecha_min": ("fichado", "min"),
}


def signed_since(cutoff: date | None) -> Column:
    """Match players signed on or after the cutoff. A null signing date or cutoff never matches."""
    return (
        lit(False)
        if cutoff is None
        else F.expr(f"fichado >= DATE '{cutoff.isoformat()}'")
    )


def has_measure_inputs() -> Column:
    """Match players whose age, height and market value are all non-null."""
    return F.expr(
        "edad IS NOT NULL AND altura IS NOT NULL AND valor_mercado IS NOT NULL"
    )


def signing_month() -> Column:
    """Truncate the signing date to the first day of the month."""
    return trunc("fichado", "month")


def player_totals() -> list[Column]:
    """Return the per-player input expression for each total."""
    return [
        F.expr(f"{value_sql} AS {name}") for name, (value_sql, _) in _TOTALS.items()
    ]


def merge_totals(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregate expressions that merge totals over a group or a window."""
    agg_exprs = {
        name: F.expr(f"{agg_fn}({name})") for name, (_, agg_fn) in _TOTALS.items()
    }
    return [
        (expr.over(window) if window else expr).alias(name)
        for name, expr in agg_exprs.items()
    ]


def _rounded_mean(scaled_total: str, places: int) -> Column:
    """Compute the mean to ``places`` decimal places, rounding half away from zero.

    Integer arithmetic avoids double rounding. Decimal division would first round to its own scale,
    which can turn a fraction just below one half into exactly one half.
    """
    total = f"CAST({scaled_total} AS decimal(30, 0))"
    scaled_mean = f"(2 * {total} + if({total} < 0, -qty, qty)) div (2 * qty)"
    return F.expr(f"CAST(({scaled_mean}) * 1e-{places}BD AS decimal(5, {places}))")


def compute_measures() -> list[Column]:
    """Compute :data:`MEASURES` from a row of merged totals."""
    return [
        col("qty"),
        _rounded_mean("years * 10", places=1).alias("prom_edad"),
        _rounded_mean("centimetres", places=2).alias("prom_alt"),
        F.round("top_value").cast("decimal(15, 0)").alias("max_valor"),
    ]
