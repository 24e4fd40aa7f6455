"""Estimate market value and dominant foot from the other player columns.

Both models are cross-fitted. Each player is assigned to a fold by a hash of the name and estimated
from the other folds only, so every estimate is out-of-fold. The models consist of grouped counts
and integer sums, so all folds are fitted in the same passes and the result does not depend on how
the rows are partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expm1,
    get,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
    rint,
    struct,
    when,
    width_bucket,
    xxhash64,
    zeroifnull,
)

from kitroom.league import FEET, POSITIONS
from kitroom.scratch import materialize

FOLDS = range(5)

# Residuals are scaled by this factor and summed as integers.
_FIXED_POINT_SCALE = 10_000
# Pseudo-count: an effect is shrunk as if its group had this many extra players with zero residual.
_SHRINKAGE = 2.0


def _assign_fold() -> Column:
    return pmod(xxhash64("nombre"), lit(len(FOLDS))).cast("int")


def _encode_position() -> Column:
    """Encode known positions as 1 to 16, and any other position as 0."""
    return zeroifnull(array_position(lit(list(POSITIONS)), col("posicion")))


def _bucketize(column: str, low: float, high: float, num_buckets: int) -> Column:
    """Bin a column into equal-width buckets plus underflow and overflow. Nulls map to -1."""
    return coalesce(width_bucket(column, lit(low), lit(high), num_buckets), lit(-1))


def _log_value() -> Column:
    return when(col("valor_mercado") >= 0, log1p("valor_mercado"))


def estimate_values(players: DataFrame) -> DataFrame:
    """Return an ``estimate`` of ``valor_mercado`` for each player.

    The log value is modelled as an intercept plus age, position and team effects. Each effect is
    the shrunken mean of the residuals left by the preceding effects.
    """
    bounded_factors = {
        "everyone": lit(0),
        "age": _bucketize("edad", 16, 40, 12),
        "position": _encode_position(),
    }
    factors = {**bounded_factors, "team": xxhash64("equipo")}
    df = materialize(
        players.select(
            "nombre",
            "valor_mercado",
            _assign_fold().alias("fold"),
            _log_value().alias("target"),
            *(expr.alias(name) for name, expr in factors.items()),
        )
    )
    fit_cols = [f"fit_{fold}" for fold in FOLDS]
    df = df.withColumns(dict.fromkeys(fit_cols, lit(0.0)))
    for factor in factors:
        effects = array(
            *(_estimate_effect(fit_col, fold) for fold, fit_col in enumerate(fit_cols))
        )
        level_effects = materialize(df.groupBy(factor).agg(effects.alias("effects")))
        if factor in bounded_factors:
            level_effects = broadcast(level_effects)
        updated_fits = {
            fit_col: col(fit_col) + zeroifnull(get("effects", fold))
            for fold, fit_col in enumerate(fit_cols)
        }
        df = (
            df.join(level_effects, factor, "left")
            .withColumns(updated_fits)
            .drop("effects")
        )
    estimate = greatest(expm1(get(array(*fit_cols), "fold")), lit(0.0))
    return df.select("nombre", "valor_mercado", estimate.alias("estimate"))


def _estimate_effect(fit_col: str, held_out_fold: int) -> Column:
    residual = rint((col("target") - col(fit_col)) * _FIXED_POINT_SCALE).cast("long")
    train_residual = when(col("fold") != held_out_fold, residual)
    return (
        F.sum(train_residual)
        / (F.count(train_residual) + _SHRINKAGE)
        / _FIXED_POINT_SCALE
    )


def evaluate_value_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the estimates and of a median baseline."""
    labelled = estimates.filter(_log_value().isNotNull())
    (median,) = labelled.agg(percentile_approx(_log_value(), 0.5)).first()
    return labelled.agg(
        F.count("*").alias("players"),
        avg(F.abs(log1p("estimate") - _log_value())).alias("held_out_error"),
        avg(F.abs(lit(median) - _log_value())).alias("median_error"),
    )


def estimate_feet(players: DataFrame) -> DataFrame:
    """Return each player's most likely foot as ``predicted`` and its probability as ``confidence``.

    Uses naive Bayes on position, age and height. Each feature has a fixed number of levels, so the
    model is a few hundred rows regardless of input size and is broadcast.
    """
    features = {
        "everyone": lit(0).cast("long"),
        "position": _encode_position(),
        "age": _bucketize("edad", 22, 30, 1),
        "height": _bucketize("altura", 1.77, 1.87, 1),
    }
    df = players.select(
        "nombre",
        "pie",
        _assign_fold().alias("fold"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    model = materialize(_compute_foot_log_probabilities(df, list(features)))
    for feature in features:
        log_probs = model.filter(col("feature") == feature).select(
            "fold",
            col("level").alias(feature),
            col("log_shares").alias(f"given_{feature}"),
        )
        df = df.join(broadcast(log_probs), ["fold", feature])

    def score_foot(foot_index: int) -> Column:
        log_prior, *log_conditionals = (
            get(f"given_{feature}", foot_index) for feature in features
        )
        return exp(
            sum((log_prob - log_prior for log_prob in log_conditionals), log_prior)
        )

    best = greatest(*(struct(col(f).alias("odds"), lit(f).alias("foot")) for f in FEET))
    return df.withColumns(
        {foot: score_foot(index) for index, foot in enumerate(FEET)}
    ).select(
        "nombre",
        "pie",
        best["foot"].alias("predicted"),
        greatest(best["odds"] / sum(map(col, FEET)), lit(1 / len(FEET))).alias(
            "confidence"
        ),
    )


def _compute_foot_log_probabilities(df: DataFrame, features: list[str]) -> DataFrame:
    """Compute each foot's smoothed out-of-fold log probability per fold, feature and level."""
    in_training = col("own_fold") != col("fold")
    counts = [
        F.sum(when(in_training & (col("pie") == foot), col("count")).otherwise(0)) + 1
        for foot in FEET
    ]
    return (
        df.groupBy(col("fold").alias("own_fold"), "pie", *features)
        .count()
        .unpivot(["own_fold", "pie", "count"], features, "feature", "level")
        .withColumn("fold", explode(lit(list(FOLDS))))
        .groupBy("fold", "feature", "level")
        .agg(array(*(log(count / sum(counts)) for count in counts)).alias("log_shares"))
    )


def evaluate_foot_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the accuracy of the predictions and of a majority-class baseline on known feet."""
    return (
        estimates.filter(col("pie").isin(*FEET))
        .groupBy("pie")
        .agg(
            F.count("*").alias("n"),
            count_if(col("pie") == col("predicted")).alias("right"),
        )
        .agg(
            zeroifnull(F.sum("n")).alias("players"),
            (F.sum("right") / F.sum("n")).alias("held_out_accuracy"),
            (F.max("n") / F.sum("n")).alias("most_common_share"),
        )
    )
