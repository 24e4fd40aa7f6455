"""Determine which roster files to load, given that each loads atomically and in delivery order.

A file's outcome depends on earlier files only through shared player names and the shirt numbers of
teams that could exceed capacity. Records are therefore aggregated into per-file *claims* on those
resources, and all files are evaluated together, iteratively:

* a file is rejected if it exceeds capacity counting only the earlier files known to load;
* a file is loaded if it fits even counting every earlier file that is not yet rejected.

Each iteration resolves at least the earliest pending file, and usually nearly all of them. The
capacity used by loaded files is then deducted, and the next iteration processes only the claims of
files that are still pending.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from kitroom.functions.number_sets import count_free, free_in_pool
from kitroom.functions.positions import get_position_pool
from kitroom.league import FALLBACK_NUMBERS, NO_POOL
from kitroom.operators.records import RECORD_ORDER
from kitroom.operators.skew import broadcast_if_small, forget_partitioning, semi_join
from kitroom.schema import PLAYER_COLUMNS
from kitroom.scratch import materialize, materialize_with_metrics, release

LOADED = "loaded"
BAD_RECORD = "bad_record"
DUPLICATE = "duplicate"
NO_NUMBER = "no_number"

# A claim is a file's request for `wanted` units of a `subject` (a player name or a team). It uses
# its own pool's capacity first, then the `spare` capacity shared by all pools of the subject.
_CLAIM_COLUMNS = ("attempt", "refusal", "subject", "pool", "wanted", "in_pool", "spare")


def file_outcomes(records: DataFrame, players: DataFrame, held: DataFrame) -> DataFrame:
    """Return ``records``, ``last_line``, ``outcome`` and any rejection ``cause`` per ``attempt``.

    Args:
        records: all records in the files, from ``records.check_lines``.
        players: the existing players.
        held: the shirt numbers already assigned in each team.
    """
    defect = when(isnotnull("defect"), struct("line_no", "defect"))
    files = materialize(
        records.groupBy("attempt").agg(
            count("*").alias("records"),
            F.max("line_no").alias("last_line"),
            F.min(defect).alias("first_bad"),
        )
    )
    is_valid = isnull("first_bad")
    records = select_file_records(files.filter(is_valid), records)
    claims = _build_name_claims(records, players).unionByName(
        _build_number_claims(records, held)
    )
    error_message = format_string(
        "line %d: %s", "first_bad.line_no", "first_bad.defect"
    )
    return files.join(_resolve_claims(claims), "attempt", "left").select(
        "attempt",
        "records",
        "last_line",
        coalesce(when(~is_valid, BAD_RECORD), "outcome", lit(LOADED)).alias("outcome"),
        when(is_valid, col("cause")).otherwise(error_message).alias("cause"),
    )


def select_file_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Select the ordering and player columns of records whose file is in materialized ``files``."""
    matched = records.join(
        broadcast_if_small(files.select("attempt")), "attempt", "left_semi"
    )
    return forget_partitioning(matched.selectExpr(*RECORD_ORDER, *PLAYER_COLUMNS))


def _build_name_claims(records: DataFrame, players: DataFrame) -> DataFrame:
    """Build name claims. A name has no pool capacity and one spare unit, or zero if it exists."""
    existing = semi_join(players.select("nombre"), records, "nombre").withColumn(
        "spare", lit(0)
    )
    return (
        records.groupBy("nombre", "attempt")
        .agg(count("*").alias("wanted"))
        .selectExpr("*", "sum(wanted) OVER (PARTITION BY nombre) AS demand")
        .join(existing, "nombre", "left")
        .fillna({"spare": 1})
        .filter("demand > spare")
        .withColumns(
            {"refusal": lit(DUPLICATE), "pool": lit(NO_POOL), "in_pool": lit(0)}
        )
        .withColumnRenamed("nombre", "subject")
        .selectExpr(*_CLAIM_COLUMNS)
    )


def _build_number_claims(records: DataFrame, held: DataFrame) -> DataFrame:
    """Build shirt number claims. A team's spare capacity is its count of free fallback numbers."""
    capacity = held.withColumn("spare", count_free(FALLBACK_NUMBERS))
    return (
        records.filter(isnotnull("equipo"))
        .groupBy("equipo", get_position_pool("posicion").alias("pool"), "attempt")
        .agg(count("*").alias("wanted"))
        .selectExpr("*", "sum(wanted) OVER (PARTITION BY equipo) AS demand")
        .join(capacity, "equipo", "left")
        .fillna({"spare": len(FALLBACK_NUMBERS)})
        .filter("demand > spare")
        .withColumns({"refusal": lit(NO_NUMBER), "in_pool": size(free_in_pool("pool"))})
        .withColumnRenamed("equipo", "subject")
        .selectExpr(*_CLAIM_COLUMNS)
    )


def _resolve_claims(claims: DataFrame) -> DataFrame:
    claims = _repartition_by_subject(
        claims.selectExpr("*", "string(NULL) AS full_team")
    )
    resolved, to_release = [], []
    while True:
        shortages = materialize(_flag_shortages(claims))
        release(*to_release)
        to_release = [shortages]
        decisions, metrics = materialize_with_metrics(
            _decide_file_outcomes(shortages), open=count_if("is_open")
        )
        resolved.append(decisions.filter("NOT is_open"))
        if not metrics["open"]:
            release(shortages)
            return reduce(DataFrame.unionByName, resolved)
        claims = _get_pending_claims(
            shortages.selectExpr(*_CLAIM_COLUMNS).join(decisions, "attempt")
        )


def _repartition_by_subject(claims: DataFrame) -> DataFrame:
    """Repartition so that all window functions in an iteration share one shuffle."""
    return claims.repartition("refusal", "subject")


def _get_pending_claims(claim_outcomes: DataFrame) -> DataFrame:
    """Return claims that can still affect an outcome, deducting the capacity used by loaded files.

    A file loads only if it leaves enough for earlier pending files, so its usage can be deducted
    for all files. The exception is a file already short of numbers, which can lose its names only
    to earlier files.
    """
    is_loaded = f"outcome = '{LOADED}'"
    subject_window = "PARTITION BY refusal, subject"
    is_pending = f"is_open AND (outcome IS NULL OR refusal = '{DUPLICATE}')"
    pool_window = f"{subject_window}, pool"
    return (
        _repartition_by_subject(claim_outcomes.filter(f"{is_loaded} OR {is_pending}"))
        .selectExpr(
            "*",
            f"sum(if({is_loaded}, wanted, 0)) OVER ({pool_window}) AS taken",
            f"attempt = min(attempt) OVER ({pool_window}) AS stands_for_pool",
        )
        .selectExpr(
            "*",
            f"sum(if(stands_for_pool, greatest(taken - in_pool, 0), 0)) OVER ({subject_window}) AS spent",
            f"min(if({is_loaded}, attempt, NULL)) OVER ({subject_window}) AS first_taker",
        )
        .filter("is_open")
        .withColumns(
            {
                "in_pool": expr("greatest(in_pool - taken, 0)"),
                "spare": expr(
                    "spare - if(outcome IS NULL OR attempt > first_taker, spent, 0)"
                ),
            }
        )
        .selectExpr(*_CLAIM_COLUMNS, "cause AS full_team")
    )


def _decide_file_outcomes(shortages: DataFrame) -> DataFrame:
    """Compute each file's outcome for one iteration.

    A file short of numbers stays pending while it could still be rejected as a duplicate.
    """
    full_team_sql = f"min(subject) FILTER (WHERE surely AND refusal = '{NO_NUMBER}')"
    file_conflicts = shortages.groupBy("attempt").agg(
        expr(
            f"min(subject) FILTER (WHERE surely AND refusal = '{DUPLICATE}') AS lost_name"
        ),
        expr(f"coalesce(min(full_team), {full_team_sql}) AS full_team"),
        expr(f"any(perhaps AND refusal = '{DUPLICATE}') AS may_lose_name"),
        expr("any(perhaps) AS may_fall_short"),
    )
    return file_conflicts.selectExpr(
        "attempt",
        f"""CASE
              WHEN lost_name IS NOT NULL THEN '{DUPLICATE}'
              WHEN full_team IS NOT NULL THEN '{NO_NUMBER}'
              WHEN NOT may_fall_short THEN '{LOADED}'
            END AS outcome""",
        "coalesce(lost_name, full_team) AS cause",
        "lost_name IS NULL AND if(full_team IS NULL, may_fall_short, may_lose_name) AS is_open",
    )


def _flag_shortages(claims: DataFrame) -> DataFrame:
    """Flag claims that fail alone (``surely``) or if all earlier viable files load (``perhaps``)."""
    is_viable = "full_team IS NULL"
    file_window = "PARTITION BY refusal, subject ORDER BY attempt"
    prior_demand = f"""
        sum(if({is_viable}, wanted, 0)) OVER (
          PARTITION BY refusal, subject, pool ORDER BY attempt
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """
    viable_overflow = f"sum(if({is_viable}, at_most, 0)) OVER ({file_window} RANGE UNBOUNDED PRECEDING)"
    rejected_file_overflow = (
        f"sum(if({is_viable}, 0, at_most)) OVER ({file_window} RANGE CURRENT ROW)"
    )
    return claims.selectExpr(
        "*",
        "greatest(wanted - in_pool, 0) AS at_least",
        f"greatest(wanted - greatest(in_pool - nvl({prior_demand}, 0), 0), 0) AS at_most",
    ).selectExpr(
        *claims.columns,
        f"at_least > 0 AND sum(at_least) OVER ({file_window} RANGE CURRENT ROW) > spare AS surely",
        f"at_most > 0 AND {viable_overflow} + {rejected_file_overflow} > spare AS perhaps",
    )
