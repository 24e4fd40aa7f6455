"""Weighted PageRank with a guaranteed relative error bound for every node.

Scores are proportional to the solution of ``x = 1 + A x``, where ``A`` is the damped transition
matrix. One *step* applies that equation twice. If a step changes every ``x`` by between
``low <= 0`` and ``high >= 0``, each is within the factors ``1 - high`` and ``1 - low`` of the
solution, which gives an exact convergence criterion.

Steps run in blocks. The next block starts from the linear combination of iterates with the
smallest residual (reduced-rank extrapolation), which can save more than half of the steps.

The edges are partitioned once. The scores are broadcast if they fit the session's threshold and
shuffled otherwise, with high-degree nodes salted across buckets (``lanes``) to mitigate skew.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from kitroom.operators.skew import anti_join
from kitroom.scratch import materialize, release
from kitroom.session import get_broadcast_threshold, get_max_group_rows

_BLOCK_STEPS = range(6)
_ITERATE_COLUMNS = [f"x{step + 1}" for step in _BLOCK_STEPS]
_DELTA_EXPRS = [f"(x{step + 1} - x{step})" for step in _BLOCK_STEPS]
_BYTES_PER_SCORE = 24


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the ``score`` of every ``node`` from distinct edges ``(origin, target, weight)``.

    Every node must also have a self-loop with weight 0, which contributes no score.
    """
    spark = edges.sparkSession
    nodes = materialize(
        edges.groupBy(col("origin").alias("node"))
        .agg(
            F.sum("weight").alias("outflow"),
            ceil(count("*") / get_max_group_rows(spark)).alias("lanes"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    node_count, max_salt_buckets = nodes.agg(count("*"), F.max("lanes")).first()
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    use_broadcast = node_count * _BYTES_PER_SCORE <= get_broadcast_threshold(spark)
    # Without salting, each propagation leaves the scores already partitioned for the next join.
    join_keys = ["id", "lane"] if max_salt_buckets > 1 else ["id"]
    partition_keys = ["to_id"] if use_broadcast else join_keys
    all_transitions = materialize(_build_transitions(edges, nodes, damping))
    transitions = (
        _drop_redundant_self_loops(all_transitions)
        .repartition(*partition_keys)
        .persist()
    )
    previous_block = []
    try:
        scores, error = nodes.select("id", "lanes", lit(1.0).alias("x")), float("inf")
        while error > tolerance:
            iterates = [scores]
            for _ in _BLOCK_STEPS:
                half_step = _propagate_scores(
                    transitions, iterates[-1], join_keys, use_broadcast
                )
                iterates.append(
                    materialize(
                        _propagate_scores(
                            transitions, half_step, join_keys, use_broadcast
                        )
                    )
                )
            block = materialize(_combine_iterates(iterates))
            release(*iterates, *previous_block)
            (scores, error), previous_block = _extrapolate(block), [block]
    finally:
        transitions.unpersist()
        release(all_transitions)
    (total,) = scores.agg(F.sum("x")).first()
    return nodes.join(scores, "id").select("node", (col("x") / total).alias("score"))


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return edges from ``id`` to ``to_id`` with their salt and damped transition probability."""
    targets = nodes.selectExpr("node AS target", "id AS to_id", "lanes AS to_lanes")
    return (
        edges.join(nodes.withColumnRenamed("node", "origin"), "origin")
        .join(targets, "target")
        .select(
            "id",
            (pmod(xxhash64("to_id"), "lanes") + 1).alias("lane"),
            "to_id",
            "to_lanes",
            (damping * zeroifnull(try_divide("weight", "outflow"))).alias("share"),
        )
    )


def _drop_redundant_self_loops(transitions: DataFrame) -> DataFrame:
    """Drop zero-weight edges whose target is already kept in the scores by a weighted edge."""
    weighted = transitions.filter("share != 0")
    return weighted.unionByName(
        anti_join(transitions.filter("share = 0"), weighted, "to_id")
    )


def _propagate_scores(
    transitions: DataFrame, scores: DataFrame, join_keys: list[str], use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        contributions = transitions.join(broadcast(scores), "id")
    else:
        salted_scores = scores.selectExpr("*", "explode(sequence(1, lanes)) AS lane")
        contributions = transitions.join(salted_scores.hint("shuffle_hash"), join_keys)
    return contributions.groupBy(expr("to_id AS id")).agg(
        expr("max(to_lanes) AS lanes"), expr("1 + sum(share * x) AS x")
    )


def _combine_iterates(iterates: Sequence[DataFrame]) -> DataFrame:
    """Pivot the iterates into one row per node, with columns ``x0``, ``x1`` and so on."""
    labelled = (
        scores.withColumn("step", lit(step)) for step, scores in enumerate(iterates)
    )
    columns = (
        expr(f"max(x) FILTER (WHERE step = {n}) AS x{n}") for n in range(len(iterates))
    )
    return reduce(DataFrame.unionByName, labelled).groupBy("id", "lanes").agg(*columns)


def _weighted_sum_sql(weights: np.ndarray, terms: Sequence[str]) -> str:
    return " + ".join(f"{weight:.17e} * {term}" for weight, term in zip(weights, terms))


def _solve_extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the L2 norm of the combined deltas."""
    pairs = list(combinations_with_replacement(_BLOCK_STEPS, 2))
    products = iterates.selectExpr(
        *(f"sum({_DELTA_EXPRS[i]} * {_DELTA_EXPRS[j]})" for i, j in pairs)
    )
    gram = np.zeros((len(_BLOCK_STEPS), len(_BLOCK_STEPS)))
    for (i, j), product in zip(pairs, products.first()):
        gram[i, j] = gram[j, i] = product
    ridge = 1e-13 * (gram.trace() or 1.0) * np.eye(len(_BLOCK_STEPS))
    weights = np.linalg.solve(gram + ridge, np.ones(len(_BLOCK_STEPS)))
    return weights / weights.sum()


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return the next block's initial scores and a bound on their relative error once normalized.

    The last iterate is also a candidate because, unlike extrapolation, it always makes progress.
    """
    candidate_weights = [
        _solve_extrapolation_weights(iterates),
        np.eye(len(_BLOCK_STEPS))[-1],
    ]
    residuals = [
        expr(_weighted_sum_sql(weights, _DELTA_EXPRS)) for weights in candidate_weights
    ]
    residual_stats = iterates.agg(
        *(
            struct(F.sum(F.abs(residual)), F.min(residual), F.max(residual))
            for residual in residuals
        )
    ).first()
    (_, low, high), weights = min(
        zip(residual_stats, candidate_weights), key=lambda pair: pair[0]
    )
    error = (
        (max(high, 0.0) - min(low, 0.0)) / (1.0 - max(high, 0.0))
        if high < 1
        else float("inf")
    )
    return (
        iterates.selectExpr(
            "id", "lanes", f"{_weighted_sum_sql(weights, _ITERATE_COLUMNS)} AS x"
        ),
        error,
    )
