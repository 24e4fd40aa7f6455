"""Test triplet mining against a full sort, and Strassen's algorithm against standard matmul."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from kitroom.llm.hard_negatives import MiningConfig, TilingConfig, mine_hard_negatives
from kitroom.llm.jobs import hard_negative_report
from kitroom.llm.strassen import inner_products
from tests.llm.corpora import MANY_TASKS_CONF, sample_table
from tests.support import SEED, assert_same_rows, make_df, rows_of, sample_dir, settings

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def takes_part(row):
    if None in (row["vec_id"], row["label"], row["embedding"]):
        return False
    return all(x is not None and math.isfinite(x) for x in row["embedding"])


def brute_force_hard_negatives(vectors, anchor_stride, config=MiningConfig()):
    rows = [
        (
            row["vec_id"],
            row["label"],
            [math.floor(config.scale * x) for x in row["embedding"]],
        )
        for row in filter(takes_part, vectors)
    ]
    min_pct, max_pct = config.window
    for anchor_id, anchor_label, anchor_vector in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in rows
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        positives = [
            (score, vec_id)
            for score, vec_id, label in scored
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (score, vec_id) for score, vec_id, label in scored if label != anchor_label
        ]
        for positive_score, positive_id in positives[: config.positives]:
            hard_negatives = [
                (score, vec_id)
                for score, vec_id in negatives
                if min_pct * positive_score <= 100 * score <= max_pct * positive_score
            ]
            for rank, (negative_score, negative_id) in enumerate(
                hard_negatives[: config.negatives], start=1
            ):
                triplet = dict(anchor_id=anchor_id, positive_id=positive_id, rank=rank)
                yield triplet | dict(
                    negative_id=negative_id,
                    positive_score=positive_score,
                    negative_score=negative_score,
                )


@example_settings(deadline=None, database=None, max_examples=60)
@given(*[st.integers(0, 21)] * 3, st.integers(1, 6), st.sampled_from([3, 2**28]))
def test_strassen_matches_matmul_for_any_shape(n_rows, n_cols, dim, base, max_value):
    rng = np.random.default_rng(SEED)
    left, right = (
        rng.integers(-max_value, max_value, (n, dim)) for n in (n_rows, n_cols)
    )
    expected = left.astype(object) @ right.astype(object).T
    assert inner_products(left, right, base).tolist() == expected.tolist()


def test_intermediate_overflow_does_not_affect_result():
    tile = np.diag([2**31, 2**31])
    assert inner_products(tile, tile, base=1).tolist() == [[2**62, 0], [0, 2**62]]


def test_sample_triplets_match_brute_force(spark):
    expected = list(
        brute_force_hard_negatives(sample_table("embeddings", "sf0.1"), 100)
    )
    assert expected
    assert_same_rows(hard_negative_report(spark, sample_dir("sf0.1")), expected)


@pytest.mark.parametrize(
    "rule", [MiningConfig(scale=1), MiningConfig(2, 7, (35, 110), scale=3)]
)
def test_tie_breaking_is_consistent_across_tiles_and_blocks(spark, rule):
    rng = np.random.default_rng(SEED)
    points = rng.integers(-1, 3, (400, 7)).astype(float)
    points[::3] = points[0]
    rows = zip(
        rng.permutation(400) - 200, points.tolist(), rng.choice([0, 0, 1, 2], 400)
    )
    vectors = make_df(spark, VECTOR_SCHEMA, rows)
    tiling = TilingConfig(block_bytes=6000, tile_rows=11, base=2)
    with settings(spark, MANY_TASKS_CONF):
        actual = mine_hard_negatives(vectors, col("vec_id") % 5 == 0, rule, tiling)
    assert_same_rows(actual, brute_force_hard_negatives(rows_of(vectors), 5, rule))


def test_edge_case_rows_match_brute_force(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [1.0, math.inf]]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [1.0], 1),
        (1, [1.0], None),
        (2, [], 1),
        (3, [], 2),
        (4, [-1.0, 0.5], 1),
    ]
    rows += [*[(5, [1.0, 1.0], 1)] * 2, *[(6, [0.9, 1.0], 2)] * 2, (6, [1.0], 1)]
    rows += [
        (2**63 - 1, [1.0] * 5000, 1),
        (-(2**63), [0.0, 0.0], 2),
        (7, [4e6, 4e6], 3),
    ]
    conflicting_columns = "row vector score heap windows place rank is_anchor".split()
    vectors = make_df(spark, VECTOR_SCHEMA, rows)
    conflicting_df = vectors.selectExpr(
        "*", *(f"map(1, 2) AS `{name}`" for name in conflicting_columns)
    )
    expected = list(brute_force_hard_negatives(rows_of(vectors), 1))
    assert len(expected) > 20
    assert_same_rows(mine_hard_negatives(conflicting_df, lit(True)), expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)]])
def test_returns_no_triplets_without_anchors(spark, rows):
    actual = mine_hard_negatives(
        make_df(spark, VECTOR_SCHEMA, rows), col("vec_id") == 0
    )
    assert actual.isEmpty() and dict(actual.dtypes)["rank"] == "int"


def test_rejects_scores_that_overflow_int64(spark):
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(make_df(spark, VECTOR_SCHEMA, [(1, [1e30], 1)]), lit(True))
