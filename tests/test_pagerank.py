"""Tests for the shuffle cost of a PageRank iteration when scores are too large to broadcast."""

import pytest

from kitroom.operators.pagerank import pagerank
from tests.shuffles import (
    LARGE_SCALE_CONF,
    capture_scratch_plans,
    count_shuffles_with_column,
)
from tests.support import settings, values


def test_scores_are_not_reshuffled_between_chained_iterations(spark, monkeypatch):
    ring_df = spark.range(50).selectExpr(
        "id AS origin", "(id + 1) % 50 AS target", "1 AS weight"
    )
    self_loops_df = spark.range(51).selectExpr("id", "id", "0")
    plans = capture_scratch_plans(monkeypatch)
    with settings(spark, LARGE_SCALE_CONF):
        scores = values(pagerank(ring_df.union(self_loops_df)), "score", "node")
    total = 50 / 0.15 + 1
    assert scores == pytest.approx([1 / 0.15 / total] * 50 + [1 / total], rel=1e-3)
    assert (
        max(
            count_shuffles_with_column("x", plan)
            for plan in plans
            if "ShuffledHashJoin" in plan
        )
        == 1
    )
