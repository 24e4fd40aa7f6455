"""Helpers for inspecting the columns and row counts that a job shuffles."""

import re

import pytest
from pyspark.sql import DataFrame

from kitroom import scratch
from kitroom.session import MAX_GROUP_ROWS
from tests.support import get_physical_plan

LARGE_SCALE_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_GROUP_ROWS: 40}


def find_plan_nodes(plan: str, node_type: str) -> list[str]:
    """Return the detail section of each plan node of the given type."""
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}\b", node)
    ]


def count_shuffles_with_column(column: str, *plans: str) -> int:
    """Count the shuffle exchanges in the plans whose input includes the column."""
    pattern = re.compile(rf"Input.*[\[ ]{column}#")
    return sum(
        bool(pattern.search(node))
        for plan in plans
        for node in find_plan_nodes(plan, "Exchange")
    )


def capture_scratch_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that collects the physical plan of each subsequent scratch table write."""
    plans, original_store = [], scratch._stored_at

    def capture_and_store(path: str, df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_store(path, df)

    monkeypatch.setattr(scratch, "_stored_at", capture_and_store)
    return plans


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_records(node.plan())
        is_shuffle = node_type == "ShuffleExchangeExec"
        count = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return count + sum(
            sum_records(node.children().apply(n)) for n in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_records(fresh_df._jdf.queryExecution().executedPlan())
