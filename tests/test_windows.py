"""Tests that sliced window functions match Spark's native window functions."""

import random

import pytest
from pyspark.sql.functions import col, desc

from kitroom.operators import windows
from kitroom.session import MAX_GROUP_ROWS
from tests.support import assert_same_rows, make_df, rows_of, settings


@pytest.mark.parametrize("limit", [1, 100, 10_000])
def test_sliced_windows_match_native_windows(spark, limit):
    rng = random.Random(limit)
    partition_keys = (
        ["large"] * 900 + [None] * 400 + [f"small {index % 30}" for index in range(200)]
    )
    df = make_df(
        spark,
        "team string, step int, value int",
        [
            (team, step, rng.randrange(-step - 1, 50))
            for step, team in enumerate(partition_keys)
        ],
    )
    over_clause = "OVER (PARTITION BY team ORDER BY step DESC)"
    expected_df = df.selectExpr(
        "*",
        f"row_number() {over_clause} AS place",
        "count(*) OVER (PARTITION BY team) AS size",
        f"sum(value) {over_clause} AS total",
        f"min(value) {over_clause} AS least",
        f"max(-value) {over_clause} AS greatest",
        f"lag(value) {over_clause} AS before",
        f"lead(value) {over_clause} AS after",
    )
    slicing_conf = {
        MAX_GROUP_ROWS: limit,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, slicing_conf):
        actual_df = windows.with_window_columns(
            df,
            ["team"],
            [desc("step")],
            place=windows.row_number(),
            size=windows.group_size(),
            total=windows.running_sum(col("value")),
            least=windows.running_min(col("value")),
            greatest=windows.running_max(-col("value")),
            before=windows.previous_row("value"),
            after=windows.next_row("value"),
        )
    flattened_df = actual_df.withColumns(
        {name: col(f"{name}.value") for name in ("before", "after")}
    )
    assert_same_rows(flattened_df, rows_of(expected_df))
