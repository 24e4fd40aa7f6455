"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from kitroom.operators.allocation import allocate
from kitroom.operators.skew import join_aggregate
from kitroom.plans import audits, numbering, reporting
from kitroom.plans.file_intake import LoadOptions, iter_new_file_batches
from kitroom.session import MAX_GROUP_ROWS
from kitroom.sources.deliveries import DeliveryFolder
from kitroom.sources.registry import Registry
from tests.support import (
    line,
    player,
    sample_dir,
    settings,
    write_deliveries,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def largest_task_share(df):
    row_counts = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(row_counts) / sum(row_counts)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, plan_of):
    plan = plan_of(reporting.report_by_number(spark, sample_dir()))
    assert "GreaterThanOrEqual(fichado,2022-07-22)" in plan
    assert "LessThan(dorsal,13)" in plan
    assert not re.search("ReadSchema.*(equipo|posicion|pie)", plan)


def test_column_rules_use_one_scan_and_no_shuffle(spark, plan_of):
    plan = plan_of(audits.check_column_rules(spark, sample_dir()))
    assert plan.count("ReadSchema") == 1
    assert "Exchange" not in plan


def test_top_n_per_team_applies_partial_limit_before_shuffle(spark, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        reporting.top_valued_players(spark, sample_dir())
    )


@pytest.mark.parametrize("eligible", ["true", "seq < 10"])
def test_allocation_distributes_skewed_team_across_partitions(spark, eligible):
    team_df = spark.range(50_000).selectExpr(
        "id AS seq", "'Pivote' AS posicion", "'Sur' AS equipo"
    )
    with settings(spark, NO_COALESCE_CONF):
        allocated_df = allocate(team_df, eligible=expr(eligible))
        assert (
            largest_task_share(allocated_df.withColumn("task", spark_partition_id()))
            < 0.5
        )


def test_second_pruning_pass_does_not_change_allocated_numbers(spark, monkeypatch):
    monkeypatch.setattr("kitroom.operators.allocation._MOST_LANES_PER_QUEUE", 1)
    team_df = spark.range(5000).selectExpr(
        "id AS seq", "'Pivote' AS posicion", "'Sur' AS equipo"
    )
    allocated_df = allocate(team_df).dropna().select("seq", "dorsal")
    assert sorted(allocated_df.collect()) == list(enumerate([5, *range(13, 100)]))


def test_team_rosters_distributes_skewed_team_across_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path, players=map(player, range(5000)))
    with settings(spark, NO_COALESCE_CONF | {MAX_GROUP_ROWS: 100}):
        roster_df = numbering.team_rosters(spark, data_dir).filter("line_num > 0")
        assert (
            largest_task_share(roster_df.withColumn("task", spark_partition_id())) < 0.5
        )


def test_join_to_aggregate_splits_skewed_partitions(spark, plan_of):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, low_threshold_conf):
        joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
        joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_each_batch_scans_only_its_own_files(spark, tmp_path):
    input_dir = write_deliveries(
        tmp_path / "in", {file_id: [line("A")] for file_id in range(6)}
    )
    registry = Registry(spark, str(tmp_path / "out"))
    options = LoadOptions(files_per_commit=2)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        batches = iter_new_file_batches(
            registry, DeliveryFolder(spark, input_dir), options
        )
        assert [batch.scanned.rdd.getNumPartitions() for batch in batches] == [2, 2, 2]
