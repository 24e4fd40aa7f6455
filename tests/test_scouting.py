"""Tests for the shuffle cost of reconciling scout reports. All names are synthetic."""

from kitroom.operators.near_names import find_similar_names
from kitroom.operators.scouting import reconcile
from kitroom.sources.tables import read_tables
from tests.model import audits
from tests.shuffles import (
    LARGE_SCALE_CONF,
    count_shuffled_rows,
    capture_scratch_plans,
    count_shuffles_with_column,
)
from tests.support import assert_same_rows, load_tables, settings, values


def test_dissimilar_stored_names_are_not_shuffled(spark):
    stored_df = spark.range(3000).selectExpr("md5(string(id)) AS name")
    query_df = spark.range(2).selectExpr("substr(md5(string(id)), 3) AS name")
    with settings(spark, LARGE_SCALE_CONF):
        pairs_df = find_similar_names(query_df, stored_df)
        assert values(pairs_df, "edits") == [2, 2]
        assert count_shuffled_rows(pairs_df) < 1000


def test_matching_does_not_shuffle_full_player_records(spark, odd_dir, monkeypatch):
    plans = capture_scratch_plans(monkeypatch)
    with settings(spark, LARGE_SCALE_CONF):
        reconciled_df = reconcile(
            *read_tables(spark, odd_dir, "scout_reports", "players")
        )
        assert count_shuffles_with_column("player", *plans) == 0
        assert_same_rows(
            reconciled_df, audits.reconcile_scout_reports(load_tables(odd_dir))
        )
