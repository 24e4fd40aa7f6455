"""Tests for the store's atomic commits and for scratch tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kitroom.schema import TABLE_SCHEMAS
from kitroom.scratch import (
    CHECKPOINT_DIR,
    materialize,
    materialize_with_metrics,
    materialize_result,
    allocate_scratch_folder,
    scratch_scope,
)
from kitroom.sources.registry import Registry
from kitroom.sources.store import Store
from tests.support import make_df, player, settings, values


def test_failed_transaction_writes_are_not_visible(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save("first", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append("first", spark.range(2, 4))
        txn.append("second", spark.range(1))
        assert txn.read("first").count() == 4
        raise ZeroDivisionError
    for reader in (store, Store(spark, str(tmp_path))):
        assert values(reader.read("first"), "id") == [0, 1]
        assert "second" not in reader


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    writer.save("table", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.save("table", spark.range(5))
    assert Store(spark, str(tmp_path)).read("table").count() == 1


def test_upserts_replace_rows_by_key_before_and_after_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for rows in ([(1, "old"), (2, "kept")], [(1, None), (3, "new")]):
        with store.transaction() as txn:
            txn.upsert("table", make_df(spark, "id int, text string", rows), "id")
    assert values(store.read("table"), "text", order="id") == [None, "kept", "new"]
    with store.transaction() as txn:
        txn.compact("table")
        assert len(txn.paths("table")) == 1
        txn.upsert("table", make_df(spark, "id int, text string", [(3, "newer")]), "id")
    assert values(store.read("table"), "text", order="id") == [None, "kept", "newer"]


def test_small_commits_are_compacted_without_changing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kitroom.sources.store._MERGE_FAN_IN", 3)
    store = Store(spark, str(tmp_path))
    seed_dir = str(tmp_path / "opening")
    spark.range(-1, 0).write.parquet(seed_dir)
    with store.transaction() as txn:
        txn.create("log", spark.range(0).schema, [seed_dir])
    for i in range(20):
        batch_df = spark.range(i, i + 1, numPartitions=1)
        with store.transaction() as txn:
            txn.append("log", batch_df)
            txn.upsert("latest", batch_df.selectExpr("id", "id % 7 AS key"), "key")
        assert len(store.paths("log")) - 1 == len(store.paths("latest")) <= 5
    assert store.paths("log")[0] == seed_dir
    folders = store.folders()
    assert sum(f.bytes for f in folders) <= 3 * sum(
        f.bytes for f in folders if f.state == "live"
    )
    assert values(store.read("log"), "id") == list(range(-1, 20))
    assert values(store.read("latest"), "id") == list(range(13, 20))


def test_small_commits_do_not_rewrite_bulk_load(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save("log", spark.range(100_000))
    bulk_paths = store.paths("log")
    for i in range(1, 9):
        with store.transaction() as txn:
            txn.append("log", spark.range(-i, 1 - i, numPartitions=1))
    assert store.paths("log")[:1] == bulk_paths and len(store.paths("log")) == 3
    assert store.read("log").distinct().count() == store.read("log").count() == 100_008


def test_superseded_folders_are_deleted_once_no_retained_commit_references_them(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    versions = [store.save("table", spark.range(size)) for size in range(1, 11)]
    assert [folder.state for folder in store.folders()] == [
        "leftover",
        "leftover",
        "live",
    ]
    assert [df.count() for df in versions[-3:]] == [8, 9, 10]


def test_failed_and_rejected_transactions_leave_no_files(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    writer.save("table", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.save("table", spark.range(5))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        writer.save("table", spark.range(5).selectExpr("1 / id AS inverse"))
    assert [folder.state for folder in writer.folders() if folder.files] == ["live"]


@pytest.mark.parametrize("patience", [30, 0])
def test_observed_metrics_are_correct_even_if_observation_times_out(
    spark, monkeypatch, patience
):
    monkeypatch.setattr("kitroom.observing._PATIENCE_SECONDS", patience)
    aggregates = {"rows": count("*"), "last": F.max("id")}
    assert materialize_with_metrics(spark.range(5), **aggregates)[1] == {
        "rows": 5,
        "last": 4,
    }
    empty_df = spark.range(5).join(spark.range(5).filter("id < 0").distinct(), "id")
    assert materialize_with_metrics(empty_df, **aggregates)[1] == {
        "rows": 0,
        "last": None,
    }


@pytest.mark.parametrize("arrivals", [[-5, 0, 7], [-(2**63), 0, 2**63 - 1]])
def test_new_players_are_appended_in_arrival_order(spark, tmp_path, arrivals):
    registry = Registry(spark, str(tmp_path))
    for batch in ([1000, 2000], arrivals, [1]):
        players_df = make_df(spark, TABLE_SCHEMAS["players"], map(player, batch))
        with registry.transaction() as txn:
            registry.add_players(
                txn, players_df.selectExpr("*", "5 AS dorsal"), ["seq"]
            )
    names = [f"Player {seq}" for seq in (1000, 2000, *arrivals, 1)]
    assert values(registry.players(), "nombre", order="seq") == names
    assert len(set(values(registry.players(), "seq"))) == len(names)


def test_scratch_scope_removes_only_its_own_tables(spark, tmp_path):
    (tmp_path / "someone else's").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {CHECKPOINT_DIR: str(tmp_path)}):
            outer_df = materialize(spark.range(3))
            paths_before = set(tmp_path.iterdir())
            with scratch_scope(spark):
                assert materialize_result(materialize, outer_df).count() == 3
                assert len(set(tmp_path.iterdir()) - paths_before) == 1
    assert set(tmp_path.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_scratch_allocation_fails_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        allocate_scratch_folder(SimpleNamespace(sparkContext=sc, conf={}), "table")
