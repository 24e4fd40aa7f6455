"""Tests for streaming failure recovery and out-of-order input."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from kitroom.folders import Folder
from kitroom.schema import TABLE_SCHEMAS
from kitroom.sources.store import Store
from kitroom.sources.tables import read_table
from kitroom.streaming.aggregates import follow_analysis, follow_feed_quality
from kitroom.streaming.intake import follow_inserts, follow_roster_files
from kitroom.streaming.pairing import follow_request_matches
from kitroom.streaming.replay import stream_violation_windows
from kitroom.streaming.transfers import follow_transfers
from tests.model import audits as audit_model
from tests.model import transfers as transfer_model
from tests.support import (
    assert_same_rows,
    make_df,
    line,
    load_tables,
    player,
    values,
    write_deliveries,
)

SENT_AT = datetime(2024, 1, 1)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "output")


@pytest.fixture
def land(spark, folders):
    def append_rows(table, *rows):
        make_df(spark, TABLE_SCHEMAS[table], rows).write.mode("append").parquet(
            f"{folders[0]}/{table}"
        )

    return append_rows


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a job runner that injects a failure just before or just after the next commit."""

    def run_with_failure(job, committed):
        original_publish = Folder.publish_text

        def publish_with_failure(folder, name, text):
            if committed:
                original_publish(folder, name, text)
            raise ConnectionAbortedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "publish_text", publish_with_failure)
            job()

    return run_with_failure


@pytest.mark.parametrize("committed", [False, True])
def test_ingest_processes_batch_exactly_once_after_failure(
    spark, folders, land, stop_at_commit, committed
):
    land("player_inserts", player(1, sent_at=SENT_AT))
    follow_inserts(spark, *folders)
    land(
        "player_inserts",
        player(2, sent_at=SENT_AT),
        player(3, nombre="Player 1", sent_at=SENT_AT),
    )
    stop_at_commit(lambda: follow_inserts(spark, *folders), committed)
    assert values(follow_inserts(spark, *folders), "dorsal", order="seq") == [5, 13]
    assert values(Store(spark, folders[1]).read("refused_inserts"), "seq") == [3]


@pytest.mark.parametrize("committed", [False, True])
def test_running_counts_recover_after_failure(
    spark, folders, land, stop_at_commit, committed
):
    land(
        "player_inserts",
        player(1, sent_at=SENT_AT),
        player(2, sent_at=SENT_AT + timedelta(days=400)),
    )
    stop_at_commit(lambda: follow_feed_quality(spark, *folders), committed)
    land("player_inserts", player(3, sent_at=SENT_AT))
    assert values(follow_feed_quality(spark, *folders), "n_rows", order="sent_day") == [
        2,
        1,
    ]


def test_corrected_file_loads_regardless_of_mtime_without_duplicates(
    spark, tmp_path, folders
):
    source_dir = tmp_path / "inbox" / "roster_files"
    overflow_line = line("B").replace("1000", "1e2147483647")
    write_deliveries(source_dir, {1: [line("A"), overflow_line], 2: [line("C")]})
    assert values(follow_roster_files(spark, *folders), "nombre") == ["C"]
    write_deliveries(source_dir, {3: [line("A"), line("B")]})
    os.utime(source_dir / "roster-3.csv", (0, SENT_AT.timestamp()))
    write_deliveries(source_dir / "sent again", {2: [line("C"), line("D")]})
    loaded_df = follow_roster_files(spark, *folders, files_per_commit=1)
    assert values(loaded_df, "dorsal", order="nombre") == [13, 14, 5]


def test_backlog_is_processed_in_order_across_restart(
    spark, folders, land, stop_at_commit
):
    land("player_inserts", player(0, sent_at=SENT_AT))
    follow_inserts(spark, *folders)
    for batch_seqs in ([6, 1, 4], [2, 5, 3]):
        land("player_inserts", *(player(seq, sent_at=SENT_AT) for seq in batch_seqs))
    stop_at_commit(
        lambda: follow_inserts(spark, *folders, rows_per_commit=3), committed=True
    )
    assert 1 < read_table(spark, folders[1], "players").count() < 7
    inserted_df = follow_inserts(spark, *folders, rows_per_commit=4)
    assert values(inserted_df, "dorsal", order="seq") == [5, *range(13, 19)]


def test_interrupted_replay_completes_on_rerun(spark, tmp_path, odd_dir, monkeypatch):
    original_publish = Folder.publish_folder

    def fail_on_second_batch(folder, name, write):
        original_publish(
            folder,
            name,
            (
                write
                if name == "batch-0"
                else lambda staging_dir: write(staging_dir) or 1 / 0
            ),
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish_folder", fail_on_second_batch)
        stream_violation_windows(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        counts_df = stream_violation_windows(spark, odd_dir, str(tmp_path))
        assert_same_rows(
            counts_df, audit_model.stream_violation_windows(load_tables(odd_dir))
        )


def test_analysis_is_empty_until_first_player_arrives(
    spark, tmp_path, folders, land, odd_dir
):
    (tmp_path / "inbox" / "players").mkdir(parents=True)
    before_df = follow_analysis(spark, *folders, odd_dir)
    land("players", player(1))
    after_df = follow_analysis(spark, *folders, odd_dir)
    assert (before_df.count(), values(after_df, "label")) == (0, ["Norte", "derecho"])
    assert before_df.dtypes == after_df.dtypes


def test_requests_and_inserts_join_regardless_of_arrival_order(
    spark, folders, land, odd_dir
):
    day = timedelta(hours=24)
    land(
        "number_requests", {"seq": 1, "sent_at": SENT_AT, "jugador": "Ana", "dorsal": 7}
    )
    land("player_inserts", player(5, nombre="Bea", sent_at=SENT_AT - day))
    assert values(follow_request_matches(spark, *folders, odd_dir), "matches") == [0]
    land(
        "number_requests", {"seq": 2, "sent_at": SENT_AT, "jugador": "Bea", "dorsal": 8}
    )
    land(
        "player_inserts",
        player(3, nombre="Ana", sent_at=SENT_AT + day + timedelta(microseconds=1)),
        player(4, nombre="Ana", sent_at=SENT_AT + day),
    )
    assert values(follow_request_matches(spark, *folders, odd_dir), "insert_seq") == [
        4,
        5,
    ]


def test_transfer_stream_handles_out_of_order_and_duplicate_events(
    spark, folders, odd_dir
):
    transfers_df = read_table(spark, odd_dir, "transfers")
    for batch_df in (transfers_df.filter("fichado >= '2024-01-01'"), transfers_df):
        batch_df.write.mode("append").parquet(f"{folders[0]}/transfers")
        current_df = follow_transfers(spark, *folders, odd_dir)
    assert_same_rows(current_df, transfer_model.stream_transfers(load_tables(odd_dir)))
