"""Tests for the registry's bucketed layout: small-batch reads, joins, growth and compaction."""

import re
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from kitroom.operators.squads import with_numbers
from kitroom.plans import feeds, lookups, numbering, transfers, upkeep
from kitroom.schema import TABLE_SCHEMAS
from kitroom.session import MAX_LOOKUP_KEYS, ROWS_PER_BUCKET
from kitroom.sources.registry import NUMBERS, PLAYERS, WORN_NUMBERS, Registry
from kitroom.sources.store import Snapshot, Transaction
from kitroom.sources.tables import read_tables
from kitroom.streaming.intake import (
    follow_inserts,
    follow_number_requests,
    follow_roster_files,
)
from tests.model import audits, rules
from tests.support import (
    assert_same_rows,
    make_df,
    line,
    load_tables,
    player,
    rows_of,
    sample_dir,
    settings,
    values,
    write_deliveries,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


class SimulatedCrash(BaseException):
    """Simulates a process crash, which prevents any rollback."""


def make_squads(spark, start, stop):
    """Build synthetic players in teams of 20, with shirt numbers 1 to 20."""
    base_df = make_df(spark, TABLE_SCHEMAS[PLAYERS], [player(0)]).drop(
        "nombre", "equipo", "seq"
    )
    return base_df.selectExpr(
        "*", f"explode(sequence({start}L, {stop - 1})) AS seq"
    ).selectExpr(
        "*",
        "'Player ' || seq AS nombre",
        "'Team ' || (seq div 20) AS equipo",
        "int(seq % 20 + 1) AS dorsal",
    )


def add_squads(registry, start, stop):
    with registry.transaction() as txn:
        registry.add_players(txn, make_squads(registry.spark, start, stop), ["seq"])


def scanned(df, metric):
    fresh_df = df.select("*")
    fresh_df.collect()
    leaves = fresh_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply(metric).value() for i in range(leaves.size())
    )


def rows_decoded(scan):
    """Return the number of rows read from the files before Spark applies its own filter."""
    return scanned(scan, "numOutputRows")


def read_stored_tables(spark, output):
    return dict(
        zip(
            (PLAYERS, NUMBERS),
            map(rows_of, read_tables(spark, output, PLAYERS, NUMBERS)),
        )
    )


def get_folder_size(folder):
    return sum(
        file.stat().st_size for file in Path(folder).rglob("*") if file.is_file()
    )


def test_small_batch_reads_stay_bounded_as_registry_grows(spark, tmp_path, monkeypatch):
    metadata = {"sent_at": datetime(2024, 1, 1)}
    scans = []
    original_search = Snapshot.search
    inserts = [
        player(1, nombre="Newcomer", equipo="Team 7"),
        player(2, nombre="Player 4321"),
    ]
    landing_tables = {
        "player_inserts": [row | metadata for row in inserts],
        "number_requests": [{"seq": 1, "jugador": "Player 99", "dorsal": 3} | metadata],
    }
    for table, rows in landing_tables.items():
        make_df(spark, TABLE_SCHEMAS[table], rows).write.parquet(
            f"{tmp_path}/inbox/{table}/batch"
        )
    write_deliveries(
        tmp_path / "inbox/roster_files", {1: [line("From a file", "Team 7")]}
    )

    def spy_on_search(snapshot, *args):
        result = original_search(snapshot, *args)
        scans.extend(result)
        return result

    def fail_on_full_scan(snapshot, *args):
        pytest.fail("A small batch read a whole table of the registry")

    def measure_rows_read(num_players, *stream_jobs):
        output = str(tmp_path / str(num_players))
        add_squads(Registry(spark, output), 0, num_players)
        scans.clear()
        with monkeypatch.context() as patch:
            patch.setattr(Snapshot, "search", spy_on_search)
            patch.setattr(Registry, "players", fail_on_full_scan)
            patch.setattr(Transaction, "read", fail_on_full_scan)
            results = [job(spark, f"{tmp_path}/inbox", output) for job in stream_jobs]
        return list(map(rows_decoded, scans)), values(results[-1], "dorsal")

    small_counts, first_number = measure_rows_read(20_000, follow_inserts)
    large_counts, second_number = measure_rows_read(
        200_000, follow_inserts, follow_number_requests, follow_roster_files
    )
    assert (first_number, second_number) == ([21], [22])
    assert 0 < sum(large_counts[: len(small_counts)]) <= 1.5 * sum(small_counts)
    assert len(large_counts) == 2 + 3 + 2 and max(large_counts) <= 200_000 / 100


def test_batch_lookup_reads_at_most_one_page_per_name(spark, output):
    registry = Registry(spark, output)
    add_squads(registry, 0, 200_000)
    names_df = spark.range(0, 200_000, 5000).selectExpr("'Player ' || id AS nombre")
    matched_df = registry.players_among(names_df)
    assert values(matched_df, "nombre") == values(names_df, "nombre")
    assert rows_decoded(matched_df) <= 40 * 512


def test_single_name_lookup_opens_one_file_per_folder(spark, output):
    registry = Registry(spark, output)
    for start in (0, 1000):
        add_squads(registry, start, start + 1000)
    matched_df = registry.players_among(
        make_df(spark, "nombre string", [("Player 7",), (None,)])
    )
    assert values(matched_df, "nombre") == ["Player 7"]
    assert (
        scanned(matched_df, "numFiles"),
        scanned(registry.players(), "numFiles"),
    ) == (2, 16)


def test_lookup_key_limit_scales_with_registry_size(spark, output, monkeypatch):
    monkeypatch.setattr("kitroom.sources.layout._SCAN_BYTES_PER_KEY", 200)
    registry = Registry(spark, output)
    names_df = make_squads(spark, 0, 1200).select("nombre")
    add_squads(registry, 0, 2000)
    assert registry.players_among(names_df).count() == 2000
    add_squads(registry, 2000, 50_000)
    assert values(registry.players_among(names_df), "nombre") == values(
        names_df, "nombre"
    )
    with settings(spark, {MAX_LOOKUP_KEYS: 1199}):
        assert registry.players_among(names_df).count() == 50_000


def test_registry_jobs_return_same_rows_without_shuffling_by_name(
    spark, odd_dir, output
):
    with settings(spark, NO_BROADCAST_CONF):
        results = [lookups.join_players_numbers(spark, odd_dir, output)]
        for job in (numbering.free_numbers, numbering.first_free_number):
            results.append(job(spark, output))
            assert_same_rows(results[-1], rows_of(job(spark, odd_dir)))
        for df in results:
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "hashpartitioning(nombre" not in plan


def test_bucketed_join_across_commits_needs_no_exchange(spark, tmp_path):
    output = str(tmp_path / "it's a registry")
    registry = Registry(spark, output)
    add_squads(registry, 0, 300)
    add_squads(registry, 300, 301)
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": 50}):
        joined_df = with_numbers(*read_tables(spark, output, PLAYERS, NUMBERS), "inner")
        assert len(joined_df.collect()) == 301
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert len(re.findall("Bucketed: true", plan)) >= 2


def test_bucket_count_grows_before_load_that_exceeds_capacity(spark, output):
    with settings(spark, {ROWS_PER_BUCKET: 10}):
        registry = Registry(spark, output)
        for start, stop, expected_buckets in ((0, 30, 8), (30, 150, 8), (150, 300, 32)):
            add_squads(registry, start, stop)
            layouts = map(registry.layout, (PLAYERS, NUMBERS, WORN_NUMBERS))
            assert {layout.buckets for layout in layouts} == {expected_buckets}
    assert with_numbers(registry.players(), registry.numbers(), "inner").count() == 300
    row = lookups.find_player(spark, output, "Player 141").first()
    assert (row.dorsal, row.team_numbers) == (2, list(range(1, 21)))


@pytest.mark.parametrize(("commits", "max_keys"), [(1, 0), (4, 1000)])
def test_lookup_results_are_independent_of_commit_and_key_counts(
    spark, odd_dir, output, commits, max_keys
):
    expected = {
        row["nombre"]: row for row in audits.lookup_players(load_tables(odd_dir))
    }
    with settings(spark, {MAX_LOOKUP_KEYS: max_keys}):
        assert_same_rows(
            lookups.lookup_players(spark, odd_dir, output, commits), expected.values()
        )
        for name in (max(expected), "New 0"):
            assert_same_rows(lookups.find_player(spark, output, name), [expected[name]])


def test_team_lookups_stay_correct_after_transfers_and_renumbering(
    spark, odd_dir, tmp_path
):
    output = str(tmp_path / "registry")
    names = [f"Stored {i}" for i in range(0, 700, 7)]
    upkeep.import_registry(spark, odd_dir, output)
    imported_df = upkeep.import_registry(spark, odd_dir, output).drop("seq")
    expected = rules.numbered(load_tables(odd_dir))
    assert_same_rows(
        imported_df, (rules.pick(row, *imported_df.columns) for row in expected)
    )

    transfers.transfer_and_renumber(spark, odd_dir, output)
    (tmp_path / "names.txt").write_text("\n".join(names))
    tables = read_stored_tables(spark, output) | {
        "number_requests": [{"jugador": n} for n in names]
    }
    matched_df = lookups.find_players(spark, output, str(tmp_path / "names.txt"))
    assert_same_rows(matched_df, audits.lookup_players(tables))


def test_compaction_preserves_rows_and_cleans_up_only_current_run(spark, tmp_path):
    output = str(tmp_path / "registry")
    bulk_registry = Registry(spark, str(tmp_path / "at once"))
    add_squads(bulk_registry, 0, 4000)
    registry = Registry(spark, output)
    for start in range(0, 4000, 1000):
        add_squads(registry, start, start + 1000)
    with registry.transaction() as txn:
        registry.rewrite(txn, PLAYERS, registry.players())
    with pytest.raises(SimulatedCrash), registry.transaction() as txn:
        registry.add_players(txn, make_squads(spark, 4000, 5000), ["seq"])
        raise SimulatedCrash
    tables_before = read_stored_tables(spark, output)
    states = set(values(upkeep.list_stored_folders(spark, output), "state"))
    assert states == {"live", "leftover", "pending"}

    for row in rows_of(upkeep.compact_registry(spark, output)):
        assert (
            row["files_after"] < row["files_before"]
            and row["bytes_after"] < row["bytes_before"]
        )
    assert [folder.state for folder in registry.folders()] == ["live"] * 3
    assert get_folder_size(output) <= 1.25 * get_folder_size(tmp_path / "at once")

    live_dir = next(Path(output, PLAYERS).iterdir())
    other_run_dir = shutil.copytree(
        live_dir, live_dir.with_name(f"00000002-{'0' * 32}")
    )
    leftover_bytes = values(
        upkeep.compact_registry(spark, output), "bytes_left_over", "table_name"
    )
    assert other_run_dir.exists() and [size > 0 for size in leftover_bytes] == [
        True,
        False,
        False,
    ]
    for table, rows in read_stored_tables(spark, output).items():
        assert_same_rows(rows, tables_before[table])


def test_crash_during_compaction_leaves_registry_and_source_intact(
    spark, odd_dir, output, monkeypatch
):
    registry = Registry(spark, output, odd_dir)
    original_append = Transaction.append
    tables_before = read_stored_tables(spark, output)
    source_bytes = get_folder_size(odd_dir)

    def crash_on_numbers_append(txn, table, df):
        if table == NUMBERS:
            raise SimulatedCrash
        original_append(txn, table, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Transaction, "append", crash_on_numbers_append)
        upkeep.compact_registry(spark, output)
    assert read_stored_tables(spark, output) == tables_before

    upkeep.compact_registry(spark, output)
    assert {folder.state for folder in registry.folders()} == {"live"}
    assert get_folder_size(odd_dir) == source_bytes
    for table, rows in read_stored_tables(spark, output).items():
        assert_same_rows(rows, tables_before[table])


def test_lookup_does_not_create_missing_registry(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        lookups.find_player(spark, str(tmp_path), "Anyone")
    assert not list(tmp_path.iterdir())


def test_insert_feed_spark_job_count_is_bounded(spark, output):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", output)
    try:
        feeds.insert_players(spark, sample_dir("sf0.1"), output).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(output)) <= 46
