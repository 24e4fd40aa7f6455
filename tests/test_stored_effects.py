"""Tests for persisted job outputs and rerun behaviour."""

from collections import Counter
from datetime import date, datetime

import pytest

from kitroom.plans import audits, feeds, numbering, reporting, transfers, upkeep
from kitroom.plans.team_report import TeamReport
from kitroom.sources.store import Store
from kitroom.sources.tables import read_table, read_tables
from tests.model import numbering as numbering_model
from tests.model import transfers as transfer_model
from tests.support import (
    assert_same_rows,
    load_tables,
    player,
    rows_of,
    values,
    write_tables,
)


def read_shirt_numbers(spark, data_dir):
    rows = read_table(spark, data_dir, "shirt_numbers").collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def apply_number_changes(numbers, changes, key_column="nombre"):
    """Return the player-to-number mapping with changes upserted and null numbers removed."""
    merged = numbers | {row[key_column]: row["dorsal"] for row in changes}
    return {name: number for name, number in merged.items() if number is not None}


def test_inserts_are_stored_with_numbers_or_rejected(spark, odd_dir, output):
    results = rows_of(feeds.insert_players(spark, odd_dir, output))
    stored = [row for row in results if row["outcome"] == "stored"]
    names = [row["nombre"] for row in load_tables(odd_dir)["players"] + stored]
    assert values(read_table(spark, output, "players"), "nombre") == sorted(names)
    assert read_shirt_numbers(spark, output) == apply_number_changes(
        read_shirt_numbers(spark, odd_dir), stored
    )
    rejected_counts = Counter(
        values(Store(spark, output).read("refused_inserts"), "outcome")
    )
    assert rejected_counts + Counter(stored=len(stored)) == Counter(
        row["outcome"] for row in results
    )


def test_requests_are_stored_or_rejected_with_message(spark, odd_dir, output):
    stored = rows_of(
        feeds.insert_numbers(spark, odd_dir, output).filter("outcome = 'stored'")
    )
    assert read_shirt_numbers(spark, output) == apply_number_changes(
        read_shirt_numbers(spark, odd_dir), stored, "jugador"
    )
    rejected = (
        Store(spark, output)
        .read("refused_requests")
        .filter("outcome = 'taken'")
        .first()
    )
    assert rejected.message == (
        f"El dorsal {rejected.dorsal} ya está asignado a otro jugador en el equipo {rejected.equipo}"
    )


def test_apply_both_feeds_persists_results_idempotently(spark, odd_dir, output):
    results = rows_of(feeds.apply_both_feeds(spark, odd_dir, output))
    assert_same_rows(feeds.apply_both_feeds(spark, odd_dir, output), results)
    stored = [row for row in results if row["outcome"] == "stored"]
    store = Store(spark, output)
    assert read_shirt_numbers(spark, output) == apply_number_changes(
        read_shirt_numbers(spark, odd_dir), stored
    )
    rejected_count = (
        store.read("refused_inserts").count() + store.read("refused_requests").count()
    )
    assert rejected_count == len(results) - len(stored)


@pytest.mark.parametrize(("wanted", "kept"), [((7, 8), [7, 8]), ((7, 7), [])])
def test_request_batch_is_stored_only_if_valid(spark, tmp_path, output, wanted, kept):
    requests = [
        {
            "seq": seq,
            "sent_at": datetime(2024, 1, 1),
            "jugador": f"Player {seq}",
            "dorsal": number,
        }
        for seq, number in enumerate(wanted)
    ]
    data_dir = write_tables(
        tmp_path, players=[player(0), player(1)], number_requests=requests
    )
    feeds.check_number_requests(spark, data_dir, output)
    assert sorted(read_shirt_numbers(spark, output).values()) == kept


def test_full_allocation_overwrites_shirt_numbers(spark, odd_dir, output):
    numbering.allocate_numbers(spark, odd_dir, output)
    assert read_shirt_numbers(spark, output) == apply_number_changes(
        {}, numbering_model.allocate_from_scratch(load_tables(odd_dir))
    )


def test_second_backfill_assigns_no_numbers(spark, odd_dir, output):
    assigned = rows_of(numbering.backfill_missing_numbers(spark, odd_dir, output))
    assert read_shirt_numbers(spark, output) == apply_number_changes(
        read_shirt_numbers(spark, odd_dir), assigned
    )
    assert (
        numbering.backfill_missing_numbers(spark, output)
        .dropna(subset="dorsal")
        .isEmpty()
    )


def test_repair_resolves_all_number_conflicts(spark, odd_dir, output):
    reassigned = rows_of(numbering.repair_number_conflicts(spark, odd_dir, output))
    assert read_shirt_numbers(spark, output) == apply_number_changes(
        read_shirt_numbers(spark, odd_dir), reassigned
    )
    assert audits.check_functional_dependency(spark, output).isEmpty()
    assert numbering.repair_number_conflicts(spark, output).isEmpty()


def test_upsert_is_idempotent_for_players_and_numbers(spark, odd_dir, output):
    merged = rows_of(feeds.upsert_players(spark, odd_dir, output))
    players = rows_of(read_table(spark, output, "players"))
    numbers = read_shirt_numbers(spark, output)
    assert len(players) == len(merged)
    assert numbers == apply_number_changes(read_shirt_numbers(spark, odd_dir), merged)
    assert set(values(feeds.upsert_players(spark, odd_dir, output), "action")) == {
        "kept"
    }
    assert_same_rows(read_table(spark, output, "players"), players)
    assert read_shirt_numbers(spark, output) == numbers


def test_merge_stores_players_and_reasons_for_ignored_transfers(spark, odd_dir, output):
    merged_df = transfers.merge_transfers(spark, odd_dir, output)
    stored_df = read_table(spark, output, "players")
    assert_same_rows(stored_df.drop("seq"), rows_of(merged_df.drop("applied")))
    assert read_shirt_numbers(spark, output) == read_shirt_numbers(spark, odd_dir)
    reasons = values(Store(spark, output).read("ignored_transfers"), "reason")
    transfer_seqs = {row["seq"] for row in load_tables(odd_dir)["transfers"]}
    assert set(reasons) == {"no_date", "unknown_player"}
    assert len(reasons) + sum(values(merged_df, "applied")) == len(transfer_seqs)


def test_renumbering_stores_final_teams_and_numbers(spark, odd_dir, output):
    transfers.transfer_and_renumber(spark, odd_dir, output)
    tables = load_tables(odd_dir)
    changes = transfer_model.transfer_and_renumber(tables)
    assert read_shirt_numbers(spark, output) == apply_number_changes(
        read_shirt_numbers(spark, odd_dir), changes
    )
    teams = {
        row["nombre"]: row["equipo"] for row in transfer_model.merge_transfers(tables)
    }
    assert (
        dict(read_table(spark, output, "players").select("nombre", "equipo").collect())
        == teams
    )


def test_team_report_handles_late_and_duplicate_batches_across_restarts(
    spark, odd_dir, output
):
    players_df, transfers_df = read_tables(spark, odd_dir, "players", "transfers")
    later_df = transfers_df.filter("year(fichado) >= 2024")
    earlier_df = transfers_df.filter("year(fichado) < 2024")
    for batch_df in (
        later_df,
        earlier_df.filter("nombre = 'a'"),
        earlier_df,
        later_df.filter("nombre = 'a'"),
    ):
        report = TeamReport(Store(spark, output), players_df, date(2022, 7, 22))
        report.take_in(batch_df)
    expected = transfer_model.refresh_team_report(load_tables(odd_dir))
    assert_same_rows(report.with_opening_ranks(), expected)


def test_rejected_policies_and_invalid_cutoffs_are_reported(spark, odd_dir, output):
    numbering.allocate_custom_policies(spark, odd_dir, output)
    reporting.analysis_for_many_cutoffs(spark, odd_dir, output)
    store = Store(spark, output)
    assert values(store.read("refused_policies"), "policy_name") == [
        "out of range",
        "with null",
    ]
    assert values(store.read("unreadable_cutoffs"), "cutoff_id") == [6, 7, 8, 9]


def test_extract_is_partitioned_by_month(spark, odd_dir, tmp_path):
    months = values(
        reporting.signed_since_extract(spark, odd_dir, str(tmp_path)), "mes_fichaje"
    )
    partitions = {
        path.name for path in tmp_path.glob("signings/00000001/*") if path.is_dir()
    }
    assert partitions == {f"mes_fichaje={month}" for month in months}


@pytest.mark.parametrize(
    "export",
    [
        reporting.report_text,
        reporting.signed_since_extract,
        upkeep.csv_multiline_round_trip,
    ],
)
def test_repeated_export_creates_new_version_with_same_rows(
    spark, odd_dir, tmp_path, export
):
    first_run_rows = rows_of(export(spark, odd_dir, str(tmp_path)))
    assert_same_rows(export(spark, odd_dir, str(tmp_path)), first_run_rows)
    assert sorted(version_dir.name for version_dir in tmp_path.glob("*/*")) == [
        "00000001",
        "00000002",
    ]
