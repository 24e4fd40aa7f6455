"""Tests for reading and loading folders of roster files. Malformed lines are synthetic."""

import gzip
from itertools import product

import pytest

from kitroom.plans import archive, loading
from kitroom.plans.file_intake import DELIVERIES
from kitroom.plans.upkeep import compact_table, csv_multiline_round_trip
from kitroom.session import MAX_GROUP_ROWS
from kitroom.sources import registry as registry_module
from kitroom.sources.registry import NUMBERS, PLAYERS, Registry
from kitroom.sources.store import Transaction
from tests.model import files
from tests.support import (
    assert_same_rows,
    line,
    load_tables,
    player,
    rows_of,
    settings,
    values,
    write_deliveries,
    write_tables,
)


def read_stored_names(spark, output):
    registry = Registry(spark, output)
    names = values(registry.players(), "nombre")
    assert values(registry.numbers(), "jugador") == names
    return names


def read_ledger(spark, output, *columns):
    ledger_df = Registry(spark, output).read(DELIVERIES).orderBy("attempt")
    return [tuple(row) for row in ledger_df.select(*columns).collect()]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [line(str(line_no)) if line_no % 7 else "" for line_no in range(2, 2000)]
    input_dir = write_deliveries(tmp_path, {1: lines, 2: lines[:50]})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5k"}):
        records = rows_of(loading.read_text_records(spark, input_dir))
    assert len(records) == sum(map(bool, lines + lines[:50]))
    assert all(record["nombre"] == str(record["line_no"]) for record in records)


def test_load_handles_crlf_gzip_and_special_file_names(spark, tmp_path):
    content = f"\ufeffheader\r\n{line('Ana')}\r\n{line('Bea')}".encode()
    (tmp_path / "plantilla 100% 2022 007.csv").write_bytes(content)
    (tmp_path / "roster-8.csv.gz").write_bytes(
        gzip.compress(content.replace(b"a;", b"o;"))
    )
    loaded_df = loading.load_files(spark, str(tmp_path), f"{tmp_path}-registry")
    assert sorted(
        loaded_df.select("file_id", "line_no", "nombre", "equipo").collect()
    ) == [
        (7, 2, "Ana", "Norte"),
        (7, 3, "Bea", "Norte"),
        (8, 2, "Ano", "Norte"),
        (8, 3, "Beo", "Norte"),
    ]


def test_empty_file_is_recorded_and_invalid_encoding_is_rejected(spark, tmp_path):
    (tmp_path / "1.csv").touch()
    (tmp_path / "2.csv").write_bytes(
        f"header\r\n{line('Ana', 'San José')}\r\n".encode("latin-1")
    )
    output = f"{tmp_path}-registry"
    assert loading.load_files(
        spark, str(tmp_path), output, files_per_commit=1
    ).isEmpty()
    ledger_df = compact_table(spark, output, DELIVERIES).select(
        "records", "outcome", "cause"
    )
    assert set(ledger_df.collect()) == {
        (0, "loaded", None),
        (1, "bad_record", "line 2: malformed"),
    }


@pytest.mark.parametrize(
    ("by_name", "order"),
    [
        (
            False,
            [
                "north-9.csv",
                "old/north-9.csv",
                "south-09.csv",
                "a+b 10.csv",
                "jugadores.csv",
            ],
        ),
        (
            True,
            [
                "a+b 10.csv",
                "jugadores.csv",
                "north-9.csv",
                "old/north-9.csv",
                "south-09.csv",
            ],
        ),
    ],
)
def test_files_with_arbitrary_names_load_in_order(spark, tmp_path, by_name, order):
    input_dir = tmp_path / "in box"
    output = str(tmp_path / "registry")
    (input_dir / "old").mkdir(parents=True)
    for name in order:
        (input_dir / name).write_text(f"header\n{line(name)}")
    df = loading.load_files(
        spark, str(input_dir), output, by_name=by_name, bytes_per_commit=200
    )
    assert values(df, "nombre", order="dorsal") == order
    assert read_ledger(spark, output, "file_name", "outcome") == [
        (name, "loaded") for name in order
    ]


def test_rejected_file_loads_once_corrected_and_resent_file_is_only_logged(
    spark, tmp_path
):
    output = str(tmp_path / "registry")
    initial = {1: [line("A"), "?"], 2: [line("B")], 3: ["?"]}
    loading.load_files(spark, write_deliveries(tmp_path / "in", initial), output)
    input_dir = write_deliveries(
        tmp_path / "in", {1: [line("A")], 2: [line("B"), line("C")]}
    )
    for _ in range(2):
        loaded_df = loading.load_files(spark, input_dir, output)
    assert sorted(loaded_df["run", "nombre", "dorsal"].collect()) == [
        (1, "B", 5),
        (2, "A", 13),
    ]
    assert read_ledger(spark, output, "run", "file_id", "outcome") == [
        *[(1, 1, "bad_record"), (1, 2, "loaded"), (1, 3, "bad_record")],
        *[(2, 1, "loaded"), (2, 2, "resent")],
    ]


def test_multi_commit_load_joins_players_to_numbers_once(spark, tmp_path, monkeypatch):
    calls = []
    for join in (registry_module.worn_numbers, registry_module.with_numbers):
        monkeypatch.setattr(
            registry_module,
            join.__name__,
            lambda *args, join=join: calls.append(1) or join(*args),
        )
    seed_dir = write_tables(
        tmp_path / "opening",
        players=[player(0)],
        shirt_numbers=[{"jugador": "Player 0", "dorsal": 14}],
    )
    input_dir = write_deliveries(
        tmp_path / "in", {n: [line(f"New {n}")] for n in range(5)}
    )
    output = str(tmp_path / "registry")
    loaded_df = loading.load_files(
        spark, input_dir, output, seed_dir, files_per_commit=1
    )
    assert (values(loaded_df, "dorsal", order="file_id"), len(calls)) == (
        [5, 13, 15, 16, 17],
        1,
    )


def test_input_text_is_preserved_verbatim(spark, tmp_path):
    names = ["A\ufdd0B", "A\ufdd0nB", "A\ufdd0eB", "A\nB", "A\ufdd0\nB"]
    lines = enumerate(["header", *map(line, names)], start=1)
    rows = [{"file_id": 1, "line_no": line_no, "line": text} for line_no, text in lines]
    data_dir = write_tables(tmp_path / "archive", roster_lines=rows)
    for job in (archive.csv_load, archive.load_roster_files):
        assert values(job(spark, data_dir), "nombre", order="line_no") == names
    csv_dir = write_deliveries(tmp_path / "in", {1: map(line, names[:3])})
    assert (
        values(loading.read_text_records(spark, csv_dir), "nombre", order="line_no")
        == names[:3]
    )


@pytest.mark.parametrize("group_rows", [50, 50_000])
def test_quoted_field_can_span_any_number_of_lines(spark, tmp_path, group_rows):
    name = "Ana" + ";\r\n\n" * 40
    (tmp_path / "1.csv").write_bytes(('"two\nlines"\n' + line(f'"{name}"')).encode())
    (tmp_path / "2.csv").write_text('an "open header')
    with settings(spark, {MAX_GROUP_ROWS: group_rows}):
        records_df = loading.read_text_records(spark, str(tmp_path), multi_line=True)
    assert sorted(
        records_df["file_id", "line_no", "nombre", "malformed"].collect()
    ) == [
        (1, 3, name, False),
        (2, 1, None, True),
    ]


def test_every_loader_accepts_quoted_line_breaks(spark, tmp_path):
    input_dir = write_deliveries(tmp_path / "in", {1: [line('"A\nB"')]})
    assert values(
        loading.read_typed_records(spark, input_dir, multi_line=True), "edad"
    ) == [25]
    for job in (loading.load_sound_records, loading.load_all_or_nothing):
        job(spark, input_dir, str(tmp_path / job.__name__), multi_line=True)
        assert read_stored_names(spark, str(tmp_path / job.__name__)) == ["A\nB"]


def test_multiline_records_are_reassembled_across_splits_and_slices(spark, tmp_path):
    names = ['Ana "La; Zurda"' + "\n" * (i % 4) + str(i) for i in range(400)]
    records = [line('"' + name.replace('"', '""') + '"', team="") for name in names]
    unterminated = [
        '"' + line("Stray"),
        *(line(f"After {i}", team="") for i in range(60)),
    ]
    input_dir = write_deliveries(
        tmp_path / "in", {1: records, 2: unterminated, 3: unterminated[:5]}
    )
    small_partition_conf = {
        MAX_GROUP_ROWS: 50,
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    output = str(tmp_path / "registry")
    with settings(spark, small_partition_conf):
        loaded_df = loading.load_files(spark, input_dir, output, multi_line=True)
    assert values(loaded_df, "nombre", order="line_no") == names
    assert values(loaded_df, "line_no")[:5] == [2, 3, 5, 8, 12]
    causes = values(Registry(spark, output).read(DELIVERIES), "cause", order="file_id")
    assert causes == [None, "line 2: malformed", "line 2: malformed"]


def test_each_file_is_validated_only_against_loaded_files(spark, tmp_path):
    squad = [line(f"Player {i}", "Sur") for i in range(89)]
    deliveries = {
        1: [line("A"), line("B")],
        2: [line("B"), line("C")],
        3: [line("C"), line("D")],
        4: [line("D"), *squad],
        5: squad,
        6: [*squad[:88], "broken"],
        7: squad[:88],
        8: [line("Keeper", "Sur", "Portero")],
        9: [],
    }
    output = str(tmp_path / "registry")
    loading.load_files(spark, write_deliveries(tmp_path / "in", deliveries), output)
    assert read_ledger(spark, output, "outcome", "cause") == [
        ("loaded", None),
        ("duplicate", "B"),
        ("loaded", None),
        ("duplicate", "D"),
        ("no_number", "Sur"),
        ("bad_record", "line 90: malformed"),
        *[("loaded", None)] * 3,
    ]


@pytest.mark.parametrize("stop_before", [NUMBERS, DELIVERIES])
def test_load_resumes_after_failure_between_writes(
    spark, tmp_path, monkeypatch, stop_before
):
    input_dir = write_deliveries(
        tmp_path / "in", {1: [line("A")], 2: [line("A")], 3: [line("B")]}
    )
    output = str(tmp_path / "registry")
    original_append = Transaction.append

    def fail_on_second_commit(txn, table, df):
        if table == stop_before and len(txn.paths(PLAYERS)) == 2:
            raise ConnectionAbortedError
        return original_append(txn, table, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionAbortedError):
        patch.setattr(Transaction, "append", fail_on_second_commit)
        loading.load_files(spark, input_dir, output, files_per_commit=2)
    assert read_stored_names(spark, output) == ["A"]

    assert values(loading.load_files(spark, input_dir, output), "dorsal") == [5, 13]
    final_manifest = Registry(spark, output).manifest
    loading.load_files(spark, input_dir, output)
    assert Registry(spark, output).manifest == final_manifest
    assert sorted(
        loading.account_for_files(spark, output).drop("file_name").collect()
    ) == [
        (1, 1, "loaded", 1, 1),
        (2, 1, "duplicate", 0, 0),
        (3, 1, "loaded", 1, 1),
    ]


def test_all_or_nothing_load_commits_only_without_violations(spark, tmp_path):
    output = str(tmp_path / "registry")
    dirty = write_deliveries(
        tmp_path / "dirty", {1: [line("A")], 2: [line("B", "Sur", "Libero")]}
    )
    assert values(loading.load_all_or_nothing(spark, dirty, output), "bad_value") == [
        "Libero"
    ]
    assert read_stored_names(spark, output) == []
    clean = write_deliveries(tmp_path / "clean", {1: [line("A")], 2: [line("B")]})
    for _ in range(2):
        assert loading.load_all_or_nothing(spark, clean, output).isEmpty()
    assert read_stored_names(spark, output) == ["A", "B"]


def test_each_record_is_stored_or_quarantined_exactly_once(spark, tmp_path):
    output = str(tmp_path / "registry")
    input_dir = write_deliveries(
        tmp_path / "in", {1: [line("A"), "broken", line("A"), line("B")]}
    )
    for _ in range(2):
        assert loading.load_sound_records(spark, input_dir, output).count() == 4
    assert read_stored_names(spark, output) == ["A", "B"]
    quarantine_df = Registry(spark, output).read(loading.QUARANTINE)
    assert sorted(quarantine_df["file_id", "line_no", "line", "outcome"].collect()) == [
        (1, 3, "broken", "malformed"),
        (1, 4, line("A"), "duplicate"),
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'a ";\\\r\n\t#\x00\ufeff'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    players = [player(seq, nombre=text, equipo=text) for seq, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, players=players)
    expected = files.csv_multiline_round_trip(load_tables(data_dir))
    assert_same_rows(csv_multiline_round_trip(spark, data_dir), expected)
