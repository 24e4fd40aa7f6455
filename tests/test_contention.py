"""Test order-dependent jobs on many small leagues at once, with few free shirt numbers per team."""

import random
from collections import defaultdict
from datetime import date, datetime

import pytest

from kitroom.plans import archive, loading
from tests.model import files, numbering, transfers
from tests.support import (
    SEED,
    assert_same_rows,
    line,
    load_tables,
    player,
    write_tables,
)

MODELS = {
    "insert_players": numbering.insert_players,
    "apply_both_feeds": numbering.apply_both_feeds,
    "upsert_players": numbering.upsert_players,
    "insert_numbers": numbering.insert_numbers,
    "check_number_requests": numbering.check_number_requests,
    "stream_number_guard": numbering.stream_number_guard,
    "transfer_and_renumber": transfers.transfer_and_renumber,
}
NUM_LEAGUES = 60
POSITIONS = ["Portero", "Pivote", "Delantero"]
CONTESTED_NUMBERS = [1, 12, 5, 9, 13, 63, 64, 99]


def add_league(tables, league_id, rng):
    def add_row(table, row):
        seq = rng.getrandbits(40)
        tables[table].append(player(seq, sent_at=datetime(2024, 1, 1 + seq % 9)) | row)

    def make_new_player(num_names):
        name = f"New {league_id}.{rng.randrange(num_names)}"
        team = rng.choice(teams)
        return {"nombre": name, "equipo": team, "posicion": rng.choice(POSITIONS)}

    teams, candidate_names = [f"Team {league_id}.{index}" for index in range(3)], []
    for team in teams:
        free_numbers = rng.sample(CONTESTED_NUMBERS, rng.randrange(7))
        for number in range(1, 100):
            name = f"{team} shirt {number}"
            add_row(
                "players",
                {"nombre": name, "equipo": team, "posicion": rng.choice(POSITIONS)},
            )
            candidate_names += [name] * (number in CONTESTED_NUMBERS)
            if number not in free_numbers:
                add_row("shirt_numbers", {"jugador": name, "dorsal": number})
    teams = [*teams * 3, None]

    for _ in range(20):
        add_row("player_inserts", make_new_player(num_names=9))
        transfer = {
            "fichado": date(2024, 1, rng.randrange(1, 4)),
            "equipo": rng.choice(teams),
        }
        add_row("transfers", transfer | {"nombre": rng.choice(candidate_names)})
    for _ in range(80):
        request = {
            "jugador": rng.choice(candidate_names),
            "dorsal": rng.choice(CONTESTED_NUMBERS),
        }
        add_row("number_requests", request)
    for _ in range(15):
        name, number = make_new_player(num_names=9)["nombre"], rng.choice(
            CONTESTED_NUMBERS
        )
        add_row("number_requests", {"jugador": name, "dorsal": number})
    for file_id in range(league_id, 9 * NUM_LEAGUES, NUM_LEAGUES):
        records = [make_new_player(num_names=25) for _ in range(rng.randrange(1, 4))]
        lines = [
            line(row["nombre"], row["equipo"] or "", row["posicion"]) for row in records
        ]
        for line_no, text in enumerate(["header", *lines], start=1):
            add_row(
                "roster_lines", {"file_id": file_id, "line_no": line_no, "line": text}
            )


@pytest.fixture(scope="module")
def tight_dir(tmp_path_factory):
    tables = defaultdict(list)
    rng = random.Random(SEED)
    for league_id in range(NUM_LEAGUES):
        add_league(tables, league_id, rng)
    return write_tables(tmp_path_factory.mktemp("tight_leagues"), **tables)


@pytest.fixture(scope="module")
def results(run_jobs, tight_dir):
    return run_jobs(tight_dir)


@pytest.mark.parametrize("name", MODELS)
def test_feed_results_match_sequential_model(results, tight_dir, name):
    assert_same_rows(
        results[name].result().to_pylist(), MODELS[name](load_tables(tight_dir))
    )


def test_file_loads_match_sequential_model(spark, tight_dir, tmp_path):
    tables = load_tables(tight_dir)
    output_dir = str(tmp_path)
    loaded_df = archive.load_roster_files(spark, tight_dir, output_dir)
    assert_same_rows(loaded_df, files.load_roster_files(tables))
    file_summary_df = loading.account_for_files(spark, output_dir).drop("file_name")
    assert_same_rows(file_summary_df, files.account_for_files(tables))
