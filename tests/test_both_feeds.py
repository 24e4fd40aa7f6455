"""Test that applying both feeds together avoids redundant computation."""

from kitroom.operators.both_feeds import compute_interleaved_outcomes
from kitroom.operators.skew import semi_join
from kitroom.operators.squads import worn_numbers
from kitroom.sources.tables import read_tables
from tests.model import numbering
from tests.shuffles import LARGE_SCALE_CONF
from tests.support import load_tables, rows_of, settings


def test_used_numbers_are_computed_once_for_both_feeds(spark, odd_dir):
    feeds = read_tables(spark, odd_dir, "player_inserts", "number_requests")
    players_df, numbers_df = read_tables(spark, odd_dir, "players", "shirt_numbers")
    calls = []

    def get_used_numbers(df):
        calls.append(df)
        return worn_numbers(semi_join(players_df, df, "equipo"), numbers_df)

    with settings(spark, LARGE_SCALE_CONF):
        actual = rows_of(
            compute_interleaved_outcomes(
                *feeds, players_df, numbers_df, get_used_numbers
            )
        )
    assert len(calls) == 1
    assert {
        (row["is_request"], row["seq"]): (row["outcome"], row["dorsal"])
        for row in actual
    } == {
        (row["source"] == "number_requests", row["seq"]): (
            row["outcome"],
            row["dorsal"],
        )
        for row in numbering.apply_both_feeds(load_tables(odd_dir))
    }
