"""Tests for name suggestions at edit distance 1. All names are fictional."""

from kitroom.plans.audits import suggest_player_matches
from tests.support import assert_same_rows, get_physical_plan, player, write_tables


def test_name_patterns_are_not_broadcast_for_small_table(spark, tmp_path):
    names = ["Marta Ríos Vela", "Marta Rios Vega", "Marta Rios Velasco"]
    data_dir = write_tables(
        tmp_path,
        players=[player(seq, nombre=name) for seq, name in enumerate(names)],
        number_requests=[{"seq": 1, "jugador": "Marta Rios Vela"}],
    )
    matches_df = suggest_player_matches(spark, data_dir)
    broadcasts = [
        node
        for node in get_physical_plan(matches_df).split("\n\n")
        if ") BroadcastExchange" in node
    ]
    assert not any("common#" in node for node in broadcasts)
    assert_same_rows(
        matches_df,
        [
            {
                "jugador": "Marta Rios Vela",
                "n_rows": 1,
                "candidates": 2,
                "suggestion": names[1],
            }
        ],
    )
