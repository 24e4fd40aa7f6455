"""Tests for the shuffle cost of replaying transfers."""

from kitroom.operators.renumbering import with_final_teams
from kitroom.sources.tables import read_table
from tests.shuffles import LARGE_SCALE_CONF, count_shuffled_rows
from tests.support import assert_same_rows, make_df, player, settings, write_tables


def test_players_without_transfers_are_not_shuffled(spark, tmp_path):
    rows = list(map(player, range(2000)))
    players_df = read_table(spark, write_tables(tmp_path, players=rows), "players")
    schema = "nombre string, old_equipo string, equipo string"
    with settings(spark, LARGE_SCALE_CONF):
        result_df = with_final_teams(
            players_df, make_df(spark, schema, [("Player 0", "Norte", "Sur")])
        )
        assert_same_rows(
            result_df, [player(0, equipo="Sur", equipo_anterior="Norte"), *rows[1:]]
        )
        assert count_shuffled_rows(result_df) < 100
