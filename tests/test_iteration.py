"""Test that iterative jobs reprocess only unresolved rows and clean up intermediate tables."""

from datetime import datetime
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from kitroom import scratch
from kitroom.operators.components import connected_components
from kitroom.operators.pagerank import pagerank
from kitroom.plans import feeds, loading
from tests.model import numbering
from tests.support import (
    assert_same_rows,
    line,
    load_tables,
    player,
    settings,
    values,
    write_deliveries,
    write_tables,
)

NUM_LINKS = 12
NUM_UNRELATED_ROWS = 20_000


@pytest.fixture
def written(monkeypatch):
    """Record the row count of every scratch table written, keyed by directory."""
    row_counts = {}
    original_store = scratch._stored_at

    def store_and_count(path, df):
        stored_df = original_store(path, df)
        table_dir = Path(path.removeprefix("file:"))
        row_counts[table_dir] = ds.dataset(table_dir).count_rows()
        return stored_df

    monkeypatch.setattr(scratch, "_stored_at", store_and_count)
    return row_counts


def count_large_tables(row_counts):
    assert len(row_counts) > NUM_LINKS
    return sum(count >= NUM_UNRELATED_ROWS / 2 for count in row_counts.values())


def test_cascading_insert_conflicts_do_not_rewrite_unrelated_rows(
    spark, tmp_path, written
):
    """Each chained player takes a team's last free number, forcing the next into another team."""
    players = [
        player(team * 100 + number, equipo=f"Chained {team}")
        for team in range(NUM_LINKS + 1)
        for number in range(1, 100 if team == 0 else 99)
    ]
    numbers = [
        {"jugador": row["nombre"], "dorsal": row["seq"] % 100} for row in players
    ]
    inserts = [
        player(
            2 * link + offset, nombre=f"Link {link}", equipo=f"Chained {link + offset}"
        )
        for link in range(NUM_LINKS)
        for offset in (0, 1)
    ]
    inserts += [
        player(10**6 + n, equipo=f"Crowded {n // 100}")
        for n in range(NUM_UNRELATED_ROWS)
    ]
    inserts = [row | {"sent_at": datetime(2024, 1, 1)} for row in inserts]
    data_dir = write_tables(
        tmp_path, players=players, shirt_numbers=numbers, player_inserts=inserts
    )
    expected = numbering.insert_players(load_tables(data_dir))
    assert_same_rows(feeds.insert_players(spark, data_dir), expected)
    assert count_large_tables(written) <= 5


def test_cascading_file_conflicts_do_not_rewrite_unrelated_claims(
    spark, tmp_path, written
):
    chain = {n: [line(f"Link {n}"), line(f"Link {n + 1}")] for n in range(NUM_LINKS)}
    unrelated = [
        line(f"Bystander {number}", team="") for number in range(NUM_UNRELATED_ROWS)
    ]
    input_dir = write_deliveries(
        tmp_path / "in", chain | {100: unrelated, 101: unrelated}
    )
    loaded_df = loading.load_files(spark, input_dir, str(tmp_path / "registry"))
    assert set(values(loaded_df, "file_id")) == {*range(0, NUM_LINKS, 2), 100}
    # One table for the lines, plus claims for the two iterations that the unrelated files need.
    assert count_large_tables(written) <= 3


def test_graph_jobs_delete_scratch_tables_from_earlier_iterations(spark, written):
    edges_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b").repartition(8)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert set(values(connected_components(edges_df), "component")) == {0}
    self_loops_df = spark.range(301).selectExpr(
        "id AS origin", "id AS target", "0 AS weight"
    )
    scores_df = pagerank(self_loops_df.union(edges_df.selectExpr("a", "b", "1")))
    assert sum(values(scores_df, "score")) == pytest.approx(1)
    assert len(written) > 15 and sum(table_dir.exists() for table_dir in written) == 3
