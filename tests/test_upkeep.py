"""Tests that registry import and compaction avoid unnecessary rewrites."""

from kitroom.plans import upkeep
from kitroom.session import ROWS_PER_BUCKET
from kitroom.sources.registry import NUMBERS, PLAYERS, WORN_NUMBERS, Registry
from kitroom.sources.tables import read_table
from tests.support import player, settings, values, write_tables


def write_numbered_league(data_dir):
    players = [player(seq, equipo=f"Team {seq // 20}") for seq in range(300)]
    numbers = [
        {"jugador": row["nombre"], "dorsal": row["seq"] % 20 + 1} for row in players
    ]
    return write_tables(data_dir, players=players, shirt_numbers=numbers)


def test_compaction_rewrites_only_fragmented_tables(spark, tmp_path, output):
    data_dir = write_numbered_league(tmp_path / "in")
    upkeep.import_registry(spark, data_dir, output, commits=2)
    registry = Registry(spark, output)
    with registry.transaction() as txn:
        registry.rewrite(txn, PLAYERS, read_table(spark, data_dir, PLAYERS))
    unfragmented_paths = registry.paths(PLAYERS), registry.paths(WORN_NUMBERS)
    assert len(registry.paths(NUMBERS)) == 2
    registry.compact()
    assert (registry.paths(PLAYERS), registry.paths(WORN_NUMBERS)) == unfragmented_paths
    assert len(registry.paths(NUMBERS)) == 1
    assert values(registry.numbers(), "jugador") == values(registry.players(), "nombre")


def test_import_allocates_all_buckets_up_front(spark, tmp_path, output):
    with settings(spark, {ROWS_PER_BUCKET: 10}):
        stored_df = upkeep.import_registry(
            spark, write_numbered_league(tmp_path / "in"), output, commits=3
        )
    registry = Registry(spark, output)
    assert registry.layout(PLAYERS).buckets == 32
    assert {folder.state for folder in registry.folders()} == {"live"}
    assert values(stored_df, "dorsal", "seq") == list(range(1, 21)) * 15
