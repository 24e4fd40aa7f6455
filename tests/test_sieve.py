"""Tests for joins that avoid shuffling unmatched rows."""

from kitroom.operators.identities import resolve_identities
from kitroom.operators.skew import join_sparse, semi_join, spread
from kitroom.sources.tables import read_table
from tests.shuffles import LARGE_SCALE_CONF, count_shuffled_rows
from tests.support import (
    assert_same_rows,
    player,
    rows_of,
    settings,
    values,
    write_tables,
)


def test_prefilter_false_positives_do_not_change_join_results(spark, monkeypatch):
    monkeypatch.setattr("kitroom.operators.skew._SIEVE_PAGES", 2)
    df = spark.range(6000).selectExpr("nullif(id % 3000, 7) AS key", "id")
    keys_df = spark.range(900).selectExpr(
        "nullif(int(id * 3), 9) AS key", "id AS value"
    )
    left_rows, semi_rows = (
        rows_of(df.join(keys_df, "key", how)) for how in ("left", "left_semi")
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(join_sparse(df, keys_df, "key"), left_rows)
        assert_same_rows(semi_join(df, keys_df, "key"), semi_rows)


def test_table_with_one_file_per_core_is_not_repartitioned(spark, output):
    spark.range(
        1000, numPartitions=spark.sparkContext.defaultParallelism
    ).write.parquet(output)
    assert count_shuffled_rows(spread(spark.read.parquet(output))) == 0


def test_identity_resolution_does_not_shuffle_unlinked_records(spark, tmp_path):
    players = [player(seq, nombre=f"Loner{seq}") for seq in range(2000)]
    data_dir = write_tables(tmp_path, players=[*players, player(2000, nombre="LONER0")])
    records_df = read_table(spark, data_dir, "players").selectExpr(
        "*", "string(seq) AS record_id"
    )
    with settings(spark, LARGE_SCALE_CONF):
        resolved_df = resolve_identities(records_df)
        assert values(resolved_df.filter("records = 2"), "record_id") == ["0", "2000"]
        assert count_shuffled_rows(resolved_df) < 100
