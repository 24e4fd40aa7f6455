"""Test sketches, ML models and graph metrics against exact results and held-out rows."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from kitroom.operators.components import connected_components
from kitroom.plans import insights
from kitroom.session import MAX_GROUP_ROWS
from kitroom.sources.store import Store
from tests.model import audits, reports
from tests.model.rules import COLUMNS, drop_nulls, group_by, pick
from tests.support import (
    assert_same_rows,
    make_df,
    load_tables,
    player,
    rows_of,
    sample_dir,
    settings,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    players = drop_nulls(load_tables(any_dir)["players"], "fichado", "valor_mercado")
    groups = group_by(
        [row for row in players if row["fichado"] >= reports.CUTOFF], "posicion"
    )
    rows = rows_of(insights.approx_value_quantiles(spark, any_dir))
    assert {row["posicion"]: row["qty"] for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        ranked = sorted(member["valor_mercado"] for member in groups[row["posicion"]])
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in ranked
            assert (
                bisect_left(ranked, row[name]) <= (quantile + 0.002) * len(ranked) + 1
            )
            assert (
                bisect_right(ranked, row[name]) >= (quantile - 0.002) * len(ranked) - 1
            )


def test_approx_team_counts_are_within_tolerance(spark, any_dir):
    players = drop_nulls(load_tables(any_dir)["players"], "fichado", "equipo")
    months = group_by(players, lambda row: row["fichado"].replace(day=1))
    rows = rows_of(insights.approx_teams_by_month(spark, any_dir))
    assert {row["mes_fichaje"]: row["qty"] for row in rows} == {
        m: len(months[m]) for m in months
    }
    for row in rows:
        teams_since = {
            p["equipo"] for p in players if p["fichado"] >= row["mes_fichaje"]
        }
        assert row["teams"] == approx_count(
            len(group_by(months[row["mes_fichaje"]], "equipo"))
        )
        assert row["teams_since"] == approx_count(len(teams_since))


def test_finds_heavy_hitters_when_team_count_exceeds_sketch_capacity(spark, tmp_path):
    team_sizes = {"Sin club": 9000, "": 300, "Nearly": 239}
    teams = [
        *Counter(team_sizes).elements(),
        *map(str, range(60_000 - sum(team_sizes.values()))),
    ]
    teams = np.random.default_rng(0).permutation(np.array(teams + [None] * 5000))
    data_dir = write_tables(
        tmp_path, player_inserts=[{"equipo": team} for team in teams]
    )
    actual = dict(insights.approx_crowded_teams(spark, data_dir).collect())
    assert actual == pytest.approx({"Sin club": 9000, "": 300}, abs=60)


def test_feed_profile_has_exact_counts_and_approx_cardinality(spark, any_dir):
    inserts = load_tables(any_dir)["player_inserts"]
    profile = {
        row[0]: row[1:]
        for row in insights.approx_feed_profile(spark, any_dir).collect()
    }
    assert list(profile) == COLUMNS
    for column, stats in profile.items():
        counts = Counter(row[column] for row in inserts)
        assert stats == (
            len(inserts),
            counts[None],
            counts[""],
            approx_count(len(counts.keys() - {None})),
        )


def test_value_estimates_beat_median_baseline(spark, data_dir, tmp_path):
    rows = rows_of(insights.estimate_market_value(spark, data_dir, str(tmp_path)))
    assert len(rows) == len(load_tables(data_dir)["players"])
    labeled = drop_nulls(rows, "valor_mercado")
    actual = np.log1p([float(row["valor_mercado"]) for row in labeled])
    model_mae = np.abs(np.log1p([row["estimate"] for row in labeled]) - actual).mean()
    baseline_mae = np.abs(np.median(actual) - actual).mean()
    assert model_mae <= 0.9 * baseline_mae
    metrics = Store(spark, str(tmp_path)).read("value_model_quality").first()
    assert tuple(metrics) == pytest.approx(
        (len(labeled), model_mae, baseline_mae), rel=1e-3
    )


def test_foot_predictions_beat_majority_class_baseline(spark, data_dir, tmp_path):
    rows = rows_of(insights.estimate_foot(spark, data_dir, str(tmp_path)))
    assert len(rows) == len(load_tables(data_dir)["players"])
    assert all(1 / 3 <= row["confidence"] <= 1 for row in rows)
    labeled = drop_nulls(rows, "pie")
    accuracy = np.mean([row["pie"] == row["predicted"] for row in labeled])
    baseline_accuracy = max(map(len, group_by(labeled, "pie").values())) / len(labeled)
    assert accuracy >= baseline_accuracy + 0.03
    metrics = Store(spark, str(tmp_path)).read("foot_model_quality").first()
    assert tuple(metrics) == pytest.approx((len(labeled), accuracy, baseline_accuracy))


@pytest.mark.parametrize(
    "job", [insights.estimate_market_value, insights.estimate_foot]
)
def test_prediction_is_independent_of_own_label_and_row_order(
    spark, odd_dir, tmp_path, job
):
    first, *others = load_tables(odd_dir)["players"]
    other_foot = "derecho" if first["pie"] == "izquierdo" else "izquierdo"
    relabeled = first | {"valor_mercado": Decimal(123_456_789), "pie": other_foot}
    before, after = (
        {row.nombre: row[2:] for row in job(spark, input_dir).collect()}
        for input_dir in (
            odd_dir,
            write_tables(tmp_path, players=[*reversed(others), relabeled]),
        )
    )
    assert before != after
    assert before[first["nombre"]] == after[first["nombre"]]
    assert all(
        np.isfinite(estimate[-1]) and estimate[-1] >= 0 for estimate in after.values()
    )


def test_clusters_are_compact_and_non_empty(spark, data_dir):
    columns = ("equipo", "prom_edad", "prom_alt", "max_valor")
    rows = rows_of(insights.squad_clusters(spark, data_dir))
    expected = reports.report_by_team(load_tables(data_dir))
    assert_same_rows(
        (pick(row, *columns) for row in rows), (pick(r, *columns) for r in expected)
    )

    points = np.array([[float(row[name]) for name in columns[1:]] for row in rows])
    points[:, 2] = np.log1p(points[:, 2])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["cluster_id"] for row in rows])
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_few_distinct_profiles_each_get_a_cluster(spark, tmp_path, distinct):
    ages = [20] * 300 + list(range(20, 20 + distinct))
    players = [
        player(seq, equipo=f"Team {seq}", edad=age) for seq, age in enumerate(ages)
    ]
    clusters_df = insights.squad_clusters(
        spark, write_tables(tmp_path, players=players)
    )
    assignments_df = clusters_df.select("prom_edad", "cluster_id").distinct()
    assert values(assignments_df, "cluster_id") == list(range(distinct))


def test_connected_components_merges_long_chains_across_partitions(spark):
    chain_sizes = {"a": 3000, "b": 40, "c": 1}
    edges = [
        (f"{name}{index:04d}", f"{name}{max(index - 1, 0):04d}")
        for name, length in chain_sizes.items()
        for index in range(length)
    ]
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        actual_df = connected_components(
            make_df(spark, "a string, b string", edges).repartition(8)
        )
    expected = [
        dict(node=a, component=f"{a[0]}0000", size=chain_sizes[a[0]]) for a, _ in edges
    ]
    assert_same_rows(actual_df, expected)


def assert_scores_are_fixed_point(spark, input_dir):
    clubs, edges = audits.build_transfer_graph(load_tables(input_dir))
    club_index = {club: index for index, club in enumerate(clubs)}
    adjacency = np.zeros((len(clubs), len(clubs)))
    for origin, target in edges:
        adjacency[club_index[target], club_index[origin]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(clubs)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(clubs), 0.15 / len(clubs)))
    scores = dict(insights.signing_network_rank(spark, input_dir).collect())
    assert scores == pytest.approx(dict(zip(clubs, exact_scores)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_matches_exact_solution_within_tolerance(spark, data_dir):
    assert_scores_are_fixed_point(spark, data_dir)


def test_pagerank_handles_hubs_chains_and_cycles(spark, tmp_path):
    edges = [("Hub", f"Leaf {index}") for index in range(50)] + [("Leaf 0", "Hub")] * 3
    edges += [(f"Chain {index}", f"Chain {index + 1}") for index in range(12)]
    edges += [("Chain 12", "Ping"), ("Ping", "Pong"), ("Pong", "Ping"), (None, "Alone")]
    players = [
        player(seq, equipo_anterior=old, equipo=new)
        for seq, (old, new) in enumerate(edges)
    ]
    with settings(
        spark, {MAX_GROUP_ROWS: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_scores_are_fixed_point(spark, write_tables(tmp_path, players=players))
