"""Test the pivot index against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from kitroom.llm import embedding_dedup
from kitroom.llm.embedding_dedup import PivotIndex, cluster_embeddings
from kitroom.llm.jobs import embedding_duplicate_report
from tests.llm.corpora import (
    MANY_TASKS_CONF,
    index_by_id,
    find_connected_components,
    sample_table,
)
from tests.support import SEED, assert_same_rows, make_df, rows_of, sample_dir, settings

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    vectors, noise = l2_normalize(vectors), rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    ids = [row["vec_id"] for row in vectors]
    normalized = l2_normalize(np.array([row["embedding"] for row in vectors]))
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    component_ids = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return [
        {
            "vec_id": vec_id,
            "n_links": degree,
            "component_id": component_ids[vec_id],
            "kept": component_ids[vec_id] == vec_id,
        }
        for vec_id, degree in zip(ids, adjacency.sum(axis=1).tolist())
    ]


def test_sample_clusters_match_brute_force(spark):
    actual = embedding_duplicate_report(spark, sample_dir("sf0.01"))
    assert_same_rows(actual, brute_force_dedup(sample_table("embeddings")))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(SEED)
    base = rng.normal(size=(3000, 64))
    rows = [
        *base,
        *make_vectors_at_cosine(rng, base[:2000], 0.9501),
        *make_vectors_at_cosine(rng, base[2000:], 0.9499),
    ]
    vectors = make_df(spark, VECTOR_SCHEMA, enumerate(row.tolist() for row in rows))
    actual = index_by_id(cluster_embeddings(vectors), "vec_id")
    expected = brute_force_dedup(rows_of(vectors))
    assert all(actual[row["vec_id"]]["n_links"] <= row["n_links"] for row in expected)
    assert sum(row["n_links"] for row in actual.values()) >= 0.98 * 4000


@pytest.mark.parametrize("directions", [1, 8])
def test_anisotropic_vectors_produce_few_candidate_pairs(
    spark, monkeypatch, directions
):
    rng = np.random.default_rng(SEED)
    pair_counts = []
    original_link = embedding_dedup.link_within_groups
    centres = np.tile(rng.normal(size=(directions, 96)), (15_000 // directions, 1))
    base = make_vectors_at_cosine(rng, centres, math.sqrt(0.85))
    rows = [*base, *make_vectors_at_cosine(rng, base[:1000], 0.9501)]

    def count_and_link(postings, *args):
        group_sizes = (
            postings.selectExpr("explode(groups) AS list").groupBy("list").count()
        )
        pair_counts.extend(math.comb(size, 2) for _, size in group_sizes.collect())
        return original_link(postings, *args)

    monkeypatch.setattr(embedding_dedup, "link_within_groups", count_and_link)
    actual = cluster_embeddings(
        make_df(spark, VECTOR_SCHEMA, enumerate(row.tolist() for row in rows))
    )
    assert actual.filter("component_id = vec_id - 15000").count() >= 0.9 * 1000
    assert sum(pair_counts) < 0.05 * math.comb(len(rows), 2)


def test_pivot_spacing_adapts_to_tightly_clustered_sample():
    rng = np.random.default_rng(SEED)
    points = make_vectors_at_cosine(
        rng, np.tile(rng.normal(size=96), (1000, 1)), math.sqrt(0.92)
    )
    assert len(embedding_dedup._Pivots.among(points, 0.95).directions) >= 500


def test_near_duplicate_pairs_are_counted_once_across_tiles(spark):
    rng = np.random.default_rng(SEED)
    base = rng.normal(size=(600, 32))
    near_duplicates = make_vectors_at_cosine(rng, np.tile(base[0], (300, 1)), 0.995)
    rows = [*base, *near_duplicates, *near_duplicates[:20], *(base[:5] * 1000)]
    vectors = make_df(spark, VECTOR_SCHEMA, enumerate(row.tolist() for row in rows))
    with settings(spark, MANY_TASKS_CONF):
        actual = rows_of(cluster_embeddings(vectors, index=PivotIndex(tile_rows=64)))
    assert_same_rows(actual, brute_force_dedup(rows_of(vectors)))


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e38, 2e38]),
    ]
    vectors = make_df(
        spark, VECTOR_SCHEMA, [*rows, (22, [1.0, 2.0, 0.0]), (None, [-5.0])]
    )
    conflicting_df = vectors.selectExpr("*", "1 AS node", "2 AS n_links", "3 AS kept")
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, None]
    ]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)]
    actual = cluster_embeddings(conflicting_df)
    assert_same_rows(actual, (dict(zip(actual.columns, row)) for row in expected))
    assert cluster_embeddings(vectors.limit(0)).isEmpty()
