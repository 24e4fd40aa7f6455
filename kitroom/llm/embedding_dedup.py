"""Find near-duplicate embeddings with a pivot-permutation index.

Each vector's signature is the ranked list of its nearest pivots (sampled points), and the vector is
added to the posting lists of the first few. Pairs that share a posting list and enough pivots are
verified by exact cosine similarity. There are no false positives, but a few pairs at the threshold
are missed.

Pivots are ranked relative to the sample centroid, since embeddings often share a common direction.
Near-duplicates are harder to distinguish in tightly clustered data, so the index estimates recall
on probe pairs at the threshold and adds posting lists and pivots until it reaches the target.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exists,
    first,
    forall,
    format_string,
    lit,
    nanvl,
    pmod,
    size,
    sqrt,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from kitroom.llm.arrays import count_intersections
from kitroom.llm.linking import (
    Similarity,
    link_within_groups,
    with_connected_components,
)
from kitroom.scratch import materialize, materialize_result

logger = logging.getLogger(__name__)

_SCORES_PER_BATCH = 1 << 22
_ROUNDING_TOLERANCE = 1e-12
_NUM_PROBES = 1000
_MAX_POSTING_LISTS = 32


@dataclass(frozen=True)
class PivotIndex:
    """Parameters of the pivot-permutation index.

    Attributes:
        pivots_per_root: pivots to sample, as a multiple of sqrt(number of distinct vectors).
        max_pivots: maximum pivots to sample. Only these and 1,000 probes are collected.
        permutation_length: number of nearest pivots in a vector's signature.
        lists: posting lists per vector. Higher values increase recall and shuffle size.
        min_shared: minimum number of signature pivots that a candidate pair must share.
        tile_rows: approximate maximum number of vectors per side that a task compares at once.
        recall: target recall on the probes. Tuning starts from the values above.
    """

    pivots_per_root: int = 8
    max_pivots: int = 32_768
    permutation_length: int = 16
    lists: int = 4
    min_shared: int = 4
    tile_rows: int = 1536
    recall: float = 0.95

    def finer(self) -> "PivotIndex":
        """Return a copy with more lists, and more pivots to keep the candidate count similar."""
        num_lists = max(self.lists * 3 // 2, 2)
        return replace(
            self,
            pivots_per_root=2 * self.pivots_per_root,
            permutation_length=self.permutation_length * num_lists // self.lists,
            lists=num_lists,
        )


@dataclass(frozen=True)
class _Pivots:
    """Pivots for one embedding size, stored as unit ``directions`` from the sample ``centre``."""

    centre: np.ndarray
    directions: np.ndarray

    @classmethod
    def among(cls, points: np.ndarray, min_cosine: float) -> "_Pivots":
        """Select pivots spaced at least the typical distance between vectors two links apart.

        Otherwise a near-duplicate cluster would get many pivots and noise would split it among them.
        If the sample is too tightly clustered for that spacing, keep the better-separated half.
        """
        points = points.astype(np.float32)
        centre = points.mean(axis=0)
        offsets = _drop_near_points(points, min_cosine) - centre
        return cls(
            centre,
            offsets
            / (np.linalg.norm(offsets, axis=1, keepdims=True) + _ROUNDING_TOLERANCE),
        )

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each unit vector's nearest pivots, closest first."""
        count = min(count, len(self.directions))
        ranked = []
        num_batches = len(points) * len(self.directions) // _SCORES_PER_BATCH + 1
        for batch in np.array_split(points.astype(np.float32), num_batches):
            distances = (self.centre - batch) @ self.directions.T
            nearest = np.argpartition(distances, count - 1, axis=1)[:, :count]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            ranked.append(np.take_along_axis(nearest, order, axis=1))
        return np.concatenate(ranked).astype(np.int32)


def cluster_embeddings(
    vectors: DataFrame, min_cosine: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Rows are linked if the cosine similarity of their ``embedding`` is at least ``min_cosine``,
    including duplicate rows. ``component_id`` is the smallest id in the connected component (nulls
    last), and rows with that id are kept. Vectors that are null, empty or zero, or contain a null
    or non-finite value, have no links. Vectors of different dimensions never link to each other.
    """
    embedding = col("embedding")
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    digest = format_string(
        "%016x%016x", *(xxhash64(lit(salt), embedding) for salt in "ab")
    )
    keyed_vectors = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        when(is_valid, unhex(digest)).alias("node"),
        embedding,
    )

    def verify_pairs(
        left: pa.RecordBatch, right: pa.RecordBatch, candidates: np.ndarray
    ) -> np.ndarray:
        min_shared = min(index.min_shared, len(left["pivots"][0]))
        linked = candidates & (
            count_intersections(left["pivots"], right["pivots"]) >= min_shared
        )
        left_mask = linked.any(axis=1)
        right_mask = linked.any(axis=0)
        cosines = (
            _normalize_rows(left["embedding"])[left_mask]
            @ _normalize_rows(right["embedding"])[right_mask].T
        )
        linked[np.ix_(left_mask, right_mask)] &= cosines >= min_cosine
        return linked

    def is_close(left: Column, right: Column) -> Column:
        cosine = try_divide(
            _dot(left, right), sqrt(_dot(left, left) * _dot(right, right))
        )
        return (
            nanvl(cosine, lit(0))
            > math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
        )

    def assign_components(df: DataFrame) -> DataFrame:
        nodes = materialize(
            df.filter(col("node").isNotNull())
            .groupBy("node")
            .agg(F.count("*").alias("copies"), first(embedding).alias("embedding"))
        )
        indexed_nodes = materialize(
            _assign_posting_lists(nodes, *_fit_pivot_index(nodes, min_cosine, index))
        )
        links = link_within_groups(indexed_nodes, similarity, index.tile_rows)
        return with_connected_components(df.drop("embedding"), links, "vec_id").drop(
            "node"
        )

    similarity = Similarity("embedding", verify_pairs, is_close)
    components = materialize_result(assign_components, keyed_vectors)
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _fit_pivot_index(
    nodes: DataFrame, min_cosine: float, index: PivotIndex
) -> tuple[dict[int, _Pivots], PivotIndex]:
    """Return pivots for each embedding size and index parameters tuned to the target recall."""
    count = nodes.count()
    while True:
        num_pivots = min(
            index.max_pivots,
            index.pivots_per_root * math.isqrt(count),
            (count + 1) // 2,
        )
        hash_bucket = pmod(xxhash64("node"), lit(max(count, 1)))
        sampled_nodes = (
            nodes.filter(hash_bucket < 2 * (num_pivots + _NUM_PROBES))
            .orderBy("node")
            .limit(num_pivots + _NUM_PROBES)
        )
        sample = sampled_nodes.select("embedding").toArrow()
        pivots = {
            dim: _Pivots.among(points, min_cosine)
            for dim, points in _group_points_by_dimension(sample.slice(0, num_pivots))
        }
        probe_hits = [
            _probe_recall(pivots[dim], probes, min_cosine, index)
            for dim, probes in _group_points_by_dimension(sample.slice(num_pivots))
            if dim in pivots
        ]
        if not probe_hits or np.concatenate(probe_hits).mean() >= index.recall:
            return pivots, index
        if index.lists >= _MAX_POSTING_LISTS:
            logger.warning(
                "Links at a cosine of %s are too faint to be found reliably", min_cosine
            )
            return pivots, index
        index = index.finer()


def _group_points_by_dimension(sample: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for batch in sample.combine_chunks().to_batches():
        yield from (
            (dim, _normalize_rows(rows["embedding"]))
            for dim, rows in _split_by_dimension(batch)
        )


def _probe_recall(
    pivots: _Pivots, probes: np.ndarray, min_cosine: float, index: PivotIndex
) -> np.ndarray:
    """Return whether each probe would be compared with a synthetic neighbour at the threshold."""
    orthogonal = np.random.default_rng(0).normal(size=probes.shape)
    orthogonal -= (orthogonal * probes).sum(axis=1, keepdims=True) * probes
    orthogonal /= (
        np.linalg.norm(orthogonal, axis=1, keepdims=True) + _ROUNDING_TOLERANCE
    )
    neighbours = min_cosine * probes + math.sqrt(1 - min_cosine**2) * orthogonal
    probe_pivots, neighbour_pivots = (
        pivots.nearest(points, index.permutation_length)
        for points in (probes, neighbours)
    )
    pivot_matches = probe_pivots[:, :, None] == neighbour_pivots[:, None, :]
    shares_list = pivot_matches[:, : index.lists, : index.lists].any(axis=(1, 2))
    return shares_list & (
        pivot_matches.sum(axis=(1, 2)) >= min(index.min_shared, probe_pivots.shape[1])
    )


def _drop_near_points(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop points that are too similar to an earlier point."""
    batch_size = max(1, _SCORES_PER_BATCH // len(points))
    max_cosines = np.concatenate(
        [
            np.tril(points[start : start + batch_size] @ points.T, start - 1).max(
                axis=1
            )
            for start in range(0, len(points), batch_size)
        ]
    )
    return points[
        max_cosines <= max(min_cosine**2, min(np.median(max_cosines), min_cosine))
    ]


def _assign_posting_lists(
    nodes: DataFrame, pivots: dict[int, _Pivots], index: PivotIndex
) -> DataFrame:
    """Add each vector's nearest ``pivots`` and its posting list ids, ``groups``.

    Vectors with an embedding size too rare to appear in the sample share a single posting list.
    """
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    def add_nearest_pivots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, rows in _split_by_dimension(batch):
                ranked = np.zeros((len(rows), 1), np.int32)
                if dim_pivots := broadcast_pivots.value.get(dim):
                    ranked = dim_pivots.nearest(
                        _normalize_rows(rows["embedding"]), index.permutation_length
                    )
                offsets = np.arange(len(rows) + 1) * ranked.shape[1]
                yield rows.append_column(
                    "pivots", pa.ListArray.from_arrays(offsets, ranked.ravel())
                )

    schema = nodes.withColumn("pivots", lit(None).cast("array<int>")).schema
    dim = size("embedding").cast("long")
    list_ids = transform(
        F.slice("pivots", 1, index.lists), lambda pivot: dim * 2**32 + pivot
    )
    return nodes.mapInArrow(add_nearest_pivots, schema).withColumns(
        {"groups": list_ids, "n_bytes": dim * 8}
    )


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = batch["embedding"].value_lengths().to_numpy()
    return ((int(dim), batch.filter(dims == dim)) for dim in np.unique(dims))


def _normalize_rows(embeddings: pa.ListArray) -> np.ndarray:
    rows = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
