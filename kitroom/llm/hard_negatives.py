"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor and scores just below one of its positives.

Vectors are quantized to integers, so scores are exact and reproducible across machines. Anchors and
candidates are partitioned into blocks, and each pair of blocks is multiplied tile by tile with
Strassen's algorithm. Score matrices are never shuffled: the first pass keeps a heap of the top
positives per anchor, and the second keeps a heap per positive of the top rows in its score window.
The global top-k is a subset of the per-block top-k results, so Spark merges them with a final top-k.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from kitroom.llm.arrays import offsets
from kitroom.llm.strassen import inner_products
from kitroom.operators.skew import top_n_per_group
from kitroom.scratch import materialize, materialize_with_metrics, materialize_result

_NO_SCORE = np.iinfo(np.int64).min
# Inner products are bounded by the maximum squared norm.
_MAX_SQUARED_NORM = 2.0**62
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class MiningConfig:
    """Settings for selecting each anchor's positives and negatives.

    Attributes:
        positives: number of top-scoring rows with the anchor's label to use as positives.
        negatives: number of negatives per positive.
        window: minimum and maximum score of a negative, as percentages of the positive's score.
        scale: quantization scale; a component ``x`` becomes ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 5
    window: tuple[int, int] = (80, 100)
    scale: int = 256


@dataclass(frozen=True)
class TilingConfig:
    """Block and tile sizes for the matrix multiplication. These do not affect the result.

    Attributes:
        block_bytes: approximate maximum size of a block of vectors. A task holds two blocks.
        tile_rows: maximum number of anchors, and of candidates, in one multiplication.
        base: matrix size of the base case in Strassen's recursion.
    """

    block_bytes: int = 16 << 20
    tile_rows: int = 512
    base: int = 16


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``(anchor_id, positive_id, negative_id)`` triplets with ``rank`` and both scores.

    ``vectors`` needs an integer ``vec_id``, an integer ``label`` and an ``embedding``; other columns
    are only used by ``is_anchor``. Candidates are ranked by descending score, with ties going to the
    smaller id. A positive that scores below zero has an empty score window.

    Rows with a null id, label or vector, or a null or non-finite component, are ignored. Shorter
    vectors, including empty ones, are zero-padded. Duplicate rows count separately, but a row is
    never a positive for an anchor with the same id. The result is empty if there are no anchors.

    Raises:
        ValueError: if the scaled vector norms are large enough for a score to overflow 64 bits.
    """

    def mine_triplets(quantized_df: DataFrame) -> DataFrame:
        candidates, metrics = materialize_with_metrics(
            quantized_df,
            rows=F.count("*"),
            anchors=count_if("is_anchor"),
            components=zeroifnull(F.max(size("vector"))),
            squared_length=zeroifnull(F.max(_squared_norm("vector"))),
        )
        if metrics["squared_length"] > _MAX_SQUARED_NORM:
            raise ValueError(
                f"Scores would not fit 64 bits; choose a scale below {config.scale}"
            )
        block_rows = max(1, tiling.block_bytes // (8 * metrics["components"] + 64))
        blocks = _Blocks.covering(
            candidates, metrics["anchors"], metrics["rows"], block_rows
        )

        anchors = candidates.filter("is_anchor")
        positives = blocks.best(
            anchors, partial(_top_k_positives, tiling), config.positives
        )
        positives = materialize(_with_score_windows(positives, config))
        windows = positives.groupBy("row").agg(
            collect_list(struct("heap", "low", "high")).alias("windows")
        )
        anchors = anchors.join(windows, "row")
        negatives = blocks.best(
            anchors, partial(_top_k_in_windows, tiling), config.negatives
        )
        return negatives.join(positives, ["row", "heap", "anchor_id"]).selectExpr(
            *("anchor_id", "positive_id", "place AS rank", "vec_id AS negative_id"),
            *("positive_score", "score AS negative_score"),
        )

    return materialize_result(
        mine_triplets, _quantize_vectors(vectors, is_anchor, config.scale)
    )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return vectors.filter(is_finite & isnotnull("vec_id") & isnotnull("label")).select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("long"),
        col("label").cast("long"),
        transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
            "vector"
        ),
        is_anchor.alias("is_anchor"),
    )


def _squared_norm(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _with_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Assign each positive a ``heap`` id and ``low`` and ``high`` score bounds for its negatives."""
    low, high = (
        f"CAST(score AS decimal(19, 0)) * {percent} / 100" for percent in config.window
    )
    return positives.selectExpr(
        *(
            "row",
            "anchor_id",
            "place AS heap",
            "vec_id AS positive_id",
            "score AS positive_score",
        ),
        f"bigint(ceil({low})) AS low",
        f"bigint(floor({high})) AS high",
    ).filter("low <= high")


@dataclass(frozen=True)
class _Blocks:
    """A blocked cross join of anchors and ``candidates``, with one group per pair of blocks."""

    candidates: DataFrame
    anchor_blocks: int
    candidate_blocks: int

    @classmethod
    def covering(
        cls, candidates: DataFrame, anchors: int, num_rows: int, block_rows: int
    ) -> "_Blocks":
        """Choose the fewest blocks that fit the size limit and still give every core a pair."""
        anchor_blocks = anchors // block_rows + 1
        cores = candidates.sparkSession.sparkContext.defaultParallelism
        return cls(
            candidates,
            anchor_blocks,
            max(num_rows // block_rows + 1, cores // anchor_blocks),
        )

    def best(
        self,
        anchors: DataFrame,
        search: Callable[[int, pa.Table, pa.Table], pa.Table],
        count: int,
    ) -> DataFrame:
        """Run ``search`` on all block pairs and keep the top ``count`` per heap, ranked in ``place``."""

        def search_block_pair(
            anchor_block: pa.Table, candidate_block: pa.Table
        ) -> pa.Table:
            return search(count, anchor_block, candidate_block)

        anchor_groups = self._dealt(anchors, "anchor_block", "candidate_block")
        candidate_groups = self._dealt(
            self.candidates, "candidate_block", "anchor_block"
        )
        entries = anchor_groups.cogroup(candidate_groups).applyInArrow(
            search_block_pair,
            "row long, anchor_id long, heap int, vec_id long, score long",
        )
        return top_n_per_group(
            entries, ["row", "heap"], [desc("score"), "vec_id"], count
        )

    def _dealt(
        self, df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        """Assign rows to blocks, replicate them per block of the other side, and group by pair.

        Blocks are hashed on the row id, so frequent labels, ids or vectors cannot cause skew.
        """
        block_counts = {
            "anchor_block": self.anchor_blocks,
            "candidate_block": self.candidate_blocks,
        }
        replicated_df = df.select(
            *(col(name).alias(name) for name in df.drop("is_anchor").columns),
            pmod(xxhash64("row"), lit(block_counts[block_col]))
            .cast("int")
            .alias(block_col),
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))).alias(
                other_block_col
            ),
        )
        # Block pairs are small but CPU-heavy, so the partition count must not be based on data size.
        num_partitions = min(4 * math.prod(block_counts.values()), _MAX_TASKS)
        return replicated_df.repartition(num_partitions, *block_counts).groupBy(
            *block_counts
        )


class _TopKHeaps:
    """A collection of min-heaps, each holding its top ``capacity`` (score, id) pairs so far."""

    def __init__(self, num_heaps: int, capacity: int):
        self._capacity = capacity
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(num_heaps)]
        self._to_beat = np.full(num_heaps, _NO_SCORE)

    def offer(
        self, heap_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Update each heap from its row of ``scores``. Mutates ``scores``; ``ids`` must be in order."""
        for _ in range(self._capacity):
            columns = scores.argmax(axis=1)
            max_scores = scores[np.arange(len(heap_indices)), columns]
            accepted = np.flatnonzero(max_scores > self._to_beat[heap_indices])
            if not len(accepted):
                return
            entries = (
                heap_indices[accepted],
                max_scores[accepted],
                ids[columns[accepted]],
            )
            for heap_index, score, vec_id in zip(
                *(column.tolist() for column in entries)
            ):
                self._push(heap_index, score, vec_id)
            scores[accepted, columns[accepted]] = _NO_SCORE

    def entries(self, heap_keys: pa.Table) -> pa.Table:
        """Return one row per heap entry, with the heap's key columns, ``vec_id`` and ``score``."""
        sizes = np.array([len(heap) for heap in self._heaps], np.int64)
        pairs = [pair for heap in self._heaps for pair in heap]
        return (
            heap_keys.take(np.repeat(np.arange(len(heap_keys)), sizes))
            .append_column(
                "vec_id", pa.array([-negated_id for _, negated_id in pairs], pa.int64())
            )
            .append_column("score", pa.array([score for score, _ in pairs], pa.int64()))
        )

    def _push(self, heap_index: int, score: int, vec_id: int) -> None:
        heap = self._heaps[heap_index]
        insert = heapq.heappush if len(heap) < self._capacity else heapq.heapreplace
        insert(heap, (score, -vec_id))
        if len(heap) == self._capacity:
            self._to_beat[heap_index] = heap[0][0]


def _top_k_positives(
    tiling: TilingConfig, count: int, anchors: pa.Table, others: pa.Table
) -> pa.Table:
    """Return the top ``count`` same-label candidates for each anchor.

    After sorting by label, most tile pairs have no label in common and can be skipped.
    """
    anchors = anchors.sort_by("label")
    others = others.sort_by([("label", "ascending"), ("vec_id", "ascending")])
    heaps = _TopKHeaps(len(anchors), count)
    anchor_ids = anchors["vec_id"].to_numpy()
    for rows, scores, ids in _tile_scores(anchors, others, np.equal, tiling):
        heaps.offer(
            rows, np.where(anchor_ids[rows, None] == ids, _NO_SCORE, scores), ids
        )
    return heaps.entries(
        _build_heap_keys(anchors, pa.array(np.zeros(len(anchors), np.int32)))
    )


def _top_k_in_windows(
    tiling: TilingConfig, count: int, anchors: pa.Table, others: pa.Table
) -> pa.Table:
    anchor_windows = anchors["windows"].combine_chunks()
    windows = anchor_windows.flatten()
    anchor_indices = pc.list_parent_indices(anchor_windows).to_numpy()
    low, high = (windows.field(bound).to_numpy()[:, None] for bound in ("low", "high"))
    heaps = _TopKHeaps(len(windows), count)
    window_offsets = offsets(anchor_windows.value_lengths())
    for rows, scores, ids in _tile_scores(
        anchors, others.sort_by("vec_id"), np.not_equal, tiling
    ):
        window_indices = np.arange(
            window_offsets[rows[0]], window_offsets[rows[-1] + 1]
        )
        scores = scores[anchor_indices[window_indices] - rows[0]]
        scores[(scores < low[window_indices]) | (scores > high[window_indices])] = (
            _NO_SCORE
        )
        heaps.offer(window_indices, scores, ids)
    return heaps.entries(
        _build_heap_keys(
            anchors.drop_columns("vector").take(anchor_indices), windows.field(0)
        )
    )


def _build_heap_keys(anchors: pa.Table, heap_ids: pa.Array) -> pa.Table:
    return pa.table(
        {"row": anchors["row"], "anchor_id": anchors["vec_id"], "heap": heap_ids}
    )


def _tile_scores(
    anchors: pa.Table, others: pa.Table, label_predicate: np.ufunc, tiling: TilingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield anchor indices, scores masked by ``label_predicate``, and candidate ids per tile pair."""
    if not len(anchors) or not len(others):
        return
    width = max(
        pc.max(pc.list_value_length(side["vector"])).as_py()
        for side in (anchors, others)
    )
    left = _pad_rows(anchors, width)
    right = _pad_rows(others, width)
    anchor_labels = anchors["label"].to_numpy()
    candidate_labels = others["label"].to_numpy()
    ids = others["vec_id"].to_numpy()
    for rows, columns in product(
        _split_into_tiles(len(left), tiling), _split_into_tiles(len(right), tiling)
    ):
        label_mask = label_predicate(
            anchor_labels[rows, None], candidate_labels[columns]
        )
        if label_mask.any():
            scores = inner_products(left[rows], right[columns], tiling.base)
            yield rows, np.where(label_mask, scores, _NO_SCORE), ids[columns]


def _split_into_tiles(num_rows: int, tiling: TilingConfig) -> list[np.ndarray]:
    return np.array_split(np.arange(num_rows), math.ceil(num_rows / tiling.tile_rows))


def _pad_rows(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
