"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The parity sketches of similar sets differ in a bounded number of blocks, so by the pigeonhole
principle any larger selection of blocks contains a match. The join uses block keys, in three steps:

1. Filter out documents with too many unique blocks, which is usually most of them.
2. Deduplicate sets and keep each one's rarest blocks, so common passages generate no candidates.
3. Check sets that share a rare block against the Hamming bound, then compute their intersection.

Shingles are compared by 64-bit hash. Barring collisions, there are no false positives or negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    struct,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from kitroom.llm.arrays import DOCUMENT_KEY, count_intersections, map_chunks
from kitroom.llm.corpus import document_key, lookup_table, text_or_empty, row_struct
from kitroom.llm.linking import (
    Similarity,
    link_within_groups,
    with_connected_components,
)
from kitroom.llm.parity_sketches import Sketcher, set_sizes, shingle_sets
from kitroom.operators.skew import join_aggregate
from kitroom.scratch import materialize, materialize_result, release_shuffles

_HASHES = pa.list_(pa.int64())
_BANDS = pa.list_(pa.struct({"tolerance": pa.int32(), "keys": _HASHES}))
_SKETCHES_SCHEMA = pa.schema(
    {
        "doc": DOCUMENT_KEY,
        "n_shingles": pa.int64(),
        "node": pa.binary(),
        "bands": _BANDS,
    }
)
_SETS_SCHEMA = pa.schema(
    {"node": pa.binary(), "copies": pa.int64(), "shingles": _HASHES, "bands": _BANDS}
)
_MAX_BANDS = 8


def jaccard_classes(
    docs: DataFrame, percent: int = 80, width: int = 5, tile_rows: int = 1536
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``percent``. ``n_links`` counts the other rows that are directly linked, including duplicates.
    ``component_id`` is the smallest id in the connected component, with nulls ordered last. Null
    and blank texts are never linked.

    Args:
        tile_rows: approximate maximum number of sets per side that a task compares at once.
    """
    clusters = _classes(docs, percent, width, tile_rows)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5, tile_rows: int = 1536
) -> DataFrame:
    """Keep one row, with the smallest id, from each cluster found by :func:`jaccard_classes`.

    Rows with no words are only deduplicated when both id and text match exactly.
    """
    docs_to_drop = materialize_result(
        lambda df: _find_docs_to_drop(_classes(df, percent, width, tile_rows)), docs
    )
    keyed_docs = docs.select(document_key(), row_struct())
    docs_to_deduplicate = lookup_table(docs_to_drop.filter("keep_one").select("doc"))
    return (
        keyed_docs.join(lookup_table(docs_to_drop.select("doc")), "doc", "left_anti")
        .unionByName(
            keyed_docs.join(docs_to_deduplicate, "doc", "left_semi").dropDuplicates(
                ["doc"]
            )
        )
        .select("row.*")
    )


def _find_docs_to_drop(clusters: DataFrame) -> DataFrame:
    """Return each ``doc`` key with rows to drop, with ``keep_one`` set if one row should remain."""
    return (
        clusters.groupBy("doc", "is_first")
        .count()
        .filter(~col("is_first") | (col("count") > 1))
        .select("doc", col("is_first").alias("keep_one"))
    )


def _classes(docs: DataFrame, percent: int, width: int, tile_rows: int) -> DataFrame:
    if not 1 <= percent <= 100 or width < 1:
        raise ValueError(
            "The threshold must be 1 to 100 percent, and a shingle needs a word"
        )
    sketcher = Sketcher(percent)

    def verify(
        left: pa.RecordBatch, right: pa.RecordBatch, candidate_mask: np.ndarray
    ) -> np.ndarray:
        return _verify_similarity(
            left["shingles"], right["shingles"], candidate_mask, sketcher
        )

    def is_close(left: Column, right: Column) -> Column:
        overlap = size(array_intersect(left, right))
        total_size = size(left) + size(right)
        return overlap.cast("long") * (300 + percent) >= total_size.cast("long") * (
            100 + percent
        )

    def cluster_texts(texts: DataFrame) -> DataFrame:
        screened = materialize_result(
            lambda df: _screen_candidates(df, sketcher, width), texts
        )
        release_shuffles(texts.sparkSession)
        candidates = materialize_result(
            _assign_candidate_groups,
            _build_candidate_sets(texts, screened, sketcher, width),
        )
        links = link_within_groups(
            candidates, Similarity("shingles", verify, is_close), tile_rows
        )
        ranked = screened.withColumn(
            "rank", struct(isnull("doc.doc_id").alias("last"), "doc")
        )
        return with_connected_components(ranked, links, "rank").select(
            "doc",
            "doc.doc_id",
            "n_shingles",
            "n_links",
            col("component_id.doc.doc_id").alias("component_id"),
            (col("component_id") == col("rank")).alias("is_first"),
        )

    return materialize_result(
        cluster_texts, docs.select(document_key(), text_or_empty())
    )


def _sketch_id() -> Column:
    """Build a unique ``sketch`` id from the ``member`` id and the band index ``place``."""
    return (col("member") * _MAX_BANDS + col("place")).alias("sketch")


def _blocks(sketches: DataFrame) -> DataFrame:
    return sketches.select("member", posexplode("bands").alias("place", "band")).select(
        "member",
        _sketch_id(),
        (size("band.keys") - col("band.tolerance")).alias("must_agree"),
        explode("band.keys").alias("key"),
    )


def _with_member_ids(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("member", monotonically_increasing_id()))


def _screen_candidates(texts: DataFrame, sketcher: Sketcher, width: int) -> DataFrame:
    """Return each ``doc`` with ``n_shingles``, its set digest ``node`` and a ``may_link`` flag."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], width)
        return {
            "doc": batch["doc"],
            "n_shingles": [len(shingles) for shingles in sets],
            "node": [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            "bands": [sketcher.fullest_blocks(shingles) for shingles in sets],
        }

    sketches = _with_member_ids(map_chunks(texts, sketch_batch, _SKETCHES_SCHEMA))
    unique_block_counts = (
        _blocks(sketches)
        .groupBy("key")
        .agg(F.min("sketch").alias("sketch"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("sketch")
        .agg(count("*").alias("unshared"))
    )
    doc_columns = ["member", "doc", "n_shingles", "node"]
    return (
        sketches.select(
            *doc_columns,
            posexplode_outer("bands.tolerance").alias("place", "tolerance")
        )
        .select(*doc_columns, _sketch_id(), "tolerance")
        .join(unique_block_counts, "sketch", "left")
        .groupBy(*doc_columns)
        .agg(bool_or(zeroifnull("unshared") <= col("tolerance")).alias("may_link"))
        .drop("member")
    )


def _build_candidate_sets(
    texts: DataFrame, screened: DataFrame, sketcher: Sketcher, width: int
) -> DataFrame:
    """Return the distinct sets that passed screening, with their shingles and all their blocks."""

    def build_sets(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], width)
        return {
            "node": batch["node"],
            "copies": batch["copies"],
            "shingles": [shingles.view(np.int64) for shingles in sets],
            "bands": [sketcher.all_blocks(shingles) for shingles in sets],
        }

    representatives = materialize(
        screened.filter("may_link")
        .groupBy("node")
        .agg(F.min("doc").alias("doc"), count("*").alias("copies"))
    )
    candidate_texts = (
        texts.join(lookup_table(representatives), "doc")
        .drop("doc")
        .dropDuplicates(["node"])
    )
    return map_chunks(candidate_texts, build_sets, _SETS_SCHEMA)


def _assign_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return the sets that share a rare block with another set, with their candidate ``groups``.

    Similar sets match on at least ``must_agree`` blocks, so dropping a set's ``must_agree - 1`` most
    frequent blocks preserves the rarest match. Blocks with the same minimum member id form a single
    group, so a set is shuffled once per group rather than once per shared block.
    """
    sets = _with_member_ids(sets)
    blocks = _blocks(sets)
    shared_keys = (
        blocks.groupBy("key").agg(count("*").alias("holders")).filter("holders > 1")
    )
    frequency_window = Window.partitionBy("sketch").orderBy(desc("holders"), "key")
    rare_blocks = materialize(
        join_aggregate(blocks, shared_keys, "key", how="inner")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") >= col("must_agree"))
        .select("member", "key")
    )
    group_ids = (
        rare_blocks.groupBy("key")
        .agg(F.min("member").alias("leader"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    member_groups = (
        join_aggregate(rare_blocks, group_ids, "key", how="inner")
        .groupBy("member")
        .agg(collect_set("leader").alias("groups"))
    )
    return sets.join(member_groups, "member").select(
        "node", "copies", "groups", "shingles", (size("shingles") * 8).alias("n_bytes")
    )


def _verify_similarity(
    left: pa.ListArray,
    right: pa.ListArray,
    candidate_mask: np.ndarray,
    sketcher: Sketcher,
) -> np.ndarray:
    is_similar = candidate_mask & sketcher.may_be_similar(left, right)
    left_mask = is_similar.any(axis=1)
    right_mask = is_similar.any(axis=0)
    left = left.filter(left_mask)
    right = right.filter(right_mask)
    intersection_sizes = count_intersections(left, right)
    union_sizes = set_sizes(left)[:, None] + set_sizes(right) - intersection_sizes
    is_similar[np.ix_(left_mask, right_mask)] &= (
        100 * intersection_sizes >= sketcher.percent * union_sizes
    )
    return is_similar
