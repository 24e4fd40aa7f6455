"""Exact substring deduplication of long byte strings, using a sparse, distributed suffix array.

Texts are split into anchored pieces, and all pieces that can contain the same window share a
bucket. Pieces with the same hash are already known duplicates, so they are deduplicated before the
shuffle. Bytes are fetched only for buckets with multiple distinct pieces, and a deep-shallow suffix
sort of each such bucket finds the exact boundaries of the repeats.

A bucket too large for one task is split by the anchor's offset in the window (its lead). Windows
with similar offsets share a longer substring, which becomes the key of a sub-bucket. At the finest
granularity, pieces can differ only in their first and last byte, which bounds the bucket size.
Every bucket is sorted.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from kitroom.llm.anchored_pieces import MIN_WINDOW, PIECE_FIELDS, ByteWindows
from kitroom.llm.arrays import as_bytes, map_chunks
from kitroom.llm.corpus import document_key, text_or_empty
from kitroom.operators.skew import join_aggregate
from kitroom.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
    release,
    release_shuffles,
)
from kitroom.session import get_shuffle_partitions

_PIECES_PER_SORT = 4000
_MIN_STRIDE = 2
_DOCUMENT_KEY_FIELDS = {"doc_id": pa.int64(), "text_hash": pa.int64()}
_PIECES_SCHEMA = pa.schema(
    _DOCUMENT_KEY_FIELDS | dict.fromkeys(PIECE_FIELDS, pa.int64())
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 400, max_bucket: int = 2000
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_bytes``, ``removed`` byte ranges and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_length`` bytes that also
    occurs at another position, in the same row or a different one. All occurrences are removed, so
    a duplicated text that is long enough is removed entirely. Ranges are maximal, from ``start`` to
    ``end`` (exclusive). They may split a multi-byte character, which is why ``kept`` is binary. A
    null text is treated as empty.

    Args:
        max_bucket: buckets with more distinct pieces are split. This never changes the result.
    """
    if min_length < MIN_WINDOW:
        raise ValueError(f"Repeats must be at least {MIN_WINDOW} bytes long")
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    spans = materialize_result(
        lambda df: _find_spans_to_remove(df, ByteWindows(min_length), max_bucket), texts
    )
    release_shuffles(docs.sparkSession)
    texts_with_spans = texts.join(spans.hint("merge"), "doc", "left").select(
        "doc.doc_id", "text", "spans"
    )
    return map_chunks(texts_with_spans, _remove_spans_from_chunk, _RESULT_SCHEMA)


def _find_spans_to_remove(
    texts: DataFrame, windows: ByteWindows, max_bucket: int
) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` to remove from each affected ``doc``."""
    duplicate_spans, candidates = _deduplicate_pieces(
        materialize(_pieces(texts, windows))
    )
    release_shuffles(texts.sparkSession)
    candidates = _with_contexts(candidates, texts)

    span_dfs = [duplicate_spans]
    stride = windows.leads
    is_oversized = col("rivals") > max_bucket
    while True:
        candidates, metrics = materialize_with_metrics(
            candidates, large=count_if(is_oversized)
        )
        release_shuffles(texts.sparkSession)
        if not metrics["large"] or stride <= _MIN_STRIDE:
            break
        span_dfs.append(
            _find_repeats_by_suffix_sort(candidates.filter(~is_oversized), windows)
        )
        stride = max(math.isqrt(stride), _MIN_STRIDE)
        duplicate_spans, candidates = _deduplicate_pieces(
            _split_pieces(candidates.filter(is_oversized), windows, stride)
        )
        span_dfs.append(duplicate_spans)
    span_dfs.append(_find_repeats_by_suffix_sort(candidates, windows))
    return (
        reduce(DataFrame.unionByName, span_dfs)
        .groupBy(struct(*_DOCUMENT_KEY_FIELDS).alias("doc"))
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
    )


def _pieces(texts: DataFrame, windows: ByteWindows) -> DataFrame:
    def extract_pieces(portion: pa.RecordBatch) -> dict:
        pieces = [windows.pieces(text) for text in as_bytes(portion["text"])]
        doc_indices = np.repeat(
            np.arange(len(portion)), [doc_pieces.shape[1] for doc_pieces in pieces]
        )
        key_columns = {
            name: portion[name].take(doc_indices) for name in _DOCUMENT_KEY_FIELDS
        }
        return key_columns | dict(zip(PIECE_FIELDS, np.hstack(pieces)))

    return map_chunks(texts.select("doc.*", "text"), extract_pieces, _PIECES_SCHEMA)


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all duplicate pieces, and the distinct pieces that share a bucket."""
    dedup_keys = ["bucket", "digest"]
    is_run = col("reach") > col("start") + col("length")
    distinct_pieces = materialize(
        pieces.groupBy(*dedup_keys).agg(
            ((count("*") > 1) | bool_or(is_run)).alias("is_copied"),
            *(
                first(name).alias(name)
                for name in pieces.drop(*dedup_keys, "reach").columns
            ),
        )
    )
    duplicate_spans = materialize(
        pieces.join(
            distinct_pieces.filter("is_copied"), dedup_keys, "left_semi"
        ).select(*_DOCUMENT_KEY_FIELDS, "start", col("reach").alias("end"))
    )
    release(pieces)
    bucket_sizes = (
        distinct_pieces.groupBy("bucket")
        .agg(count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    return duplicate_spans, join_aggregate(
        distinct_pieces.drop("is_copied", "digest"), bucket_sizes, "bucket", how="inner"
    )


def _with_contexts(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each piece's bytes as ``context``."""
    piece_struct = struct(*pieces.drop(*_DOCUMENT_KEY_FIELDS).columns)
    pieces_by_doc = pieces.groupBy(struct(*_DOCUMENT_KEY_FIELDS).alias("doc")).agg(
        collect_list(piece_struct).alias("pieces")
    )
    return (
        texts.dropDuplicates(["doc"])
        .join(pieces_by_doc, "doc")
        .select("doc.*", "text", inline("pieces"))
        .withColumn("context", substring("text", col("start") + 1, col("length")))
        .drop("text")
    )


def _split_pieces(pieces: DataFrame, windows: ByteWindows, stride: int) -> DataFrame:
    """Split pieces into sub-buckets wherever the anchor offset crosses a multiple of ``stride``."""
    lead = col("lead")
    length = col("length")
    step = col("step")
    min_lead = lead - (length - windows.length)
    low = step * stride
    high = least(step * stride + stride, lit(windows.leads)) - 1
    common_substring = substring(
        "context", lead - low + 1, windows.length - (high - low)
    )
    new_lead = least(lead, high)
    new_length = new_lead - greatest(min_lead, low) + windows.length
    new_start = col("start") + lead - new_lead
    context = substring("context", lead - new_lead + 1, new_length)
    steps = sequence(floor(min_lead / stride), floor(lead / stride))
    return pieces.withColumn("step", explode(steps)).select(
        *_DOCUMENT_KEY_FIELDS,
        new_start.alias("start"),
        new_length.alias("length"),
        (new_start + new_length).alias("reach"),
        new_lead.alias("lead"),
        xxhash64(step, common_substring).alias("bucket"),
        xxhash64(context, new_lead).alias("digest"),
        context.alias("context"),
    )


def _find_repeats_by_suffix_sort(pieces: DataFrame, windows: ByteWindows) -> DataFrame:
    """Find repeated spans by suffix-sorting whole buckets, in batches of a few thousand pieces."""
    n_batches = max(
        get_shuffle_partitions(pieces.sparkSession), pieces.count() // _PIECES_PER_SORT
    )

    def find_repeats_in_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("bucket")
        _, bucket_starts = np.unique(batch["bucket"], return_index=True)
        buckets = [
            range(start, end) for start, end in pairwise([*bucket_starts, len(batch)])
        ]
        leads = batch["lead"].to_numpy()
        max_leads, min_leads = windows.repeated_leads(
            as_bytes(batch["context"]), leads, buckets
        )
        anchors = batch["start"].to_numpy() + leads
        spans = {
            "start": anchors - max_leads,
            "end": anchors - min_leads + windows.length,
        }
        return pa.table(
            {name: batch[name] for name in _DOCUMENT_KEY_FIELDS} | spans
        ).filter(min_leads >= 0)

    return (
        pieces.withColumn("lane", pmod("bucket", lit(n_batches)))
        .groupBy("lane")
        .applyInArrow(
            find_repeats_in_batch, "doc_id long, text_hash long, start long, end long"
        )
    )


def _remove_spans_from_chunk(portion: pa.RecordBatch) -> dict:
    texts = as_bytes(portion["text"])
    removed = [
        _merge_overlapping_spans(spans or []) for spans in portion["spans"].to_pylist()
    ]
    return {
        "doc_id": portion["doc_id"],
        "n_bytes": [len(text) for text in texts],
        "removed": removed,
        "kept": list(map(_remove_byte_ranges, texts, removed)),
    }


def _merge_overlapping_spans(sorted_spans: list[dict]) -> list[dict]:
    merged = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_byte_ranges(text: bytes, runs: list[dict]) -> bytes:
    starts = [0, *(run["end"] for run in runs)]
    ends = [*(run["start"] for run in runs), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))
