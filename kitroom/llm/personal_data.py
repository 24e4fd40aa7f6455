"""Detect personal data (PII), using patterns for fixed formats and a skip-chain tagger otherwise.

Each text is tagged in full and independently, so detection takes one pass with no shuffle.
"""

from bisect import bisect_left
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from kitroom.llm.arrays import as_strings, map_chunks
from kitroom.llm.contact_patterns import Span, pattern_spans
from kitroom.llm.corpus import doc_id, text_or_empty
from kitroom.llm.skip_chain import SkipChainTagger
from kitroom.llm.starter_annotations import (
    generate_starter_annotations,
    starter_classes,
)

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN)})
# Small enough for the tagger's inference messages for one chunk to fit in the CPU cache.
_CHUNK_BYTES = 128 << 10


def find_personal_data(
    docs: DataFrame, tagger: SkipChainTagger | None = None
) -> DataFrame:
    """Return each ``doc_id`` with its ``spans`` of ``kind``, ``start`` and ``end``, in code points.

    Pattern matches come first, ordered by kind (``email``, ``ip``, ``card``, ``phone``) and then by
    start. Tagger spans (``account``, ``address``, ``person``) follow, ordered the same way, and are
    dropped if they overlap a pattern match. A null or empty text has no spans.

    Args:
        tagger: a tagger from :func:`train_tagger`. Defaults to one trained on synthetic sentences.
    """
    tagger = tagger or starter_tagger()

    def detect_spans(chunk: pa.RecordBatch) -> dict:
        texts = as_strings(chunk["text"])
        spans = map(_merge_spans, map(pattern_spans, texts), tagger.tag(texts))
        return {"doc_id": chunk["doc_id"], "spans": list(spans)}

    return map_chunks(
        docs.select(doc_id(), text_or_empty()),
        detect_spans,
        _RESULT_SCHEMA,
        _CHUNK_BYTES,
    )


def train_tagger(annotated_df: DataFrame, max_examples: int = 2000) -> SkipChainTagger:
    """Fit a tagger on at most ``max_examples`` rows of ``text`` and ``spans``, sampled by hash.

    Spans must use one of the tagger's three kinds. Null ``spans`` are treated as empty.
    """
    rows = (
        annotated_df.select(text_or_empty(), "spans")
        .orderBy(xxhash64("text"))
        .take(max_examples)
    )
    spans = [[Span(**span.asDict()) for span in row["spans"] or []] for row in rows]
    return SkipChainTagger.fit([row["text"] for row in rows], spans, starter_classes())


@cache
def starter_tagger() -> SkipChainTagger:
    """Return a tagger trained on common phrases that introduce a person, address or account."""
    return SkipChainTagger.fit(*generate_starter_annotations(), starter_classes())


def _merge_spans(by_format: list[Span], tagged: list[Span]) -> list[Span]:
    sorted_spans = sorted(by_format, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    running_max_end = [0, *accumulate((span.end for span in sorted_spans), max)]
    non_overlapping = [
        span
        for span in tagged
        if running_max_end[bisect_left(starts, span.end)] <= span.start
    ]
    return by_format + sorted(non_overlapping)
