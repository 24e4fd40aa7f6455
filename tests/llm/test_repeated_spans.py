"""Test repeated byte span removal against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from kitroom.llm.deep_shallow import sort_suffixes
from kitroom.llm.jobs import repeated_span_report
from kitroom.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import (
    MANY_TASKS_CONF,
    documents,
    apply_random_edits,
    sample_table,
    generate_words,
)
from tests.support import SEED, assert_same_rows, rows_of, sample_dir, settings, values


def brute_force_repeated_spans(docs, length):
    texts = [(doc["text"] or "").encode() for doc in docs]
    hashes = [
        [hash(t[offset : offset + length]) for offset in range(len(t) - length + 1)]
        for t in texts
    ]
    counts = Counter(window_hash for doc_hashes in hashes for window_hash in doc_hashes)
    for doc, text, doc_hashes in zip(docs, texts, hashes):
        removal_mask = bytearray(len(text))
        for offset, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[offset : offset + length] = b"x" * length
        yield {
            "doc_id": doc["doc_id"],
            "n_bytes": len(text),
            "removed": [match.span() for match in re.finditer(b"x+", removal_mask)],
            "kept": bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        }


def collect_removals(docs, *args):
    rows = rows_of(remove_repeated_spans(docs, *args))
    return [
        row | {"removed": [tuple(span.values()) for span in row["removed"]]}
        for row in rows
    ]


@example_settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 20, b"\0" * 30]), max_size=12
    )
)
def test_suffixes_are_sorted_lexicographically(parts):
    text = b"".join(parts)
    suffixes = [text[offset:] for offset in range(len(text) + 1)] * 2
    order = sort_suffixes(suffixes, range(len(suffixes)))
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_sample_corpus_removals_match_brute_force(spark):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_repeated_spans(sample_table("documents"), 400)
    ]
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)
    assert_same_rows(repeated_span_report(spark, sample_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    ("length", "max_bucket"), [(400, 3), (50, 1), (21, 2000), (8, 2)]
)
def test_splitting_large_buckets_preserves_results(spark, length, max_bucket):
    rng = random.Random(SEED)
    passage = generate_words(rng, 150)
    texts = [
        *(
            " ".join(apply_random_edits(rng, passage, 3)[rng.randrange(60) :])
            for _ in range(40)
        ),
        *("".join(rng.choices("ab", k=900)) for _ in range(10)),
        *(
            "q" * length,
            "r" * (length + 1),
            "s" * 70_000 + "end",
            "<" + "xyz" * 300 + ">",
        ),
        *(None, "", "short", "short"),
    ]
    docs = documents(spark, texts)
    with settings(spark, MANY_TASKS_CONF):
        assert_same_rows(
            collect_removals(docs, length, max_bucket),
            brute_force_repeated_spans(rows_of(docs), length),
        )


def test_minimum_span_length_is_inclusive(spark):
    rng = random.Random(SEED)
    below_min, at_min, padding = (
        rng.randbytes(70_000).hex()[:size] for size in (399, 400, 65_400)
    )
    texts = [f"({below_min})", f"[{below_min}]", f"{padding}({at_min})", f"[{at_min}]"]
    removed = values(
        remove_repeated_spans(documents(spark, texts)), "removed", order="doc_id"
    )
    assert removed == [
        [],
        [],
        [{"start": 65_401, "end": 65_801}],
        [{"start": 1, "end": 401}],
    ]
