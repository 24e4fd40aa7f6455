"""Test pattern-based and tagger-based PII detection. All names and numbers are synthetic."""

import random
import re
import tracemalloc
from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

from kitroom.llm.belief_propagation import Edges, softmax, propagate_beliefs
from kitroom.llm.jobs import personal_data_report
from kitroom.llm.personal_data import find_personal_data, starter_tagger, train_tagger
from kitroom.llm.starter_annotations import generate_starter_annotations
from tests.llm.corpora import index_by_id, documents, sample_table
from tests.support import SEED, make_df, rows_of, sample_dir, values


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(d - 9 * (d > 9) for d in weighted_digits) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_matches(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts, tagger=None):
    spans_by_doc = values(
        find_personal_data(documents(spark, texts), tagger), "spans", "doc_id"
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in zip(texts, spans_by_doc)
    ]


def test_pattern_detection_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(SEED)
    parts = [
        *"@@..+- ()_😀é\n",
        "ab",
        "x.org",
        "1.",
        "25.",
        "256",
        "007",
        "4242" * 4,
        "+1 555",
    ]
    fuzz_texts = [
        "".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(1500)
    ]
    docs = documents(
        spark, [*fuzz_texts, None, "1.2.3.4", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = index_by_id(personal_data_report(spark, str(tmp_path)))
    for doc in rows_of(docs):
        row, expected_spans = report[doc["doc_id"]], ",".join(
            reference_matches(doc["text"])
        )
        assert row["base_sha256"] == sha256(expected_spans.encode()).hexdigest()
        assert row["spans"].startswith(expected_spans)
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind in REFERENCE_PATTERNS
        )
    assert all(
        sum(row[f"n_{kind}"] for row in report.values()) > 5
        for kind in REFERENCE_PATTERNS
    )


def test_tagger_has_low_false_positive_rate_on_sample_corpus_without_names(spark):
    report = index_by_id(personal_data_report(spark, sample_dir("sf0.01")))
    has_tagged_spans = [
        report[doc["doc_id"]]["spans"] != ",".join(reference_matches(doc["text"]))
        for doc in sample_table("documents")
    ]
    assert np.mean(has_tagged_spans) <= 0.005


def test_tagger_precision_and_recall_on_unseen_synthetic_texts():
    texts, spans = generate_starter_annotations(200, seed=SEED + 1000)
    expected, predicted = (
        {(i, span) for i, doc_spans in enumerate(spans_by_doc) for span in doc_spans}
        for spans_by_doc in (spans, starter_tagger().tag(texts))
    )
    assert len(expected & predicted) >= 0.93 * max(len(expected), len(predicted))


def test_tagger_precision_and_recall_on_names_in_hand_written_prose():
    lines = Path(__file__).with_name("marked_prose.txt").read_text("utf-8").splitlines()
    annotated_lines = [line for line in lines if not line.startswith("#")]
    texts = [re.sub(r"[][]", "", line) for line in annotated_lines]
    expected = {
        (text, "person", name)
        for text, line in zip(texts, annotated_lines)
        for name in re.findall(r"\[(.*?)]", line)
    }
    predicted = {
        (text, kind, text[start:end])
        for text, spans in zip(texts, starter_tagger().tag(texts))
        for kind, start, end in spans
    }
    assert len(texts) >= 100 and len(expected & predicted) >= 0.85 * max(
        len(expected), len(predicted)
    )


def exact_marginals(scores, edges):
    n_labels, n_variables = scores.shape
    assignments = np.indices([n_labels] * n_variables).reshape(n_variables, -1)
    joint_scores = np.take_along_axis(scores.T, assignments, axis=1).sum(
        axis=0, dtype=float
    )
    for edge_set in edges:
        joint_scores += edge_set.weights[
            assignments[edge_set.tails], assignments[edge_set.heads]
        ].sum(axis=0)
    return np.array(
        [np.bincount(labels, softmax(joint_scores)) for labels in assignments]
    ).T


@pytest.mark.parametrize(("mentions", "tolerance"), [([1], 1e-5), ([0, 2, 5], 0.02)])
def test_belief_propagation_matches_exact_marginals_on_small_trees_and_loops(
    mentions, tolerance
):
    rng = np.random.default_rng(SEED)
    for _ in range(30):
        chain = Edges(np.arange(5), np.arange(1, 6), rng.normal(0, 0.7, (4, 4)))
        skip = Edges(np.array(mentions), np.full(len(mentions), 6), np.eye(4))
        scores = rng.normal(0, 1.5, (4, 7))
        marginals = softmax(propagate_beliefs(scores, (chain, skip), tolerance=1e-6))
        assert marginals == pytest.approx(
            exact_marginals(scores, (chain, skip)), abs=tolerance
        )


@pytest.mark.parametrize(
    "text",
    [
        "Mr. Ilan Quenvale came. They liked Ilan Quenvale a lot.",
        "We flew to Quenvale Bay. What about Quenvale Bay?",
        "They liked Quenvale. Quenvale was late. Nobody had heard of Quenvale.",
    ],
)
def test_belief_propagation_approximates_exact_marginals_on_trained_crf(text):
    scores, chain, skip, _ = starter_tagger().field(starter_tagger().mentions([text]))
    marginals = softmax(propagate_beliefs(scores, (chain, skip)))
    assert marginals == pytest.approx(exact_marginals(scores, (chain, skip)), abs=0.05)


def test_combined_weak_cues_increase_person_probability():
    def predict_person_probability(text):
        scores, chain, skip, _ = starter_tagger().field(
            starter_tagger().mentions([text])
        )
        return softmax(propagate_beliefs(scores, (chain, skip)))[1, 0]

    cues = [
        "we asked Quenvale about it.",
        "it was painted by Quenvale.",
        "and Quenvale agreed.",
    ]
    non_person_probs = [
        1 - predict_person_probability(text) for text in (*cues, " ".join(cues))
    ]
    assert non_person_probs[-1] < min(non_person_probs[:-1]) / 2


def test_long_text_is_fully_tagged_within_memory_limit():
    tagger = starter_tagger()
    sentence = "and so on, " * 9 + "they liked Ilan Quenvale. "
    text = sentence * 40_000 + "My name is Ilan Quenvale."
    tracemalloc.start()
    (spans,) = tagger.tag([text])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [
        ("person", *match.span()) for match in re.finditer("Ilan Quenvale", text)
    ]
    assert peak_bytes < 12 * len(text)


def test_skip_edges_propagate_label_to_similar_mentions_within_document_only(spark):
    mentions = (
        "and so on, " * 2000
        + "Nobody had heard of Quénvale. They liked QUENVALE a lot."
    )
    texts = [
        f"My name is Quenvale. {mentions}",
        f"The city of Quenvale is old. {mentions}",
    ]
    expected = [("person", name) for name in ("Quenvale", "Quénvale", "QUENVALE")]
    assert detect_spans(spark, texts) == [expected, []]
    chain_only_tagger = replace(
        starter_tagger(), skip_weights=np.zeros((4, 4), np.float32)
    )
    assert detect_spans(spark, texts, chain_only_tagger)[0] != expected


@pytest.mark.parametrize("name", ["Quenvale", "Li", "Wu"])
@pytest.mark.parametrize("place", [0, 100, 200])
def test_single_introduction_disambiguates_all_mentions(name, place):
    mentions = [f"Nobody had heard of {name}.", f"They liked {name} a lot."] * 100
    person_text, city_text = (
        " ".join([*mentions[:place], introduction, *mentions[place:]])
        for introduction in (f"My name is {name}.", f"The city of {name} is old.")
    )
    expected_spans = [
        ("person", *match.span()) for match in re.finditer(name, person_text)
    ]
    assert starter_tagger().tag([person_text, city_text]) == [expected_spans, []]


def test_tags_every_mention_in_repeated_short_sentences():
    text = "My name is Quenvale. " + "What about Quenvale? " * 200
    assert len(starter_tagger().tag([text])[0]) == 201


def test_high_confidence_mention_propagates_label_to_weak_mention():
    text = "Dear Quenvale,\n And so on and so on. Quenvale was late."
    assert len(starter_tagger().tag([text])[0]) == 2


def test_tagger_spans_merge_with_pattern_spans_without_overlap(spark):
    text = (
        "Dear Laura Brindlewick,\nSend it to 12 Harrowby Street, please. Passport number X123456789"
        " was lost. Write to laura.brindlewick@example.org for more."
    )
    assert detect_spans(spark, [text, "9" * 300_000 + " " + "a" * 300_000 + "@"]) == [
        [
            ("email", "laura.brindlewick@example.org"),
            ("account", "X123456789"),
            ("address", "12 Harrowby Street"),
            ("person", "Laura Brindlewick"),
        ],
        [],
    ]


def test_tagger_learns_from_custom_annotations(spark):
    names = [
        f"{initial}{suffix}"
        for initial in "BCDFG"
        for suffix in ("alo", "imu", "ozy", "eka")
    ]
    rows = [
        (f"goalie {name} saved at {name[::-1].title()}", [("person", 7, 11)])
        for name in names
    ]
    schema = "text string, spans array<struct<kind:string,start:long,end:long>>"
    tagger = train_tagger(make_df(spark, schema, [*rows, (None, None)]))
    assert detect_spans(spark, ["goalie Wex saved at Yorn"], tagger) == [
        [("person", "Wex")]
    ]
