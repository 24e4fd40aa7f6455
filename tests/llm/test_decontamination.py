"""Test benchmark contamination detection against a brute-force comparison at every alignment."""

import math
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from kitroom import scratch
from kitroom.llm import corpus, decontamination
from kitroom.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from kitroom.llm.jobs import contamination_report
from tests.llm.corpora import MANY_TASKS_CONF, documents, sample_table, generate_words
from tests.support import (
    SEED,
    assert_same_rows,
    make_df,
    rows_of,
    sample_dir,
    settings,
    values,
)


def make_benchmark(spark, texts):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def min_matching_words(item_words):
    return math.ceil(min(len(item_words), 16) * 13 / 16)


def contains_item(word_positions, item_words):
    min_matches = min_matching_words(item_words)
    matches_by_offset = defaultdict(list)
    for item_pos, word in enumerate(item_words):
        for doc_pos in word_positions.get(word, ()):
            matches_by_offset[doc_pos - item_pos].append(item_pos)
    spans = (
        span
        for positions in matches_by_offset.values()
        for span in zip(positions, positions[min_matches - 1 :])
    )
    return any(last - first < 16 for first, last in spans)


def brute_force_contamination(docs, items):
    def tokenize(text):
        return re.findall(r"[^\W_一-鿿]+|[一-鿿]", (text or "").lower())

    items = [(item["item_id"], tokenize(item["text"])) for item in items]
    for doc in docs:
        word_positions = defaultdict(list)
        for pos, word in enumerate(tokenize(doc["text"])):
            word_positions[word].append(pos)
        overlaps = {
            item_id: min_matching_words(item_words)
            for item_id, item_words in items
            if contains_item(word_positions, item_words)
        }
        yield {
            "doc_id": doc["doc_id"],
            "contaminated": bool(overlaps),
            "item_ids": sorted(overlaps),
            "overlap_words": max(overlaps.values(), default=0),
        }


def test_sample_corpus_matches_brute_force(spark):
    expected = list(
        brute_force_contamination(sample_table("documents"), sample_table("benchmark"))
    )
    assert 0 < sum(row["contaminated"] for row in expected) < 100
    assert_same_rows(contamination_report(spark, sample_dir("sf0.01")), expected)


def test_detects_overlap_with_any_three_substitutions_but_not_four(spark):
    item = generate_words(random.Random(SEED), 16)
    substitutions = [*combinations(range(16), 3), (0, 1, 2, 3), (3, 7, 11, 15)]
    texts = [
        "So: "
        + ", ".join(
            "x" if pos in positions else word.upper() for pos, word in enumerate(item)
        )
        for positions in substitutions
    ]
    clean_docs = drop_contaminated(
        documents(spark, texts), make_benchmark(spark, [" ".join(item)])
    )
    assert values(clean_docs, "text", order="doc_id") == texts[-2:]


@pytest.mark.parametrize("comparisons", [64, 1])
def test_repetitive_texts_and_edge_cases_match_brute_force_without_broadcast(
    spark, monkeypatch, comparisons
):
    rng = random.Random(SEED)
    monkeypatch.setattr(decontamination, "_MOST_COMPARISONS_PER_HIT", comparisons)

    def make_repetitive_text(count):
        return " ".join(rng.choices(["la", "li", "lo"], k=count))

    items = make_benchmark(
        spark, [*map(make_repetitive_text, (0, 5, 6, 7, 9, 11, 13, 15, 20, 90)), None]
    )
    docs = documents(
        spark, [make_repetitive_text(rng.randrange(60)) for _ in range(150)] + [None]
    )
    expected = list(brute_force_contamination(rows_of(docs), rows_of(items)))
    assert 10 < sum(row["contaminated"] for row in expected) < 140
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    with settings(spark, MANY_TASKS_CONF):
        assert_same_rows(find_contamination(docs, items), expected)


def test_detects_short_items_and_chinese_text(spark):
    thirteen_words = generate_words(random.Random(SEED), 13)
    problem = "小明有十二个苹果，他给了小红五个，又从商店买了八个，请问他现在一共有多少个苹果？"
    question = "Who wrote the first modern novel?"
    items = [question, problem, " ".join(thirteen_words), "Yes", "Why not", "…"]
    texts = [
        "Quiz: who wrote the FIRST modern novel",
        f"今天的作业是{problem.replace('五', '三')}答案在下面",
        " ".join(["so", *thirteen_words[:6], "swapped", *thirteen_words[7:]]),
        "yes, and why not",
        "Who wrote the last ancient novel? Not why.",
    ]
    docs = documents(spark, texts)
    items = make_benchmark(spark, items)
    actual = sorted(find_contamination(docs, items).drop("contaminated").collect())
    assert actual == [
        (0, [0], 5),
        (1, [1], 13),
        (2, [2], 11),
        (3, [3, 4], 2),
        (4, [], 0),
    ]
    assert values(drop_contaminated(docs, items, min_overlap=3), "doc_id") == [3, 4]


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    rng = random.Random(SEED)
    phrase = "which of the following is the best"
    items, texts = (
        [" ".join([phrase, *generate_words(rng, 9)]) for _ in range(n)]
        for n in (500, 1000)
    )
    texts += [items[7].replace("best", "worst"), " ".join(items[9].split()[:13])]
    docs = documents(spark, texts)
    items = make_benchmark(spark, items)
    row_counts = []
    original_store = scratch._stored_at
    original_compare = decontamination._compared

    def store_and_count(path, df):
        stored_df = original_store(path, df)
        row_counts.append(stored_df.count())
        return stored_df

    def compare_and_count(hits, passages):
        row_counts.append(hits.join(passages, "seed").count())
        return original_compare(hits, passages)

    monkeypatch.setattr(scratch, "_stored_at", store_and_count)
    monkeypatch.setattr(decontamination, "_compared", compare_and_count)
    expected = list(brute_force_contamination(rows_of(docs), rows_of(items)))
    assert [row["item_ids"] for row in expected if row["contaminated"]] == [[7], [9]]
    assert_same_rows(find_contamination(docs, items), expected)
    assert max(row_counts) <= 6 * (1000 + 500)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask finds"):
        OverlapRule(masks=("111111",))
