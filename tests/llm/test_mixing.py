"""Test source targets against iterative redistribution, and systematic sampling guarantees."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from kitroom.llm.corpus import read_corpus_table
from kitroom.llm.jobs import mix_report
from kitroom.llm.mixing import mix_sources, plan_mix
from kitroom.session import MAX_GROUP_ROWS
from tests.llm.corpora import DOCUMENT_SCHEMA, MANY_TASKS_CONF, sample_table
from tests.support import SEED, assert_same_rows, make_df, rows_of, sample_dir, settings


def compute_redistributed_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def assert_valid_mix(plan, docs):
    word_counts = {
        doc["doc_id"]: len((doc["text"] or "").encode().split()) for doc in docs
    }
    assert {row["doc_id"]: row["size"] for row in plan} == word_counts
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {name: sum(row["size"] for row in rows) for name, rows in by_source.items()}
    for name, target in compute_redistributed_targets(sizes).items():
        rows = by_source[name]
        assert abs(sum(row["taken"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[name],
                pytest.approx(target),
            )
            assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            assert not row["size"] or abs(row["copies"] - target / sizes[name]) < 1


@pytest.fixture(scope="module")
def lopsided(spark):
    rng = random.Random(SEED)
    sources = ["hot"] * 40 + ["a", "a", "B", "é", "～", "😀", "", None]
    rows = [
        (doc_id, "w w\t" * rng.randrange(30), rng.choice(sources))
        for doc_id in range(1500)
    ]
    return make_df(
        spark, DOCUMENT_SCHEMA, [*rows, (-1, None, "wordless"), (-2, " \n", "wordless")]
    )


def test_sample_corpus_mix_meets_source_targets(spark):
    assert_valid_mix(
        rows_of(mix_report(spark, sample_dir("sf0.01"))), sample_table("documents")
    )


def test_redistributes_excess_from_capped_sources_regardless_of_partitioning(
    spark, lopsided
):
    plan = rows_of(plan_mix(lopsided))
    assert_valid_mix(plan, rows_of(lopsided))
    with settings(spark, MANY_TASKS_CONF | {MAX_GROUP_ROWS: 3}):
        assert_same_rows(plan_mix(lopsided.repartition(7)), plan)


def test_mix_row_counts_match_planned_copies(lopsided):
    duplicated_df = lopsided.unionByName(lopsided.filter("doc_id < 100"))
    planned_copies = Counter()
    for row in rows_of(plan_mix(duplicated_df, seed=3)):
        planned_copies[row["doc_id"]] += row["copies"]
    assert (
        Counter(row["doc_id"] for row in rows_of(mix_sources(duplicated_df, seed=3)))
        == planned_copies
    )


def test_explicit_weights_exclude_unlisted_sources(spark):
    rows = [(doc_id, "one two", ["a", "b", None][doc_id % 3]) for doc_id in range(30)]
    mixed_df = mix_sources(
        make_df(spark, DOCUMENT_SCHEMA, rows), {"a": 0.25, None: 0.5}
    )
    assert Counter(row["source"] for row in rows_of(mixed_df)) == {"a": 10, None: 20}


def test_text_column_is_shuffled_only_once(spark):
    with settings(spark, MANY_TASKS_CONF):
        mixed_df = mix_sources(read_corpus_table(spark, sample_dir(), "documents"))
        plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    # Expect two exchanges on the document key: one for the texts and one for the copy counts.
    assert len(re.findall(r"Exchange hashpartitioning\((cast\()?doc#", plan)) == 2
