"""Tests for the fuzzy name join (edit distance <= 2) against a brute-force comparison."""

import random

import pytest

from kitroom.operators.near_names import find_similar_names
from kitroom.plans.audits import reconcile_scout_reports
from tests.model import audits
from tests.support import SEED, assert_same_rows, make_df, load_tables, sample_dir


@pytest.mark.parametrize("prefix", ["", "a beginning that is common to all "])
def test_finds_all_pairs_among_short_similar_names(spark, prefix):
    rng = random.Random(SEED)
    query_names, stored_names = (
        {
            prefix + "".join(rng.choices("abñ😀", k=rng.randrange(9)))
            for _ in range(count)
        }
        for count in (100, 600)
    )
    expected = [
        {"asked": query, "stored": name, "edits": edits}
        for query in query_names
        for name in stored_names
        for edits in range(3)
        if audits.within_edits(query, name, edits)
        and not audits.within_edits(query, name, edits - 1)
    ]
    input_dfs = (
        make_df(spark, "name string", zip(names))
        for names in (query_names, stored_names)
    )
    assert_same_rows(find_similar_names(*input_dfs), expected)


def test_sample_report_reconciliation_matches_brute_force(spark):
    expected = list(audits.reconcile_scout_reports(load_tables(sample_dir())))
    assert {"matched", "namesake", "new"} <= {row["outcome"] for row in expected}
    assert_same_rows(reconcile_scout_reports(spark, sample_dir()), expected)
