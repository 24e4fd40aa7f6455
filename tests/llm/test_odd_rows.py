"""Test all operators and stages on nulls, duplicates, huge texts, column clashes and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import create_map, lit

from corpus_pipeline import STAGES
from kitroom.llm.boilerplate import remove_boilerplate
from kitroom.llm.decontamination import find_contamination
from kitroom.llm.jaccard_join import jaccard_classes
from kitroom.llm.mixing import plan_mix
from kitroom.llm.personal_data import find_personal_data
from kitroom.llm.repeated_spans import remove_repeated_spans
from kitroom.llm.secret_scan import scan_secrets
from kitroom.llm.toxicity import score_toxicity
from kitroom.scratch import resolve_output_folder
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import make_df, sample_dir

CONFLICTING_COLUMNS = "doc row key count node size line words score spans copies blob start group a.b".split()
EDGE_CASE_ROWS = [
    (None, "a row without an id", "web"),
    (None, None, None),
    (1, None, "web"),
    (2, "", "web"),
    (3, " \n\t", None),
    (4, "the same row twice", "web"),
    (4, "the same row twice", "web"),
    (4, "another text under that id", "web"),
    (-(2**63), "\0 😀 ́", "web"),
    (2**63 - 1, " ".join(f"word{i}" for i in range(150_000)), "web"),
]
REPORTS = {
    "boilerplate": remove_boilerplate,
    "mix": plan_mix,
    "personal_data": find_personal_data,
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "left(text, 200) AS text")
    ),
    "jaccard": jaccard_classes,
    "repeats": remove_repeated_spans,
    "secrets": lambda docs: scan_secrets(
        docs, resolve_output_folder(docs.sparkSession)
    ),
    "scores": score_toxicity,
}
STEPS = REPORTS | {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, sample_dir())
    for name, stage in STAGES
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    extra_columns = (
        create_map(lit(1), lit(name)).alias(name) for name in CONFLICTING_COLUMNS
    )
    return make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).select("*", *extra_columns)


@pytest.fixture(scope="module")
def results(odd_docs):
    inputs = {"odd": odd_docs, "empty": odd_docs.limit(0)}
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (step, input_name): pool.submit(
                lambda fn, df: fn(df).toArrow(), transform, docs
            )
            for step, transform in STEPS.items()
            for input_name, docs in inputs.items()
        }


@pytest.mark.parametrize("step", [*REPORTS, "token_output"])
def test_report_has_one_row_per_input_row(results, step):
    ids = results[step, "odd"].result()["doc_id"].to_pylist()
    assert sorted(ids, key=str) == sorted((row[0] for row in EDGE_CASE_ROWS), key=str)


@pytest.mark.parametrize(
    ("step", "dropped"),
    [
        ("toxicity", []),
        ("jaccard_join", [5]),
        ("decontamination", []),
        ("mixing", [1, 2, 3, 4]),
    ],
)
def test_filter_returns_retained_rows_unchanged(results, odd_docs, step, dropped):
    rows = odd_docs.toArrow().to_pylist()
    expected = [row for i, row in enumerate(rows) if i not in dropped]
    assert sorted(results[step, "odd"].result().to_pylist(), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("step", STEPS)
def test_empty_input_returns_no_rows_with_same_columns(results, step):
    empty = results[step, "empty"].result()
    non_empty = results[step, "odd"].result()
    assert (len(empty), empty.column_names) == (0, non_empty.column_names)
