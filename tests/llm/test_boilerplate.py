"""Test boilerplate removal against exact counts of distinct sites per line."""

from collections import defaultdict

from kitroom.llm.boilerplate import remove_boilerplate
from kitroom.llm.jobs import boilerplate_report
from tests.llm.corpora import DOCUMENT_SCHEMA, MANY_TASKS_CONF, sample_table
from tests.support import (
    assert_same_rows,
    make_df,
    rows_of,
    sample_dir,
    settings,
    values,
)


def reference_boilerplate(docs, min_sites):
    sites_by_line = defaultdict(set)
    doc_lines = [[] if doc["text"] is None else doc["text"].split("\n") for doc in docs]
    for doc, lines in zip(docs, doc_lines):
        for content in filter(None, (line.strip(" \t\v\f\r") for line in lines)):
            sites_by_line[content].add(doc["source"])
    for doc, lines in zip(docs, doc_lines):
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\v\f\r")]) < min_sites
        ]
        yield {
            "doc_id": doc["doc_id"],
            "n_lines": len(lines),
            "n_removed": len(lines) - len(retained_lines),
            "text": "\n".join(retained_lines) if lines else None,
        }


def test_sample_corpus_matches_reference(spark):
    expected = list(reference_boilerplate(sample_table("documents"), 5))
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(boilerplate_report(spark, sample_dir("sf0.01")), expected)


def test_recount_corrects_coarse_sketch_near_threshold(spark):
    def make_page(site):
        site_counts = (
            n_sites
            for n_sites in range(1, 400, 2)
            if (site + 7 * n_sites) % 400 < n_sites
        )
        return "\n".join(f"on {n_sites} sites" for n_sites in site_counts)

    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(site, make_page(site), f"site {site}") for site in range(400)],
    )
    with settings(spark, MANY_TASKS_CONF):
        cleaned = rows_of(
            remove_boilerplate(docs.repartition(5), min_sites=201, sketch_bits=7)
        )
    assert_same_rows(cleaned, reference_boilerplate(rows_of(docs), 201))


def test_preserves_single_site_lines_and_blank_lines(spark):
    rows = [
        (1, "menu\n\nours\nours", "a"),
        (2, "ours\n \n  menu\r", "a"),
        (3, "menu\n\nunknown", None),
        (4, "unknown", None),
        (5, "menu", "a"),
        (6, None, "b"),
    ]
    cleaned = remove_boilerplate(make_df(spark, DOCUMENT_SCHEMA, rows), min_sites=2)
    expected = ["\nours\nours", "ours\n ", "\nunknown", "unknown", "", None]
    assert values(cleaned, "text", order="doc_id") == expected
