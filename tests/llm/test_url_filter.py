"""Tests for URL rules, classification and model training. All URLs are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from kitroom.llm.jobs import URL_RULES, url_report
from kitroom.llm.starter_urls import generate_starter_urls
from kitroom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    drop_blocked,
    classify_urls,
    train_url_model,
)
from tests.llm.corpora import index_by_id, sample_table, generate_words
from tests.support import SEED, assert_same_rows, make_df, rows_of, sample_dir, values

PAGE_SCHEMA = "page_id long, url string"
LABELLED_URL_SCHEMA = "url string, blocked boolean"
BLOCK_ALL_MODEL = UrlModel(bias=3.0)


def by_the_rules(page, rules=URL_RULES):
    _, _, rest = (page["url"] or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in rules
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    decision = {"rule": rule and rule.name, "verdict": rule.verdict if rule else BLOCK}
    return {"page_id": page["page_id"], "host": host, "path": path} | decision


def test_url_report_applies_rules_then_falls_back_to_model(spark):
    report_df = url_report(spark, sample_dir("sf0.1"))
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|html", plan)
    rows_by_id = index_by_id(report_df, "page_id")
    for page in sample_table("pages", "sf0.1"):
        expected = by_the_rules(page)
        row = rows_by_id[page["page_id"]]
        score = row.pop("score")
        if not expected["rule"]:
            expected["verdict"] = BLOCK if score > 0.5 else ALLOW
        assert row == expected
        # In the sample, only gambling, adult, pharmacy, advertising and spam hosts have a hyphen.
        assert (score > 0.5) == ("-" in row["host"])


def test_classifies_edge_case_urls_and_rows(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://xorg/",
        ),
        *(
            "HTTP://WWW.Example.ORG/ES/",
            "http://É.example.org/es/x",
            "http://example.org/en/10",
        ),
        *(
            "http://notexample.org/es/",
            "http://example.org:80/es/",
            "http://a.org?x=/es/",
        ),
        *(
            "http://a.com#/fr/",
            "a://b.com/fr/://c.com/de/",
            "http://a.com/fr/\n😀?q",
            "?://org/",
        ),
        "http://a.com/de/" + "é" * 300_000,
    ]
    pages_df = make_df(
        spark, PAGE_SCHEMA, [*enumerate(urls), (None, urls[7]), (7, urls[7])]
    )
    conflicting_df = pages_df.selectExpr(
        "*", *(f"1 AS {n}" for n in "host path rule verdict score".split())
    )
    expected = list(map(by_the_rules, rows_of(pages_df)))
    assert_same_rows(
        classify_urls(conflicting_df, BLOCK_ALL_MODEL, URL_RULES).drop("score"),
        expected,
    )

    allowed_rows = [
        row
        for row, result in zip(rows_of(conflicting_df), expected)
        if result["verdict"] == ALLOW
    ]
    assert_same_rows(
        drop_blocked(conflicting_df, BLOCK_ALL_MODEL, URL_RULES), allowed_rows
    )
    assert classify_urls(pages_df.limit(0), BLOCK_ALL_MODEL).isEmpty()


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    rules = [UrlRule(ALLOW, "org", "/ab"), UrlRule(BLOCK, "a.org", "/")]
    page_df = make_df(spark, PAGE_SCHEMA, [(1, "http://a.org/abc")])
    assert values(classify_urls(page_df, BLOCK_ALL_MODEL, rules), "rule") == ["org/ab"]
    assert values(classify_urls(page_df, BLOCK_ALL_MODEL, rules[::-1]), "rule") == [
        "a.org/"
    ]


def test_scores_match_newton_method_reference(spark):
    rng = random.Random(SEED)
    num_buckets = 32
    ridge = 0.5
    names = ["".join(rng.choices("ab😀", k=rng.randrange(1, 9))) for _ in range(200)]
    url_parts = zip(names[::2], names[1::2])
    labels = {
        (host, path): rng.random() < 0.2 + 0.6 * ("ab" in host)
        for host, path in url_parts
    }

    ngrams = product(["host", "path"], map("".join, product("ab😀-", repeat=3)))
    bucket_expr = f"pmod(hash(xxhash64(part, gram)), {num_buckets})"
    ngrams = make_df(spark, "part string, gram string", ngrams).selectExpr(
        "part || gram", bucket_expr
    )
    bucket_by_ngram = dict(ngrams.collect())
    features = np.zeros((len(labels), num_buckets + 1))
    for row, (host, path) in zip(features, labels):
        for part, text in {"host": f"-{host}-", "path": f"--{path}-"}.items():
            row[
                [
                    num_buckets,
                    *(
                        bucket_by_ngram[part + text[n : n + 3]]
                        for n in range(len(text) - 2)
                    ),
                ]
            ] = 1
    weights = np.zeros(num_buckets + 1)
    penalty = np.diag([ridge] * num_buckets + [0])
    for _ in range(20):
        scores = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (scores - list(labels.values())) + penalty @ weights
        weights -= np.linalg.solve(
            features.T * (scores * (1 - scores)) @ features + penalty, gradient
        )

    urls = [f"x://{host}/{path}?ignored" for host, path in labels]
    labelled_df = make_df(spark, LABELLED_URL_SCHEMA, zip(urls, labels.values()))
    model = train_url_model(labelled_df, num_buckets, [3], ridge, lasso=0)
    actual = values(
        classify_urls(make_df(spark, PAGE_SCHEMA, enumerate(urls)), model),
        "score",
        "page_id",
    )
    assert actual == pytest.approx(scores, abs=0.01)


def test_model_trained_on_custom_labels_generalizes_to_unseen_hosts(spark, tmp_path):
    rng = random.Random(SEED)

    def make_example(index):
        name, suffix, folder, page = generate_words(rng, 4)
        suffix = "zorkle" if index % 4 == 0 else suffix
        folder = "quuxes" if index % 4 == 1 else folder
        return f"https://{name}{suffix}.test/{folder}/{page}", index % 4 < 2

    examples = list(map(make_example, range(600)))
    edge_cases = [
        (None, True),
        ("no host", True),
        (examples[2][0], None),
        *[examples[0]] * 50,
    ]
    make_df(spark, LABELLED_URL_SCHEMA, examples[:300] + edge_cases).write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    holdout_df = make_df(
        spark, PAGE_SCHEMA, enumerate(url for url, _ in examples[300:])
    )
    holdout_df.write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = values(url_report(spark, str(tmp_path)), "verdict", order="page_id")
    expected = [BLOCK if blocked else ALLOW for _, blocked in examples[300:]]
    assert np.equal(verdicts, expected).mean() >= 0.98


def test_model_trained_on_starter_urls_generalizes_to_unseen_urls(spark):
    blocked = """
        royalcasino777.test/welcome luckyslots.test/play pokerstarz.test/ hot-escorts.test/city
        buy-viagra-now.test/order cdn.adserver9.test/js/a.js files.test/keygen-crack
        instant-payday.test/apply pornhd.test/v/1 sportsbetting.test/odds
    """.split()
    allowed = """
        riverside-library.test/hours docs.toolkit.test/api/intro.html morningpost.test/2020/budget
        essex.test/council/bins alphabet.test/about knitting.test/patterns/socks
        physik.uni-nord.test/lehre birdwatch.test/species/robin lemonde.test/sport kqzw.test/
    """.split()
    pages_df = make_df(
        spark, PAGE_SCHEMA, enumerate(f"https://{url}" for url in blocked + allowed)
    )
    verdicts = values(
        classify_urls(pages_df, train_url_model(generate_starter_urls(spark))),
        "verdict",
        "page_id",
    )
    assert verdicts[:10].count(BLOCK) >= 8 and verdicts[10:].count(ALLOW) >= 9


def test_empty_training_set_blocks_nothing(spark):
    model = train_url_model(make_df(spark, LABELLED_URL_SCHEMA, []))
    assert (
        drop_blocked(
            make_df(spark, PAGE_SCHEMA, [(1, "http://casino.test/")]), model
        ).count()
        == 1
    )
