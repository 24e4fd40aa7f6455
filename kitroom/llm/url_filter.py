"""URL filtering: allow or block pages by explicit rules, falling back to a classifier.

The classifier is a logistic regression on hashed character n-grams of host and path, so it
generalises to unseen sites with names similar to labelled ones. Its weights are a literal in the
query plan: classification is a single pass of SQL expressions with no shuffle or join, so it is
unaffected by host skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    expr,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from kitroom.scratch import materialize_with_metrics, scratch_scope

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule must either {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.org/es/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression on the hashed n-gram features of a URL.

    Attributes:
        weights: one coefficient per hash bucket.
        gram_lengths: the lengths of the n-grams that are hashed.
        threshold: URLs that score above this value are blocked.
    """

    bias: float
    weights: Sequence[float] = (0.0,)
    gram_lengths: Sequence[int] = GRAM_LENGTHS
    threshold: float = 0.5

    def score(self, url: Column) -> Column:
        """Return the probability that the URL should be blocked."""
        # A single string needs only one JVM call, and is constant-folded into an array.
        weights_csv = lit(",".join(f"{weight:.5g}" for weight in self.weights))
        weights = split(weights_csv, ",").cast("array<double>")
        # For numeric input, this matches the hash that HashingTF uses in training.
        buckets = transform(
            _hash_ngrams(extract_host(url), extract_path(url), self.gram_lengths),
            lambda ngram: pmod(F.hash(ngram), lit(len(self.weights))),
        )
        log_odds = aggregate(
            array_distinct(buckets),
            lit(float(self.bias)),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + exp(-log_odds))


def extract_host(url: Column) -> Column:
    """Extract the host, between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def train_url_model(
    labelled_urls: DataFrame,
    n_buckets: int = 1 << 14,
    gram_lengths: Sequence[int] = GRAM_LENGTHS,
    ridge: float = 0.1,
    lasso: float = 0.1,
) -> UrlModel:
    """Fit the classifier to all rows of a table of ``url`` and a boolean or 0/1 ``blocked``.

    Rows without a host or a label are ignored. URLs are deduplicated by host and path, and labelled
    blocked if any duplicate is. Unless both classes are present, the model returns a constant
    score, which blocks only if the training set is non-empty and entirely blocked.

    Args:
        ridge: L2 penalty. Half this times the squared weights is added to the summed log loss.
        lasso: L1 penalty. This times the absolute weights is added too. It keeps the weights
            sparse, so the many n-grams of a long URL do not add up to a spurious verdict.
    """
    url = col("url")
    deduplicated = (
        labelled_urls.filter((extract_host(url) != "") & isnotnull("blocked"))
        .groupBy(extract_host(url).alias("host"), extract_path(url).alias("path"))
        .agg(F.max(col("blocked").cast("boolean")).cast("int").alias("label"))
        .select(
            "label", _hash_ngrams(col("host"), col("path"), gram_lengths).alias("grams")
        )
    )
    with scratch_scope(labelled_urls.sparkSession):
        examples, class_counts = materialize_with_metrics(
            deduplicated,
            blocked=expr("count_if(label = 1)"),
            allowed=expr("count_if(label = 0)"),
        )
        if not all(class_counts.values()):
            return UrlModel(
                math.log((class_counts["blocked"] + 1) / (class_counts["allowed"] + 1))
            )
        hasher = HashingTF(
            inputCol="grams", outputCol="features", numFeatures=n_buckets, binary=True
        )
        model = LogisticRegression(
            regParam=(ridge + lasso) / sum(class_counts.values()),
            elasticNetParam=lasso / (ridge + lasso),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        ).fit(hasher.transform(examples))
    return UrlModel(
        model.intercept, model.coefficients.toArray().tolist(), gram_lengths
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``score`` per row.

    The matching rule with the longest name takes precedence, with ties broken by input order. If no
    rule matches, ``rule`` is null and the model decides. A ``url`` that is null or has no ``://``
    has an empty host and path, and so gets the model's base rate. Duplicate rows and null ids are
    classified like any others, and other columns are ignored.
    """
    url = col("url")
    scored = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        model.score(url).alias("score"),
    )
    rule = _find_most_specific_rule(col("host"), col("path"), rules)
    verdict = _resolve_verdict(rule, col("score"), model).alias("verdict")
    return scored.select(
        "page_id", "host", "path", rule["name"].alias("rule"), verdict, "score"
    )


def drop_blocked(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, with all their original columns."""
    url = col("url")
    rule = _find_most_specific_rule(extract_host(url), extract_path(url), rules)
    return pages.filter(_resolve_verdict(rule, model.score(url), model) == ALLOW)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, group)


def _hash_ngrams(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Hash every character n-gram, using separate namespaces for host and path."""

    def hash_part(part: str, text: Column) -> Column:
        # Normalize case, separators and digits, which carry little signal about a site.
        normalized = translate(lower(text), "123456789./_", "000000000---")
        padded = concat(lit("-"), normalized, lit("-"))
        ngrams = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}})).")) for n in lengths
        )
        return transform(concat(*ngrams), lambda ngram: xxhash64(lit(part), ngram))

    return concat(hash_part("host", host), hash_part("path", path))


def _find_most_specific_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), host).endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & path.startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_rule = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_rule)


def _resolve_verdict(rule: Column, score: Column, model: UrlModel) -> Column:
    return coalesce(
        rule["verdict"], when(score > model.threshold, BLOCK).otherwise(ALLOW)
    )
