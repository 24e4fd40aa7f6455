"""Toxicity scoring with a weighted pattern grammar trained on labelled texts.

Scoring is a single pass without a shuffle. Training merges near-duplicates into one example, tests
all words and stems against the base rate, matches the significant ones with the grammar, and fits
term and grammar weights to these sparse matches. Texts and matches stay in Spark throughout.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from kitroom.llm.abuse_lexicon import (
    BASE_LOG_ODDS,
    PRIOR_WEIGHTS,
    ClauseMatcher,
    extract_new_terms,
)
from kitroom.llm.arrays import as_strings, map_chunks
from kitroom.llm.clause_grammar import PRIOR_FACTORS, ClauseGrammar
from kitroom.llm.corpus import doc_id, lookup_table, text_or_empty
from kitroom.llm.jaccard_join import jaccard_classes
from kitroom.llm.lexicon_fit import log_likelihood_ratio, fit_weights
from kitroom.scratch import materialize, scratch_scope

THRESHOLD = 0.7

_MIN_EXAMPLES = 3
_FALSE_DISCOVERY_RATE = 0.02
_CONCLUSIVE_EVIDENCE_THRESHOLD = 50
_TEXT_BATCH_SIZE = 100
_TERM_COUNTS_SCHEMA = pa.schema(
    {"term": pa.string(), "group": pa.int64(), "toxic": pa.bool_(), "texts": pa.int64()}
)
_MATCH_TYPE = pa.struct(
    {"term": pa.int64(), "context": pa.int64(), "exposure": pa.float64()}
)
_MATCHES_SCHEMA = pa.schema(
    {"example": pa.int64(), "toxic": pa.bool_(), "matches": pa.list_(_MATCH_TYPE)}
)


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> dict[str, float]:
    """Fit lexicon weights to ``labels``, a table of ``doc_id`` and 0/1 ``toxic``.

    The result contains term weights and grammar factors, the latter under keys like ``<negated>``.
    Null labels are ignored, and a text with conflicting labels is treated as toxic. Exact
    duplicates count once. Near-duplicates with the same label form one example with the union of
    their matches. If there are no examples, the built-in lexicon is returned.

    Args:
        max_examples: the maximum number of labelled documents to use, sampled by hash.
    """
    with scratch_scope(docs.sparkSession):
        sampled_labels = materialize(
            labels.dropna(subset=["doc_id", "toxic"])
            .select(doc_id(), (col("toxic") == 1).alias("toxic"))
            .orderBy(xxhash64("doc_id"), "toxic")
            .limit(max_examples)
        )
        texts = materialize(
            docs.select(doc_id(), text_or_empty())
            .join(lookup_table(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("doc_id", xxhash64("text"))
        )
        examples = texts.join(lookup_table(jaccard_classes(texts)), "doc_id").select(
            xxhash64("component_id", "toxic").alias("example"),
            (col("n_links") > 0).alias("has_copies"),
            "toxic",
            "text",
        )
        example_labels = examples.select("example", "toxic").distinct()
        base_rate = example_labels.agg(
            (count_if("toxic") + 1) / (count("*") + 2)
        ).first()[0]
        terms = sorted(
            PRIOR_WEIGHTS.keys() - PRIOR_FACTORS
        ) + _select_significant_terms(examples, base_rate)
        return fit_weights(
            materialize(_find_term_matches(examples, terms)), terms, base_rate
        )


def toxicity_score(lexicon: Mapping[str, float] = PRIOR_WEIGHTS) -> Column:
    """Return the probability that column ``text`` is toxic. Null and empty texts get the base rate.

    Grammar factors missing from the lexicon default to their built-in values.
    """
    weights = PRIOR_FACTORS | dict(lexicon)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ClauseMatcher(weights, ClauseGrammar(weights))
        for texts in batches:
            weighted_sums = [
                math.fsum(
                    weights[term] * match.weight * x
                    for (term, match), x in exposures.items()
                )
                for start in range(0, len(texts), _TEXT_BATCH_SIZE)
                for exposures in map(
                    matcher.exposures, as_strings(texts.slice(start, _TEXT_BATCH_SIZE))
                )
            ]
            yield pa.array(1 / (1 + np.exp(-BASE_LOG_ODDS - np.array(weighted_sums))))

    return arrow_udf(score, "double")(text_or_empty())


def score_toxicity(
    docs: DataFrame, lexicon: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Return each ``doc_id`` with its :func:`toxicity_score` as ``score``."""
    return docs.select(doc_id(), toxicity_score(lexicon).alias("score"))


def drop_toxic(
    docs: DataFrame,
    lexicon: Mapping[str, float] = PRIOR_WEIGHTS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(toxicity_score(lexicon) < threshold)


def _select_significant_terms(examples: DataFrame, base_rate: float) -> list[str]:
    """Return the terms significantly associated with toxic examples, most significant first.

    The evidence threshold corrects for multiple testing with the Benjamini-Hochberg procedure.
    """
    scored_terms = materialize(
        _count_terms(examples)
        .filter(col("examples") >= _MIN_EXAMPLES)
        .select(
            "term",
            log_likelihood_ratio(col("toxic"), col("examples"), base_rate).alias(
                "evidence"
            ),
        )
    )
    evidence_level = least(floor("evidence"), lit(_CONCLUSIVE_EVIDENCE_THRESHOLD))
    counts_by_level = dict(scored_terms.groupBy(evidence_level).count().collect())
    levels = np.arange(_CONCLUSIVE_EVIDENCE_THRESHOLD + 1)
    discoveries = np.cumsum(
        [counts_by_level.get(level, 0) for level in reversed(levels)]
    )[::-1]
    expected_false_discoveries = discoveries[0] * np.exp(-levels)
    min_evidence = int(
        np.argmax(
            expected_false_discoveries
            <= _FALSE_DISCOVERY_RATE * np.maximum(discoveries, 1)
        )
    )
    significant_terms = scored_terms.filter(col("evidence") >= min_evidence).toArrow()
    return significant_terms.sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )["term"].to_pylist()


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count the ``examples`` containing each ``term``, and how many of them are ``toxic``."""

    def count_chunk_terms(chunk: pa.RecordBatch) -> dict:
        term_counts = defaultdict(Counter)
        keys = zip(chunk["group"].to_pylist(), chunk["toxic"].to_pylist())
        for text, key in zip(as_strings(chunk["text"]), keys):
            term_counts[key].update(extract_new_terms(text))
        return {
            "term": [term for terms in term_counts.values() for term in terms],
            "group": [
                group for (group, _), terms in term_counts.items() for _ in terms
            ],
            "toxic": [
                toxic for (_, toxic), terms in term_counts.items() for _ in terms
            ],
            "texts": [
                n_texts for terms in term_counts.values() for n_texts in terms.values()
            ],
        }

    # Texts without near-duplicates need no group, so their counts are summed before the shuffle.
    group = when(col("has_copies"), col("example")).alias("group")
    example_count = when(isnull("group"), F.sum("texts")).otherwise(1)
    return (
        map_chunks(
            examples.select(group, "toxic", "text"),
            count_chunk_terms,
            _TERM_COUNTS_SCHEMA,
        )
        .groupBy("term", "group", "toxic")
        .agg(example_count.alias("votes"))
        .groupBy("term")
        .agg(
            expr("sum(if(toxic, votes, 0)) AS toxic"), F.sum("votes").alias("examples")
        )
    )


def _find_term_matches(examples: DataFrame, terms: list[str]) -> DataFrame:
    """Return the maximum ``exposure`` across texts per ``example``, ``term`` and ``context``."""
    term_ids = {term: index for index, term in enumerate(terms)}

    def match_chunk_terms(chunk: pa.RecordBatch) -> dict:
        exposures_per_text = map(
            ClauseMatcher(terms, ClauseGrammar()).exposures, as_strings(chunk["text"])
        )
        matches = [
            [
                (term_ids[term], int(match.context), x)
                for (term, match), x in exposures.items()
            ]
            for exposures in exposures_per_text
        ]
        return {
            "example": chunk["example"],
            "toxic": chunk["toxic"],
            "matches": matches,
        }

    return (
        map_chunks(
            examples.select("example", "toxic", "text"),
            match_chunk_terms,
            _MATCHES_SCHEMA,
        )
        .select("example", "toxic", inline("matches"))
        .groupBy("example", "toxic", "term", "context")
        .agg(F.max("exposure").alias("exposure"))
    )
