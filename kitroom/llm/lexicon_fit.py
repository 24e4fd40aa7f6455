"""Jointly fit term weights and grammar context factors, subject to constraints.

Both are fitted by maximizing the class-balanced likelihood of the labels. Each iteration uses Spark
to sum, per term and context, the positive gradient from toxic examples (``pull``) and the negative
gradient from clean ones (``push``). Only these sums and the weights are collected to the driver. A
word that only co-occurs with an insult adds no signal, so its weight decays towards zero.

The constraints stop term weights from overriding the grammar. However large a weight becomes,
negation, reported speech, a threat without intent or a plain mild insult is not toxic on its own,
unless examples with no other matches are labelled toxic significantly more often than chance.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    log,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from kitroom.llm.abuse_lexicon import (
    BASE_LOG_ODDS,
    PRIOR_WEIGHTS,
    MILD_INSULTS,
    VIOLENT_VERBS,
    get_word_terms,
)
from kitroom.llm.clause_grammar import PLAIN, PRIOR_FACTORS, Context, path_weight
from kitroom.scratch import materialize

_AGGRAVATING_BOUNDS = {Context.INTENSIFIED: (1.0, 4.0), Context.TARGETED: (2.0, 12.0)}
_MITIGATING_CONTEXTS = (Context.UNANNOUNCED, Context.NEGATED, Context.REPORTED)
# Matches with these weights score 0.5 and 0.12 respectively.
_BARE_SLIGHT_CEILING = 4.0
_MITIGATED_CEILING = 2.0
# A cap is removed only if the observed labels have about a 1e-7 probability of occurring by chance.
_MIN_EVIDENCE_TO_UNCAP = 16

_NUM_CONTEXTS = 2 ** len(Context)
_DERIVATIVE_SUMS = ("pull", "pull_bend", "push", "push_bend")
_NUM_ITERATIONS = 12
_FIRST_WEIGHT = 0.5
_NEW_WORD_WEIGHT = 4.0
_LEAST_WEIGHT = 0.02
# Rate parameters of the gamma priors, which keep a weight finite when all its examples are toxic.
_TERM_PRIOR, _FACTOR_PRIOR = 0.02, 4.0
_MAX_LOG_ODDS = 50.0


def log_likelihood_ratio(
    toxic_count: Column, total_count: Column, base_rate: float
) -> Column:
    """Compute the log-likelihood ratio of the observed toxic rate against the base rate.

    Returns 0 unless the observed rate exceeds both 0.5 and the base rate.
    """
    toxic_rate = toxic_count / total_count
    clean_term = zeroifnull(
        (total_count - toxic_count) * log((1 - toxic_rate) / (1 - base_rate))
    )
    ratio = toxic_count * log(toxic_rate / base_rate) + clean_term
    return when(toxic_rate > max(base_rate, 0.5), ratio).otherwise(0.0)


def fit_weights(
    matches: DataFrame, terms: Sequence[str], base_rate: float
) -> dict[str, float]:
    """Fit weights for ``terms`` and the context factors, pruning new terms with negligible weight.

    Args:
        matches: a DataFrame with ``example``, ``toxic``, ``term``, ``context`` and ``exposure``.
        terms: term names indexed by ``term``: all built-in terms, then the rest by descending
            confidence.
        base_rate: the fraction of all examples that are toxic.
    """
    if matches.isEmpty():
        return dict(PRIOR_WEIGHTS)
    match_struct = struct("term", "context", "exposure")
    examples = materialize(
        matches.groupBy("example", "toxic").agg(
            sort_array(collect_list(match_struct)).alias("found")
        )
    )
    uncapped = _find_uncapped_weights(matches, terms, base_rate)
    priors = _prior_weights(examples, terms)

    weights = {
        name: max(prior, _FIRST_WEIGHT) for name, prior in priors.items()
    } | PRIOR_FACTORS
    for _ in range(_NUM_ITERATIONS):
        sums = _sum_derivatives(examples, terms, weights)
        sums[_DERIVATIVE_SUMS.index("push") :] *= base_rate / (1 - base_rate)
        weights = _constrain_weights(
            _apply_newton_step(weights, priors, terms, sums), uncapped
        )
    # Round so that floating-point summation order across tasks does not affect the result.
    return {
        name: float(f"{weight:.6g}")
        for name, weight in weights.items()
        if weight >= _LEAST_WEIGHT or name in PRIOR_WEIGHTS
    }


def _find_uncapped_weights(
    matches: DataFrame, terms: Sequence[str], base_rate: float
) -> set[str]:
    """Return the mitigating factors and mild insults whose examples are toxic with no other matches."""
    conditions = {
        f.key: bool_and(col("context").bitwiseAND(int(f)) > 0)
        for f in _MITIGATING_CONTEXTS
    }
    is_plain = col("context") == int(PLAIN)
    conditions |= {
        word: bool_and(is_plain & (col("term") == terms.index(word)))
        for word in MILD_INSULTS
    }
    names = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    significant_df = (
        matches.groupBy("example", "toxic")
        .agg(names.alias("names"))
        .select(explode("names").alias("name"), "toxic")
        .groupBy("name")
        .agg(
            log_likelihood_ratio(count_if("toxic"), count("*"), base_rate).alias(
                "evidence"
            )
        )
        .filter(col("evidence") >= _MIN_EVIDENCE_TO_UNCAP)
    )
    return {row["name"] for row in significant_df.collect()}


def _prior_weights(examples: DataFrame, terms: Sequence[str]) -> dict[str, float]:
    """Compute the prior for each weight, splitting a new word's prior among its terms.

    The prior is discounted by how often a term's highest-confidence co-occurring term is the same
    across examples. This keeps priors low for ordinary words in a heavily duplicated toxic text.
    """
    independence_df = (
        examples.filter("toxic")
        .select(array_distinct("found.term").alias("terms"))
        .selectExpr(
            "slice(terms, 1, 2) AS surest", "posexplode(terms) AS (place, term)"
        )
        .groupBy("term", expr("get(surest, if(place = 0, 1, 0)) AS companion"))
        .agg(count("*").alias("examples"))
        .groupBy("term")
        .agg(expr("1 - max(if(companion IS NULL, 0, examples)) / sum(examples)"))
    )
    priors = dict.fromkeys(terms, 0.0)
    for term_id, independence in independence_df.collect():
        num_overlapping = sum(
            term in priors for term in get_word_terms(terms[term_id].rstrip("*"))
        )
        priors[terms[term_id]] = _NEW_WORD_WEIGHT * independence / num_overlapping
    return priors | PRIOR_WEIGHTS


def _sum_derivatives(
    examples: DataFrame, terms: Sequence[str], weights: dict
) -> np.ndarray:
    """Compute the four derivative sums per term and context, with respect to the log weight."""
    context_weights = [
        path_weight(context, weights) for context in range(_NUM_CONTEXTS)
    ]
    cell_weights = np.outer([weights[term] for term in terms], context_weights).ravel()
    schema = ", ".join(["cell long", *(f"{name} double" for name in _DERIVATIVE_SUMS)])
    partial_sums = examples.mapInArrow(partial(_slopes, cell_weights), schema).toArrow()
    sums = [
        np.bincount(partial_sums["cell"], partial_sums[name], len(cell_weights))
        for name in _DERIVATIVE_SUMS
    ]
    return (cell_weights * sums).reshape(
        len(_DERIVATIVE_SUMS), len(terms), _NUM_CONTEXTS
    )


def _slopes(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the gradient and curvature of each class's log-likelihood per (term, context) cell."""
    sums = np.zeros((len(_DERIVATIVE_SUMS), len(weights)))
    for batch in batches:
        example_indices = pc.list_parent_indices(batch["found"]).to_numpy()
        term, context, exposure = (
            field.to_numpy() for field in batch["found"].flatten().flatten()
        )
        cell, is_toxic = (
            term * _NUM_CONTEXTS + context,
            batch["toxic"].to_numpy(False)[example_indices],
        )
        total = np.bincount(example_indices, weights[cell] * exposure).clip(
            max=_MAX_LOG_ODDS
        )[example_indices]
        error = 1 / (1 + np.exp(np.where(is_toxic, 1, -1) * (BASE_LOG_ODDS + total)))
        gradient, curvature = exposure * error, exposure * error * (1 - error) * total
        derivatives = (
            values * mask
            for mask in (is_toxic, ~is_toxic)
            for values in (gradient, curvature)
        )
        sums += [np.bincount(cell, values, len(weights)) for values in derivatives]
    nonzero_cells = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        {"cell": nonzero_cells} | dict(zip(_DERIVATIVE_SUMS, sums[:, nonzero_cells]))
    )


def _apply_newton_step(
    weights: dict, priors: dict, terms: Sequence[str], sums: np.ndarray
) -> dict:
    """Update every weight with a clipped Newton step towards zero net gradient."""

    def update_weight(
        name: str, derivatives: np.ndarray, prior_rate: float, step_size: float
    ) -> float:
        prior_derivatives = prior_rate * np.array(
            [priors[name], priors[name], weights[name], 0]
        )
        pos_grad, pos_curvature, neg_grad, neg_curvature = (
            derivatives + prior_derivatives + np.finfo(float).tiny
        )
        log_step = np.log(pos_grad / neg_grad) / max(
            pos_curvature / pos_grad + neg_curvature / neg_grad, 1
        )
        return weights[name] * np.exp(step_size * np.clip(log_step, -1, 1))

    updated = {
        term: update_weight(term, term_sums, _TERM_PRIOR, 1)
        for term, term_sums in zip(terms, sums.sum(2).T)
    }
    for factor in Context:
        factor_sums = sums[:, :, np.arange(_NUM_CONTEXTS) & factor > 0].sum(axis=(1, 2))
        updated[factor.key] = update_weight(
            factor.key, factor_sums, _FACTOR_PRIOR / priors[factor.key], 0.5
        )
    return updated


def _constrain_weights(
    weights: dict[str, float], uncapped: Collection[str]
) -> dict[str, float]:
    weights = weights | {
        factor.key: np.clip(weights[factor.key], *bounds)
        for factor, bounds in _AGGRAVATING_BOUNDS.items()
    }
    for mild_insult in set(MILD_INSULTS).difference(uncapped):
        weights[mild_insult] = min(weights[mild_insult], _BARE_SLIGHT_CEILING)

    terms_per_word = (
        get_word_terms(name.rstrip("*")) for name in weights.keys() - PRIOR_FACTORS
    )
    max_insult = max(
        sum(weights.get(term, 0) for term in word_terms)
        for word_terms in terms_per_word
    )
    max_insult *= path_weight(Context.INTENSIFIED | Context.TARGETED, weights)
    max_threat = max(weights[verb] for verb in VIOLENT_VERBS) * path_weight(
        Context.TARGETED, weights
    )
    for factor in _MITIGATING_CONTEXTS:
        max_weight = max_threat if factor is Context.UNANNOUNCED else max_insult
        cap = 1.0 if factor.key in uncapped else _MITIGATED_CEILING / max_weight
        weights[factor.key] = min(weights[factor.key], cap, 1.0)
    return weights
