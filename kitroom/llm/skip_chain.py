"""A skip-chain conditional random field (CRF) that tags names, addresses and account numbers.

Adjacent tokens are linked by chain edges. All mentions of a name in a text are linked by skip edges
to a shared entity node, so any two are two skip edges apart. The graph has cycles, so inference
uses damped loopy belief propagation. One unambiguous mention thus identifies the same name in
uninformative contexts, and weak evidence accumulates across mentions.

Repeated mentions are not treated as independent evidence, or two hundred uninformative ones would
outweigh an explicit introduction. A name's word-form features therefore count only once. Its
contexts get geometrically decaying weights, alternating between those with the strongest evidence
for and against personally identifiable information (PII).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from kitroom.llm.arrays import offsets
from kitroom.llm.belief_propagation import Edges, softmax, propagate_beliefs
from kitroom.llm.contact_patterns import Span
from kitroom.llm.token_graph import FORM_FEATURES, MentionFinder, Mentions, places_in

LABELS = ("other", "person", "address", "account")

_REPEAT_DISCOUNT, _NEGLIGIBLE_SHARE = 0.5, 0.1
_MIN_USES_PER_FEATURE = 4
_FIRST_SKIP_WEIGHT = 4.0
_LEARNING_RATE = 0.5
_PENALTY = 1.0
_TRAINING_TOLERANCE = 0.1


class RandomField(NamedTuple):
    """The CRF graph and potentials for a batch of texts.

    Attributes:
        scores: unary log potentials, with one row per label. Mentions precede entity nodes.
        shares: the weights applied to each mention's word-form score and context score.
    """

    scores: np.ndarray
    chain: Edges
    skip: Edges
    shares: np.ndarray


@dataclass(frozen=True)
class SkipChainTagger:
    """A trained CRF, with per-label feature weights and pairwise weights for both edge types."""

    finder: MentionFinder
    features: np.ndarray
    feature_weights: np.ndarray
    chain_weights: np.ndarray
    skip_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        classes: Mapping[str, Sequence[str]],
        steps: int = 60,
    ) -> "SkipChainTagger":
        """Train on texts and their spans by adaptive gradient ascent on the likelihood."""
        finder = MentionFinder(classes)
        mentions = finder.find(texts)
        features, counts = np.unique(mentions.features, return_counts=True)
        features = features[counts >= _MIN_USES_PER_FEATURE]
        mentions = mentions._replace(features=places_in(features, mentions.features))

        eye = np.eye(len(LABELS), dtype=np.float32)
        feature_weights = np.zeros((len(LABELS), len(features) + 1), np.float32)
        weights = [feature_weights, 0 * eye, _FIRST_SKIP_WEIGHT * eye]
        sq_grads = [np.zeros_like(param) for param in weights]
        tagger = cls(finder, features, *weights)
        targets = eye[:, _true_labels(mentions, spans)]
        for step in range(steps):
            learning_rate = _LEARNING_RATE * (1 - step / steps)
            for param, sq_grad, grad in zip(
                weights, sq_grads, tagger._slopes(mentions, targets)
            ):
                grad = grad - _PENALTY * param
                sq_grad[:] = 0.9 * sq_grad + grad**2
                param += learning_rate * grad / np.sqrt(sq_grad + 1)
        return tagger

    def tag(self, texts: Sequence[str], confidence: float = 0.6) -> list[list[Span]]:
        """Return each text's PII spans: maximal runs of tokens with the same predicted PII label.

        A span is kept if the label's marginal reaches ``confidence`` on at least one of its tokens.
        """
        mentions = self.mentions(texts)
        field = self.field(mentions)
        beliefs = propagate_beliefs(field.scores, (field.chain, field.skip))
        marginals = softmax(beliefs[:, : len(mentions.text)])
        labels = marginals.argmax(axis=0)
        cum_confident = offsets(marginals.max(axis=0) >= confidence)

        starts = np.flatnonzero(~mentions.follows | (np.diff(labels, prepend=-1) != 0))
        ends = np.append(starts, len(labels))[1:]
        is_pii = (labels[starts] > 0) & (cum_confident[ends] > cum_confident[starts])
        spans = [[] for _ in texts]
        for start, end in zip(starts[is_pii], ends[is_pii]):
            bounds = int(mentions.start[start]), int(mentions.end[end - 1])
            spans[mentions.text[start]].append(Span(LABELS[labels[start]], *bounds))
        return spans

    def mentions(self, texts: Sequence[str]) -> Mentions:
        """Find candidate tokens and map their features to indices, using 0 for unknown features."""
        return self.finder.find(texts, partial(places_in, self.features))

    def field(self, mentions: Mentions) -> RandomField:
        """Build the CRF graph and potentials for the mentions from the current weights."""
        form_scores, context_scores = (
            sum(
                self.feature_weights.take(feature_ids, axis=1)
                for feature_ids in templates
            )
            for templates in np.split(mentions.features, [FORM_FEATURES])
        )
        entities = mentions.entities()
        sizes = np.bincount(entities)
        non_pii_margin = context_scores[0] - context_scores[1:].max(axis=0)
        positions = (
            np.argsort(np.lexsort((non_pii_margin, entities)))
            - offsets(sizes)[entities]
        )
        ranks = np.minimum(2 * positions, 2 * (sizes[entities] - positions) - 1)
        discounts = np.array([1 / sizes[entities], _REPEAT_DISCOUNT**ranks], np.float32)

        repeated = np.flatnonzero(sizes[entities] > 1)
        entity_nodes = len(entities) + offsets(sizes > 1)[entities[repeated]]
        scores = discounts[0] * form_scores + discounts[1] * context_scores
        is_significant = discounts[1] > _NEGLIGIBLE_SHARE
        successors = np.flatnonzero(
            mentions.follows & (is_significant | np.roll(is_significant, 1))
        )
        return RandomField(
            np.pad(scores, [(0, 0), (0, np.count_nonzero(sizes > 1))]),
            Edges(successors - 1, successors, self.chain_weights),
            Edges(repeated, entity_nodes, self.skip_weights),
            discounts,
        )

    def _slopes(self, mentions: Mentions, targets: np.ndarray) -> list[np.ndarray]:
        """Compute gradients. Skip weights are tied across labels so repetition favours no label."""
        scores, chain, skip, discounts = self.field(mentions)
        beliefs = propagate_beliefs(scores, (chain, skip), _TRAINING_TOLERANCE)
        errors = targets - softmax(beliefs[:, : targets.shape[1]])

        feature_grad = np.zeros(self.feature_weights.shape)
        for templates, discount in zip(
            np.split(mentions.features, [FORM_FEATURES]), discounts
        ):
            for grad, error in zip(feature_grad, errors * discount):
                grad += np.bincount(
                    templates.ravel(), np.tile(error, len(templates)), len(grad)
                )
        feature_grad[:, 0] = 0
        chain_grad = targets[:, chain.tails] @ targets[
            :, chain.heads
        ].T - chain.expected_pairs(beliefs)
        votes = np.array(
            [np.bincount(skip.heads, target[skip.tails]) for target in targets]
        )
        skip_grad = votes.max(axis=0).sum() - skip.expected_pairs(beliefs).trace()
        eye = np.eye(len(LABELS))
        return [feature_grad, chain_grad * (1 - eye), skip_grad * eye]


def _true_labels(mentions: Mentions, spans: Sequence[Sequence[Span]]) -> np.ndarray:
    labels = np.zeros(len(mentions.text), int)
    bounds = np.searchsorted(mentions.text, np.arange(len(spans) + 1))
    for text_slice, text_spans in zip(map(slice, bounds[:-1], bounds[1:]), spans):
        for label, start, end in text_spans:
            overlaps = (mentions.end[text_slice] > start) & (
                mentions.start[text_slice] < end
            )
            labels[text_slice][overlaps] = LABELS.index(label)
    return labels
