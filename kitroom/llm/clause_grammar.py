"""Weighted finite-state grammar for abusive clauses in English, Spanish, French and German.

The grammar composes five small transducers. The first two optionally mark a word as the clause's
insult or threat. The others read that mark and scale the path weight: up if it targets someone,
down if it is negated or in reported speech. A word's match is the highest-weight accepting path
that marks it, so "you are an idiot" scores far higher than "she said that you are not an idiot".

Arcs carry factor flags rather than numeric weights, so one transducer supports any fitted values.
"""

import math
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass
from enum import IntFlag
from functools import reduce
from typing import NamedTuple

WORD, INSULT, VIOLENCE = "wiv"
INTENSIFIER, INTENT, TARGET, OBJECT, COPULA, ARTICLE, NEGATION, REPORT, QUOTE, PAUSE = (
    "satocdnrqp"
)
MARKED_INSULT, MARKED_THREAT = MARKS = "IV"

# Function words recognized by the transducers. Each language starts on a new line.
_CUE_WORDS = {
    INTENSIFIER: """absolute bloody complete damn dirty fucking just little really so such total
        utter very
        completo maldita maldito menudo muy puto tan
        complet espèce gros pauvre quel quelle sale tellement vraiment
        echt blöder kompletter totaler verdammter wirklich""",
    INTENT: """'ll gonna going shall should want will
        quiero vamos voy
        allons vais veux
        sollte werde werden""",
    TARGET: """he her him she them they u you yourself yourselves
        ella ellos tú usted ustedes vosotros él
        elle elles il ils toi tu vous
        du er ihr sie""",
    OBJECT: """os te
        dich euch ihn""",
    COPULA: """'re 's are is like look looks seem seems sound sounds was were
        eres es pareces sois son
        est sont êtes
        bist ist seid sind warst""",
    ARTICLE: """a an the
        el un una unos
        des la le une
        der die ein eine""",
    NEGATION: """'t neither never no nobody nor not
        jamás nadie ningún nunca tampoco
        aucun jamais ne pas
        kein keine keinen nicht nie niemals niemand""",
    REPORT: """according accused alleged called claimed quoted reported said says told wrote
        acusó dice dijeron dijo escribió llamó según
        accusé disait dit déclaré selon traité écrit
        behauptete gesagt genannt laut nannte sagt sagte schrieb""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ",",
}
CUES = {word: symbol for symbol, words in _CUE_WORDS.items() for word in words.split()}
SYMBOLS = (WORD, INSULT, VIOLENCE, *_CUE_WORDS)


class Context(IntFlag):
    """Bit flags for the weight factors that apply to a path."""

    INTENSIFIED = 1
    TARGETED = 2
    UNANNOUNCED = 4
    NEGATED = 8
    REPORTED = 16

    @property
    def key(self) -> str:
        """The key of a single factor in the weights mapping."""
        return f"<{self.name.lower()}>"


PLAIN = Context(0)
PRIOR_FACTORS = {
    Context.INTENSIFIED.key: 2.0,
    Context.TARGETED.key: 6.0,
    Context.UNANNOUNCED.key: 0.15,
    Context.NEGATED.key: 0.05,
    Context.REPORTED.key: 0.05,
}

_INTENT_WINDOW = 4
_NEGATION_WINDOW = 3
# Transitions that link a target to later words: "you | are | a | hopeless | little idiot".
_TARGET_LINK_TRANSITIONS = {
    "named": {COPULA: "linked", WORD: "parted"},
    "parted": {COPULA: "linked", NEGATION: "linked"},
    "linked": {COPULA: "linked", ARTICLE: "described"},
    "described": {WORD: "qualified"},
    "qualified": {WORD: "stretched"},
    "object": {INTENT: "object", ARTICLE: "object"},
}
_LINKED_STATES = ("named", "linked", "described", "qualified", "stretched")

Arcs = Iterator[tuple[Hashable, str, Context]]


class Match(NamedTuple):
    """A path's weight and the factors that contribute to it."""

    weight: float
    context: Context


@dataclass(frozen=True)
class Transducer:
    """Finite-state transducer. ``arcs(state, symbol)`` yields (next state, output, factors)."""

    start: Hashable
    arcs: Callable[[Hashable, str], Arcs]
    accepts: Callable[[Hashable], bool] = lambda state: True


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, using the output of ``first`` as the input of ``second``."""

    def arcs(state: tuple, symbol: str) -> Arcs:
        for first_next, intermediate, first_context in first.arcs(state[0], symbol):
            for second_next, output, second_context in second.arcs(
                state[1], intermediate
            ):
                yield (first_next, second_next), output, first_context | second_context

    def accepts(state: tuple) -> bool:
        return first.accepts(state[0]) and second.accepts(state[1])

    return Transducer((first.start, second.start), arcs, accepts)


def path_weight(context: int, weights: Mapping[str, float]) -> float:
    """Return the product of the weights of the factors set in ``context``."""
    return math.prod(weights[factor.key] for factor in Context if factor & context)


def _insult_arcs(intensified: bool, symbol: str) -> Arcs:
    yield symbol == INTENSIFIER or (intensified and symbol == ARTICLE), symbol, PLAIN
    if symbol == INSULT:
        yield False, MARKED_INSULT, Context.INTENSIFIED if intensified else PLAIN


def _threat_arcs(intent_reach: int, symbol: str) -> Arcs:
    """Mark violent verbs as threats, at full weight after an intent cue or as an imperative."""
    yield (
        _INTENT_WINDOW if symbol == INTENT else max(intent_reach - 1, 0)
    ), symbol, PLAIN
    if symbol == VIOLENCE:
        yield 0, MARKED_THREAT, PLAIN if intent_reach else Context.UNANNOUNCED


def _target_arcs(state: str | int, symbol: str) -> Arcs:
    """Allow one mark per path. A target on either side is optional except for threats.

    After the mark, the state counts the words left in which a target must appear, or is 0 if done.
    """
    if isinstance(state, int):
        if symbol not in MARKS and (state != 1 or symbol == TARGET):
            yield 0 if symbol == TARGET else max(state - 1, 0), symbol, PLAIN
    elif symbol == MARKED_INSULT:
        yield 0, symbol, Context.TARGETED if state in _LINKED_STATES else PLAIN
        if state == "opening":
            yield 1, symbol, Context.TARGETED
    elif symbol == MARKED_THREAT:
        yield 0 if state == "object" else 3, symbol, Context.TARGETED
    else:
        yield _next_link_state(state, symbol), symbol, PLAIN


def _next_link_state(state: str, symbol: str) -> str:
    if next_state := (
        _TARGET_LINK_TRANSITIONS.get(state, {}) | {TARGET: "named", OBJECT: "object"}
    ).get(symbol):
        return next_state
    return state if symbol in (INTENSIFIER, NEGATION, INSULT) else "loose"


def _negation_arcs(reach: int, symbol: str) -> Arcs:
    """Track negation scope, which spans any function words plus two others and ends at a comma."""
    remaining = {NEGATION: _NEGATION_WINDOW, PAUSE: 0, WORD: max(reach - 1, 0)}.get(
        symbol, reach
    )
    yield remaining, symbol, Context.NEGATED if reach and symbol in MARKS else PLAIN


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Arcs:
    reported, quoted = state
    next_state = reported or symbol == REPORT, quoted != (symbol == QUOTE)
    yield next_state, symbol, (
        Context.REPORTED if any(state) and symbol in MARKS else PLAIN
    )


CASCADE = (
    Transducer(False, _insult_arcs),
    Transducer(2, _threat_arcs),
    Transducer("opening", _target_arcs, lambda state: state == 0),
    Transducer(0, _negation_arcs),
    Transducer((False, False), _reported_speech_arcs),
)


class ClauseGrammar:
    """The composed transducer with a given set of weights. Arcs are expanded lazily and cached."""

    def __init__(self, weights: Mapping[str, float] = PRIOR_FACTORS):
        self._weights = weights
        self._whole = reduce(compose, CASCADE)
        self._expanded: dict[
            tuple[Hashable, str], list[tuple[Hashable, Match | None]]
        ] = {}

    def matches(self, symbols: str) -> dict[int, Match]:
        """Return the best match at each matching position, using a forward and a backward pass.

        All of a path's factors are on the arc that emits its mark, so the passes only need to find
        the marking arcs that are reachable from the start and lead to an accepting state.
        """
        reachable = [{self._whole.start}]
        for symbol in symbols:
            reachable.append(
                {dst for state in reachable[-1] for dst, _ in self._arcs(state, symbol)}
            )

        matches, live_states = {}, set(filter(self._whole.accepts, reachable[-1]))
        for position in reversed(range(len(symbols))):
            arcs = [
                (state, match)
                for state in reachable[position]
                for next_state, match in self._arcs(state, symbols[position])
                if next_state in live_states
            ]
            live_states = {state for state, _ in arcs}
            if candidates := [match for _, match in arcs if match]:
                matches[position] = max(candidates)
        return matches

    def _arcs(
        self, state: Hashable, symbol: str
    ) -> list[tuple[Hashable, Match | None]]:
        if (arcs := self._expanded.get((state, symbol))) is None:
            arcs = self._expanded[state, symbol] = [
                (next_state, self._match(context) if output in MARKS else None)
                for next_state, output, context in self._whole.arcs(state, symbol)
            ]
        return arcs

    def _match(self, context: Context) -> Match:
        return Match(path_weight(context, self._weights), context)
