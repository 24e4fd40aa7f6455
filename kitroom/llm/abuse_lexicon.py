"""Weighted toxicity lexicon and term matching for the clause grammar.

A term is a lowercase word or a stem ending in ``*``. Each match adds its term weights, multiplied
by the weight of its grammar path, to the log odds that the text is toxic. Matches are deduplicated
by word and context, since an article on waste collection could mention "trash" fifty times.
Untargeted words are down-weighted in long texts, where they are more likely to occur by chance.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable

import ahocorasick

from kitroom.llm.clause_grammar import (
    CUES,
    INSULT,
    PRIOR_FACTORS,
    VIOLENCE,
    WORD,
    ClauseGrammar,
    Context,
    Match,
)

# Insults, words that are insults only when targeted, and violent verbs, grouped by language.
INSULTS = """asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scum scumbag
    cabrón gilipollas idiota imbécil
    abruti connard crétin idiote imbécile salaud
    arschloch dummkopf trottel vollidiot""".split()
MILD_INSULTS = """clown disgusting dumb fool garbage jerk loser pathetic stupid trash ugly worthless
    basura estúpido inútil payaso tonto
    débile minable ordure stupide
    abschaum dumm müll versager""".split()
VIOLENT_VERBS = """behead hurt kill lynch murder punch rape shoot stab strangle
    apuñalar matar mataré
    frapper tuer tuerai étrangler
    erschießen erwürgen töte töten umbringen""".split()

_BUILT_IN_TERMS = (
    dict.fromkeys(INSULTS, 2.8)
    | dict.fromkeys(MILD_INSULTS, 1.0)
    | dict.fromkeys(VIOLENT_VERBS, 2.0)
)
PRIOR_WEIGHTS = _BUILT_IN_TERMS | PRIOR_FACTORS
BASE_LOG_ODDS = -4.0

_DILUTION, _SHORT_TEXT = 0.4, 1000
_STEM_LENGTHS = range(4, 8)
_TOKEN = re.compile(r"[^\W_]+|'(?:ll|re|s|t)\b|[\"“”„«»,]")
_CLAUSE_END = re.compile(r"[.!?;\n]+[\"”»]?")


def get_word_terms(word: str) -> list[str]:
    """Return a word and its stems. Built-in words are not stemmed, so only their weight applies."""
    stem_lengths = () if word in _BUILT_IN_TERMS else _STEM_LENGTHS
    return [
        word,
        *(word[:length] + "*" for length in stem_lengths if len(word) >= length),
    ]


def extract_new_terms(text: str) -> set[str]:
    """Extract a text's words and their stems, excluding built-in terms and grammar cues."""
    words = set(_TOKEN.findall(_normalize_text(text))).difference(CUES, _BUILT_IN_TERMS)
    return words.union(
        *(
            [word[:length] + "*" for word in words if len(word) >= length]
            for length in _STEM_LENGTHS
        )
    )


class ClauseMatcher:
    """Prefilters clauses for words that start with a term, then runs the grammar on them."""

    def __init__(self, terms: Iterable[str], grammar: ClauseGrammar):
        self._terms = set(terms).difference(PRIOR_FACTORS)
        self._grammar = grammar
        self._spotter = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self._terms:
            self._spotter.add_word(term.rstrip("*"))
        self._spotter.make_automaton()

    def exposures(self, text: str) -> Counter[tuple[str, Match]]:
        """Return the weighted count of distinct matching words for each term and match type."""
        matched_words = set()
        for clause in self._suspect_clauses(_normalize_text(text)):
            words = _TOKEN.findall(clause)
            matches = self._grammar.matches("".join(map(self._symbol, words)))
            matched_words.update(
                (words[index], match) for index, match in matches.items()
            )
        weighted_counts = Counter()
        untargeted_weight = 1 / (1 + _DILUTION * math.log1p(len(text) / _SHORT_TEXT))
        for word, match in matched_words:
            for term in self._terms.intersection(get_word_terms(word)):
                weighted_counts[term, match] += (
                    1 if Context.TARGETED in match.context else untargeted_weight
                )
        return weighted_counts

    def _suspect_clauses(self, text: str) -> set[str]:
        hits = self._spotter.iter(text) if self._terms else ()
        starts = [end_index + 1 - length for end_index, length in hits]
        starts = [start for start in starts if not text[start - 1 : start].isalnum()]
        if not starts:
            return set()
        boundaries = [
            0,
            *(match.end() for match in _CLAUSE_END.finditer(text)),
            len(text),
        ]
        clause_indices = {bisect_right(boundaries, start) for start in starts}
        return {
            text[boundaries[index - 1] : boundaries[index]] for index in clause_indices
        }

    def _symbol(self, word: str) -> str:
        if word in CUES or self._terms.isdisjoint(get_word_terms(word)):
            return CUES.get(word, WORD)
        return VIOLENCE if word in VIOLENT_VERBS else INSULT


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")
