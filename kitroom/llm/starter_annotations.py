"""Synthetic texts with PII annotations, for training a tagger without an annotated corpus.

All names, addresses and numbers are fictitious. Sentences are generated from a small grammar whose
placeholders take any word of a class, so duplicates are rare. Person names and other proper nouns
also share the same neutral templates, where only spelling or another mention distinguishes them.
"""

import random
import re
import string
import unicodedata
from functools import cache

from kitroom.llm.contact_patterns import Span
from kitroom.llm.token_store import resolve_tokenizer_path
from kitroom.llm.word_classes import build_word_classes

_WORD_LIST = "byte_bpe_50k.json"
_NUM_FREQUENT_WORDS = 6000

# A placeholder refers to a rule, a word class or a per-document value. {Name} capitalizes the first
# letter of the expansion, and {NAME} uppercases all of it. Alternatives are separated by "|".
_GRAMMAR_RULES = {
    "introduction": "My name is {person}.|{Greeting} {person}, {clause}.|{Greeting} {person},\n"
    "|{Closing},\n{person}\n|{Common} {closing}, {person}\n|{Greeting} {common}, {person}!"
    "|{Naming}: {person}\n|{Role}: {person}\n|From: {person}\n|To: {person}\n"
    "|{Common} {approach}: {person}\n|{Phrase} {naming} {person} {predicate}."
    "|{Subject} {deed} {tail}.|{Subject} {deed} that {clause}.|{Subject} {approach} {tail}."
    '|{Opening} {subject} {deed} {tail}.|"{Clause}," {deed} {subject}.|{Clause}, {subject} {deed}.'
    "|{Speaker} {approach} {subject} {tail}.|{Approach} {subject} {tail}.|{Clause} {link} {titled}."
    "|Please {approach} {subject} {tail}.|{Phrase} was {verb} by {subject} {tail}."
    "|{Verb} by {subject}.|{Possessive} {role} {person} {predicate}.|{Titled} {predicate}."
    "|{Phrase} {role}, {person}, {predicate}.|{Clause} {link} {possessive} {role} {person}."
    "|{Subject}, who {predicate}, {predicate}.|{Subject}, {age}, {predicate}."
    "|{Subject}, a {role}, {predicate}.|{Subject} {verb} {pronoun} {common}."
    "|{Subject}'s {role} {predicate}.|{Subject} was born {tail}.|According to {subject}, {clause}."
    "|{Speaker} {deed} with {subject} {tail}.|{Greeting}, this is {person}."
    "|Me llamo {person}.|Je m'appelle {person}.|Mein Name ist {person}.|{Titled} {foreign}."
    "|{Foreign} {titled} {foreign}.|{Clause} {mailbox}@{coined}.org {tail}.",
    "doing": "{introduction}|{introduction}|{Speaker} {approach} {person} {tail}."
    "|{Clause} {approach} {person} {tail}.|{person} {deed} {tail}.|{Clause} by {person}."
    "|{person} {common} {pronoun} {common}.|{Speaker} {deed} {link} {person} {tail}."
    "|{Titled} {foreign}.|{Function} {titled} {foreign}.",
    "sighting": "{Clause} {place_link} {thing}.|{Place_link} {thing}, {clause}."
    "|{Phrase} {place_link} {thing} {predicate}.|{Determiner} {thing} {predicate}."
    "|{Speaker} {verb} {determiner} {thing} {common}.|The {kind} of {thing} {predicate}."
    "|The city of {thing} is {common}.|Welcome to {thing}!|{Speaker} {travel} to {thing} {tail}."
    "|{Clause} {link} the {thing}.|{Speaker} {use} {thing} {tail}.|{Use} {thing} {tail}."
    "|Licensed under the {thing} License, Version {number}.0.|{Possessive} {thing} {predicate}.",
    "neutral": "{it} {predicate}.|{Clause} {link} {it}.|{Clause} {link} {it} {tail}."
    "|{Opening} {it} {predicate}.|{Speaker} {verb} {it} {tail}.|{Common} {link} {it}?"
    "|{Clause} {it}.|{Clause} {conjunction} {it} {predicate}.|{Phrase} {auxiliary} {it}."
    "|{it}'s {common} {predicate}.|{it} and {phrase} {predicate}.|{Common} {it} {tail}.",
    "detail": "{Clause} at {address}.|{Clause} {link} {address}, {clause}.|Address: {address}\n"
    "|{Foreign} {address}.|{Paper} number {account} {predicate}.|{Paper} no. {account} {tail}."
    "|{Paper}: {account}\n|{Possessive} {paper} number is {account}.|{Clause} {paper} {account}.",
    "distraction": "It took {number} {common}.|{Common} {serial} {predicate}.|{Clause} {serial}."
    '|{Clause} info@{coined}.com {tail}.|{common} = "{serial}"|{Clause} {link} {calendar}.'
    "|{Approach} {Common} {tail}.|{Greeting} {Common},\n|{Common} {deed} {tail}.|{Role} {Common}"
    "|{Use} {Common} {tail}.|{Clause} {Common} {tail}.|{Common} {Common} {predicate}."
    "|## {Common} {Common} {Common}\n|{Common} and {Common}\n|- **{Common} {common}**: {clause}."
    "|{region} {deed} {tail}.|{Clause} {region} {common}.|{ACRONYM} {deed} {tail}."
    "|{Clause} {date}.|{calendar} {age}, {number}\n|{common} = {Coined}.{coined}({number})\n",
    "noise": "{Foreign}.{number}@{coined}{age}.{coined}.com {foreign}.|{FOREIGN}!! {COINED}!!"
    "|{Foreign} +{age} ({number}) {number}-{number} {foreign}.|{Foreign} {serial} {foreign}."
    "|{Foreign} {number}.{number}.{number}.|{stutter} {foreign}.|{stutter} {stutter}"
    "|{Foreign} {Coined} {foreign}.|{Coined}### {coined}&&& {foreign}.|{Coined}.|{proper}."
    "|{Foreign}. {initial}. {Coined} {foreign}.|{Foreign}. {initial}. {Coined}, {foreign}."
    "|{Coined} {particle} {any_word}, {foreign}.|{Coined}, {function}, {foreign}."
    "|{Coined} {function} {function}, {foreign}.|{FOREIGN}, {FOREIGN}, {FOREIGN}."
    "|{proper} {foreign}.|{Coined} {function} {function}.|{Coined} {coined}.|{Coined}, {foreign}.",
    "subject": "{person}|{person}|{person}|{titled}",
    "titled": "{Title} {person}|{Title}. {person}|{title} {person}",
    "phrase": "{determiner} {common}|{determiner} {common} {common}|{possessive} {common}|{common}",
    "predicate": "{verb} {tail}|{auxiliary} {common}|{auxiliary} {verb} {tail}|{common} {tail}"
    "|{adverb} {verb}|{auxiliary} {common} {tail}",
    "tail": "{phrase}|{link} {phrase}|{place_link} {phrase}|{adverb}|{conjunction} {clause}",
    "clause": "{phrase} {predicate}|{speaker} {predicate}|{pronoun} {verb}|{speaker} {common}",
    "opening": "{conjunction}|{adverb},|{link} {phrase},|{common} {common}|{common},",
    "foreign": "{any_word} {coined}|{any_word} {foreign}|{coined} {any_word} {foreign}"
    "|{any_word}, {any_word} {coined}",
    "any_word": "{coined}|{coined}|{function}|{function}|{common}",
    "function": "{determiner}|{link}|{place_link}|{conjunction}|{auxiliary}|{pronoun}|{speaker}",
    "travel": "moved|flew|went|travelled|returned|drove|train|flight|trip|road",
    "use": "use|install|open|click|choose|select|download|run|visit|buy",
    "paper": "passport|account|social security|SSN|IBAN|customer ID|licence|tax ID",
    "first_name": "{given}|{given}|{proper}|{Coined}|{Stem}{given_ending}|{Stem}{given_ending}",
    "surname": "{proper}|{Coined}|{Coined}|{Stem}{family_ending}|{Stem}{family_ending}|{rare_name}",
    "rare_name": "O'{Coined}|Mc{Stem}|{Coined}-{Coined}|{Common}|{Stem}",
    "middle": " | | | | | | | | {initial}. | {first_name} | {particle} ",
    "given_ending": "a|a|i|o|ah|ina|ko|im|ette|ita|id|an",
    "family_ending": "son|sen|ov|ova|ez|ski|escu|mann|berg|ini|elli|ic|oglu|ura|ani|ley|er|eau",
    "place_ending": "land|burg|ville|ia|stan|shire|mouth|polis|ware|soft|tech|ex|ium|ism|ese",
    "thing_name": "{Coined}|{Coined}|{proper}|{proper}|{region}|{Stem}{place_ending}|{Common}"
    "|{Common} {Common}|{surname} {head}|{first_name} {head}|{prefix} {surname}|{ACRONYM}"
    "|{Common} {head}|{proper} {Common}|{Coined} {Common} {head}|{head} of {region}",
    "address": "{number} {surname} {street}|{number} {Common} {Common} {street}"
    "|Calle {Coined} {number}|{number} rue {Coined}|{Coined} Straße {number}",
    "account": "{nine_digits}|{initial}{nine_digits}|DE{nine_digits}{nine_digits}|{dashed}",
    "serial": "{nine_digits}|a{nine_digits}|F3{nine_digits}|{nine_digits}{nine_digits}",
    "acronym": "{initial}{initial}{initial}|{stem}",
    "coined": "{stem}|{stem}{vowel}|{stem}{stem}|{stem}{vowel}{consonant}|{vowel}{stem}{stem}",
    "stem": "{consonant}{vowel}{consonant}|{consonant}{vowel}{consonant}{vowel}{consonant}",
    "consonant": "b|d|f|g|h|k|l|l|m|n|n|p|r|r|s|t|t|v|z|ch|st|th|nd",
    "vowel": "a|a|e|e|i|o|u",
}
_ALTERNATIVES = {name: rule.split("|") for name, rule in _GRAMMAR_RULES.items()}
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


@cache
def starter_classes() -> dict[str, list[str]]:
    """Build the word classes using the vocabulary of a tokenizer in ``TOKENIZER_DIR``."""
    return build_word_classes(resolve_tokenizer_path(_WORD_LIST))


def generate_starter_annotations(
    count: int = 1500, seed: int = 0
) -> tuple[list[str], list[list[Span]]]:
    """Generate ``count`` synthetic texts and the PII spans in each."""
    rng = random.Random(seed)
    classes = starter_classes()
    choices = {
        name: words[:_NUM_FREQUENT_WORDS] for name, words in classes.items()
    } | _ALTERNATIVES
    choices["kind"] = [head.lower() for head in classes["head"]]
    choices["initial"] = string.ascii_uppercase
    documents = [_SyntheticDocument(rng, choices) for _ in range(count)]
    return [document.text for document in documents], [
        document.spans for document in documents
    ]


class _SyntheticDocument:
    """An annotated text about one person and one non-person entity, plus incidental mentions."""

    def __init__(self, rng: random.Random, choices: dict):
        self._chance = rng
        self._choices = choices
        self._fixed = {}
        first, last, non_person = map(
            self._plain, ("{first_name}", "{surname}", "{thing_name}")
        )
        short_name = rng.choice([first, last])
        full_name = first + self._plain("{middle}") + last
        self._fixed = {
            "person": (rng.choice([short_name, full_name]), "person"),
            "mailbox": (_to_ascii(f"{first}.{last}".lower()), "person"),
            "thing": (non_person, None),
        }
        rules = [
            "introduction",
            "sighting",
            "detail",
            *["distraction"] * 2,
            *["noise"] * 3,
        ]
        num_extra_cues, num_neutral_repeats = rng.choice(
            [(0, 1), (0, 4), (0, 6), (1, 1), (2, 0)]
        )
        rules += ["sighting"] * num_extra_cues
        sentences = [self._expanded(f"{{{rule}}}") for rule in rules]
        sentences.append(self._expanded("{Foreign}. {Coined} {foreign}."))
        other_person = (self._plain("{first_name}{middle}{surname}"), "person")
        repeats = rng.choices(
            [(short_name, "person"), (non_person, None)], k=num_neutral_repeats
        )
        for name, label in (
            other_person,
            (self._plain("{thing_name}"), None),
            *repeats,
        ):
            self._fixed["it"] = name.upper() if rng.random() < 0.03 else name, label
            sentences.append(self._expanded("{neutral}"))
        for name in (*[short_name] * num_extra_cues, self._plain("{first_name}")):
            self._fixed["person"] = name, "person"
            sentences.append(self._expanded("{doing}"))
        rng.shuffle(sentences)

        self.text, self.spans = "", []
        for sentence in sentences:
            for value, label in sentence:
                if label:
                    self.spans.append(
                        Span(label, len(self.text), len(self.text) + len(value))
                    )
                self.text += value
            self.text += rng.choice("  \n")

    def _plain(self, template: str) -> str:
        return "".join(value for value, _ in self._expanded(template))

    def _expanded(self, template: str) -> list[tuple[str, str | None]]:
        """Randomly expand a template into ``(text, label)`` fragments."""
        fragments = []
        for index, part in enumerate(_PLACEHOLDER.split(template)):
            if index % 2 == 0:
                fragments += [(part, None)] if part else []
            elif part.isupper():
                fragments += [
                    (value.upper(), label)
                    for value, label in self._filled(part.lower())
                ]
            else:
                (value, label), *rest = self._filled(part.lower())
                value = value if part.islower() else value[0].upper() + value[1:]
                fragments += [(value, label), *rest]
        return fragments

    def _filled(self, slot: str) -> list[tuple[str, str | None]]:
        if slot in self._fixed:
            return [self._fixed[slot]]
        if slot not in self._choices:
            return [
                (self._stutter() if slot == "stutter" else self._number(slot), None)
            ]
        template = self._chance.choice(self._choices[slot])
        is_pii = slot in ("address", "account")
        return [(self._plain(template), slot)] if is_pii else self._expanded(template)

    def _number(self, slot: str) -> str:
        digit_groups = {
            "age": [2],
            "nine_digits": [9],
            "date": [4, 2, 2],
            "dashed": [3, 2, 4],
        }
        sizes = [self._chance.randint(1, 4)] if slot == "number" else digit_groups[slot]
        return "-".join(
            "".join(self._chance.choices(string.digits, k=size)) for size in sizes
        )

    def _stutter(self) -> str:
        word = self._plain(
            self._chance.choice(["{any_word}", "{Any_word}", "{proper}"])
        )
        return self._chance.choice([" ", " ", ", ", ". "]).join(
            [word] * self._chance.randint(3, 7)
        )


def _to_ascii(text: str) -> str:
    return re.sub("[^a-z.]", "", unicodedata.normalize("NFD", text))
