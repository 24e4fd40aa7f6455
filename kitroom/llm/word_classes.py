"""Word class features that let a tagger generalise across similar words."""

import json
from pathlib import Path

# Context words that help identify an adjacent name, in English, Spanish, French and German.
CUE_WORDS = {
    "title": """mr mrs ms miss mx dr prof professor sir dame madam reverend judge officer sergeant
        detective inspector captain senator president mayor governor coach nurse doctor uncle aunt
        señor señora sr sra doña monsieur madame mme herr frau""",
    "role": """patient customer client colleague friend neighbor neighbour mother father son
        daughter brother sister wife husband partner cousin grandmother grandfather boss manager
        director author teacher student lawyer driver owner tenant applicant witness defendant
        spokesman spokeswoman founder chairman editor assistant amigo hermana collègue kollege""",
    "deed": """said says replied wrote writes explained added argued agreed admitted denied denies
        insisted recalled smiled laughed nodded sighed shouted whispered thinks thought believes
        knows wants died resigned retired lives teaches speaks spoke dijo déclaré sagte""",
    "approach": """met meet thank thanked ask asked tell told call called phoned contact contacted
        emailed invite invited hired interviewed married arrested remind introduce blamed""",
    "greeting": "dear hi hello hey thanks congratulations hola querida bonjour chère hallo liebe",
    "closing": "regards sincerely cheers wishes faithfully atentamente cordialement grüße",
    "naming": "name named surname signed cc attn llamo appelle heiße nombre nom",
    "pronoun": "he she his her him who whom whose himself herself",
    "speaker": "i we you they me us them it",
    "determiner": "the a an this these each every some any el la los le les une der die das ein",
    "possessive": "my our your their its mi mon mein meine",
    "place_link": "in at near into across around throughout outside via en à dans nach",
    "link": "of to for from on about by with between con avec mit",
    "conjunction": "and or but that when while after before if because as y et und",
    "auxiliary": "is was are were has had have will would can could should did does es est ist",
    "stop": ". ! ?",
    "comma": ",",
    "colon": ":",
    "apostrophe": "' ’",
    "quote": '" “ ”',
}
# Words that can be part of a proper noun and indicate its entity type.
NAME_PARTS = {
    "given": """Alejandro Alice Amelia Andreas Anna Antonio Barbara Camille Carlos Carmen Charles
        Charlotte Claire Daniel David Diego Elena Elizabeth Emily Emma François Gabriel George
        Hannah Isabel Jacques James Jane Javier Jennifer Jessica John Jorge José Joseph Juan Julia
        Jürgen Karen Klaus Laura Linda Louis Lucía Lukas Manuel María Marie Mary Matthew Michael
        Miguel Monika Nicolas Oliver Olivia Pablo Patricia Paul Pedro Peter Pierre Richard Robert
        Sabine Sarah Sofía Sophie Stefan Susan Thomas Ursula William Wolfgang""",
    "particle": "van von de del da di bin al",
    "head": """River Valley Bay Island Sea Park Bridge Square Station Airport City County Hotel
        Hospital Museum Library School College University Institute Church Bank Company Group Inc
        Ltd Corp GmbH Foundation Council Court Club Festival Prize Act License Times Press Town
        Village Province Republic""",
    "prefix": "Mount Lake Port Fort Cape San Santa Saint New North South East West United",
    "street": "Street Avenue Road Lane Drive Boulevard Calle Avenida Rue Straße",
    "calendar": """January February March April June July August September October November
        December Monday Tuesday Wednesday Thursday Friday Saturday Sunday Christmas Easter""",
    "region": """Africa America Asia Australia Europe Brazil Britain Canada China England France
        Germany India Italy Japan Mexico Russia Spain Berlin London Madrid Paris Rome Tokyo York
        American British Chinese English European French German Spanish""",
}


def build_word_classes(tokenizer_path: str | None = None) -> dict[str, list[str]]:
    """Map each class to its words. If a word is in several classes, the first takes precedence.

    Args:
        tokenizer_path: path to a byte-level BPE tokenizer. Its vocabulary is ordered by frequency,
            which distinguishes common words from those that are usually capitalised.
    """
    most_frequent_casing: dict[str, str] = {}
    if tokenizer_path:
        ranks = json.loads(Path(tokenizer_path).read_text("utf-8"))["model"]["vocab"]
        word_start_tokens = (
            token[1:] for token in sorted(ranks, key=ranks.get) if token[0] == "Ġ"
        )
        for word in word_start_tokens:
            if word.isascii() and word.isalpha() and len(word) > 1:
                most_frequent_casing.setdefault(word.lower(), word)
    common_words = list(filter(str.islower, most_frequent_casing.values()))
    return {name: words.split() for name, words in (CUE_WORDS | NAME_PARTS).items()} | {
        "verb": [
            word for word in common_words if word.endswith("ed") and len(word) > 4
        ],
        "adverb": [
            word for word in common_words if word.endswith("ly") and len(word) > 4
        ],
        "common": common_words,
        "proper": list(filter(str.istitle, most_frequent_casing.values())),
    }
