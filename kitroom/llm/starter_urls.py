"""A small synthetic dataset of labelled URLs for users without their own training data.

It teaches the classifier the vocabulary of sites that are usually excluded from corpora. Both
classes use the same subdomains, suffixes and path patterns, so these do not leak the label.
"""

import json
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Keywords typical of blocked sites, by topic.
_BLOCKED_TOPICS = {
    "gambling": "casino poker slots bets betting jackpot roulette blackjack bingo wager lottery",
    "adult": "adult porn xxx sexcam escort erotic nude hookup fetish camgirls",
    "pills": "pills viagra cialis steroids noprescription pharma dietpills painkillers",
    "advertising": "ads adserver adclick track tracker popunder banners affiliate clicks pixel",
    "spam": "spam linkfarm backlinks bulkmail giveaway prizes payday getrich replica followers",
    "piracy": "warez crack keygen torrents serials nulled pirate",
}
# Keywords typical of allowed sites, by topic.
_ALLOWED_TOPICS = {
    "news": "news times herald journal gazette tribune daily weather politics economy",
    "learning": "university school library lectures history physics language museum archive wiki",
    "computing": "docs developer software linux python compiler database network manual",
    "public": "government council ministry court health clinic transport statistics charity",
    "leisure": "recipes garden travel football music cinema books photography chess cycling",
    "trade": "bakery furniture hardware insurance logistics jobs energy market design",
}
_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "shop.")
_DOMAIN_SUFFIXES = ("example.com", "example.net", "example.org", "example", "test")
_FILLERS = (
    "best",
    "my",
    "top",
    "online",
    "world",
    "the",
    "24",
    "hub",
    "free",
    "open",
    "city",
)
_PATH_PREFIXES = ("", "", "/en", "/fr", "/de", "/es", "/page", "/2021/05")
_URLS_PER_WORD = 8
# Most site names are out of vocabulary for the model and should be allowed.
_NUM_NEUTRAL_URLS = 800


def generate_starter_urls(spark: SparkSession) -> DataFrame:
    """Return a deterministic DataFrame of ``url`` and ``blocked`` with fewer than 2,000 rows."""
    rows = from_json(
        lit(json.dumps(_generate_rows())),
        "array<struct<url: string, blocked: boolean>>",
    )
    return spark.range(0, 1, numPartitions=1).select(inline(rows))


def _generate_rows() -> list[dict]:
    rng = random.Random(0)
    topic_rows = [
        {"url": _generate_topic_url(rng, keyword, keywords.split()), "blocked": blocked}
        for topics, blocked in ((_BLOCKED_TOPICS, True), (_ALLOWED_TOPICS, False))
        for keywords in topics.values()
        for keyword in keywords.split() * _URLS_PER_WORD
    ]
    neutral_rows = [
        {
            "url": _generate_topic_url(rng, _random_word(rng), [_random_word(rng)]),
            "blocked": False,
        }
        for _ in range(_NUM_NEUTRAL_URLS)
    ]
    return topic_rows + neutral_rows


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices("aaeeiioubcdfghklmnprstw", k=rng.randrange(4, 10)))


def _generate_topic_url(
    rng: random.Random, keyword: str, topic_keywords: list[str]
) -> str:
    """Generate a URL with the keyword in its host or, occasionally, only in its path."""
    page_id = str(rng.randrange(10_000))
    if rng.random() < 0.25:
        site_name = _random_word(rng)
        page = f"{keyword}-{rng.choice(topic_keywords)}"
    else:
        parts = [
            keyword,
            *rng.choice(([], [rng.choice(_FILLERS)], [_random_word(rng)])),
        ]
        site_name = rng.choice(("-", "-", "")).join(rng.sample(parts, len(parts)))
        page = rng.choice(("", page_id, page_id, "index", rng.choice(topic_keywords)))
    host = f"{rng.choice(_SUBDOMAINS)}{site_name}.{rng.choice(_DOMAIN_SUFFIXES)}"
    path_suffix = rng.choice(("", "/", ".html")) if page else ""
    return f"https://{host}{rng.choice(_PATH_PREFIXES)}/{page}{path_suffix}"
