"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, rows_of, sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Spread a small table over many tasks and force a shuffle for every join without a broadcast hint.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents from a single source, with IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return ["".join(rng.choices("abcdefghijklmnopé", k=6)) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with up to ``num_edits`` words replaced, inserted or deleted."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return edited


@cache
def sample_table(table: str, folder: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of row dicts."""
    return pq.read_table(f"{sample_dir(folder)}/{table}.parquet").to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect a DataFrame into a dict of rows indexed by the ``key`` column."""
    return {row[key]: row for row in rows_of(df)}


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
