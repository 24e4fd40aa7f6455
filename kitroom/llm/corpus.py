"""Shared helpers for corpus operators: reading tables, keying documents and joining results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from kitroom.operators.skew import broadcast_if_few_rows

# Broadcast threshold for tables of keys and counts (about 40 MB). Larger tables are shuffled.
MAX_BROADCAST_ROWS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def document_key() -> Column:
    """Return ``doc``, a non-null join key that distinguishes different texts with the same id.

    The type must exactly match the type it is read back as, or joins would cast and reshuffle it.
    """
    key = struct(doc_id(), xxhash64("text"))
    return key.cast("struct<doc_id: long, text_hash: long>").alias("doc")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def lookup_table(narrow_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row threshold."""
    return broadcast_if_few_rows(narrow_df, MAX_BROADCAST_ROWS)
