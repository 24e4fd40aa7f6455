"""Readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from kitroom.schema import TABLE_SCHEMAS
from kitroom.sources.store import Store, read_parquet


def get_table_paths(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Return a table's store paths if an earlier job wrote it here, otherwise ``<table>.parquet``."""
    return _resolve_table_paths(Store(spark, data_dir), table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, preserving any registry bucketing."""
    store = Store(spark, data_dir)
    if store.layout(table):
        return store.read(table).select(TABLE_SCHEMAS[table].names)
    return read_parquet(spark, TABLE_SCHEMAS[table], _resolve_table_paths(store, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def _resolve_table_paths(store: Store, table: str) -> list[str]:
    return store.paths(table) if table in store else [f"{store.path}/{table}.parquet"]
