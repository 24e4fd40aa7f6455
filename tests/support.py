"""Helpers for building inputs and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitroom.schema import PLAYER_COLUMNS, TABLE_SCHEMAS

SEED = int(os.environ.get("KITROOM_TEST_SEED", "1"))


def sample_dir(name: str = "sf0.001") -> str:
    """Return the directory of a sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the input tables as Parquet. Omitted tables are empty, and missing columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@cache
def load_tables(folder: str) -> dict[str, list[dict]]:
    """Read the tables in a data directory as lists of dictionaries."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def player(seq: int, **changes) -> dict:
    """Build a synthetic player whose defaults are valid and pass every report's filters."""
    return {
        "nombre": f"Player {seq}",
        "posicion": "Pivote",
        "edad": 25,
        "altura": Decimal("1.80"),
        "pie": "derecho",
        "fichado": date(2022, 8, 1),
        "equipo_anterior": None,
        "valor_mercado": Decimal(1000),
        "equipo": "Norte",
        "seq": seq,
    } | changes


def write_deliveries(folder: Path, files: dict[int, Iterable[str]]) -> str:
    """Write one roster CSV per file ID, with a header followed by the given lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for file_id, lines in files.items():
        text = "\n".join([";".join(PLAYER_COLUMNS), *lines, ""])
        (folder / f"roster-{file_id}.csv").write_bytes(text.encode())
    return str(folder)


def line(name: str, team: str = "Norte", position: str = "Pivote") -> str:
    """Build a roster CSV line for a valid player."""
    return f"{name};{position};25;1.80;derecho;01/08/2022;;1000;{team}"


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(rows: DataFrame, column: str, order: str | None = None) -> list:
    """Collect a column's values, sorted by the ``order`` column if given, otherwise by value."""
    return [
        row[column]
        for row in sorted(rows_of(rows), key=lambda row: row[order or column])
    ]


def rows_of(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return rows.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows are equal, ignoring row order. Column names and order must match."""

    def to_multiset(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple(
                (name, tuple(v) if isinstance(v, list) else v)
                for name, v in row.items()
            )
            for row in rows
        )

    actual_rows = to_multiset(
        rows_of(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = to_multiset(expected)
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {extra[:2]}\n"
            f"{len(missing)} missing rows, such as {missing[:2]}"
        )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan, with one detail section per node."""
    explain_string = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain_string(rows._jdf.queryExecution(), "formatted")


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
