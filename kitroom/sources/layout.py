"""Bucketed Parquet tables that support shuffle-free joins and data skipping for key lookups.

Tables use Spark's native bucketing, so two tables with the same bucket count join bucket by
bucket. Within a file, rows are sorted by *slot*, an integer combining the bucket ID with the
remaining bits of the key's hash. A lookup opens only the files in its keys' buckets, where Parquet
statistics prune the slot filter to one row group, and one small page in it, per key and folder.
"""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType, StructField, StructType

from kitroom.operators.skew import estimate_size_bytes
from kitroom.session import get_max_lookup_keys, get_rows_per_bucket

SLOT = "_slot"

_SLOTS = 2**31
_MIN_BUCKETS = 8
_SMALL_PAGE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.row.count.limit": 512,
}
# For longer IN lists, Parquet prunes pages using only the list's min and max values.
_SLOTS_PER_LIST = 10
_SLOTS_PER_PROBE = 500
# Fetching one key's page costs about as much as scanning this many bytes. Small lookups always pay off.
_SCAN_BYTES_PER_KEY = 256 << 10
_SMALL_LOOKUP_THRESHOLD = 1000
_FILE_BUCKET_ID_EXPR = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.'))"


def compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return a power-of-two bucket count sized for ``row_count`` rows."""
    return max(
        _MIN_BUCKETS, 1 << (row_count // get_rows_per_bucket(spark)).bit_length()
    )


@dataclass(frozen=True)
class KeyLayout:
    """A table's bucketing spec: the ``key`` column and the number of ``buckets``."""

    key: str
    buckets: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new folder with one file per non-empty bucket."""
        partitioned_df = df.withColumn(SLOT, self._slot(self.key)).repartition(
            self.buckets, self.key
        )
        writer = partitioned_df.write.format("parquet").options(
            path=path, **_SMALL_PAGE_OPTIONS
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.bucketBy(self.buckets, self.key).sortBy(SLOT).saveAsTable(table_name)

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read sibling folders as one bucketed table, including the slot column."""
        folder_names = ",".join(map(posixpath.basename, paths))
        location = f"{posixpath.dirname(paths[0])}/{{{folder_names}}}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(f"""
                CREATE TABLE {table_name} ({schema.toDDL()}, {SLOT} int) USING parquet
                CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'
            """)
            return spark.table(table_name)

    def files(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read the folders as plain Parquet, so lookup predicates can prune most files."""
        schema_with_slot = StructType([*schema, StructField(SLOT, IntegerType())])
        return spark.read.schema(schema_with_slot).parquet(*paths)

    def probes(self, keys_df: DataFrame, table_df: DataFrame) -> list[Column]:
        """Build lookup predicates for :meth:`files`.

        Each row with a requested key matches one predicate, and false positives are rare. The key
        limit grows with table size, up to a cap on the slots collected to the driver. Above it no
        predicates are returned, since a join then scans the table once without shuffling it.
        """
        break_even_keys = max(
            _SMALL_LOOKUP_THRESHOLD,
            estimate_size_bytes(table_df) // _SCAN_BYTES_PER_KEY,
        )
        limit = min(break_even_keys, get_max_lookup_keys(keys_df.sparkSession))
        slots_df = keys_df.dropna().select(self._slot(*keys_df.columns)).distinct()
        sorted_slots = sorted(slot for (slot,) in slots_df.take(limit + 1))
        if len(sorted_slots) > limit:
            return []
        batch_starts = range(0, max(len(sorted_slots), 1), _SLOTS_PER_PROBE)
        return [
            self._probe(sorted_slots[start : start + _SLOTS_PER_PROBE])
            for start in batch_starts
        ]

    def _probe(self, sorted_slots: Sequence[int]) -> Column:
        bucket_ids = sorted({slot // (_SLOTS // self.buckets) for slot in sorted_slots})
        return expr(
            f"{_build_in_predicate(_FILE_BUCKET_ID_EXPR, bucket_ids)} AND {_build_binary_search_predicate(sorted_slots)}"
        )

    def _slot(self, key: str) -> Column:
        bucket_expr = f"pmod(hash({key}), {self.buckets})"
        hash_expr = f"hash({key}) & {_SLOTS - 1}"
        return expr(
            f"int({bucket_expr} * {_SLOTS // self.buckets} + ({hash_expr}) div {self.buckets})"
        )


def _build_in_predicate(expression: str, values: Sequence[int]) -> str:
    return f"{expression} IN ({', '.join(map(str, values))})" if values else "false"


def _build_binary_search_predicate(sorted_slots: Sequence[int]) -> str:
    """Build a binary search predicate that tests a page or row in O(log n) steps for n slots."""
    if len(sorted_slots) <= _SLOTS_PER_LIST:
        return _build_in_predicate(SLOT, sorted_slots)
    mid = len(sorted_slots) // 2
    left = _build_binary_search_predicate(sorted_slots[:mid])
    right = _build_binary_search_predicate(sorted_slots[mid:])
    return f"({SLOT} < {sorted_slots[mid]} AND {left} OR {SLOT} >= {sorted_slots[mid]} AND {right})"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
    """
    table_name = f"kitroom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
