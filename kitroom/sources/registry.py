"""The registry: the player and shirt number tables, kept consistent in one store.

Both are bucketed identically by player name, so they join without a shuffle. A third table,
bucketed by team, indexes the numbers worn in each team. Validating a small batch therefore reads
only a few Parquet pages, regardless of the registry's size.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import prod

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from kitroom.operators.skew import semi_join, prefilter_by_keys
from kitroom.operators.squads import (
    to_number_table,
    collect_held_numbers,
    with_numbers,
    worn_numbers,
)
from kitroom.schema import TABLE_SCHEMAS, columns
from kitroom.scratch import materialize, materialize_with_metrics
from kitroom.sources.layout import KeyLayout, compute_bucket_count
from kitroom.sources.store import Snapshot, Store, Transaction, read_parquet
from kitroom.sources.tables import get_table_paths

PLAYERS = "players"
NUMBERS = "shirt_numbers"
WORN_NUMBERS = "worn_numbers"

_LAST_SEQ_KEY = "last_seq"
_MAX_PLAYERS_KEY = "most_players"
_MAX_SEQ_SPAN = 2**48
# Rebucket the registry once it needs this many times its current bucket count.
_REBUCKET_FACTOR = 4

_BUCKET_KEYS = {PLAYERS: "nombre", NUMBERS: "jugador", WORN_NUMBERS: "equipo"}
# Lineage columns stored in addition to the declared schema; null for seed rows.
_LINEAGE_COLUMNS = {
    PLAYERS: columns(attempt=LongType(), line_no=LongType(), insert_seq=LongType()),
    NUMBERS: columns(request_seq=LongType()),
}
_SCHEMAS = {
    table: StructType([*TABLE_SCHEMAS[table], *lineage])
    for table, lineage in _LINEAGE_COLUMNS.items()
}
_SCHEMAS[WORN_NUMBERS] = columns(
    equipo=StringType(), dorsal=IntegerType(), holders=LongType()
)


def count_and_bounds(order: Sequence[str]) -> Column:
    """Build the aggregate for ``add_players``: the row count and each order column's min and max."""
    bounds = (array(F.min(name), F.max(name)) for name in order)
    return struct(count("*").alias("rows"), array(*bounds).alias("bounds"))


class Registry(Store):
    """A store holding the registry tables, which are created if they do not exist.

    Tables start empty or are seeded from the data folder ``start_from``. Seed data is never modified
    and is read in place until :meth:`lay_out` is called, which does not pay off for one large batch.
    """

    def __init__(self, spark: SparkSession, path: str, start_from: str | None = None):
        super().__init__(spark, path)
        if PLAYERS in self:
            return
        with self.transaction() as txn:
            for table in _LINEAGE_COLUMNS:
                seed_paths = (
                    get_table_paths(spark, start_from, table) if start_from else []
                )
                txn.create(table, _SCHEMAS[table], seed_paths)
            if not start_from:
                _rebucket(txn, rows=0)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that rebuilds the team number index, if needed, before committing."""
        with super().transaction() as txn:
            yield txn
            if txn.layout(PLAYERS) and WORN_NUMBERS not in txn:
                _index_teams(txn)

    def players(self) -> DataFrame:
        """Return all stored players."""
        return self.read(PLAYERS)

    def numbers(self) -> DataFrame:
        """Return all stored shirt numbers."""
        return self.read(NUMBERS)

    def written(self, table: str) -> DataFrame:
        """Return the player or number rows in managed folders, excluding seed data read in place."""
        return self._scan(table, _get_managed_paths(self, table)).select(
            _SCHEMAS[table].names
        )

    def players_among(self, names: DataFrame) -> DataFrame:
        """Look up the players in the single column of ``names``. The result may include others."""
        return self.search(names, PLAYERS)[0]

    def worn_in_teams_of(self, rows: DataFrame) -> DataFrame:
        """Return ``squads.worn_numbers`` for the teams in ``rows``, and possibly other teams."""
        if WORN_NUMBERS in self:
            return semi_join(
                self.search(rows.select("equipo"), WORN_NUMBERS)[0], rows, "equipo"
            )
        return worn_numbers(
            prefilter_by_keys(self.players(), rows, "equipo"), self.numbers()
        )

    def held_by_teams_of(self, rows: DataFrame) -> DataFrame:
        """Return the set of numbers held by each team in ``rows``, and possibly other teams."""
        held_numbers = collect_held_numbers(self.worn_in_teams_of(rows))
        if not self.paths(NUMBERS):
            return read_parquet(self.spark, held_numbers.schema, [])
        return materialize(held_numbers)

    def lay_out(self) -> None:
        """Copy the seed data into bucketed tables, unless the registry is already bucketed."""
        if not self.layout(PLAYERS):
            with self.transaction() as txn:
                _rebucket_by_size(txn)

    def reserve(self, additional_rows: int) -> KeyLayout:
        """Rebucket for ``additional_rows`` players up front, not mid-load, and return the layout."""
        self.lay_out()
        row_count = self.mark(_MAX_PLAYERS_KEY)
        if (
            compute_bucket_count(self.spark, row_count + additional_rows)
            > self.layout(PLAYERS).buckets
        ):
            with self.transaction() as txn:
                _rebucket(txn, row_count + additional_rows)
                txn.set_mark(_MAX_PLAYERS_KEY, row_count)
        return self.layout(PLAYERS)

    def compact(self) -> None:
        """Compact each table into one folder in a single commit, without changing any rows."""
        with self.transaction() as txn:
            for table in txn.tables():
                if table not in _BUCKET_KEYS and len(txn.paths(table)) > 1:
                    txn.compact(table)
            _rebucket_by_size(txn)

    def add_players(
        self,
        txn: Transaction,
        numbered_players: DataFrame,
        order: Sequence[str],
        extent: Row | None = None,
    ) -> None:
        """Append players and their ``dorsal`` to both tables, after existing rows and in ``order``.

        Pass the :func:`count_and_bounds` result for the players, or any superset, as ``extent`` to
        avoid computing them twice.
        """
        extent = extent or numbered_players.agg(count_and_bounds(order)).first()[0]
        _ensure_bucket_capacity(txn, extent["rows"])
        last_seq = txn.mark(_LAST_SEQ_KEY)
        if last_seq is None:
            last_seq = _get_max_seq(txn)
        new_players, span = _with_arrival_offsets(
            numbered_players, order, extent["bounds"]
        )
        new_players = new_players.withColumn("seq", col("seq") + (last_seq + 1))
        txn.append(PLAYERS, _conform_to_schema(new_players, PLAYERS, "dorsal"))
        txn.set_mark(_LAST_SEQ_KEY, last_seq + span)
        self.add_numbers(txn, to_number_table(txn.last_appended(), "equipo"))

    def add_numbers(self, txn: Transaction, numbers: DataFrame) -> None:
        """Append ``(jugador, dorsal)`` rows, which must also include the player's ``equipo``."""
        txn.append(NUMBERS, _conform_to_schema(numbers, NUMBERS))
        if WORN_NUMBERS in txn:
            txn.append(WORN_NUMBERS, _count_number_holders(numbers))

    def rewrite(self, txn: Transaction, table: str, rows: DataFrame) -> None:
        """Replace all rows in the player or shirt number table."""
        txn.create(table, _SCHEMAS[table], layout=txn.layout(table))
        txn.append(table, _conform_to_schema(rows, table))
        txn.drop(WORN_NUMBERS)


def open_registry(spark: SparkSession, path: str) -> Registry:
    """Open an existing registry. Unlike ``Registry``, this never creates one."""
    if PLAYERS not in Store(spark, path):
        raise FileNotFoundError(f"There is no registry in {path}")
    return Registry(spark, path)


def _get_managed_paths(tables: Snapshot, table: str) -> list[str]:
    return [
        path
        for path in tables.paths(table)
        if path.startswith(f"{tables.path}/{table}/")
    ]


def _get_max_seq(tables: Snapshot) -> int:
    latest = tables.read(PLAYERS).select("seq").orderBy(desc("seq")).first()
    return latest and latest["seq"] or 0


def _rebucket_by_size(txn: Transaction) -> None:
    row_count, last_seq = txn.read(PLAYERS).agg(count("*"), F.max("seq")).first()
    txn.set_mark(_LAST_SEQ_KEY, last_seq or 0)
    _rebucket(txn, row_count)


def _rebucket(txn: Transaction, rows: int) -> None:
    """Rewrite players and numbers into one folder each, with a bucket count sized for ``rows``."""
    spark = txn.spark
    num_buckets = compute_bucket_count(spark, rows)
    for table in _LINEAGE_COLUMNS:
        if _is_compact(txn, table, num_buckets):
            continue
        paths, managed_paths = txn.paths(table), _get_managed_paths(txn, table)
        layout = KeyLayout(_BUCKET_KEYS[table], num_buckets)
        txn.create(table, _SCHEMAS[table], layout=layout)
        if paths:
            seed_df = read_parquet(
                spark,
                TABLE_SCHEMAS[table],
                [p for p in paths if p not in managed_paths],
            )
            managed_df = read_parquet(spark, _SCHEMAS[table], managed_paths)
            txn.append(table, managed_df.unionByName(seed_df, allowMissingColumns=True))
    txn.set_mark(_MAX_PLAYERS_KEY, rows)
    if not _is_compact(txn, WORN_NUMBERS, num_buckets):
        txn.drop(WORN_NUMBERS)


def _is_compact(tables: Snapshot, table: str, num_buckets: int) -> bool:
    """Return whether the table is one folder with ``num_buckets`` buckets and at most that many files."""
    layout = KeyLayout(_BUCKET_KEYS[table], num_buckets)
    if tables.layout(table) != layout or len(tables.paths(table)) != 1:
        return False
    table_df = layout.files(tables.spark, tables.schema(table), tables.paths(table))
    return len(table_df.inputFiles()) <= num_buckets


def _ensure_bucket_capacity(txn: Transaction, additional_rows: int) -> None:
    """Rebucket before a write if needed. Bucket counts grow geometrically, so rewrites are rare."""
    if layout := txn.layout(PLAYERS):
        row_count = txn.mark(_MAX_PLAYERS_KEY) + additional_rows
        txn.set_mark(_MAX_PLAYERS_KEY, row_count)
        if (
            compute_bucket_count(txn.spark, row_count)
            >= _REBUCKET_FACTOR * layout.buckets
        ):
            _rebucket(txn, row_count)


def _index_teams(txn: Transaction) -> None:
    layout = KeyLayout(_BUCKET_KEYS[WORN_NUMBERS], txn.layout(PLAYERS).buckets)
    txn.create(WORN_NUMBERS, _SCHEMAS[WORN_NUMBERS], layout=layout)
    if txn.paths(NUMBERS):
        numbered_players = with_numbers(txn.read(PLAYERS), txn.read(NUMBERS), "inner")
        txn.append(WORN_NUMBERS, _count_number_holders(numbered_players))


def _count_number_holders(numbered_players: DataFrame) -> DataFrame:
    """Count players by team and shirt number, reducing a team of any size to one row per number."""
    players_with_team = numbered_players.filter(isnotnull("equipo"))
    return players_with_team.groupBy("equipo", "dorsal").agg(
        count("*").alias("holders")
    )


def _with_arrival_offsets(
    rows: DataFrame, order: Sequence[str], bounds: Sequence[Sequence[int | None]]
) -> tuple[DataFrame, int]:
    """Set ``seq`` to unique zero-based offsets increasing with ``order``; also return an upper bound.

    Gaps are allowed, so the integer columns can be encoded as one mixed-radix number without a
    shuffle. Falls back to a sort only when their value ranges are too wide to encode.
    """
    column_ranges = {
        name: range(low or 0, (high or 0) + 1)
        for name, (low, high) in zip(order, bounds)
    }
    span = prod(
        value_range.stop - value_range.start for value_range in column_ranges.values()
    )
    if span > _MAX_SEQ_SPAN:
        ranked_df = rows.orderBy(*order).withColumn(
            "seq", monotonically_increasing_id()
        )
        ranked_df, metrics = materialize_with_metrics(
            ranked_df, last=zeroifnull(F.max("seq"))
        )
        return ranked_df, metrics["last"] + 1
    offset = lit(0)
    for name, value_range in column_ranges.items():
        offset = offset * len(value_range) + (col(name) - value_range.start)
    return rows.withColumn("seq", offset), span


def _conform_to_schema(rows: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Select the declared, available lineage and extra columns. Missing lineage reads back as null."""
    lineage_columns = [
        name for name in _LINEAGE_COLUMNS[table].names if name in rows.columns
    ]
    return rows.selectExpr(
        *TABLE_SCHEMAS[table].names, *lineage_columns, *extra_columns
    )
