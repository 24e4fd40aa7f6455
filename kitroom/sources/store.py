"""A Parquet table store with atomic multi-table commits.

Every write is staged in a new subfolder that is invisible to readers. A transaction commits by
publishing a small manifest listing each table's subfolders, and readers use the latest manifest.
Partial writes are therefore never visible, and nothing is overwritten. Appends are compacted as
they accumulate, keeping the subfolder count low even for long-running streams. Each run deletes
its own subfolders if their transaction fails or once they have been superseded for a few commits.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from kitroom.folders import Folder
from kitroom.operators.skew import semi_join
from kitroom.session import get_retained_commits
from kitroom.sources.layout import SLOT, KeyLayout
from kitroom.sources.retention import CreatedFolderTracker

LIVE = "live"
LEFTOVER = "leftover"
PENDING = "pending"

_VERSION = "_version"
_MERGE_FAN_IN = 8
_SUBFOLDER_PATTERN = re.compile(r"(\d{8,})-[0-9a-f]{32}")


def read_parquet(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet with an explicit schema. Empty ``paths`` gives a relation Spark can optimize away."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


class StoredFolder(NamedTuple):
    """Metadata for a table subfolder. ``pending`` means its transaction may still commit."""

    table: str
    path: str
    state: str
    files: int
    bytes: int


class Snapshot:
    """A view of the tables listed in one manifest."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict):
        self.spark = spark
        self.path = path
        self.manifest = manifest
        self._own = CreatedFolderTracker(spark, path)

    @property
    def version(self) -> int:
        """The number of commits up to and including this one."""
        return self.manifest["version"]

    def __contains__(self, table: str) -> bool:
        return table in self.manifest["tables"]

    def tables(self) -> list[str]:
        """Return the names of all tables."""
        return list(self.manifest["tables"])

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's Parquet data."""
        return list(self.manifest["tables"][table]["paths"])

    def schema(self, table: str) -> StructType:
        """Return the schema of a table's files."""
        return StructType.fromJson(self.manifest["tables"][table]["schema"])

    def layout(self, table: str) -> KeyLayout | None:
        """Return a table's bucket layout, or ``None`` if it is not bucketed."""
        layout = self.manifest["tables"].get(table, {}).get("layout")
        return layout and KeyLayout(**layout)

    def mark(self, name: str) -> int | None:
        """Return the latest value of a named marker, or ``None`` if it is unset."""
        return self.manifest["marks"].get(name)

    def read(
        self,
        table: str,
        only: DataFrame | None = None,
        if_new: StructType | str | None = None,
    ) -> DataFrame:
        """Read a table.

        Args:
            table: the table name.
            only: filters the table with a semi join on all columns of this DataFrame. For an
                upserted table, these columns must be immutable for each key.
            if_new: the schema of the empty result to return if the table does not exist yet.
        """
        if table not in self and if_new is not None:
            return read_parquet(self.spark, if_new, [])
        entry = self.manifest["tables"][table]
        df = self._scan(table, entry["paths"]).drop(SLOT)
        if only is not None:
            df = semi_join(df, only, *only.columns)
        return (
            _get_latest_records(df, entry["key"]).drop(_VERSION)
            if "key" in entry
            else df
        )

    def search(self, keys_df: DataFrame, *tables: str) -> list[DataFrame]:
        """Look up the single column of ``keys_df`` in tables that share a bucket layout.

        Each result has all matching rows and possibly others. Unbucketed tables are returned in full.
        """
        layout = self.layout(tables[0])
        if layout and all(map(self.paths, tables)):
            table_dfs = [
                layout.files(self.spark, self.schema(name), self.paths(name))
                for name in tables
            ]
            if predicates := layout.probes(keys_df, table_dfs[0]):
                return [
                    reduce(DataFrame.union, map(df.where, predicates)).drop(SLOT)
                    for df in table_dfs
                ]
        return [self.read(table) for table in tables]

    def _scan(
        self, table: str, paths: list[str], schema: StructType | None = None
    ) -> DataFrame:
        layout = self.layout(table)
        read_fn = layout.read if layout and paths else read_parquet
        return read_fn(self.spark, schema or self.schema(table), paths)

    def _live_paths(self) -> set[str]:
        return {path for table in self.tables() for path in self.paths(table)}


class Transaction(Snapshot):
    """Uncommitted changes to a store. It reads its own writes, which others see only after commit."""

    def __init__(self, start: Snapshot):
        super().__init__(start.spark, start.path, deepcopy(start.manifest))
        self.manifest["version"] += 1
        self._made: list[str] = []
        self._appended: tuple[str, list[str], StructType] | None = None

    def create(
        self,
        table: str,
        schema: StructType,
        paths: Sequence[str] = (),
        layout: KeyLayout | None = None,
    ) -> None:
        """Create a table over existing Parquet data in place, or an empty one with an optional layout."""
        entry = {"schema": schema.jsonValue(), "paths": list(paths)}
        self.manifest["tables"][table] = entry | (
            {"layout": asdict(layout)} if layout else {}
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if table not in self:
            self.create(table, df.schema)
        entry = self.manifest["tables"][table]
        entry["paths"].append(self._written(table, df))
        entry["appends"] = entry.get("appends", 0) + 1
        self._appended = table, entry["paths"][-1:], df.schema
        self._merge_newest(table)

    def last_appended(self) -> DataFrame:
        """Read the latest append back from its files, with all of its original columns."""
        return self._scan(*self._appended).drop(SLOT)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a table's contents with ``df``, preserving its layout."""
        self.create(table, df.schema, layout=self.layout(table))
        self.append(table, df)

    def upsert(self, table: str, df: DataFrame, key: str) -> None:
        """Upsert rows by ``key``, which must be unique in ``df``.

        Uses merge-on-read: only the new rows are written, and readers select the latest per key.
        """
        self.append(table, df.withColumn(_VERSION, lit(self.version)))
        self.manifest["tables"][table]["key"] = key

    def compact(self, table: str) -> None:
        """Rewrite a table fragmented by many small commits, without changing its rows."""
        df = self.read(table)
        key = self.manifest["tables"][table].get("key")
        df = df if self.layout(table) else df.hint("rebalance")
        if key is None:
            self.replace(table, df)
        else:
            self.drop(table)
            self.upsert(table, df, key)

    def drop(self, table: str) -> None:
        """Drop a table if it exists."""
        self.manifest["tables"].pop(table, None)

    def set_mark(self, name: str, value: int | None) -> None:
        """Set a marker that commits atomically with the data, such as the last applied batch ID."""
        self.manifest["marks"][name] = value

    def roll_back(self) -> None:
        """Delete the folders written by this transaction."""
        self._own.remove(self._made)

    def _written(self, table: str, df: DataFrame) -> str:
        path = f"{self.path}/{table}/{self.version:08d}-{uuid4().hex}"
        self._own.add(path, after_commit=self.version - 1)
        self._made.append(path)
        if layout := self.layout(table):
            layout.write(df, path)
        else:
            df.write.parquet(path)
        return path

    def _merge_newest(self, table: str) -> None:
        """Run tiered compaction: every 8th append merges the last 8, every 64th the last 64, etc.

        Both a table's subfolder count and its write amplification grow only logarithmically.
        """
        entry = self.manifest["tables"][table]
        append_count, merge_count = entry["appends"], 1
        while append_count % _MERGE_FAN_IN == 0:
            append_count = append_count // _MERGE_FAN_IN
            merge_count = merge_count + _MERGE_FAN_IN - 1
        if merge_count > 1:
            paths = self._without_bulk(entry["paths"][-merge_count:])
            df = read_parquet(self.spark, self.schema(table), paths)
            if "key" in entry:
                df = _get_latest_records(df, entry["key"])
            elif not self.layout(table):
                df = df.hint("rebalance")
            entry["paths"][-len(paths) :] = [self._written(table, df)]

    def _without_bulk(self, paths: list[str]) -> list[str]:
        """Skip the oldest folder if far larger than the rest, so small appends don't rewrite a bulk load."""
        oldest_size, *other_sizes = (
            Folder(self.spark, path).usage()[1] for path in paths
        )
        return paths[1:] if oldest_size > _MERGE_FAN_IN * sum(other_sizes) else paths


class Store(Snapshot):
    """The tables in a folder, as of the last commit seen by this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self._manifests = Folder(spark, f"{path}/_manifests")
        manifest = {"version": 0, "tables": {}, "marks": {}}
        if version := self._manifests.last_number(_manifest_name):
            manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
        super().__init__(spark, self._manifests.path.rpartition("/")[0], manifest)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and deletes its files if the block fails.

        If a concurrent writer has committed first, this raises ``FileExistsError`` and leaves the
        store unchanged.
        """
        txn = Transaction(self)
        name = _manifest_name(txn.version)
        try:
            yield txn
            if self._manifests.has(name):
                raise FileExistsError(
                    f"Another writer has made commit {name} of {self.path}"
                )
        except Exception:
            txn.roll_back()
            raise
        # Do not roll back past this point: an error may occur after the commit has taken effect.
        self._manifests.publish_text(name, json.dumps(txn.manifest))
        self.manifest = txn.manifest
        self._own.expire(
            self._live_paths(), self.version, get_retained_commits(self.spark)
        )

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table in its own transaction and read it back."""
        with self.transaction() as txn:
            txn.replace(table, df)
        return self.read(table)

    def folders(self) -> list[StoredFolder]:
        """List all table subfolders, classified using only the latest manifest and their names."""
        subfolders = [
            (table, name, int(name_match[1]))
            for table in Folder(self.spark, self.path).subfolders()
            for name in Folder(self.spark, f"{self.path}/{table}").subfolders()
            if (name_match := _SUBFOLDER_PATTERN.fullmatch(name))
        ]
        latest = Store(self.spark, self.path)
        live_names = {path.rpartition("/")[2] for path in latest._live_paths()}

        def describe_folder(table: str, name: str, version: int) -> StoredFolder:
            path = f"{self.path}/{table}/{name}"
            unreferenced_state = PENDING if version > latest.version else LEFTOVER
            state = LIVE if name in live_names else unreferenced_state
            return StoredFolder(table, path, state, *Folder(self.spark, path).usage())

        return [describe_folder(*entry) for entry in subfolders]

    def sweep(self) -> None:
        """Delete this run's leftover folders immediately, even if a reader is still using them."""
        self._own.remove(
            folder.path for folder in self.folders() if folder.state == LEFTOVER
        )


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _get_latest_records(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key).agg(max_by(struct("*"), _VERSION).alias("row")).select("row.*")
    )
