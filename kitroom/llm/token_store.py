"""Token ids stored in Parquet list columns, with a layout optimized for selective reads.

A store is a directory of shards in ascending ``doc_id`` order, with one row per document:
``doc_id``, ``shard``, ``offset`` (token offset within the shard), ``n_tokens`` and ``ids``. Row
groups and pages are small and indexed, so document lookups skip unrelated pages, and metadata
queries read no token ids. A table of shard start offsets is written last and commits the store.

Each task writes its shard with its own Parquet writer, because writers in the same JVM share
their encoding settings: the most recently opened writer overrides the others.
"""

import logging
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id, xxhash64, zeroifnull

from kitroom.folders import Folder
from kitroom.llm.arrays import split_batches
from kitroom.llm.corpus import doc_id, text_or_empty
from kitroom.llm.text_encoder import TextEncoder
from kitroom.operators.skew import broadcast_if_small

logger = logging.getLogger(__name__)

_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_IDS_COLUMN_PATH = "ids.list.element"
_SORT_COLUMNS = ("doc_id", "tie_break")
_SHARD_STARTS = "_index/shard_starts"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout settings for a token store.

    Attributes:
        encoding: token id encoding, ``dictionary`` or ``delta``. Other columns always use delta.
        shard_bytes: average input text size per file, reduced if cores would otherwise be idle.
            Each distinct word is encoded once per shard, so larger shards are more efficient.
        row_group_bytes: row group size, at four bytes per id. This is the unit of parallel reads.
        page_bytes, page_rows: a page, the unit that the page index can skip, ends at either limit.
    """

    encoding: str = "dictionary"
    shard_bytes: int = 64 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding of token ids: {self.encoding}")

    def arrow_options(self) -> dict:
        """Return the options for Arrow's Parquet writer."""
        dictionary_columns = [_IDS_COLUMN_PATH] if self.encoding == "dictionary" else []
        delta_columns = {
            "doc_id",
            "shard",
            "offset",
            "n_tokens",
            _IDS_COLUMN_PATH,
        }.difference(dictionary_columns)
        return {
            "compression": "zstd",
            "use_dictionary": dictionary_columns,
            "column_encoding": dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
            "data_page_size": self.page_bytes,
            "max_rows_per_page": self.page_rows,
            "write_page_index": True,
        }

    def spark_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            f"parquet.enable.dictionary#{_IDS_COLUMN_PATH}": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
        }


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write a store to ``path``, which must not exist.

    A null text is treated as empty and yields only the end id. Rows with duplicate ids are all
    written, consecutively and in a deterministic order. Null ids sort first. If Arrow cannot open
    the file system, Spark writes the shards instead; the values are the same, but concurrent writes
    can change their encoding.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.has("."):
        raise FileExistsError(f"{folder.path} already exists")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    uri = quote(folder.path, safe=":/@")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_batches(batches, TextEncoder(tokenizer_json.value), end_id)

    def encode_and_write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard(encode(batches), uri, layout)

    shards = _partition_into_shards(docs, layout)
    if _arrow_can_open(uri):
        shard_sizes = shards.mapInArrow(encode_and_write, "shard int, n_tokens long")
    else:
        logger.warning(
            "Spark writes %s; avoid other Parquet writes meanwhile", folder.path
        )
        shards.mapInArrow(encode, _SCHEMA).write.options(
            **layout.spark_options()
        ).parquet(path)
        tokens = spark.read.schema(_SCHEMA).parquet(path)
        shard_sizes = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    # An unpartitioned window is safe here: there is only one row per file.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_starts = shard_sizes.select(
        "shard", zeroifnull(F.sum("n_tokens").over(preceding_shards)).alias("first")
    )
    shard_starts.write.parquet(f"{path}/{_SHARD_STARTS}")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the page index, and ``ids`` is read only if selected.
    Reading an uncommitted store raises an error.
    """
    shard_starts = broadcast_if_small(spark.read.parquet(f"{path}/{_SHARD_STARTS}"))
    tokens = spark.read.schema(_SCHEMA).parquet(path).join(shard_starts, "shard")
    return tokens.selectExpr("doc_id", "first + offset AS start", "n_tokens", "ids")


def _partition_into_shards(docs: DataFrame, layout: TokenLayout) -> DataFrame:
    texts = docs.select(doc_id(), text_or_empty())
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        texts.withColumn("tie_break", xxhash64("text"))
        .repartitionByRange(
            max(text_bytes // layout.shard_bytes + 1, parallelism), *_SORT_COLUMNS
        )
        .sortWithinPartitions(*_SORT_COLUMNS)
        .withColumn("shard", spark_partition_id())
    )


def _arrow_can_open(uri: str) -> bool:
    try:
        FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for chunk in split_batches(batches):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shard": chunk["shard"],
                "offset": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
        )
        base_offset += len(ids)


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, layout: TokenLayout
) -> Iterator[pa.RecordBatch]:
    """Write a shard to a hidden temporary file, then rename it. Retries are idempotent."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    n_tokens = 0
    with pq.ParquetWriter(
        temp_path, first_batch.schema, fs, **layout.arrow_options()
    ) as writer:
        for row_group in _iter_row_groups(
            chain([first_batch], batches), layout.row_group_bytes // 4
        ):
            writer.write_table(row_group, row_group_size=len(row_group))
            n_tokens += row_group["n_tokens"].to_numpy().sum()
    fs.move(temp_path, f"{folder}/shard-{first_batch['shard'][0].as_py():08d}.parquet")
    yield pa.record_batch({"shard": first_batch["shard"][:1], "n_tokens": [n_tokens]})


def _iter_row_groups(
    batches: Iterator[pa.RecordBatch], n_tokens: int
) -> Iterator[pa.Table]:
    """Yield row groups of whole documents, closing each once it reaches ``n_tokens`` tokens."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while (
            end := table["n_tokens"].to_numpy().cumsum().searchsorted(n_tokens)
        ) < len(table):
            yield table.slice(0, end + 1)
            table = table.slice(end + 1)
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)
