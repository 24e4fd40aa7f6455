"""Helpers for processing Arrow batches with string and list columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

DOCUMENT_KEY = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 4 << 20
_VALUES_PER_BATCH = 4096


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, unless a limit is already configured.

    A batch of 10,000 texts takes tens of megabytes, and a task holds several copies off-heap.
    Jobs call this on their own session; operators do not modify the session config.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _CHUNK_BYTES)


def split_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // chunk_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)
        pa.default_memory_pool().release_unused()


def map_chunks(
    df: DataFrame,
    transform_fn: Callable[[pa.RecordBatch], dict],
    schema: pa.Schema,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Map ``df`` to ``schema`` with ``transform_fn``, one chunk at a time to bound memory use."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(transform_fn(chunk), schema)

    return df.mapInArrow(transform_batches, from_arrow_schema(schema))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, using the replacement character for invalid UTF-8."""
    return [raw.decode(errors="replace") for raw in as_bytes(texts)]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's offset into them."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word).dictionary_encode(),
        offsets(is_word)[tokens.offsets],
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets (prefix sums), followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def count_intersections(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for the sets in ``left`` and ``right``."""
    common_values = np.intersect1d(left.flatten(), right.flatten())
    counts = np.zeros((len(left), len(right)), np.int64)
    for left_block, right_block in zip(
        _iter_incidence_matrices(left, common_values),
        _iter_incidence_matrices(right, common_values),
    ):
        counts += (left_block @ right_block.T).astype(np.int64)
    return counts


def _iter_incidence_matrices(
    sets: pa.ListArray, sorted_values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-value incidence matrix in blocks of up to ``_VALUES_PER_BATCH`` columns."""
    values = sets.flatten().to_numpy()
    matched_indices = np.flatnonzero(np.isin(values, sorted_values))
    matched_indices = matched_indices[np.argsort(values[matched_indices])]
    rows = pc.list_parent_indices(sets).to_numpy()[matched_indices]
    columns = np.searchsorted(sorted_values, values[matched_indices])
    for start in range(0, len(sorted_values), _VALUES_PER_BATCH):
        width = min(_VALUES_PER_BATCH, len(sorted_values) - start)
        block_slice = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[rows[block_slice], columns[block_slice] - start] = 1
        yield matrix
