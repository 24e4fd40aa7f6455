"""Test the token store against full-text tokenization and check its Parquet file layout."""

import random
import struct
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from kitroom.llm import token_store
from kitroom.llm.jobs import END_ID, TOKENIZER, token_report
from kitroom.llm.text_encoder import TextEncoder
from kitroom.llm.token_store import (
    TokenLayout,
    read_tokens,
    resolve_tokenizer_path,
    write_tokens,
)
from tests.llm.corpora import MANY_TASKS_CONF, documents, sample_table
from tests.support import SEED, assert_same_rows, rows_of, sample_dir, settings


def reference_encoding(docs, tokenizer_name=TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    start = 0
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            END_ID,
        ]
        yield {
            "doc_id": doc["doc_id"],
            "start": start,
            "n_tokens": len(ids),
            "ids": ids,
        }
        start += len(ids)


def test_sample_corpus_report_matches_reference_encoding(spark):
    expected = list(reference_encoding(sample_table("documents")))
    for row in expected:
        row["ids_crc32"] = crc32(struct.pack(f"<{row['n_tokens']}I", *row.pop("ids")))
    assert_same_rows(token_report(spark, sample_dir("sf0.01")), expected)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_stored_tokens_match_reference_encoding_for_edge_case_texts(
    spark, tmp_path, name
):
    rng = random.Random(SEED)
    parts = [*" \t\n\v\f\r\x1c\x85\xa0 ́\0.,!'sAJ̌Σİß7😀語", "<|endoftext|>", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    docs = documents(spark, [*texts, None, "", "long " * 100_000, "x" * 20_000])
    with settings(spark, MANY_TASKS_CONF):
        write_tokens(
            docs.repartition(3),
            str(tmp_path / "store"),
            resolve_tokenizer_path(name),
            END_ID,
        )
    tokens_df = read_tokens(spark, str(tmp_path / "store"))
    assert_same_rows(tokens_df, reference_encoding(rows_of(docs), name))


def test_text_encoder_matches_full_text_tokenization_on_random_unicode():
    rng = random.Random(SEED)
    path = resolve_tokenizer_path(TOKENIZER)
    characters = [*map(chr, range(0x530)), *" .,;:!?'" * 30]
    texts = ["".join(rng.choices(characters, k=50)) for _ in range(4000)]
    ids, _ = TextEncoder(Path(path).read_text("utf-8")).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [
        token_id for encoding in expected for token_id in encoding.ids
    ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_support_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoding, stored_as
):
    path = tmp_path / "store"
    docs = documents(spark, [doc["text"] for doc in sample_table("documents")])
    layout = TokenLayout(encoding, row_group_bytes=32 << 10, page_bytes=8 << 10)
    write_tokens(docs, str(path), resolve_tokenizer_path(TOKENIZER), END_ID, layout)

    footers = [pq.read_metadata(file) for file in sorted(path.glob("*.parquet"))]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > 2 * len(footers)
    bounds = [
        (group.column(0).statistics.min, group.column(0).statistics.max)
        for group in row_groups
    ]
    assert list(sum(bounds, ())) == sorted(sum(bounds, ()))
    assert all(
        g.column(0).has_column_index and g.column(4).has_offset_index
        for g in row_groups
    )
    assert stored_as in row_groups[0].column(4).encodings

    token_count_df = (
        read_tokens(spark, str(path)).filter("doc_id = 7").select("n_tokens")
    )
    plan = token_count_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "ids#" not in plan


def test_concurrent_writes_keep_their_encodings_in_every_row_group(spark, tmp_path):
    docs = documents(spark, [doc["text"] for doc in sample_table("documents")])

    def write_and_get_encodings(index, encoding):
        path = tmp_path / f"store {index}"
        layout = TokenLayout(encoding, row_group_bytes=32 << 10)
        write_tokens(docs, str(path), resolve_tokenizer_path(TOKENIZER), END_ID, layout)
        return {
            name
            for footer in map(pq.read_metadata, path.glob("*.parquet"))
            for i in range(footer.num_row_groups)
            for name in footer.row_group(i).column(4).encodings
        } - {"PLAIN", "RLE"}

    with ThreadPoolExecutor() as pool:
        encodings = list(
            pool.map(write_and_get_encodings, range(4), ["dictionary", "delta"] * 2)
        )
    assert encodings == [{"RLE_DICTIONARY"}, {"DELTA_BINARY_PACKED"}] * 2


def test_shard_count_depends_on_text_size_not_shuffle_partitions(spark, tmp_path):
    docs = documents(spark, ["ten bytes."] * 1950)
    layout = TokenLayout(shard_bytes=1000)
    write_tokens(
        docs, str(tmp_path / "store"), resolve_tokenizer_path(TOKENIZER), END_ID, layout
    )
    assert len(list(tmp_path.glob("store/*.parquet"))) == 20


def test_report_rerun_creates_new_version_and_store_rejects_overwrite(spark, output):
    first_df, second_df = (token_report(spark, sample_dir(), output) for _ in range(2))
    assert_same_rows(first_df, rows_of(second_df))
    version_path = f"{output}/tokens/00000002"
    with pytest.raises(FileExistsError):
        write_tokens(
            documents(spark, []),
            version_path,
            resolve_tokenizer_path(TOKENIZER),
            END_ID,
        )
    Path(version_path, "_index").rename(Path(version_path, "_unfinished"))
    with pytest.raises(AnalysisException):
        read_tokens(spark, version_path)


def test_falls_back_to_spark_writer_when_arrow_cannot_open_path(
    spark, output, monkeypatch
):
    assert not token_store._arrow_can_open("unheard-of://host/store")
    monkeypatch.setattr(token_store, "_arrow_can_open", lambda location: False)
    docs = documents(spark, ["one text", None, "and another"])
    write_tokens(docs, output, resolve_tokenizer_path(TOKENIZER), END_ID)
    assert_same_rows(read_tokens(spark, output), reference_encoding(rows_of(docs)))
