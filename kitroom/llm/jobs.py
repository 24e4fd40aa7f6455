"""Jobs that run each corpus operator on a data folder and report one row per document or vector."""

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    transform,
)

from kitroom.folders import Folder
from kitroom.llm.arrays import limit_batch_bytes
from kitroom.llm.boilerplate import remove_boilerplate
from kitroom.llm.contact_patterns import PATTERN_KINDS
from kitroom.llm.corpus import read_corpus_table
from kitroom.llm.decontamination import find_contamination
from kitroom.llm.embedding_dedup import cluster_embeddings
from kitroom.llm.hard_negatives import mine_hard_negatives
from kitroom.llm.jaccard_join import jaccard_classes
from kitroom.llm.merkle_manifest import (
    proof_digest,
    read_manifest,
    verify_copy,
    write_manifest,
)
from kitroom.llm.mixing import plan_mix
from kitroom.llm.personal_data import find_personal_data
from kitroom.llm.repeated_spans import remove_repeated_spans
from kitroom.llm.secret_scan import BASE_RULES, scan_secrets
from kitroom.llm.starter_urls import generate_starter_urls
from kitroom.llm.token_store import read_tokens, resolve_tokenizer_path, write_tokens
from kitroom.llm.toxicity import THRESHOLD, learn_lexicon, score_toxicity
from kitroom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, train_url_model
from kitroom.scratch import resolve_output_folder
from kitroom.sources.exports import get_next_export_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
IDS_PER_ANCHOR = 100


def boilerplate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return remove_boilerplate(_documents(spark, data_dir))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in a data mix whose source weights cycle through 5, 2, 1."""
    return plan_mix(_documents(spark, data_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the pattern-based kinds."""
    findings = find_personal_data(_documents(spark, data_dir))
    return findings.select("doc_id", *_span_summary("spans", PATTERN_KINDS))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_documents(spark, data_dir), benchmark)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingles at a Jaccard similarity threshold of 0.8."""
    return jaccard_classes(_documents(spark, data_dir))


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 400-byte repeats, with a digest of the rest."""
    return remove_repeated_spans(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report credential spans per document. A ledger in ``output`` lets later runs skip rescanning."""
    findings = scan_secrets(
        _documents(spark, data_dir), resolve_output_folder(spark, output)
    )
    return findings.select(
        "doc_id", *_span_summary("findings", [rule.kind for rule in BASE_RULES])
    )


def token_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize all documents into a new version of ``<output>/tokens`` and report its contents."""
    path = get_next_export_path(spark, f"{resolve_output_folder(spark, output)}/tokens")
    return store_and_verify_tokens(_documents(spark, data_dir), path)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity and whether its label was held out from training."""
    docs = _documents(spark, data_dir)
    return score_toxicity(docs, lexicon_for(docs, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def manifest_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus's Merkle manifest and report each document's leaf, roots and proof."""
    return write_manifest(
        _documents(spark, data_dir), resolve_output_folder(spark, output)
    ).proofs()


def manifest_audit(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """Verify each document in a copy of a corpus against the original's manifest."""
    manifest = read_manifest(spark, manifest_dir)
    return audit_summary(verify_copy(manifest, _documents(spark, data_dir)))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked using URL rules, falling back to the classifier.

    The classifier is trained on the folder's ``url_labels`` if present, or else on the starter URLs.
    """
    has_labels = Folder(spark, data_dir).has("url_labels.parquet")
    labelled_urls = (
        read_corpus_table(spark, data_dir, "url_labels")
        if has_labels
        else generate_starter_urls(spark)
    )
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, train_url_model(labelled_urls), URL_RULES)


def hard_negative_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets using every hundredth vector as an anchor."""
    return training_triplets(read_corpus_table(spark, data_dir, "embeddings"))


def training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine five positives, with five hard negatives each, for ids that are multiples of 100."""
    return mine_hard_negatives(vectors, col("vec_id") % IDS_PER_ANCHOR == 0)


def audit_summary(verified: DataFrame) -> DataFrame:
    """Summarize the output of ``verify_copy``, replacing each proof with its digest."""
    proof_sha256 = proof_digest(col("proof")).alias("proof_sha256")
    return verified.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def lexicon_for(docs: DataFrame, data_dir: str) -> dict[str, float]:
    """Train a toxicity lexicon on two thirds of the folder's labels, holding out the rest for testing."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, labels.filter(~_is_holdout()))


def store_and_verify_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Write a token store, and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is computed over the document's token ids as little-endian unsigned 32-bit integers.
    """
    write_tokens(docs, path, resolve_tokenizer_path(TOKENIZER), END_ID)
    return read_tokens(docs.sparkSession, path).mapInArrow(
        _with_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_batch_bytes(spark)
    return read_corpus_table(spark, data_dir, "documents")


def _is_holdout() -> Column:
    return F.crc32(col("doc_id").cast("string")) % 3 == 1


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids, offsets = (
            batch["ids"].values.to_numpy(),
            batch["ids"].offsets.to_numpy(),
        )
        checksums = [
            crc32(doc_tokens.astype("<u4"))
            for doc_tokens in np.split(token_ids, offsets)[1:-1]
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def _span_summary(spans: str, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the count per base kind, a digest of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        parts = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans)).alias("spans"),
    ]
