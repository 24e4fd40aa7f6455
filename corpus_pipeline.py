"""Five-stage pipeline that converts raw documents to training tokens.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
materialized to shared storage, so losing an executor only recomputes part of one stage.
All stages except the last preserve the input columns, including any extra ones.
"""

from pyspark.sql import DataFrame, SparkSession

from kitroom.llm.arrays import limit_batch_bytes
from kitroom.llm.corpus import read_corpus_table
from kitroom.llm.decontamination import drop_contaminated
from kitroom.llm.jaccard_join import drop_near_duplicates
from kitroom.llm.jobs import lexicon_for, store_and_verify_tokens
from kitroom.llm.mixing import mix_sources
from kitroom.llm.toxicity import drop_toxic
from kitroom.scratch import materialize_result, resolve_output_folder, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on ``labels``. Null texts are kept."""
    limit_batch_bytes(spark)
    return drop_toxic(docs, lexicon_for(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar texts to one row per group, with the lowest id. Null texts are kept."""
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times by source weight, dropping texts with no words."""
    return mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to a new token store; return locations and checksums."""
    limit_batch_bytes(spark)
    return store_and_verify_tokens(docs, resolve_output_folder(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = materialize_result(
            lambda df, stage=stage: stage(spark, df, sf_dir), docs
        )
        release(docs)
        docs = output_df
    return docs
