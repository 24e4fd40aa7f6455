"""Test the pipeline end to end on a corpus with known defects. The insult is synthetic."""

import random
from collections import Counter
from itertools import accumulate

from pyspark import TaskContext

import corpus_pipeline
from tests.llm.corpora import DOCUMENT_SCHEMA, apply_random_edits, generate_words
from tests.support import SEED, make_df, rows_of

CLEAN_IDS = range(10, 24)


def write_dirty_corpus(spark, tmp_path):
    rng = random.Random(SEED)
    clean_docs = {doc_id: generate_words(rng, 200) for doc_id in CLEAN_IDS}
    benchmark_words = generate_words(rng, 30)
    dirty_docs = {
        1: [*clean_docs[10], "You", "idiot"],
        30: clean_docs[11],
        31: apply_random_edits(rng, clean_docs[12], 2),
        32: generate_words(rng, 100) + benchmark_words,
    }
    docs = [
        (doc_id, " ".join(words), "books" if doc_id < 15 else "web")
        for doc_id, words in (clean_docs | dirty_docs).items()
    ]
    tables = {
        "documents": make_df(spark, DOCUMENT_SCHEMA, docs),
        "labels": make_df(spark, "doc_id long, toxic int", [(10, 0)]),
        "benchmark": make_df(
            spark, "item_id long, text string", [(0, " ".join(benchmark_words))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))


def run_pipeline_sorted(spark, data_dir):
    return sorted(
        rows_of(corpus_pipeline.run(spark, str(data_dir))), key=lambda row: row["start"]
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    write_dirty_corpus(spark, tmp_path)
    output_rows = run_pipeline_sorted(spark, tmp_path)
    copies = Counter(row["doc_id"] for row in output_rows)
    assert set(copies) <= set(CLEAN_IDS) and list(copies) == sorted(copies)
    assert list(copies.values()) == [2] * 5 + [1] * 4
    end_offsets = accumulate(row["n_tokens"] for row in output_rows[:-1])
    assert [row["start"] for row in output_rows] == [0, *end_offsets]


def test_task_retries_do_not_change_output(spark, tmp_path, monkeypatch):
    write_dirty_corpus(spark, tmp_path)
    expected = run_pipeline_sorted(spark, tmp_path)
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_failure(df, convert, schema):
        def convert_then_fail_once(batches):
            yield from convert(batches)
            task = TaskContext.get()
            if task.partitionId() == task.attemptNumber() == 0:
                (tmp_path / f"lost-in-stage-{task.stageId()}").touch()
                raise ConnectionError("The executor is gone")

        return map_in_arrow(df, convert_then_fail_once, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_failure)
    assert run_pipeline_sorted(spark, tmp_path) == expected
    assert len(list(tmp_path.glob("lost-in-stage-*"))) >= 5
