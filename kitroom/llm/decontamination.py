"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed hashes only the words at the 1 positions of a fixed mask, so substitutions at the 0
positions do not change it. Documents and benchmark items are joined on their seeds, and the word
sequences around each hit are compared. The masks guarantee a hit for every qualifying overlap.

Common phrases produce hot seeds shared by many items. Instead of comparing these hits pairwise,
both sides extend the seed once for each possible overlap layout around it. Extended seeds match
only on a true overlap, so the cost is linear in the number of documents plus items.

Words are lowercased runs of letters and digits, or single characters in scripts without spaces.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    flatten,
    from_json,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from kitroom.llm.corpus import document_key, lookup_table, text_or_empty, row_struct
from kitroom.llm.overlap_rule import OverlapRule, mask_offsets
from kitroom.operators.skew import join_aggregate
from kitroom.scratch import materialize, materialize_with_metrics, materialize_result

# Scripts without spaces between words: Thai and Lao, Burmese, Khmer, kana, and Han characters.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿\x{20000}-\x{323AF}"
_WORD = rf"[a-z[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
_MOST_COMPARISONS_PER_HIT = 64


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and the sorted matching ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text``. ``overlap_words`` is the number of matching
    words required for the longest matched item, which helps identify hits on trivial items. Texts
    without words never match. An item with a null id counts as contamination but is not listed.
    """
    matches_by_doc = (
        _find_overlaps(docs, benchmark, rule)
        .select("doc", "needed", explode_outer("item_ids").alias("item_id"))
        .groupBy("doc")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("needed").alias("overlap_words"),
        )
    )
    return join_aggregate(docs.select(document_key()), matches_by_doc, "doc").select(
        "doc.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("overlap_words").alias("overlap_words"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    min_overlap: int = 1,
) -> DataFrame:
    """Return the clean rows of ``docs``: those with ``overlap_words`` below ``min_overlap``."""
    overlaps = _find_overlaps(
        docs, benchmark.select(lit(0).alias("item_id"), "text"), rule
    )
    contaminated = lookup_table(
        overlaps.filter(col("needed") >= min_overlap).select("doc")
    )
    keyed_docs = docs.select(document_key(), row_struct())
    return keyed_docs.join(contaminated, "doc", "left_anti").select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return rows of ``doc``, matched ``item_ids`` and their required word count, ``needed``."""

    def search(texts: DataFrame) -> DataFrame:
        span = least(size("hashes"), lit(rule.stretch))
        items = benchmark.select("item_id", _word_hashes()).withColumn("span", span)
        items, metrics = materialize_with_metrics(items, spans=collect_set("span"))
        spans = sorted(filter(None, metrics["spans"])) or [rule.stretch]
        masks = sorted({mask for span in spans for mask in rule.masks_for(span)})

        passages = materialize(_build_benchmark_contexts(items, masks, spans, rule))
        seeds, metrics = materialize_with_metrics(
            passages.groupBy("seed").agg(count("*").alias("rivals")),
            most=F.max("rivals"),
        )
        hits = _find_seed_hits(texts, seeds, masks, rule)
        if (metrics["most"] or 0) <= _MOST_COMPARISONS_PER_HIT:
            return _compared(hits, passages).distinct()
        hits = materialize(hits)
        is_hot_seed = col("rivals") > _MOST_COMPARISONS_PER_HIT
        hot_passages = passages.join(seeds.filter(is_hot_seed), "seed", "left_semi")
        hot_overlaps = _match_longer_seeds(
            hits.filter(is_hot_seed), hot_passages, spans, rule
        )
        return hot_overlaps.unionByName(
            _compared(hits.filter(~is_hot_seed), passages)
        ).distinct()

    return materialize_result(search, docs.select(document_key(), "text"))


def _word_hashes() -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0)
    return transform(words, lambda word: xxhash64(word)).alias("hashes")


def _context_window(rule: OverlapRule) -> Column:
    """Return word hashes within ``rule.stretch - 1`` positions of ``at``, null if out of bounds."""
    positions = sequence(col("at") - rule.stretch + 1, col("at") + rule.stretch - 1)
    return transform(positions, lambda pos: get("hashes", pos)).alias("context")


def _extract_seeds(rows: DataFrame, masks: list[str]) -> DataFrame:
    """Explode ``hashes`` into one row per ``seed``, with its ``mask`` and start position ``at``."""
    start, hashes = col("at"), col("hashes")
    seeds = [
        when(
            start + len(mask) <= size(hashes),
            xxhash64(
                lit(mask_id), *(hashes[start + offset] for offset in mask_offsets(mask))
            ),
        )
        for mask_id, mask in enumerate(masks)
    ]
    # An outer explode stops the optimizer from adding a non-empty filter that re-tokenizes the text.
    return (
        rows.select("*", posexplode_outer(hashes).alias("at", "first_hash"))
        .select(*rows.columns, start, posexplode(array(*seeds)).alias("mask", "seed"))
        .filter(col("seed").isNotNull())
        .withColumn("mask", lit(masks)[col("mask")])
    )


def _build_rule_table(
    spark: SparkSession, rows: Iterable[dict], fields: str
) -> DataFrame:
    """Build a lookup table that is safe to broadcast because the rule alone bounds its size."""
    row_array = from_json(lit(json.dumps(list(rows))), f"array<struct<{fields}>>")
    return broadcast(spark.range(0, 1, numPartitions=1).select(inline(row_array)))


def _build_benchmark_contexts(
    items: DataFrame, masks: list[str], spans: list[int], rule: OverlapRule
) -> DataFrame:
    """Return each distinct seed ``context`` in the benchmark with the ``item_ids`` containing it."""
    span_masks = (
        {"span": span, "mask": mask, "needed": rule.needed(span)}
        for span in spans
        for mask in rule.masks_for(span)
    )
    span_masks = _build_rule_table(
        items.sparkSession, span_masks, "span: int, mask: string, needed: int"
    )
    return (
        _extract_seeds(items, masks)
        .join(span_masks, ["span", "mask"])
        .groupBy("seed", "mask", "span", "needed", _context_window(rule))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _find_seed_hits(
    texts: DataFrame, seeds: DataFrame, masks: list[str], rule: OverlapRule
) -> DataFrame:
    """Return the ``context`` of each document position that matches one of ``seeds``."""
    doc_seeds = _extract_seeds(texts.select("doc", _word_hashes()), masks).drop(
        "hashes"
    )
    hit_positions = materialize(
        doc_seeds.join(lookup_table(seeds), "seed")
        .groupBy("doc")
        .agg(collect_set(struct("at", "mask", "seed", "rivals")).alias("places"))
    )
    candidate_docs = texts.join(
        lookup_table(hit_positions.select("doc")), "doc", "left_semi"
    )
    return (
        candidate_docs.dropDuplicates(["doc"])
        .join(hit_positions.hint("merge"), "doc")
        .select("doc", _word_hashes(), "places")
        .select("doc", "hashes", inline("places"))
        .select("doc", "mask", "seed", "rivals", _context_window(rule))
    )


def _compared(hits: DataFrame, passages: DataFrame) -> DataFrame:
    is_equal = zip_with("context", "passage", lambda left, right: left == right)
    match_positions = array_compact(
        transform(is_equal, lambda equal, pos: when(equal, pos))
    )
    starts = (
        "filter(agreeing, (place, n) -> get(agreeing, n + needed - 1) - place < span)"
    )
    return (
        hits.join(passages.withColumnRenamed("context", "passage"), "seed")
        .withColumn("agreeing", match_positions)
        .selectExpr(
            "doc", "needed", "item_ids", f"explode(slice({starts}, 1, 1)) AS start"
        )
        .drop("start")
    )


def _match_longer_seeds(
    hits: DataFrame, passages: DataFrame, spans: list[int], rule: OverlapRule
) -> DataFrame:
    """Join on extended seeds. Each covers all required words, so a match implies an overlap."""
    layouts = (
        {
            "span": span,
            "mask": mask,
            "layout": [offset + rule.stretch - 1 for offset in offsets],
        }
        for span in spans
        for mask, offsets in rule.layouts_around_seeds(span)
    )
    layouts = _build_rule_table(
        hits.sparkSession, layouts, "span: int, mask: string, layout: array<int>"
    )
    is_within_text = expr(
        "isnotnull(context[layout[0]] ^ context[element_at(layout, -1)])"
    )
    extended_seed = expr(
        "xxhash64(span, layout, transform(layout, place -> context[place])) AS longer"
    )

    items_by_seed = (
        passages.join(layouts, ["span", "mask"])
        .filter(is_within_text)
        .groupBy(extended_seed, "needed")
        .agg(sort_array(flatten(collect_set("item_ids"))).alias("item_ids"))
        .withColumn("holders", xxhash64("needed", "item_ids"))
    )
    doc_seeds = (
        hits.join(layouts, "mask").filter(is_within_text).select("doc", extended_seed)
    )
    matches = join_aggregate(
        doc_seeds, items_by_seed.select("longer", "holders"), "longer", how="inner"
    )
    item_lists = items_by_seed.drop("longer").distinct()
    return join_aggregate(
        matches.select("doc", "holders").distinct(), item_lists, "holders"
    ).drop("holders")
