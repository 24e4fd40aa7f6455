"""Removal of boilerplate lines that appear on many sites, such as cookie notices and footers.

Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches are built map-side
and then merged, so even a very common line shuffles only one small row per task. Exact distinct
counts are computed only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from kitroom.llm.corpus import document_key, lookup_table
from kitroom.scratch import materialize, materialize_result

_WHITE_SPACE = " \t\v\f\r"
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 5, site: str = "source", sketch_bits: int = 12
) -> DataFrame:
    """Remove boilerplate and return ``doc_id``, ``n_lines``, ``n_removed`` and the cleaned ``text``.

    Lines are split on line feeds and trimmed for comparison. Every occurrence of a line found on at
    least ``min_sites`` distinct sites is removed; repeats within a site count once. Blank lines are
    kept. A null text has zero lines and stays null, and all null sites count as a single site.

    Args:
        site: name of the column that identifies the document's site.
        sketch_bits: log2 of the number of sketch registers. Lower values need more exact counting.
    """
    positions_df = materialize_result(
        lambda df: _find_boilerplate_positions(df, min_sites, site, sketch_bits), docs
    )
    lines_df = docs.select(document_key(), split("text", "\n").alias("lines"))
    retained_lines = transform(
        array_except(sequence(lit(0), size("lines") - 1), "doomed"),
        lambda position: col("lines")[position],
    )
    # Force a sort-merge join: positions grow with the corpus and compress so well that their
    # on-disk size is an unreliable estimate.
    return lines_df.join(positions_df.hint("merge"), "doc", "left").select(
        "doc.doc_id",
        zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
        zeroifnull(array_size("doomed")).cast("long").alias("n_removed"),
        array_join(coalesce(retained_lines, "lines"), "\n").alias("text"),
    )


def find_boilerplate_lines(
    occurrences_df: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each ``line_hash`` with at least ``min_sites`` distinct ``site_hash`` values."""
    error_margin = math.ceil(
        _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    sketch = hll_sketch_agg("site_hash", sketch_bits)
    candidates_df = materialize(
        occurrences_df.groupBy("line_hash")
        .agg(hll_sketch_estimate(sketch).alias("sites"))
        .filter(col("sites") >= min_sites - error_margin)
    )
    is_high_confidence = col("sites") >= min_sites + error_margin
    verified_df = (
        occurrences_df.join(
            lookup_table(candidates_df.filter(~is_high_confidence)),
            "line_hash",
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(count_distinct("site_hash").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return (
        candidates_df.filter(is_high_confidence)
        .unionByName(verified_df)
        .select("line_hash")
    )


def _find_boilerplate_positions(
    docs: DataFrame, min_sites: int, site: str, sketch_bits: int
) -> DataFrame:
    trimmed_line = btrim("line", lit(_WHITE_SPACE))
    occurrences_df = materialize(
        docs.select(document_key(), xxhash64(site).alias("site_hash"), "text")
        .select(
            "doc",
            "site_hash",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .filter(trimmed_line != "")
        .select(
            "doc", "site_hash", "position", xxhash64(trimmed_line).alias("line_hash")
        )
    )
    boilerplate_df = materialize(
        find_boilerplate_lines(occurrences_df, min_sites, sketch_bits)
    )
    return (
        occurrences_df.join(lookup_table(boilerplate_df), "line_hash", "left_semi")
        .groupBy("doc")
        .agg(collect_set("position").alias("doomed"))
    )
