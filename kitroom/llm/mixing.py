"""Mix sources to target weights using systematic sampling.

Within a source, the running sum of expected copies, shifted by one random offset, assigns each
document an interval. A document is sampled once for every integer in its interval. Documents are
sorted by size, so a source misses its target by less than its longest document. The running sum is
computed in slices, so no source has to fit in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from kitroom.llm.corpus import document_key, text_or_empty, row_struct
from kitroom.operators.skew import join_aggregate
from kitroom.operators.windows import (
    with_window_columns,
    with_sliced_window_columns,
    row_number,
    running_max,
    running_sum,
)
from kitroom.scratch import materialize, materialize_result, release

Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (5, 2, 1)

_WORD = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
_RATE = "decimal(22,15)"


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row is sampled for a mix the same size as the corpus.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the
    sampled word count (``taken``), its ``source`` and its number of ``copies``. Null sources are
    treated as one source. A null or blank text has size 0 and is never sampled. Duplicate rows are
    sampled separately.

    Args:
        weights: a mapping of source to weight, which excludes unlisted sources; or a list of
            weights assigned round-robin to the sources in code point order, nulls last.
        max_epochs: the maximum number of times a source or document is sampled. A source's
            shortfall is redistributed among the others by weight.
        seed: determines the offsets and the order of documents of equal size.
    """
    return _sample_documents(docs, weights, max_epochs, seed).select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "stratum.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as :func:`plan_mix` samples it.

    Rows with the same id, text and source are deduplicated, and their copy counts are summed.
    """
    copy_counts_df = (
        _sample_documents(docs, weights, max_epochs, seed)
        .filter(col("copies") > 0)
        .groupBy("doc", "stratum")
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        docs.select(document_key(), _stratum(), row_struct())
        .dropDuplicates(["doc", "stratum"])
        .join(copy_counts_df, ["doc", "stratum"])
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _stratum() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct("source").alias("stratum")


def _sample_documents(
    docs: DataFrame, weights: Weights, max_epochs: int, seed: int
) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    doc_sizes_df = materialize(
        docs.select(document_key(), _stratum(), word_count.alias("size"))
    )
    targets_df = materialize_result(
        lambda df: _compute_target_sizes(df, weights, max_epochs), doc_sizes_df
    )

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    cumulative_df = with_sliced_window_columns(
        join_aggregate(doc_sizes_df, targets_df, "stratum").withColumn(
            "expected", sampling_rate.cast(_RATE)
        ),
        ["stratum"],
        ["size", xxhash64(lit(seed), "doc"), "doc"],
        reached=running_sum(col("expected")),
    )
    release(doc_sizes_df, targets_df)
    offset = (pmod(xxhash64(lit(seed), "stratum"), lit(10**9)) / 10**9).cast(_RATE)
    interval_end = col("reached") + offset
    copies = floor(interval_end) - floor(interval_end - col("expected"))
    return cumulative_df.withColumn("copies", copies.cast("long"))


def _compute_target_sizes(
    doc_sizes_df: DataFrame, weights: Weights, max_epochs: int
) -> DataFrame:
    """Allocate the corpus's word count across sources by non-iterative water-filling.

    Sources reach the ``max_epochs`` cap in order of their size-to-weight ratio. For each source,
    assuming that all earlier ones are capped gives a level, in words per unit of weight, for the
    rest. The level increases up to the first uncapped source, whose level applies from there on.
    """
    totals_df = doc_sizes_df.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(
        _with_weights(materialize(totals_df.withColumn("mix", lit(0))), weights)
    )
    size = col("source_size")
    weight = col("weight")
    total_words, total_weight = sources_df.agg(F.sum(size), F.sum(weight)).first()

    saturation_order = [try_divide(size, weight).asc_nulls_last(), "stratum"]
    cumulative_df = with_window_columns(
        sources_df,
        ["mix"],
        saturation_order,
        sizes=running_sum(size),
        weights=running_sum(weight),
    )
    remaining_words = lit(total_words) - max_epochs * (col("sizes") - size)
    remaining_weight = lit(total_weight) - (col("weights") - weight)
    level = when(weight > 0, remaining_words / remaining_weight.cast("double"))
    levels_df = with_window_columns(
        cumulative_df, ["mix"], saturation_order, level=running_max(level)
    )
    target = least(max_epochs * size, zeroifnull("level") * weight)
    return levels_df.select(
        "stratum", "source_size", target.cast("double").alias("target")
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    source = col("stratum.source")
    raw_weights = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not any(raw_weights) or min(raw_weights) < 0:
        raise ValueError("A mix needs a positive weight, and none may be negative")
    scaled_weights = lit([weight / max(raw_weights) for weight in raw_weights])
    if isinstance(weights, Mapping):
        source_keys = array(
            *(struct(lit(name).cast("string").alias("source")) for name in weights)
        )
        weight = zeroifnull(
            try_element_at(map_from_arrays(source_keys, scaled_weights), "stratum")
        )
    else:
        sources_df = with_window_columns(
            sources_df, ["mix"], [source.asc_nulls_last()], place=row_number()
        )
        weight = scaled_weights[((col("place") - 1) % len(raw_weights)).cast("int")]
    return sources_df.withColumn("weight", weight.cast(_RATE))
