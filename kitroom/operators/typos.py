"""Fuzzy matching of unknown names to stored names at an edit distance of exactly one.

To avoid pairwise comparisons, stored names are counted per edit pattern, and the counts of matching
patterns are summed for each unknown name. A pattern consists of an edit type, its offset, and a
128-bit hash of the text both names share; every candidate matches exactly one pattern.

Spark estimates exploded rows to be no larger than their source table, so it would broadcast dozens
of patterns per name. All joins of exploded rows therefore use a sort-merge join hint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    left,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    right,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from kitroom.functions.names import remove_char_at
from kitroom.operators.skew import join_aggregate
from kitroom.scratch import materialize

# Edit types, encoded as the stored name's length minus the unknown name's length.
_SHORTER, _REPLACED, _LONGER = _EDITS = (-1, 0, 1)
_COARSE_PARTS, _FINE_PARTS = 3, 9
_PATTERN_COLUMNS = ("edit", "at", "common")


def with_suggestions(
    unknown_names: DataFrame, name_column: str, players: DataFrame
) -> DataFrame:
    """Add a ``candidates`` count and a ``suggestion`` to each of the distinct unknown names.

    The suggestion is the lexicographically smallest candidate.
    """
    candidates = _find_candidate_names(
        players, unknown_names, name_column, _COARSE_PARTS
    )
    candidates = _find_candidate_names(
        candidates, unknown_names, name_column, _FINE_PARTS
    ).orderBy("nombre")
    # Patterns carry an ID instead of the name. The IDs of stored names follow their sort order.
    stored_with_ids = materialize(
        candidates.withColumn("number", monotonically_increasing_id())
    )
    unknown_with_ids = materialize(
        unknown_names.withColumn("number", monotonically_increasing_id())
    )
    pattern_counts = (
        _generate_edit_patterns(stored_with_ids, "nombre", longer=_LONGER)
        .groupBy(*_PATTERN_COLUMNS)
        .agg(count("*").alias("names"), F.min("number").alias("least"))
        .hint("merge")
    )
    suggestions = (
        join_aggregate(
            _generate_edit_patterns(unknown_with_ids, name_column, longer=_SHORTER),
            pattern_counts,
            *_PATTERN_COLUMNS,
            how="inner"
        )
        .groupBy("number")
        .agg(F.sum("names").alias("candidates"), F.min("least").alias("least"))
        .join(stored_with_ids.toDF("suggestion", "least"), "least")
    )
    return unknown_with_ids.join(suggestions, "number", "left").select(
        *unknown_names.columns,
        zeroifnull("candidates").alias("candidates"),
        "suggestion"
    )


def _generate_edit_patterns(
    names: DataFrame, name_column: str, longer: int
) -> DataFrame:
    """Generate all edit patterns for one side of the join.

    ``longer`` is the edit type for which this side has the longer name.
    """
    name, offset = col(name_column), col("offset")

    def build_pattern(
        edit_type: int, edit_offset: Column | int, common_text: Column
    ) -> Column:
        values = edit_type, edit_offset, unhex(md5(common_text))
        return struct(
            *(lit(value).alias(field) for field, value in zip(_PATTERN_COLUMNS, values))
        )

    # Deleting any character in a run of identical ones gives the same text, so count only the last.
    is_run_end = substring(name, offset + 1, 1) != substring(name, offset + 2, 1)
    deletion_variant = remove_char_at(name, offset)
    patterns = when(
        offset == length(name), array(build_pattern(-longer, 0, name))
    ).otherwise(
        array(
            build_pattern(_REPLACED, offset, deletion_variant),
            when(is_run_end, build_pattern(longer, 0, deletion_variant)),
        )
    )
    return (
        names.withColumn("offset", explode(sequence(lit(0), length(name))))
        .select("number", inline(patterns))
        .filter(isnotnull("edit"))
    )


def _find_candidate_names(
    players: DataFrame, unknown_names: DataFrame, name_column: str, num_parts: int
) -> DataFrame:
    """Find stored names that match an unknown name in all but one of ``num_parts`` equal parts.

    A single edit affects only one part, so this blocking step has no false negatives. It costs one
    hash per part of a name, whereas edit patterns cost two per character.
    """

    def build_blocking_key(column: str, length_delta: Column | int = 0) -> Column:
        stored_length = length(column) + length_delta
        part_index = col("part")
        start = floor(stored_length * part_index / num_parts)
        end = floor(stored_length * (part_index + 1) / num_parts)
        prefix = left(column, start)
        suffix = right(column, stored_length - end)
        return xxhash64(stored_length, part_index, prefix, suffix).alias("key")

    part_indices = explode(lit(list(range(num_parts))))
    stored_keys = players.withColumn("part", part_indices).select(
        "nombre", build_blocking_key("nombre")
    )
    lookup_keys = (
        unknown_names.withColumn("part", part_indices)
        .withColumn("edit", explode(lit(list(_EDITS))))
        .select(build_blocking_key(name_column, col("edit")))
        .distinct()
        .hint("merge")
    )
    return (
        join_aggregate(stored_keys, lookup_keys, "key", how="left_semi")
        .select("nombre")
        .distinct()
    )
