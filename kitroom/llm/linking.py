"""Compute link counts and duplicate clusters from candidate groups without materializing pairs.

Identical items are collapsed into one ``node`` with a ``copies`` count. Nodes that share a group are
compared in memory. Large groups are first split into tiles, so a task holds at most two tiles. Each
task outputs one row per linked node, with its link count and one node it is connected to.

Dense clusters of near-duplicates skip pairwise comparison. Nodes within half the distance threshold
of a centre form a *clique*: by the triangle inequality they are all linked, so their link counts
can be derived from the clique size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kitroom.llm.arrays import count_intersections
from kitroom.llm.corpus import lookup_table
from kitroom.operators.components import label_components, find_component_roots
from kitroom.operators.skew import broadcast_if_small, join_aggregate
from kitroom.scratch import materialize

_TILE_BYTES = 16 << 20
# Shrink the tiles of medium-sized groups by this factor to spread the work across more tasks.
_TILE_SPLIT_FACTOR = 8


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking two nodes.

    Attributes:
        column: name of the array column to compare.
        verify: takes two batches of nodes and a mask of candidate pairs, and returns a mask of the
            linked pairs.
        is_close: whether two values of ``column`` are within half the distance threshold.
    """

    column: str
    verify: Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], np.ndarray]
    is_close: Callable[[Column, Column], Column]


def link_within_groups(
    nodes: DataFrame, similarity: Similarity, tile_rows: int
) -> DataFrame:
    """Find links between nodes that share a group, counting each pair exactly once.

    ``nodes`` is a materialized DataFrame with ``node``, ``copies``, ``groups``, the row size in
    ``n_bytes``, and any columns ``similarity`` needs. Each output row has a ``node``, a partial
    ``n_links`` count that includes copies, and a ``root`` that the node is connected to.
    """
    tile_fraction = greatest(lit(1 / tile_rows), col("n_bytes") / _TILE_BYTES)
    nodes = nodes.withColumn("load", tile_fraction).drop("n_bytes")
    cliques = materialize(_find_cliques(nodes, similarity))
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    clique_links = join_aggregate(cliques, clique_sizes, "clique").selectExpr(
        "node", "size - copies AS n_links", "clique AS root"
    )

    def link_tiles(key: tuple, table: pa.Table) -> pa.Table:
        _, low, high = (part.as_py() for part in key)
        return _link_tiles(
            table.combine_chunks().to_batches()[0], low, high, similarity
        )

    return (
        _replicate_to_tile_pairs(
            nodes.join(lookup_table(cliques.drop("copies")), "node", "left")
        )
        .groupBy("group", "low", "high")
        .applyInArrow(link_tiles, "node binary, n_links long, root binary")
        .unionByName(clique_links)
    )


def with_connected_components(
    df: DataFrame, links: DataFrame, id_column: str
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest id in each row's connected component.

    Rows with the same ``node`` are linked to each other. Rows with a null ``node`` have no links.
    """
    links = materialize(links)
    component_labels = label_components(
        links.filter("node != root").select("node", "root").toDF("a", "b")
    )
    node_rows = df.select("node", col(id_column).alias("id"), lit(1).alias("n_links"))
    nodes = materialize(
        node_rows.filter(col("node").isNotNull())
        .unionByName(links.drop("root"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("id").alias("id"), (F.sum("n_links") - 1).alias("n_links"))
        .filter(col("n_links") > 0)
        .join(component_labels, "node", "left")
        .withColumn("name", coalesce("name", "node"))
    )
    component_ids = nodes.groupBy("name").agg(F.min("id").alias("component_id"))
    return df.join(join_aggregate(nodes, component_ids, "name"), "node", "left").select(
        *df.columns,
        zeroifnull("n_links").alias("n_links"),
        coalesce("component_id", id_column).alias("component_id"),
    )


def _find_cliques(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Label nodes close to the centre of one of their large groups with the smallest such centre."""
    members = nodes.withColumn("group", explode("groups"))
    value_col = col(similarity.column)
    centres = materialize(
        members.groupBy("group")
        .agg(F.min("node").alias("node"), F.sum("load").alias("load"))
        .filter(col("load") > 1 / _TILE_SPLIT_FACTOR)
        .drop("load")
    )
    if centres.isEmpty():
        return nodes.selectExpr("node", "copies", "node AS clique").limit(0)
    centres = nodes.join(lookup_table(centres), "node").select(
        "group", "node", value_col
    )
    centres = materialize(centres.toDF("group", "clique", "centre"))
    return (
        members.join(broadcast_if_small(centres), "group")
        .filter(similarity.is_close(value_col, col("centre")))
        .groupBy("node", "copies")
        .agg(F.min("clique").alias("clique"))
    )


def _replicate_to_tile_pairs(nodes: DataFrame) -> DataFrame:
    """Replicate each node to every tile pair (``low``, ``high``) in which it is compared.

    A group's largest clique is assigned to ``inner`` tiles, which are compared only with the
    ``outer`` tiles that hold the remaining nodes.
    """
    members = nodes.withColumn("group", explode("groups"))
    largest_clique = F.max(when(col("clique").isNotNull(), struct("load", "clique")))
    largest_clique_load = zeroifnull("crowd.load")
    layouts = materialize(
        members.groupBy("group", "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(F.sum("load").alias("load"), largest_clique.alias("crowd"))
        .filter(col("load") > 1 / _TILE_SPLIT_FACTOR)
        .select(
            "group",
            col("crowd.clique").alias("crowd"),
            _tile_count(col("load") - largest_clique_load).alias("outer"),
            _tile_count(largest_clique_load).alias("inner"),
        )
    )
    num_outer = coalesce("outer", lit(1))
    num_inner = zeroifnull("inner")
    node_hash = xxhash64("node")
    in_largest_clique = col("clique") == col("crowd")
    tile = when(in_largest_clique, num_outer + pmod(node_hash, num_inner)).otherwise(
        pmod(node_hash, num_outer)
    )
    num_replicas = when(in_largest_clique, num_outer).otherwise(num_outer + num_inner)
    return (
        members.join(lookup_table(layouts), "group", "left")
        .filter(num_outer > 0)
        .withColumn(
            "earlier_groups",
            F.filter("groups", lambda group_id: group_id < col("group")),
        )
        .withColumn("tile", tile)
        .withColumn("other", explode(sequence(lit(0), num_replicas - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .drop("groups", "load", "crowd", "outer", "inner", "other")
    )


def _tile_count(load: Column) -> Column:
    return ceil(greatest(load, least(load, lit(1)) * _TILE_SPLIT_FACTOR))


def _link_tiles(
    batch: pa.RecordBatch, low: int, high: int, similarity: Similarity
) -> pa.Table:
    tile = batch["tile"].to_numpy()
    copies = batch["copies"].to_numpy()
    left_indices = np.flatnonzero(tile == low)
    right_indices = np.flatnonzero(tile == high)
    left = batch.take(left_indices)
    right = batch.take(right_indices)
    clique = batch["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    candidate_mask = (clique[left_indices, None] != clique[right_indices]) | (
        clique[right_indices] < 0
    )
    candidate_mask &= (
        count_intersections(left["earlier_groups"], right["earlier_groups"]) == 0
    )
    if low == high:
        candidate_mask = np.triu(candidate_mask, 1)
    link_mask = (
        similarity.verify(left, right, candidate_mask)
        if candidate_mask.any()
        else candidate_mask
    )

    n_links = np.zeros(len(batch), np.int64)
    n_links[left_indices] += link_mask @ copies[right_indices]
    n_links[right_indices] += copies[left_indices] @ link_mask
    src, dst = np.nonzero(link_mask)
    roots = find_component_roots(left_indices[src], right_indices[dst], len(batch))
    result = pa.table(
        {"node": batch["node"], "n_links": n_links, "root": batch["node"].take(roots)}
    )
    return result.filter(n_links > 0)
