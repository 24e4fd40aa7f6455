"""Build a Merkle manifest of a corpus, with an inclusion proof for every document.

Each source has a Merkle tree over its documents, and a top-level tree combines the sources'
subroots into the root. Given the root, a single document can be verified from its proof alone.

Proofs are built by pointer jumping. Each node starts with a pointer to its parent and the proof
segment (the sibling digests) for that hop. Each self-join advances the pointer to its target's
ancestor and appends the target's segment, so the distance doubles and a tree of depth *d* takes
log2(*d*) joins. Leaves are never pointer targets, so they skip these iterations and are joined to
their parents once at the end.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kitroom.llm.corpus import doc_id
from kitroom.operators.skew import join_aggregate
from kitroom.operators.windows import group_size, with_sliced_window_columns, row_number
from kitroom.scratch import materialize, materialize_with_metrics, scratch_scope
from kitroom.session import get_shuffle_partitions
from kitroom.sources.store import Store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEAVES = "manifest_leaves"
_PARENTS = "manifest_parents"
_PROOF = "array<struct<left: array<string>, right: array<string>>>"
_LEAVES_PER_SALT = 1024
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. Sibling proofs differ in only one step, so the rest is stored once.

    Attributes:
        leaves: each document's ``doc_id``, ``source``, ``leaf``, ``parent`` and child ``slot``.
        parents: each ``parent``'s ``children``, ``subroot``, ``root`` and ``segment`` to the root.
    """

    leaves: DataFrame
    parents: DataFrame

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to the given leaves, or to all by default.

        A proof lists the ``left`` and ``right`` sibling digests at each level.
        """
        leaves = self.leaves if leaves is None else leaves
        first_step = array(_proof_step(F.col("children"), F.col("slot")))
        is_only_leaf = F.col("leaf") == F.col("subroot")
        proof = when(is_only_leaf, F.col("segment")).otherwise(
            concat(first_step, "segment")
        )
        # Force a sort-merge join: segments compress too well to judge a broadcast by file size.
        return leaves.join(self.parents.hint("merge"), "parent").select(
            *leaves.drop("parent", "slot").columns,
            "subroot",
            "root",
            proof.alias("proof"),
        )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash the fields with SHA-256, encoding each as ``<byte length>:<text>``, or ``-`` if null."""
    string_cols = (F.col(field).cast("string") for field in fields)
    length_prefixed = (
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof. A null leaf gives null."""

    def hash_with_siblings(digest: Column, step: Column) -> Column:
        return sha2(
            concat(
                _concat_digests(step["left"]), digest, _concat_digests(step["right"])
            ),
            256,
        )

    return aggregate(proof, leaf, hash_with_siblings)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered by level, then left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(_concat_digests(flatten(siblings)), 256)


def write_manifest(
    docs: DataFrame, path: str, fields: Sequence[str] = FIELDS, fan_out: int = 16
) -> Manifest:
    """Build the manifest of ``docs`` and commit it to ``path``, replacing any existing one.

    Every row becomes a leaf, including duplicates. Each source's leaves are sorted by ``doc_id``,
    nulls first, and then by digest. Until one node remains, each group of ``fan_out`` consecutive
    nodes is replaced by the SHA-256 of their hex digests, even a final group of one. Subroots are
    combined the same way, in byte order of source, nulls first. Null and empty fields hash
    differently, columns outside ``fields`` are ignored, and empty input gives an empty manifest.
    """
    if fan_out < 2:
        raise ValueError("A node needs room for at least two children")
    spark = docs.sparkSession
    with scratch_scope(spark), Store(spark, path).transaction() as txn:
        hashed_df = materialize(
            docs.select(doc_id(), "source", leaf_digest(fields).alias("leaf"))
        )
        positioned_df = materialize(
            _with_tree_positions(
                hashed_df, _tree_key(False, F.col("source")), ["doc_id", "leaf"]
            )
        )
        slot = (F.col("place") % fan_out).cast("int").alias("slot")
        parent = _parent_key(1, fan_out).alias("parent")
        txn.replace(_LEAVES, positioned_df.select(*hashed_df.columns, parent, slot))
        txn.replace(_PARENTS, _parents_with_segments(positioned_df, fan_out))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read the latest manifest committed to ``path``."""
    store = Store(spark, path)
    return Manifest(store.read(_LEAVES), store.read(_PARENTS))


def verify_copy(
    manifest: Manifest, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each proof with the ``folded_root`` recomputed from ``docs`` and a ``verified`` flag.

    If several rows share an id, an unchanged row is preferred, then the one with the lowest digest.
    A missing document has a null ``folded_root`` and fails verification.
    """
    join_key = struct(doc_id()).alias("key")
    hashed_df = materialize(docs.select(join_key, leaf_digest(fields).alias("leaf")))
    unchanged_df = (
        hashed_df.select("leaf").distinct().withColumn("unchanged", F.col("leaf"))
    )
    min_digests_df = hashed_df.groupBy("key").agg(F.min("leaf").alias("changed"))
    joined_df = join_aggregate(
        manifest.leaves.select("*", join_key), unchanged_df, "leaf"
    )
    joined_df = join_aggregate(joined_df, min_digests_df, "key").select(
        *manifest.leaves.columns, coalesce("unchanged", "changed").alias("presented")
    )
    return (
        manifest.proofs(joined_df)
        .withColumn(
            "folded_root", compute_root_from_proof(F.col("presented"), F.col("proof"))
        )
        .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
        .drop("presented")
    )


def find_unlisted_documents(
    manifest: Manifest, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the ``doc_id`` and ``leaf`` of rows added or changed since the manifest was built."""
    hashed_df = docs.select(doc_id(), leaf_digest(fields).alias("leaf"))
    manifest_digests_df = manifest.leaves.select("leaf").distinct()
    return join_aggregate(
        hashed_df, manifest_digests_df, "leaf", how="left_anti"
    ).select(hashed_df.columns)


def _concat_digests(digests: Column) -> Column:
    return concat_ws("", digests)


def _proof_step(children: Column, slot: Column) -> Column:
    left = F.slice(children, 1, slot)
    right = F.slice(children, slot + 2, size(children))
    return struct(left.alias("left"), right.alias("right"))


def _tree_key(is_top: bool, source: Column) -> Column:
    return struct(lit(is_top).alias("is_top"), source.cast("string").alias("source"))


def _parent_key(level: int, fan_out: int) -> Column:
    return struct(
        "tree", lit(level).alias("level"), expr(f"place div {fan_out} AS place")
    )


def _with_tree_positions(
    nodes: DataFrame, tree_key: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add each node's ``tree`` key, 0-based position (``place``) and level size (``width``)."""
    ranked_df = with_sliced_window_columns(
        nodes.withColumn("tree", tree_key),
        ["tree"],
        order_by,
        place=row_number(),
        width=group_size(),
    )
    return ranked_df.withColumn("place", F.col("place") - 1)


def _parents_with_segments(leaves: DataFrame, fan_out: int) -> DataFrame:
    """Build the source and top-level trees, and return leaf parents with their proof segments."""
    node_columns = {
        "node": _parent_key(0, 1),
        "digest": F.col("leaf"),
        "n_leaves": lit(1),
    }
    source_levels = _build_levels(leaves.withColumns(node_columns), fan_out)
    subroots = reduce(DataFrame.unionByName, source_levels).filter("width = 1")
    subroots = subroots.select("node", "digest", "n_leaves", "tree.source")
    top_levels = _build_levels(
        _with_tree_positions(subroots, _tree_key(True, lit(None)), ["source"]), fan_out
    )

    ancestors = reduce(DataFrame.unionByName, [*source_levels[1:], *top_levels])
    root_paths = _jump_to_root(
        _build_parent_pointers(ancestors),
        depth=len(source_levels) - 1 + len(top_levels),
    )
    return (
        source_levels[0]
        .join(root_paths.hint("merge"), "node")
        .select(
            F.col("node").alias("parent"),
            F.col("children.digest").alias("children"),
            *("subroot", "root", "segment"),
        )
    )


def _build_levels(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """Build the levels above ``nodes`` until every tree is reduced to a single node.

    If a tree starts with only one node, its digest is copied to the first level without rehashing.
    """
    levels = []
    while True:
        child = struct("place", "node", "digest", "n_leaves")
        digests = _concat_digests(F.col("children.digest"))
        parents = (
            nodes.groupBy(
                _parent_key(len(levels) + 1, fan_out).alias("parent"), "width"
            )
            .agg(
                sort_array(collect_list(child)).alias("children"),
                F.sum("n_leaves").alias("n_leaves"),
            )
            .select(
                F.col("parent").alias("node"),
                *("parent.tree", "parent.place", "children", "n_leaves"),
                when(F.col("width") > 1, sha2(digests, 256))
                .otherwise(digests)
                .alias("digest"),
                expr(f"(width + {fan_out - 1}) div {fan_out} AS width"),
            )
        )
        parents, metrics = materialize_with_metrics(
            parents, unfinished=count_if(F.col("width") > 1)
        )
        levels.append(parents)
        if not metrics["unfinished"]:
            return levels
        nodes = parents.filter("width > 1")


def _build_parent_pointers(parents: DataFrame) -> DataFrame:
    """Point each child to its parent, setting ``subroot`` and ``root`` on hops that pass them."""
    child = F.col("child")
    is_top = F.col("tree.is_top")
    step = array(_proof_step(F.col("children.digest"), F.col("slot")))
    is_copy = child["digest"] == F.col("digest")
    return parents.select("*", posexplode("children").alias("slot", "child")).select(
        child["node"].alias("node"),
        _salt_count(parents, child["n_leaves"]).alias("lanes"),
        F.col("node").alias("ancestor"),
        _salt_count(parents, F.col("n_leaves")).alias("ancestor_lanes"),
        when(is_copy, array().cast(_PROOF)).otherwise(step).alias("segment"),
        when(is_top & ~F.col("child.node.tree.is_top"), child["digest"]).alias(
            "subroot"
        ),
        when(is_top & (F.col("width") == 1), F.col("digest")).alias("root"),
    )


def _salt_count(nodes: DataFrame, n_leaves: Column) -> Column:
    """Return a node's salt count. Its join key is skewed when all descendants point to it."""
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(nodes.sparkSession)
    return least(ceil(n_leaves / _LEAVES_PER_SALT), lit(max_salts))


def _jump_to_root(pointers: DataFrame, depth: int) -> DataFrame:
    """Double each pointer's distance until it covers ``depth`` levels or reaches the root."""
    for _ in range((depth - 1).bit_length()):
        pointers = materialize(pointers)
        salted_targets = pointers.select(
            F.col("node").alias("ancestor"),
            explode(sequence(lit(0), F.col("lanes") - 1)).alias("lane"),
            struct("ancestor", "ancestor_lanes", "segment", "subroot", "root").alias(
                "next"
            ),
        )
        advanced_pointers = (
            pointers.filter("root IS NULL")
            .withColumn("lane", pmod(xxhash64("node"), "ancestor_lanes"))
            .join(salted_targets.hint("merge"), ["ancestor", "lane"])
            .select(
                *("node", "lanes", "next.ancestor", "next.ancestor_lanes", "next.root"),
                concat("segment", "next.segment").alias("segment"),
                coalesce("subroot", "next.subroot").alias("subroot"),
            )
        )
        pointers = pointers.filter("root IS NOT NULL").unionByName(advanced_pointers)
    return pointers
