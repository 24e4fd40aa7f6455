"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its local edges and labels each with the node
that has the smallest hash. Each node keeps its lowest-hash label, and edges are rewritten in terms
of labels. Reseeding the hash every iteration shrinks any graph, including long chains, by a
constant factor on average, so the number of iterations is logarithmic in the graph size.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from kitroom.operators.skew import join_aggregate
from kitroom.scratch import materialize, release

# At Spark's default Arrow batch size, a task holds at most a million edges at a time.
_MAX_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``component`` and component ``size``.

    A component is identified by its smallest node. A self-loop only adds its node to the graph.
    """
    labels = label_components(edges)
    component_stats = labels.groupBy("name").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_aggregate(labels, component_stats, "name").select(
        "node", "component", "size"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``name`` unique to its component."""
    label_stack = [materialize(_label_local_components(edges, seed=0))]
    remaining_edges = materialize(_contract_edges(edges, label_stack[0]))
    while not remaining_edges.isEmpty():
        label_stack.append(
            materialize(_label_local_components(remaining_edges, seed=len(label_stack)))
        )
        contracted = materialize(_contract_edges(remaining_edges, label_stack[-1]))
        release(remaining_edges)
        remaining_edges = contracted
    release(remaining_edges)

    final_labels = label_stack.pop()
    for labels in reversed(label_stack):
        propagated = materialize(
            labels.join(final_labels.toDF("name", "final_name"), "name", "left").select(
                "node", coalesce("final_name", "name").alias("name")
            )
        )
        release(labels, final_labels)
        final_labels = propagated
    return final_labels


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each node over in-memory edges ``src[i]-dst[i]``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("a", "name_a"), "a")
        .join(labels.toDF("b", "name_b"), "b")
        .filter(col("name_a") != col("name_b"))
        .select(
            least("name_a", "name_b").alias("a"),
            greatest("name_a", "name_b").alias("b"),
        )
        .distinct()
    )


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"hash_{endpoint}") for endpoint in "ab"),
    )
    return (
        hashed.mapInArrow(_label_batch_chunks, f"node {node_type}, name {node_type}")
        .groupBy("node")
        .agg(min_by("name", xxhash64(lit(seed), "name")).alias("name"))
    )


def _label_batch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _MAX_BATCHES_IN_MEMORY)):
        yield _label_in_memory_components(pa.Table.from_batches(chunk))


def _label_in_memory_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate([edges["hash_a"], edges["hash_b"]])
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    roots = find_component_roots(
        *np.split(np.argsort(hash_order)[codes], 2), len(nodes)
    )
    return pa.record_batch({"node": nodes, "name": nodes.take(roots)})
