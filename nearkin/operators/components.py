"""Iterative graph algorithms: connected components and root finding in a forest.

Both take a number of iterations logarithmic in the longest path, and truncate lineage after each iteration.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from nearkin.operators.graph import SimilarityGraph
from nearkin.operators.skew import skew_safe_join
from nearkin.scratch import materialize

# Pickle this module's helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges a task buffers before merging them in memory.
CHUNK_EDGES = 1 << 21


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for the endpoints of two-column integer ``edges``; connected nodes share a label.

    Each iteration partitions the edges by node, finds the local components within each chunk, and continues on
    the contracted graph. Local components are labelled by a pseudo-random member, so each iteration eliminates a
    constant fraction of the nodes (Łącki, Mirrokni and Włodarczyk 2018). The edges
    of a high-degree node may span many chunks and tasks.
    """
    label_history: list[DataFrame] = []
    edges = edges.toDF("u", "v")
    while not label_history or not edges.isEmpty():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(u, v), struct(v AS u, u AS v)))"
        )
        merge_chunks = partial(
            _merge_chunks, chunk_edges=CHUNK_EDGES, seed=len(label_history)
        )
        # Sort on both columns so a retried task sees the same chunks as its first attempt.
        sorted_edges = symmetric_edges.hint("rebalance", "u").sortWithinPartitions(
            "u", "v"
        )
        local_components = sorted_edges.mapInArrow(
            merge_chunks, "node bigint, piece bigint"
        )
        # A node has at most one row per chunk, so this window is small even for a high-degree node.
        label = min_by("piece", xxhash64("piece", lit(len(label_history)))).over(
            Window.partitionBy("node")
        )
        labelled = materialize(local_components.withColumn("label", label).distinct())
        label_history.append(labelled.where("piece = label").select("node", "label"))
        edges = (
            labelled.where("piece != label")
            .selectExpr("piece AS u", "label AS v")
            .distinct()
        )

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        joined = previous_labels.join(labels.toDF("label", "final"), "label", "left")
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, label) AS label")
        )
    return labels


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map ``(node, weight)`` rows to their component's ``group_id`` (lowest node) and ``group_size`` (total weight)."""
    labelled = nodes.join(label_components(edges), "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    component_stats = labelled.groupBy("label").agg(
        F.min("node").alias("group_id"), F.sum("weight").alias("group_size")
    )
    return skew_safe_join(labelled, component_stats, "label").select(
        "node", "group_id", "group_size"
    )


def cluster_posts(graph: SimilarityGraph) -> DataFrame:
    """Cluster posts with integer ids into connected components, returning ``(id, group_id, group_size)``.

    Posts with the same ``rep`` are all connected if that ``rep`` has any link. Otherwise each is its own cluster.
    """
    graph = graph.stored()
    nodes = (
        graph.directed().selectExpr("rep_a AS node", "copies_a AS weight").distinct()
    )
    components = find_connected_components(
        nodes, graph.links.where("rep_a != rep_b").select("rep_a", "rep_b")
    )
    return graph.left.members.join(
        components.withColumnRenamed("node", "rep"), "rep", "left"
    ).selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``(id, root, hops)`` for the ``(id, parent)`` rows of a forest. Roots themselves have no row.

    Uses pointer jumping: each iteration replaces a post's ancestor with that ancestor's ancestor, doubling the
    distance covered. Posts that have reached their root are excluded from the probe side of later joins.
    """
    paths = materialize(
        parents.toDF("id", "root").selectExpr("*", "1L AS hops", "false AS done")
    )
    while not (unresolved := paths.where("NOT done")).isEmpty():
        ancestors = paths.toDF("root", "next_root", "next_hops", "next_done")
        extended_paths = unresolved.join(ancestors, "root", "left").selectExpr(
            "id",
            "coalesce(next_root, root)",
            "hops + coalesce(next_hops, 0)",
            "coalesce(next_done, true)",
        )
        paths = materialize(paths.where("done").union(extended_paths).hint("rebalance"))
    return paths.drop("done")


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_edges: int, seed: int
) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), chunk_edges):
            chunk.append(batch.slice(start, chunk_edges))
            if sum(map(len, chunk)) >= chunk_edges:
                yield _merge(pa.Table.from_batches(chunk), seed)
                chunk = []
    if chunk:
        yield _merge(pa.Table.from_batches(chunk), seed)


def _merge(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Find the connected components of ``edges`` in memory, labelling each by its node with the lowest permuted id."""
    endpoints = np.concatenate([edges["u"].to_numpy(), edges["v"].to_numpy()])
    _, first_indices, ranks = np.unique(
        _permute_ids(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    u, v = np.split(ranks, 2)
    while len(u):
        # Union-find: attach each root to its lowest neighbour, compress paths, and keep only edges between trees.
        np.minimum.at(parent, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[u] != parent[v]
        u = parent[u[roots_differ]]
        v = parent[v[roots_differ]]
    return pa.record_batch([nodes, nodes[parent]], names=["node", "piece"])


def _permute_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Apply a bijective hash to ``ids``, giving a different ordering for each seed."""
    odd_multiplier = np.uint64(pow(0x9E3779B97F4A7C15, seed + 1, 1 << 64))
    mixed = ids.view(np.uint64) * odd_multiplier
    return (mixed ^ (mixed >> 32)) * odd_multiplier
