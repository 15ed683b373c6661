"""Connected components by iterative graph contraction.

In each iteration, every task runs union-find on its local edges and labels each local component
with a root node. Nodes seen by multiple tasks connect their local components, and those connections
form the next iteration's graph. Edges are never grouped by node, so high-degree nodes cause no
skew. Roots are chosen in hash order, so even a long chain shrinks by a constant factor each time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountwire.operators.joins import skew_join
from accountwire.storage import materialize

EDGES_PER_TASK = 500_000

Batches = Iterator[pa.RecordBatch]


def _make_union_find(edges_per_task: int) -> Callable[[Batches], Batches]:
    """Return a function that runs a vectorized union-find on chunks of a partition's edges."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def union_find(edges: pa.Table) -> pa.RecordBatch:
        def concat_endpoints(suffix: str) -> pa.Array:
            chunks = edges[f"src{suffix}"].chunks + edges[f"dst{suffix}"].chunks
            return pa.chunked_array(chunks).combine_chunks()

        endpoints = concat_endpoints("").dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = concat_endpoints("_hash").to_numpy()
        # Nodes are indexed in hash order, and a component's root is its lowest index.
        hash_order = np.argsort(hashes, kind="stable")
        src, dst = np.split(np.argsort(hash_order)[codes], 2)
        root = np.arange(len(hashes))
        while len(src):
            # Link each edge's higher root to the lower, compress paths, and keep unmerged edges.
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            unmerged = root[src] != root[dst]
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def union_find_in_chunks(batches: Batches) -> Batches:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= edges_per_task:
                yield union_find(pa.Table.from_batches(buffer))
                buffer, row_count = [], 0
        if row_count:
            yield union_find(pa.Table.from_batches(buffer))

    return union_find_in_chunks


def local_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its component ``root`` per chunk of about ``edges_per_task`` edges.

    Edges are sorted within each partition first, so a retried task produces the same chunks and
    the output of different attempts is consistent.
    """
    sorted_edges = edges.sortWithinPartitions("src", "dst")
    hashed = sorted_edges.selectExpr(
        "src", "dst", "xxhash64(src) src_hash", "xxhash64(dst) dst_hash"
    )
    return hashed.mapInArrow(
        _make_union_find(edges_per_task), "node string, root string"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, given non-null string ``src`` and ``dst``.

    The component ID is an arbitrary node of that component. No task processes much more than
    ``edges_per_task`` edges at a time. The result is materialized and cheap to reuse.
    """
    labels_by_iteration = []
    while True:
        local_roots = local_components(edges, edges_per_task)
        # A node has at most one row per chunk of edges, regardless of its degree.
        node_window = Window.partitionBy("node").orderBy(F.xxhash64("root"), "root")
        assignments = local_roots.withColumns(
            {
                "component": F.first("root").over(node_window),
                "is_label": F.row_number().over(node_window) == 1,
            }
        )
        is_cross_edge = F.col("root") != F.col("component")
        assignments = materialize(assignments.filter(F.col("is_label") | is_cross_edge))
        labels_by_iteration.append(
            assignments.filter("is_label").select("node", "component")
        )
        cross_edges = assignments.filter(~F.col("is_label"))
        remaining = cross_edges.count()
        if not remaining:
            break
        edges = cross_edges.selectExpr("component AS src", "root AS dst").distinct()
        edges = edges.coalesce(math.ceil(remaining / edges_per_task))

    labels = labels_by_iteration.pop()
    if not labels_by_iteration:
        return labels
    for previous_labels in reversed(labels_by_iteration):
        merged = skew_join(
            previous_labels, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return materialize(labels)
