"""Connected components by randomised contraction.

Each iteration assigns the nodes new pseudo-random priorities, maps every node to the locally reachable node with
the lowest value, and keeps only the edges that still connect different nodes. The graph shrinks by a constant
fraction per iteration in expectation, so even one long chain needs only O(log n) iterations (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import estimate_size_bytes
from tallyhouse.sources.scratch import materialize

# Target size of the stored edges per task. The more edges a task processes, the fewer iterations are needed.
EDGE_BYTES_PER_TASK = 16 * 2**20


def connected_components(edges: DataFrame, batches_per_chunk: int = 200) -> DataFrame:
    """Return each `node` in the edges (`a`, `b`) with the `root` that identifies its connected component.

    A task processes `batches_per_chunk` Arrow batches of edges at a time. The result is correct for any
    partitioning, but co-locating related edges resolves most components in the first iteration.
    """
    root_mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"))
    while True:
        roots = materialize(
            _find_local_roots(edges, len(root_mappings), batches_per_chunk)
        )
        root_mappings.append(roots)
        edges = materialize(_contract_edges(edges, roots))
        if edges.isEmpty():
            break

    components = root_mappings.pop()
    for roots in reversed(root_mappings):
        final_roots = components.select(
            col("node").alias("root"), col("root").alias("_final")
        )
        joined = lookup_join(roots, final_roots, "root", "left", hot_in=roots)
        components = materialize(
            joined.select("node", coalesce("_final", "root").alias("root"))
        )
    return components


def local_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each zero-based node to the lowest node in its component, given a task's 2 x N array of edge endpoints."""
    roots = np.arange(num_nodes)
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, dropping self-loops and duplicate edges."""
    joined = edges
    for endpoint in ("a", "b"):
        joined = lookup_join(
            joined, roots.toDF(endpoint, f"root_{endpoint}"), endpoint, hot_in=edges
        )
    endpoints = least("root_a", "root_b").alias("a"), greatest(
        "root_a", "root_b"
    ).alias("b")
    return joined.filter(col("root_a") != col("root_b")).select(*endpoints).distinct()


def _find_local_roots(edges: DataFrame, seed: int, batches_per_chunk: int) -> DataFrame:
    """Map each node to the node with the lowest priority value reachable within any one chunk of edges."""

    def find_chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            a, b, priority_a, priority_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            priorities, first_indices, endpoints = np.unique(
                np.concatenate([priority_a, priority_b]),
                return_index=True,
                return_inverse=True,
            )
            nodes = np.concatenate([a, b])[first_indices]
            roots = local_component_roots(endpoints.reshape(2, -1), len(nodes))
            yield pa.record_batch(
                [nodes, nodes[roots], priorities[roots]],
                names=["node", "root", "priority"],
            )

    return (
        edges.select(
            "a",
            "b",
            *(
                xxhash64(lit(seed), endpoint).alias(f"priority_{endpoint}")
                for endpoint in ("a", "b")
            ),
        )
        .coalesce(estimate_size_bytes(edges) // EDGE_BYTES_PER_TASK + 1)
        .mapInArrow(find_chunk_roots, "node bigint, root bigint, priority bigint")
        .groupBy("node")
        .agg(min_by("root", "priority").alias("root"))
    )
