"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join.

Queries and data are partitioned into cells by nearest pivot. Per-cell statistics bound the distance to the
neighbors of each cell's queries, so a data row is replicated only to the groups of cells where it could be in the
top k. Each group is then scored by matrix multiplication (Lu et al., "Efficient Processing of k Nearest Neighbor
Joins using MapReduce", 2012).

The bounds require a metric, so queries are normalized to unit length and data vectors get an extra coordinate that
makes them unit length too. The nearest neighbor then has the highest inner product (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyhouse.llm.fitting import sample_by_hash
from tallyhouse.operators.partitions import repartition_for_fan_out
from tallyhouse.sources.scratch import materialize

# Limits the data collected and broadcast: a sample and k + 1 summary rows per pivot, and a route per pivot pair.
MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 8

# Well above the rounding error of a distance between unit vectors.
_TOLERANCE = 1e-5
_SCORES_PER_BATCH = 2**21
_TILE_KEY = ("group", "part", "shard")


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    queries_per_task: int = 1024,
    rows_per_task: int = 2**14,
) -> DataFrame:
    """Return the `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. Integer embeddings produce
    exact long scores that saturate on overflow, and all other types produce doubles. Ties go to the lower id. A
    query never matches a row with its own id, and matches all other rows if there are fewer than `k`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate data rows are returned separately, duplicate queries are deduplicated, and different
    queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(side.schema["embedding"].dataType.elementType, IntegralType)
        for side in (queries, data)
    )
    routed_queries, routed_data = route_to_tiles(
        _filter_valid_vectors(queries).distinct(),
        _filter_valid_vectors(data),
        k,
        queries_per_task,
        rows_per_task,
    )

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        return _find_top_k_in_tile(tile_queries, tile_data, k, is_integral)

    tiles = (
        repartition_for_fan_out(routed_queries, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .cogroup(repartition_for_fan_out(routed_data, *_TILE_KEY).groupBy(*_TILE_KEY))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        tiles.applyInArrow(
            search_tile,
            f"query_id long, vec_id long, score {'long' if is_integral else 'double'}",
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def route_to_tiles(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    queries_per_task: int,
    rows_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and their candidate data rows, replicated to each of their tiles (`group`, `part`, `shard`).

    Each group's queries are split into parts and its data into shards, so a skewed cell cannot overload a task.
    """
    space = _PivotSpace.around(queries, data)
    queries = materialize(space.place(queries, as_queries=True))
    data = materialize(space.place(data))
    groups, routes = _plan_routing(space.pivots, queries, data, k, queries_per_task)
    n_splits = {
        "part": ceil(col("query_rows") / queries_per_task),
        "shard": greatest(ceil(col("data_rows") / rows_per_task), lit(1)),
    }

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(xxhash64("row_no"), n_splits[salt_col]).alias(salt_col)
        replica = explode(sequence(lit(0), n_splits[replica_col] - 1)).alias(
            replica_col
        )
        return df.select("group", salt, replica, "vec_id", "embedding")

    candidates = data.join(broadcast(routes), "cell").filter(
        col("radius") >= col("min_radius")
    )
    return salt_and_replicate(
        queries.join(broadcast(groups), "cell"), "part", "shard"
    ), salt_and_replicate(candidates, "shard", "part")


def _plan_routing(
    pivots: np.ndarray,
    queries: DataFrame,
    data: DataFrame,
    k: int,
    queries_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the `group` of each query `cell`, and the `min_radius` of the rows a group needs from each data `cell`.

    Both tables include the group's query count (`query_rows`) and an upper bound on its `data_rows`.
    """
    query_rows, query_radius = _summarize_cells(queries, len(pivots))
    data_rows, data_radius = _summarize_cells(data, len(pivots))
    pivot_distances = _pairwise_distances(pivots, pivots)
    # By the triangle inequality, the top k for every query in a cell lie within this distance of the cell's pivot.
    search_radius = (
        2 * query_radius
        + _compute_knn_distance_bounds(data, pivot_distances, k + 1)
        + _TOLERANCE
    )

    query_cells, query_groups = _group_cells(
        query_rows, pivot_distances, queries_per_task
    )
    min_radius = np.full((len(pivots), len(pivots)), np.inf)
    np.minimum.at(
        min_radius,
        query_groups,
        (pivot_distances - search_radius[:, None])[query_cells],
    )
    is_needed = (min_radius <= data_radius) & (data_rows > 0)
    group_sizes = {
        "query_rows": np.bincount(query_groups, query_rows[query_cells]),
        "data_rows": is_needed @ data_rows,
    }

    def build_routing_table(group_ids: np.ndarray, **columns: np.ndarray) -> DataFrame:
        group_columns = {"group": group_ids} | {
            name: size[group_ids] for name, size in group_sizes.items()
        }
        return data.sparkSession.createDataFrame(pa.table(group_columns | columns))

    target_groups, data_cells = np.nonzero(is_needed)
    return build_routing_table(query_groups, cell=query_cells), build_routing_table(
        target_groups, cell=data_cells, min_radius=min_radius[is_needed]
    )


def _summarize_cells(vectors: DataFrame, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and maximum radius of each cell."""
    row_counts = np.zeros(n_cells)
    radii = np.zeros(n_cells)
    for cell, count, max_radius in (
        vectors.groupBy("cell").agg(F.count("*"), F.max("radius")).collect()
    ):
        row_counts[cell], radii[cell] = count, max_radius
    return row_counts, radii


def _compute_knn_distance_bounds(
    data: DataFrame, pivot_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius around each pivot that contains `k` distinct ids, based on each cell's innermost rows."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("radius", "vec_id"))
    innermost = data.select("vec_id", "cell", "radius", rank.alias("place")).filter(
        col("place") <= k
    )
    candidates = {row.vec_id: (row.cell, row.radius) for row in innermost.collect()}
    if len(candidates) < k:
        return np.full(len(pivot_distances), np.inf)
    cells, radii = map(np.array, zip(*candidates.values()))
    return np.array(
        [
            np.partition(distances[cells] + radii, k - 1)[k - 1]
            for distances in pivot_distances
        ]
    )


def _group_cells(
    query_rows: np.ndarray, pivot_distances: np.ndarray, queries_per_task: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty query cells and their group ids.

    Greedily groups the largest unassigned cell with its nearest unassigned cells, up to `queries_per_task`.
    """
    cells = np.flatnonzero(query_rows)
    group_ids = np.full(len(cells), -1)
    while len(unassigned := np.flatnonzero(group_ids < 0)):
        largest_cell = cells[unassigned[query_rows[cells[unassigned]].argmax()]]
        nearest = unassigned[
            np.argsort(pivot_distances[largest_cell, cells[unassigned]], kind="stable")
        ]
        group_size = np.searchsorted(
            np.cumsum(query_rows[cells[nearest]]), queries_per_task, side="right"
        )
        group_ids[nearest[: max(group_size, 1)]] = group_ids.max() + 1
    return cells, group_ids


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed.filter(
        isnotnull("vec_id") & forall("embedding", lambda x: F.abs(x) < math.inf)
    )


def _to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.sum(points**2, axis=1)[:, None]
        + np.sum(others**2, axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) * len(pivots) // _SCORES_PER_BATCH + 1)
    return np.concatenate(
        [_pairwise_distances(batch, pivots).argmin(axis=1) for batch in batches]
    )


def _project_data(embeddings: pa.Array, dim: int, max_norm: float) -> np.ndarray:
    points = _to_matrix(embeddings, dim) / max_norm
    points[:, -1] = np.sqrt(np.maximum(1 - np.sum(points**2, axis=1), 0))
    return points


def _project_queries(embeddings: pa.Array, dim: int) -> np.ndarray:
    points = _to_matrix(embeddings, dim)
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class _PivotSpace:
    """Pivots that partition the unit sphere, and the maximum data norm (`longest`) used to scale data onto it."""

    pivots: np.ndarray
    longest: float

    @classmethod
    def around(cls, queries: DataFrame, data: DataFrame) -> _PivotSpace:
        """Fit up to sqrt(n) pivots for n data rows with a few k-means iterations on a sample."""
        squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
        vector_stats = data.select(
            F.size("embedding").alias("size"), squared_norm.alias("square")
        ).unionByName(
            queries.select(F.size("embedding").alias("size")), allowMissingColumns=True
        )
        n_rows, max_norm, max_dim = vector_stats.agg(
            F.count("square"), sqrt(F.max("square")), F.max("size")
        ).first()
        max_norm = max_norm or 1.0
        dim = (max_dim or 0) + 1
        n_pivots = min(math.isqrt(n_rows), MAX_PIVOTS)
        if not n_rows:
            return cls(np.zeros((1, dim)), max_norm)

        sample = sample_by_hash(data, "vec_id", SAMPLE_PER_PIVOT * n_pivots).toArrow()
        points = _project_data(sample["embedding"].combine_chunks(), dim, max_norm)
        pivots = np.unique(points[:n_pivots], axis=0)
        for _ in range(5):
            cells = _find_nearest_pivots(points, pivots)
            pivots = np.array(
                [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
            )
        return cls(pivots, max_norm)

    def place(self, vectors: DataFrame, as_queries: bool = False) -> DataFrame:
        """Add the nearest pivot (`cell`), the distance to it (`radius`) and a `row_no` to distinguish duplicates."""
        dim = self.pivots.shape[1]

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                embeddings = batch["embedding"]
                points = (
                    _project_queries(embeddings, dim)
                    if as_queries
                    else _project_data(embeddings, dim, self.longest)
                )
                cells = _find_nearest_pivots(points, self.pivots)
                radii = np.linalg.norm(points - self.pivots[cells], axis=1)
                yield batch.append_column("cell", pa.array(cells)).append_column(
                    "radius", pa.array(radii)
                )

        assigned = vectors.mapInArrow(
            assign_cells,
            "vec_id long, embedding array<double>, cell long, radius double",
        )
        return assigned.withColumn("row_no", monotonically_increasing_id())


def _integer_inner_products(
    query_matrix: np.ndarray, data_matrix: np.ndarray
) -> np.ndarray:
    """Compute saturating int64 inner products, using doubles (much faster, still exact) if no sum can reach 2^53."""
    products = query_matrix @ data_matrix.T
    if (
        np.abs(query_matrix).sum(axis=1).max(initial=0)
        * np.abs(data_matrix).max(initial=0)
        < 2**53
    ):
        return products.astype(np.int64)
    exact = query_matrix.astype(np.int64) @ data_matrix.T.astype(np.int64)
    return np.where(
        np.abs(products) < 2**63,
        exact,
        np.sign(products).astype(np.int64) * (2**63 - 1),
    )


def _find_top_k_in_tile(
    queries: pa.Table, data: pa.Table, k: int, is_integral: bool
) -> pa.Table:
    sentinel = np.int64(-(2**63)) if is_integral else -np.inf
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.full(0, sentinel))]
    if len(queries) and len(data):
        # Sort by id so that argmax breaks ties in favor of the lowest id.
        data = data.sort_by("vec_id")
        embeddings = [side["embedding"].combine_chunks() for side in (queries, data)]
        dim = max(side.value_lengths().to_numpy().max() for side in embeddings)
        query_matrix, data_matrix = (_to_matrix(side, dim) for side in embeddings)
        query_ids = queries["vec_id"].to_numpy()
        data_ids = data["vec_id"].to_numpy()
        for batch in np.array_split(
            np.arange(len(queries)), len(queries) * len(data) // _SCORES_PER_BATCH + 1
        ):
            scores = (
                _integer_inner_products(query_matrix[batch], data_matrix)
                if is_integral
                else query_matrix[batch] @ data_matrix.T
            )
            scores[query_ids[batch, None] == data_ids] = sentinel
            row_indices = np.arange(len(batch))
            for _ in range(min(k, len(data))):
                best = scores.argmax(axis=1)
                results.append(
                    (query_ids[batch], data_ids[best], scores[row_indices, best])
                )
                scores[row_indices, best] = sentinel
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "score"]).filter(
        columns[-1] > sentinel
    )
