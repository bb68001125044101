"""Tests for the Voronoi-partitioned k-nearest-neighbor join against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm.nearest import route_to_tiles, find_top_inner_products
from tests.llm.corpus import add_conflicting_columns
from tests.support import create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(queries, data, k):
    def filter_valid_vectors(rows):
        non_null_rows = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in non_null_rows
            if all(map(math.isfinite, vector))
        ]

    neighbors, data = [], filter_valid_vectors(data)
    for query_id, query in set(filter_valid_vectors(queries)):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return sorted(neighbors)


def search(spark, queries, data, k=5, **task_sizes):
    input_dfs = (
        add_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
        for rows in (queries, data)
    )
    return collect_sorted_rows(find_top_inner_products(*input_dfs, k, **task_sizes))


def clustered(num_rows: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    points = 1000 * np.eye(8)[rng.integers(8, size=num_rows)] + rng.integers(
        -20, 20, (num_rows, 8)
    )
    return list(enumerate(points.tolist()))


@pytest.mark.parametrize("shape", ["clustered", "of any length", "a third the same"])
def test_top_k_matches_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    base_vectors = rng.integers(-9, 9, (900, 4))
    data = {
        "clustered": clustered(900),
        "of any length": list(
            enumerate((base_vectors[:, :2] * rng.integers(0, 40, (900, 1))).tolist())
        ),
        "a third the same": [
            (vec_id, vector if vec_id % 3 else [9] * 4)
            for vec_id, vector in enumerate(base_vectors.tolist())
        ],
    }[shape]
    assert search(
        spark, data[::7], data, queries_per_task=16, rows_per_task=200
    ) == brute_force_knn(data[::7], data, 5)


def test_routing_prunes_candidates_per_query_group(spark):
    data = clustered(1600)
    queries_df, candidates_df = route_to_tiles(
        create_df(spark, VECTORS_SCHEMA, data[::5]),
        create_df(spark, VECTORS_SCHEMA, data),
        5,
        20,
        10_000,
    )
    num_groups = queries_df.select("group", "part").distinct().count()
    assert num_groups >= 16 and candidates_df.count() < 0.3 * num_groups * len(data)


def test_duplicate_vectors_do_not_skew_tiles(spark):
    duplicates_df = create_df(
        spark, VECTORS_SCHEMA, [(vec_id, [1.0, 2.0]) for vec_id in range(1000)]
    )
    for routed_df, target_size in zip(
        route_to_tiles(duplicates_df, duplicates_df, 5, 250, 100), (250, 100)
    ):
        assert (
            max(
                row["count"]
                for row in routed_df.groupBy("group", "part", "shard").count().collect()
            )
            < 1.5 * target_size
        )


def test_handles_edge_case_vectors_ties_and_duplicates(spark):
    data = [
        (1, [1, 0]),
        (2, [1, 0]),
        (2, [1, 0]),
        (3, [0, 0]),
        (4, []),
        (5, [-2]),
        (6, [1, 1, 7]),
        (None, [5, 5]),
    ]
    data += [(7, None), (8, [1, None]), (9, [math.nan, 1]), (10, [math.inf, 1])]
    assert search(spark, data, data, k=9) == brute_force_knn(data, data, 9)


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    data = [(vec_id, [2**31, vec_id]) for vec_id in range(1, 9)]
    vectors_df = create_df(spark, "vec_id long, embedding array<long>", data)
    assert collect_sorted_rows(
        find_top_inner_products(vectors_df, vectors_df, 3)
    ) == brute_force_knn(data, data, 3)


@pytest.mark.parametrize(
    ("queries", "data"),
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])],
)
def test_empty_input_or_self_match_returns_no_rows(spark, queries, data):
    assert search(spark, queries, data) == []
