"""Tests for detecting customers with duplicate or near-duplicate names. All customers are synthetic."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import pytest

from tallyhouse.plans.quality import near_duplicate_customers
from tests.support import (
    CLUSTER_LIKE_CONF,
    settings,
    collect_sorted_rows,
    work_done,
    write_tables,
)


def test_names_without_candidate_matches_are_pruned_early(spark, tmp_path):
    rng = Random(5)
    names = ["".join(rng.choices(ascii_lowercase, k=16)) for _ in range(2000)]
    names += [names[0], names[1][1:]]
    customers = [
        (key, name[:-8], name[-8:], "1 Elm St", "Lyon", 1)
        for key, name in enumerate(names)
    ]
    with settings(spark, CLUSTER_LIKE_CONF), work_done(spark) as metrics:
        actual = collect_sorted_rows(
            near_duplicate_customers(
                spark, write_tables(tmp_path, dim_customer=customers)
            )
        )
    assert actual == [(0, 2000, 0, True), (1, 2001, 1, True)]
    assert metrics["shuffled"] < 20 * len(customers)


EDGE_CASE_CUSTOMERS = [
    (1, "Kai", "Roth", "1 Elm St", "Lyon", 1),
    (2, "Kai", "Rot", None, "Lyon", 1),
    # A duplicate id doubles that id's pairs. The extra pairs use this row's address, even if its name has no match.
    (2, "Zoe", "Park", "1 Elm St", "Lyon", 1),
    (3, "Kai", None, "", "Lyon", 1),
    (4, "Kai", "Roth", "", None, 1),
    (5, "Kai", "Roth", "", "Lyon", None),
    (6, "Kai", "Rot", "", "Lyon", None),
    (7, "", "", "", "Lyon", 1),
    (8, "A", "", "", "Lyon", 1),
    (9, "B", "", "", "Lyon", 1),
]
EXPECTED_EDGE_CASE_PAIRS = (
    [(1, 2, 1, True)] * 2 + [(1, 2, 1, None)] * 2 + [(8, 9, 1, False)]
)


@pytest.mark.parametrize(
    ("customers", "pairs"), [([], []), (EDGE_CASE_CUSTOMERS, EXPECTED_EDGE_CASE_PAIRS)]
)
def test_handles_nulls_duplicate_ids_and_short_names(spark, tmp_path, customers, pairs):
    assert (
        collect_sorted_rows(
            near_duplicate_customers(
                spark, write_tables(tmp_path, dim_customer=customers)
            )
        )
        == pairs
    )
