"""Test source mixing against hand-computed targets, and the knapsack solver against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tallyhouse.llm.mixing import (
    fit_budget,
    mix_sources,
    nearest_subset_sum,
    assign_round_robin_weights,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import create_df, collect_sorted_rows

DOCUMENT_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


@settings(deadline=None)
@given(
    strategies.dictionaries(
        strategies.integers(1, 40), strategies.integers(0, 5), max_size=4
    ),
    strategies.integers(0, 300),
    strategies.integers(0, 9),
)
def test_nearest_subset_sum_matches_brute_force(counts_by_size, budget, seed):
    sizes = np.array(list(counts_by_size), np.int64)
    available = np.array(list(counts_by_size.values()), np.int64)
    totals = {
        int(np.dot(sizes, counts))
        for counts in product(*(range(count + 1) for count in available))
    }
    selected = nearest_subset_sum(sizes, available, budget, seed)
    assert np.all((selected >= 0) & (selected <= available))
    assert sizes @ selected == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_meets_large_budget_exactly_and_preserves_size_distribution():
    sizes = np.arange(20_000, 0, -1)
    available = 10**11 // sizes**2
    budget = int(sizes @ available) * 3 // 10
    selected = fit_budget(sizes, available, budget, seed=0)
    assert sizes @ selected == budget
    assert selected / available == pytest.approx(0.3, abs=0.02)


def test_mix_caps_small_source_and_redistributes_remaining_budget(spark):
    rows = [(doc_id, "large", 10) for doc_id in range(90)] + [
        (90, "tiny", 20),
        (91, None, 40),
        (91, None, 40),
    ]
    rows += [(None, "large", None), (93, "blank", 0), (94, "unweighted", 60)]
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("large", 4), ("tiny", 5), (None, 1), ("blank", 1), ("absent", 9)],
    )
    mixed = mix_sources(
        add_conflicting_columns(create_df(spark, DOCUMENT_SIZES_SCHEMA, rows)), weights
    ).collect()

    assert collect_sorted_rows([row[:3] for row in mixed]) == collect_sorted_rows(
        [(*row[:2], row[2] or 0) for row in rows]
    )
    targets = {"large": 800, "tiny": 60, None: 200, "blank": 0, "unweighted": 0}
    assert {row.source: row.target for row in mixed} == pytest.approx(targets)
    copy_counts = Counter((row.source, row.copies) for row in mixed)
    assert copy_counts == {
        **{
            ("large", 1): 80,
            ("large", 0): 11,
            ("tiny", 3): 1,
            (None, 2): 1,
            (None, 3): 1,
        },
        **{("blank", 0): 1, ("unweighted", 0): 1},
    }


def test_mix_meets_targets_and_is_deterministic_for_same_rows_and_seed(spark):
    rng = Random(0)
    rows = [
        (doc_id, "abc"[doc_id % 3], 77 if doc_id % 2 else rng.randint(1, 900))
        for doc_id in range(1500)
    ]
    documents = create_df(spark, DOCUMENT_SIZES_SCHEMA, rows)
    weights = create_df(spark, WEIGHTS_SCHEMA, [("a", 5), ("b", 2), ("c", 1)])
    mixed = collect_sorted_rows(mix_sources(documents, weights))
    for source in "abc":
        source_rows = [row for row in mixed if row[1] == source]
        assert sum(size * copies for _, _, size, _, _, copies in source_rows) == round(
            source_rows[0][4]
        )
    assert collect_sorted_rows(mix_sources(documents.repartition(5), weights)) == mixed
    assert collect_sorted_rows(mix_sources(documents, weights, seed=1)) != mixed


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    documents = create_df(
        spark, "source string", [(name,) for name in ["a", None, "É", "B", "a", ""]]
    )
    assert dict(assign_round_robin_weights(documents, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "a": 1,
        "É": 5,
        None: 2,
    }
