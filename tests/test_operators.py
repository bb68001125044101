"""Tests comparing the distributed operators with plain Python reference results on multi-partition inputs."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators import running, similarity
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.itemsets import Baskets, item_columns
from tallyhouse.operators.joins import fan_out_join, lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.pruning import id_range_filter
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.operators.series import fill_missing_periods
from tallyhouse.operators.typos import MAX_WILDCARD_POSITIONS, one_edit_pairs
from tests.support import (
    CLUSTER_LIKE_CONF,
    LOW_SKEW_THRESHOLD_CONF,
    get_executed_plan,
    create_df,
    collect_rows,
    settings,
    collect_sorted_rows,
)

few_examples = examples(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module", autouse=True)
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@few_examples
@given(
    names=st.lists(st.text("aZ é𠮷ﾐ", max_size=2), max_size=60),
    after=st.integers(-5, 2**40),
)
def test_rows_are_numbered_in_code_point_order(spark, names, after):
    rows = [(name, index) for index, name in enumerate(names)]
    numbered_df = number_rows(
        create_df(spark, "name string, place int", rows),
        "key",
        ["name", "place"],
        after,
    )
    assert collect_sorted_rows(numbered_df) == [
        (*row, key) for key, row in enumerate(sorted(rows), start=after + 1)
    ]


def test_numbering_balances_partitions_when_leading_sort_key_is_skewed(spark):
    numbered_df = number_rows(
        spark.range(9000).withColumn("name", lit("same")), "key", ["name", "id"]
    )
    partition_sizes = [
        size
        for _, size in collect_rows(numbered_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 4500
    assert numbered_df.filter(col("key") != col("id") + 1).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_join_matches_plain_join(spark, how):
    df = create_df(
        spark, "key int, line int", [(1, 1), (1, 2), (2, 3), (None, 4), (9, 5)]
    )
    lookup_df = create_df(
        spark, "key bigint, name string", [(1, "a"), (2, "b"), (None, "c")]
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 404 WHEN 2 THEN NULL ELSE id % 50 END"
    )
    df = spark.range(0, 40_000, numPartitions=8).select(join_key.alias("key"), "id")
    lookup_df = create_df(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    with settings(
        spark, LOW_SKEW_THRESHOLD_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        salted_df = lookup_join(df, lookup_df, "key", how, hot_in=df)
        assert "SPARK_PARTITION_ID" in get_executed_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_fan_out_join_emits_each_pair_once_for_tiled_hot_key(spark):
    rows = [(0 if row_id < 40 else row_id // 2, row_id) for row_id in range(60)]
    left_df = create_df(spark, "key int, a int", rows)
    right_df = create_df(spark, "key int, b int", rows[5:])
    expected = [
        (left_key, a, b)
        for (left_key, a), (right_key, b) in product(rows, rows[5:])
        if left_key == right_key
    ]
    assert (
        collect_sorted_rows(fan_out_join(left_df, right_df, ["key"], rows_per_tile=7))
        == expected
    )


@pytest.mark.parametrize(
    ("rows_per_task", "max_hot_keys"), [(1000, 10), (30, 10), (5, 1)]
)
def test_running_values_are_independent_of_hot_key_splitting(
    spark, monkeypatch, rows_per_task, max_hot_keys
):
    monkeypatch.setattr(running, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(running, "MAX_HOT_KEYS", max_hot_keys)
    rng = Random(1)
    series = {
        key: [rng.choice([None, None, None, -2, 5]) for _ in range(size)]
        for key, size in [(1, 80), (2, 9)]
    }
    df = create_df(
        spark,
        "key int, at int, value int",
        [(key, *row) for key in series for row in enumerate(series[key])],
    )

    window_args = (
        ["key"],
        col("at"),
        when(running.is_hot_key(df, "key"), floor(col("at") / 3)),
    )
    result_df = running.with_last_before(
        running.with_sum_before(df, "value", *window_args), "value", *window_args
    )

    expected = []
    for key, values in series.items():
        prefix_sums = list(accumulate((value or 0 for value in values), initial=0))
        last_non_null = list(
            accumulate(
                [None, *values], lambda last, value: last if value is None else value
            )
        )
        expected += [
            (key, i, prefix_sums[i], prefix_sums[-1], last_non_null[i])
            for i in range(len(values))
        ]
    assert (
        collect_sorted_rows(
            result_df.select("key", "at", "sum_before", "sum_all", "last_before")
        )
        == expected
    )


@few_examples
@given(
    groups=st.lists(
        st.lists(st.integers(-50, 400), min_size=1, max_size=40), min_size=3, max_size=6
    )
)
def test_exact_quantiles_match_numpy(spark, groups):
    counts = [
        (key, *value_count)
        for key, values in enumerate(groups)
        for value_count in Counter(values).items()
    ]
    quantiles = {"least": 0.0, "low": 0.25, "high": 0.9, "most": 1.0}
    result_df = exact_quantiles(
        create_df(spark, "key int, value int, n bigint", counts),
        ["key"],
        "value",
        "n",
        quantiles,
    )
    expected = [
        (key, *np.quantile(values, list(quantiles.values())))
        for key, values in enumerate(groups)
    ]
    np.testing.assert_allclose(collect_sorted_rows(result_df), expected, atol=1e-9)


def test_missing_periods_are_filled_with_zeros(spark):
    totals_df = create_df(
        spark,
        "key string, period int, total int",
        [("a", 2, 7), ("a", 4, 8), ("b", 5, 9)],
    )
    from_fixed_start = collect_sorted_rows(
        fill_missing_periods(totals_df, ["key"], "period", lit(1), lit(5))
    )
    assert [total for *_, total in from_fixed_start] == [0, 7, 0, 8, 0, 0, 0, 0, 0, 9]
    from_series_start = collect_sorted_rows(
        fill_missing_periods(totals_df, ["key"], "period", None, lit(5))
    )
    assert from_series_start == [
        ("a", 2, 7),
        ("a", 3, 0),
        ("a", 4, 8),
        ("a", 5, 0),
        ("b", 5, 9),
    ]


def test_connected_components_resolve_long_chain_across_partitions(spark):
    chain = list(range(-100, 200))
    star = list(range(1000, 1100))
    ring = [2**62, 2**62 + 1, 2**62 + 2]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairwise(ring * 2),
    ]
    Random(2).shuffle(edges)
    membership_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    components_df = membership_df.groupBy("root").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in collect_rows(components_df)) == [
        chain,
        star,
        ring,
    ]


def is_one_edit_apart(x: str, y: str) -> bool:
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    shorter, longer = sorted((x, y), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_match_brute_force(spark):
    rng = Random(3)
    long_text = "".join(rng.choices("ab𠮷", k=2 * MAX_WILDCARD_POSITIONS))
    texts = {
        "".join(letters)
        for size in range(4)
        for letters in product("aé𠮷", repeat=size)
    } | {long_text}
    for i in (0, 1, 2, 63, 64, len(long_text) - 1, len(long_text)):
        texts |= {
            long_text[:i] + inserted + long_text[i + num_deleted :]
            for inserted in ("", "x", "xy")
            for num_deleted in (0, 1)
        }
    rows = [
        (key, rng.choice([0, 0, 0, 1]), text) for key, text in enumerate(sorted(texts))
    ]
    pairs_df = one_edit_pairs(
        create_df(spark, "key bigint, town int, text string", rows),
        "key",
        "text",
        ["town"],
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    ]
    assert len(expected) > 100
    assert collect_sorted_rows(pairs_df) == expected


@pytest.mark.parametrize("narrow", [4, 16, 100])
def test_frequent_itemsets_match_brute_force(spark, narrow):
    rng = Random(4)
    weights = [1 / rank for rank in range(1, 26)]
    baskets = [
        set(rng.choices(range(25), weights, k=rng.choice([1, 2, 3, 3, 4, 4, 5, 9])))
        for _ in range(300)
    ]
    baskets += [set(range(30))] * 2 + [{40, 41, 42, 43, 44, 45}] * 7
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ] * 2

    miner = Baskets(
        create_df(spark, "basket int, item bigint", rows),
        ["basket"],
        "item",
        50,
        3,
        narrow,
    )
    actual = [
        (tuple(sorted(row[column] for column in item_columns(size))), row.basket_count)
        for size, itemsets_df in miner.frequent_sets(4)
        for row in itemsets_df.collect()
    ]
    counts = Counter(
        subset
        for items in baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(items), size)
    )
    assert sorted(actual) == sorted(
        entry for entry in counts.items() if entry[1] * 50 >= len(baskets)
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    num_items = 30_000
    large_df = spark.range(2 * num_items).select(
        (-1 - col("id") % 2).alias("basket"), expr("id div 2").alias("item")
    )
    small_df = spark.range(num_items).select(
        expr("id div 2").alias("basket"), col("id").alias("item")
    )
    pairs_df = Baskets(
        large_df.union(small_df), ["basket"], "item", 10**6, 3
    ).frequent_pairs()
    expected = [(item, item + 1, 3) for item in range(0, num_items, 2)]
    assert (
        collect_sorted_rows(pairs_df.select("item_1", "item_2", "basket_count"))
        == expected
    )


def test_similar_sets_have_no_false_positives_and_high_recall(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ITEMS_PER_TASK", 50)
    rng = Random(5)
    sets = [set(range(12))] * 300 + [set(range(9))] * 2
    for size in [10, 12, 17, 30, 400] * 8:
        base_items = rng.sample(range(2000), size)
        sets += [
            set(base_items[rng.randrange(size // 3) :]) | {rng.randrange(2000)}
            for _ in range(4)
        ]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    membership_df = create_df(spark, "who bigint, what bigint", rows * 2)

    actual = collect_sorted_rows(
        similarity.find_similar_sets(membership_df, "who", "what", 0.7, 10)
    )
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 10 and 10 * len(x & y) >= 7 * len(x | y)
    }
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert all(pair[3] < 1 for pair in false_negatives)
    assert len(false_negatives) <= 0.03 * sum(pair[3] < 1 for pair in expected)


@pytest.mark.parametrize("sets", [0, 10**4, 10**9])
def test_lsh_params_bound_miss_rate_at_any_input_size(sets):
    num_bands, hashes_per_band = similarity.choose_lsh_params(sets, 0.7)
    assert (1 - 0.7**hashes_per_band) ** num_bands <= similarity.MISS_RATE


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    stratum = expr(
        "CASE WHEN id < 5 THEN 1 WHEN id < 105 THEN 2 WHEN id < 3206 THEN NULL ELSE 3 END"
    )
    df = spark.range(30_000).withColumn("stratum", stratum)
    sorted_by_hash = collect_rows(
        df.orderBy(shiftrightunsigned(xxhash64(lit(42), "id"), 2))
    )
    expected = []
    for value, stratum_size in Counter(value for _, value in sorted_by_hash).items():
        sample_size = min(stratum_size, max(30, math.ceil(stratum_size / 100)))
        expected += [
            (*row, stratum_size / sample_size)
            for row in sorted_by_hash
            if row[1] == value
        ][:sample_size]

    def collect_sample(source_df, seed):
        return collect_sorted_rows(
            stratified_sample(source_df, "id", "stratum", 100, 30, seed)
        )

    assert (
        collect_sample(df, 42)
        == collect_sample(df.repartition(5), 42)
        == collect_sorted_rows(expected)
        != collect_sample(df, 43)
    )


@pytest.mark.parametrize(
    ("ids", "most_found"),
    [
        ([], 0),
        ([None, 7, *range(9000, 9100)], 101),
        ([-(2**63), 5, 2**63 - 1], 3),
        ([number**2 for number in range(100)], 5000),
    ],
)
def test_id_range_filter_matches_all_batch_ids_with_few_false_positives(
    spark, ids, most_found
):
    batch_df = create_df(spark, "id bigint", [(key,) for key in ids])
    matched_ids = {
        row.id
        for row in spark.range(10_000)
        .union(batch_df)
        .filter(id_range_filter(batch_df, "id"))
        .collect()
    }
    assert set(ids) - {None} <= matched_ids and len(matched_ids) <= most_found
