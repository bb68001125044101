"""Tests that compare sketches with exact results and backtest models on post-cutoff data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct

from tallyhouse import SalesModel
from tallyhouse.analysis.level_shifts import detect_level_shifts
from tallyhouse.learning import recommendations
from tallyhouse.plans import estimates, estimates_sql
from tallyhouse.plans.estimates import CUSTOMER_CUTOFF, DEMAND_CUTOFF
from tallyhouse.plans.shared_sql import PRICED_LINES_CTE
from tests.awkward import generate_edge_case_tables
from tests.support import (
    get_data_folder,
    create_sales_model,
    query_duckdb,
    collect_rows,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward):
    return get_data_folder("sf0.01") if request.param == "sample" else awkward


def test_distinct_buyers_are_within_five_percent(spark, folder):
    approx = collect_sorted_rows(estimates.approx_distinct_buyers(spark, folder))
    exact = sorted(query_duckdb(folder, estimates_sql.EXACT_DISTINCT_BUYERS))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(
        abs(row[3] - exact_row[3]) <= max(0.05 * exact_row[3], 2)
        for row, exact_row in zip(approx, exact)
    )


def test_amount_quantiles_are_observed_values_within_rank_error(spark, folder):
    approx = collect_sorted_rows(estimates.approx_amount_quantiles(spark, folder))
    exact = sorted(query_duckdb(folder, estimates_sql.SORTED_AMOUNTS))
    assert [row[:3] for row in approx] == [
        (country, year, len(amounts)) for country, year, amounts in exact
    ]
    for row, (*_, amounts) in zip(approx, exact):
        for probability, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) / len(amounts) <= probability + 0.005
            assert bisect_right(amounts, estimate) / len(amounts) >= probability - 0.005


def assert_best_sellers(approx: list[tuple], exact: list[tuple]) -> None:
    counts = {
        (year, product): (line_count, total)
        for year, product, line_count, total in exact
    }
    assert {
        key
        for key, (line_count, total) in counts.items()
        if line_count >= 0.005 * total
    } <= {row[:2] for row in approx}
    for year, product, year_total, estimate in approx:
        line_count, total = counts[year, product]
        assert (
            year_total == total
            and line_count >= 0.004 * total
            and abs(estimate - line_count) <= 0.001 * total
        )


def test_best_seller_counts_are_within_error_bound(spark, folder):
    approx = collect_rows(estimates.approx_best_sellers(spark, folder))
    assert_best_sellers(approx, query_duckdb(folder, estimates_sql.EXACT_PRODUCT_LINES))


def test_best_seller_error_bound_holds_when_products_exceed_sketch_capacity(
    spark, tmp_path
):
    products = [
        *range(1000, 80_000),
        *(product for product in range(40) for _ in range(380 + 4 * product)),
    ]
    lines = [
        (order_id, 1, product, date(2024, 1, 1), 1)
        for order_id, product in enumerate(products)
    ]
    folder = write_tables(
        tmp_path, order_detail=np.random.default_rng(1).permutation(lines).tolist()
    )
    approx = collect_rows(estimates.approx_best_sellers(spark, folder))
    assert_best_sellers(approx, query_duckdb(folder, estimates_sql.EXACT_PRODUCT_LINES))


def test_similar_customers_have_no_false_positives_and_high_recall(spark, folder):
    approx = collect_rows(estimates.approx_similar_customers(spark, folder))
    exact = set(query_duckdb(folder, estimates_sql.EXACT_SIMILAR_CUSTOMERS))
    false_negatives = exact - set(approx)
    assert exact and set(approx) <= exact and len(approx) == len(set(approx))
    assert len(false_negatives) <= max(2, 0.1 * len(exact)) and all(
        pair[3] < 1 for pair in false_negatives
    )


def test_stratified_sample_weights_sum_to_country_row_counts(spark, folder):
    sample_df = estimates.stratified_order_sample(spark, folder)
    weights_df = sample_df.groupBy("country_id").agg(
        F.round(F.sum("weight")), countDistinct("order_id")
    )
    stratum_sizes_sql = """
        SELECT country_id, count(*), least(count(*), greatest(30, ceil(count(*) / 100)))
        FROM order_detail LEFT JOIN dim_customer USING (customer_id) GROUP BY 1"""
    assert collect_sorted_rows(weights_df) == collect_sorted_rows(
        query_duckdb(folder, stratum_sizes_sql)
    )


def test_demand_forecast_beats_trailing_mean_baseline(spark):
    folder = get_data_folder("sf0.1")
    weekly_units_sql = f"""
        WITH {PRICED_LINES_CTE}
        SELECT category_name, date_trunc('week', order_date)::DATE, sum(quantity_ordered)
        FROM by_category GROUP BY 1, 2"""
    units = Counter(
        {
            (category, week): quantity
            for category, week, quantity in query_duckdb(folder, weekly_units_sql)
        }
    )
    forecast = collect_rows(estimates.forecast_category_demand(spark, folder))

    def get_trailing_mean(category):
        return (
            sum(
                units[category, DEMAND_CUTOFF - timedelta(weeks=lag)]
                for lag in range(1, 14)
            )
            / 13
        )

    assert len(forecast) == 13 * len({category for category, _ in units})
    assert all(
        actual == units[category, week] for category, week, actual, _ in forecast
    )
    total_abs_error = sum(abs(actual - predicted) for *_, actual, predicted in forecast)
    assert total_abs_error <= 0.85 * sum(
        abs(actual - get_trailing_mean(category)) for category, _, actual, _ in forecast
    )


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_clusters_are_compact_and_report_correct_centroid_distances(spark, sample):
    folder = get_data_folder(sample)
    query = f"WITH {PRICED_LINES_CTE} SELECT customer_id, category_name FROM by_category WHERE quantity_ordered > 0"
    counts = pd.crosstab(*map(np.array, zip(*query_duckdb(folder, query))))
    shares = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    ids, line_counts, clusters, reported_distances = map(
        np.array, zip(*collect_sorted_rows(estimates.cluster_customers(spark, folder)))
    )

    assert list(ids) == list(counts.index) and list(line_counts) == list(
        counts.sum(axis=1)
    )
    assert set(clusters) == set(range(6))
    distances = np.array(
        [
            ((shares - shares[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(6)
        ]
    )
    np.testing.assert_allclose(
        reported_distances, distances[clusters, range(len(ids))], atol=1e-12
    )
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.95
    assert reported_distances.sum() <= 0.7 * ((shares - shares.mean(axis=0)) ** 2).sum()


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    num_positives = labels.sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_churn_is_calibrated_and_auc_is_comparable_to_recency_baseline(spark):
    folder = get_data_folder("sf0.01")
    query = f"""
        SELECT customer_id, max(order_date) < '{CUSTOMER_CUTOFF}',
               DATE '{CUSTOMER_CUTOFF}' - max(order_date) FILTER (order_date < '{CUSTOMER_CUTOFF}') AS days_away
        FROM order_detail GROUP BY 1 HAVING days_away IS NOT NULL ORDER BY 1"""
    ground_truth = query_duckdb(folder, query)
    predictions = collect_sorted_rows(estimates.predict_customer_churn(spark, folder))
    assert [row[:2] for row in predictions] == [row[:2] for row in ground_truth]

    _, churned, probabilities = map(np.array, zip(*predictions))
    assert abs(probabilities.mean() - churned.mean()) <= 0.1
    assert (
        area_under_curve(churned, probabilities)
        >= area_under_curve(churned, np.array([row[2] for row in ground_truth])) - 0.02
    )


def test_spend_mae_is_comparable_to_naive_baseline_and_total_is_within_tolerance(spark):
    folder = get_data_folder("sf0.1")
    query = f"""
        WITH {PRICED_LINES_CTE}
        SELECT customer_id, coalesce(sum(amount) FILTER (order_date >= '{CUSTOMER_CUTOFF}'), 0)::DOUBLE,
               coalesce(sum(amount) FILTER (order_date BETWEEN '2024-01-01' AND '2024-06-30'), 0)::DOUBLE
        FROM priced GROUP BY 1 HAVING min(order_date) < '{CUSTOMER_CUTOFF}' ORDER BY 1"""
    ground_truth = np.array(query_duckdb(folder, query))
    result = np.array(
        collect_sorted_rows(estimates.predict_customer_spend(spark, folder))
    )
    np.testing.assert_array_equal(result[:, :2], ground_truth[:, :2])

    actual = ground_truth[:, 1]
    predicted = result[:, 2]
    baseline = ground_truth[:, 2]
    assert np.abs(predicted - actual).mean() <= 1.1 * np.abs(baseline - actual).mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def purchases(folder: str, comparison: str) -> dict[int, set[int]]:
    """Return the products each customer bought before (``<``) or on or after (``>=``) the cutoff."""
    query = f"""
        SELECT customer_id, list(product_id) FROM order_detail JOIN dim_product USING (product_id)
        WHERE quantity_ordered > 0 AND order_date {comparison} '{CUSTOMER_CUTOFF}' GROUP BY 1"""
    return defaultdict(
        set,
        {customer: set(products) for customer, products in query_duckdb(folder, query)},
    )


def test_recommendations_beat_popularity_baseline(spark):
    folder = get_data_folder("sf0.01")
    history = purchases(folder, "<")
    holdout = purchases(folder, ">=")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [product for product in best_sellers if product not in purchased][:10]
            )
        )
        for customer, purchased in history.items()
    )
    recommended = collect_rows(estimates.recommend_products(spark, folder))
    assert (
        sum(product in holdout[customer] for customer, _, product, _ in recommended)
        > baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark, folder, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_TASK", 7)
    history = purchases(folder, "<")
    category_by_product = dict(
        query_duckdb(folder, "SELECT product_id, category_id FROM dim_product")
    )
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    category_totals = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )

    expected = []
    for customer, purchased in sorted(history.items()):
        customer_category_counts = Counter(
            category_by_product[product] for product in purchased
        )
        weights = {
            category: (
                customer_category_counts[category] / total + 10 / buyer_counts.total()
            )
            / (len(purchased) + 10)
            for category, total in category_totals.items()
        }
        ranked = sorted(
            (
                -weights[category_by_product[candidate]] * buyer_counts[candidate],
                candidate,
            )
            for candidate in buyer_counts.keys() - purchased
        )
        expected += [
            (customer, rank, candidate, -score)
            for rank, (score, candidate) in enumerate(ranked[:10], start=1)
        ]
    assert collect_sorted_rows(estimates.recommend_products(spark, folder)) == expected


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (estimates.forecast_category_demand, DEMAND_CUTOFF, "actual_units"),
        (estimates.predict_customer_churn, CUSTOMER_CUTOFF, "churned"),
        (estimates.predict_customer_spend, CUSTOMER_CUTOFF, "actual_spend"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, awkward, tmp_path, job, cutoff, outcome
):
    tables = generate_edge_case_tables()
    tables["order_detail"] = [
        line for line in tables["order_detail"] if line[3] < cutoff
    ]
    predictions_without_holdout = collect_sorted_rows(
        job(spark, write_tables(tmp_path, **tables)).drop(outcome)
    )
    assert predictions_without_holdout == collect_sorted_rows(
        job(spark, awkward).drop(outcome)
    )
    assert predictions_without_holdout and all(
        0 <= row[-1] < float("inf") for row in predictions_without_holdout
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (estimates.forecast_category_demand, 13),
        (estimates.cluster_customers, 1),
        (estimates.predict_customer_churn, 1),
        (estimates.predict_customer_spend, 1),
        (estimates.recommend_products, 0),
    ],
)
def test_models_handle_single_order_line(spark, tmp_path, job, rows):
    folder = write_tables(
        tmp_path,
        dim_category=[(1, "Drinks", "")],
        dim_product=[(1, "Tea", 2, 1)],
        order_detail=[(1, 1, 1, date(2024, 6, 1), 1)],
    )
    result = collect_rows(job(spark, folder))
    assert len(result) == rows and all(0 <= row[-1] < float("inf") for row in result)


def test_detects_level_shift_from_larger_order_quantities(spark, tmp_path):
    shift_date = date(2023, 1, 2)
    days = pd.date_range("2021-01-04", "2024-12-29").date
    sales = [(1, day, 3 if day >= shift_date else 1) for day in days] + [
        (2, day, 99) for day in days
    ]
    folder = write_tables(
        tmp_path,
        dim_product=[(1, "Tea", 1, 1), (2, "Rice", 1, 1)],
        order_detail=[(order_id, 1, *line) for order_id, line in enumerate(sales)],
    )
    shifts_df = detect_level_shifts(SalesModel.open(spark, folder)).drop("score")
    assert collect_rows(shifts_df) == [
        (1, "Tea", shift_date, "rise", 52, 7.0, 7.0, 21.0)
    ]


@pytest.mark.parametrize(
    ("weeks", "weekly_units", "expected"),
    [
        (
            156,
            [lambda week: 2000 * (1 + (week >= 78)), *[lambda week: 70] * 10],
            [(0, 78, "rise")],
        ),
        (
            156,
            [lambda week: 70 * (1 + (week >= 78))] * 5,
            [(product, 78, "rise") for product in range(5)],
        ),
        (
            60,
            [lambda week: 700 if week < 30 else 70, lambda week: 70],
            [(0, 30, "fall")],
        ),
        (70, [lambda week: 700 if week >= 33 else 70], [(0, 33, "rise")]),
        (60, [lambda week: 700 if 20 <= week % 52 < 46 else 70], []),
        (208, [lambda week: round(70 * 1.4 ** (week / 52))] * 3, []),
    ],
    ids=[
        "leader",
        "all together",
        "60 weeks",
        "70 weeks",
        "long season in 60 weeks",
        "steady growth",
    ],
)
def test_level_shifts_reflect_each_products_own_sales(
    spark, weeks, weekly_units, expected
):
    def get_week_start(week):
        return date(2021, 1, 4) + timedelta(weeks=week)

    sales = [
        (product, get_week_start(week), units(week))
        for product, units in enumerate(weekly_units)
        for week in range(weeks)
    ]
    model = create_sales_model(
        spark,
        dim_product=[(product, "Tea", 1, 1) for product in range(len(weekly_units))],
        order_detail=[(order_id, 1, *line) for order_id, line in enumerate(sales)],
    )
    actual = collect_sorted_rows(
        detect_level_shifts(model).select("product_id", "shift_date", "direction")
    )
    assert actual == [
        (product, get_week_start(week), direction)
        for product, week, direction in expected
    ]


def test_distinguishes_level_shifts_from_seasonality_spikes_and_trend(spark, tmp_path):
    rise_date = date(2022, 4, 4)
    fall_date = date(2023, 9, 4)
    late_rise_date = date(2024, 6, 3)
    daily_rates = {
        "steady": lambda day: 60,
        "summer only": lambda day: 6 * (day.month in (6, 7, 8)),
        "one rush": lambda day: 1500 if day == date(2023, 2, 1) else 3,
        "one good month": lambda day: 12 if (day.year, day.month) == (2022, 10) else 3,
        "up, then down": lambda day: 5 if rise_date <= day < fall_date else 2,
        "up lately": lambda day: 6 if day >= late_rise_date else 2,
    }
    rng = np.random.default_rng(1)
    sales = [
        (product, day)
        for day_index, day in enumerate(pd.date_range("2021-01-01", "2024-12-31").date)
        for product, rate in enumerate(daily_rates.values())
        for _ in range(rng.poisson(rate(day) * (1 + day_index / 2000)))
    ]
    sales.append((0, date(1900, 1, 1)))
    folder = write_tables(
        tmp_path,
        dim_product=[(product, name, 1, 1) for product, name in enumerate(daily_rates)],
        order_detail=[
            (order_id, 1, product, day, 1)
            for order_id, (product, day) in enumerate(sales)
        ],
    )
    shifts = collect_sorted_rows(
        detect_level_shifts(SalesModel.open(spark, folder)).select(
            "shift_date", "product_name", "direction"
        )
    )
    assert [row[1:] for row in shifts] == [
        ("up, then down", "rise"),
        ("up, then down", "fall"),
        ("up lately", "rise"),
    ]
    assert all(
        abs(row[0] - expected) <= timedelta(weeks=3)
        for row, expected in zip(shifts, (rise_date, fall_date, late_rise_date))
    )
