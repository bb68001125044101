"""Tests for the sales analyses on small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

from tallyhouse.analysis import customers, products, stores
from tests.support import create_sales_model, collect_sorted_rows


def test_return_is_matched_to_customers_latest_prior_purchase(spark):
    lines = [
        (1, 10, date(2024, 1, 1), 4),
        (1, 10, date(2024, 1, 11), 6),
        (1, 10, date(2024, 1, 14), -2),
        (1, 10, date(2024, 1, 11), -1),
        (2, 10, date(2024, 1, 5), -1),
        (2, 10, date(2024, 1, 6), 6),
        (2, 20, date(2024, 1, 6), -3),
    ]
    model = create_sales_model(
        spark, order_detail=[(line_id, *line) for line_id, line in enumerate(lines)]
    )
    assert collect_sorted_rows(products.compute_return_rates(model.lines)) == [
        (10, 16, 4, 0.25, 1.5, 1),
        (20, 0, 3, None, None, 1),
    ]


def test_hourly_activity_aggregates_across_weeks_and_deduplicates_events(spark):
    monday = datetime(2025, 1, 6, 9, 5)
    next_monday = datetime(2025, 1, 13, 9, 59)
    sunday = datetime(2025, 1, 12, 23)
    sales = [
        (1, "new", monday, 2),
        (1, "new", monday, 2),
        (2, "new", next_monday, 1),
        (3, "fix", monday, 9),
    ]
    model = create_sales_model(
        spark,
        dim_store=[(1, "Centre", "Lyon", 1, 100)],
        dim_product=[(1, "Tea", 3, 1)],
        order_feed=[
            (event_id, event_type, event_id, 1, 1, 1, sold_at, units, sold_at)
            for event_id, event_type, sold_at, units in sales
        ],
        door_counts=[
            (1, 1, monday, 30),
            (1, 1, monday, 30),
            (2, 1, sunday, 10),
            (3, 1, sunday, -1),
            (4, 2, monday, 5),
        ],
    )
    assert collect_sorted_rows(stores.compute_hourly_store_activity(model)) == [
        (1, 1, 9, 30, 2, 9.0, 0.75),
        (1, 7, 23, 10, 0, 0.0, 0.25),
    ]


def test_revenue_bridge_breaks_down_year_over_year_change(spark):
    units_by_customer = {
        1: {2021: 5, 2022: 8, 2023: 2},
        2: {2021: 4, 2023: 1},
        3: {2022: 3, 2023: 3},
    }
    lines = [
        (customer_id, 1, date(year, 6, 1), units)
        for customer_id, units_by_year in units_by_customer.items()
        for year, units in units_by_year.items()
    ]
    model = create_sales_model(
        spark,
        dim_product=[(1, "Tea", 10, 1)],
        order_detail=[(line_id, *line) for line_id, line in enumerate(lines)],
    )
    assert collect_sorted_rows(customers.compute_revenue_bridge(model)) == [
        (2021, "new", 2, 90.0, 90.0),
        (2022, "grown", 1, 80.0, 30.0),
        (2022, "lost", 1, 0.0, -40.0),
        (2022, "new", 1, 30.0, 30.0),
        (2023, "returning", 1, 10.0, 10.0),
        (2023, "shrunk", 1, 20.0, -60.0),
        (2023, "steady", 1, 30.0, 0.0),
    ]
