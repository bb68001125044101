"""Analytics jobs for sales, products, stores and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import (
    customers,
    exploration,
    level_shifts,
    pauses,
    products,
    stores,
    trends,
)
from tallyhouse.model import SalesModel
from tallyhouse.plans.workspace import read_table
from tallyhouse.schema import MODEL_TABLES, ORDER_DETAIL


def profile_model_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the range, distinct count and mode of every column in the six model tables."""
    return exploration.profile_columns(SalesModel.open(spark, folder), MODEL_TABLES)


def line_amount_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute line amount mean, dispersion and exact quartiles per category, plus price-quantity correlation."""
    return exploration.compute_amount_statistics(SalesModel.open(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up yearly and all-time revenue and buyer counts by city, country and region, with subtotals."""
    return exploration.compute_sales_rollup(SalesModel.open(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year growth."""
    return trends.compute_monthly_trend(SalesModel.open(spark, folder))


def daily_sales_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per country, with moving averages and year-to-date totals."""
    return trends.compute_daily_running_totals(SalesModel.open(spark, folder))


def seasonal_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seasonal index (sales relative to trend) per category and calendar month."""
    return trends.compute_seasonal_index(SalesModel.open(spark, folder))


def peak_sales_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top three sales weeks per region and year."""
    return trends.find_peak_weeks(SalesModel.open(spark, folder))


def unusual_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a region's sales were anomalously high or low for that weekday."""
    return trends.detect_daily_anomalies(SalesModel.open(spark, folder))


def sales_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the dates of sustained level shifts in product sales, excluding seasonality and temporary spikes."""
    return level_shifts.detect_level_shifts(SalesModel.open(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling products per category and year."""
    return products.get_top_products_per_category(SalesModel.open(spark, folder))


def category_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's share of regional demand with its overall share."""
    return products.compute_category_share_by_region(SalesModel.open(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign products to ABC classes by revenue contribution, with a separate class for unsold products."""
    return products.assign_abc_classes(SalesModel.open(spark, folder))


def product_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the repeat purchase rate and time to repurchase for each product."""
    return products.compute_repeat_purchase_rates(
        read_table(spark, folder, ORDER_DETAIL)
    )


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's return rate, time to return and number of returns with no matching purchase."""
    return products.compute_return_rates(read_table(spark, folder, ORDER_DETAIL))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that customers often buy on the same day, with confidence and lift."""
    return products.find_frequent_pairs(read_table(spark, folder, ORDER_DETAIL))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four products that customers buy on the same day."""
    return products.find_frequent_bundles(read_table(spark, folder, ORDER_DETAIL))


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stores by revenue, buyer count, footfall and floor space productivity."""
    return stores.compute_store_performance(SalesModel.open(spark, folder))


def store_busy_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's footfall, sales and revenue by hour of the week."""
    return stores.compute_hourly_store_activity(SalesModel.open(spark, folder))


def customer_favourite_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's preferred category and the strength of that preference."""
    return customers.get_favourite_categories(SalesModel.open(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_segments(SalesModel.open(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(SalesModel.open(spark, folder))


def customer_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down annual revenue change by new, reactivated, expanding, contracting and churned customers."""
    return customers.compute_revenue_bridge(SalesModel.open(spark, folder))


def lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build a win-back list of regular customers whose current inactivity exceeds their longest previous gap."""
    return pauses.find_lapsed_customers(SalesModel.open(spark, folder))


def demographic_target_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute category affinity by age and income group."""
    return customers.compute_demographic_affinity(SalesModel.open(spark, folder))
