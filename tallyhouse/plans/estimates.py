"""Jobs with approximate results: sketches, samples, forecasts and ML models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import customers, exploration, sketches
from tallyhouse.learning import (
    customer_outlook,
    demand,
    demographics,
    recommendations,
    segments,
)
from tallyhouse.model import SalesModel
from tallyhouse.plans.workspace import open_output, read_table
from tallyhouse.schema import CUSTOMER_PROFILE, ORDER_DETAIL

# By default, models are trained on data before these dates and evaluated on the rest of 2024.
CUSTOMER_CUTOFF = date(2024, 7, 1)
DEMAND_CUTOFF = date(2024, 9, 30)


def approx_distinct_buyers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store buyer sketches per category and month, then estimate monthly, yearly and all-time distinct buyers."""
    warehouse = open_output(spark, output)
    sketches.store_buyer_sketches(SalesModel.open(spark, folder), warehouse)
    return sketches.estimate_buyers(warehouse.read(sketches.BUYER_SKETCHES_TABLE))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts per country and year."""
    return sketches.estimate_amount_quantiles(SalesModel.open(spark, folder))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each year's most frequently ordered products, with count error within 0.1% of that year's lines."""
    return sketches.estimate_best_sellers(read_table(spark, folder, ORDER_DETAIL))


def approx_similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of customers with highly similar sets of purchased products."""
    return customers.find_similar_customers(read_table(spark, folder, ORDER_DETAIL))


def stratified_order_sample(
    spark: SparkSession, folder: str, seed: int = 42
) -> DataFrame:
    """Return a weighted sample of order lines, stratified by country so that small countries are represented."""
    return exploration.sample_by_country(SalesModel.open(spark, folder), seed=seed)


def forecast_linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each product's monthly units and forecast the next month."""
    return demand.fit_product_trends(SalesModel.open(spark, folder))


def forecast_category_demand(
    spark: SparkSession, folder: str, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Return forecast and actual weekly units per category for the quarter starting at the cutoff."""
    return demand.forecast_categories(SalesModel.open(spark, folder), cutoff)


def cluster_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into six segments by the category mix of their purchases."""
    return segments.cluster_customers(SalesModel.open(spark, folder))


def predict_customer_churn(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each customer's churn probability and actual outcome (no purchase in six months from the cutoff)."""
    model = SalesModel.open(spark, folder)
    return customer_outlook.predict_churn(
        model.lines, model.table(CUSTOMER_PROFILE), cutoff
    )


def predict_customer_spend(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual spend for the six months starting at the cutoff."""
    return customer_outlook.predict_spend(
        SalesModel.open(spark, folder).priced_lines(), cutoff
    )


def infer_customer_demographics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Impute missing profile values from purchase history and return the stated and estimated values."""
    warehouse = open_output(spark, output)
    demographics.store_completed_profiles(SalesModel.open(spark, folder), warehouse)
    return warehouse.read(demographics.ESTIMATES_TABLE)


def recommend_products(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before the cutoff."""
    return recommendations.recommend_products(SalesModel.open(spark, folder), cutoff)
