"""Approximate aggregates using fixed-size sketches. Each task emits one sketch per group, regardless of input size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.money import as_double
from tallyhouse.model import SalesModel
from tallyhouse.sources.warehouse import Warehouse

BUYER_SKETCHES_TABLE = "monthly_buyer_sketches"


def store_buyer_sketches(
    model: SalesModel, warehouse: Warehouse, lg_config_k: int = 14
) -> None:
    """Store a HyperLogLog sketch of buyers per category and month (8 kB each with 0.8% error by default)."""
    sketches = (
        model.category_lines()
        .groupBy("category_name", month_start("order_date").alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", lg_config_k).alias("buyers"),
        )
    )
    with warehouse.commit() as transaction:
        transaction.replace(BUYER_SKETCHES_TABLE, sketches)


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and for all time, using only the stored sketches."""
    periods = array(
        date_format("order_month", "yyyy-MM"),
        date_format("order_month", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category_name", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def estimate_amount_quantiles(
    model: SalesModel, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 line amounts per country and year. Each estimate is an observed value."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        as_double("amount"), list(quantiles.values()), round(1 / rank_error)
    )
    return (
        model.with_country(model.priced_lines(), hot_in=model.lines)
        .groupBy("country_name", year("order_date").alias("order_year"))
        .agg(
            count("*").alias("line_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_best_sellers(
    lines: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products with at least `min_share` of a year's lines, with counts accurate to `error` times its total.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the line count. The sketch is sized
    for `error / 2`, so a cutoff of `min_share - error / 2` gives no false negatives and excludes every product
    with a share below `min_share - error`.
    """
    num_counters = round(7 / error)
    top_k = round(1 / (min_share - error))
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(top_k), lit(max(num_counters, top_k))
    )
    return (
        lines.groupBy(year("order_date").alias("order_year"))
        .agg(count("*").alias("year_lines"), top_products.alias("leaders"))
        .select(
            "order_year",
            "year_lines",
            inline("leaders").alias("product_id", "lines_estimate"),
        )
        .filter(col("lines_estimate") >= col("year_lines") * (min_share - error / 2))
        .select("order_year", "product_id", "year_lines", "lines_estimate")
    )
