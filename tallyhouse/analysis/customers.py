"""Customer analytics: category preferences, value, retention and demographics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    datediff,
    first,
    isnotnull,
    lag,
    lower,
    posexplode,
    size,
    struct,
    unix_date,
    when,
    year,
)

from tallyhouse.functions.calendar import month_from_index, month_index
from tallyhouse.functions.money import as_double, safe_ratio
from tallyhouse.functions.text import strip
from tallyhouse.model import SalesModel
from tallyhouse.operators.running import with_sum_below
from tallyhouse.operators.series import fill_missing_periods
from tallyhouse.operators.similarity import find_similar_sets
from tallyhouse.schema import CUSTOMER_PROFILE
from tallyhouse.sources.scratch import materialize

# Valid income bands, from lowest to highest, and the range of plausible birth years.
INCOME_BANDS = ("low", "middle", "high", "top")
BIRTH_YEARS = (1920, 2020)

RFM_SCORES = 5


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Set implausible birth years, non-positive household sizes and unknown income bands to null."""
    band = lower(strip("income_band"))
    return profiles.withColumns(
        {
            "birth_year": when(
                col("birth_year").between(*BIRTH_YEARS), col("birth_year")
            ),
            "household_size": when(col("household_size") > 0, col("household_size")),
            "income_band": when(band.isin(*INCOME_BANDS), band),
        }
    )


def _aggregate_by_customer_category(model: SalesModel) -> DataFrame:
    return (
        model.category_lines()
        .groupBy("customer_id", "category_name")
        .agg(count("*").alias("line_count"), F.sum("amount").alias("revenue"))
    )


def get_favourite_categories(model: SalesModel) -> DataFrame:
    """Return each customer's highest-spend category and its share of their spend, breaking ties by name."""
    return (
        _aggregate_by_customer_category(model)
        .groupBy("customer_id")
        .agg(
            F.min(struct(-col("revenue"), "category_name"))["category_name"].alias(
                "category_name"
            ),
            as_double(F.max("revenue")).alias("category_revenue"),
            safe_ratio(F.max("revenue"), F.sum("revenue")).alias("revenue_share"),
            count("*").alias("category_count"),
        )
    )


def compute_rfm_segments(model: SalesModel) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend, by the exact share with a worse value.

    To avoid ranking all customers, a histogram gives the minimum value for each score (twelve thresholds in
    total), and each customer is compared with those thresholds.
    """
    customers = materialize(
        model.priced_lines()
        .groupBy("customer_id", "order_date")
        .agg(F.sum("amount").alias("spend"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            count("*").alias("frequency"),
            F.sum("spend").alias("spend"),
        )
    )
    metrics = {
        "r_score": unix_date("last_day"),
        "f_score": col("frequency"),
        "m_score": col("spend"),
    }
    metrics = {name: metric.cast("decimal(38,2)") for name, metric in metrics.items()}
    quintiles = range(1, RFM_SCORES)

    histogram = customers.select(
        posexplode(array(*metrics.values())).alias("measure", "merit")
    )
    cumulative = with_sum_below(
        histogram.groupBy("measure", "merit").count(),
        "count",
        ["measure"],
        col("merit"),
    )

    def score_threshold(metric_index: int, quintile: int) -> Column:
        reaches_quintile = col("sum_before") * RFM_SCORES >= col("sum_all") * quintile
        return F.min(
            when((col("measure") == metric_index) & reaches_quintile, col("merit"))
        )

    thresholds = (
        array(*(score_threshold(i, q) for q in quintiles)).alias(name)
        for i, name in enumerate(metrics)
    )

    def score(name: str) -> Column:
        return (
            1
            + size(
                F.filter(f"bars.{name}", lambda threshold: metrics[name] >= threshold)
            )
        ).alias(name)

    return (
        customers.withColumn("bars", cumulative.agg(struct(*thresholds)).scalar())
        .select(
            "customer_id",
            datediff(customers.agg(F.max("last_day")).scalar(), "last_day").alias(
                "recency_days"
            ),
            "frequency",
            as_double("spend"),
            *(score(name) for name in metrics),
        )
        .withColumn("segment", concat(*(col(name).cast("string") for name in metrics)))
    )


def compute_cohort_retention(model: SalesModel) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    activity = materialize(
        model.priced_lines()
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return fill_missing_periods(
        activity, ["cohort"], "month", None, activity.agg(F.max("month")).scalar()
    ).select(
        month_from_index("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        as_double("revenue"),
    )


def compute_revenue_bridge(model: SalesModel) -> DataFrame:
    """Break down year-over-year revenue change by customer movement: new, returning, grown, steady, shrunk, lost.

    A customer is new in the year of their first order line, lost in an inactive year that follows an active one,
    and returning in an active year that follows an inactive one. Each year's changes sum to its revenue minus
    the previous year's.
    """
    yearly = (
        model.priced_lines()
        .groupBy("customer_id", year("order_date").alias("order_year"))
        .agg(count("*").alias("lines"), F.sum("amount").alias("revenue"))
    )
    window = Window.partitionBy("customer_id").orderBy("order_year")
    prev_lines = lag("lines").over(window)
    change = col("revenue") - lag("revenue", 1, 0).over(window)
    movement = (
        when(prev_lines.isNull(), "new")
        .when(col("lines") == 0, when(prev_lines > 0, "lost"))
        .when(prev_lines == 0, "returning")
        .when(change > 0, "grown")
        .when(change < 0, "shrunk")
        .otherwise("steady")
    )
    return (
        fill_missing_periods(
            yearly, ["customer_id"], "order_year", None, year(model.last_day())
        )
        .withColumns({"movement": movement, "change": change})
        .filter(isnotnull("movement"))
        .groupBy("order_year", "movement")
        .agg(
            count("*").alias("customers"),
            as_double(F.sum("revenue")).alias("revenue"),
            as_double(F.sum("change")).alias("revenue_change"),
        )
    )


def find_similar_customers(
    lines: DataFrame, threshold: float = 0.7, min_products: int = 10
) -> DataFrame:
    """Find customer pairs whose product-set similarity is at least `threshold`: lookalikes or duplicate accounts."""
    purchases = lines.filter(col("quantity_ordered") > 0)
    pairs = find_similar_sets(
        purchases, "customer_id", "product_id", threshold, min_products
    )
    return pairs.withColumnsRenamed(
        {"a": "customer_a", "b": "customer_b", "shared": "shared_products"}
    )


def compute_demographic_affinity(model: SalesModel) -> DataFrame:
    """Compute category sales per age and income group. An `affinity` above 1 means the group favours the category.

    The window functions run on the aggregated result, which has one row per decade, band and category.
    """
    group_cols = ("birth_decade", "income_band")

    def sum_lines(*columns: str) -> Column:
        return F.sum("line_count").over(Window.partitionBy(*columns))

    return (
        _aggregate_by_customer_category(model)
        .join(clean_profiles(model.table(CUSTOMER_PROFILE)), "customer_id", "left")
        .withColumn("birth_decade", col("birth_year") - col("birth_year") % 10)
        .fillna("unknown", "income_band")
        .groupBy(*group_cols, "category_name")
        .agg(
            count("*").alias("buyers"),
            F.sum("line_count").alias("line_count"),
            as_double(F.sum("revenue")).alias("revenue"),
        )
        .withColumn(
            "affinity",
            (col("line_count") / sum_lines(*group_cols))
            / (sum_lines("category_name") / sum_lines()),
        )
    )
