"""Revenue time series: growth, moving averages, seasonality, peaks and anomalies.

Order lines are aggregated by period first. Every window then runs over one row per period, so its size is
bounded by the date range rather than the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    dayofyear,
    isnotnull,
    lag,
    last,
    lead,
    month,
    stddev_samp,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from tallyhouse.functions.calendar import (
    month_from_index,
    month_index,
    week_start,
    week_year,
)
from tallyhouse.functions.money import as_double, safe_ratio
from tallyhouse.model import SalesModel
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.series import fill_missing_periods
from tallyhouse.sources.scratch import materialize


def _aggregate_monthly_revenue(model: SalesModel) -> DataFrame:
    """Return `revenue` per category for every `month` in the fact table's date range."""
    # Include uncategorized lines so that the same scan also yields the first and last month.
    totals = materialize(
        model.category_sums({"month": month_index("order_date")}, how="left")
        .groupBy("category_name", "month")
        .agg(F.sum(col("units") * col("unit_price")).alias("revenue"))
    )
    first_month, last_month = (
        totals.agg(agg_func("month")).scalar() for agg_func in (F.min, F.max)
    )
    return fill_missing_periods(
        totals.filter(isnotnull("category_name")),
        ["category_name"],
        "month",
        first_month,
        last_month,
    )


def _aggregate_daily_revenue(model: SalesModel, geo_col: str) -> DataFrame:
    """Return `revenue` per `geo_col` for every `day` in the fact table's date range, with its `order_date`."""
    lines = model.priced_lines().withColumn("day", unix_date("order_date"))
    totals = model.sum_by_place(lines, [geo_col], ["day"], revenue="amount")
    series = fill_missing_periods(
        totals,
        [geo_col],
        "day",
        unix_date(model.first_day()),
        unix_date(model.last_day()),
    )
    return series.withColumn("order_date", date_from_unix_date("day"))


def compute_monthly_trend(model: SalesModel) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year growth."""
    window = Window.partitionBy("category_name").orderBy("month")

    def growth_rate(months: int) -> Column:
        prior_revenue = lag("revenue", months).over(window)
        return safe_ratio(col("revenue") - prior_revenue, prior_revenue)

    return _aggregate_monthly_revenue(model).select(
        "category_name",
        month_from_index("month").alias("order_month"),
        as_double("revenue"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
    )


def compute_daily_running_totals(model: SalesModel) -> DataFrame:
    """Compute daily revenue per country, with 7- and 28-day moving averages and a year-to-date total."""
    window = Window.partitionBy("country_name").orderBy("day")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior_total = col("through_today") - col("revenue")
    year_start_total = last(
        when(dayofyear("order_date") == 1, prior_total), ignorenulls=True
    ).over(running_window)

    def moving_average(days: int) -> Column:
        return (
            as_double(col("through_today") - lag(prior_total, days - 1).over(window))
            / days
        )

    return (
        _aggregate_daily_revenue(model, "country_name")
        .withColumn("through_today", F.sum("revenue").over(running_window))
        .select(
            "country_name",
            "order_date",
            as_double("revenue"),
            moving_average(7).alias("mean_7_days"),
            moving_average(28).alias("mean_28_days"),
            as_double(col("through_today") - zeroifnull(year_start_total)).alias(
                "year_to_date"
            ),
        )
    )


def compute_seasonal_index(model: SalesModel) -> DataFrame:
    """Compute the mean ratio of revenue to its centred 12-month moving average, per category and calendar month."""
    window = Window.partitionBy("category_name").orderBy("month")
    # The endpoints of the 13-month window get half weight, and are null when they fall outside the series.
    endpoint_sum = lag("revenue", 6).over(window) + lead("revenue", 6).over(window)
    weighted_sum = 2 * F.sum("revenue").over(window.rowsBetween(-5, 5)) + endpoint_sum
    return (
        _aggregate_monthly_revenue(model)
        .withColumn("ratio", safe_ratio(24 * col("revenue"), weighted_sum))
        .filter(isnotnull("ratio"))
        .groupBy("category_name", month(month_from_index("month")).alias("month_no"))
        .agg(count("*").alias("year_count"), avg("ratio").alias("season_index"))
    )


def find_peak_weeks(model: SalesModel, top_n: int = 3) -> DataFrame:
    """Return the top weeks by revenue per region and year, including ties, with their share of annual revenue."""
    lines = model.priced_lines().withColumn("week_start", week_start("order_date"))
    group_cols = ["region_name", "week_year"]
    totals = (
        model.sum_by_place(lines, ["region_name"], ["week_start"], revenue="amount")
        .withColumn("week_year", week_year("week_start"))
        .withColumn(
            "year_share",
            safe_ratio(
                "revenue", F.sum("revenue").over(Window.partitionBy(*group_cols))
            ),
        )
    )
    peaks = top_n_per_group(totals, group_cols, "revenue", top_n, "week_rank")
    return peaks.select(
        *group_cols, "week_start", as_double("revenue"), "week_rank", "year_share"
    )


def detect_daily_anomalies(
    model: SalesModel, weeks: int = 8, z_threshold: float = 3.0
) -> DataFrame:
    """Return days when a region's revenue is a z-score outlier against the same weekday in the preceding `weeks`."""
    baseline_window = (
        Window.partitionBy("region_name", weekday("order_date"))
        .orderBy("day")
        .rowsBetween(-weeks, -1)
    )
    with_baseline = (
        _aggregate_daily_revenue(model, "region_name")
        .withColumns(
            {
                "baseline_days": count("*").over(baseline_window),
                "baseline_sum": F.sum("revenue").over(baseline_window),
                "baseline_spread": stddev_samp("revenue").over(baseline_window),
            }
        )
        .filter(col("baseline_days") == weeks)
    )
    deviation = as_double(weeks * col("revenue") - col("baseline_sum")) / weeks
    return (
        with_baseline.select(
            "region_name",
            "order_date",
            as_double("revenue"),
            (as_double("baseline_sum") / weeks).alias("expected_revenue"),
            safe_ratio(deviation, "baseline_spread").alias("z_score"),
        )
        # The tolerance prevents floating-point error from flagging a day that is exactly at the threshold.
        .filter(F.abs("z_score") > z_threshold + 1e-12)
    )
