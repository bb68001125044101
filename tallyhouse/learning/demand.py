"""Demand forecasts in units sold."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    pmod,
    when,
)

from tallyhouse.functions.calendar import WEEKS_PER_YEAR, month_index
from tallyhouse.model import SalesModel
from tallyhouse.operators.series import fill_missing_periods

# Number of weeks before a cutoff that are averaged to estimate a category's baseline level.
LEVEL_WEEKS = 26


def fit_product_trends(model: SalesModel) -> DataFrame:
    """Fit a least-squares linear trend to each product's monthly units and forecast the next month.

    A series runs from the product's first month to the last month of the fact table. Months without sales add
    nothing to the two sums that the fit needs, so one aggregation is enough and the dense series is never built.
    """
    month = month_index("order_date")
    sums = model.lines.groupBy("product_id").agg(
        F.min(month).alias("first_month"),
        F.sum("quantity_ordered").cast("decimal(20,0)").alias("units"),
        F.sum(
            (month.cast("long") * col("quantity_ordered")).cast("decimal(18,0)")
        ).alias("dated_units"),
    )
    n, sum_y = col("month_count"), col("units")
    sum_xy = col("dated_units") - col("first_month") * sum_y

    def ratio(numerator: Column, denominator: Column) -> Column:
        return when(n > 1, numerator.cast("double") / denominator)

    n_double = n.cast("double")
    return sums.withColumn(
        "month_count", month_index(model.last_day()) - col("first_month") + 1
    ).select(
        "product_id",
        "month_count",
        ratio(
            12 * sum_xy - 6 * (n - 1) * sum_y, n_double * (n_double * n_double - 1)
        ).alias("slope"),
        ratio((4 * n - 2) * sum_y - 6 * sum_xy, n_double * (n_double + 1)).alias(
            "intercept"
        ),
        ratio(6 * sum_xy - 2 * (n - 1) * sum_y, n_double * (n_double - 1)).alias(
            "next_month_units"
        ),
    )


def forecast_categories(model: SalesModel, cutoff: date, weeks: int = 13) -> DataFrame:
    """Forecast units per category for the `weeks` from the cutoff using earlier order lines, and include actuals.

    The forecast is the baseline line count (the level), times the week's lift, times the average units per line.
    The lift is the ratio of the same week's smoothed line count to the level at that time, pooled over all prior
    years, so it captures both seasonality and trend; it defaults to 1 without a prior year. Line counts are
    modelled rather than units because a single bulk order can double a week's units.
    """
    if not 0 < weeks < WEEKS_PER_YEAR - 1:
        raise ValueError(f"the horizon must be 1 to {WEEKS_PER_YEAR - 2} weeks")
    week = col("week")
    by_week = {"week": floor(datediff("order_date", lit(cutoff)) / 7).cast("int")}
    weekly_totals = (
        model.category_sums(
            by_week, where=col("order_date") < date_add(lit(cutoff), 7 * weeks)
        )
        .groupBy("category_name", "week")
        .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    )
    series = _with_levels(
        fill_missing_periods(
            weekly_totals, ["category_name"], "week", None, lit(weeks - 1)
        )
    )

    def historical_ratio(
        numerator: str, denominator: str, *partition_cols: Column
    ) -> Column:
        is_valid = (week < 0) & (col(denominator) > 0)
        window = Window.partitionBy("category_name", *partition_cols)
        return F.sum(when(is_valid, col(numerator))).over(window) / F.sum(
            when(is_valid, col(denominator))
        ).over(window)

    lift = coalesce(
        historical_ratio("smoothed", "level", pmod(week, lit(WEEKS_PER_YEAR))), lit(1.0)
    )
    return (
        series.withColumn(
            "forecast", col("level") * lift * historical_ratio("units", "lines")
        )
        .filter((week >= 0) & isnotnull("forecast"))
        .select(
            "category_name",
            date_add(lit(cutoff), 7 * week).alias("week_start"),
            col("units").alias("actual_units"),
            greatest("forecast", lit(0.0)).alias("forecast_units"),
        )
    )


def _with_levels(series: DataFrame) -> DataFrame:
    """Add each week's `smoothed` line count and the `level` as of the cutoff or the latest 52-week offset from it."""
    week = col("week")
    window = Window.partitionBy("category_name").orderBy("week")
    smoothed = (
        lag("lines", 1, 0).over(window) + 2 * col("lines") + lead("lines").over(window)
    ) / 4
    trailing_window = window.rowsBetween(-LEVEL_WEEKS, -1)
    is_yearly_anchor = (week % WEEKS_PER_YEAR == 0) & (
        count("*").over(trailing_window) == LEVEL_WEEKS
    )
    level = when((week == 0) | is_yearly_anchor, avg("lines").over(trailing_window))
    with_anchor_levels = series.withColumns({"smoothed": smoothed, "level": level})
    return with_anchor_levels.withColumn(
        "level", last("level", ignorenulls=True).over(window)
    )
