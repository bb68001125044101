"""Customer churn and spend predictions for the months after a cutoff.

Both models train on point-in-time snapshots: features come from data available at an earlier date, and labels
from the period that follows it, still before the actual cutoff. Order lines on or after the cutoff are only
used to populate the actual outcome column.
"""

from __future__ import annotations

import logging
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    avg,
    col,
    datediff,
    exp,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log1p,
    size,
    sqrt,
    struct,
    when,
    year,
    zeroifnull,
)

from tallyhouse.analysis.customers import INCOME_BANDS, clean_profiles
from tallyhouse.analysis.pauses import order_days
from tallyhouse.functions.money import as_double
from tallyhouse.learning.regression import fit_linear_score
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Boundaries of the lookback windows for spend features, in months before a cutoff.
SPEND_SPANS = (0, 3, 6, 12, 24)


def predict_churn(
    lines: DataFrame, profiles: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Predict each existing customer's probability of no purchase in the `months` from the cutoff, with the outcome.

    Uses logistic regression on recency, frequency, tenure and profile attributes.
    """
    snapshots = materialize(_build_churn_snapshots(lines, profiles, cutoff, months))
    missed_visits = col("days_away") * (col("visits") / col("days_known"))
    features = [
        *(
            log1p(column)
            for column in (
                "days_away",
                "days_known",
                "visits",
                "half_year_visits",
                "year_visits",
            )
        ),
        sqrt(col("days_away") / 365),
        log1p(missed_visits),
        zeroifnull(col("age") / 100),
        isnull("age").cast("int"),
        zeroifnull(F.log("household_size")),
        *(col("income_band").eqNullSafe(band).cast("int") for band in INCOME_BANDS),
    ]
    is_current = col("as_of") == cutoff
    log_odds = fit_linear_score(
        snapshots.filter(~is_current), features, col("churned"), "binomial"
    )
    if log_odds is None:
        log.warning(
            "nothing to learn churn from; an absence as long as the horizon is taken to make the odds even"
        )
        log_odds = F.log(col("days_away") / (30 * months))
    probability = 1 / (1 + exp(-log_odds))
    return snapshots.filter(is_current).select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def _build_churn_snapshots(
    lines: DataFrame, profiles: DataFrame, cutoff: date, months: int
) -> DataFrame:
    """Build features and churn labels per customer, `as_of` the cutoff and one and two horizons earlier."""

    def count_visits(start_month: int, end_month: int) -> Column:
        start_date = add_months("as_of", start_month)
        end_date = add_months("as_of", end_month)
        return size(
            F.filter("days", lambda day: (day >= start_date) & (day < end_date))
        )

    snapshot_dates = array(
        *(add_months(lit(cutoff), -horizons * months) for horizons in range(3))
    )
    return (
        order_days(lines)
        .join(clean_profiles(profiles), "customer_id", "left")
        .withColumn("as_of", explode(snapshot_dates))
        .filter(get("days", 0) < col("as_of"))
        .withColumn("known_days", F.filter("days", lambda day: day < col("as_of")))
        .select(
            "customer_id",
            "as_of",
            datediff("as_of", array_max("known_days")).alias("days_away"),
            datediff("as_of", get("days", 0)).alias("days_known"),
            size("known_days").alias("visits"),
            count_visits(-6, 0).alias("half_year_visits"),
            count_visits(-12, 0).alias("year_visits"),
            (year("as_of") - col("birth_year")).alias("age"),
            "household_size",
            "income_band",
            (count_visits(0, months) == 0).alias("churned"),
        )
    )


def predict_spend(priced_lines: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Return predicted and actual spend for each existing customer in the `months` from the cutoff.

    Uses linear regression on spend in successive lookback windows, trained on the same season one and two years
    earlier. High spenders are downweighted so that a single trade account cannot dominate the coefficients.
    """
    if not 0 < months <= 12:
        raise ValueError(
            "the horizon must be 1 to 12 months, or the training targets would pass the cutoff"
        )
    snapshots = materialize(_build_spend_snapshots(priced_lines, cutoff, months))
    features = [get("earlier_spend", index) for index in range(len(SPEND_SPANS) - 1)]
    training_data = snapshots.filter(~col("is_now"))
    spend_scale = 1 + training_data.agg(avg(sum(features))).scalar()
    weight = spend_scale / (spend_scale + sum(features))
    prediction = fit_linear_score(
        training_data,
        features,
        col("actual_spend"),
        "gaussian",
        weight,
        intercept=False,
    )
    if prediction is None:
        log.warning("nothing to learn spend from; the last half year is taken to go on")
        prediction = (features[0] + features[1]) * months / 6
    return snapshots.filter("is_now").select(
        "customer_id",
        "actual_spend",
        greatest(prediction, lit(0.0)).alias("predicted_spend"),
    )


def _build_spend_snapshots(
    priced_lines: DataFrame, cutoff: date, months: int
) -> DataFrame:
    """Build lookback spend features and target spend per customer, at the cutoff and one and two years earlier."""
    snapshot_lags = (0, 12, 24)
    bin_edges = {
        edge - lag
        for lag in snapshot_lags
        for edge in (months, *(-lookback for lookback in SPEND_SPANS))
    }
    # Pre-aggregate lines into date bins so that the shuffles carry one total per row instead of fifteen.
    lower_edges = (
        when(col("order_date") >= add_months(lit(cutoff), edge), edge)
        for edge in sorted(bin_edges)
    )
    by_period = priced_lines.groupBy(
        "customer_id", greatest(lit(min(bin_edges) - 1), *lower_edges).alias("month")
    )

    def sum_spend(start: int, end: int) -> Column:
        return as_double(
            zeroifnull(F.sum(when(col("month").between(start, end - 1), col("spend"))))
        )

    def build_snapshot(lag: int) -> Column:
        lookback_totals = (
            sum_spend(-lag - older, -lag - newer)
            for newer, older in pairwise(SPEND_SPANS)
        )
        return struct(
            lit(lag == 0).alias("is_now"),
            (F.min("month") < -lag).alias("is_customer"),
            array(*(greatest(total, lit(0.0)) for total in lookback_totals)).alias(
                "earlier_spend"
            ),
            sum_spend(-lag, months - lag).alias("actual_spend"),
        )

    return (
        by_period.agg(F.sum("amount").alias("spend"))
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(array(*map(build_snapshot, snapshot_lags)).alias("snapshots"))
        .select("customer_id", inline("snapshots"))
        .filter("is_customer")
    )
