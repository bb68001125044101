"""Change point detection for sustained increases or decreases in a product's sales.

Each product's weeks are paired with the same weeks a year later, which removes seasonality, including the
product's own. With no change, the later week accounts for half of the pair's units; the residual (summed in
`surprises`) is the deviation from that share. A level shift moves the residuals of all pairs that span it in the
same direction, so each Monday is scored by the t-statistic of those residuals. A residual is at most 0.5 in
magnitude, so a bulk order or a spike lasting a day or a few weeks never scores high, whatever its size. Returns
are excluded.

If the history is too short to provide enough pairs, the weeks after the Monday are compared with those before it
on a log scale, and any available pairs must confirm the change.

Only a product's own sales determine whether it shifted and in which direction. Other products are used to
estimate baseline growth: the median growth across products, over the pairs that do not span the Monday. No single
product can skew this estimate, and it excludes a step change shared by all products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    exp,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    max_by,
    median,
    signum,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.calendar import WEEKS_PER_YEAR
from tallyhouse.model import SalesModel
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.operators.series import fill_missing_periods
from tallyhouse.schema import PRODUCT
from tallyhouse.sources.scratch import materialize

# Added to every variance so that a constant series has a finite score.
VARIANCE_FLOOR = 1e-4
# 1970-01-05, the Monday of week 0, in days since the Unix epoch.
_FIRST_MONDAY = 4


def detect_level_shifts(
    model: SalesModel,
    min_weeks: int = 13,
    min_score: float = 5.0,
    min_change: float = 0.2,
) -> DataFrame:
    """Return one row per product and Monday on which its sales level shifted up or down.

    A shift requires `min_weeks` trading weeks on each side. `weekly_units_after` must differ by at least
    `min_change`, with a `score` of at least `min_score`, from both `weekly_units_before` and `weekly_units_expected`
    (the earlier level after a year of baseline growth). `weeks_compared` counts the year-over-year week pairs; if it
    is 0, the history is too short to rule out seasonality. Only the strongest shift in each direction within a year
    is reported.
    """
    # The t-statistic of n values with k non-zero is at most sqrt(k(n - 1)/(n - k)), so this pruning loses no shifts.
    min_weeks_sold = min_weeks * min_score**2 / (min_weeks - 1 + min_score**2)
    candidates = materialize(
        _score_change_points(
            _compute_window_sums(_aggregate_weekly_units(model, min_weeks_sold)),
            min_weeks,
        )
    )
    growth = candidates.groupBy("week").agg(
        median(F.round("log_growth_elsewhere", 2)).alias("log_growth")
    )
    units_after = col("weekly_units_after")
    is_rise = col("direction") == "rise"
    growth_factor = exp(zeroifnull("log_growth"))
    growth_score = (
        when(is_rise, 1).otherwise(-1)
        * (growth_factor / (1 + growth_factor) - 0.5)
        * col("score_per_surprise")
    )

    def meets_min_change(baseline_col: str, value: Column) -> Column:
        rose = value >= col(baseline_col) * (1 + min_change)
        fell = col(baseline_col) >= value * (1 + min_change)
        return when(is_rise, rose).otherwise(fell) & (value != col(baseline_col))

    shifts = (
        lookup_join(
            candidates.filter(col("score") >= min_score),
            materialize_if_large(growth),
            "week",
        )
        .withColumn("weekly_units_expected", col("weekly_units_before") * growth_factor)
        .withColumn("score", col("score") - greatest(growth_score, lit(0)))
        .filter(col("score") >= min_score)
        .filter(
            meets_min_change("weekly_units_before", units_after)
            & meets_min_change("weekly_units_expected", units_after)
        )
        .filter((col("weeks_compared") == 0) | meets_min_change("early", col("late")))
    )
    window = (
        Window.partitionBy("product_id", "direction")
        .orderBy("week")
        .rangeBetween(-WEEKS_PER_YEAR, WEEKS_PER_YEAR)
    )
    peak_week = max_by("week", struct("strength", -col("week"))).over(window)
    peaks = shifts.withColumn("peak_week", peak_week).filter(
        col("week") == col("peak_week")
    )
    return model.follow(peaks, PRODUCT, "product_name").select(
        "product_id",
        "product_name",
        date_from_unix_date(col("week") * 7 + _FIRST_MONDAY).alias("shift_date"),
        "direction",
        "weeks_compared",
        "weekly_units_before",
        "weekly_units_expected",
        "weekly_units_after",
        "score",
    )


def _aggregate_weekly_units(model: SalesModel, min_weeks_sold: float) -> DataFrame:
    """Return a gap-filled weekly series of `units` per product, with nulls for weeks in which no product sold."""
    week = (
        floor((unix_date("order_date") - _FIRST_MONDAY) / 7).cast("int").alias("week")
    )
    purchases = model.lines.filter(col("quantity_ordered") > 0)
    weekly = materialize(
        purchases.groupBy("product_id", week).agg(
            F.sum("quantity_ordered").alias("units")
        )
    )
    trading_weeks = materialize_if_large(
        weekly.groupBy("week").agg(lit(True).alias("traded"))
    )
    # Scores use at most two years on each side of a sale, so an outlier date extends only its own product's series.
    start = greatest(
        weekly.agg(F.min("week")).scalar(), col("week") - 2 * WEEKS_PER_YEAR
    )
    end = least(weekly.agg(F.max("week")).scalar(), col("week") + 2 * WEEKS_PER_YEAR)
    weeks_sold = F.count("*").over(Window.partitionBy("product_id"))
    eligible = (
        weekly.withColumn("sold", weeks_sold)
        .filter(col("sold") >= min_weeks_sold)
        .drop("sold")
    )
    series = lookup_join(
        fill_missing_periods(eligible, ["product_id"], "week", start, end),
        trading_weeks,
        "week",
        "left",
    )
    return series.withColumn("units", when(col("traded"), col("units")))


def _compute_window_sums(series: DataFrame) -> DataFrame:
    """Compute three structs of sums per week: the year `before` its Monday, the year `after` it, and `overall`.

    The pairs that start in the year before a Monday are the ones that span it.
    """
    window = Window.partitionBy("product_id").orderBy("week")
    units = col("units")
    next_year_units = col("late")
    residual = zeroifnull(try_divide(next_year_units, units + next_year_units) - 0.5)
    week_terms = {
        "weeks": lit(1),
        "units": units,
        "logs": log1p(units),
        "log_squares": log1p(units) ** 2,
    }
    pair_terms = {
        "pairs": lit(1),
        "early": units,
        "late": next_year_units,
        "surprises": residual,
        "squares": residual**2,
    }
    terms = {
        name: when(units.isNotNull(), term).otherwise(0)
        for name, term in week_terms.items()
    }
    terms |= {
        name: when((units + next_year_units).isNotNull(), term).otherwise(0)
        for name, term in pair_terms.items()
    }

    def prefix_sums(frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return struct(
            *(
                zeroifnull(F.sum(term).over(frame)).alias(name)
                for name, term in terms.items()
            )
        )

    def range_sums(start: str, end: str) -> Column:
        return struct(
            *(
                (col(end)[name] - zeroifnull(col(start)[name])).alias(name)
                for name in terms
            )
        )

    return (
        series.withColumn("late", lead("units", WEEKS_PER_YEAR).over(window))
        .select(
            "product_id",
            "week",
            prefix_sums(-1).alias("so_far"),
            prefix_sums(Window.unboundedFollowing).alias("overall"),
        )
        .withColumn("a_year_ago", lag("so_far", WEEKS_PER_YEAR).over(window))
        .withColumn(
            "a_year_on",
            coalesce(lead("so_far", WEEKS_PER_YEAR).over(window), "overall"),
        )
        .withColumns(
            {
                "before": range_sums("a_year_ago", "so_far"),
                "after": range_sums("so_far", "a_year_on"),
            }
        )
    )


def _score_change_points(window_sums: DataFrame, min_weeks: int) -> DataFrame:
    """Compute the before and after sales levels and the score for every Monday with enough weeks on each side."""
    before = col("before")
    after = col("after")
    overall = col("overall")

    def variance_of_mean(total: Column, sum_squares: Column, count: Column) -> Column:
        return (
            (sum_squares - total * total / count) / (count - 1) + VARIANCE_FLOOR
        ) / count

    pair_count = greatest(before["pairs"], lit(2))
    inverse_std_error = 1 / sqrt(
        variance_of_mean(before["surprises"], before["squares"], pair_count)
    )
    paired_t = before["surprises"] / pair_count * inverse_std_error

    variances = (
        variance_of_mean(side["logs"], side["log_squares"], side["weeks"])
        for side in (before, after)
    )
    unpaired_t = (
        after["logs"] / after["weeks"] - before["logs"] / before["weeks"]
    ) / sqrt(sum(variances))

    def prefer_paired(paired: Column, unpaired: Column) -> Column:
        return when(before["pairs"] >= min_weeks, paired).otherwise(unpaired)

    def sum_outside_window(name: str) -> Column:
        return overall[name] - before[name]

    score = prefer_paired(paired_t, unpaired_t)
    log_growth = when(
        sum_outside_window("pairs") >= min_weeks,
        log(try_divide(sum_outside_window("late"), sum_outside_window("early"))),
    )
    return window_sums.filter(
        least(before["weeks"], after["weeks"]) >= max(min_weeks, 2)
    ).select(
        "product_id",
        "week",
        "before.early",
        "before.late",
        when(score > 0, "rise").otherwise("fall").alias("direction"),
        before["pairs"].cast("int").alias("weeks_compared"),
        prefer_paired(
            before["early"] / pair_count, before["units"] / before["weeks"]
        ).alias("weekly_units_before"),
        prefer_paired(
            before["late"] / pair_count, after["units"] / after["weeks"]
        ).alias("weekly_units_after"),
        F.abs(score).alias("score"),
        prefer_paired(inverse_std_error, lit(0.0)).alias("score_per_surprise"),
        # With a short history many Mondays share the same pairs, so the unpaired statistic breaks the tie.
        (signum(score) * (paired_t + unpaired_t)).alias("strength"),
        log_growth.alias("log_growth_elsewhere"),
    )
