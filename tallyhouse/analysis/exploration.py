"""Exploratory analysis of the sales model: column profiles, amount statistics, rollups and samples."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    grouping,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.money import as_double, line_amount
from tallyhouse.model import SalesModel
from tallyhouse.operators.counting import (
    count_high_cardinality_keys,
    find_high_cardinality_columns,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.schema import CUSTOMER, Table
from tallyhouse.sources.scratch import materialize


def profile_columns(model: SalesModel, tables: Sequence[Table]) -> DataFrame:
    """Return each column's exact distinct count, plus its min, max and most frequent value as strings."""
    return union_all(
        _profile_table(model.table(table), table) for table in tables
    ).fillna(0)


def _count_value_frequencies(df: DataFrame) -> DataFrame:
    """Return one row per distinct value of each column, with its `frequency` and nulls in the other columns.

    Low-cardinality columns share one scan using grouping sets. High-cardinality columns are counted separately,
    in bounded memory.
    """
    high_cardinality = find_high_cardinality_columns(df)
    counts = [count_high_cardinality_keys(df, [column]) for column in high_cardinality]
    if low_cardinality := [
        column for column in df.columns if column not in high_cardinality
    ]:
        counts.append(
            df.groupingSets(
                [[column] for column in low_cardinality], *low_cardinality
            ).count()
        )
    all_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), counts
    )
    return all_counts.withColumnRenamed("count", "frequency")


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    """Profile a table by counting the values of every column, then aggregating by frequency.

    This leaves so few rows that the slow aggregate needed to find the most frequent value has negligible cost.
    """
    agg_exprs = (
        f"{func}({column}) AS {func}_{column}"
        for column in table.columns
        for func in ("count", "min", "max")
    )
    by_frequency = (
        _count_value_frequencies(df.select(*table.columns))
        .groupBy("frequency")
        .agg(F.sum("frequency").alias("cells"), *map(expr, agg_exprs))
    )

    def build_profile(column: str) -> Column:
        frequency = when(col(f"count_{column}") > 0, col("frequency"))
        return struct(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            expr(f"sum(cells) div {len(table.columns)}").alias("row_count"),
            F.sum(f"count_{column}").alias("distinct_count"),
            F.min(f"min_{column}").cast("string").alias("min_value"),
            F.max(f"max_{column}").cast("string").alias("max_value"),
            max_by(f"min_{column}", frequency).cast("string").alias("top_value"),
            F.max(frequency).alias("top_count"),
        )

    return by_frequency.agg(
        array(*map(build_profile, table.columns)).alias("profiles")
    ).select(inline("profiles"))


def compute_amount_statistics(model: SalesModel) -> DataFrame:
    """Compute the mean, spread and exact quartiles of line amounts, and price-quantity correlation, per category.

    Order lines are scanned once and aggregated to counts per price and quantity. Deviations are then computed
    from the exact means, which avoids the catastrophic cancellation of the sum-of-squares formula.
    """
    sales = model.category_sums({"quantity_ordered": col("quantity_ordered")})
    counts = sales.groupBy("category_name", "unit_price", "quantity_ordered").agg(
        F.sum("lines").alias("count")
    )
    counts = materialize(counts).withColumn("amount", line_amount())
    weight = col("count")
    measures = ("amount", "unit_price", "quantity_ordered")

    def has_variance(measure: str) -> Column:
        return F.min(measure) < F.max(measure)

    def co_moment(x_col: str, y_col: str) -> Column:
        deviations = [
            as_double(measure) - col(f"mean_{measure}") for measure in (x_col, y_col)
        ]
        return F.sum(weight * deviations[0] * deviations[1])

    means = counts.groupBy("category_name").agg(
        *(
            (as_double(F.sum(weight * col(measure))) / F.sum(weight)).alias(
                f"mean_{measure}"
            )
            for measure in measures
        )
    )
    denominator = sqrt(
        co_moment("unit_price", "unit_price")
        * co_moment("quantity_ordered", "quantity_ordered")
    )
    correlation = try_divide(co_moment("unit_price", "quantity_ordered"), denominator)
    sum_squared_deviations = when(
        has_variance("amount"), co_moment("amount", "amount")
    ).otherwise(0.0)
    moments = (
        lookup_join(counts, materialize_if_large(means), "category_name")
        .groupBy("category_name", "mean_amount")
        .agg(
            F.sum(weight).alias("line_count"),
            sqrt(try_divide(sum_squared_deviations, F.sum(weight) - 1)).alias(
                "stddev_amount"
            ),
            as_double(F.min("amount")).alias("min_amount"),
            as_double(F.max("amount")).alias("max_amount"),
            when(
                has_variance("unit_price") & has_variance("quantity_ordered"),
                correlation,
            ).alias("price_quantity_corr"),
        )
    )
    histogram = counts.groupBy("category_name", "amount").agg(
        F.sum(weight).alias("count")
    )
    quartiles = {"q1_amount": 0.25, "median_amount": 0.5, "q3_amount": 0.75}
    quantiles = exact_quantiles(
        histogram, ["category_name"], "amount", "count", quartiles
    )
    return moments.join(quantiles, "category_name").select(
        "category_name",
        "line_count",
        "mean_amount",
        "stddev_amount",
        "min_amount",
        *quartiles,
        "max_amount",
        "price_quantity_corr",
    )


def compute_sales_rollup(model: SalesModel) -> DataFrame:
    """Roll up line count, buyers and revenue by city, country, region and overall, per year and across all years.

    Each customer has one location, so after pre-aggregating by customer the buyer count is additive and no
    distinct count is needed.
    """
    totals = [
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").alias("revenue"),
    ]
    geo_cols = ("region_name", "country_name", "city")
    per_customer = (
        model.priced_lines()
        .groupBy("customer_id", year("order_date").alias("order_year"))
        .agg(count("*").alias("line_count"), F.sum("amount").alias("revenue"))
        .groupingSets(
            [["customer_id", "order_year"], ["customer_id"]],
            "customer_id",
            "order_year",
        )
        .agg(*totals)
    )
    geo_level = (
        when(grouping("region_name") == 1, "all")
        .when(grouping("country_name") == 1, "region")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        model.with_region(per_customer, "city")
        .groupBy(*geo_cols, "order_year")
        .agg(*totals, count("*").alias("buyers"))
        .groupingSets(
            [[*geo_cols[:depth], "order_year"] for depth in range(len(geo_cols) + 1)],
            *geo_cols,
            "order_year",
        )
        .agg(geo_level.alias("geo_level"), *totals, F.sum("buyers").alias("buyers"))
        .select(
            "geo_level",
            *geo_cols,
            "order_year",
            "line_count",
            "buyers",
            as_double("revenue"),
        )
    )


def sample_by_country(
    model: SalesModel, one_in_n: int = 100, min_rows: int = 30, seed: int = 42
) -> DataFrame:
    """Return a weighted sample of order lines, stratified by country so that small countries are represented."""
    lines = model.follow(
        model.lines, CUSTOMER, "country_id", how="left", hot_in=model.lines
    )
    return stratified_sample(
        lines.select("order_id", "country_id"),
        "order_id",
        "country_id",
        one_in_n,
        min_rows,
        seed,
    )
