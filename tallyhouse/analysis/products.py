"""Product analytics: top sellers, regional share, ABC classes, repeat purchases, returns and market basket analysis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile,
    posexplode,
    sort_array,
    when,
    year,
    zeroifnull,
)

from tallyhouse.functions.calendar import days_since_previous
from tallyhouse.functions.money import as_double, safe_ratio
from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.itemsets import Baskets, item_columns
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.running import with_sum_below
from tallyhouse.schema import CATEGORY
from tallyhouse.sources.scratch import materialize


def _sum_units() -> Column:
    return F.sum("quantity_ordered").alias("units")


def get_top_products_per_category(model: SalesModel, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue for each category and year, including ties."""
    sales = model.lines.groupBy(
        "product_id", year("order_date").alias("order_year")
    ).agg(_sum_units())
    priced = sales.join(model.products, "product_id").withColumn(
        "revenue", col("units") * col("unit_price")
    )
    group_cols = ["order_year", "category_name"]
    ranked = top_n_per_group(
        model.follow(priced, CATEGORY, "category_name"),
        group_cols,
        "revenue",
        top_n,
        "product_rank",
    )
    return ranked.select(
        *group_cols,
        "product_id",
        "product_name",
        "units",
        as_double("revenue"),
        "product_rank",
    )


def compute_category_share_by_region(model: SalesModel) -> DataFrame:
    """Compute each category's share of each region's revenue and of overall revenue.

    The window functions run on the aggregated result, which has one row per region and category.
    """

    def sum_revenue(*columns: str) -> Column:
        return F.sum("revenue").over(Window.partitionBy(*columns))

    return model.sum_by_place(
        model.category_lines(),
        ["region_name"],
        ["category_name"],
        units="quantity_ordered",
        revenue="amount",
    ).select(
        "region_name",
        "category_name",
        "units",
        as_double("revenue"),
        safe_ratio("revenue", sum_revenue("region_name")).alias("region_share"),
        safe_ratio(sum_revenue("category_name"), sum_revenue()).alias("overall_share"),
    )


def assign_abc_classes(
    model: SalesModel, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Assign each product an ABC class by the cumulative share of positive revenue from higher-revenue products."""
    sales = model.lines.groupBy("product_id").agg(_sum_units())
    products = materialize(
        model.products.join(sales, "product_id", "left").select(
            "product_id", (col("units") * col("unit_price")).alias("revenue")
        )
    )
    revenue_totals = (
        products.filter(col("revenue") > 0)
        .groupBy("revenue")
        .agg(F.sum("revenue").alias("together"))
    )
    cumulative = with_sum_below(revenue_totals, "together", [], -col("revenue"))

    def is_below_share(threshold: float) -> Column:
        return col("sum_before") < col("sum_all") * Decimal(str(threshold))

    abc_class = (
        when(isnull("revenue"), "unsold")
        .when(is_below_share(a_share), "A")
        .when(is_below_share(b_share), "B")
    ).otherwise("C")
    return lookup_join(
        products, materialize_if_large(cumulative), "revenue", "left", hot_in=products
    ).select(
        "product_id",
        as_double(zeroifnull("revenue")).alias("revenue"),
        safe_ratio("sum_before", "sum_all").alias("share_ahead"),
        abc_class.alias("abc_class"),
    )


def compute_repeat_purchase_rates(lines: DataFrame) -> DataFrame:
    """Compute each product's buyers, repeat buyers (on a later day) and median days between purchases.

    A customer buys a product on at most 366 days a year, and the median is computed from a histogram of gap
    lengths, so the date range bounds both the collected set of days and the percentile buffer.
    """
    buyers = F.sum("firsts")
    repeat_buyers = F.sum("seconds")
    return (
        _filter_purchases(lines)
        .groupBy("product_id", "customer_id")
        .agg(sort_array(collect_set("order_date")).alias("days"))
        .select(
            "product_id",
            posexplode(days_since_previous("days")).alias(
                "earlier_purchases", "days_between"
            ),
        )
        .groupBy("product_id", "days_between")
        .agg(
            count("*").alias("purchases"),
            count_if(col("earlier_purchases") == 0).alias("firsts"),
            count_if(col("earlier_purchases") == 1).alias("seconds"),
        )
        .groupBy("product_id")
        .agg(
            buyers.alias("buyers"),
            repeat_buyers.alias("repeat_buyers"),
            (repeat_buyers / buyers).alias("repeat_rate"),
            percentile("days_between", 0.5, col("purchases")).alias(
                "median_days_between"
            ),
        )
    )


def compute_return_rates(lines: DataFrame) -> DataFrame:
    """Compute each product's unit return rate, mean days to return and number of returns with no matching purchase.

    A return is a line with a negative quantity. It is matched to the customer's latest purchase of the product on
    or before the return date. Lines are aggregated by day first, so the date range bounds each window partition.
    """
    quantity = col("quantity_ordered")
    window = Window.partitionBy("product_id", "customer_id").orderBy("order_date")
    last_purchase_date = F.max(when(col("sold") > 0, col("order_date"))).over(window)
    matched_returns = zeroifnull(F.sum(when(isnotnull("days_kept"), col("returns"))))
    return (
        lines.groupBy("product_id", "customer_id", "order_date")
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("sold"),
            (-F.sum(least(quantity, lit(0)))).alias("returned"),
            count_if(quantity < 0).alias("returns"),
        )
        .withColumn("days_kept", datediff("order_date", last_purchase_date))
        .groupBy("product_id")
        .agg(
            F.sum("sold").alias("units_sold"),
            F.sum("returned").alias("units_returned"),
            safe_ratio(F.sum("returned"), F.sum("sold")).alias("return_rate"),
            safe_ratio(F.sum(col("returns") * col("days_kept")), matched_returns).alias(
                "mean_days_to_return"
            ),
            (F.sum("returns") - matched_returns).alias("unmatched_returns"),
        )
    )


def _filter_purchases(lines: DataFrame) -> DataFrame:
    return lines.filter(col("quantity_ordered") > 0)


def _build_daily_baskets(lines: DataFrame, one_in_n: int, min_count: int) -> Baskets:
    return Baskets(
        _filter_purchases(lines),
        ["customer_id", "order_date"],
        "product_id",
        one_in_n,
        min_count,
    )


def find_frequent_pairs(
    lines: DataFrame, one_in_n: int = 5000, min_count: int = 3
) -> DataFrame:
    """Find product pairs with support of at least 1 / `one_in_n`, along with their confidence and lift.

    A basket is the set of products that one customer bought on one day.
    """
    baskets = _build_daily_baskets(lines, one_in_n, min_count)
    pair_count = col("basket_count")
    is_ordered = col("item_1") < col("item_2")
    count_a = when(is_ordered, col("count_1")).otherwise(col("count_2"))
    count_b = when(is_ordered, col("count_2")).otherwise(col("count_1"))
    return baskets.frequent_pairs().select(
        least("item_1", "item_2").alias("product_a"),
        greatest("item_1", "item_2").alias("product_b"),
        pair_count,
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count / count_a * baskets.count / count_b).alias("lift"),
    )


def find_frequent_bundles(
    lines: DataFrame, one_in_n: int = 1000, min_count: int = 3, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` products with support of at least 1 / `one_in_n`."""
    baskets = _build_daily_baskets(lines, one_in_n, min_count)
    return union_all(
        itemsets.select(
            array_join(
                sort_array(array(*item_columns(size))).cast("array<string>"), ","
            ).alias("product_ids"),
            lit(size).alias("set_size"),
            "basket_count",
            safe_ratio("basket_count", lit(baskets.count)).alias("support"),
        )
        for size, itemsets in baskets.frequent_sets(max_size)
    )
