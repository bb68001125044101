"""Recommend products that a customer has not bought yet and is likely to buy.

A product's score is the probability that the customer's next new product comes from its category, times the
product's share of that category's buyers. The first factor is estimated from the customer's purchase history and
smoothed towards the global distribution, so a short history gives nearly the best-seller list.

Within a category, the product ranking (`shelf`) by buyer count is the same for every customer. The top k
unpurchased products are therefore within the first k + m positions, where m is the number the customer has bought
in that category. An additional global ranking covers the categories they never bought from. The result is the same
as scoring the full customer-product cross join, but the cost grows only with the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tallyhouse.model import SalesModel
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.partitions import repartition_for_fan_out
from tallyhouse.schema import PRODUCT
from tallyhouse.sources.scratch import materialize

# Candidate ranges longer than this are split across tasks to limit skew.
PLACES_PER_TASK = 10_000

_ALL_PRODUCTS = "all"


def recommend_products(
    model: SalesModel, cutoff: date, top_k: int = 10, smoothing: float = 10.0
) -> DataFrame:
    """Return the `top_k` new products for each customer who bought before the cutoff, using only those purchases.

    `smoothing` is the number of purchased products at which a customer's history weighs as much as the global prior.
    """
    history = model.lines.filter(
        (col("quantity_ordered") > 0) & (col("order_date") < cutoff)
    )
    customer_products = history.select("customer_id", "product_id").distinct()
    purchases = materialize(
        model.follow(customer_products, PRODUCT, "category_id", hot_in=history)
    )
    ranking_keys = array(col("category_id").cast("string"), lit(_ALL_PRODUCTS))
    purchases_by_ranking = purchases.withColumn("shelf", explode(ranking_keys))

    popularity = purchases_by_ranking.groupBy("shelf", "product_id").agg(
        count("*").alias("buyers")
    )
    with_sort_key = popularity.withColumn("rarity", -col("buyers"))
    places = materialize(
        number_rows(with_sort_key, "place", ["shelf", "rarity", "product_id"])
    )
    scored = _score_candidates(
        materialize(
            _build_candidate_ranges(purchases_by_ranking, places, top_k, smoothing)
        ),
        places,
    )

    # Give purchased products an infinite score, so one aggregation both excludes them and deduplicates candidates.
    excluded = purchases.select(
        "customer_id", "product_id", lit(float("inf")).alias("score")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        scored.unionByName(excluded)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .filter(col("score") < float("inf"))
        .withColumn("pick_rank", row_number().over(rank_window))
        .filter(col("pick_rank") <= top_k)
        .select("customer_id", "pick_rank", "product_id", "score")
    )


def _build_candidate_ranges(
    purchases_by_ranking: DataFrame, places: DataFrame, top_k: int, smoothing: float
) -> DataFrame:
    """Return the range of positions to score and the score per buyer, for each customer and ranking.

    `is_full` marks ranges guaranteed to contain `top_k` products that the customer has not bought.
    """
    ranking_stats = places.groupBy("shelf").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("shelf_end"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    is_global = col("shelf") == _ALL_PRODUCTS
    prior_weight = smoothing / places.filter(is_global).agg(F.sum("buyers")).scalar()
    customer_weight = when(is_global, 0.0).otherwise(col("owned") / col("shelf_buyers"))
    total_purchased = F.max("owned").over(Window.partitionBy("customer_id"))
    range_end = col("first_place") + col("owned") + (top_k - 1)
    purchase_counts = purchases_by_ranking.groupBy("customer_id", "shelf").agg(
        count("*").alias("owned")
    )
    return lookup_join(
        purchase_counts, materialize_if_large(ranking_stats), "shelf"
    ).select(
        "customer_id",
        "first_place",
        least(range_end, "shelf_end").alias("last_place"),
        (range_end <= col("shelf_end")).alias("is_full"),
        ((customer_weight + prior_weight) / (total_purchased + smoothing)).alias(
            "per_buyer"
        ),
    )


def _score_candidates(ranges: DataFrame, places: DataFrame) -> DataFrame:
    """Score the products in each range, pruning those below the minimum score of any of the customer's full ranges."""
    score = col("per_buyer") * col("buyers")
    range_ends = ranges.withColumn("place", col("last_place"))
    threshold = F.max(when(col("is_full"), score).otherwise(0.0)).over(
        Window.partitionBy("customer_id")
    )
    with_threshold = lookup_join(range_ends, places, "place", hot_in=range_ends).select(
        *ranges.columns, threshold.alias("bar")
    )
    candidates = _explode_ranges(
        repartition_for_fan_out(
            _split_ranges(with_threshold), "customer_id", "first_place"
        )
    )
    return (
        lookup_join(
            candidates, places, "place", hot_in=_explode_ranges(_split_ranges(ranges))
        )
        .filter(score >= col("bar"))
        .select("customer_id", "product_id", score.alias("score"))
    )


def _split_ranges(ranges: DataFrame) -> DataFrame:
    starts = sequence("first_place", "last_place", lit(PLACES_PER_TASK))
    end = least("last_place", col("first_place") + (PLACES_PER_TASK - 1))
    return ranges.withColumn("first_place", explode(starts)).withColumn(
        "last_place", end
    )


def _explode_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.withColumn("place", explode(sequence("first_place", "last_place")))
