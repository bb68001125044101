"""Customer segmentation by k-means clustering of category purchase shares."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    dense_rank,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import PRODUCT
from tallyhouse.sources.scratch import materialize


def compute_category_shares(model: SalesModel) -> DataFrame:
    """Return each customer's `line_count` and `mix`, the share of those lines per category, ordered by category name.

    Category names are indexed in a single partition, which is safe because they must fit in one vector anyway.
    """
    category_indices = model.categories.select(
        "category_id", dense_rank().over(Window.orderBy("category_name")).alias("slot")
    )
    vector_size = category_indices.agg(F.max("slot")).first()[0] or 1
    purchases = model.follow(
        model.lines.filter(col("quantity_ordered") > 0),
        PRODUCT,
        "category_id",
        hot_in=model.lines,
    )
    shares = transform(
        sequence(lit(1), lit(vector_size)),
        lambda index: zeroifnull(try_element_at("counts", index)) / col("line_count"),
    )
    return (
        lookup_join(purchases, category_indices, "category_id")
        .groupBy("customer_id", "slot")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("line_count"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
        )
        .select("customer_id", "line_count", shares.alias("mix"))
    )


def _assign_clusters(
    shares: DataFrame, num_clusters: int, seeds: Sequence[int]
) -> DataFrame:
    """Add `cluster_no` from the lowest-cost of several k-means runs; a single run often merges two real segments."""
    if shares.isEmpty():
        return shares.withColumn("cluster_no", lit(0))
    vectors = shares.withColumn("features", array_to_vector("mix"))
    estimators = (
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_no"
        )
        for seed in seeds
    )
    models = run_concurrently(
        shares.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def cluster_customers(
    model: SalesModel, num_clusters: int = 6, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Cluster customers by category shares and return each one's cluster and squared distance to its centroid."""
    assigned = _assign_clusters(
        materialize(compute_category_shares(model)), num_clusters, seeds
    )
    centroids = (
        assigned.select("cluster_no", posexplode("mix").alias("slot", "part"))
        .groupBy("cluster_no", "slot")
        .agg(avg("part").alias("part"))
        .groupBy("cluster_no")
        .agg(sort_array(collect_list(struct("slot", "part")))["part"].alias("mean"))
    )
    squared_diffs = zip_with(
        "mix", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # The centroids are safe to broadcast: there is only one row per cluster.
    return assigned.join(broadcast(centroids), "cluster_no").select(
        "customer_id",
        "line_count",
        "cluster_no",
        squared_distance.alias("squared_distance"),
    )
