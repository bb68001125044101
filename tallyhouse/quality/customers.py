"""Customer deduplication, fuzzy matching and household assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, zeroifnull

from tallyhouse.functions.text import normalize_text, full_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import run_concurrently, union_all
from tallyhouse.operators.joins import (
    lookup_join,
    materialize_if_large,
    expand_group_pairs,
)
from tallyhouse.operators.partitions import repartition_small_scan
from tallyhouse.operators.typos import one_edit_pairs
from tallyhouse.schema import CUSTOMER, ORDER_DETAIL
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import REMOVED, Warehouse

# Audit table with each customer's outcome from the latest `merge_duplicate_customers` run.
MERGES_TABLE = "customer_merges"

_CITY_KEY = ("country_id", "city")


def _normalize_customers(customers: DataFrame) -> DataFrame:
    """Normalize case and whitespace in name, address and city, and materialize the result to avoid recomputation."""
    normalized_cols = {
        "city": normalize_text("city"),
        "name": normalize_text(full_name()),
        "address": normalize_text("address"),
    }
    normalized = repartition_small_scan(customers, "customer_id").withColumns(
        normalized_cols
    )
    return materialize(normalized.select("customer_id", "country_id", *normalized_cols))


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return customers duplicated on name, address, city and country, with the group's highest id as `survivor_id`."""
    match_keys = [*_CITY_KEY, "name", "address"]
    candidates = _normalize_customers(customers).filter(
        (col("name") != "") & (col("address") != "")
    )
    groups = (
        candidates.groupBy(*match_keys)
        .agg(F.max("customer_id").alias("survivor_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    duplicates = lookup_join(
        candidates, materialize_if_large(groups), match_keys, hot_in=candidates
    )
    return duplicates.select("customer_id", "survivor_id", "group_size")


def merge_duplicate_customers(warehouse: Warehouse) -> None:
    """Keep one customer per duplicate group and reassign the others' order lines to it, in one commit.

    Order lines are read once, and only reassigned lines are written. `MERGES_TABLE` gets one row per pre-merge
    customer with the survivor id, the group size and the number of lines reassigned.
    """
    with scratch_scope(warehouse.spark), warehouse.commit() as txn:
        customers = txn.read_to_edit(CUSTOMER.name)
        lines = txn.read_to_edit(ORDER_DETAIL.name)
        duplicates = materialize(find_duplicate_customers(customers))
        id_mapping = duplicates.filter(col("customer_id") != col("survivor_id")).drop(
            "group_size"
        )
        affected_lines = materialize(
            lookup_join(lines, id_mapping, "customer_id", hot_in=lines)
        )
        reassigned_lines = affected_lines.withColumn(
            "customer_id", col("survivor_id")
        ).drop("survivor_id")
        tombstones = lookup_join(
            customers, id_mapping, "customer_id", "left_semi"
        ).withColumn(REMOVED, lit(True))
        merge_log = (
            customers.select("customer_id")
            .join(duplicates, "customer_id", "left")
            .join(affected_lines.groupBy("customer_id").count(), "customer_id", "left")
            .select(
                "customer_id",
                coalesce("survivor_id", "customer_id").alias("survivor_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                zeroifnull("count").alias("lines_moved"),
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: txn.upsert(CUSTOMER.name, tombstones, [CUSTOMER.key]),
            lambda: txn.upsert(ORDER_DETAIL.name, reassigned_lines, [ORDER_DETAIL.key]),
            lambda: txn.replace(MERGES_TABLE, merge_log),
        )


def near_duplicates(customers: DataFrame) -> DataFrame:
    """Return all pairs of customers in the same city whose names are within an edit distance of 1.

    Matching runs on distinct names, so a common name adds no cost until it is expanded into customer pairs.
    Customer ids and addresses are looked up once, and only for matched names.
    """
    candidates = _normalize_customers(customers).filter(
        (col("city") != "") & (col("name") != "")
    )
    names = materialize(
        candidates.groupBy(*_CITY_KEY, "name").agg(
            F.min("customer_id").alias("name_id"), count("*").alias("bearers")
        )
    )
    exact_matches = names.filter(col("bearers") > 1).select(
        "name_id", "name_id", lit(0)
    )
    fuzzy_matches = one_edit_pairs(names, "name_id", "name", _CITY_KEY).withColumn(
        "name_distance", lit(1)
    )
    name_pairs = materialize(fuzzy_matches.union(exact_matches))

    matched_name_ids = name_pairs.select(
        explode(array("a", "b")).alias("name_id")
    ).distinct()
    matched_names = materialize_if_large(
        lookup_join(names.drop("bearers"), matched_name_ids, "name_id", "left_semi")
    )
    matched_customers = materialize(
        lookup_join(
            candidates, matched_names, [*_CITY_KEY, "name"], hot_in=candidates
        ).select("name_id", "customer_id")
    )
    addresses = candidates.select("customer_id", "address")
    addresses = materialize_if_large(
        lookup_join(
            addresses,
            matched_customers.select("customer_id"),
            "customer_id",
            "left_semi",
        )
    )

    pairs = expand_group_pairs(name_pairs, matched_customers)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, addresses.toDF(side, f"address_{side}"), side)
    return pairs.select(
        col("a").alias("customer_a"),
        col("b").alias("customer_b"),
        "name_distance",
        ((col("address_a") == col("address_b")) & (col("address_a") != "")).alias(
            "same_address"
        ),
    )


def assign_households(customers: DataFrame) -> DataFrame:
    """Assign each customer a household: a connected component of same-city customers linked by address or name.

    Customers sharing a value link only to the lowest id among them, so the edge count is linear, not quadratic.
    """
    candidates = _normalize_customers(customers).filter(col("city") != "")

    def build_edges(column: str) -> DataFrame:
        nodes = candidates.filter(col(column) != "").select(
            *_CITY_KEY, column, col("customer_id").alias("a")
        )
        groups = nodes.groupBy(*_CITY_KEY, column).agg(
            F.min("a").alias("b"), count("*").alias("sharers")
        )
        pairs = lookup_join(
            nodes,
            materialize_if_large(groups.filter(col("sharers") > 1)),
            [*_CITY_KEY, column],
            hot_in=nodes,
        )
        return pairs.filter(col("a") != col("b")).select(*_CITY_KEY, "a", "b")

    # Edges never cross cities, so partitioning by city resolves each in one pass. A very large city is still split.
    edges = union_all(build_edges(column) for column in ("address", "name")).hint(
        "rebalance", *_CITY_KEY
    )
    components = connected_components(edges)
    households = components.groupBy("root").agg(
        F.min("node").alias("household_id"), count("*").alias("records")
    )
    assignments = lookup_join(
        components, households, "root", hot_in=components
    ).withColumnRenamed("node", "customer_id")
    return (
        customers.select("customer_id")
        .join(assignments, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("household_id", "customer_id").alias("household_id"),
            coalesce("records", lit(1)).alias("household_records"),
        )
    )
