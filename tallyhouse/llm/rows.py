"""Helpers for joining results computed on a subset of columns back to the full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, to_json, xxhash64


def row_key() -> Column:
    """Build a key that sorts by `doc_id` and identifies distinct rows even when `doc_id` is null or duplicated."""
    return struct("doc_id", xxhash64(to_json(struct("*"))).alias("content"))


def replicate_rows(documents: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each distinct row of `documents` by the sum of `copies` for its `row_key` in `copy_counts`.

    Rows are shuffled once, after map-side deduplication.
    """
    total_copies = (
        copy_counts.filter(col("copies") > 0)
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    deduplicated = documents.select(
        row_key().alias("row_key"), struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    return (
        deduplicated.join(total_copies, "row_key")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )
