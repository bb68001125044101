"""Set similarity search using MinHash LSH with exact Jaccard verification."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.joins import (
    fan_out_join,
    lookup_join,
    materialize_if_large,
    expand_group_pairs,
)
from tallyhouse.operators.partitions import repartition_for_fan_out
from tallyhouse.sources.scratch import materialize

# False negative rate for pairs exactly at the threshold. The rate is much lower for more similar pairs.
MISS_RATE = 0.01
# Sets with more items than this are hashed across multiple tasks.
ITEMS_PER_TASK = 10_000
# Hashing several bands per aggregated row saves lookups, but too many would bloat the generated code.
BANDS_PER_PASS = 6


def choose_lsh_params(set_count: int, threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and hashes per band for `set_count` sets.

    Unrelated sets collide on about one hash in ten, so each tenfold increase in sets adds one hash per band to
    keep false positives per set constant. The number of bands is then derived from `MISS_RATE`.
    """
    band_size = max(4, math.ceil(math.log10(max(set_count, 1))))
    collision_prob = threshold**band_size
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(MISS_RATE) / math.log1p(-collision_prob))
    ), band_size


def find_similar_sets(
    rows: DataFrame, owner_col: str, item_col: str, threshold: float, min_size: int
) -> DataFrame:
    """Find owner pairs `a` < `b` whose item sets have a Jaccard `similarity` of at least `threshold`.

    `shared` and `similarity` are exact, and sets smaller than `min_size` are excluded. Owners of identical sets
    are always matched. Their sets are deduplicated before the search, so duplicates add no cost until the output
    pairs are expanded. No set is ever collected into a single value.
    """
    members_df = materialize(
        rows.select(
            col(owner_col).alias("owner"), col(item_col).alias("item")
        ).distinct()
    )
    owners_df = materialize(_group_equal_sets(members_df, min_size))
    distinct_sets_df = owners_df.filter(col("owner") == col("set_id")).select(
        "owner", "size", "parity"
    )
    enriched_df = lookup_join(members_df, distinct_sets_df, "owner", hot_in=members_df)

    buckets_df = materialize(
        _lsh_buckets(
            enriched_df, *choose_lsh_params(distinct_sets_df.count(), threshold)
        )
    )
    similar_df = _verify_candidates(
        materialize(_candidate_pairs(buckets_df, threshold)), members_df, threshold
    )
    identical_df = (
        owners_df.filter(col("owner") != col("set_id"))
        .select(
            col("set_id").alias("a"),
            col("set_id").alias("b"),
            col("size").alias("shared"),
        )
        .distinct()
        .withColumn("similarity", lit(1.0))
    )
    return expand_group_pairs(
        similar_df.unionByName(identical_df), owners_df.select("set_id", "owner")
    )


def _group_equal_sets(members_df: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's `size`, `parity` and `set_id` (the lowest owner with the same 128-bit fingerprint).

    Each item flips one of the 64 `parity` bits, so the Hamming distance between two parities is a lower bound
    on the number of items in which the sets differ.
    """
    parity = F.expr("bit_xor(shiftleft(1L, pmod(hash(item), 64)))").alias("parity")
    fingerprint_cols = {
        f"_fingerprint_{seed}": bit_xor(xxhash64(lit(seed), "item")) for seed in (1, 2)
    }
    set_keys = ["size", *fingerprint_cols]
    sets_df = materialize(
        members_df.groupBy("owner")
        .agg(
            count("*").alias("size"),
            parity,
            *(expr.alias(name) for name, expr in fingerprint_cols.items()),
        )
        .filter(col("size") >= min_size)
    )
    groups_df = sets_df.groupBy(*set_keys).agg(
        F.min("owner").alias("first_owner"), count("*").alias("owners")
    )
    joined_df = lookup_join(
        sets_df,
        materialize_if_large(groups_df.filter(col("owners") > 1)),
        set_keys,
        "left",
        hot_in=sets_df,
    )
    return joined_df.select(
        "owner", "size", "parity", coalesce("first_owner", "owner").alias("set_id")
    )


def _lsh_buckets(members_df: DataFrame, num_bands: int, band_size: int) -> DataFrame:
    """Return one row per set and band, where `bucket` is a hash of the set's MinHash values for that band."""

    def hash_band(band: int) -> Column:
        seeds = (
            f"pass * {BANDS_PER_PASS * band_size} + {band * band_size + i}"
            for i in range(band_size)
        )
        return xxhash64(
            *(F.expr(f"min(xxhash64(scrambled ^ ({seed})))") for seed in seeds)
        )

    salt = pmod("scrambled", ceil(col("size") / ITEMS_PER_TASK))
    return (
        repartition_for_fan_out(
            members_df.withColumn("scrambled", xxhash64("item")), "owner", salt
        )
        .withColumn(
            "pass",
            explode(sequence(lit(1), lit(math.ceil(num_bands / BANDS_PER_PASS)))),
        )
        .groupBy("owner", "size", "parity", "pass")
        .agg(array(*map(hash_band, range(BANDS_PER_PASS))).alias("buckets"))
        .select(explode("buckets").alias("bucket"), "owner", "size", "parity")
    )


def _candidate_pairs(buckets_df: DataFrame, threshold: float) -> DataFrame:
    """Return set pairs that share an LSH bucket and could meet the threshold given their sizes and parities."""
    total_size = col("size_a") + col("size_b")
    min_difference = greatest(
        F.expr("bit_count(parity_a ^ parity_b)"), F.abs(col("size_a") - col("size_b"))
    )
    can_meet_threshold = total_size - min_difference >= (
        total_size + min_difference
    ) * Decimal(str(threshold))
    join_sides = (
        buckets_df.toDF("bucket", side, f"size_{side}", f"parity_{side}")
        for side in ("a", "b")
    )
    return (
        fan_out_join(*join_sides, ["bucket"])
        .filter((col("a") < col("b")) & can_meet_threshold)
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _verify_candidates(
    candidates_df: DataFrame, members_df: DataFrame, threshold: float
) -> DataFrame:
    items_a_df = lookup_join(members_df.toDF("a", "item"), candidates_df, "a")
    items_b_df = lookup_join(
        members_df.toDF("b", "item"), candidates_df.select("b"), "b", "left_semi"
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        items_a_df.join(items_b_df.hint("merge"), ["b", "item"])
        .groupBy(*candidates_df.columns)
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= union_size * Decimal(str(threshold)))
        .select("a", "b", "shared", (col("shared") / union_size).alias("similarity"))
    )
