"""Skew-resistant joins for data where a single key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.operators.partitions import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    fits_one_task,
    get_shuffle_partitions,
    repartition_for_fan_out,
)
from tallyhouse.sources.scratch import materialize

# Hot key detection samples this fraction of rows from files totalling about this many bytes. Only the hottest keys
# are salted; Spark's skew join handling covers the rest.
HOT_KEY_SAMPLE = 0.001
HOT_KEY_SAMPLE_BYTES = 2**33
MAX_SALTED_KEYS = 64
# Keys worth broadcasting far outnumber hot keys, so finding them requires a larger sample fraction.
COMMON_KEY_SAMPLE = 0.05
# Estimated size of a broadcast string value, matching Spark's planner. The actual size is checked afterwards.
TEXT_BYTES = 20


def materialize_if_large(summary_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table so that join planning uses the aggregate's actual size."""
    return summary_df if fits_broadcast(summary_df) else materialize(summary_df)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per key.

    A lookup within the broadcast threshold is broadcast to avoid shuffling `rows`. Otherwise a shuffle join is
    used, with two skew mitigations:

    - Hot keys found in a sample of `hot_in`, a scan such as the source table of `rows`, are salted. Their rows
      are spread across tasks in proportion to key frequency, and their lookup rows are replicated to each task.
    - Adaptive query execution (AQE) splits any remaining skewed partitions. AQE skips a join that shares its
      shuffle with an aggregation on the same key, so an extra join column forces a separate shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)

    # Equal values of different types hash differently, so cast both sides to the same type before hashing.
    key_hash = F.hash(
        *(col(key).try_cast(rows.schema[key].dataType) for key in join_keys)
    ).cast("long")
    rows, lookup = rows.withColumn("_route", key_hash), lookup.withColumn(
        "_route", key_hash
    )
    if hot_in is not None and (hot_keys := tasks_per_hot_key(hot_in, key_hash)):
        num_salts = expr(
            f"CASE _route {' '.join(f'WHEN {key} THEN {count}' for key, count in hot_keys.items())} ELSE 1 END"
        )
        # Salt by partition ID, which is stable across task retries. A random salt could reroute a row on retry.
        rows = rows.withColumn(
            "_route", col("_route") + spark_partition_id() % num_salts
        )
        lookup = lookup.withColumn(
            "_route", explode(sequence("_route", col("_route") + num_salts - 1))
        )
    return rows.join(lookup, [*join_keys, "_route"], how).drop("_route")


def split_lookup_join(
    scan_df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left `lookup_join` that avoids shuffling most of a large scan, even with a large lookup.

    Lookup rows for the scan's most frequent keys are broadcast, up to the broadcast threshold, and only rows
    with other keys are shuffled. The scan is then read twice, plus once for `keys_to_broadcast` unless `keys_df`
    is provided. The broadcast keys only determine each row's join strategy and do not affect the result.
    """
    keys_df = keys_to_broadcast(scan_df, lookup, key) if keys_df is None else keys_df
    if keys_df is not None:
        broadcast_df = materialize(lookup.join(keys_df, key, "left_semi"))
        if fits_broadcast(broadcast_df):
            unmatched_df = lookup_join(
                scan_df, broadcast_df.select(key), key, "left_anti"
            )
            return lookup_join(scan_df, broadcast_df, key).unionByName(
                lookup_join(unmatched_df, lookup, key, how)
            )
    return lookup_join(scan_df, lookup, key, how, hot_in=scan_df)


def keys_to_broadcast(
    scan_df: DataFrame, lookup: DataFrame, key: str
) -> DataFrame | None:
    """Return the keys that `split_lookup_join` should broadcast, or None if the join is not worth splitting."""
    max_keys = get_broadcast_threshold(lookup) // sum(
        TEXT_BYTES if dtype == "string" else 8 for _, dtype in lookup.dtypes
    )
    # Strings are dictionary-encoded in files but repeated per row in a shuffle, so splitting pays off at smaller sizes.
    is_small = (
        fits_broadcast if dict(scan_df.dtypes)[key] == "string" else fits_one_task
    )
    if max_keys > 0 and not fits_broadcast(lookup) and not is_small(scan_df):
        return _most_frequent_keys(scan_df, key, max_keys)
    return None


def _most_frequent_keys(scan_df: DataFrame, key: str, most: int) -> DataFrame:
    """Return up to `most` keys strictly more frequent in a sample than the rest, collecting only a histogram."""
    sample_df = _sample_files(scan_df).select(key).sample(COMMON_KEY_SAMPLE, seed=0)
    counts_df = materialize(sample_df.groupBy(key).agg(F.count("*").alias("_rows")))
    histogram = dict(sorted(counts_df.groupBy("_rows").count().collect(), reverse=True))
    excluded_freqs = (
        freq
        for freq, num_keys in zip(histogram, accumulate(histogram.values()))
        if num_keys > most
    )
    return counts_df.filter(col("_rows") > next(excluded_freqs, 0)).select(key)


def _sample_files(scan_df: DataFrame) -> DataFrame:
    """Restrict a scan to a sample of its files without opening the rest. Non-file sources are returned unchanged."""
    sample_modulus = (
        min(estimate_size_bytes(scan_df) // HOT_KEY_SAMPLE_BYTES, 2**62) + 1
    )
    try:
        return scan_df.filter(
            xxhash64(scan_df.metadataColumn("_metadata")["file_path"]) % sample_modulus
            == 0
        )
    except AnalysisException:
        return scan_df


def tasks_per_hot_key(scan_df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each key hash with more sampled rows than the per-task average to the number of tasks it needs."""
    if fits_one_task(scan_df):
        return {}
    hashes_df = _sample_files(scan_df).select(key_hash.alias("_route"))
    counts_df = hashes_df.sample(HOT_KEY_SAMPLE, seed=0).rollup("_route").count()
    top_counts = dict(
        counts_df.orderBy(desc("count"), "_route").take(MAX_SALTED_KEYS + 1)
    )
    rows_per_task = max(top_counts.pop(None, 0) / get_shuffle_partitions(hashes_df), 2)
    return {
        key: math.ceil(2 * count / rows_per_task)
        for key, count in top_counts.items()
        if count > rows_per_task
    }


def fan_out_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], rows_per_tile: int = 256
) -> DataFrame:
    """Run a salted many-to-many inner join. Each side is read more than once.

    AQE cannot detect skew in a join's output. Each hot key's left rows are therefore salted into buckets (tiles)
    of about `rows_per_tile` rows, and its right rows are replicated to each. Every pair is emitted exactly once.
    """
    num_salts = ceil(F.count("*") / rows_per_tile).alias("_tiles")
    hot_keys_df = left_df.groupBy(*on).agg(num_salts).filter(col("_tiles") > 1)
    if hot_keys_df.isEmpty():
        return left_df.join(right_df.hint("merge"), list(on))
    hot_keys_df = materialize(hot_keys_df)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_counts_df = lookup_join(df, hot_keys_df, on, "left").fillna(1, "_tiles")
        return repartition_for_fan_out(
            with_counts_df.withColumn("_tile", salt).drop("_tiles"), *on, "_tile"
        )

    salted_df = salt_and_repartition(
        left_df, pmod(xxhash64(*left_df.columns), "_tiles")
    )
    replicated_df = salt_and_repartition(
        right_df, explode(sequence(lit(0), col("_tiles") - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_tile"]).drop("_tile")


def expand_group_pairs(
    group_pairs_df: DataFrame, membership_df: DataFrame
) -> DataFrame:
    """Expand group pairs (`a`, `b`) into member pairs with `a` < `b`, preserving the other columns.

    `membership_df` has two columns: group and member. A group paired with itself yields each member pair once.
    """
    expanded_a_df = materialize(
        fan_out_join(materialize(group_pairs_df), membership_df.toDF("a", "_a"), ["a"])
    )
    return (
        fan_out_join(expanded_a_df, membership_df.toDF("b", "_b"), ["b"])
        .filter((col("a") != col("b")) | (col("_a") < col("_b")))
        .withColumns({"a": least("_a", "_b"), "b": greatest("_a", "_b")})
        .select(*group_pairs_df.columns)
    )
