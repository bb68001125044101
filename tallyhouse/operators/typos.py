"""Fuzzy matching of all string pairs at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import fan_out_join, lookup_join
from tallyhouse.sources.scratch import materialize

# Longer strings use wider wildcards rather than more positions, keeping the cost linear in string length.
MAX_WILDCARD_POSITIONS = 64
# With only two positions, sharing half a string, often just a first or last name, would pass the prefilter.
WIDE_WILDCARD_POSITIONS = 3


def one_edit_pairs(
    df: DataFrame, key: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Find key pairs (`a`, `b`) with equal `blocking_keys` whose strings differ by exactly one edit.

    An edit inserts or substitutes one code point. Two such strings match once the differing position is masked
    with a wildcard. Each string is therefore hashed with a wildcard at every position, both at its original
    length and as if it were one character longer, and only strings that share a hash are compared. The cost
    scales with the number of matches rather than the block size.

    A wider wildcard also masks the difference, so a prefilter with a few wide wildcards drops strings that have
    no candidate match without losing any pairs.
    """
    candidate_keys_df = _shared_wildcard_patterns(
        df, key, text_col, blocking_keys, WIDE_WILDCARD_POSITIONS
    ).select(key)
    df = materialize(
        lookup_join(
            df.select(key, *blocking_keys, text_col),
            candidate_keys_df,
            key,
            "left_semi",
        )
    )
    patterns_df = _shared_wildcard_patterns(
        df, key, text_col, blocking_keys, MAX_WILDCARD_POSITIONS
    )
    original_length_df = patterns_df.filter("_as_it_is").select(
        "_pattern", col(key).alias("a")
    )
    candidates_df = (
        fan_out_join(
            original_length_df,
            patterns_df.select("_pattern", col(key).alias("b")),
            ["_pattern"],
        )
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    for side in ("a", "b"):
        lookup_df = df.select(
            col(key).alias(side),
            struct(*blocking_keys).alias(f"_group_{side}"),
            col(text_col).alias(f"_text_{side}"),
        )
        candidates_df = lookup_join(candidates_df, lookup_df, side)
    is_match = (col("_group_a") == col("_group_b")) & (
        levenshtein("_text_a", "_text_b", 1) == 1
    )
    return candidates_df.filter(is_match).select("a", "b")


def _shared_wildcard_patterns(
    df: DataFrame,
    key: str,
    text_col: str,
    blocking_keys: Sequence[str],
    max_positions: int,
) -> DataFrame:
    """Mask each string at up to `max_positions` positions and return each shared `_pattern` with its rows' `key`."""
    length = col("_length")
    start = col("_start")
    width = col("_width")
    prefix = left(text_col, start)
    suffix = right(text_col, greatest(length - start - width, lit(0)))
    patterns_df = (
        df.withColumn(
            "_length", explode(array(F.length(text_col), F.length(text_col) + 1))
        )
        .filter(length > 0)
        .withColumn("_width", ceil(length / max_positions).cast("int"))
        .withColumn("_start", explode(sequence(lit(0), length - 1, width)))
        .select(
            xxhash64(*blocking_keys, length, start, prefix, suffix).alias("_pattern"),
            key,
            (length == F.length(text_col)).alias("_as_it_is"),
        )
    )
    # Nearly all patterns are unique to one string. Filtering them out by count is cheaper than a self-join.
    repeated_df = materialize(
        patterns_df.groupBy("_pattern").count().filter(col("count") > 1)
    )
    return materialize(lookup_join(patterns_df, repeated_df, "_pattern", "left_semi"))
