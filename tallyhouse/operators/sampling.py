"""Exact-size stratified sampling without sorting entire strata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    log2,
    shiftrightunsigned,
    signum,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_SAMPLE_HASH_BITS = 62


def stratified_sample(
    df: DataFrame, key: str, stratum_col: str, one_in_n: int, min_rows: int, seed: int
) -> DataFrame:
    """Sample 1 / `one_in_n` of each stratum, rounded up, with at least `min_rows` rows where available.

    Adds `weight`, the number of stratum rows that each sampled row represents. Null is its own stratum.

    Each row's unique `key` is hashed with the seed and the lowest hashes are selected, so the sample does not
    depend on the storage layout. Hashes are counted in at most 125 bands that narrow towards the expected
    cutoff. Bands below the actual cutoff are selected in full, and only the band containing it is ranked. That
    band's row count is on the order of the square root of the sample size.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), key), 64 - _SAMPLE_HASH_BITS)
    cutoff_offset = col("_ticket") - 2**_SAMPLE_HASH_BITS // one_in_n
    band = signum(cutoff_offset) * ceil(log2(F.abs(cutoff_offset) + 1))
    # Wrap the stratum in a struct for a null-safe join: unlike nulls, structs containing null compare equal.
    banded_df = df.withColumn("_ticket", row_hash).withColumns(
        {"_stratum": struct(stratum_col), "_band": band.cast("int")}
    )

    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("_rows").over(stratum_window)
    sample_size = least(
        stratum_size, greatest(ceil(stratum_size / one_in_n), lit(min_rows))
    )
    rows_in_lower_bands = F.sum("_rows").over(stratum_window.orderBy("_band")) - col(
        "_rows"
    )
    quotas_df = materialize(
        banded_df.groupBy("_stratum", "_band")
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "_quota": sample_size - rows_in_lower_bands,
                "weight": stratum_size / sample_size,
            }
        )
        .filter(col("_quota") > 0)
    )

    full_band_row_key = when(col("_quota") >= col("_rows"), col(key))
    row_number = F.row_number().over(
        Window.partitionBy("_stratum", "_band", full_band_row_key).orderBy(
            "_ticket", key
        )
    )
    return (
        lookup_join(banded_df, quotas_df, ["_stratum", "_band"])
        .withColumn("_place", row_number)
        .filter(col("_place") <= col("_quota"))
        .select(*df.columns, "weight")
    )
