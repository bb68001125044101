"""Mix sources to target weights by sampling whole documents, using subset sum to meet each token budget.

Each source is repeated for as many full epochs as its target allows. The remaining budget is allocated over the
source's document size histogram, which has fewer than sqrt(2 * tokens) rows. Most of it is allocated
proportionally to preserve the source's size distribution, and the remainder by a bounded knapsack. A seeded hash
then determines which documents of each size are sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.running import with_sum_before
from tallyhouse.sources.scratch import materialize

# Number of tokens in each budget reserved for the knapsack step.
KNAPSACK_TOKENS = 2**13


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle` round-robin, in code point order with nulls last."""
    sources = materialize(documents.select("source").distinct()).withColumn(
        "is_null", isnull("source")
    )
    weight_index = (col("place") - 1) % len(weight_cycle)
    weight = get(
        lit([float(weight) for weight in weight_cycle]), weight_index.cast("int")
    )
    return number_rows(sources, "place", ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document (`doc_id`, `source`, `size` in tokens) to include in the mix.

    The total budget is `share` times the input token count, split according to `weights` (`source`, `weight`).
    Each source's `target` is capped at `max_copies` times its `source_size`, and the excess is redistributed to
    the other sources by weight. Copy counts within a source differ by at most one and depend only on the input
    rows and `seed`.

    Every row is returned, and duplicate rows count as separate documents. A null source is treated as a regular
    source, and a missing weight defaults to 0. A null size is treated as 0, and such documents are never sampled.
    Other columns are ignored.
    """
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    doc_sizes = materialize(documents.select("doc_id", _null_safe_source_key(), size))
    histogram = materialize(
        doc_sizes.groupBy("source_key", "size").agg(F.count("*").alias("documents"))
    )
    quotas = materialize(
        _compute_quotas(
            histogram,
            _compute_token_targets(histogram, weights, share, max_copies),
            seed,
        )
    )

    sample_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2**53
    # Rank the n documents of each size in sqrt(n) buckets of about sqrt(n) documents each.
    sample_bucket = floor(sample_key * floor(sqrt("documents")))
    with_quotas = lookup_join(
        doc_sizes, quotas, ["source_key", "size"], hot_in=doc_sizes
    )
    ranked = with_sum_before(
        with_quotas,
        lit(1),
        ["source_key", "size"],
        struct(sample_key, "doc_id"),
        sample_bucket,
    )
    copies = col("epochs") + (col("sum_before") < col("once_more")).cast("long")
    return ranked.select(
        "doc_id",
        "source_key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct so that null sources match each other in a join."""
    return struct("source").alias("source_key")


def _compute_token_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise the tokens per unit weight until uncapped sources absorb the excess."""
    sizes = histogram.groupBy("source_key").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        sizes.join(weights.filter(col("weight") > 0), "source_key", "left").fillna(
            0.0, "weight"
        )
    )

    token_cap = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = token_cap <= level * col("weight")
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, token_cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(token_cap, level * col("weight"))
            ).drop("weight")
        level = next_level


def _compute_quotas(histogram: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute the full `epochs` and the number of documents with an extra copy (`once_more`) per source and size."""

    def compute_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by([("size", "descending")])
        sizes = source["size"].to_numpy()
        doc_counts = source["documents"].to_numpy()
        epochs, remainder = divmod(
            round(source["target"][0].as_py()), max(source["source_size"][0].as_py(), 1)
        )
        extra_counts = np.zeros(len(sizes), np.int64)
        extra_counts[sizes > 0] = fit_budget(
            sizes[sizes > 0], doc_counts[sizes > 0], remainder, seed
        )
        return source.append_column("epochs", [epochs * (sizes > 0)]).append_column(
            "once_more", [extra_counts]
        )

    with_targets = lookup_join(histogram, targets, "source_key")
    schema = StructType(
        [
            *with_targets.schema.toNullable(),
            *StructType.fromDDL("epochs long, once_more long"),
        ]
    )
    return with_targets.groupBy("source_key").applyInArrow(
        compute_source_quotas, schema
    )


def fit_budget(
    sizes: np.ndarray, available: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many `available` documents of each size to select for a token `budget`. Sizes must be descending."""
    remaining = max(budget - KNAPSACK_TOKENS, 0)
    fraction = remaining / max(int(sizes @ available), 1)
    selected = np.zeros(len(sizes), np.int64)
    deficit = 0.0
    for index, (size, count) in enumerate(zip(sizes.tolist(), available.tolist())):
        deficit += fraction * size * count
        selected[index] = quota = max(
            min(round(deficit / size), count, remaining // size), 0
        )
        deficit -= quota * size
        remaining -= quota * size
    return selected + nearest_subset_sum(
        sizes, available - selected, budget - int(sizes @ selected), seed
    )


def nearest_subset_sum(
    sizes: np.ndarray, available: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts per size whose token total is closest to `budget`, preferring the lower total on ties.

    Solves a bounded knapsack by binary splitting: documents of each size are grouped into bundles of 1, 2, 4, ...,
    which can sum to any count. Bundles are shuffled using `seed` to avoid a bias toward short or long documents.
    """
    bundles = []
    for index, (size, count) in enumerate(zip(sizes.tolist(), available.tolist())):
        remaining = min(count, 2 * budget // size)
        bundle_size = 1
        while remaining > 0:
            bundles.append((index, min(bundle_size, remaining)))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    np.random.default_rng(seed).shuffle(bundles)

    reachable = np.arange(2 * budget + 1) == 0
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle_id, (index, count) in enumerate(bundles):
        if reachable[budget]:
            break
        tokens = sizes[index] * count
        new_totals = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_totals], last_bundle[new_totals] = True, bundle_id

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros(len(sizes), np.int64)
    while total:
        index, count = bundles[last_bundle[total]]
        selected[index] += count
        total -= sizes[index] * count
    return selected
