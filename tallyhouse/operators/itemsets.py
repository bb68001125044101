"""Exact level-wise mining of frequent itemsets up to a maximum size (Agrawal and Srikant's Apriori).

MLlib's FP-growth has no itemset size limit, so a few large, similar baskets make it enumerate all their subsets.
Here a *narrow* basket, of bounded size, is collected into an array and exploded into pairs of its frequent items,
which bounds the number of pairs per line. A *wide* basket stays distributed across tasks as plain rows and is
searched for candidates instead. Candidates of three or more items are always generated from the previous level,
never from a basket.

An itemset is a row of `item_1`, `item_2`, ..., in ascending order of support, with its `basket_count`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.bitmaps import bit_mask, bitmap_block_index
from tallyhouse.operators.joins import fan_out_join, lookup_join, materialize_if_large
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.partitions import repartition_for_fan_out
from tallyhouse.sources.scratch import materialize

# Baskets larger than this are never collected into an array.
MAX_NARROW_BASKET_SIZE = 128


def item_columns(size: int) -> list[str]:
    """Return the column names for an itemset of the given size."""
    return [f"item_{position}" for position in range(1, size + 1)]


class Baskets:
    """Baskets prepared for mining. Minimum support is 1 in `support_divisor` baskets, and at least `min_count`."""

    def __init__(
        self,
        rows: DataFrame,
        basket_key: Sequence[str],
        item_column: str,
        support_divisor: int,
        min_count: int,
        max_narrow_size: int = MAX_NARROW_BASKET_SIZE,
    ):
        basket_items = materialize(
            rows.select(*basket_key, col(item_column).alias("item")).distinct()
        )

        # The size stats have one row per large basket and a single row for all others. If any basket is too wide
        # to collect into an array, all large baskets are treated as wide, which makes them faster to search.
        large_key = when(
            col("count") > max_narrow_size // 4, struct(*basket_key)
        ).alias("large")
        sizes = basket_items.groupBy(*basket_key).count()
        size_stats = materialize(
            sizes.groupBy(large_key).agg(
                count("*").alias("baskets"), F.max("count").alias("size")
            )
        )
        self.count, max_basket_size = (
            size_stats.agg(F.sum("baskets"), F.max("size")).fillna(0).first()
        )

        self._needed = max(min_count, -(-self.count // support_divisor))
        self._frequent_items = materialize(
            self._frequent(_sum_basket_counts(_with_unit_count(basket_items), ["item"]))
        )
        basket_items = lookup_join(
            basket_items, self._frequent_items, "item", "left_semi", hot_in=basket_items
        )

        self._wide = None
        if max_basket_size > max_narrow_size:
            wide_baskets = materialize(
                number_rows(
                    size_stats.filter(isnotnull("large")).select("large.*"),
                    "basket_no",
                    basket_key,
                )
            )
            self._wide = _WideBaskets(
                lookup_join(basket_items, wide_baskets, basket_key).select(
                    "basket_no", "item"
                )
            )
            basket_items = lookup_join(
                basket_items, wide_baskets, basket_key, "left_anti"
            )
        self._narrow = _NarrowBaskets(basket_items, basket_key)

    def frequent_pairs(self) -> DataFrame:
        """Return the frequent pairs, with each item's own support count as `count_1` and `count_2`."""
        counts = self._narrow.pair_counts()
        if self._wide:
            counts = self._wide.complete_pair_counts(counts, self._needed)
        return _order_pairs_by_support(self._frequent(counts), self._frequent_items)

    def frequent_sets(self, max_size: int) -> Iterator[tuple[int, DataFrame]]:
        """Yield each size from 2 to `max_size` with its frequent itemsets, stopping once a size has no candidates."""
        itemsets = materialize(self.frequent_pairs().drop("count_1", "count_2"))
        yield 2, itemsets
        for size in range(3, max_size + 1):
            candidates = materialize(
                _generate_candidates(itemsets.drop("basket_count"), size)
            )
            if candidates.isEmpty():
                return
            partial_counts = self._narrow.search(candidates)
            if self._wide:
                partial_counts = partial_counts.unionByName(
                    self._wide.search(candidates)
                )
            itemsets = materialize(
                self._frequent(_sum_basket_counts(partial_counts, item_columns(size)))
            )
            yield size, itemsets

    def _frequent(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("basket_count") >= self._needed)


class _NarrowBaskets:
    """Baskets of bounded size, each stored as one sorted array."""

    def __init__(self, basket_items: DataFrame, basket_key: Sequence[str]):
        item_arrays = basket_items.groupBy(*basket_key).agg(
            sort_array(collect_list("item")).alias("items")
        )
        self._arrays = repartition_for_fan_out(
            materialize(item_arrays.filter(F.size("items") > 1).select("items"))
        )

    def pair_counts(self) -> DataFrame:
        """Count the baskets containing each co-occurring pair `a` < `b`."""
        later_items = F.slice("items", col("place") + 2, F.size("items"))
        exploded = self._arrays.select("items", posexplode("items").alias("place", "a"))
        return _sum_basket_counts(
            _with_unit_count(exploded.select("a", explode(later_items).alias("b"))),
            ["a", "b"],
        )

    def search(self, candidates: DataFrame) -> DataFrame:
        """Return partial support counts, checking each candidate only against baskets containing its rarest item."""
        matches = lookup_join(
            self._arrays.withColumn("item_1", explode("items")), candidates, "item_1"
        )
        for column in candidates.columns[1:]:
            matches = matches.filter(array_contains("items", col(column)))
        return _with_unit_count(matches.select(*candidates.columns))


class _WideBaskets:
    """Baskets of any size, stored as (`basket_no`, `item`) rows and as per-item bitmaps over blocks of baskets."""

    def __init__(self, basket_items: DataFrame):
        self._members = materialize(basket_items)
        blocks = self._members.groupBy(
            bitmap_block_index("basket_no").alias("block"), "item"
        )
        self._bitmaps = materialize(
            blocks.agg(bit_or(bit_mask("basket_no")).alias("holders"))
        )

    def search(self, candidates: DataFrame) -> DataFrame:
        """Return partial support counts for the candidates, using one join per item to intersect their bitmaps."""
        matches = lookup_join(
            repartition_for_fan_out(self._bitmaps).withColumnRenamed("item", "item_1"),
            candidates,
            "item_1",
        )
        for column in candidates.columns[1:]:
            matches = (
                lookup_join(
                    matches,
                    self._bitmaps.toDF("block", column, "_holders"),
                    ["block", column],
                )
                .withColumn("holders", col("holders").bitwiseAND(col("_holders")))
                .filter(col("holders") != 0)
                .drop("_holders")
            )
        return matches.select(
            *candidates.columns, bit_count("holders").alias("basket_count")
        )

    def complete_pair_counts(
        self, narrow_counts: DataFrame, min_count: int
    ) -> DataFrame:
        """Add the wide baskets to the counts of all pairs (`a`, `b`) whose total could reach `min_count`.

        A pair's support in wide baskets is bounded by that of its rarer item. If both items are frequent in the
        wide baskets alone, the bound prunes nothing and the pair is counted there by a self-join. Any other pair
        must also occur in narrow baskets, and is searched for only if its upper bound reaches the threshold.
        """
        item_counts = materialize_if_large(
            _sum_basket_counts(_with_unit_count(self._members), ["item"])
        )
        can_be_frequent = col("basket_count") + col("count_1") >= min_count
        candidates = materialize(
            _order_pairs_by_support(narrow_counts, item_counts).filter(can_be_frequent)
        )
        to_search = candidates.filter(col("count_1").between(1, min_count - 1)).select(
            "item_1", "item_2"
        )

        frequent_items = lookup_join(
            self._members,
            item_counts.filter(col("basket_count") >= min_count),
            "item",
            "left_semi",
        )
        join_sides = (
            frequent_items.withColumnRenamed("item", column)
            for column in item_columns(2)
        )
        wide_pairs = (
            fan_out_join(*join_sides, ["basket_no"])
            .filter(col("item_1") < col("item_2"))
            .drop("basket_no")
        )

        partial_counts = candidates.drop("count_1", "count_2").unionByName(
            self.search(to_search)
        )
        pair_columns = {
            "a": least("item_1", "item_2"),
            "b": greatest("item_1", "item_2"),
        }
        return _sum_basket_counts(
            partial_counts.unionByName(_with_unit_count(wide_pairs)).withColumns(
                pair_columns
            ),
            ["a", "b"],
        )


def _with_unit_count(occurrences: DataFrame) -> DataFrame:
    return occurrences.withColumn("basket_count", lit(1))


def _sum_basket_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    return counts.groupBy(*columns).agg(F.sum("basket_count").alias("basket_count"))


def _order_pairs_by_support(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Convert pairs (`a`, `b`) to `item_1`, `count_1`, `item_2` and `count_2`, rarest first. Missing counts are 0."""
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, item_counts.toDF(side, f"count_{side}"), side, "left"
        )
    item_structs = [
        struct(zeroifnull(f"count_{side}").alias("count"), col(side).alias("item"))
        for side in ("a", "b")
    ]
    ordered = {1: least(*item_structs), 2: greatest(*item_structs)}
    return pairs.select(
        *(
            item[field].alias(f"{field}_{position}")
            for position, item in ordered.items()
            for field in ("item", "count")
        ),
        "basket_count",
    )


def _generate_candidates(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate the candidates of the given size whose subsets of `size - 1` items are all in `itemsets`."""
    columns = item_columns(size)
    first, second, *other_subsets = combinations(columns, size - 1)
    candidates = fan_out_join(
        itemsets.toDF(*first), itemsets.toDF(*second), columns[:-2]
    )
    for subset in other_subsets:
        candidates = lookup_join(
            candidates, itemsets.toDF(*subset), subset, "left_semi"
        )
    return candidates.select(*columns)
