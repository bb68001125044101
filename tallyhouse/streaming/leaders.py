"""Maintain the exact top customers per quarter without ranking every customer in each batch.

Running totals are tracked only for each quarter's top candidates. All other customers share one upper bound on
revenue, `ceiling`, which each batch increases by the largest gain among them. A quarter is fully recomputed only
when that bound no longer rules out an untracked customer reaching the top ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from tallyhouse.functions.money import round_amount
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.reports import (
    CUSTOMER_QUARTER_KEY,
    QUARTER_KEY,
    quarter_filter,
    quarterly_top_customers,
    format_quarterly_totals,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft

# State tables: all increments to customers' quarterly totals, candidate totals, and per-quarter upper bounds.
INCREMENTS_TABLE = "live_quarter_increments"
FRONT_RUNNERS_TABLE = "live_front_runners"
CEILINGS_TABLE = "live_quarter_ceilings"
FRONT_RUNNERS_PER_PLACE = 100


def update_top_customers(txn: Draft, increments: DataFrame, places: int) -> DataFrame:
    """Apply one `line_count` and `revenue` increment per customer and quarter; return all quarters' top customers."""
    increments = txn.append(INCREMENTS_TABLE, increments, QUARTER_KEY)
    txn.create(FRONT_RUNNERS_TABLE, _sum_by_customer_quarter(increments).schema)
    txn.create(CEILINGS_TABLE, _get_revenue_ceilings(increments).schema)

    candidates = txn.read(FRONT_RUNNERS_TABLE)
    candidate_increments, other_increments = (
        lookup_join(
            increments,
            candidates.select(*CUSTOMER_QUARTER_KEY),
            CUSTOMER_QUARTER_KEY,
            how,
        )
        for how in ("left_semi", "left_anti")
    )
    grouped_ceilings = (
        txn.read(CEILINGS_TABLE)
        .unionByName(_get_revenue_ceilings(other_increments))
        .groupBy(*QUARTER_KEY)
    )
    ceilings = txn.replace(
        CEILINGS_TABLE, grouped_ceilings.agg(F.sum("ceiling").alias("ceiling"))
    )
    candidates = txn.replace(
        FRONT_RUNNERS_TABLE,
        _sum_by_customer_quarter(candidates.unionByName(candidate_increments)),
    )

    unresolved_quarters = materialize(
        _find_unresolved_quarters(candidates, ceilings, places)
    )
    if not unresolved_quarters.isEmpty():
        is_unresolved = quarter_filter(unresolved_quarters)
        totals = _filter_positive_line_counts(
            _sum_by_customer_quarter(txn.read(INCREMENTS_TABLE).filter(is_unresolved))
        )
        rounded_totals = totals.withColumn("rounded", round_amount("revenue"))
        top_totals = top_n_per_group(
            rounded_totals,
            QUARTER_KEY,
            "rounded",
            FRONT_RUNNERS_PER_PLACE * places,
            "rank",
        )
        candidates = txn.replace(
            FRONT_RUNNERS_TABLE,
            candidates.filter(~is_unresolved).union(
                top_totals.select(*candidates.columns)
            ),
        )
        other_totals = lookup_join(
            totals,
            candidates.select(*CUSTOMER_QUARTER_KEY),
            CUSTOMER_QUARTER_KEY,
            "left_anti",
        )
        reset_ceilings = ceilings.withColumn(
            "ceiling", when(is_unresolved, 0).otherwise(col("ceiling"))
        )
        regrouped_ceilings = reset_ceilings.unionByName(
            _get_revenue_ceilings(other_totals)
        ).groupBy(*QUARTER_KEY)
        txn.replace(
            CEILINGS_TABLE, regrouped_ceilings.agg(F.max("ceiling").alias("ceiling"))
        )
    return quarterly_top_customers(
        format_quarterly_totals(_filter_positive_line_counts(candidates)), places
    )


def _sum_by_customer_quarter(increments: DataFrame) -> DataFrame:
    return increments.groupBy(*CUSTOMER_QUARTER_KEY).agg(
        *(F.sum(name).alias(name) for name in ("line_count", "revenue"))
    )


def _filter_positive_line_counts(totals: DataFrame) -> DataFrame:
    return totals.filter(col("line_count") > 0)


def _get_revenue_ceilings(totals: DataFrame) -> DataFrame:
    """Return each quarter's maximum revenue as `ceiling`, floored at zero to cover customers with no rows."""
    return totals.groupBy(*QUARTER_KEY).agg(
        greatest(F.max("revenue"), lit(0)).alias("ceiling")
    )


def _find_unresolved_quarters(
    candidates: DataFrame, ceilings: DataFrame, places: int
) -> DataFrame:
    """Return the quarters in which fewer than `places` candidates exceed the upper bound for all other customers."""
    count_above_ceiling = count_if(
        round_amount("revenue") > round_amount("ceiling")
    ).alias("ahead")
    by_quarter = ceilings.join(
        _filter_positive_line_counts(candidates), list(QUARTER_KEY), "left"
    ).groupBy(*QUARTER_KEY)
    return by_quarter.agg(count_above_ceiling).filter(col("ahead") < places)
