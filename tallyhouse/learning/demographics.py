"""Estimates of customer age, household size and income from purchase history.

Fits ridge regressions on each customer's price level and share of order lines per category and quantity bin.
Customers are hashed into folds by ID and scored out of fold, so their own labels never leak into their estimates.
A single pass accumulates the normal equations for all folds and targets; only those are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    element_at,
    get,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    rint,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.analysis.customers import BIRTH_YEARS, INCOME_BANDS, clean_profiles
from tallyhouse.model import SalesModel
from tallyhouse.schema import CUSTOMER_PROFILE, PRODUCT
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Warehouse

ESTIMATES_TABLE = "customer_profile_estimates"
COMPLETED_TABLE = "completed_customer_profile"

PROFILE_ATTRIBUTES = ("birth_year", "household_size", "income_band")
FOLDS = 10
# The categories with the most products get one feature each; the rest share one.
MAX_CATEGORIES = 64
# Inclusive lower bound of each quantity bin.
QUANTITY_BINS = (1, 2, 3, 4, 6, 9, 13)
# Household size is capped at this value in training so that a data entry error cannot dominate the coefficients.
MAX_HOUSEHOLD_SIZE = 20

# Pseudocount added to each customer's line count when computing shares, shrinking short histories towards the mean.
_PRIOR_LINES = 3
_RIDGE_PENALTY = 0.3
# Default prediction for each target (birth year, household size and each income band) when it has no labels.
_FALLBACKS = (sum(BIRTH_YEARS) / 2, 1, *(band == "middle" for band in INCOME_BANDS))
_NUM_TARGETS = len(_FALLBACKS)
# Features are quantized to this step so that sums over billions of customers are exact in any order.
_FEATURE_STEP = 2**-10


def estimate_profiles(model: SalesModel) -> DataFrame:
    """Return each customer's valid self-reported `PROFILE_ATTRIBUTES`, each with a non-null, in-range `_estimate`.

    Customers without purchases get the typical values for that group.
    """
    customers = materialize(_build_customer_features(model))
    num_features = len(first_row.features) if (first_row := customers.first()) else 1
    weights = _fit_out_of_fold_weights(customers, num_features)

    @arrow_udf("array<double>")
    def score(folds: pa.Array, features: pa.Array) -> pa.Array:
        scores = (
            weights[folds.to_numpy()] * _to_matrix(features, num_features)[:, None, :]
        ).sum(axis=2)
        return pa.ListArray.from_arrays(
            np.arange(len(folds) + 1) * _NUM_TARGETS, scores.ravel()
        )

    band_scores = F.slice("scores", 3, len(INCOME_BANDS))
    best_band_position = array_position(band_scores, array_max(band_scores)).cast("int")
    min_birth_year, max_birth_year = map(lit, BIRTH_YEARS)
    return customers.withColumn("scores", score("fold", "features")).select(
        "customer_id",
        *PROFILE_ATTRIBUTES,
        least(greatest(get("scores", 0), min_birth_year), max_birth_year).alias(
            "birth_year_estimate"
        ),
        greatest(get("scores", 1), lit(1.0)).alias("household_size_estimate"),
        element_at(lit(list(INCOME_BANDS)), best_band_position).alias(
            "income_band_estimate"
        ),
    )


def impute_profiles(estimates: DataFrame) -> DataFrame:
    """Fill missing profile attributes with their estimates, flagging imputed values in `<attribute>_is_estimate`."""
    fill_values = {
        name: F.round(f"{name}_estimate").cast("int")
        for name in ("birth_year", "household_size")
    }
    fill_values["income_band"] = col("income_band_estimate")
    return estimates.select(
        "customer_id",
        *(coalesce(name, fill_values[name]).alias(name) for name in PROFILE_ATTRIBUTES),
        *(isnull(name).alias(f"{name}_is_estimate") for name in PROFILE_ATTRIBUTES),
    )


def store_completed_profiles(model: SalesModel, warehouse: Warehouse) -> None:
    """Overwrite the estimates and completed profiles tables in a single commit."""
    with scratch_scope(warehouse.spark), warehouse.commit() as transaction:
        estimates = transaction.replace(ESTIMATES_TABLE, estimate_profiles(model))
        transaction.replace(COMPLETED_TABLE, impute_profiles(estimates))


def _build_line_features(products: DataFrame) -> list[Column]:
    """Build the line-level features that are averaged per customer. Each ranges from 0 to about 1."""
    top_categories = (
        products.groupBy("category_id")
        .count()
        .orderBy(desc("count"), "category_id")
        .take(MAX_CATEGORIES)
    )
    category_flags = [col("category_id") == row.category_id for row in top_categories]
    quantity_flags = [
        col("quantity_ordered").between(low, high - 1)
        for low, high in pairwise(QUANTITY_BINS)
    ]
    price_level = _quantize(log1p(greatest("unit_price", lit(0))) / 8)
    return [
        lit(1),
        price_level,
        *(flag.cast("int") for flag in category_flags + quantity_flags),
    ]


def _quantize(value: Column) -> Column:
    return rint(value / _FEATURE_STEP) * _FEATURE_STEP


def _build_customer_features(model: SalesModel) -> DataFrame:
    """Return each customer's `fold`, `features` and `PROFILE_ATTRIBUTES`. The first feature is the intercept term."""
    purchases = model.lines.filter(col("quantity_ordered") > 0)
    enriched_purchases = model.follow(
        purchases, PRODUCT, "category_id", "unit_price", hot_in=model.lines
    )
    line_features = {
        f"mean_{index}": feature
        for index, feature in enumerate(_build_line_features(model.products))
    }
    smoothed_count = count("*") + _PRIOR_LINES
    means = (
        _quantize(F.sum(feature) / smoothed_count).alias(name)
        for name, feature in line_features.items()
    )
    fold = pmod(xxhash64("customer_id"), lit(FOLDS))
    features = array(lit(1.0), *map(zeroifnull, line_features))
    return (
        model.customers.select("customer_id")
        .join(
            enriched_purchases.groupBy("customer_id").agg(*means), "customer_id", "left"
        )
        .join(clean_profiles(model.table(CUSTOMER_PROFILE)), "customer_id", "left")
        .select(
            "customer_id",
            fold.alias("fold"),
            features.alias("features"),
            *PROFILE_ATTRIBUTES,
        )
    )


def _to_matrix(list_array: pa.Array, num_columns: int) -> np.ndarray:
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_columns)


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of the normal equations (X^T X and X^T y) for each fold and target."""
    sums = np.zeros(shape)
    for batch in batches:
        folds = batch["fold"].to_numpy()
        features = _to_matrix(batch["features"], shape[2])
        labels = _to_matrix(batch["labels"], _NUM_TARGETS)
        for fold, target in np.ndindex(shape[:2]):
            mask = (folds == fold) & ~np.isnan(labels[:, target])
            sums[fold, target] += features[mask].T @ np.column_stack(
                [features[mask], labels[mask, target]]
            )
    yield pa.record_batch({"cell": np.flatnonzero(sums), "part": sums[sums != 0]})


def _fit_out_of_fold_weights(customers: DataFrame, num_features: int) -> np.ndarray:
    """Fit ridge weights indexed by fold, target and feature, training each fold's weights on the other folds only."""
    size = col("household_size")
    capped_size = when(size > MAX_HOUSEHOLD_SIZE, MAX_HOUSEHOLD_SIZE).otherwise(size)
    band_flags = ((col("income_band") == band).cast("int") for band in INCOME_BANDS)
    labels = array("birth_year", capped_size, *band_flags).cast("array<double>")
    equations = np.zeros((FOLDS, _NUM_TARGETS, num_features, num_features + 1))
    sums = (
        customers.select("fold", "features", labels.alias("labels"))
        .mapInArrow(
            partial(_accumulate_normal_equations, shape=equations.shape),
            "cell long, part double",
        )
        .groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
    )
    equations.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()

    weights = np.zeros(equations.shape[:3])
    penalty = np.diag([0] + [_RIDGE_PENALTY] * (num_features - 1))
    for fold in range(FOLDS):
        for target, train_equations in enumerate(
            np.delete(equations, fold, axis=0).sum(axis=0)
        ):
            if train_equations[0, 0]:
                weights[fold, target] = np.linalg.solve(
                    train_equations[:, :-1] + penalty, train_equations[:, -1]
                )
            else:
                weights[fold, target, 0] = _FALLBACKS[target]
    return weights
