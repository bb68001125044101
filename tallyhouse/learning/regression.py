"""Linear models fitted by MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

# Round coefficients to this many decimal places to mask floating-point noise from the order of task aggregation.
COEFFICIENT_PLACES = 6


def fit_linear_score(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    weight: Column | None = None,
    intercept: bool = True,
) -> Column | None:
    """Fit a lightly regularised GLM and return its linear predictor, or None if all examples have the same label.

    Each iteration aggregates a small matrix in one pass over the data, and a few iterations are enough to converge.
    """
    training_df = examples.select(
        array_to_vector(array(*(feature.cast("double") for feature in features))).alias(
            "features"
        ),
        label.cast("double").alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    ).persist()
    try:
        if not training_df.agg(F.min("label") < F.max("label")).first()[0]:
            return None
        model = GeneralizedLinearRegression(
            family=family,
            weightCol="weight",
            fitIntercept=intercept,
            regParam=1e-3,
            tol=1e-4,
        ).fit(training_df)
    finally:
        training_df.unpersist()
    bias, *coefs = (
        round(float(value), COEFFICIENT_PLACES)
        for value in (model.intercept, *model.coefficients)
    )
    return sum((coef * feature for coef, feature in zip(coefs, features)), lit(bias))
