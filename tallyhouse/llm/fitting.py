"""Utilities for drawing bounded samples and fitting small models on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_HASH_RANGE = 2**53


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest hash of `key`, so the sample is independent of the data layout."""
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    # Pre-filter by hash; otherwise every task would send `max_rows` candidates to the final sort.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` labelled documents, returning `doc_id`, `text` and a boolean `label`.

    Null labels, labels without a document and documents with conflicting labels are dropped. Documents that
    share an id are deduplicated by keeping the text that sorts first.
    """
    label = col(label_col).cast("boolean")
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
    )
    matched_labels = lookup_join(
        consistent_labels.drop("highest"),
        documents.select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    sampled_labels = broadcast(
        sample_by_hash(materialize(matched_labels), "doc_id", max_rows)
    )
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        sampled_labels, "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression by Newton's method with step halving, returning the weights and intercept.

    Returns zeros if the labels contain only one class, since there is nothing to learn.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])
    if labels.all() or not labels.any():
        return weights[:-1], 0.0

    def loss(candidate: np.ndarray) -> float:
        log_odds = design_matrix @ candidate
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + ridge / 2 * candidate @ candidate
        )

    for _ in range(100):
        probs = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - ridge * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights[:-1], float(weights[-1])
