"""Document quality classifier with site-level priors estimated by hierarchical empirical Bayes.

A text classifier predicts the probability that each document is good. Each path's mean probability is modelled as
varying around its host's mean, and each host's around the corpus mean. The variances are estimated from all
documents by the method of moments, and control how far sparse paths shrink towards their host and sparse hosts
towards the corpus (Jewell, "The use of collateral data in credibility theory", 1975). A low-confidence classifier
pulls all mean probabilities together, so they are rescaled to estimate the fraction of good documents (Bella et al.,
"Quantification via Probability Estimators", 2010). The fraction for a document's path replaces the classifier's prior.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    var_pop,
)

from tallyhouse.llm.fitting import fit_logistic
from tallyhouse.llm.text_statistics import (
    collect_labelled_features,
    build_quality_features,
    text_statistics,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# Clip site priors away from 0 and 1 so that a document's own text can always outweigh them.
PRIOR_MARGIN = 0.01

_MIN_VARIANCE = 1e-9


@dataclass(frozen=True)
class TextClassifier:
    """Linear model over log-transformed features that predicts the log-likelihood ratio that a text is good."""

    weights: dict[str, float]
    intercept: float
    prior_log_odds: float

    def evidence(self, counts: Column) -> Column:
        """Return the log-likelihood ratio that a text is good, given its `text_statistics`."""
        features = build_quality_features(counts)
        return sum(
            (weight * log1p(features[name]) for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def train_text_classifier(
    documents: DataFrame, labels: DataFrame, max_rows: int = 10_000
) -> TextClassifier:
    """Fit on at most `max_rows` documents with a `quality` label. If either class is missing, all evidence is zero."""
    features, is_good = collect_labelled_features(documents, labels, max_rows)
    if is_good.all() or not is_good.any():
        return TextClassifier({}, 0.0, 0.0)
    log_features = np.log1p(np.column_stack(list(features.values())))
    mean = log_features.mean(axis=0)
    std = np.maximum(log_features.std(axis=0), 0.01)
    weights, intercept = fit_logistic((log_features - mean) / std, is_good, ridge=1.0)
    weights /= std
    prior = math.log(is_good.sum() / (~is_good).sum())
    return TextClassifier(
        dict(zip(features, weights.tolist())),
        float(intercept - weights @ mean - prior),
        prior,
    )


def score_with_sites(
    documents: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Classify each document's full text and combine the result with its site prior (see `apply_site_priors`).

    Null text is treated as empty. Other columns are ignored.
    """
    stats_df = documents.select(
        "doc_id",
        host.alias("host"),
        path.alias("path"),
        text_statistics("text").alias("n"),
    )
    evidence = classifier.evidence(col("n")).alias("evidence")
    return apply_site_priors(
        stats_df.select("doc_id", "host", "path", evidence), classifier.prior_log_odds
    )


def apply_site_priors(documents: DataFrame, prior_log_odds: float) -> DataFrame:
    """Add these columns to rows of `doc_id`, `host`, `path` and `evidence` (any classifier's log-likelihood ratio):

    - `text_score`: the probability that the document is good, given its evidence and `prior_log_odds`.
    - `host_quality`: the posterior fraction of good documents on its host.
    - `site_prior`: the leave-one-out estimate of that fraction for its path, so the document is not counted twice.
    - `score`: the probability that the document is good, given its evidence and `site_prior`.

    Every row is counted and returned, including duplicates. A null host or path forms its own group, and null
    evidence is treated as zero. Site statistics are partially aggregated in each task before the shuffle.
    """
    evidence = coalesce("evidence", lit(0.0))
    # Wrap the join keys in structs to make them null-safe: structs containing nulls compare equal.
    join_keys = struct("host").alias("host_key"), struct("host", "path").alias(
        "path_key"
    )
    text_score = _to_probability(evidence + prior_log_odds).alias("text_score")
    scored_df = materialize(
        documents.select("doc_id", *join_keys, evidence.alias("evidence"), text_score)
    )
    moments = (
        F.count("*").alias("n"),
        avg("text_score").alias("mean"),
        var_pop("text_score").alias("variance"),
    )
    path_stats = materialize(scored_df.groupBy("host_key", "path_key").agg(*moments))
    within_path_var, between_path_var = _estimate_path_variances(path_stats)
    global_mean, confidence = _estimate_classifier_confidence(path_stats)

    def compute_precision(num_docs: Column) -> Column:
        """Return the inverse variance of a path's mean over `num_docs` documents as an estimate of the host mean."""
        return num_docs / (num_docs * between_path_var + within_path_var)

    weight = compute_precision(col("n"))
    totals = F.sum(weight).alias("weight"), F.sum(weight * col("mean")).alias(
        "weighted"
    )
    host_stats = materialize(path_stats.groupBy("host_key").agg(*totals))
    corpus_mean, between_host_var = _estimate_host_prior(host_stats)

    def compute_host_posterior(total_weight: Column, weighted_sum: Column) -> Column:
        return (corpus_mean + between_host_var * weighted_sum) / (
            1 + between_host_var * total_weight
        )

    def to_good_fraction(mean_probability: Column) -> Column:
        fraction = global_mean + (mean_probability - global_mean) / confidence
        return greatest(least(fraction, lit(1 - PRIOR_MARGIN)), lit(PRIOR_MARGIN))

    num_peers = col("n") - 1
    peer_mean = (col("n") * col("mean") - col("text_score")) / greatest(
        num_peers, lit(1)
    )
    host_prior = compute_host_posterior(
        col("weight") - weight + compute_precision(num_peers),
        col("weighted")
        - weight * col("mean")
        + compute_precision(num_peers) * peer_mean,
    )
    site_prior = host_prior + between_path_var * compute_precision(num_peers) * (
        peer_mean - host_prior
    )
    site_stats = materialize(
        lookup_join(path_stats, host_stats, "host_key").drop("host_key")
    )
    return (
        lookup_join(scored_df, site_stats, "path_key", hot_in=scored_df)
        .withColumn(
            "host_quality",
            to_good_fraction(compute_host_posterior(col("weight"), col("weighted"))),
        )
        .withColumn("site_prior", to_good_fraction(site_prior))
        .withColumn(
            "score",
            _to_probability(
                col("evidence") + log(col("site_prior") / (1 - col("site_prior")))
            ),
        )
        .select(
            "doc_id",
            "path_key.*",
            "evidence",
            "text_score",
            "host_quality",
            "site_prior",
            "score",
        )
    )


def _to_probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _collect_sums(df: DataFrame, *columns: Column) -> tuple[float, ...]:
    return tuple(total or 0.0 for total in df.agg(*map(F.sum, columns)).first())


def _excess_variance(excess: float, weight: float) -> float:
    return max(excess, 0.0) / weight if weight > 1e-6 else 0.0


def _estimate_classifier_confidence(path_stats: DataFrame) -> tuple[float, float]:
    """Return the global mean score and the ratio of the score variance to that of a fully confident classifier."""
    n, mean = col("n"), col("mean")
    count, score_sum, score_sq_sum = _collect_sums(
        path_stats, n, n * mean, n * (col("variance") + mean**2)
    )
    global_mean = score_sum / max(count, 1)
    variance = score_sq_sum / max(count, 1) - global_mean**2
    return global_mean, (
        variance / (global_mean * (1 - global_mean))
        if variance > _MIN_VARIANCE
        else 1.0
    )


def _estimate_path_variances(path_stats: DataFrame) -> tuple[float, float]:
    """Estimate the within-path variance and the variance between paths of the same host, using nested ANOVA."""
    n, mean = col("n"), col("mean")
    per_host = path_stats.groupBy("host_key").agg(
        F.sum(n * col("variance")).alias("squares_within"),
        F.sum(n - 1).alias("freedom_within"),
        (F.sum(n * mean**2) - F.sum(n * mean) ** 2 / F.sum(n)).alias("squares_between"),
        (F.count("*") - 1).alias("freedom_between"),
        (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("weight"),
    )
    ss_within, dof_within, ss_between, dof_between, weight = _collect_sums(
        per_host, *map(col, per_host.columns[1:])
    )
    # With one document per path the two components are not identifiable, so treat all variance as within-path.
    within_path_var = max(
        ss_within / dof_within if dof_within else ss_between / max(dof_between, 1),
        _MIN_VARIANCE,
    )
    return within_path_var, _excess_variance(
        ss_between - within_path_var * dof_between, weight
    )


def _estimate_host_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean and variance of true host quality (DerSimonian and Laird, 1986)."""
    weight = col("weight")
    mean = col("weighted") / col("weight")
    count, sum_w, sum_w2, sum_wx, sum_wx2 = _collect_sums(
        host_stats, lit(1), weight, weight**2, weight * mean, weight * mean**2
    )
    if count < 2:
        return sum_wx / sum_w if count else 0.5, 0.0
    variance = _excess_variance(
        sum_wx2 - sum_wx**2 / sum_w - (count - 1), sum_w - sum_w2 / sum_w
    )
    credibility = weight / (1 + variance * weight)
    weighted_sum, total_credibility = _collect_sums(
        host_stats, credibility * mean, credibility
    )
    return weighted_sum / total_credibility, variance
