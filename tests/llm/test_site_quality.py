"""Tests for hierarchical site priors on simulated sites with known ground truth."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.site_quality import (
    score_with_sites,
    train_text_classifier,
    apply_site_priors,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)
from tests.support import create_df, collect_sorted_rows

EVIDENCE_SCHEMA = "doc_id long, host string, path string, evidence double"


def collect_site_scores(spark, rows: list[tuple]) -> list:
    evidence_df = create_df(
        spark, EVIDENCE_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    return sorted(
        apply_site_priors(
            add_conflicting_columns(evidence_df), prior_log_odds=0.0
        ).collect()
    )


def test_site_priors_improve_weak_classifier_accuracy(spark):
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, (30, 1)) + rng.normal(0, 1.5, (30, 4))
    hosts = rng.integers(30, size=6000)
    paths = rng.integers(4, size=6000)
    is_high_quality = rng.random(6000) < 1 / (1 + np.exp(-log_odds[hosts, paths]))
    evidence = rng.normal(np.where(is_high_quality, 1.125, -1.125), 1.5)
    scored_rows = collect_site_scores(
        spark, list(zip(map(str, hosts), map(str, paths), evidence.tolist()))
    )

    def compute_error_rate(column):
        return np.mean(
            (np.array([row[column] for row in scored_rows]) >= 0.5) != is_high_quality
        )

    assert compute_error_rate("score") < 0.8 * compute_error_rate("text_score")


def test_sparse_site_priors_shrink_towards_parent_level(spark):
    def build_site_rows(host, path, num_good, num_bad):
        return [(host, path, 4.0)] * num_good + [(host, path, -4.0)] * num_bad

    rows = [
        row
        for path, num_good in zip("abc", (80, 90, 100))
        for row in build_site_rows("fine", path, num_good, 100 - num_good)
    ]
    rows += [
        row
        for path, num_good in zip("abc", (0, 10, 20))
        for row in build_site_rows(None, path, num_good, 100 - num_good)
    ]
    rows += (
        build_site_rows("fine", "new", 0, 1)
        + build_site_rows(None, None, 1, 0)
        + build_site_rows("lone", "a", 1, 0)
    )
    priors = {
        (row.host, row.path): row.site_prior for row in collect_site_scores(spark, rows)
    }
    assert priors["lone", "a"] == pytest.approx(0.55, abs=0.1)
    assert priors["fine", "new"] == pytest.approx(0.88, abs=0.03)
    assert priors[None, None] == pytest.approx(0.12, abs=0.03)
    assert 0.79 < priors["fine", "a"] < priors["fine", "b"] < priors["fine", "c"] < 1


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("a", "b", None)],
        [("a", "b", 1e9)] * 3,
        [("a", "b", 2.0), ("c", "d", -2.0)],
    ],
)
def test_scores_are_valid_probabilities_with_insufficient_data(spark, rows):
    scored_rows = collect_site_scores(spark, rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )


def test_classifier_detects_unlabelled_low_quality_text_and_handles_edge_cases(spark):
    rng = Random(0)
    texts = [
        generate_text(rng, 80).replace(" ", " | " if doc_id % 4 == 3 else " ")
        for doc_id in range(200)
    ]
    rows = build_rows_with_edge_cases([*texts, generate_text(rng, 100_000)])
    documents_df = create_documents_df(spark, rows)
    labels_df = create_df(
        spark,
        "doc_id long, quality int",
        [(doc_id, int(doc_id % 4 < 3)) for doc_id in range(2, 100)],
    )
    scored_df = score_with_sites(
        documents_df,
        train_text_classifier(documents_df, labels_df),
        col("doc_id") % 7,
        lit("/"),
    )
    actual = collect_sorted_rows(scored_df.select("doc_id", "score"))
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert all(
        (score > 0.5) == (doc_id % 4 < 3)
        for doc_id, score in actual
        if doc_id in range(100, 200)
    )
