"""Tests for text quality metrics against a reference, and decision list learning against known rules."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import col, expr

from tallyhouse.llm.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from tallyhouse.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
    words_of,
)
from tests.support import create_df, collect_rows, collect_sorted_rows


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(
        tuple(words[start : start + 3]) for start in range(len(words) - 2)
    )
    num_repeated_words = sum(
        any(
            trigram_counts[tuple(words[start : start + 3])] > 1
            for start in range(max(idx - 2, 0), idx + 1)
        )
        for idx in range(len(words))
    )
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
        not failed,
    )


def test_metrics_and_base_rules_match_reference(spark):
    rng = Random(0)
    fragments = [
        "a",
        "b",
        "é",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\u00a0",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)]
    unique_words = [f"w{i}" for i in range(50)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:49]),
        " ".join(unique_words[:45] + unique_words[:15]),
        generate_text(rng, 150_000),
    ]
    rows = build_rows_with_edge_cases(texts)
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = evaluate_quality(
        create_documents_df(spark, rows), DecisionList(())
    ).select("doc_id", *metric_cols, "base_failed", "kept")
    assert collect_sorted_rows(evaluated_df) == collect_sorted_rows(
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    )


def test_learns_known_conjunctions_despite_label_noise():
    def generate_dataset(seed):
        features = dict(zip("xyzw", np.random.default_rng(seed).random((4, 4000))))
        return features, (features["x"] > 0.7) & (features["y"] <= 0.4) | (
            features["z"] > 0.9
        )

    features, labels = generate_dataset(0)
    model = learn_decision_list(
        features, labels ^ (np.random.default_rng(2).random(len(labels)) < 0.03)
    )
    test_features, test_labels = generate_dataset(1)
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in model.rules], axis=0)
            == test_labels
        )
        > 0.985
    )
    assert {
        frozenset(threshold.feature for threshold in rule.thresholds[:2]) >= {"x", "y"}
        for rule in model.rules[:2]
    } == {
        True,
        False,
    }
    assert sum(len(rule.thresholds) for rule in model.rules) <= 10


def test_learns_no_rules_from_uninformative_data():
    assert learn_decision_list({"x": np.ones(9)}, np.arange(9) < 4).rules == ()
    assert learn_decision_list({"x": np.arange(9.0)}, np.zeros(9, bool)).rules == ()
    assert learn_decision_list({"x": np.empty(0)}, np.empty(0, bool)).rules == ()


def test_first_matching_rule_is_returned_as_valid_sql(spark):
    narrow_rule = Rule((Threshold("x", True, 1.0), Threshold("x", False, 2.0)))
    broad_rule = Rule((Threshold("x", True, 0.0),))
    matched_rule = DecisionList((narrow_rule, broad_rule)).first_match({"x": col("x")})
    actual = collect_rows(
        create_df(spark, "x double", [(0,), (1,), (2,)]).select(
            matched_rule, expr(str(narrow_rule))
        )
    )
    assert actual == [(None, False), ("x > 0.0", False), ("x > 1.0 AND x <= 2.0", True)]


def test_learned_rules_drop_unlabelled_low_quality_rows_and_preserve_columns(spark):
    rng = Random(1)
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    rows = [
        (doc_id, transforms[doc_id % 5](generate_text(rng, rng.randint(60, 200))))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 < 3)) for doc_id in range(150)] + [
        (0, 0),
        (1, None),
        (None, 0),
        (999, 0),
        (3, 0),
    ]
    documents_df = create_documents_df(spark, rows)
    rules = learn_quality_rules(
        documents_df, create_df(spark, "doc_id long, quality int", labels), max_rows=100
    )
    assert collect_sorted_rows(
        drop_low_quality(documents_df, rules)
    ) == collect_sorted_rows(documents_df.filter("doc_id % 5 < 3"))
