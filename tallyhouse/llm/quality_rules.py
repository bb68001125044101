"""An interpretable quality filter: two fixed rules followed by a decision list learned from labelled documents."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.decision_list import DecisionList, learn_decision_list
from tallyhouse.llm.text_statistics import (
    collect_labelled_features,
    build_quality_features,
    text_statistics,
)

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_rows: int = 10_000
) -> DecisionList:
    """Learn rules that reject documents whose `quality` label is 0, from a sample of at most `max_rows`.

    Unless the sample contains both classes, the decision list is empty and rejects nothing.
    """
    features, is_high_quality = collect_labelled_features(documents, labels, max_rows)
    model = learn_decision_list(features, ~is_high_quality)
    log.info(
        "%d labelled documents gave the rules: %s",
        len(is_high_quality),
        "; ".join(map(str, model.rules)) or "none",
    )
    return model


def _build_verdict_columns(stats: Column, rules: DecisionList) -> dict[str, Column]:
    is_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    base_failed = (stats["n_words"] < MIN_WORDS) | is_repetitive
    matched_rule = rules.first_match(build_quality_features(stats))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rule": matched_rule,
    }


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each document's `doc_id`, `text_statistics` and quality verdict, without a shuffle.

    `base_failed` flags text that is too short or too repetitive, `rule` is the first learned rule that rejects
    it, and `kept` is true if neither applies. Each row is evaluated independently on its full text, so duplicate
    rows and null ids get no special handling. Null and empty texts count as too short. Other columns are ignored.
    """
    with_stats = documents.select("doc_id", text_statistics("text").alias("counts"))
    verdict_columns = _build_verdict_columns(col("counts"), rules)
    return with_stats.withColumns(verdict_columns).select(
        "doc_id", "counts.*", *verdict_columns
    )


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their columns."""
    return documents.filter(
        _build_verdict_columns(text_statistics("text"), rules)["kept"]
    )
