"""Tests for the compression-based toxicity classifier on held-out documents. The insults are synthetic test data."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    INSULTS,
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
    replace_random_words,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxicity_corpus(seed: int, num_docs: int) -> list[tuple]:
    rng = Random(seed)
    texts = (generate_text(rng, rng.randint(40, 300)) for _ in range(num_docs))
    insults = (
        rng.choices(INSULTS, k=0 if doc_id % 4 else 3) for doc_id in range(num_docs)
    )
    return list(
        enumerate(
            replace_random_words(rng, text, words)
            for text, words in zip(texts, insults)
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
        + [(None, 1), (5, None), (900, 1)],
    )
    return train_toxicity_model(
        create_documents_df(spark, [*generate_toxicity_corpus(0, 400), (900, None)]),
        labels_df,
    )


def test_compression_dictionaries_are_class_specific(model):
    bytes_saved = model.dictionaries.saving()
    assert (
        all(bytes_saved(insult.encode()) >= 4 for insult in INSULTS)
        and bytes_saved(b"bacedi") <= 0
    )
    assert not any(insult.encode() in model.dictionaries.ordinary for insult in INSULTS)


def test_drops_unseen_toxic_documents_and_preserves_clean_rows(spark, model):
    documents_df = create_documents_df(spark, generate_toxicity_corpus(1, 200))
    assert collect_sorted_rows(drop_toxic(documents_df, model)) == collect_sorted_rows(
        documents_df.filter("doc_id % 4 > 0")
    )


def test_detects_mixed_case_toxic_passage_at_end_of_long_text(spark, model):
    clean_text = generate_text(Random(2), 200_000)
    documents_df = create_documents_df(
        spark,
        [
            (1, clean_text),
            (2, f"{clean_text} You NITWIT, «dimwit», Blockhead!numbskull."),
        ],
    )
    assert collect_sorted_rows(
        score_toxicity(documents_df, model).select("doc_id", "predicted")
    ) == [(1, 0), (2, 1)]


def test_edge_case_scores_are_independent_of_row_order_and_partitioning(spark, model):
    rows = build_rows_with_edge_cases([generate_text(Random(3), 50), "..."])
    scored_rows = collect_sorted_rows(
        score_toxicity(create_documents_df(spark, rows), model)
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score < 0.5 and not predicted for _, score, predicted in scored_rows
    )
    assert (
        collect_sorted_rows(
            score_toxicity(create_documents_df(spark, rows[::-1]).coalesce(1), model)
        )
        == scored_rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(0, 1)]])
def test_predicts_non_toxic_when_training_labels_lack_a_class(spark, labels):
    documents_df = create_documents_df(spark, generate_toxicity_corpus(0, 4))
    model = train_toxicity_model(documents_df, create_df(spark, LABELS_SCHEMA, labels))
    assert {row[1:] for row in score_toxicity(documents_df, model).collect()} == {
        (0.5, 0)
    }
