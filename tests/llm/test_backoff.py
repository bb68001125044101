"""Test Stupid Backoff scoring against a recursive reference implementation."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from tallyhouse.llm.backoff import count_ngrams, score_leave_one_out, score_with_counts
from tests.llm.corpus import (
    VOCABULARY,
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
    words_of,
)
from tests.support import collect_sorted_rows


def reference_ngram_counts(texts: list[str | None], order: int) -> Counter:
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def reference_backoff_score(text: str | None, counts: Counter, order: int) -> tuple:
    def score(ngram: tuple) -> float:
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * score(ngram[1:]) if len(ngram) > 1 else 1 / max(counts[()], 1)

    words = words_of(text)
    log_score = sum(
        math.log10(score(tuple(words[max(i + 1 - order, 0) : i + 1])))
        for i in range(len(words))
    )
    return (
        len(words),
        sum(not counts[word,] for word in words),
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def assert_close(result, expected: list[tuple]) -> None:
    assert collect_sorted_rows(result) == [
        pytest.approx(row) for row in collect_sorted_rows(expected)
    ]


def generate_small_vocab_corpus(seed: int) -> list[tuple]:
    rng = Random(seed)
    return build_rows_with_edge_cases(
        [
            " ".join(rng.choices(VOCABULARY[:14], k=rng.randint(1, 40)))
            for _ in range(60)
        ]
    )


@pytest.mark.parametrize("order", [1, 3])
def test_leave_one_out_scores_match_reference(spark, order):
    rows = generate_small_vocab_corpus(0)
    corpus_counts = reference_ngram_counts([text for _, text in rows], order)
    expected = [
        (
            doc_id,
            *reference_backoff_score(
                text, corpus_counts - reference_ngram_counts([text], order), order
            ),
        )
        for doc_id, text in rows
    ]
    assert_close(
        score_leave_one_out(create_documents_df(spark, rows), order, block_bytes=900),
        expected,
    )


def test_scores_texts_of_any_length_against_separate_corpus(spark):
    corpus = generate_small_vocab_corpus(1)
    rows = [*generate_small_vocab_corpus(2), (99, generate_text(Random(0), 50_000))]
    model = count_ngrams(create_documents_df(spark, corpus), order=4, block_bytes=900)
    counts = reference_ngram_counts([text for _, text in corpus], 4)
    expected = [
        (doc_id, *reference_backoff_score(text, counts, 4)) for doc_id, text in rows
    ]
    assert_close(score_with_counts(create_documents_df(spark, rows), model), expected)


def test_leave_one_out_treats_single_document_as_out_of_vocabulary(spark):
    assert_close(
        score_leave_one_out(create_documents_df(spark, [(1, "a a")])),
        [(1, *reference_backoff_score("a a", Counter(), 3))],
    )
