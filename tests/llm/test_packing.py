"""Tests for lossless sequence packing and the largest differencing (Karmarkar-Karp) method."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tallyhouse.llm import packing, tokenizing
from tallyhouse.llm.packing import (
    bin_pack_pieces,
    partition_by_largest_differencing,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    get_tokenizer_path,
    build_rows_with_edge_cases,
)
from tests.support import create_df, collect_with_executor_loss, collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"


def decode_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def assert_round_trip(
    spark, rows: list[tuple], tokenizer_name: str, fill: float
) -> None:
    """Assert that all token IDs are packed without loss or gaps into 512-token sequences, with utilization above `fill`."""
    pieces = pack_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(tokenizer_name),
        end_id=2,
        capacity=512,
    ).collect()

    ids_by_document = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(
            ids_by_document[piece.doc_no, piece.doc_id, piece.doc_tokens]
        )
        ids_by_document[
            piece.doc_no, piece.doc_id, piece.doc_tokens
        ] += decode_token_ids(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(piece.ids) // 4 > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length

    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encoded = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    ]
    rebuilt = Counter(
        (doc_id, num_tokens, tuple(ids))
        for (_, doc_id, num_tokens), ids in ids_by_document.items()
    )
    assert rebuilt == Counter((doc_id, len(ids), ids) for doc_id, ids in encoded)
    assert max(
        sequence_lengths.values()
    ) <= 512 and sequence_lengths.total() > fill * 512 * len(sequence_lengths)


@pytest.mark.parametrize("parts", [2, 3, 7])
def test_largest_differencing_sums_match_reference(parts):
    sizes = Random(parts).sample(range(10**9), 40)
    subset_sums = [[size] + [0] * (parts - 1) for size in sizes]
    while len(subset_sums) > 1:
        subset_sums.sort(key=lambda sums: max(sums) - min(sums))
        subset_sums.append(
            [
                a + b
                for a, b in zip(
                    sorted(subset_sums.pop()), sorted(subset_sums.pop(), reverse=True)
                )
            ]
        )
    assert sorted(
        np.bincount(partition_by_largest_differencing(np.array(sizes), parts), sizes)
    ) == sorted(subset_sums[0])


@settings(deadline=None)
@given(strategies.lists(strategies.integers(1, 64), min_size=1, max_size=60))
def test_sequences_are_non_empty_and_within_capacity(lengths):
    sequence_lengths = np.bincount(bin_pack_pieces(np.array(lengths), 64), lengths)
    assert 0 < sequence_lengths.min() and sequence_lengths.max() <= 64


def test_bin_packing_adds_sequences_only_as_needed():
    assert bin_pack_pieces(np.array([33] * 10), 64).max() == 9
    assert bin_pack_pieces(np.array([22] * 10), 64).max() == 4
    assert bin_pack_pieces(np.array([40, 24, 30, 34, 64]), 64).max() == 2


@pytest.mark.parametrize(
    ("name", "remembered"),
    [(WORD_BPE, 10**6), (WORD_BPE, 20), ("byte_bpe_50k.json", 0)],
)
def test_every_token_is_packed_exactly_once(spark, monkeypatch, name, remembered):
    monkeypatch.setattr(packing, "SEQUENCES_PER_POOL", 200)
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", remembered)
    rng = Random(0)
    edge_case_fragments = [
        "ΟΔΟΣ İ",
        "IT",
        "'s",
        "J",
        "x.",
        "12",
        "?!",
        *"\u030c\u0301\u0085\u2028\0\n\r ",
    ]
    texts = [generate_text(rng, int(rng.lognormvariate(3, 1))) for _ in range(400)] + [
        generate_text(rng, 30_000)
    ]
    texts += ["".join(rng.choices(edge_case_fragments, k=12)) for _ in range(100)]
    rows = build_rows_with_edge_cases(["a<|endoftext|>b <|ENDOFTEXT|>", *texts])
    assert_round_trip(spark, rows, name, fill=0.98)


def test_documents_are_split_to_avoid_half_empty_sequences(spark):
    assert_round_trip(
        spark,
        [(doc_id, f"{doc_id} " + "one two " * 130) for doc_id in range(100)],
        WORD_BPE,
        fill=0.97,
    )


def test_duplicate_rows_are_balanced_across_pools_and_survive_executor_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "SEQUENCES_PER_POOL", 10)
    packed_df = pack_documents(
        create_documents_df(spark, [(1, "one two three")] * 1600),
        get_tokenizer_path(WORD_BPE),
        2,
        64,
    )
    assignments_df = packed_df.select("sequence_id", "offset", "doc_no").repartition(
        4, "doc_no"
    )
    rows = collect_with_executor_loss(assignments_df)
    assert (
        len({row[:2] for row in rows})
        == len({row[2] for row in rows})
        == len(rows)
        == 1600
    )
    assert max(Counter(sequence_id % 10 for sequence_id, _, _ in rows).values()) < 250


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [(1, 2, [9]), (1, 0, [7, 8]), (2, 0, [5, 5, 5, 5]), (3, 0, [1] * 8)]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in pieces
    ]
    padded_df = build_padded_sequences(
        create_df(
            spark, "sequence_id long, offset long, length long, ids binary", rows
        ),
        8,
        300,
    )
    assert [
        (decode_token_ids(ids), lengths)
        for _, ids, lengths in collect_sorted_rows(padded_df)
    ] == [
        ([7, 8, 9, 300, 300, 300, 300, 300], [2, 1]),
        ([5, 5, 5, 5], [4]),
        ([1] * 8, [8]),
    ]
