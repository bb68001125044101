"""Tests for MinHash near-duplicate detection against a brute-force reference."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.minhash import Banding, Shingles
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_pairs,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    VOCABULARY,
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
    replace_random_words,
    words_of,
)
from tests.support import CLUSTER_LIKE_CONF, settings, collect_sorted_rows, work_done


def shingles_of(text: str | None) -> set:
    words = words_of(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def find_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    pairs = combinations(enumerate(map(shingles_of, texts)), 2)
    similarities = {
        (i, j): (overlap := len(a & b)) / (len(a) + len(b) - overlap)
        for (i, a), (j, b) in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    edges = find_similar_pairs([text for _, text in rows])
    components = [{idx} for idx in range(len(rows))]
    for i, j in edges:
        for idx in (merged := components[i] | components[j]):
            components[idx] = merged
    cluster_ids = [
        min(
            (rows[idx][0] for idx in component if rows[idx][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (doc_id, cluster_ids[idx], sum(idx in edge for edge in edges))
        for idx, (doc_id, _) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def texts():
    """Return near and exact duplicates, a transitive chain, borderline pairs, shared passages and long texts."""
    rng = Random(0)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    words = [f"w{i}" for i in range(400)]
    return [
        *(
            replace_random_words(
                rng, original, rng.choices(VOCABULARY, k=rng.randint(1, 3))
            )
            for _ in range(60)
        ),
        *[original] * 30,
        original.replace(" ", "\t "),
        *(" ".join(words[start : start + 100]) for start in range(0, 80, 8)),
        *(
            " ".join(words[start : start + length])
            for start, length in [(200, 44), (200, 54), (300, 44), (300, 55)]
        ),
        *(f"{passage} {generate_text(rng, 20)}" for _ in range(30)),
        *(
            long_text,
            f"{generate_text(rng, 2_000)} {long_text}",
            long_text[: len(long_text) // 2],
        ),
        *(generate_text(rng, 50) for _ in range(20)),
    ]


def test_banding_meets_target_recall_at_threshold():
    for threshold, recall in [(0.8, 0.9999), (0.5, 0.99), (1.0, 0.9), (0.01, 0.9)]:
        assert Banding.for_recall(threshold, recall).recall_at(threshold) >= recall
    assert Banding.for_recall(0.8, 0.9999).recall_at(0.3) < 0.03


def test_band_collisions_match_binomial_mean_and_variance():
    banding = Banding.for_recall(0.8, 0.9999)
    paired_texts = [
        " ".join(f"{pair}-{word}" for word in range(length))
        for pair in range(3000)
        for length in (44, 54)
    ]
    bands = Shingles.of(pa.array(paired_texts), 5).band_hashes(banding)
    collisions = np.sum(bands[::2] == bands[1::2], axis=1)
    collision_prob = 0.8**banding.rows
    assert collisions.mean() == pytest.approx(banding.bands * collision_prob, rel=0.02)
    assert collisions.var() == pytest.approx(
        banding.bands * collision_prob * (1 - collision_prob), rel=0.15
    )


def test_clusters_and_degrees_match_brute_force_across_tiles(spark, texts):
    rows = build_rows_with_edge_cases(texts)
    with settings(spark, CLUSTER_LIKE_CONF):
        actual = collect_sorted_rows(
            cluster_near_duplicates(
                create_documents_df(spark, rows), SimilarityConfig(block_shingles=3000)
            )
        )
    assert actual == collect_sorted_rows(brute_force_clusters(rows))


def test_large_near_duplicate_cluster_avoids_quadratic_shuffle(spark):
    original = generate_text(Random(1), 100)
    rows = [(doc_id, f"{original} ending{doc_id}") for doc_id in range(1500)]
    with work_done(spark) as metrics:
        actual = collect_sorted_rows(
            cluster_near_duplicates(
                create_documents_df(spark, rows), SimilarityConfig(block_shingles=256)
            )
        )
    assert actual == [(doc_id, 0, 1499) for doc_id in range(1500)]
    assert metrics["shuffled"] < 150 * len(rows)


def test_distinct_text_pairs_have_exact_jaccard_similarity(spark, texts):
    first_occurrences = set(map(texts.index, texts))
    expected = [
        (*pair, similarity)
        for pair, similarity in find_similar_pairs(texts).items()
        if first_occurrences.issuperset(pair)
    ]
    assert collect_sorted_rows(
        find_near_duplicate_pairs(create_documents_df(spark, list(enumerate(texts))))
    ) == sorted(expected)


def test_deduplication_keeps_one_full_row_per_cluster(spark, texts):
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "the same id again"),
        (None, "no id"),
        (None, "no id"),
        (900, None),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(
        documents_df, SimilarityConfig(block_shingles=3000)
    )
    representatives = [
        (doc_id, texts[doc_id])
        for doc_id, cluster_id, _ in brute_force_clusters(list(enumerate(texts)))
        if doc_id == cluster_id
    ]
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        create_documents_df(spark, [*representatives, *set(rows[-4:])])
    )
