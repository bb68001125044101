"""Word shingling, MinHash LSH banding and exact Jaccard similarity for candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.words import Words, sizes_to_offsets, mix_hashes

_BITMAP_WORDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two texts are a candidate pair if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 200
    ) -> Banding:
        """Return the most selective banding within `max_hashes` that achieves `recall` at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")

        def build_banding(rows: int) -> Banding:
            bands = (
                math.log1p(-recall) / math.log1p(-(threshold**rows))
                if threshold < 1
                else 1
            )
            return cls(math.ceil(bands), rows)

        best = build_banding(1)
        while (
            candidate := build_banding(best.rows + 1)
        ).bands * candidate.rows <= max_hashes:
            best = candidate
        return best

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class Shingles:
    """The 64-bit word n-gram hashes for a batch of texts, concatenated into a flat array.

    A text with fewer than n words, including an empty text, has a single shingle of all its words.
    """

    hashes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> Shingles:
        words = Words.of(texts)
        is_complete = (
            words.positions() >= np.minimum(words.per_text, n)[words.owners()] - 1
        )
        shingle_counts = np.maximum(words.per_text - n + 1, 1)
        hashes = np.zeros(shingle_counts.sum(), np.uint64)
        hashes[np.repeat(words.per_text > 0, shingle_counts)] = words.ngram_hashes(n)[
            -1
        ][is_complete]
        return cls(hashes, shingle_counts)

    def band_hashes(self, banding: Banding) -> np.ndarray:
        """Return hashes with one row per text and one column per band, each seeded with its band number."""
        keys = (mix_hashes(self.hashes) >> np.uint64(32)).astype(np.uint32)
        offsets = sizes_to_offsets(self.per_text)[:-1]
        permuted = np.empty_like(keys)
        permutations = np.random.RandomState(0).randint(
            0, 2**32, (banding.bands, banding.rows, 2), np.uint32
        )
        hashes = np.repeat(
            np.arange(1, banding.bands + 1, dtype=np.uint64)[:, None],
            len(offsets),
            axis=1,
        )
        for band, band_permutations in zip(hashes, permutations):
            for mask, multiplier in band_permutations:
                np.multiply(
                    np.bitwise_xor(keys, mask, out=permuted),
                    multiplier | 1,
                    out=permuted,
                )
                band[:] = mix_hashes(band) + np.minimum.reduceat(permuted, offsets)
        return hashes.view(np.int64).T

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of the shingle sets for each pair of text indices.

        Shingles unique to one text only count towards its set size. Shared shingles are stored in a bitmap per text.
        """
        num_texts = len(self.per_text)
        composite_keys = np.unique(self.hashes, return_inverse=True)[
            1
        ] * num_texts + np.repeat(np.arange(num_texts), self.per_text)
        shingle_idx, text_idx = np.divmod(
            np.unique_counts(composite_keys).values, num_texts
        )
        set_sizes = np.bincount(text_idx)
        is_shared = np.bincount(shingle_idx) > 1
        bit_idx = sizes_to_offsets(is_shared)[shingle_idx[is_shared[shingle_idx]]]
        text_idx = text_idx[is_shared[shingle_idx]]
        bitmaps = np.zeros((num_texts, is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (text_idx, bit_idx // 64),
            np.uint64(1) << (bit_idx % 64).astype(np.uint64),
        )

        batches = np.array_split(
            np.arange(len(left)),
            len(left) * bitmaps.shape[1] // _BITMAP_WORDS_PER_BATCH + 1,
        )
        overlaps = [
            np.bitwise_count(bitmaps[left[batch]] & bitmaps[right[batch]]).sum(axis=1)
            for batch in batches
        ]
        intersection_sizes = np.concatenate(overlaps).astype(np.int64)
        return intersection_sizes / (
            set_sizes[left] + set_sizes[right] - intersection_sizes
        )
