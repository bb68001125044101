"""Word tokenization and n-gram hashing. Texts are split on ASCII whitespace, and a null text has no words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

# Approximate amount of text a task processes at a time, regardless of Spark's Arrow batch size.
CHUNK_BYTES = 4 * 2**20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Count the words in each value of a text column."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def total_words(texts: pa.Array) -> int:
    """Return the total word count across all texts."""
    return np.count_nonzero(
        pc.binary_length(pc.ascii_split_whitespace(texts).flatten())
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over contiguous slices of about `chunk_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // chunk_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that maps zero to zero, for chaining hashes."""
    return (hashes ^ (hashes >> np.uint64(29))) * _GOLDEN_RATIO


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded as indices into a shared vocabulary."""

    vocabulary: list[bytes]
    indices: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = (
            tokens.values.filter(is_word).cast(pa.large_binary()).dictionary_encode()
        )
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            np.diff(sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.indices)) - np.repeat(
            sizes_to_offsets(self.per_text)[:-1], self.per_text
        )

    def ngram_hashes(self, max_order: int) -> list[np.ndarray]:
        """Return 64-bit hashes of the 1- to `max_order`-grams ending at each word, truncated at the text's start."""
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )
        is_first_word = self.positions() == 0
        hashes = [vocab_hashes[self.indices]]
        while len(hashes) < max_order:
            prefix_hashes = np.roll(hashes[-1], 1)
            prefix_hashes[is_first_word] = 0
            hashes.append(mix_hashes(prefix_hashes) + hashes[0])
        return hashes
