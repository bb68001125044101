"""Compression-based toxicity detection: flag text that compresses better with a toxic dictionary than an ordinary one.

A toxic document is mostly ordinary (non-toxic) text with a few offending words. Dictionaries trained on full
documents would differ more from sampling noise than from those words, and long windows would dilute the signal. So:

- A window is a single word, wrapped in boundary markers so that dictionaries can match prefixes and suffixes.
- The toxic dictionary is trained on windows from toxic documents that are rare in ordinary ones.
- The ordinary dictionary is trained on windows from ordinary documents that the toxic dictionary also compresses.
  These hard negatives cancel out false positives.

A document's score increases with the maximum number of windows in any passage whose compression savings reach
each of several thresholds. The feature weights are calibrated on documents held out from dictionary training.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from tallyhouse.llm.fitting import fit_logistic, sample_labelled_texts, sigmoid
from tallyhouse.llm.words import CHUNK_BYTES, Words, iter_chunks

TOXICITY_THRESHOLD = 0.7
# Minimum bytes the toxic dictionary must save over the ordinary one for a window to be flagged.
THRESHOLDS = (2, 3, 4, 5, 6)
# Flagged windows are counted over a sliding span of this many words, so a long text cannot dilute a toxic passage.
PASSAGE_WORDS = 512
TOXIC_DICTIONARY_BYTES = 2**14
ORDINARY_DICTIONARY_BYTES = 2**18

# A word prefix must be at least this many times more likely in toxic text to count as a toxicity marker.
_MARKER_RATIO = 20
_MARKER_LENGTHS = range(4, 13)
# Consider only the most frequent words, since the ordinary dictionary has no room for rarer ones.
_COMMON_WORDS = 50_000
_FOLDS = 3
_WORD_CACHE_SIZE = 2**18
_ASCII_FOLDING = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32).lower(), np.uint8
)
_WINDOW = re.compile(r"\w{1,32}")


def _split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing ASCII letters and treating ASCII punctuation as a separator."""
    texts = pa.concat_arrays([texts.fill_null("")])
    validity, offsets, content = texts.buffers()
    normalized = pa.py_buffer(_ASCII_FOLDING[np.frombuffer(content, np.uint8)])
    return Words.of(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, normalized])
    )


def _split_into_windows(word: bytes) -> list[bytes]:
    """Return one window for a word, or several if it is very long or contains non-ASCII punctuation."""
    return [
        b"\2 %b \3" % part.encode()
        for part in _WINDOW.findall(word.decode(errors="replace").lower())
    ]


def _make_compressed_size_fn(dictionary: bytes) -> Callable[[bytes], int]:
    """Return a function giving a window's compressed size. Uses raw dictionary content, as entropy tables add noise."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=5,
        search_log=5,
        hash_log=17,
        chain_log=18,
        window_log=19,
    )
    # Pad because Zstandard skips matches at both ends of its input and stores barely compressible data uncompressed.
    zstd_dict = zstandard.ZstdCompressionDict(
        b"\1" * 8 + dictionary + b"\1" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    padding = bytes(24)
    return lambda window: len(compress(window + padding))


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries for toxic and ordinary text."""

    toxic: bytes
    ordinary: bytes

    def saving(self) -> Callable[[bytes], int]:
        """Return a function giving a word's maximum per-window byte savings with the toxic vs. ordinary dictionary."""
        toxic_size = _make_compressed_size_fn(self.toxic)
        ordinary_size = _make_compressed_size_fn(self.ordinary)
        return lambda word: max(
            [
                ordinary_size(window) - toxic_size(window)
                for window in _split_into_windows(word)
            ],
            default=0,
        )


def _extract_features(
    texts: pa.Array, savings_fn: Callable[[bytes], int]
) -> np.ndarray:
    """Return log1p features per text: the maximum flagged windows per passage at each threshold, and passage length."""
    counts = np.zeros((len(texts), len(THRESHOLDS) + 1))
    for chunk in iter_chunks(texts):
        words = _split_normalized_words(texts[chunk])
        savings = np.fromiter(
            map(savings_fn, words.vocabulary), np.int16, len(words.vocabulary)
        )[words.indices]
        doc_indices = words.owners()
        for max_hits, threshold in zip(counts[chunk].T, THRESHOLDS):
            hits = np.flatnonzero(savings >= threshold)
            positions = hits + doc_indices[hits] * PASSAGE_WORDS
            np.maximum.at(
                max_hits,
                doc_indices[hits],
                np.searchsorted(positions, positions + PASSAGE_WORDS)
                - np.arange(len(hits)),
            )
        counts[chunk, -1] = np.minimum(words.per_text / PASSAGE_WORDS, 1)
    return np.log1p(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic calibration that maps their savings to a probability."""

    dictionaries: Dictionaries
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty."""

        @arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            savings_fn = lru_cache(_WORD_CACHE_SIZE)(self.dictionaries.saving())
            for texts in batches:
                yield pa.array(
                    sigmoid(
                        (_extract_features(texts, savings_fn) * self.weights).sum(
                            axis=1
                        )
                        + self.intercept
                    )
                )

        return score_texts(text)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 16 * 2**20,
) -> ToxicityModel:
    """Train on a sample of documents with a `toxic` label, capped at `max_rows` rows and `max_bytes` of text.

    The sample is deduplicated, and texts of `max_bytes / 20` bytes or more are excluded. If either class is
    missing, the model scores every text 0.5.
    """
    text_bytes = octet_length("text")
    sample = (
        sample_labelled_texts(documents, labels, "toxic", max_rows)
        .filter(text_bytes < max_bytes / 20)
        .select(xxhash64("text", "label").alias("ticket"), "text", "label")
        .distinct()
        .withColumn("bytes_so_far", F.sum(text_bytes).over(Window.orderBy("ticket")))
        .filter(col("bytes_so_far") <= max_bytes)
        .toArrow()
        .sort_by("ticket")
    )
    return fit_toxicity_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy().astype(bool)
    )


def fit_toxicity_model(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Fit the calibration on out-of-fold features, then train the final dictionaries on the full sample."""
    features = np.zeros((len(texts), len(THRESHOLDS) + 1))
    for fold in range(_FOLDS):
        is_held_out = np.arange(len(texts)) % _FOLDS == fold
        dictionaries = _train_dictionaries(
            texts.filter(~is_held_out), is_toxic[~is_held_out]
        )
        features[is_held_out] = _extract_features(
            texts.filter(is_held_out), dictionaries.saving()
        )
    weights, intercept = fit_logistic(features, is_toxic, ridge=0.3)
    return ToxicityModel(
        _train_dictionaries(texts, is_toxic), tuple(weights.tolist()), intercept
    )


def _index_words_by_class(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the vocabulary and the word indices of the toxic and ordinary texts, deduplicated within each text."""
    word_to_id: dict[bytes, int] = {}
    ids_by_label = {label: [np.empty(0, np.int32)] for label in (True, False)}
    for chunk in iter_chunks(texts, CHUNK_BYTES // 4):
        words = _split_normalized_words(texts[chunk])
        word_ids = np.array(
            [word_to_id.setdefault(word, len(word_to_id)) for word in words.vocabulary],
            np.int32,
        )
        for label, doc_word_ids in zip(
            is_toxic[chunk],
            np.split(word_ids[words.indices], np.cumsum(words.per_text)),
        ):
            ids_by_label[label].append(np.unique(doc_word_ids))
    return (
        list(word_to_id),
        np.concatenate(ids_by_label[True]),
        np.concatenate(ids_by_label[False]),
    )


def _train_dictionaries(texts: pa.Array, is_toxic: np.ndarray) -> Dictionaries:
    vocabulary, toxic_ids, ordinary_ids = _index_words_by_class(texts, is_toxic)
    if not len(toxic_ids) or not len(ordinary_ids):
        return Dictionaries(b"", b"")

    get_windows = cache(lambda index: _split_into_windows(vocabulary[index]))

    def train(word_ids: np.ndarray, dictionary_bytes: int) -> bytes:
        samples = [
            window for index in word_ids.tolist() for window in get_windows(index)
        ]
        try:
            return zstandard.train_dictionary(
                dictionary_bytes, samples, k=64, d=6, split_point=1.0
            ).as_bytes()
        except zstandard.ZstdError:
            # Training fails with too few samples, so use the concatenated samples as the dictionary.
            return b"".join(samples)[:dictionary_bytes]

    is_marker = _find_toxic_marker_words(vocabulary, toxic_ids, ordinary_ids)
    toxic_dict = train(toxic_ids[is_marker[toxic_ids]], TOXIC_DICTIONARY_BYTES)
    savings_fn = Dictionaries(toxic_dict, b"").saving()
    common_ids = np.argsort(-np.bincount(ordinary_ids), kind="stable")[
        :_COMMON_WORDS
    ].tolist()
    hard_negatives = [
        index
        for index in common_ids
        if not is_marker[index] and savings_fn(vocabulary[index]) >= THRESHOLDS[0]
    ]
    return Dictionaries(
        toxic_dict,
        train(
            ordinary_ids[np.isin(ordinary_ids, hard_negatives)],
            ORDINARY_DICTIONARY_BYTES,
        ),
    )


def _find_toxic_marker_words(
    vocabulary: list[bytes], toxic_ids: np.ndarray, ordinary_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of words whose prefix indicates toxicity, given each class's word ids deduplicated per document.

    To correct for multiple comparisons, a marker's likelihood ratio must exceed the number of candidate words.
    """
    doc_freqs = [
        np.bincount(word_ids, minlength=len(vocabulary))
        for word_ids in (toxic_ids, ordinary_ids)
    ]
    toxic_fraction = len(toxic_ids) / (len(toxic_ids) + len(ordinary_ids))
    vocab_array = pa.array(vocabulary, pa.binary())
    is_marker = np.zeros(len(vocabulary), bool)
    for length in _MARKER_LENGTHS:
        prefix_ids = (
            pc.binary_slice(vocab_array, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        toxic_counts, ordinary_counts = (
            np.bincount(prefix_ids, counts) for counts in doc_freqs
        )
        log_likelihood_ratio = sum(
            observed
            * np.log(
                np.maximum(observed, 1) / ((toxic_counts + ordinary_counts) * fraction)
            )
            for observed, fraction in (
                (toxic_counts, toxic_fraction),
                (ordinary_counts, 1 - toxic_fraction),
            )
        )
        is_overrepresented = toxic_counts / len(
            toxic_ids
        ) >= _MARKER_RATIO * ordinary_counts / len(ordinary_ids)
        is_marker |= (
            is_overrepresented & (log_likelihood_ratio >= np.log(len(toxic_ids)))
        )[prefix_ids]
    return is_marker


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least `threshold`) per row, without a shuffle.

    Scores depend only on the text, so duplicate rows and null ids are scored normally. Null and empty
    texts have no flagged windows. Other columns are ignored.
    """
    scored_df = documents.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` classifies as toxic, preserving all columns."""
    return documents.filter(model.score("text") < threshold)
