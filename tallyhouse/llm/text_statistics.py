"""Document-level text statistics and the derived features used by quality models."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from tallyhouse.llm.fitting import sample_labelled_texts

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_SYMBOLS = b"#*$%&|<>"
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
)
# Bytes to skip when counting word characters: whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the `COUNT_FIELDS`, all of which are zero for null or empty text.

    - `word_chars`: code points in words.
    - `n_symbols`: characters in the set `#*$%&|<>`.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a word trigram that occurs more than once in the text.
    - `n_capitals`, `n_digits`, `n_punctuation`: ASCII characters in each class.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_compute_counts(text.as_py() or b"") for text in texts], np.int64
        ).reshape(-1, len(COUNT_FIELDS))
        return pa.StructArray.from_arrays(list(counts.T), COUNT_FIELDS)

    return compute_statistics(
        (col(text) if isinstance(text, str) else text).cast("binary")
    )


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    num_symbols, *class_counts = (
        len(text) - len(text.translate(None, chars))
        for chars in (_SYMBOLS, *_CHARACTER_CLASSES)
    )
    word_chars = len(text.translate(None, _IGNORED_BYTES))
    return (
        len(words),
        word_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        *class_counts,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def build_quality_features(counts: Column) -> dict[str, Column]:
    """Build named feature columns from a `text_statistics` struct. Ratios with a zero denominator are zero."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "repeat_word_share": safe_divide("n_repeat_words", "n_words"),
        "dup_line_share": safe_divide("n_dup_lines", "n_lines"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "punctuation_share": safe_divide("n_punctuation", "word_chars"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "words": counts["n_words"].cast("double"),
    }


def collect_labelled_features(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Collect features and boolean labels (true for good) for at most `max_rows` documents with a `quality` label."""
    sample_df = sample_labelled_texts(documents, labels, "quality", max_rows)
    features = build_quality_features(col("counts"))
    features_df = sample_df.select(
        "doc_id", "label", text_statistics("text").alias("counts")
    ).withColumns(features)
    table = features_df.drop("counts").toArrow().sort_by("doc_id")
    return {name: table[name].to_numpy() for name in features}, table[
        "label"
    ].to_numpy().astype(bool)
