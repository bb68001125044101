"""Small test corpora. All texts are synthetic, including the toxic and low-quality samples."""

from __future__ import annotations

import os
import re
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ba", "ce", "di", "fo", "gu", "hé", "ka", "lo"], repeat=3)
]
INSULTS = ["nitwit", "dimwit", "blockhead", "numbskull"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\u00a0break\u2003wide\x1cfile",
    "e\u0301 日本語 🙂 \u0301x",
    "a " * 9,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "kept",
        "rule",
        "counts",
        "size",
        "copies",
        "target",
        "ticket",
        "weight",
        "bucket",
        "block",
    ),
    *(
        "node",
        "digest",
        "row",
        "row_key",
        "col",
        "length",
        "offset",
        "cell",
        "rank",
        "token",
        "payload",
        "label",
    ),
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a text of `num_words` random words, twelve per line."""
    words = rng.choices(VOCABULARY, k=num_words)
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def replace_random_words(rng: Random, text: str, new_words: list[str]) -> str:
    """Replace randomly selected words in `text` with `new_words`, one for one."""
    words = text.split(" ")
    for index, word in zip(rng.sample(range(len(words)), len(new_words)), new_words):
        words[index] = word
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_rows_with_edge_cases(texts: list[str]) -> list[tuple]:
    """Build (ID, text) rows, followed by edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (0, texts[0]),
        (1, "another text"),
        (None, "a text without an id"),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("unrelated")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to expose column name collisions."""
    return add_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
