"""Convert documents to token ids using a tokenizer file from the `tokenizers` library.

Ids are stored as little-endian uint32 values in a `binary` column, the format a training loader memory-maps.

Tokenization is slow and words repeat heavily across a corpus. If the tokenizer ignores whitespace and case and
splits punctuation from letters, each distinct word is encoded once and cached. Otherwise, full texts are encoded.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import chain, compress, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from tallyhouse.llm.words import Words, iter_chunks, sizes_to_offsets

ID_TYPE = np.dtype("<u4")
# Maximum number of words whose token ids a Python worker caches during a stage, at about 150 bytes each.
REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 256
_BYTES_PER_CALL = 2**18
_PROBE = "It's  a\tTEST,\r\n12 é \u0301 ?! \x0b\x0c" + "".join(
    f"Word{mark}s end{mark} " for mark in string.punctuation
)
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `max_length` ids (the last may be shorter).

    Each piece has `doc_id`, `doc_no`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids`.
    Every input row is a document, and `doc_no` disambiguates null or duplicate ids. Null text is treated as empty
    and yields only `end_id`. Other columns are ignored. The tokenizer file only needs to exist on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_tokenizer = _build_word_tokenizer(tokenizer)
    use_word_cache = word_tokenizer is not None
    # Workers reuse broadcast values across tasks, so the word cache persists between tasks too.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (word_tokenizer or tokenizer, {})
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, word_cache = broadcast_state.value
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                texts = batch["text"][chunk]
                ids, counts = (
                    _encode_by_word(encoder, texts, word_cache)
                    if use_word_cache
                    else _encode(encoder, texts)
                )
                terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
                yield _split_into_pieces(
                    batch[chunk].drop_columns("text"),
                    terminated_ids,
                    counts + 1,
                    max_length,
                )

    numbered_df = documents.select(
        "doc_id", monotonically_increasing_id().alias("doc_no"), "text"
    )
    piece_schema = StructType.fromDDL(
        "start long, length long, doc_tokens long, ids binary"
    )
    return numbered_df.mapInArrow(
        tokenize_batches, StructType([*numbered_df.schema[:2], *piece_schema])
    )


def _build_word_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return a copy of the tokenizer for `_encode_by_word`, or None if its ids could differ from full-text encoding."""
    if any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    copy = Tokenizer.from_str(tokenizer.to_str())
    probe = pa.array([_PROBE])
    copy.add_tokens([AddedToken("\n", normalized=False)])
    return (
        copy
        if np.array_equal(
            _encode_by_word(copy, probe, {})[0], _encode(tokenizer, probe)[0]
        )
        else None
    )


def _pretokenize(texts: pa.Array, tokenizer: Tokenizer) -> Words:
    """Split texts into words, lowercasing ASCII letters and separating them from any following ASCII punctuation."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    raw_bytes = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    lowercased = bytearray(raw_bytes).lower()
    added_tokens = [
        token.content.encode().lower()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(token in lowercased for token in added_tokens if token.strip()):
        return Words.of(texts)

    content = np.frombuffer(lowercased, np.uint8)
    # Bytes >= 0xCC may start a combining accent. Restore the preceding letter's case, since it can affect composition.
    base_positions = np.flatnonzero(content[1:] >= 0xCC)
    content[base_positions] = raw_bytes[base_positions]
    punct_positions = np.flatnonzero(
        np.frombuffer(lowercased.translate(_IS_PUNCTUATION), bool)
    )
    splits = punct_positions[
        (content[punct_positions - 1] >= ord("a"))
        & (content[punct_positions - 1] <= ord("z"))
    ]
    buffers = offsets + np.searchsorted(splits, offsets), np.insert(
        content, splits, ord(" ")
    )
    return Words.of(
        pa.Array.from_buffers(
            pa.large_string(), len(texts), [None, *map(pa.py_buffer, buffers)]
        )
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    encoded = []
    for chunk in iter_chunks(texts, _BYTES_PER_CALL):
        decoded = [
            (text or b"").decode(errors="replace")
            for text in texts[chunk].cast(pa.large_binary()).to_pylist()
        ]
        encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        encoded += [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
    return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, word_cache: dict[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_encode`, but tokenize only the distinct words that are missing from `word_cache`."""
    words = _pretokenize(texts, tokenizer)
    cached_ids = pa.array(
        list(map(word_cache.get, words.vocabulary)), pa.large_binary()
    )
    cache_misses = list(
        compress(
            words.vocabulary,
            cached_ids.is_null().to_numpy(zero_copy_only=False).tolist(),
        )
    )
    batches = (
        cache_misses[start : start + _WORDS_PER_CALL]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL)
    )
    new_ids = list(
        chain.from_iterable(_encode_words(tokenizer, batch) for batch in batches)
    )
    word_cache.update(
        islice(zip(cache_misses, new_ids), REMEMBERED_WORDS - len(word_cache))
    )

    encoded = pc.replace_with_mask(
        cached_ids, cached_ids.is_null(), pa.array(new_ids, cached_ids.type)
    ).take(words.indices)
    _, word_offsets, content = encoded.buffers()
    text_offsets = (
        np.frombuffer(word_offsets, np.int64)[sizes_to_offsets(words.per_text)]
        // ID_TYPE.itemsize
    )
    return np.frombuffer(content, ID_TYPE, text_offsets[-1]), np.diff(text_offsets)


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Return each word's token ids. Words of only a-z need no normalising or splitting and use the model directly."""
    is_plain = [word.isalpha() and word.islower() for word in words]
    fallback_ids = iter(
        _encode_lines(
            tokenizer, [word for word, plain in zip(words, is_plain) if not plain]
        )
    )
    tokenize = tokenizer.model.tokenize
    return [
        (
            b"".join(
                [token.id.to_bytes(4, "little") for token in tokenize(word.decode())]
            )
            if plain
            else next(fallback_ids)
        )
        for word, plain in zip(words, is_plain)
    ]


def _encode_lines(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Return each word's token ids from a single tokenizer call, using the added newline token as a delimiter."""
    (encoding,) = tokenizer.encode_batch_fast(
        [b"\n".join(words).decode(errors="replace")], add_special_tokens=False
    )
    ids = np.array(encoding.ids, ID_TYPE)
    content, width = ids.tobytes(), ID_TYPE.itemsize
    newline_offsets = (
        np.flatnonzero(ids == tokenizer.token_to_id("\n")) * width
    ).tolist()
    return [
        content[left + width : right]
        for left, right in pairwise([-width, *newline_offsets, len(content)])
    ]


def _split_into_pieces(
    documents: pa.RecordBatch, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // max_length)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    ) * max_length
    length = np.minimum(doc_tokens[doc_indices] - start, max_length)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(length * ID_TYPE.itemsize)),
        pa.py_buffer(ids),
    ]
    content = pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers).cast(
        pa.binary()
    )
    names = [*documents.schema.names, "start", "length", "doc_tokens", "ids"]
    return pa.record_batch(
        [
            *documents.take(doc_indices).columns,
            start,
            length,
            doc_tokens[doc_indices],
            content,
        ],
        names=names,
    )
