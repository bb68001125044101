"""Stupid-backoff language model scores (Brants et al., "Large Language Models in Machine Translation", 2007).

A word's score is the count of the longest known n-gram ending at that word, divided by the count of that n-gram's
context, times a fixed penalty per backoff step. The model is one count table per order, partitioned by n-gram
hash. It is joined to the documents' exploded n-grams and is never collected on a single node.

Documents are exploded in blocks, and n-grams are deduplicated within each block, so frequent n-grams do not become
hot keys. A block's n-grams for one partition are shuffled as a single row of arrays, at eight bytes per hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id, try_divide
from pyspark.sql.types import StructField, StructType

from tallyhouse.llm.words import Words, iter_chunks, sizes_to_offsets, total_words
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.partitions import repartition_for_fan_out
from tallyhouse.sources.scratch import materialize

BACKOFF_FACTOR = 0.4
# Bytes of text per block. Scoring a block needs about 50 times this much memory; the size does not affect scores.
BLOCK_BYTES = 2 * 2**20
# Each count table partition holds about this many corpus blocks' worth of n-grams.
BLOCKS_PER_BUCKET = 2


@dataclass(frozen=True)
class NgramCounts:
    """One count table per n-gram order, starting at 1. Each row holds a `bucket`'s sorted `hashes` and `counts`."""

    tables: tuple[DataFrame, ...]
    buckets: int
    words: int


def count_ngrams(
    corpus: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count all n-grams of up to `order` words in `text`. N-grams are case-sensitive and never span documents."""
    blocks, num_buckets, num_words = _build_blocks(corpus.select("text"), block_bytes)
    tables = (
        materialize(_build_count_table(_explode_ngrams(blocks, n, num_buckets)))
        for n in range(1, order + 1)
    )
    return NgramCounts(tuple(tables), num_buckets, num_words)


def score_with_counts(
    documents: DataFrame, model: NgramCounts, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each document's full text using n-gram counts from another corpus.

    Returns `doc_id`, `n_words`, `n_unknown` (out-of-vocabulary words, which are scored with a count of 1),
    `log10_score` (summed over the words) and `perplexity` (the inverse of their geometric mean score).

    Every row is scored, including duplicates and rows with a null id. A null or empty text has no words, a score
    of 0 and a null perplexity. Other columns are ignored.
    """
    blocks, _, _ = _build_blocks(documents.select("doc_id", "text"), block_bytes)
    counts_by_order = [
        _look_up_counts(_explode_ngrams(blocks, n, model.buckets), table, n)
        for n, table in enumerate(model.tables, start=1)
    ]
    return _aggregate_document_scores(
        blocks,
        counts_by_order,
        documents.schema["doc_id"],
        model.words,
        counted_in=False,
    )


def score_leave_one_out(
    documents: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each row like `score_with_counts`, using counts from all other rows, including its duplicates."""
    blocks, num_buckets, num_words = _build_blocks(
        documents.select("doc_id", "text"), block_bytes
    )
    counts_by_order = []
    for n in range(order, 0, -1):
        ngrams = _explode_ngrams(blocks, n, num_buckets)
        # Prune singleton n-grams, since they cannot occur in any other document.
        counts_by_order.append(
            _look_up_counts(ngrams, _build_count_table(ngrams, min_count=2), n)
        )
    return _aggregate_document_scores(
        blocks, counts_by_order, documents.schema["doc_id"], num_words, counted_in=True
    )


def _build_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int, int]:
    """Serialize documents into compressed blocks with unique ids. Return the blocks, bucket count and word count."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for chunk in iter_chunks(batch["text"], block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write(batch[chunk])
                num_words = total_words(batch["text"][chunk])
                yield pa.record_batch(
                    {"rows": [sink.getvalue().to_pybytes()], "words": [num_words]}
                )

    serialized = documents.mapInArrow(serialize_blocks, "rows binary, words long")
    blocks = materialize(serialized.withColumn("block", monotonically_increasing_id()))
    num_blocks, num_words = blocks.agg(count("*"), F.sum("words")).first()
    return (
        blocks.drop("words"),
        max(math.ceil(num_blocks / BLOCKS_PER_BUCKET), 1),
        num_words or 0,
    )


def _deserialize_block(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _to_table_keys(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to 63 bits, giving non-negative Spark longs that can be bucketed by range."""
    return (hashes >> np.uint64(1)).view(np.int64)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _explode_ngrams(blocks: DataFrame, n: int, num_buckets: int) -> DataFrame:
    """Return the distinct n-gram `hashes` and their `counts` for each `block`, partitioned by hash `bucket`."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["rows"]):
                words = Words.of(_deserialize_block(payload)["text"])
                hashes, counts = np.unique_counts(
                    _to_table_keys(
                        words.ngram_hashes(n)[-1][words.positions() >= n - 1]
                    )
                )
                bucket_ids, sizes = np.unique_counts((hashes >> 32) * num_buckets >> 31)
                list_arrays = (
                    pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)
                    for values in (hashes, counts.astype(np.int32))
                )
                columns = [
                    bucket_ids,
                    pa.repeat(block_id, len(bucket_ids)),
                    *list_arrays,
                ]
                yield pa.record_batch(
                    columns, names=["bucket", "block", "hashes", "counts"]
                )

    ngrams = blocks.mapInArrow(
        explode_blocks, "bucket long, block long, hashes array<long>, counts array<int>"
    )
    return repartition_for_fan_out(ngrams, "bucket")


def _build_count_table(ngrams: DataFrame, min_count: int = 1) -> DataFrame:
    def sum_counts(bucket_ngrams: pa.Table) -> pa.Table:
        hashes = _flatten_to_numpy(bucket_ngrams["hashes"])
        sort_idx = np.argsort(hashes, kind="stable")
        group_starts = np.flatnonzero(np.diff(hashes[sort_idx], prepend=-1))
        totals = np.add.reduceat(
            _flatten_to_numpy(bucket_ngrams["counts"])[sort_idx],
            group_starts,
            dtype=np.int64,
        )
        filtered_columns = (
            column[totals >= min_count]
            for column in (hashes[sort_idx[group_starts]], totals)
        )
        list_arrays = (
            pa.ListArray.from_arrays([0, len(column)], column)
            for column in filtered_columns
        )
        return pa.table(
            [bucket_ngrams["bucket"][:1], *list_arrays],
            names=["bucket", "hashes", "counts"],
        )

    return ngrams.groupBy("bucket").applyInArrow(
        sum_counts, "bucket long, hashes array<long>, counts array<long>"
    )


def _look_up_counts(ngrams: DataFrame, count_table: DataFrame, n: int) -> DataFrame:
    """Left-join exploded n-grams to a count table, returning counts aligned with each row's array of hashes."""

    def join_bucket(bucket_ngrams: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        lookup_keys = bucket_ngrams["hashes"].combine_chunks()
        hashes = _flatten_to_numpy(bucket_counts["hashes"])
        counts = np.append(_flatten_to_numpy(bucket_counts["counts"]), 0)
        indices = np.searchsorted(hashes, lookup_keys.flatten())
        indices[np.append(hashes, -1)[indices] != lookup_keys.flatten()] = -1
        matched_counts = pa.ListArray.from_arrays(
            sizes_to_offsets(lookup_keys.value_lengths().to_numpy()), counts[indices]
        )
        return bucket_ngrams.select(["block", "bucket"]).append_column(
            "counts", matched_counts
        )

    cogrouped = ngrams.groupBy("bucket").cogroup(count_table.groupBy("bucket"))
    joined = materialize(
        cogrouped.applyInArrow(
            join_bucket, "block long, bucket long, counts array<long>"
        )
    )
    return joined.withColumn("n", lit(n))


def _aggregate_document_scores(
    blocks: DataFrame,
    counts_by_order: list[DataFrame],
    doc_id_field: StructField,
    corpus_words: int,
    counted_in: bool,
) -> DataFrame:
    """Compute document scores from the joined counts. If `counted_in`, subtract each document's own counts first."""
    order = len(counts_by_order)

    def score_block(block: pa.Table, joined_counts: pa.Table) -> pa.Table:
        rows = _deserialize_block(block["rows"][0])
        words = Words.of(rows["text"])
        doc_indices = words.owners()
        positions = words.positions()
        # The count of the empty context is the size of the corpus.
        context_counts = np.maximum(corpus_words - counted_in * words.per_text, 1)[
            doc_indices
        ]
        scores = 1 / context_counts
        matched_order = np.zeros(len(doc_indices), np.int8)
        for n, hashes in enumerate(words.ngram_hashes(order), start=1):
            totals = _flatten_to_numpy(
                joined_counts.filter(joined_counts["n"].to_numpy() == n).sort_by(
                    "bucket"
                )["counts"]
            )
            is_complete = positions >= n - 1
            counts = np.zeros(len(doc_indices), np.int64)
            corpus_counts, doc_counts = _get_occurrence_counts(
                _to_table_keys(hashes[is_complete]), doc_indices[is_complete], totals
            )
            counts[is_complete] = corpus_counts - counted_in * doc_counts
            is_known = (counts > 0) & (context_counts > 0)
            scores[is_known], matched_order[is_known] = (
                counts[is_known] / context_counts[is_known],
                n,
            )
            context_counts = np.roll(counts, 1)

        backoff_steps = np.minimum(positions + 1, order) - np.maximum(matched_order, 1)
        log_scores = np.log10(scores) + backoff_steps * math.log10(BACKOFF_FACTOR)
        doc_totals = {
            "n_unknown": np.bincount(
                doc_indices[matched_order == 0], minlength=len(rows)
            ),
            "log10_score": np.bincount(doc_indices, log_scores, len(rows)).astype(
                float
            ),
        }
        return pa.table(
            {"doc_id": rows["doc_id"], "n_words": words.per_text, **doc_totals}
        )

    schema = StructType(
        [
            doc_id_field,
            *StructType.fromDDL("n_words long, n_unknown long, log10_score double"),
        ]
    )
    by_block = (
        repartition_for_fan_out(blocks, "block")
        .groupBy("block")
        .cogroup(
            repartition_for_fan_out(union_all(counts_by_order), "block").groupBy(
                "block"
            )
        )
    )
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words"))
    return by_block.applyInArrow(score_block, schema).withColumn(
        "perplexity", perplexity
    )


def _get_occurrence_counts(
    hashes: np.ndarray, doc_indices: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram occurrence's corpus and in-document counts. `totals` follows the sorted distinct hashes."""
    sort_idx = np.argsort(hashes, kind="stable")
    is_new_ngram = np.diff(hashes[sort_idx], prepend=-1) != 0
    group_ids = np.cumsum(
        is_new_ngram | (np.diff(doc_indices[sort_idx], prepend=-1) != 0)
    )
    corpus_counts = np.empty_like(hashes)
    doc_counts = np.empty_like(hashes)
    corpus_counts[sort_idx], doc_counts[sort_idx] = (
        totals[np.cumsum(is_new_ngram) - 1],
        np.bincount(group_ids)[group_ids],
    )
    return corpus_counts, doc_counts
