"""Pack documents into training sequences using multiway differencing (Karmarkar and Karp, 1982).

Pieces are hash-partitioned into pools of bounded size. Each pool is packed into as few sequences of near-equal
length as will hold it: the sequence count is increased until the longest one fits the capacity.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.tokenizing import ID_TYPE, tokenize_into_pieces
from tallyhouse.llm.words import sizes_to_offsets
from tallyhouse.sources.scratch import materialize

# Target pool size in sequences. At this size, rounding up to whole sequences adds about 0.1% padding.
SEQUENCES_PER_POOL = 512


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    max_padding: float = 0.03,
) -> DataFrame:
    """Split documents with `tokenize_into_pieces` and assign each piece a `sequence_id` and an `offset` within it.

    A document that fits in one sequence is not split unless padding in its pool would otherwise exceed
    `max_padding`. The pieces of a sequence are contiguous from offset 0. Sequence ids are unique but not
    consecutive.

    Every row is packed, including duplicates and rows with a null id. Null or empty text is packed as just
    `end_id`. Duplicates are assigned to pools independently, so they neither skew one task nor stay together.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and below 1")
    pieces = materialize(
        tokenize_into_pieces(documents, tokenizer_path, end_id, capacity)
    )
    n_pools = math.ceil(
        (pieces.agg(F.sum("length")).first()[0] or 1) / (capacity * SEQUENCES_PER_POOL)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        # Sort for deterministic output, since a retried task may receive its rows in a different order.
        order = np.lexsort(
            [pool[name].to_numpy() for name in ("start", "doc_no", "ticket")]
        )
        lengths = pool["length"].to_numpy()[order]
        sequence_ids = bin_pack_pieces(lengths, capacity)
        piece_indices, slice_starts, lengths, sequence_ids = fill_gaps(
            lengths, sequence_ids, capacity, max_padding
        )
        packed = pool.take(order[piece_indices])
        offsets = sizes_to_offsets(lengths)[:-1]
        spans = zip(
            packed["ids"].to_pylist(),
            slice_starts * ID_TYPE.itemsize,
            (slice_starts + lengths) * ID_TYPE.itemsize,
        )
        updated_columns = {
            "start": packed["start"].to_numpy() + slice_starts,
            "length": lengths,
            "ids": [ids[start:end] for ids, start, end in spans],
            "sequence_id": sequence_ids * n_pools + pool["pool"][0].as_py(),
            "offset": offsets - offsets[np.searchsorted(sequence_ids, sequence_ids)],
        }
        return pa.table({name: packed[name] for name in columns} | updated_columns)

    columns = pieces.columns
    piece_hash = xxhash64("doc_no", "start")
    pooled = pieces.withColumns(
        {"ticket": piece_hash, "pool": pmod(piece_hash, lit(n_pools))}
    )
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def build_padded_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `ids` and `piece_lengths` for attention masks.

    A sequence is padded to `capacity` unless its length is a power of two, in which case it can be batched as is.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    pad_length = (
        when(bit_count("tokens") > 1, capacity - col("tokens")).otherwise(0).cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    lengths = col("pieces.length").alias("piece_lengths")
    return sequences.select("sequence_id", concat(ids, padding).alias("ids"), lengths)


def bin_pack_pieces(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each piece a sequence id such that no sequence exceeds `capacity`.

    Each full-length piece gets its own sequence. For the rest, the sequence count is found by exponential search
    from the minimum their token count allows, followed by binary search.
    """
    is_short = lengths < capacity
    short_lengths = lengths[is_short]
    low = math.ceil(short_lengths.sum() / capacity) - 1
    high = len(short_lengths)
    best_assignment = np.arange(len(short_lengths))
    step = 1
    while high - low > 1:
        n_sequences = min(low + step, (low + high) // 2)
        assignment = partition_by_largest_differencing(short_lengths, n_sequences)
        if np.bincount(assignment, short_lengths).max() <= capacity:
            high, best_assignment = n_sequences, assignment
        else:
            low, step = n_sequences, 2 * step

    sequence_ids = high + np.cumsum(~is_short) - 1
    sequence_ids[is_short] = best_assignment
    return sequence_ids


def fill_gaps(
    lengths: np.ndarray, sequence_ids: np.ndarray, capacity: int, max_padding: float
) -> np.ndarray:
    """Split the shortest sequences across the largest gaps in the others, as needed to satisfy `max_padding`.

    Returns an array with one column per slice, sorted by sequence, and four rows: piece index, token offset
    within the piece, token count and destination sequence id.
    """
    totals = np.bincount(sequence_ids, lengths).astype(np.int64)
    max_sequences = max(
        math.ceil(totals.sum() / capacity),
        math.floor(totals.sum() / capacity / (1 - max_padding)),
    )
    removed_ids, retained_ids = np.split(
        np.argsort(totals, kind="stable"), [max(len(totals) - max_sequences, 0)]
    )
    fixed_pieces, moved_pieces = (
        np.flatnonzero(np.isin(sequence_ids, ids))
        for ids in (retained_ids, removed_ids)
    )

    piece_starts = sizes_to_offsets(lengths[moved_pieces])
    gap_starts = sizes_to_offsets(capacity - totals[retained_ids])
    boundaries = np.union1d(piece_starts, gap_starts[gap_starts < piece_starts[-1]])
    piece_indices, gap_indices = (
        np.searchsorted(starts, boundaries[:-1], side="right") - 1
        for starts in (piece_starts, gap_starts)
    )
    fixed_slices = (
        fixed_pieces,
        np.zeros_like(fixed_pieces),
        lengths[fixed_pieces],
        sequence_ids[fixed_pieces],
    )
    slices = np.hstack(
        [
            fixed_slices,
            (
                moved_pieces[piece_indices],
                boundaries[:-1] - piece_starts[piece_indices],
                np.diff(boundaries),
                retained_ids[gap_indices],
            ),
        ]
    )
    return slices[:, np.argsort(slices[-1], kind="stable")]


def partition_by_largest_differencing(sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Assign each size to one of `n_bins` bins such that the bin sums are nearly equal.

    Each size starts as its own partition, with all other bins empty. The two partitions with the greatest spread
    between their largest and smallest bin are merged, pairing largest with smallest, until one remains. A
    partition stores only its non-empty bins, as (sum, members) tuples in ascending order.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tie_break, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        smaller, merged = sorted((first, second), key=len)
        # Each partition's largest bins pair with the other's empty bins, so only this many need to be combined.
        overlap = max(len(smaller) + len(merged) - n_bins, 0)
        combined = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(merged[:overlap], reversed(smaller[:overlap]))
        ]
        del merged[:overlap]
        for bin_entry in combined + smaller[overlap:]:
            insort(merged, bin_entry)
        spread = merged[-1][0] - (merged[0][0] if len(merged) == n_bins else 0)
        heapq.heappush(heap, (-spread, tie_break, merged))

    assignment = np.empty(len(sizes), np.int64)
    for bin_id, (_, members) in enumerate(heap[0][2]):
        assignment[members] = bin_id
    return assignment
