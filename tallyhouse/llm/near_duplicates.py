"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute the band hashes of each text and collapse exact duplicates into one `node`.
2. Shuffle nodes by band hash. Nodes that share no bucket need no comparisons.
3. Compare each remaining node with its `leader`, the most duplicated node it shares a bucket with. Nodes close to
   a leader form its `core`. Jaccard distance is a metric, so core members are guaranteed to match each other, and
   a large cluster of near-duplicates costs one comparison per node.
4. Split each leader's core and non-core nodes into separate blocks of bounded size. A tile pairs two blocks (or a
   block with itself) and holds the texts that share a bucket across the pair. Each task verifies every pair in
   its tile that shares a band or a leader, using the full n-gram sets.

As a result, each candidate pair is evaluated once regardless of how many bands it shares, skewed buckets are
spread across tasks instead of being capped, and candidate pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.minhash import Banding, Shingles
from tallyhouse.llm.rows import row_key, replicate_rows
from tallyhouse.llm.words import iter_chunks
from tallyhouse.operators.components import connected_components, local_component_roots
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import repartition_for_fan_out
from tallyhouse.sources.scratch import materialize

# Shingle texts in chunks small enough to stay in the CPU cache across all hash functions.
_BLOCK_BYTES = 2**19
# Minimum size a text counts for in a block, which bounds the pairs per tile as well as the shingles.
_MIN_SHINGLES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their `shingle_words`-gram sets have Jaccard similarity >= `threshold`.

    A pair at the threshold is found with probability `recall`, and more similar pairs with higher probability.
    Each block holds about `block_shingles` shingles, which bounds task memory without affecting the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    block_shingles: int = 2**17


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (lowest id in its connected component) and `n_links` (match count).

    Words are compared verbatim, ignoring only whitespace. A text shorter than one n-gram matches texts with the
    same words, so null, empty and blank texts form one cluster. Duplicate rows match each other. Rows with a null
    id are matched normally, but `class_id` is null only if no member of the cluster has an id. Other columns are
    ignored.
    """
    return _assign_clusters(documents, config, core_from=(1 + config.threshold) / 2)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row by id in each cluster (see `cluster_near_duplicates`), with all its columns."""
    # Link counts are not needed here, so any text that matches its leader can skip comparisons within the core.
    clusters = _assign_clusters(
        documents.select(row_key().alias("doc_id"), "text"), config, config.threshold
    )
    representatives = clusters.select(col("class_id").alias("row_key")).distinct()
    return replicate_rows(documents, representatives.withColumn("copies", lit(1)))


def find_near_duplicate_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return matching pairs of distinct texts: `doc_id` < `other_id` (the lowest id of each text) and `jaccard`."""

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _verify_pairs(tile, config)
        return pa.table(
            {
                "a": tile["node"].take(left),
                "b": tile["node"].take(right),
                "jaccard": jaccard,
            }
        )

    candidates = _find_candidates(
        documents, _build_nodes(_compute_signatures(documents, config))
    )
    tiles = _tiles(
        candidates, _group_candidates(candidates, config, core_from=math.inf)
    )
    pairs = tiles.applyInArrow(find_tile_pairs, "a long, b long, jaccard double")
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, candidates.select("node", "first_id").toDF(side, f"{side}_id"), side
        )
    ordered_ids = least("a_id", "b_id").alias("doc_id"), greatest("a_id", "b_id").alias(
        "other_id"
    )
    return pairs.select(*ordered_ids, "jaccard")


def _assign_clusters(
    documents: DataFrame, config: SimilarityConfig, core_from: float
) -> DataFrame:
    def summarize_tile_links(tile: pa.Table) -> pa.Table:
        left, right, _ = _verify_pairs(tile, config)
        node = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        linked_to = node[local_component_roots(np.stack([left, right]), len(tile))]
        return pa.table(
            {"node": node, "linked_to": linked_to, "links": n_links.astype(np.int64)}
        ).filter(n_links > 0)

    signatures = _compute_signatures(documents, config)
    nodes = _build_nodes(signatures)
    candidates = _find_candidates(documents, nodes)
    grouped = _group_candidates(candidates, config, core_from)
    core_links = grouped.filter("group.core").select(
        "node", "group.leader", col("group_copies") - col("copies")
    )
    tile_links = _tiles(candidates, grouped).applyInArrow(
        summarize_tile_links, "node long, linked_to long, links long"
    )
    all_links = materialize(tile_links.union(core_links))

    edges = (
        all_links.filter(col("node") != col("linked_to"))
        .select("node", "linked_to")
        .toDF("a", "b")
    )
    n_links = (col("copies") - 1 + zeroifnull("links")).alias("links")
    members = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .join(
            all_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .filter(isnotnull("root") | (col("copies") > 1))
        .select("digest", "first_id", coalesce("root", "node").alias("root"), n_links)
    )
    clusters = lookup_join(
        members,
        members.groupBy("root").agg(F.min("first_id").alias("class_id")),
        "root",
    )
    return lookup_join(
        signatures.select("doc_id", "digest"),
        clusters,
        "digest",
        "left",
        hot_in=signatures,
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        zeroifnull("links").alias("n_links"),
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256).substr(1, 32)).alias("digest")


def _compute_signatures(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, text `digest`, shingle count (`shingles`) and band hashes (`bands`)."""
    banding = Banding.for_recall(config.threshold, config.recall)

    @arrow_udf("shingles long, bands array<long>")
    def compute_signature(texts: pa.Array) -> pa.Array:
        shingle_counts = np.empty(len(texts), np.int64)
        bands = np.empty((len(texts), banding.bands), np.int64)
        for chunk in iter_chunks(texts, _BLOCK_BYTES):
            shingles = Shingles.of(texts[chunk], config.shingle_words)
            shingle_counts[chunk], bands[chunk] = (
                shingles.per_text,
                shingles.band_hashes(banding),
            )
        band_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * banding.bands, bands.ravel()
        )
        return pa.StructArray.from_arrays(
            [shingle_counts, band_lists], ["shingles", "bands"]
        )

    signatures = documents.select(
        "doc_id", _text_digest(), compute_signature("text").alias("signature")
    )
    return materialize(signatures.select("doc_id", "digest", "signature.*"))


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Deduplicate to one `node` per distinct text, with its signature, row count (`copies`) and lowest id."""
    signature = (first(name).alias(name) for name in ("shingles", "bands"))
    texts = signatures.groupBy("digest").agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id"), *signature
    )
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _find_candidates(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that share LSH `buckets` with other nodes, each with its `leader` and `text`."""
    # A single sort key that ranks nodes by copy count and breaks ties uniformly by hash.
    priority = least("copies", lit(2**20)) * 2**40 + pmod(xxhash64("node"), lit(2**40))
    node_buckets = nodes.select("node", "copies", explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            F.max(priority).alias("standing"),
            max_by("node", priority).alias("leader"),
        )
        .filter(col("size") > 1)
    )
    candidates = materialize(
        lookup_join(node_buckets, shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            max_by("leader", "standing").alias("leader"),
            collect_list("bucket").alias("buckets"),
        )
        .join(nodes, "node")
    )
    texts = lookup_join(
        documents.select(_text_digest(), "text"),
        candidates.select("digest", "node"),
        "digest",
    )
    return materialize(
        candidates.join(texts.select("node", "text").dropDuplicates(["node"]), "node")
    )


def _group_candidates(
    candidates: DataFrame, config: SimilarityConfig, core_from: float
) -> DataFrame:
    """Assign each `node` a `group` (`leader`, `core`, number of `blocks`) and add the group's total `group_copies`."""

    @arrow_udf("double")
    def jaccard(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for chunk in iter_chunks(texts, _BLOCK_BYTES // 4):
            shingles = Shingles.of(
                pa.concat_arrays([texts[chunk], other_texts[chunk]]),
                config.shingle_words,
            )
            scores[chunk] = shingles.jaccard(
                *np.arange(len(shingles.per_text)).reshape(2, -1)
            )
        return pa.array(scores)

    leaders = candidates.select("node", "text").toDF("leader", "leader_text")
    is_core = (jaccard("text", "leader_text") >= core_from).alias("core")
    with_leaders = lookup_join(candidates, leaders, "leader", hot_in=candidates)
    members = materialize(
        with_leaders.select("node", "copies", "shingles", "buckets", "leader", is_core)
    )
    n_blocks = ceil(
        F.sum(greatest("shingles", lit(_MIN_SHINGLES))) / config.block_shingles
    )
    groups = members.groupBy("leader", "core").agg(
        least(n_blocks, count("*")).alias("blocks"),
        F.sum("copies").alias("group_copies"),
    )
    group = struct("leader", "core", "blocks").alias("group")
    return materialize(
        lookup_join(members, groups, ["leader", "core"]).select(
            "node", "copies", "buckets", group, "group_copies"
        )
    )


def _tiles(candidates: DataFrame, grouped: DataFrame) -> GroupedData:
    """Replicate each candidate to one tile per block of the groups it shares a bucket with, except its own core."""
    node_buckets = grouped.select("node", "group", explode("buckets").alias("bucket"))
    bucket_groups = node_buckets.groupBy("bucket").agg(
        collect_set("group").alias("groups")
    )
    neighbor_groups = (
        lookup_join(node_buckets, bucket_groups, "bucket")
        .groupBy("node")
        .agg(
            first("group").alias("group"),
            array_distinct(flatten(collect_set("groups"))).alias("groups"),
        )
    )
    own_block = xxhash64("group", pmod(xxhash64("node"), "group.blocks"))
    other_block = xxhash64("other", "block_no")
    # Use the leader as an extra band: large clusters have so many pairs near the threshold that LSH would miss some.
    bands = array_append("bands", col("group.leader")).alias("bands")
    tiled = (
        neighbor_groups.join(
            candidates.select("node", "copies", "bands", "text"), "node"
        )
        .withColumn("other", explode("groups"))
        .filter(~col("group.core") | (col("other") != col("group")))
        .withColumn("block_no", explode(sequence(lit(0), col("other.blocks") - 1)))
        .withColumns(
            {
                "low": least(own_block, other_block),
                "high": greatest(own_block, other_block),
            }
        )
        .select(
            "low", "high", own_block.alias("block"), "node", "copies", bands, "text"
        )
    )
    return repartition_for_fan_out(tiled, "low", "high").groupBy("low", "high")


def _verify_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the Jaccard similarity of each candidate pair in a tile that meets the threshold."""
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    left_block, right_block = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    )
    is_candidate = np.zeros((len(left_block), len(right_block)), bool)
    for left_hashes, right_hashes in zip(bands[left_block].T, bands[right_block].T):
        is_candidate |= left_hashes[:, None] == right_hashes
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if tile["low"][0] == tile["high"][0] else is_candidate
    )
    left = left_block[rows]
    right = right_block[columns]
    jaccard = Shingles.of(tile["text"].combine_chunks(), config.shingle_words).jaccard(
        left, right
    )
    is_match = jaccard >= config.threshold
    return left[is_match], right[is_match], jaccard[is_match]
