"""Predefined jobs: each applies one operator, with its production settings, to a folder of Parquet tables.

documents    doc_id, text, lang, source
labels       doc_id, quality, toxic (0 or 1, for some of the documents)
embeddings   vec_id, embedding
pages        page_id, url, html
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    isnull,
    lit,
    octet_length,
    transform,
    when,
)

from tallyhouse.llm import (
    backoff,
    mixing,
    near_duplicates,
    quality_rules,
    site_quality,
    toxicity,
    url_rules,
    warc,
)
from tallyhouse.llm.nearest import find_top_inner_products
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.words import word_count
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import repartition_small_scan
from tallyhouse.sources.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096

SITE_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)
# Blocklist applied when no site rule matches: gambling, pharmacy spam, adult sites, advertising and login pages.
BLOCKED_PATTERNS = (
    *("^casino^", "^poker^", "^bets^", "^betting^"),
    *("^pills^", "^viagra^", "||spam^"),
    *("||adult^", "^porn^", "^xxx^"),
    *("||ads^", "||adserver^"),
    *("/wp-login.php^", "/login?*redirect=", "^sessionid="),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out of classifier training for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "documents"))


def _read_training_set(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "documents"), read_table(
        spark, folder, "labels"
    ).filter(~is_held_out())


def learn_quality_rules_from_folder(
    spark: SparkSession, folder: str
) -> quality_rules.DecisionList:
    """Learn quality rules from the folder's labelled training documents."""
    return quality_rules.learn_quality_rules(*_read_training_set(spark, folder))


def train_toxicity_model_from_folder(
    spark: SparkSession, folder: str
) -> toxicity.ToxicityModel:
    """Train the dictionary-based toxicity model on the folder's labelled training documents."""
    return toxicity.train_toxicity_model(*_read_training_set(spark, folder))


def mix_with_defaults(documents: DataFrame) -> DataFrame:
    """Mix sources by `SOURCE_WEIGHTS`, targeting the input word count with at most three copies per document."""
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    return mixing.mix_sources(
        doc_sizes,
        mixing.assign_round_robin_weights(documents, SOURCE_WEIGHTS),
        share=1.0,
        max_copies=3,
    )


def pack_with_defaults(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents and return their pieces with `ids_crc32`. `tokenizer_folder` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = pack_documents(documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_no",
        "ids",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize vectors to 1/256 steps and find the top five inner-product neighbours of each id divisible by 50."""
    quantized = transform(
        "embedding",
        lambda x: when(F.abs(x) < float("inf"), floor(256 * x.cast("double"))),
    )
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return find_top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = mix_with_defaults(_read_documents(spark, folder))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    evaluated = quality_rules.evaluate_quality(
        _read_documents(spark, folder), learn_quality_rules_from_folder(spark, folder)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return backoff.score_leave_one_out(_read_documents(spark, folder), order=3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, folder), train_toxicity_model_from_folder(spark, folder)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece under the default packing, with a checksum instead of token ids."""
    return pack_with_defaults(_read_documents(spark, folder)).drop("ids")


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, using `source` as host and `lang` as path."""
    classifier = site_quality.train_text_classifier(*_read_training_set(spark, folder))
    scored = site_quality.score_with_sites(
        _read_documents(spark, folder), classifier, col("source"), col("lang")
    )
    meets_threshold = (col("score") >= 0.5).alias("kept")
    return scored.select(
        "doc_id",
        "score",
        meets_threshold,
        "text_score",
        "host",
        "path",
        "host_quality",
        "site_prior",
    )


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive at `output` or in scratch space, then read back each record's metadata."""
    archive = warc.Archive(spark, output or scratch_path(spark, "archive"))
    archive.write(read_table(spark, folder, "pages"))
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": warc.payload_digest("payload"),
    }
    records = materialize(
        archive.read(archive.index()).withColumns(payload_cols).drop("payload", "url")
    )

    join_key = coalesce("refers_to", "record_id").alias("response")
    responses = records.filter(isnull("refers_to")).select(
        join_key, col("page_id").alias("response_id"), *payload_cols
    )
    pages = records.select("page_id", "record_type", join_key)
    refers_to = when(col("record_type") == "revisit", col("response_id")).alias(
        "refers_to"
    )
    resolved = lookup_join(pages, responses.distinct(), "response", hot_in=pages)
    return resolved.select("page_id", *payload_cols, "record_type", refers_to)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching site `rule`, falling back to a blocklist `pattern`."""
    sites = spark.createDataFrame(pa.Table.from_pylist(SITE_RULES))
    patterns = spark.createDataFrame(
        pa.table({"pattern": BLOCKED_PATTERNS})
    ).withColumn("verdict", lit("block"))
    rules = url_rules.compile_site_rules(sites).unionByName(
        url_rules.compile_pattern_rules(patterns)
    )
    return url_rules.apply_url_rules(read_table(spark, folder, "pages"), rules).select(
        "page_id",
        url_rules.extract_host("url").alias("host"),
        url_rules.extract_path("url").alias("path"),
        when(col("rule_kind") == "site", col("rule")).alias("rule"),
        "verdict",
        when(col("rule_kind") == "pattern", col("rule")).alias("pattern"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8, five-word shingles)."""
    return near_duplicates.cluster_near_duplicates(_read_documents(spark, folder))


JOBS = (
    nearest_vectors,
    source_mix,
    quality_verdicts,
    backoff_scores,
    toxicity_scores,
    packed_pieces,
    site_quality_scores,
    warc_round_trip,
    url_verdicts,
    near_duplicate_classes,
)
