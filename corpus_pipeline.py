"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>

Each stage takes the session, the previous stage's output, and the input folder, whose `documents` and `labels`
tables are used to train the two filters. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import build_session
from tallyhouse.llm import jobs, near_duplicates, quality_rules, toxicity
from tallyhouse.llm.rows import row_key, replicate_rows
from tallyhouse.operators.partitions import repartition_small_scan
from tallyhouse.sources.scratch import scratch_path, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including those with null or empty text."""
    return quality_rules.drop_low_quality(
        docs, jobs.learn_quality_rules_from_folder(spark, sf_dir)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept, and duplicate rows are kept or dropped together."""
    return toxicity.drop_toxic(
        docs, jobs.train_toxicity_model_from_folder(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Repeated rows and texts without words count as duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the source mix, up to three copies each. Drop texts without words; treat null as a source."""
    mixed = jobs.mix_with_defaults(
        docs.select(row_key().alias("doc_id"), "source", "text")
    )
    return replicate_rows(docs, mixed.withColumnRenamed("doc_id", "row_key"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed chunk, with its token ids. Every duplicate is packed; null text is treated as empty."""
    return jobs.pack_with_defaults(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents. Each stage writes Parquet output, then frees its scratch space."""
    docs = repartition_small_scan(jobs.read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "input", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
