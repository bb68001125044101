"""Test the built-in jobs on sample and empty tables, and the pipeline on a synthetic corpus."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import jobs, jobs_sql
from tallyhouse.llm.__main__ import main
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    replace_random_words,
)
from tests.support import get_data_folder, create_df, collect_sorted_rows

TABLES = ("documents", "labels", "embeddings", "pages")
DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "job", [jobs.nearest_vectors, jobs.warc_round_trip, jobs.url_verdicts]
)
def test_cli_job_matches_reference_sql(spark, tmp_path, job):
    data_dir = get_data_folder("sf0.1")
    main([job.__name__, data_dir, str(tmp_path / "result")])
    result = spark.read.parquet(str(tmp_path / "result"))
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(jobs_sql, job.__name__.upper()))
        assert result.columns == expected.columns
        assert collect_sorted_rows(result) == collect_sorted_rows(expected.fetchall())


@pytest.mark.parametrize(
    ("job", "flagged", "truth", "recall"),
    [
        (jobs.toxicity_scores, "predicted = 1", "toxic = 1", 0.85),
        (jobs.quality_verdicts, "rule IS NOT NULL", "quality = 0", 0.97),
        (jobs.site_quality_scores, "NOT kept", "quality = 0", 0.97),
    ],
)
def test_held_out_accuracy(spark, job, flagged, truth, recall):
    data_dir = get_data_folder("sf0.1")
    predictions = (
        job(spark, data_dir)
        .filter(jobs.is_held_out())
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        map(tuple, predictions.selectExpr(truth, flagged).collect())
    )
    assert confusion_matrix[True, True] >= recall * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False]


def test_empty_tables_give_empty_results(spark, tmp_path):
    for table in TABLES:
        schema = pq.read_schema(f"{get_data_folder('sf0.001')}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert not any(
            pool.map(
                lambda job: job(spark, str(tmp_path)).collect(),
                [*jobs.JOBS, corpus_pipeline.run],
            )
        )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus with one low-quality, toxic, exact-duplicate and near-duplicate document per ten."""
    rng, texts = Random(0), []
    for _ in range(40):
        clean = [generate_text(rng, rng.randint(150, 300)) for _ in range(8)]
        low_quality = clean[6].replace(" ", "$$$ ")
        toxic = replace_random_words(rng, clean[7], INSULTS)
        texts += [
            *clean[:6],
            low_quality,
            toxic,
            clean[0],
            replace_random_words(rng, clean[1], ["changed"]),
        ]
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)]
    labels = [
        (doc_id, int(doc_id % 10 != 6), int(doc_id % 10 == 7)) for doc_id in range(300)
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_mixes_and_packs_only_clean_deduplicated_documents(spark, planted):
    segments = corpus_pipeline.run(spark, planted).collect()
    copy_counts = Counter(segment.doc_id for segment in segments if segment.start == 0)
    clean_ids = [doc_id for doc_id in range(400) if doc_id % 10 < 6]
    assert set(copy_counts) <= set(clean_ids)
    assert [
        {copy_counts[doc_id] for doc_id in clean_ids if doc_id % 3 == source}
        for source in range(3)
    ] == [{1, 2}, {0, 1}, {0, 1}]


@pytest.mark.parametrize(
    ("stage", "stays"),
    [
        (corpus_pipeline.drop_low_quality, {1: 2, 2: 1, None: 1}),
        (corpus_pipeline.drop_toxic, {1: 2, 2: 1, None: 1, 3: len(EDGE_CASE_TEXTS)}),
        (
            corpus_pipeline.drop_near_duplicates,
            {1: 1, 2: 1, None: 1, 3: len(EDGE_CASE_TEXTS) - 2},
        ),
        (
            corpus_pipeline.mix_sources,
            {1: 6, 2: 1, None: 3, 3: 3 * (len(EDGE_CASE_TEXTS) - 3)},
        ),
    ],
)
def test_stage_preserves_schema_and_row_values_on_edge_cases(
    spark, planted, stage, stays
):
    rng = Random(1)
    rows = [(1, generate_text(rng, 80), "a")] * 2 + [
        (2, generate_text(rng, 60_000), "b"),
        (None, generate_text(rng, 80), None),
    ]
    documents = add_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, rows + [(3, text, "c") for text in EDGE_CASE_TEXTS]
        )
    )
    result = stage(spark, documents, planted)
    result_rows = collect_sorted_rows(result)
    assert result.dtypes == documents.dtypes and set(result_rows) <= set(
        collect_sorted_rows(documents)
    )
    assert Counter(row[0] for row in result_rows) == stays
