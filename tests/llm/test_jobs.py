"""End-to-end tests for the corpus jobs and pipeline."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from tracklake.llm import jobs

EXTRA_COLUMNS = [
    *CONFLICTING_COLUMNS,
    "score",
    "kept",
    "size",
    "repeats",
    "spans",
    "epoch",
]


def query(data_dir, statement):
    connection = duckdb.connect()
    for name in (
        "documents",
        "benchmark",
        "labels",
        "pages",
        "embeddings",
        "conversations",
    ):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.benchmark_overlap, jobs.BENCHMARK_OVERLAP_SQL),
        (jobs.document_groups, jobs.DOCUMENT_GROUPS_SQL),
    ],
    ids=["benchmark_overlap", "document_groups"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_same_rows(job(spark, sample_dir).collect(), query(sample_dir, statement))


@pytest.mark.parametrize(
    "job, label, folds, fold",
    [(jobs.quality_scores, "quality", 5, 0), (jobs.toxicity_scores, "toxic", 3, 1)],
)
def test_classifier_per_class_recall_on_held_out_labels(
    spark, sample_dir, job, label, folds, fold
):
    true_labels = dict(query(sample_dir, f"SELECT doc_id, {label} FROM labels"))
    scored = job(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in scored
    )
    for value in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) >= 0.75 * len(predictions) > 0


@pytest.mark.parametrize(
    "job, ids",
    [
        (jobs.url_verdicts, "page_id FROM pages"),
        (jobs.vector_groups, "vec_id FROM embeddings"),
        (jobs.token_files, "doc_id FROM documents"),
        (jobs.rendered_chats, "DISTINCT conv_id FROM conversations"),
        (jobs.texts_without_repeats, "doc_id FROM documents"),
        (jobs.source_mix, "doc_id FROM documents"),
    ],
)
def test_job_preserves_all_input_ids(spark, sample_dir, job, ids):
    rows = job(spark, sample_dir).collect()
    assert_same_rows([row[:1] for row in rows], query(sample_dir, f"SELECT {ids}"))


def write_corpus(spark, data_dir, docs, labels, items):
    int_type, string_type = pa.int64(), pa.string()
    docs = table(spark, docs, doc_id=int_type, text=string_type, source=string_type)
    tables = {
        "documents": with_conflicting_columns(docs, EXTRA_COLUMNS),
        "labels": table(spark, labels, doc_id=int_type, quality=int_type),
        "benchmark": table(spark, items, item_id=int_type, text=string_type),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, out):
    good = [(n, generate_text(120 + n, n), "ab"[n % 2]) for n in range(60)]
    # Synthetic low-quality documents.
    low_quality = [
        (n, generate_text(99, n).upper().replace(" ", "!! "), "a")
        for n in range(100, 130)
    ]
    duplicates = [good[0], (200, good[1][1], "a"), (201, good[2][1] + " More.", None)]
    contaminated = [(300, f"{generate_text(96, 300)} {generate_text(24, 'item')}", "b")]
    edge_cases = [(400 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    edge_cases.append((None, generate_text(99, "x"), "b"))
    labels = [
        (n, int(not 100 <= n < 200))
        for n, *_ in good[::2] + low_quality[::2] + edge_cases[:-1]
    ]
    docs = good + low_quality + duplicates + contaminated + edge_cases
    items = [(1, generate_text(24, "item"))]
    tokens = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, labels, items), out
    )

    def read_stage(name):
        df = spark.read.parquet(f"{out}/{name}")
        assert df.columns == ["doc_id", "text", "source", *EXTRA_COLUMNS]
        return [
            tuple(row.values())
            for row in collect_and_check_passthrough(df, EXTRA_COLUMNS)
        ]

    assert_same_rows(
        read_stage("quality"), good + duplicates + contaminated + edge_cases
    )
    assert_same_rows(read_stage("near_duplicates"), good + contaminated + edge_cases)
    assert_same_rows(read_stage("decontamination"), good + edge_cases)
    mixed = read_stage("mixing")
    word_counts = Counter()
    for _, text, source in mixed:
        word_counts[source] += len((text or "").split())
    assert set(mixed) <= set(good + edge_cases) and word_counts["b"] == pytest.approx(
        2 * word_counts["a"], abs=3
    )
    assert Counter(row.doc_id for row in tokens.collect()) == Counter(
        n for n, *_ in mixed
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert (
        records(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])))
        == []
    )
