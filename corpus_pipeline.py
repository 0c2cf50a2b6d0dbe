"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves its input columns. See each stage's operator for how it handles
nulls, duplicate rows and empty tables.

    spark-submit corpus_pipeline.py /data/tables /lake/corpus
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracklake.llm import jobs
from tracklake.llm.columns import restore_columns, stash_columns
from tracklake.llm.decontamination import find_contamination
from tracklake.llm.mixing import assign_cyclic_weights, plan_mix, materialize_mix
from tracklake.llm.near_duplicates import drop_near_duplicates
from tracklake.scratch import resolve_output_root
from tracklake.session import build_session
from tracklake.sources.parquet import replace_parquet


def _filter_docs(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame], *input_cols: str
) -> DataFrame:
    """Apply ``filter_fn`` to ``input_cols`` without letting it overwrite the original columns."""
    return restore_columns(
        docs, filter_fn(stash_columns(docs, **{name: name for name in input_cols}))
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    labels = jobs.read_corpus(spark, sf_dir, "labels")
    quality_filter = f"score >= {jobs.MIN_QUALITY}"
    return _filter_docs(
        docs,
        lambda df: jobs.with_quality_score(df, labels).filter(quality_filter),
        "doc_id",
        "text",
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark is 5% or more."""
    benchmark = jobs.read_corpus(spark, sf_dir, "benchmark")
    clean_filter = "NOT contaminated"
    return _filter_docs(
        docs, lambda df: find_contamination(df, benchmark).filter(clean_filter), "text"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    weights = assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    return _filter_docs(
        docs,
        lambda df: materialize_mix(plan_mix(df, weights)),
        "doc_id",
        "source",
        "text",
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write the token files, then read back each document's location and checksum."""
    return jobs.write_and_read_tokens(docs, out, tokenizer_dir=None)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``out`` for the next to read."""
    root = resolve_output_root(spark, out)
    docs = jobs.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"out": root} if stage is write_tokens else {}
        docs = replace_parquet(stage(spark, docs, sf_dir, **options), f"{root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "out", help="the folder for each stage's result and the token files"
    )
    arguments = vars(parser.parse_args())
    run(build_session(), **arguments).show()
