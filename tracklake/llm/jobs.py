"""Jobs that apply each operator to a full table, using the corpus build settings.

Each job takes a Spark session and the input table directory. Where the result can be expressed in
SQL, the adjacent ``<JOB>_SQL`` constant holds the equivalent DuckDB query.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.chat import format_chats
from tracklake.llm.decontamination import find_contamination
from tracklake.llm.mixing import assign_cyclic_weights, plan_mix
from tracklake.llm.near_duplicates import find_near_duplicates
from tracklake.llm.quality import fit_quality_model
from tracklake.llm.repeated_spans import remove_repeated_spans
from tracklake.llm.token_files import read_token_files, write_token_files
from tracklake.llm.toxicity import fit_toxicity_model
from tracklake.llm.url_rules import (
    ListedRule,
    filter_urls,
    extract_host,
    match_listed_rule,
    mine_url_rules,
    extract_path,
)
from tracklake.llm.vector_duplicates import find_vector_duplicates
from tracklake.operators.joins import lookup
from tracklake.scratch import resolve_output_root

LISTED_URL_RULES = (
    ListedRule("allow", "com"),
    ListedRule("block", "example.com", "/en/"),
    ListedRule("allow", "www.example.com", "/en/"),
    ListedRule("block", "net", "/es/"),
    ListedRule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER, END_ID = "word_bpe_49k.json", 1
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.7
# (number of folds, index of the fold held out from training) for each classifier.
QUALITY_FOLD, TOXICITY_FOLD = (5, 0), (3, 1)


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_held_out(n_folds: int, holdout_fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == holdout_fold


def _training_labels(
    labels: DataFrame, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    return labels.filter(~_is_held_out(*fold)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _build_predictions(
    scored: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(*fold).alias("held_out"), "score", predicted
    )


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the ``quality`` labels outside the held-out fold, then score all documents."""
    return fit_quality_model(
        docs, _training_labels(labels, "quality", QUALITY_FOLD)
    ).score(docs)


def write_and_read_tokens(
    docs: DataFrame, out: str | None, tokenizer_dir: str | None
) -> DataFrame:
    """Write documents as token files under ``out`` and read back a listing of their contents."""
    tokens_dir = f"{resolve_output_root(docs.sparkSession, out)}/tokens"
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(docs, tokens_dir, tokenizer_path, END_ID)
    return read_token_files(docs.sparkSession, tokens_dir, with_ids=False)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    docs, items = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

BENCHMARK_OVERLAP_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS size
    FROM benchmark WHERE size > 0
), windows AS (
    SELECT item_id, size,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
), runs AS (
    SELECT doc, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc, item_id, unnest(range(place, place + size)) AS word
    FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc)
GROUP BY doc, doc_id, n_words
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the listed rules, falling back to mined rules.

    Rules are mined from pages that match a listed rule or whose last path number is the id of a
    labelled document. The latter count as blocked if that document is toxic or low quality.
    """
    pages, labels = (
        read_corpus(spark, data_dir, table) for table in ("pages", "labels")
    )
    flagged = (F.col("toxic") == 1) | (F.col("quality") == 0)
    reviews = labels.select(
        "doc_id", F.when(flagged, "block").when(~flagged, "allow").alias("review")
    )
    doc_id = F.regexp_extract(extract_path("url"), r"/(\d+)\D*$", 1).try_cast("bigint")
    url_doc_ids = pages.select("url", doc_id.alias("doc_id")).distinct()
    listed_verdict = match_listed_rule(
        extract_host("url"), extract_path("url"), LISTED_URL_RULES
    )["verdict"]
    url_reviews = lookup(url_doc_ids, reviews.distinct(), ["doc_id"], "left")
    mined_rules = mine_url_rules(
        url_reviews.withColumn("verdict", F.coalesce(listed_verdict, "review"))
    )
    output_cols = ("host", "path", "rule", "verdict", "combination", "confidence")
    return filter_urls(pages, mined_rules, LISTED_URL_RULES).select(
        "page_id", *output_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity after normalising obfuscated words."""
    docs, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    model = fit_toxicity_model(docs, _training_labels(labels, "toxic", TOXICITY_FOLD))
    return _build_predictions(model.score(docs), TOXICITY_FOLD, MIN_TOXICITY)


def vector_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    grouped = find_vector_duplicates(
        read_corpus(spark, data_dir, "embeddings"), threshold
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def token_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as range-coded token ids and verify them by reading the files back."""
    return write_and_read_tokens(
        read_corpus(spark, data_dir, "documents"), out, tokenizer_dir
    )


def document_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    docs = read_corpus(spark, data_dir, "documents")
    grouped = find_near_duplicates(docs, shingle_words, threshold)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


DOCUMENT_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW w AS (PARTITION BY doc ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER w IS NOT NULL
), sizes AS MATERIALIZED (
    SELECT doc, doc_id, count(shingle) AS n_shingles
    FROM docs LEFT JOIN shingles USING (doc) GROUP BY doc, doc_id
), shared AS MATERIALIZED (
    SELECT x.doc AS a, y.doc AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc = a JOIN sizes y ON y.doc = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached AS (
    SELECT doc, doc_id AS other FROM sizes
    UNION SELECT b, other FROM reached JOIN links ON doc = a
)
SELECT doc_id, n_shingles, min(other) AS component_id,
       coalesce(doc_id = component_id, false) AS kept
FROM sizes JOIN reached USING (doc)
GROUP BY doc, doc_id, n_shingles
"""


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the role order in every conversation and render it as ChatML."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus."""
    cleaned = remove_repeated_spans(read_corpus(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "n_sentences", "n_removed", "n_removed_words"
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Plan a corpus-sized data mix, assigning source weights 1, 2 and 3 round-robin."""
    docs = read_corpus(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), seed=seed)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality using learned attention over its passages."""
    docs, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    return _build_predictions(
        with_quality_score(docs, labels), QUALITY_FOLD, MIN_QUALITY
    )
