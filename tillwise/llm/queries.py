"""Predefined corpus queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, trim

from tillwise.llm.decontamination import find_contamination
from tillwise.llm.documents import collapse_whitespace
from tillwise.llm.exact_dedup import exact_duplicates
from tillwise.llm.language_id import identify_languages, train_language_model
from tillwise.llm.minhash import MinHashSettings
from tillwise.llm.near_dedup import near_duplicates
from tillwise.llm.packing import split_into_pieces, pack
from tillwise.llm.quality import (
    best_drop_share,
    fit_ranker,
    preferences_from_labels,
    rank_documents,
    threshold_by_quantile,
)
from tillwise.llm.substring_dedup import remove_repeats
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillwise.session import create_local_frame
from tillwise.sources.tables import read_table

TOKEN_LIMIT = 1024
# URL filtering rules for the crawl, as (action, host, path).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Flag documents in the 25% holdout split, which is excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a ranker trained without the holdout labels."""
    docs = load(spark, data_dir, "documents")
    train_labels = load(spark, data_dir, "labels").filter(~held_out())
    ranked = rank_documents(
        docs, fit_ranker(docs, preferences_from_labels(train_labels))
    )
    scored = threshold_by_quantile(ranked, best_drop_share(ranked, train_labels))
    return scored.select("doc_id", held_out(), "score", "predicted")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it matches."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        col("n_covered").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_covered") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicates(
        load(spark, data_dir, "documents"), MinHashSettings(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into sequences of at most 2,048 tokens."""
    return packing_plan(load(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    return pack(
        split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by duplicated 35-word passages, and hash the remaining text."""
    remaining_text = trim(collapse_whitespace("text"))
    return remove_repeats(load(spark, data_dir, "documents"), window=35).select(
        "doc_id",
        "n_words",
        col("n_covered").alias("n_removed"),
        sha2(remaining_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over 1,024 tokens."""
    return count_tokens(load(spark, data_dir, "documents")).withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation."""
    return exact_duplicates(load(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normal AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM normal WINDOW copies AS (PARTITION BY text)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, falling back to its aliases' URLs if no rule matches."""
    rules = create_local_frame(
        spark, URL_RULES, "action string, host string, path string"
    )
    return apply_url_rules(load(spark, data_dir, "pages"), rules)


# Returns only each page's directly matching rule and action; the alias fallback cannot be expressed in plain SQL.
URL_VERDICTS_SQL = f"""
WITH rules(action, suffix, prefix) AS (VALUES {", ".join(map(repr, URL_RULES))}),
places AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, suffix || prefix AS rule, action
FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(suffix || prefix) DESC) = 1
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the holdout split."""
    docs = load(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )
