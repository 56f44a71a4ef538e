"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. The first four stages filter
rows and return all columns unchanged. Each handles empty input, extra columns of any name, nulls and
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.language_id import keep_identified, train_language_model
from tillwise.llm.near_dedup import drop_near_duplicates
from tillwise.llm.packing import split_into_pieces, pack
from tillwise.llm.queries import held_out, load
from tillwise.sources.scratch import new_scratch_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, has no letters, or has a probability below 0.5 for every trained language."""
    return keep_identified(docs, train_language_model(docs.filter(~held_out())))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the lowest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each connected component of near duplicates (five-word shingles, Jaccard >= 0.8).

    Rows with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most 2,048 tokens. Null text is treated as empty.

    Each piece includes its token ``ids`` and their checksum, so ``assemble_sequences`` needs no other input.
    """
    return pack(split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared scratch directory."""
    scratch_dir = new_scratch_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        path = str(scratch_dir / name)
        stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs
