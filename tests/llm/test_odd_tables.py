"""Test every operator and stage on empty input and on input with nulls, duplicates and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.exact_dedup import exact_duplicates
from tillwise.llm.language_id import identify_languages, train_language_model
from tillwise.llm.near_dedup import near_duplicates
from tillwise.llm.quality import (
    fit_ranker,
    preferences_from_labels,
    rank_documents,
    threshold_by_quantile,
)
from tillwise.llm.substring_dedup import remove_repeats
from tillwise.llm.token_counts import count_tokens
from tillwise.session import create_local_frame


def quality(docs):
    labels_df = docs.withColumn("quality", col("doc_id") % 2)
    return threshold_by_quantile(
        rank_documents(docs, fit_ranker(docs, preferences_from_labels(labels_df))), 0.5
    )


ROW_PRESERVING_OPERATORS = {
    "quality": quality,
    "decontamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", col("doc_id"))
    ),
    "near duplicates": near_duplicates,
    "packing": lambda docs: corpus_pipeline.packing(docs.sparkSession, docs, "").filter(
        "piece = 0"
    ),
    "repeats": remove_repeats,
    "token counts": count_tokens,
    "exact duplicates": exact_duplicates,
    "languages": lambda docs: identify_languages(docs, train_language_model(docs)),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark, tmp_path_factory):
    rows = [
        (doc_id, text, ["en", "de", None][doc_id % 3], None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, None, None),
        (None, generate_text(1, 60), "en", "a"),
        *[(3, generate_text(2, 60), "en", "a")] * 2,
    ]
    df = create_local_frame(
        spark,
        rows * (request.param == "odd"),
        "doc_id long, text string, lang string, source string",
    )
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "a.b c")}
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("operator", ROW_PRESERVING_OPERATORS)
def test_returns_one_row_per_input_row(docs, operator):
    rows = ROW_PRESERVING_OPERATORS[operator](docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert all(
        None not in row and "extra" not in row
        for row in map(tuple, rows)
        if row[0] is not None
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filtering_stages_return_rows_unchanged(spark, sample_dir, docs, name, stage):
    filtered_df = stage(spark, docs, sample_dir)
    assert filtered_df.dtypes == docs.dtypes
    before = Counter(docs.collect())
    after = Counter(filtered_df.collect())
    assert after <= before and bool(after) == bool(before)
