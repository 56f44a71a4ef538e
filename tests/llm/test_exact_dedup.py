import re
from collections import Counter

import duckdb
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    sha256,
)
from tillwise.llm import queries
from tillwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


@pytest.mark.parametrize("fingerprint_bits", [64, 3])
def test_groups_by_normalized_text_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 25, 20) for seed in range(40)),
        *["the hot\n\ntext", "the hot text"] * 20,
    ]
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    docs = make_documents(spark, texts)
    assert collect_by_id(
        exact_duplicates(docs, fingerprint_bits),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ) == {
        doc_id: (
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == doc_id,
            sha256(text),
        )
        for doc_id, text in enumerate(normalized)
    }
    deduped = collect_by_id(drop_exact_duplicates(docs, fingerprint_bits), "text")
    assert deduped == {
        normalized.index(text): texts[normalized.index(text)] for text in normalized
    }


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_documents(
        spark, ["a", "a", "a", "b", "c", "c"], ids=[None, 4, 4, 4, None, None]
    )
    assert Counter(row[:4] for row in exact_duplicates(docs).collect()) == {
        (None, 4, 3, False): 1,
        (4, 4, 3, True): 2,
        (4, 4, 1, True): 1,
        (None, None, 2, True): 2,
    }
    assert Counter(map(tuple, drop_exact_duplicates(docs).collect())) == {
        (4, "a"): 1,
        (4, "b"): 1,
        (None, "c"): 1,
    }


def test_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.exact_duplicate_groups(spark, sample_dir).collect())
    ) == sorted(expected)
