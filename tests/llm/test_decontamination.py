import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_contamination,
    collect_by_id,
    make_documents,
    generate_text,
    sha256,
    table,
    load_texts,
)
from tillwise.llm import queries
from tillwise.llm.decontamination import drop_contaminated, find_contamination
from tillwise.session import create_local_frame

QUESTION = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[15:]) + " and more"),
    (3, "One, two!"),
    (4, "again " * 12),
    (5, "ärger"),
    (None, generate_text(2, 10)),
    (6, None),
    (7, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{generate_text(3, 50)} {'_'.join(QUESTION).upper()}. {generate_text(4, 50)} one-two",
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[9:18]),
    " ".join(QUESTION[:10] + ["between"] + QUESTION[20:]),
    generate_text(2, 10) + " " + generate_text(2, 10),
    f"{generate_text(5, 400_000)} {' '.join(QUESTION[3:14])}",
]


@pytest.mark.parametrize("block_bytes", [2**20, 200])
def test_hits_items_spans_and_cleaned_text_match_brute_force(spark, block_bytes):
    docs = make_documents(spark, TEXTS)
    benchmark_df = create_local_frame(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    )
    expected = reference_contamination(dict(enumerate(TEXTS)), BENCHMARK_ITEMS, 10)
    rows = find_contamination(docs, benchmark_df, block_bytes=block_bytes).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        words, hit_positions, item_ids = expected[row.doc_id]
        assert (row.n_words, row.n_covered, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            hit_positions
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        remaining_words = reference_contamination({0: row.text}, [], 10)[0][0]
        assert remaining_words == [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        assert hit_positions or row.text == (TEXTS[row.doc_id] or "")
    clean_texts = collect_by_id(
        drop_contaminated(docs, benchmark_df, block_bytes=block_bytes), "text"
    )
    assert clean_texts == {
        doc_id: TEXTS[doc_id]
        for doc_id, (_, hit_positions, _) in expected.items()
        if not hit_positions
    }


def test_empty_benchmark_drops_no_documents(spark):
    benchmark_df = create_local_frame(spark, [], "item_id long, text string")
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_TEXTS), benchmark_df
    ).count() == len(EDGE_CASE_TEXTS)


def test_query_matches_brute_force_without_shuffle(spark, sample_dir):
    items = [(row["item_id"], row["text"]) for row in table(sample_dir, "benchmark")]
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert collect_by_id(
        result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == {
        doc_id: (
            len(words),
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hit_positions),
        )
        for doc_id, (words, hit_positions, item_ids) in reference_contamination(
            load_texts(sample_dir), items, 10
        ).items()
    }
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
