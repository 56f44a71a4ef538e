import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_text,
    reference_near_duplicates,
    generate_text,
)
from tests.support import executed_plan, to_tuples
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.near_dedup import drop_near_duplicates
from tillwise.llm.selection import BloomFilter, KeySet
from tillwise.operators import joins
from tillwise.session import create_local_frame


@pytest.fixture
def limit_broadcasts(spark, monkeypatch):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, "-1")
    yield lambda limit: monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    spark.conf.set(config_key, original_threshold)


@pytest.mark.parametrize(
    ("limit", "filtered"), [(2**20, False), (2**13, True), (700, True), (0, False)]
)
def test_key_set_split_is_exact_for_any_broadcast_limit(
    spark, limit_broadcasts, limit, filtered
):
    limit_broadcasts(limit)
    rows = [(i, i % 7) for i in range(-1500, 1500)] * 2 + [
        (None, 1),
        (1, None),
        (None, None),
    ]
    selected_keys = {*rows[:3000:3], (None, 1), (None, None), (9999, 0)}
    key_set = KeySet(
        create_local_frame(spark, [*selected_keys] * 2, "one int, other int"),
        ["one", "other"],
    )
    df = create_local_frame(spark, rows, "one long, other long")
    assert Counter(to_tuples(key_set.inside(df))) == Counter(
        row for row in rows if row in selected_keys
    )
    assert Counter(to_tuples(key_set.outside(df))) == Counter(
        row for row in rows if row not in selected_keys
    )
    assert (
        bool(re.search("BroadcastHashJoin.*_block", executed_plan(key_set.inside(df))))
        == filtered
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(10_000)
    bloom = BloomFilter(members_df, ["id"], blocks=30)
    assert bloom.sift(members_df, passing=True).count() == 10_000
    assert bloom.sift(spark.range(10_000, 110_000), passing=True).count() < 1500


@pytest.mark.parametrize("limit", [700, 0])
def test_exact_dedup_shuffles_rows_by_join_key_once(
    spark, tmp_path, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    make_documents(
        spark, [generate_text(seed % 70, 20) for seed in range(100)]
    ).write.parquet(str(tmp_path / "docs"))
    deduplicated_df = drop_exact_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(coalesce\(doc_id",
                executed_plan(deduplicated_df),
            )
        )
        == 1
    )
    assert sorted(collect_by_id(deduplicated_df, "text")) == list(range(70))


def test_near_dedup_with_bloom_filters_matches_reference(spark, limit_broadcasts):
    limit_broadcasts(700)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            mutate_text(generate_text(seed % 30, 120), seed % 4, seed)
            for seed in range(90)
        ),
    ]
    roots = {
        root
        for _, root in reference_near_duplicates(dict(enumerate(texts)), 5).values()
    }
    assert collect_by_id(
        drop_near_duplicates(make_documents(spark, texts)), "text"
    ) == {root: texts[root] for root in roots}
