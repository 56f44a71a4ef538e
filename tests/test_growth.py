"""Tests that partition sizes and shuffle volume stay bounded as the POS data grows."""

import os
import random
import re

import pytest

from tests.support import (
    assert_same_rows,
    executed_plan,
    pos_row,
    product_row,
    sql,
    write_tables,
)
from tillwise.operators import baskets, groups, joins, segment_sales
from tillwise.queries import audits, fitting, inputs, rfm, transfer, trends

TASKS = 7


@pytest.fixture
def tills(spark, tmp_path, monkeypatch) -> str:
    """Write synthetic sales sized for ``TASKS`` partitions and a price list just over the broadcast limit."""
    rng = random.Random(0)
    pos_rows = [
        pos_row(
            visit % 90,
            f"c{code}",
            rng.randint(1, 3),
            f"2024-{1 + visit % 11:02}-{1 + visit % 28:02}",
        )
        for visit in range(300)
        for code in rng.sample(range(205), 10)
    ]
    product_rows = [
        product_row(f"c{code}", f"{code}.50", category=f"k{code % 3}")
        for code in range(200)
    ]
    data_dir = write_tables(
        tmp_path, pos=pos_rows, product=product_rows, segment_history=[]
    )
    monkeypatch.setattr(
        groups,
        "FILE_BYTES_PER_TASK",
        os.path.getsize(tmp_path / "pos.parquet") // TASKS + 1,
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield data_dir
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)


@pytest.fixture
def line_tasks(spark, monkeypatch) -> list:
    """Record the partition count each time POS lines are repartitioned on keys that include ``purchase_time``."""
    dataframe_cls = type(spark.range(0))
    partition_counts = []
    original_repartition = dataframe_cls.repartition

    def repartition_spy(df, num_partitions, *keys):
        if "purchase_time" in keys:
            partition_counts.append(num_partitions)
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    return partition_counts


def test_partition_count_scales_with_pos_size_not_lookup_size(spark, tills):
    pos_df, product_df = inputs.load_sales(spark, tills)
    for lines_df, expected_partitions in (
        (pos_df, TASKS),
        (pos_df.union(pos_df), 2 * TASKS),
        (pos_df.join(product_df, "product_code"), TASKS),
    ):
        assert (
            groups.repartition_by_input_size(
                lines_df, ["customer_id"]
            ).rdd.getNumPartitions()
            == expected_partitions
        )
    assert "REPARTITION_BY_COL" in executed_plan(
        groups.repartition_by_input_size(pos_df.localCheckpoint(), ["customer_id"])
    )


def test_lines_are_not_sorted_or_aggregated_before_repartition_by_visit(spark, tills):
    features_df = rfm.rfm_dataset(spark, tills)
    _, pre_shuffle_plan = executed_plan(features_df).split(
        f", {TASKS}), REPARTITION_BY_NUM"
    )
    assert "ShuffledHashJoin" in pre_shuffle_plan and not re.search(
        "Sort|Aggregate", pre_shuffle_plan
    )
    assert_same_rows(features_df, sql(tills, rfm.RFM_DATASET_SQL))


def test_infrequent_product_pairs_are_not_shuffled_or_materialised(
    spark, tills, monkeypatch
):
    original_materialise = baskets.materialise
    materialised_dfs = []
    monkeypatch.setattr(
        baskets,
        "materialise",
        lambda df: materialised_dfs.append(df) or original_materialise(df),
    )
    assert_same_rows(
        trends.segment_cross_sell(spark, tills),
        expected := sql(tills, trends.SEGMENT_CROSS_SELL_SQL),
    )
    [pairs_df] = [df for df in materialised_dfs if "baskets" in df.columns]
    assert 0 < 2 * pairs_df.count() == expected.num_rows
    [partition_keys] = re.findall(
        r"Exchange hashpartitioning\((.*)\)", executed_plan(pairs_df)
    )
    assert "other" not in partition_keys


def test_rfm_by_category_expands_lines_for_overall_totals_after_shuffle(spark, tills):
    features_df = rfm.rfm_by_category(spark, tills)
    post_shuffle_plan, pre_shuffle_plan = executed_plan(features_df).split(
        f", {2 * TASKS}), REPARTITION_BY_NUM"
    )
    assert post_shuffle_plan.count("Exchange") == 2 and not re.search(
        "Expand|Generate|Sort|Aggregate", pre_shuffle_plan
    )
    assert_same_rows(features_df, sql(tills, rfm.RFM_BY_CATEGORY_SQL))


def test_top_products_aggregate_by_cluster_and_code_before_price_join(
    spark, tills, monkeypatch
):
    original_attach = joins.Lookup.attach
    join_input_counts = []

    def attach_spy(lookup, df, *args):
        if "price" in lookup.frame.columns:
            join_input_counts.append(df.count())
        return original_attach(lookup, df, *args)

    monkeypatch.setattr(joins.Lookup, "attach", attach_spy)
    clusters_df = spark.range(90).selectExpr("id customer_id", "int(id % 2) cluster")
    assert (
        segment_sales.find_top_products(
            *inputs.load_sales(spark, tills), clusters_df
        ).count()
        == 20
    )
    assert 0 < sum(join_input_counts) <= 2 * 205


def test_monthly_sales_join_stage_does_not_sort_or_aggregate_lines(spark, tills):
    monthly_sales_df = transfer.sql_source(spark, tills)
    _, pre_shuffle_plan = executed_plan(monthly_sales_df).split(
        "REBALANCE_PARTITIONS_BY_COL"
    )
    post_join_plan, _ = pre_shuffle_plan.split("ShuffledHashJoin")
    assert "Sort" not in pre_shuffle_plan and "Aggregate" not in post_join_plan
    assert_same_rows(monthly_sales_df, sql(tills, transfer.MONTHLY_TRADE_SQL))


def test_lifetime_value_aggregates_in_bounded_partitions(spark, tills, line_tasks):
    assert rfm.customer_lifetime_value(spark, tills).count() == 90
    assert line_tasks == [TASKS]


def test_quintile_scores_aggregate_in_bounded_partitions(spark, tills, line_tasks):
    assert_same_rows(
        rfm.rfm_quintile_scores(spark, tills), sql(tills, rfm.RFM_QUINTILE_SCORES_SQL)
    )
    assert line_tasks == [TASKS]


def test_trimmed_segments_aggregate_in_bounded_partitions(spark, tills, line_tasks):
    assert fitting.segments_trimmed(spark, tills).count() == 90
    assert line_tasks == [TASKS]


def test_segments_per_store_aggregate_in_bounded_partitions(spark, tills, line_tasks):
    assert fitting.segments_per_store(spark, tills).count() == 90
    assert line_tasks == [TASKS]


def test_propensity_aggregates_visits_in_bounded_partitions(spark, tills, line_tasks):
    assert rfm.repurchase_propensity(spark, tills).count() == 90
    assert line_tasks == [TASKS]


def test_monthly_revenue_aggregates_in_bounded_partitions(spark, tills, line_tasks):
    assert_same_rows(
        trends.segment_monthly_revenue(spark, tills),
        sql(tills, trends.SEGMENT_MONTHLY_REVENUE_SQL),
    )
    assert line_tasks == [TASKS]


def test_audit_shuffles_lines_once_into_bounded_partitions(spark, tills):
    audit_df = audits.pos_line_audit(spark, tills)
    _, pre_shuffle_plan = executed_plan(audit_df).split(
        f", {2 * TASKS}), REPARTITION_BY_NUM"
    )
    assert not re.search("hashpartitioning|Aggregate", pre_shuffle_plan)
    assert_same_rows(audit_df, sql(tills, audits.POS_LINE_AUDIT_SQL))
