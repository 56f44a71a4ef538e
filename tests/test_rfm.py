"""Tests for RFM feature computation, checked against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.samples import EXPECTED_RFM, POS, PRODUCT
from tests.support import (
    assert_same_rows,
    executed_plan,
    pos_row,
    product_row,
    to_tuples,
    table,
)
from tillwise.operators import rfm, rfm_variants
from tillwise.queries import inputs
from tillwise.session import create_local_frame
from tillwise.sources.tables import load


@pytest.fixture
def sales(spark):
    return table(spark, "pos", POS), table(spark, "product", PRODUCT)


def test_edge_case_features_match_expected_in_customer_order(sales):
    assert to_tuples(rfm.sort_by_customer(rfm.rfm_dataset(*sales))) == EXPECTED_RFM


def test_pre_aggregating_prices_matches_joining_every_listing(sales):
    pos_df, product_df = sales
    transactions_df = rfm.select_transaction_values(
        rfm.price_sales(rfm.filter_identified_sales(pos_df), product_df)
    )
    assert_same_rows(rfm.with_recency(rfm.aggregate_rfm(transactions_df)), EXPECTED_RFM)


def test_duplicating_price_list_changes_only_spend(sales):
    pos_df, product_df = sales
    expected = [
        (*other_fields, spend and 2 * spend) for *other_fields, spend in EXPECTED_RFM
    ]
    assert_same_rows(rfm.rfm_dataset(pos_df, product_df.union(product_df)), expected)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.permutations(POS), st.integers(-3, 3))
def test_rfm_is_invariant_to_reordering_and_splitting_lines(
    spark, pos_rows, split_quantity
):
    split_rows = [
        (customer_id, code, units, *rest)
        for customer_id, code, quantity, *rest in pos_rows
        for units in (
            (None, None)
            if quantity is None
            else (split_quantity, quantity - split_quantity)
        )
    ]
    assert_same_rows(
        rfm.rfm_dataset(
            table(spark, "pos", split_rows), table(spark, "product", PRODUCT)
        ),
        EXPECTED_RFM,
    )


def test_recency_ignores_dst_transition_in_session_time_zone(spark, sales):
    pos_df = table(
        spark,
        "pos",
        [
            pos_row(1, "A", 1, "2024-09-08 00:00"),
            pos_row(2, "A", 1, "2024-09-07 00:00"),
        ],
    )
    assert_same_rows(
        rfm.rfm_dataset(pos_df, sales[1], "2024-09-09").select("recency_days"),
        [(1,), (2,)],
    )


def test_spend_stays_exact_beyond_bigint_range(spark):
    pos_df = table(spark, "pos", [pos_row(1, "A", 2**31 - 1, None)] * 3)
    product_df = table(spark, "product", [product_row("A", "9999999999.99")] * 2)
    assert rfm.rfm_dataset(pos_df, product_df).first().monetary_value == 6 * (
        2**31 - 1
    ) * Decimal("9999999999.99")


def test_supports_string_ids_numeric_codes_and_fractional_quantities(spark):
    schema = "customer_id string, product_code bigint, quantity decimal(8,3), purchase_time date"
    pos_df = create_local_frame(
        spark, [("C001", 5, Decimal("0.125"), date(2024, 12, 30))], schema
    )
    product_df = create_local_frame(
        spark, [(5, Decimal("9.99"))], "product_code bigint, price decimal(12,2)"
    )
    assert to_tuples(rfm.rfm_dataset(pos_df, product_df)) == [
        ("C001", 2, 1, Decimal("1.24875"))
    ]


def test_pos_is_scanned_once_with_column_pruning_and_filter_pushdown(spark, sample_dir):
    plan = executed_plan(rfm.rfm_dataset(*inputs.load_sales(spark, sample_dir)))
    [scan] = [
        node
        for node in plan.splitlines()
        if "FileScan" in node and "customer_id" in node
    ]
    assert "IsNotNull(customer_id)" in scan
    assert "store_id" not in scan and "loaded_at" not in scan and "Python" not in plan


def test_small_price_list_plans_broadcast_join_without_triggering_jobs(
    spark, sample_dir
):
    sales = inputs.load_sales(spark, sample_dir)
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    features_df = rfm.rfm_dataset(*sales)
    assert (
        get_job_count() == initial_job_count
        and "BroadcastHashJoin" in executed_plan(features_df)
    )


def test_variants_scan_pos_once_without_sorting_or_materialising(spark, awkward_dir):
    sales = inputs.load_sales(spark, awkward_dir)
    changes_df = load(spark, awkward_dir, "price_changes")
    for variant_df in (
        rfm_variants.compute_deduplicated_rfm(*sales),
        rfm_variants.compute_sale_price_rfm(*sales, changes_df),
    ):
        plan = executed_plan(variant_df)
        [scan] = [
            node
            for node in plan.splitlines()
            if "Scan" in node and "customer_id" in node
        ]
        assert "FileScan" in scan and "Sort" not in plan


def test_snapshots_count_purchases_strictly_before_snapshot_date(sales):
    snapshots_df = rfm_variants.compute_rfm_snapshots(
        *sales, [date(2024, 12, 2), date(2024, 12, 1), date(2023, 1, 1)]
    )
    assert_same_rows(
        snapshots_df,
        [
            (date(2024, 12, 1), 2, 335, 1, Decimal(102)),
            (date(2024, 12, 2), 1, 0, 1, Decimal("45.50")),
            (date(2024, 12, 2), 2, 336, 1, Decimal(102)),
            (date(2024, 12, 2), 8, 1, 1, Decimal(10)),
        ],
    )


def test_tied_values_get_equal_quantile_scores(spark):
    customers = [(i, 10 - i, 1, Decimal(i // 5)) for i in range(10)]
    schema = "customer_id bigint, recency_days bigint, frequency bigint, monetary_value decimal(33,2)"
    scored_df = rfm_variants.with_quantile_scores(
        create_local_frame(spark, customers, schema)
    )
    expected = [(i, 1 + i // 2, 1, 3 if i >= 5 else 1) for i in range(10)]
    assert_same_rows(scored_df.drop(*rfm.FEATURES), expected)


def test_rfm_totals_on_tpch_orders_mapped_to_pos_schema(spark, sample_dir):
    items_df, orders_df, parts_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("lineitem", "orders", "part")
    )
    pos_df = items_df.join(
        orders_df, items_df.l_orderkey == orders_df.o_orderkey
    ).selectExpr(
        "o_custkey customer_id",
        "l_partkey product_code",
        "int(l_quantity) quantity",
        "o_orderdate purchase_time",
    )
    product_df = parts_df.selectExpr(
        "p_partkey product_code", "cast(p_retailprice AS decimal(12,2)) price"
    )
    totals_df = rfm.rfm_dataset(pos_df, product_df).groupBy().sum(*rfm.FEATURES)
    assert to_tuples(totals_df) == [(13_195_982, 14_711, Decimal("1447849638.00"))]
