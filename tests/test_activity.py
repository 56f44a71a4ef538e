"""Test active customer estimates and repurchase propensity computed from POS data."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    pos_row,
    product_row,
    to_pandas,
    to_tuples,
    sql,
    table,
)
from tillwise.operators.activity import (
    estimate_active_customers,
    build_monthly_sketches,
)
from tillwise.operators.propensity import predict_repurchase_probability
from tillwise.queries.audits import active_customers_estimate
from tillwise.queries.rfm import repurchase_propensity
from tillwise.queries.sql_parts import RFM_AGGREGATES, PRICED_LINES_CTE

EXACT_ACTIVE_CUSTOMERS = """
WITH lines AS (
    SELECT store_id, customer_id, date_trunc('month', purchase_time)::DATE AS month FROM pos
    WHERE store_id NOTNULL AND customer_id NOTNULL AND purchase_time NOTNULL
)
SELECT store_id, month, count(*), count(DISTINCT customer_id), (
    SELECT count(DISTINCT customer_id) FROM lines other
    WHERE other.store_id = lines.store_id AND date_diff('month', other.month, lines.month) BETWEEN 0 AND 11
) FROM lines GROUP BY store_id, month ORDER BY store_id, month
"""


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_active_customer_estimates_are_within_tolerance(spark, data_dir):
    estimates = sorted(to_tuples(active_customers_estimate(spark, data_dir)))
    for estimate, exact in zip(
        estimates, to_tuples(sql(data_dir, EXACT_ACTIVE_CUSTOMERS)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03, abs=1)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    pos_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id customer_id",
        "int(log2(1 + id)) store_id",
        "TIMESTAMP_NTZ '2024-01-09' purchase_time",
    )
    baseline, with_duplicates = (
        sorted(to_tuples(estimate_active_customers(build_monthly_sketches(df))))
        for df in (pos_df, pos_df.union(pos_df).repartition(7))
    )
    assert with_duplicates == [
        (store, month, 2 * count, *estimates)
        for store, month, count, *estimates in baseline
    ]
    assert [row[3] for row in baseline] == pytest.approx(
        [row[2] for row in baseline], rel=0.03
    )


def test_propensity_includes_features_as_of_cutoff(spark, data_dir):
    result_df = repurchase_propensity(spark, data_dir)
    aggregates_sql = RFM_AGGREGATES.replace("2025-01-01", "2024-10-01")
    expected_sql = f"WITH {PRICED_LINES_CTE} SELECT customer_id, {aggregates_sql} FROM pairs WHERE purchase_time < '2024-10-01' GROUP BY ALL"
    assert_same_rows(result_df.drop("probability"), sql(data_dir, expected_sql))
    assert to_pandas(result_df).probability.between(0, 1).all()


def test_propensity_outperforms_recency_on_held_out_quarter(spark, sample_dir):
    customers_pdf = to_pandas(repurchase_propensity(spark, sample_dir))
    holdout_sql = f"WITH {PRICED_LINES_CTE} FROM pairs WHERE purchase_time >= '2024-10-01' AND purchase_time < '2025-01-01'"
    repurchased = customers_pdf.customer_id.isin(
        sql(sample_dir, holdout_sql)["customer_id"].to_pylist()
    )
    assert area_under_curve(customers_pdf.probability, repurchased) > area_under_curve(
        -customers_pdf.recency_days, repurchased
    )
    assert customers_pdf.probability.mean() == pytest.approx(
        repurchased.mean(), abs=0.03
    )


def test_purchases_after_cutoff_do_not_leak_into_propensity(
    spark, awkward_dir, tmp_path
):
    pos = pq.read_table(f"{awkward_dir}/pos.parquet")
    pq.write_table(
        pos.filter(pc.less(pos["purchase_time"].cast("string"), "2024-10-01")),
        tmp_path / "pos.parquet",
    )
    pq.write_table(
        pq.read_table(f"{awkward_dir}/product.parquet"), tmp_path / "product.parquet"
    )
    without_future_data, with_future_data = (
        set(to_tuples(repurchase_propensity(spark, str(path))))
        for path in (tmp_path, awkward_dir)
    )
    assert without_future_data == with_future_data


@pytest.mark.parametrize(
    ("visits", "chances"),
    [
        ({1: ["2024-09-01"]}, [0.5]),
        ({1: ["2024-01-01", "2024-09-01"]}, [0.75]),
        ({1: ["2024-01-01", "2024-09-01"], 2: ["2024-01-01"]}, [0.5, 0.5]),
    ],
    ids=["no history", "one outcome", "nothing tells them apart"],
)
def test_propensity_falls_back_to_base_rate_with_insufficient_training_data(
    spark, visits, chances
):
    pos_df = table(
        spark,
        "pos",
        [
            pos_row(customer_id, "A", 1, day)
            for customer_id, days in visits.items()
            for day in days
        ],
    )
    result_df = predict_repurchase_probability(
        pos_df, table(spark, "product", [product_row("A", "1")]), "2024-10-01"
    )
    assert to_pandas(result_df).probability.tolist() == pytest.approx(chances, abs=1e-3)
