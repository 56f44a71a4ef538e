"""Tests that the POS streaming jobs limit shuffle volume while still handling edge-case rows correctly."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import pytest

from tests.support import (
    assert_same_rows,
    pos_row,
    product_row,
    sql,
    table,
    write_tables,
)
from tillwise.operators import joins
from tillwise.queries import inputs, streams
from tillwise.queries.rfm import RFM_DATASET_SQL
from tillwise.sources.tables import load_stream, read_stream
from tillwise.streaming.customers import LiveSegments, RfmStream
from tillwise.streaming.prices import StreamPrices
from tillwise.streaming.sales import DailyActivityStream

VISITS, BASKET, CUSTOMERS = 300, 6, 10
CENTRES = [(1, 0, 0, 1, 3), (1, 1, 0, 1, 8), (1, 2, 0, 30, 20_000)]

# Synthetic baskets: every sequence of up to three listed, unlisted or null product codes, then rows with null fields.
EDGE_CASE_BASKETS = [
    codes
    for size in (1, 2, 3)
    for codes in product(["A", "", "unpriced", "x", "y", None], repeat=size)
]
EDGE_CASE_POS_ROWS = [
    pos_row(customer_id, code, 1, "2025-01-04", store=customer_id)
    for customer_id, codes in enumerate(EDGE_CASE_BASKETS)
    for code in codes
]
EDGE_CASE_POS_ROWS += [
    pos_row(*fields)
    for fields in product(
        [-1, None],
        ["x", "A"],
        [2, None],
        ["2025-01-04", "2024-01-01", None],
        [-1, None],
    )
]
EDGE_CASE_PRODUCT_ROWS = [
    product_row("A", "1"),
    product_row("A", "2"),
    product_row("", "4"),
    product_row("unpriced", None),
    product_row(None, "8"),
]
EDGE_CASE_TABLES = {
    "odd rows": {"pos": EDGE_CASE_POS_ROWS, "product": EDGE_CASE_PRODUCT_ROWS},
    "no lines": {"pos": [], "product": EDGE_CASE_PRODUCT_ROWS},
    "no listings": {"pos": EDGE_CASE_POS_ROWS, "product": []},
}


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    rows: int


def find_shuffles(node) -> Iterator[ShuffleMetrics]:
    if node.nodeName() == "Exchange":
        yield ShuffleMetrics(
            set(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
    for index in range(node.children().size()):
        yield from find_shuffles(node.children().apply(index))


def run_and_collect_shuffles(job, data_dir) -> list[ShuffleMetrics]:
    """Process all available input in one micro-batch and return its shuffle metrics."""
    query = job.start(load_stream(job.folder.spark, data_dir, "pos"))
    query.awaitTermination()
    return list(
        find_shuffles(query._jsq.streamingQuery().lastExecution().executedPlan())
    )


@pytest.fixture
def tills(spark, tmp_path) -> str:
    """Write synthetic sales for one store and one day, with a few repeat customers."""
    pos_rows = [
        pos_row(
            visit % CUSTOMERS,
            f"c{(visit + item) % 200}",
            1,
            f"2025-01-04 {visit // 60:02}:{visit % 60:02}",
        )
        for visit in range(VISITS)
        for item in range(BASKET)
    ]
    return write_tables(
        tmp_path,
        pos=pos_rows,
        product=[product_row(f"c{code}", f"{code}.50") for code in range(200)],
    )


@pytest.fixture
def long_list(spark, monkeypatch):
    """Prevent any non-empty price list from being broadcast, and disable AQE to match streaming execution."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_daily_activity_shuffles_customers_once_per_day_not_per_visit(
    spark, tills, folder
):
    job = DailyActivityStream(folder, StreamPrices(*inputs.load_sales(spark, tills)))
    assert [
        row_count
        for columns, row_count in run_and_collect_shuffles(job, tills)
        if "customer_id" in columns
    ] == [VISITS + CUSTOMERS]
    assert_same_rows(job.read(), sql(tills, streams.DAILY_ACTIVITY_SQL))


def test_daily_amounts_prune_timestamps_before_price_join(
    spark, tills, folder, long_list
):
    job = DailyActivityStream(folder, StreamPrices(*inputs.load_sales(spark, tills)))
    [shuffled_cols] = [
        columns
        for columns, _ in run_and_collect_shuffles(job, tills)
        if "quantity" in columns
    ]
    assert not shuffled_cols & {"purchase_time", "loaded_at"}
    assert_same_rows(job.read(), sql(tills, streams.DAILY_ACTIVITY_SQL))


def test_daily_visits_join_large_price_list_per_basket_not_per_line(
    spark, tills, folder, long_list
):
    job = DailyActivityStream(folder, StreamPrices(*inputs.load_sales(spark, tills)))
    assert (
        max(
            row_count
            for columns, row_count in run_and_collect_shuffles(job, tills)
            if "customer_id" in columns
        )
        <= 2 * VISITS
    )
    assert_same_rows(job.read(), sql(tills, streams.DAILY_ACTIVITY_SQL))


def test_listed_baskets_avoids_skew_on_hot_product_and_customer_keys(spark, long_list):
    pos_df = spark.range(4000).selectExpr(
        "1 customer_id", "id purchase_time", "'A' product_code"
    )
    prices = StreamPrices(pos_df, table(spark, "product", EDGE_CASE_PRODUCT_ROWS))
    partition_sizes = (
        prices.listed_baskets(pos_df, ["customer_id", "purchase_time"])
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert (
        sum(partition_sizes) == 4000
        and len(partition_sizes) > 1
        and max(partition_sizes) < 1.2 * min(partition_sizes)
    )


@pytest.mark.parametrize("tables", EDGE_CASE_TABLES.values(), ids=EDGE_CASE_TABLES)
def test_daily_activity_counts_visits_with_any_listed_product(
    spark, tmp_path, long_list, tables
):
    data_dir = write_tables(tmp_path, **tables)
    assert_same_rows(
        streams.stream_daily_activity(spark, data_dir),
        sql(data_dir, streams.DAILY_ACTIVITY_SQL),
    )


def test_rfm_visits_join_large_price_list_per_basket_not_per_line(
    spark, tills, folder, long_list
):
    job = RfmStream(folder, StreamPrices(*inputs.load_sales(spark, tills)))
    assert (
        max(
            row_count
            for columns, row_count in run_and_collect_shuffles(job, tills)
            if "purchase_time" in columns
        )
        == VISITS
    )
    assert_same_rows(job.read(), sql(tills, RFM_DATASET_SQL))


@pytest.mark.parametrize("tables", EDGE_CASE_TABLES.values(), ids=EDGE_CASE_TABLES)
def test_rfm_stream_counts_visits_with_any_listed_product(
    spark, tmp_path, long_list, tables
):
    data_dir = write_tables(tmp_path, **tables)
    assert_same_rows(
        streams.stream_rfm(spark, data_dir), sql(data_dir, RFM_DATASET_SQL)
    )


def test_live_segments_join_large_price_list_per_basket_not_per_line(
    spark, tills, tmp_path, folder, long_list
):
    write_tables(tmp_path, saved_centres=CENTRES)
    job = LiveSegments(
        folder,
        StreamPrices(*inputs.load_sales(spark, tills)),
        inputs.load_active_model(spark, tills),
    )
    assert (
        max(
            row_count
            for columns, row_count in run_and_collect_shuffles(job, tills)
            if "purchase_time" in columns
        )
        == VISITS
    )
    assert_same_rows(job.read(), sql(tills, streams.LIVE_SEGMENTS_SQL))


def test_live_segments_resume_split_baskets_across_join_strategy_changes(
    spark, tmp_path, folder, long_list, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        pos=EDGE_CASE_POS_ROWS,
        product=EDGE_CASE_PRODUCT_ROWS,
        saved_centres=CENTRES,
    )
    landing_dir = str(tmp_path / "landing")
    model = inputs.load_active_model(spark, data_dir)
    for batch_index, broadcast_limit in enumerate([1, 2**20, 1]):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
        table(spark, "pos", EDGE_CASE_POS_ROWS[batch_index::3]).write.parquet(
            landing_dir, mode="append"
        )
        job = LiveSegments(
            folder, StreamPrices(*inputs.load_sales(spark, data_dir)), model
        )
        job.catch_up(read_stream(spark, landing_dir, "pos"))
    assert_same_rows(job.read(), sql(data_dir, streams.LIVE_SEGMENTS_SQL))
