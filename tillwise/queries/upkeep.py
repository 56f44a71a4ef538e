"""Queries that maintain tables through merges, backfills and compaction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import upkeep
from tillwise.plans.erasure import DATE_COLUMN_BY_TABLE, erase_expired
from tillwise.plans.incremental import IncrementalRfm
from tillwise.queries import inputs, outputs
from tillwise.queries.sql_parts import (
    LATEST_RUN_SUBQUERY,
    RFM_AGGREGATES,
    MEMBERS_CTE,
    PRICED_LINES_CTE,
    POINTS_CTE,
)
from tillwise.sources.tables import load


def rfm_incremental_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge POS line items one load year at a time and return the current RFM row for each customer."""
    table = IncrementalRfm(outputs.folder(spark, target, "incremental-rfm"))
    table.merge_load_years(*inputs.load_sales(spark, data_dir))
    return table.read()


RFM_INCREMENTAL_MERGE_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT customer_id, max(purchase_time) AS last_purchase_date, {RFM_AGGREGATES} FROM pairs GROUP BY customer_id
"""


def rfm_snapshot_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill an RFM snapshot for each month of 2024, covering all purchases up to the end of that month."""
    snapshot_dates = [
        date(2024 + month // 12, month % 12 + 1, 1) for month in range(1, 13)
    ]
    return upkeep.backfill_snapshots(
        *inputs.load_sales(spark, data_dir),
        outputs.folder(spark, target, "snapshots"),
        snapshot_dates,
    )


RFM_SNAPSHOT_BACKFILL_SQL = f"""
WITH {PRICED_LINES_CTE}, dates AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS midnight
)
SELECT midnight::DATE AS analysis_date, customer_id, date_sub('day', max(purchase_time), midnight) AS recency_days,
    count(DISTINCT purchase_time) AS frequency, sum(quantity * price)::DECIMAL(33, 2) AS monetary_value
FROM pairs JOIN dates ON purchase_time < midnight GROUP BY midnight, customer_id
"""


def rfm_latest_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact the append-only RFM extract to the latest valid row for each customer."""
    return upkeep.compact_loads(
        load(spark, data_dir, "rfm_extract"),
        outputs.folder(spark, target, "latest-load"),
    )


RFM_LATEST_LOAD_SQL = f"""
WITH {POINTS_CTE}
SELECT *, count(*) OVER (PARTITION BY customer_id) - 1 AS rows_replaced FROM points WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY analysis_date DESC, monetary_value DESC, frequency DESC, recency_days
) = 1
"""


def current_segments_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the stored segmentation runs one at a time and return each customer's current segment."""
    table = upkeep.CurrentSegments(outputs.folder(spark, target, "current-segments"))
    table.merge_runs(inputs.load_segment_history(spark, data_dir))
    return table.read()


CURRENT_SEGMENTS_SQL = f"""
WITH {MEMBERS_CTE}
SELECT customer_id, run_date, cluster, description, min(run_date) OVER customer AS first_run_date FROM members
WINDOW customer AS (PARTITION BY customer_id) QUALIFY run_date = max(run_date) OVER customer
"""


def price_list_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge all price changes, including late, duplicate and corrected ones, into one price per product code."""
    price_list = upkeep.PriceList(outputs.folder(spark, target, "price-list"))
    price_list.start_from(load(spark, data_dir, "product"))
    price_list.apply(load(spark, data_dir, "price_changes"))
    return price_list.read()


PRICE_LIST_MERGE_SQL = """
WITH deciding AS (
    FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT product_code, price, change_id, changed_at FROM deciding WHERE NOT delisted
UNION ALL
SELECT product_code, max(price), NULL, NULL FROM product ANTI JOIN deciding USING (product_code)
WHERE product_code IS NOT NULL GROUP BY product_code
"""


def winback_list(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export win-back campaign lists of customers in valuable segments with no purchase for at least 90 days."""
    return upkeep.export_winback_lists(
        inputs.load_segment_history(spark, data_dir),
        outputs.folder(spark, target, "winback"),
    )


WINBACK_LIST_SQL = f"""
WITH {MEMBERS_CTE}
SELECT customer_id, description, recency_days, monetary_value FROM members
WHERE run_date = {LATEST_RUN_SUBQUERY} AND description <> 'Inactive customers' AND recency_days >= 90
"""


def customer_erasure_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Erase customers last seen before 2024 and return erased and remaining row counts per table and month."""
    tables = {name: load(spark, data_dir, name) for name in DATE_COLUMN_BY_TABLE}
    return erase_expired(
        tables, date(2024, 1, 1), outputs.folder(spark, target, "purged")
    )


ERASURE_SUMMARY_SQL = """
WITH dated AS (
    SELECT 'pos' AS table_name, customer_id, loaded_at AS dated FROM pos
    UNION ALL SELECT 'rfm_extract', customer_id, analysis_date FROM rfm_extract
    UNION ALL SELECT 'segment_history', customer_id, run_date FROM segment_history
), judged AS (
    SELECT *, customer_id IS NOT NULL AND max(dated) OVER (PARTITION BY customer_id) < DATE '2024-01-01' AS expired,
        table_name = 'pos' OR NOT expired AS stays
    FROM dated
)
SELECT table_name, date_trunc('month', dated)::DATE AS row_month, count(*) FILTER (expired) AS rows_erased,
    count(*) FILTER (stays) AS rows_left,
    count(*) FILTER (stays AND (expired OR customer_id IS NULL)) AS anonymous_left,
    count(DISTINCT customer_id) FILTER (NOT expired) AS customers_left
FROM judged GROUP BY ALL
"""
