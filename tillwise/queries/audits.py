"""Data quality checks on POS lines and the price list, plus store-level activity metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import activity, audits
from tillwise.plans.intake import audit_lines
from tillwise.queries import inputs, outputs
from tillwise.sources.stored import OverwriteTable
from tillwise.sources.tables import load


def pos_line_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count all POS lines by store and audit outcome, and quarantine the dropped lines."""
    return audit_lines(
        *inputs.load_sales(spark, data_dir), outputs.get_warehouse(spark, target)
    )


POS_LINE_AUDIT_SQL = """
WITH listed AS (SELECT product_code, count(*) AS listings, max(price) AS price FROM product GROUP BY ALL)
SELECT store_id,
    CASE WHEN customer_id IS NULL THEN 'anonymous'
        WHEN listings IS NULL THEN 'unknown_product'
        WHEN listings > 1 THEN 'repeated_product'
        WHEN quantity * price IS NULL THEN 'no_value'
        WHEN purchase_time IS NULL THEN 'no_time'
        WHEN purchase_time > TIMESTAMP '2025-01-01' THEN 'after_analysis_date'
        ELSE 'ok' END AS outcome,
    count(*) AS line_count,
    count(*) - count(DISTINCT (customer_id, product_code, quantity, purchase_time)) AS repeated_lines
FROM pos LEFT JOIN listed USING (product_code) GROUP BY ALL
"""


def price_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product codes whose missing, duplicate or unpriced listing distorts spend, with the affected sales."""
    return audits.find_listing_issues(*inputs.load_sales(spark, data_dir))


PRICE_LIST_AUDIT_SQL = """
WITH mentions AS (
    SELECT product_code, 1 AS listing, price, NULL AS customer_id FROM product
    UNION ALL SELECT product_code, NULL, NULL, customer_id FROM pos
), codes AS (
    SELECT product_code, count(listing) AS listings, min(price) AS lowest_price, max(price) AS highest_price,
        count(customer_id) AS line_count, count(DISTINCT customer_id) AS customers
    FROM mentions WHERE product_code IS NOT NULL GROUP BY ALL
)
SELECT product_code, CASE listings WHEN 0 THEN 'unlisted' WHEN 1 THEN 'unpriced' ELSE 'repeated' END AS problem,
    * EXCLUDE (product_code)
FROM codes WHERE listings <> 1 OR highest_price IS NULL
"""


def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or house cards with at least 2% of a store's lines. ``estimated_lines`` is an exact count."""
    return audits.find_heavy_hitter_cards(
        load(spark, data_dir, "pos")
    ).withColumnRenamed("card_lines", "estimated_lines")


HEAVY_ACCOUNTS_SQL = """
SELECT store_id, customer_id, count(*) AS estimated_lines,
    (sum(count(*)) OVER (PARTITION BY store_id))::BIGINT AS store_lines
FROM pos WHERE store_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY store_id, customer_id
QUALIFY 50 * estimated_lines >= store_lines
"""


def active_customers_estimate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each store's active customers per month and trailing year from persisted monthly sketches."""
    sketches = activity.build_monthly_sketches(load(spark, data_dir, "pos"))
    table = OverwriteTable(
        outputs.folder(spark, target, "monthly-sketches"), sketches.schema
    )
    table.replace(sketches)
    return activity.estimate_active_customers(table.read())
