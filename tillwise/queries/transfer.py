"""Data import and export: table scans, SQL queries and CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.rfm import POS_COLUMNS
from tillwise.plans.intake import UploadLoader
from tillwise.queries import inputs, outputs
from tillwise.sources import tables
from tillwise.sources.csv_files import export_csv, read_csv
from tillwise.sources.folders import generate_batch_name


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the POS table, pruning the scan to the four columns needed for RFM."""
    return tables.read_table(spark, f"{data_dir}/pos.parquet", POS_COLUMNS)


READ_TABLE_SQL = "SELECT customer_id, product_code, quantity, purchase_time FROM pos"

# SHUFFLE_HASH avoids sorting the POS lines for the join; REBALANCE bounds partition sizes for the aggregation.
MONTHLY_TRADE_STATEMENT = """
SELECT trunc(CAST(purchase_time AS DATE), 'month') AS sale_month,
    sum(listings) AS pairs,
    count(DISTINCT customer_id) AS customers,
    CAST(sum(quantity * charge) AS DECIMAL(33, 2)) AS revenue
FROM (
    SELECT /*+ SHUFFLE_HASH(listed), REBALANCE(customer_id, purchase_time) */
        customer_id, purchase_time, quantity, listings, charge
    FROM pos
    JOIN (
        SELECT product_code, count(*) AS listings, CAST(sum(price) AS DECIMAL(18, 2)) AS charge
        FROM product WHERE product_code IS NOT NULL GROUP BY product_code
    ) AS listed ON pos.product_code <=> listed.product_code
) AS priced
GROUP BY sale_month
"""


def sql_source(
    spark: SparkSession, data_dir: str, statement: str = MONTHLY_TRADE_STATEMENT
) -> DataFrame:
    """Run a Spark SQL statement against ``pos`` and ``product``. Defaults to a monthly sales summary."""
    pos, product = inputs.load_sales(spark, data_dir)
    return tables.read_query(spark, statement, {"pos": pos, "product": product})


MONTHLY_TRADE_SQL = """
SELECT date_trunc('month', purchase_time)::DATE AS sale_month, count(*) AS pairs,
    count(DISTINCT customer_id) AS customers, sum(quantity * price)::DECIMAL(33, 2) AS revenue
FROM pos JOIN product USING (product_code) GROUP BY ALL
"""


def csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the product table to CSV files suitable for a database bulk loader, then read them back."""
    product = tables.load(spark, data_dir, "product")
    output_dir = outputs.folder(spark, target, "product-csv")
    export_csv(product, output_dir)
    return read_csv(output_dir, product.schema)


CSV_EXPORT_SQL = """
SELECT nullif(product_code, '') AS product_code, price,
    nullif(product_name, '') AS product_name, nullif(category, '') AS category
FROM product
"""


def csv_bulk_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load valid CSV uploads as typed POS lines. Invalid files are quarantined in full, with a reason."""
    loader = UploadLoader(outputs.get_warehouse(spark, target))
    loader.load(tables.load(spark, data_dir, "pos_uploads"), generate_batch_name())
    return loader.records()
