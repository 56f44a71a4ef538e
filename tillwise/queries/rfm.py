"""Recency, frequency and monetary value (RFM) queries over POS data: the standard pipeline, its steps and variants."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import rfm, rfm_variants
from tillwise.operators.propensity import predict_repurchase_probability
from tillwise.operators.lifetime import predict_lifetime_value
from tillwise.queries import inputs
from tillwise.queries.sql_parts import (
    COMPLETE_RFM_CTE,
    RFM_AGGREGATES,
    PRICED_LINES_CTE,
    RFM_CTE,
)
from tillwise.sources.tables import load


def _load_valued_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.valued_lines(*inputs.load_sales(spark, data_dir))


def identified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS lines that have a customer ID (loyalty card)."""
    return rfm.filter_identified_sales(load(spark, data_dir, "pos"))


IDENTIFIED_SALES_SQL = "FROM pos WHERE customer_id IS NOT NULL"


def price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join POS lines, including anonymous ones, to prices, returning one row per matching product listing."""
    return rfm.price_sales(*inputs.load_sales(spark, data_dir))


PRICE_SALES_SQL = "SELECT pos.*, price FROM pos JOIN product USING (product_code)"


def customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-level transaction values underlying the RFM metrics, for drill-down."""
    pos, product = inputs.load_sales(spark, data_dir)
    return rfm.select_transaction_values(
        rfm.price_sales(rfm.filter_identified_sales(pos), product)
    )


CUSTOMER_TRANSACTIONS_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT customer_id, purchase_time, (quantity * price)::DECIMAL(23, 2) AS transaction_value FROM pairs
"""


def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest purchase time and the analysis date used to compute recency."""
    return rfm.with_analysis_date(
        _load_valued_lines(spark, data_dir)
        .groupBy("customer_id")
        .agg(rfm.last_purchase())
    )


LAST_PURCHASE_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT customer_id, max(purchase_time) AS last_purchase_date, TIMESTAMP '2025-01-01' AS analysis_date
FROM pairs GROUP BY customer_id
"""


def recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of whole days since each customer's latest purchase."""
    return rfm.with_recency(
        _load_valued_lines(spark, data_dir)
        .groupBy("customer_id")
        .agg(rfm.last_purchase())
    )


RECENCY_DAYS_SQL = f"WITH {RFM_CTE} SELECT customer_id, recency_days FROM rfm"


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits (distinct purchase times) per customer."""
    return (
        _load_valued_lines(spark, data_dir)
        .groupBy("customer_id")
        .agg(rfm.purchase_frequency())
    )


PURCHASE_FREQUENCY_SQL = f"WITH {RFM_CTE} SELECT customer_id, frequency FROM rfm"


def monetary_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend per customer."""
    lines = _load_valued_lines(spark, data_dir)
    return lines.groupBy("customer_id").agg(rfm.monetary_value(lines))


MONETARY_VALUE_SQL = f"WITH {RFM_CTE} SELECT customer_id, monetary_value FROM rfm"


def rfm_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, sorted by customer ID."""
    return rfm.sort_by_customer(rfm.rfm_dataset(*inputs.load_sales(spark, data_dir)))


RFM_DATASET_SQL = f"WITH {RFM_CTE} FROM rfm ORDER BY customer_id"


def rfm_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM over a trailing 365-day window ending the day after the last sale."""
    return rfm_variants.compute_trailing_rfm(*inputs.load_sales(spark, data_dir))


RFM_TRAILING_YEAR_SQL = f"""
WITH {PRICED_LINES_CTE}, dated AS (SELECT *, (SELECT max(purchase_time)::DATE + 1 FROM pos) AS analysis_date FROM pairs)
SELECT customer_id, analysis_date,
    date_sub('day', max(purchase_time), analysis_date::TIMESTAMP) AS recency_days,
    count(DISTINCT purchase_time) AS frequency, sum(quantity * price)::DECIMAL(33, 2) AS monetary_value
FROM dated WHERE purchase_time >= analysis_date - 365 GROUP BY customer_id, analysis_date
"""


def rfm_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM after deduplicating resent POS lines and product listings, with raw spend for comparison."""
    return rfm_variants.compute_deduplicated_rfm(*inputs.load_sales(spark, data_dir))


RFM_DEDUPLICATED_SQL = f"""
WITH {RFM_CTE}, once AS (
    SELECT customer_id, {RFM_AGGREGATES}
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM pos)
    JOIN (SELECT product_code, max(price) AS price FROM product GROUP BY ALL) USING (product_code)
    GROUP BY customer_id
)
SELECT once.*, rfm.monetary_value AS raw_monetary_value FROM once JOIN rfm USING (customer_id)
"""


def rfm_at_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM using the price in effect at the time of each sale."""
    return rfm_variants.compute_sale_price_rfm(
        *inputs.load_sales(spark, data_dir), load(spark, data_dir, "price_changes")
    )


RFM_AT_SALE_PRICES_SQL = f"""
WITH priced AS (
    SELECT *, coalesce(
        (SELECT first(c.price ORDER BY changed_at DESC, change_id DESC) FROM price_changes c
         WHERE c.product_code = pos.product_code AND changed_at <= purchase_time
            AND NOT delisted AND c.price IS NOT NULL),
        (SELECT max(p.price) FROM product p WHERE p.product_code = pos.product_code)
    ) AS price
    FROM pos
    WHERE customer_id IS NOT NULL
        AND product_code IN (SELECT product_code FROM product UNION SELECT product_code FROM price_changes)
)
SELECT customer_id, {RFM_AGGREGATES} FROM priced GROUP BY customer_id
"""


def rfm_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM per customer and product category, plus an overall row per customer."""
    return rfm_variants.compute_category_rfm(*inputs.load_sales(spark, data_dir))


RFM_BY_CATEGORY_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT customer_id, false AS overall, category, {RFM_AGGREGATES} FROM pairs GROUP BY customer_id, category
UNION ALL
SELECT customer_id, true, NULL, {RFM_AGGREGATES} FROM pairs GROUP BY customer_id
"""


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard RFM quintile scores (1 to 5) from exact ranks."""
    return rfm_variants.with_quantile_scores(
        rfm.rfm_dataset(*inputs.load_sales(spark, data_dir))
    )


RFM_QUINTILE_SCORES_SQL = f"""
WITH {COMPLETE_RFM_CTE}
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary_value) - 1) // count(*) OVER ())::INT AS m_score
FROM complete
"""


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's repurchase probability for Q4 2024, training only on earlier data."""
    return predict_repurchase_probability(
        *inputs.load_sales(spark, data_dir), at="2024-10-01"
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers are still active and their spend over the next year, using the BG/NBD model."""
    return predict_lifetime_value(*inputs.load_sales(spark, data_dir))
