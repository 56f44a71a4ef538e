"""Streaming jobs that process all available data in their source table and then stop."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.intake import UploadLoader
from tillwise.queries import inputs, outputs
from tillwise.queries.sql_parts import (
    COMPLETE_RFM_CTE,
    HAS_ALL_FEATURES,
    ACTIVE_MODEL_CTE,
    NUMBERS,
    PRICED_LINES_CTE,
    segment_label_sql,
    nearest_cluster_sql,
)
from tillwise.sources.tables import load, load_stream
from tillwise.streaming.customers import (
    LapseStream,
    LiveSegments,
    RfmStream,
    SegmentAlerts,
)
from tillwise.streaming.models import OnlineKMeans, ScoringStream
from tillwise.streaming.prices import StreamPrices
from tillwise.streaming.sales import (
    DailyActivityStream,
    TransactionStream,
    UploadStream,
)


def stream_rfm(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the RFM table from the POS stream."""
    job = RfmStream(
        outputs.folder(spark, target, "stream-rfm"),
        StreamPrices(*inputs.load_sales(spark, data_dir)),
    )
    return job.catch_up(load_stream(spark, data_dir, "pos"))


def stream_live_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each customer's RFM metrics and segment label from the POS stream, using the active model."""
    prices = StreamPrices(*inputs.load_sales(spark, data_dir))
    model = inputs.load_active_model(spark, data_dir)
    job = LiveSegments(outputs.folder(spark, target, "live-segments"), prices, model)
    return job.catch_up(load_stream(spark, data_dir, "pos"))


LIVE_SEGMENTS_SQL = f"""
WITH {COMPLETE_RFM_CTE}, {ACTIVE_MODEL_CTE}, placed AS (SELECT *, {nearest_cluster_sql("p")} AS cluster FROM complete p)
SELECT placed.*, {segment_label_sql("model")} AS description FROM placed JOIN model USING (cluster)
"""


def stream_segment_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit an alert for each load date on which new POS lines change a customer's segment."""
    product = load(spark, data_dir, "product")
    model = inputs.load_active_model(spark, data_dir)
    job = SegmentAlerts(outputs.folder(spark, target, "segment-alerts"), product, model)
    return job.catch_up(load_stream(spark, data_dir, "pos"))


SEGMENT_ALERTS_SQL = f"""
WITH {PRICED_LINES_CTE}, {ACTIVE_MODEL_CTE}, arrivals AS (
    SELECT *, loaded_at::DATE AS load_date,
        min(loaded_at::DATE) OVER (PARTITION BY customer_id, purchase_time) AS first_seen
    FROM pairs
), standing AS (
    SELECT customer_id, load_date,
        date_sub('day', max(max(purchase_time)) OVER so_far, TIMESTAMP '2025-01-01') AS recency_days,
        (sum(count(DISTINCT purchase_time) FILTER (first_seen = load_date)) OVER so_far)::BIGINT AS frequency,
        (sum(sum(quantity * price)) OVER so_far)::DECIMAL(33, 2) AS monetary_value
    FROM arrivals GROUP BY customer_id, load_date WINDOW so_far AS (PARTITION BY customer_id ORDER BY load_date)
), placed AS (
    SELECT p.*, {segment_label_sql("model")} AS description
    FROM (SELECT *, {nearest_cluster_sql("s")} AS cluster FROM standing s WHERE {HAS_ALL_FEATURES}) p JOIN model USING (cluster)
)
SELECT customer_id, load_date, lag(cluster) OVER so_far AS from_cluster, cluster AS to_cluster,
    lag(description) OVER so_far AS from_description, description AS to_description,
    recency_days, frequency, monetary_value
FROM placed WINDOW so_far AS (PARTITION BY customer_id ORDER BY load_date) QUALIFY from_cluster <> to_cluster
"""


def stream_lapses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each customer's purchases on gaps of over 90 days to identify lapsed and reactivated customers."""
    return LapseStream(outputs.folder(spark, target, "lapses")).catch_up(
        load_stream(spark, data_dir, "pos")
    )


LAPSES_SQL = """
WITH visits AS (
    SELECT *, coalesce(purchase_time > lag(purchase_time) OVER own + INTERVAL 2160 HOUR, true) AS starts
    FROM (SELECT DISTINCT customer_id, purchase_time FROM pos)
    WHERE customer_id IS NOT NULL AND purchase_time IS NOT NULL
    WINDOW own AS (PARTITION BY customer_id ORDER BY purchase_time)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY customer_id ORDER BY purchase_time) AS spell FROM visits
)
SELECT customer_id, min(purchase_time) AS first_purchase, max(purchase_time) AS last_purchase, count(*) AS visits,
    spell < max(spell) OVER (PARTITION BY customer_id)
        OR max(purchase_time) + INTERVAL 2160 HOUR < TIMESTAMP '2025-01-01' AS lapsed
FROM numbered GROUP BY customer_id, spell
"""


def stream_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Price POS lines as they arrive and return them along with the quarantined lines that could not be priced."""
    job = TransactionStream(
        outputs.folder(spark, target, "transactions"), load(spark, data_dir, "product")
    )
    return job.catch_up(load_stream(spark, data_dir, "pos"))


TRANSACTIONS_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT customer_id, product_code, purchase_time, (quantity * price)::DECIMAL(23, 2) AS transaction_value,
    'priced' AS outcome
FROM pairs
UNION ALL
SELECT customer_id, product_code, purchase_time, NULL, 'anonymous' FROM pos WHERE customer_id IS NULL
UNION ALL
SELECT customer_id, product_code, purchase_time, NULL, 'unknown_product'
FROM pos ANTI JOIN product USING (product_code) WHERE customer_id IS NOT NULL
"""


def stream_daily_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate daily customers, visits and identified spend per store, counting lines over a week late separately."""
    prices = StreamPrices(*inputs.load_sales(spark, data_dir))
    job = DailyActivityStream(outputs.folder(spark, target, "daily-activity"), prices)
    return job.catch_up(load_stream(spark, data_dir, "pos"))


DAILY_ACTIVITY_SQL = f"""
WITH {PRICED_LINES_CTE}, timed AS (
    SELECT *, loaded_at > purchase_time + INTERVAL 168 HOUR AS late FROM pairs WHERE purchase_time IS NOT NULL
)
SELECT store_id, purchase_time::DATE AS sale_date, count(DISTINCT customer_id) FILTER (NOT late) AS customers,
    count(DISTINCT (customer_id, purchase_time)) FILTER (NOT late) AS visits,
    (sum(quantity * price) FILTER (NOT late))::DECIMAL(33, 2) AS revenue, count(*) FILTER (late) AS late_pairs
FROM timed GROUP BY ALL
"""


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest uploaded CSV files and return the ingestion log. Each file is loaded once in full or rejected."""
    loader = UploadLoader(outputs.get_warehouse(spark, target))
    job = UploadStream(outputs.folder(spark, target, "upload-ingest"), loader)
    return job.catch_up(load_stream(spark, data_dir, "pos_uploads"))


def stream_segment_scoring(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score RFM rows with the active model, keeping running counts and means per analysis date and cluster."""
    job = ScoringStream(
        outputs.folder(spark, target, "segment-scoring"),
        inputs.load_active_model(spark, data_dir),
    )
    return job.catch_up(load_stream(spark, data_dir, "rfm_extract"))


SEGMENT_SCORING_SQL = f"""
WITH {NUMBERS}, {ACTIVE_MODEL_CTE}
SELECT analysis_date, cluster, count(*) AS row_count,
    avg(recency_days) AS recency_days, avg(frequency) AS frequency, avg(monetary_value) AS monetary_value
FROM (SELECT *, {nearest_cluster_sql("p")} AS cluster FROM numbers p WHERE {HAS_ALL_FEATURES}) GROUP BY ALL
UNION ALL
SELECT analysis_date, NULL, count(*), NULL, NULL, NULL FROM numbers WHERE NOT ({HAS_ALL_FEATURES}) GROUP BY analysis_date
"""


def stream_kmeans(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the active model's centroids after an online update per RFM batch, without reprocessing old rows."""
    job = OnlineKMeans(
        outputs.folder(spark, target, "online-kmeans"),
        inputs.load_active_model(spark, data_dir),
    )
    return job.catch_up(load_stream(spark, data_dir, "rfm_extract"))
