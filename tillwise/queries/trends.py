"""Queries for changes between segmentation runs, sales by segment and customer retention."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import activity, history, rfm, segment_sales
from tillwise.operators.baskets import mine_association_rules
from tillwise.queries import inputs
from tillwise.queries.sql_parts import (
    LATEST_RUN_SUBQUERY,
    MEMBERS_CTE,
    PRICED_LINES_CTE,
    RUNS_CTE,
)


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index between consecutive runs, which is independent of cluster numbering."""
    return history.compute_adjusted_rand_index(
        inputs.load_segment_history(spark, data_dir)
    )


RUN_AGREEMENT_SQL = f"""
WITH {MEMBERS_CTE}, {RUNS_CTE}, companions AS (
    SELECT r.run_date,
        count(*) OVER (PARTITION BY r.run_date, a.cluster, b.cluster) - 1 AS in_both,
        count(*) OVER (PARTITION BY r.run_date, a.cluster) - 1 AS in_earlier,
        count(*) OVER (PARTITION BY r.run_date, b.cluster) - 1 AS in_later
    FROM runs r JOIN members a ON a.run_date = r.previous_run_date
    JOIN members b ON b.run_date = r.run_date AND b.customer_id = a.customer_id
), sums AS (
    SELECT run_date, count(*) AS n, sum(in_both) AS ab, sum(in_earlier) AS a, sum(in_later) AS b, n * (n - 1) AS t
    FROM companions GROUP BY run_date
)
SELECT run_date, previous_run_date, coalesce(n, 0) AS shared_customers,
    CASE WHEN n < 2 THEN NULL WHEN ab = a AND ab = b THEN 1
        ELSE 2 * (ab * t - a * b) / ((a + b) * t - 2 * a * b) END AS adjusted_rand
FROM runs LEFT JOIN sums USING (run_date) WHERE previous_run_date IS NOT NULL
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between consecutive runs using its means and the Kolmogorov-Smirnov distance."""
    return history.compute_feature_drift(inputs.load_segment_history(spark, data_dir))


FEATURE_DRIFT_SQL = f"""
WITH {RUNS_CTE}, entries AS (
    SELECT r.run_date, previous_run_date, h.run_date = r.run_date AS later,
        unnest(['recency_days', 'frequency', 'monetary_value']) AS feature,
        unnest([recency_days, frequency, monetary_value]) AS value
    FROM runs r JOIN segment_history h ON h.run_date IN (r.run_date, previous_run_date)
    WHERE previous_run_date IS NOT NULL
), gaps AS (
    SELECT *, abs(count_if(later) OVER below / count_if(later) OVER whole
        - count_if(NOT later) OVER below / count_if(NOT later) OVER whole) AS gap
    FROM entries
    WINDOW whole AS (PARTITION BY run_date, feature), below AS (PARTITION BY run_date, feature ORDER BY value)
)
SELECT run_date, feature, previous_run_date, avg(value) FILTER (later) AS mean_value,
    avg(value) FILTER (NOT later) AS previous_mean, max(gap) AS ks_distance
FROM gaps GROUP BY ALL
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between consecutive runs, including unchanged, new and dropped customers."""
    return history.count_segment_migrations(
        inputs.load_segment_history(spark, data_dir)
    )


SEGMENT_MIGRATION_SQL = f"""
WITH {MEMBERS_CTE}, {RUNS_CTE},
earlier AS (SELECT next_run_date AS run_date, customer_id, description FROM members JOIN runs USING (run_date))
SELECT run_date, coalesce(earlier.description, 'absent') AS from_description,
    coalesce(members.description, 'absent') AS to_description, count(*) AS customers
FROM earlier FULL JOIN members USING (run_date, customer_id)
WHERE run_date > (SELECT min(run_date) FROM runs) GROUP BY ALL
"""


def segment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each customer's segment label (SCD Type 2)."""
    return history.build_segment_periods(inputs.load_segment_history(spark, data_dir))


SEGMENT_SPELLS_SQL = f"""
WITH {MEMBERS_CTE}, {RUNS_CTE}, marked AS (
    SELECT *, (run_no - 1, description) IS DISTINCT FROM lag((run_no, description)) OVER own AS starts
    FROM members JOIN runs USING (run_date) WINDOW own AS (PARTITION BY customer_id ORDER BY run_no)
), numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY customer_id ORDER BY run_no) AS spell FROM marked)
SELECT customer_id, min(run_date) AS valid_from, last(next_run_date ORDER BY run_no) AS valid_to, description,
    count(*)::INT AS runs
FROM numbered GROUP BY customer_id, spell, description
"""


def _load_latest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.deduplicate_customers(
        history.filter_latest_run(inputs.load_segment_history(spark, data_dir))
    )


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue for each segment in the latest run."""
    return segment_sales.compute_monthly_revenue(
        *inputs.load_sales(spark, data_dir), _load_latest_clusters(spark, data_dir)
    )


SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH {PRICED_LINES_CTE}, {MEMBERS_CTE}
SELECT date_trunc('month', purchase_time)::DATE AS sale_month, cluster, count(DISTINCT customer_id) AS customers,
    count(DISTINCT (customer_id, purchase_time)) AS visits, sum(quantity * price)::DECIMAL(33, 2) AS revenue
FROM pairs LEFT JOIN (FROM members WHERE run_date = {LATEST_RUN_SUBQUERY}) USING (customer_id)
WHERE purchase_time IS NOT NULL GROUP BY ALL
"""


def segment_category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product category lift for each segment in the latest run, for targeting offers."""
    return segment_sales.compute_category_lift(
        *inputs.load_sales(spark, data_dir), _load_latest_clusters(spark, data_dir)
    )


SEGMENT_CATEGORY_LIFT_SQL = f"""
WITH {PRICED_LINES_CTE}, {MEMBERS_CTE}, sales AS (
    SELECT cluster, category, sum(quantity * price)::DECIMAL(33, 2) AS revenue
    FROM pairs JOIN members USING (customer_id) WHERE run_date = {LATEST_RUN_SUBQUERY} GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY cluster), 0) AS share,
    share / nullif(sum(revenue) OVER (PARTITION BY category) / nullif(sum(revenue) OVER (), 0), 0) AS lift
FROM sales
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return activity.compute_cohort_retention(
        rfm.valued_lines(*inputs.load_sales(spark, data_dir))
    )


COHORT_RETENTION_SQL = f"""
WITH {PRICED_LINES_CTE}, cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS size
    FROM (SELECT customer_id, date_trunc('month', min(purchase_time))::DATE AS cohort_month FROM pairs GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_time)::INT AS months_since,
    count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / max(size) AS retention
FROM pairs JOIN cohorts USING (customer_id) WHERE purchase_time IS NOT NULL GROUP BY ALL
"""


def segment_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product association rules for each segment in the latest run, with a minimum support of five baskets."""
    return mine_association_rules(
        *inputs.load_sales(spark, data_dir), _load_latest_clusters(spark, data_dir)
    )


SEGMENT_CROSS_SELL_SQL = f"""
WITH {PRICED_LINES_CTE}, {MEMBERS_CTE}, items AS (
    SELECT DISTINCT cluster, customer_id, purchase_time, product_code
    FROM pairs LEFT JOIN (FROM members WHERE run_date = {LATEST_RUN_SUBQUERY}) USING (customer_id)
    WHERE purchase_time IS NOT NULL AND quantity > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY cluster, product_code) AS holding,
        count(DISTINCT (customer_id, purchase_time)) OVER (PARTITION BY cluster) AS all_baskets
    FROM items
)
SELECT a.cluster, a.product_code, b.product_code AS other_code, count(*) AS baskets,
    baskets / any_value(a.holding) AS confidence, confidence * any_value(a.all_baskets / b.holding) AS lift
FROM counted a JOIN counted b USING (customer_id, purchase_time)
WHERE a.product_code <> b.product_code GROUP BY 1, 2, 3 HAVING baskets >= 5
"""
