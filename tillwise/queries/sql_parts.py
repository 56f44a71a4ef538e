"""Common table expressions (CTEs) and formulas shared by the queries' SQL statements."""

RECENCY_EXPR = "date_sub('day', max(purchase_time), TIMESTAMP '2025-01-01')"

RFM_AGGREGATES = f"""{RECENCY_EXPR} AS recency_days,
    count(DISTINCT purchase_time) AS frequency, sum(quantity * price)::DECIMAL(33, 2) AS monetary_value"""

PRICED_LINES_CTE = """pairs AS (
    SELECT pos.*, price, category FROM pos JOIN product USING (product_code) WHERE customer_id IS NOT NULL
)"""

RFM_CTE = f"{PRICED_LINES_CTE}, rfm AS (SELECT customer_id, {RFM_AGGREGATES} FROM pairs GROUP BY customer_id)"

COMPLETE_RFM_CTE = f"{RFM_CTE}, complete AS (FROM rfm WHERE recency_days IS NOT NULL AND monetary_value IS NOT NULL)"


def _parse_number_sql(column: str) -> str:
    is_numeric = rf"regexp_full_match({column}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    value = f"TRY_CAST({column} AS DOUBLE)"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END AS {column}"


NUMBERS = f"""numbers AS (
    SELECT customer_id, analysis_date,
        {_parse_number_sql("recency_days")}, {_parse_number_sql("frequency")}, {_parse_number_sql("monetary_value")}, rfm_extract AS stored
    FROM rfm_extract
)"""

HAS_ALL_FEATURES = (
    "recency_days IS NOT NULL AND frequency IS NOT NULL AND monetary_value IS NOT NULL"
)

POINTS_CTE = f"{NUMBERS}, points AS (SELECT * EXCLUDE (stored) FROM numbers WHERE {HAS_ALL_FEATURES})"

ACTIVE_MODEL_CTE = "model AS (FROM saved_centres WHERE model_id = (SELECT max(model_id) FROM saved_centres))"


def squared_distance_sql(left_alias: str, right_alias: str) -> str:
    """Build SQL for the squared Euclidean distance between the RFM features of two aliased rows."""
    features = ("recency_days", "frequency", "monetary_value")
    return " + ".join(
        f"({left_alias}.{feature}::DOUBLE - {right_alias}.{feature}::DOUBLE) ** 2"
        for feature in features
    )


def nearest_cluster_sql(alias: str) -> str:
    """Build SQL that selects the active model's nearest cluster for an aliased row."""
    return f"(SELECT first(c.cluster ORDER BY {squared_distance_sql(alias, 'c')}, c.cluster) FROM model c)"


def segment_label_sql(alias: str) -> str:
    """Build SQL that derives a segment label from an aliased row's monetary value and frequency."""
    return f"""CASE
        WHEN {alias}.monetary_value >= 20000 AND {alias}.frequency >= 5 THEN 'High-value loyal customers'
        WHEN {alias}.monetary_value >= 10000 THEN 'Regular customers'
        WHEN {alias}.monetary_value >= 5000 AND {alias}.frequency >= 3 THEN 'Regular customers'
        ELSE 'Inactive customers' END"""


CLUSTERS_CTE = f"""means AS (
    SELECT run_date, cluster, count(*) AS points,
        avg(recency_days) AS recency_days, avg(frequency) AS frequency, avg(monetary_value) AS monetary_value
    FROM segment_history GROUP BY ALL
), clusters AS (SELECT *, {segment_label_sql("means")} AS description FROM means)"""

DISTANCES_CTE = f"""{CLUSTERS_CTE}, distances AS (
    SELECT h.*, sqrt({squared_distance_sql("h", "c")}) AS distance
    FROM segment_history h JOIN clusters c USING (run_date, cluster)
)"""

RUNS_CTE = """runs AS (
    SELECT run_date, row_number() OVER dates AS run_no,
        lag(run_date) OVER dates AS previous_run_date, lead(run_date) OVER dates AS next_run_date
    FROM (SELECT DISTINCT run_date FROM segment_history) WINDOW dates AS (ORDER BY run_date)
)"""

MEMBERS_CTE = f"""{CLUSTERS_CTE}, members AS (
    SELECT h.*, description FROM segment_history h JOIN clusters USING (run_date, cluster)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY h.run_date, customer_id ORDER BY h.monetary_value DESC, h.cluster, h.recency_days
    ) = 1
)"""

LATEST_RUN_SUBQUERY = "(SELECT max(run_date) FROM segment_history)"
