"""Clean and validate the stored RFM extract before clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tillwise.operators import features
from tillwise.operators.rfm import FEATURES
from tillwise.plans.intake import clean_extract
from tillwise.queries import inputs, outputs
from tillwise.queries.sql_parts import HAS_ALL_FEATURES, NUMBERS, POINTS_CTE
from tillwise.sources.tables import load


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every extract row with its features cast to numbers. Unparseable values become null."""
    return features.coerce_numeric(load(spark, data_dir, "rfm_extract"))


COERCE_NUMERIC_SQL = f"""
WITH {NUMBERS} SELECT customer_id, recency_days, frequency, monetary_value, analysis_date FROM numbers
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows whose three features are all valid, keeping their raw values."""
    return features.drop_incomplete(load(spark, data_dir, "rfm_extract"))


DROP_INCOMPLETE_SQL = (
    f"WITH {NUMBERS} SELECT stored.* FROM numbers WHERE {HAS_ALL_FEATURES}"
)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row's feature vector, exploded by index: 0 is recency, 1 frequency and 2 spend."""
    vectors = features.assemble_features(inputs.points(spark, data_dir))
    return vectors.select(
        "customer_id", "analysis_date", posexplode("point").alias("entry", "value")
    )


ASSEMBLE_FEATURES_SQL = f"""
WITH {POINTS_CTE}
SELECT customer_id, analysis_date, unnest([0, 1, 2]) AS entry,
    unnest([recency_days, frequency, monetary_value]) AS value
FROM points
"""


def clean_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return valid rows with numeric features and quarantine the rest unchanged for inspection."""
    cleaned = clean_extract(
        load(spark, data_dir, "rfm_extract"), outputs.get_warehouse(spark, target)
    )
    return cleaned.select("customer_id", "analysis_date", *FEATURES)


CLEAN_FEATURES_SQL = f"WITH {POINTS_CTE} FROM points"


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing and unparseable values, range, and contribution to unscaled distances."""
    return features.profile_features(load(spark, data_dir, "rfm_extract"))


FEATURE_PROFILE_SQL = f"""
WITH {NUMBERS}, entries AS (
    SELECT unnest(['recency_days', 'frequency', 'monetary_value']) AS feature,
        unnest([stored.recency_days, stored.frequency, stored.monetary_value]) AS spelling,
        unnest([recency_days, frequency, monetary_value]) AS value, analysis_date
    FROM (SELECT 1) LEFT JOIN numbers ON true
)
SELECT feature, count(value) AS usable, count(analysis_date) - count(spelling) AS missing,
    count(spelling) - count(value) AS unreadable, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, var_pop(value) AS variance,
    var_pop(value) / nullif(sum(var_pop(value)) OVER (), 0) AS variance_share
FROM entries GROUP BY feature
"""


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's percentiles per load, for setting score boundaries and labelling thresholds."""
    return features.estimate_quantiles(
        inputs.points(spark, data_dir), ["analysis_date"]
    )
