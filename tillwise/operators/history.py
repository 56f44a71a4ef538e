"""Track customers and features across stored segmentation runs, each identified by its ``run_date``.

Cluster IDs are not stable across runs, so runs are compared by segment name or by cluster co-membership.
Duplicate customer rows within a run are resolved by highest spend, then lowest cluster ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    max_by,
    row_number,
    stack,
    struct,
    when,
)

from tillwise.clustering.profiles import cluster_names
from tillwise.functions.naming import INACTIVE, Thresholds
from tillwise.functions.numbers import exact_mean
from tillwise.operators.groups import cumulative_aggregate
from tillwise.operators.joins import Lookup
from tillwise.operators.rfm import FEATURES
from tillwise.session import create_local_frame

RUN_KEYS = ("run_date",)
ABSENT = "absent"


def list_run_dates(history: DataFrame) -> list[date]:
    """Return the run dates in ascending order. There is at most one run per day, so collecting them is safe."""
    return sorted(row[0] for row in history.select("run_date").distinct().collect())


def filter_latest_run(history: DataFrame) -> DataFrame:
    """Return the rows of the latest run, using a literal predicate so the scan can be pruned."""
    return history.filter(
        col("run_date") == lit(history.agg(F.max("run_date")).first()[0])
    )


def _build_run_calendar(history: DataFrame) -> DataFrame:
    """Return each run's index and adjacent run dates. With at most one row per day, it is safe to broadcast."""
    dates = list_run_dates(history)
    runs = zip(dates, range(len(dates)), [None, *dates], [*dates[1:], None])
    return create_local_frame(
        history.sparkSession,
        runs,
        "run_date date, run_no int, previous_run date, next_run date",
    )


def _explode_to_run_pairs(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Emit each row once for every pair of consecutive runs it belongs to.

    A pair is keyed by its later ``run_date``, and ``is_later`` flags rows from the later run.
    """
    previous_pair_key = when(col("previous_run").isNotNull(), col("run_date"))
    pair_columns = stack(
        lit(2), previous_pair_key, lit(True), "next_run", lit(False)
    ).alias("comparison", "is_later")
    return (
        df.join(broadcast(calendar), "run_date")
        .select(*df.drop("run_date").columns, pair_columns)
        .withColumnRenamed("comparison", "run_date")
        .filter(col("run_date").isNotNull())
    )


def _get_run_pairs(calendar: DataFrame) -> DataFrame:
    return calendar.select(
        "run_date", col("previous_run").alias("previous_run_date")
    ).dropna()


def _max_for_side(column: str, later: bool) -> Column:
    return F.max(when(col("is_later") == later, col(column)))


def deduplicate_customers(history: DataFrame) -> DataFrame:
    """Return one row per run and customer, with its ``cluster``, ``recency_days`` and ``monetary_value``."""
    sort_key = struct(-col("monetary_value"), "cluster", "recency_days")
    return (
        history.filter(col("customer_id").isNotNull())
        .groupBy("run_date", "customer_id")
        .agg(
            F.min(sort_key).alias("row"),
            F.max("monetary_value").alias("monetary_value"),
        )
        .select(
            "run_date",
            "customer_id",
            "row.cluster",
            "row.recency_days",
            "monetary_value",
        )
    )


def label_customer_segments(
    history: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Apply :func:`deduplicate_customers` and add each cluster's ``description``, computed before deduplication."""
    return cluster_names(history, RUN_KEYS, thresholds).attach(
        deduplicate_customers(history)
    )


def _moves(customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count customers by run pair and ``earlier`` and ``later`` cluster. A null cluster means absent from that run."""
    return (
        _explode_to_run_pairs(
            customers.select("run_date", "customer_id", "cluster"), calendar
        )
        .groupBy("run_date", "customer_id")
        .agg(
            _max_for_side("cluster", later=False).alias("earlier"),
            _max_for_side("cluster", later=True).alias("later"),
        )
        .groupBy("run_date", "earlier", "later")
        .agg(count("*").alias("customers"))
    )


def count_segment_migrations(
    history: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count customers per segment transition between consecutive runs, including those present in only one run."""
    calendar = _build_run_calendar(history)
    segment_names = _explode_to_run_pairs(
        cluster_names(history, RUN_KEYS, thresholds).frame, calendar
    )
    transitions = _moves(deduplicate_customers(history), calendar)
    for side, column in (("earlier", "from_description"), ("later", "to_description")):
        side_segments = segment_names.filter(col("is_later") == (side == "later")).drop(
            "is_later"
        )
        transitions = transitions.join(
            side_segments.withColumnsRenamed({"cluster": side, "description": column}),
            [*RUN_KEYS, side],
            "left",
        )
    grouped = transitions.fillna(ABSENT).groupBy(
        "run_date", "from_description", "to_description"
    )
    return grouped.agg(F.sum("customers").alias("customers"))


def compute_adjusted_rand_index(history: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) between consecutive runs, over shared customers."""
    calendar = _build_run_calendar(history)
    contingency_table = _moves(deduplicate_customers(history), calendar).dropna()
    grouping_sets = [
        ["run_date", "earlier", "later"],
        ["run_date", "earlier"],
        ["run_date", "later"],
        ["run_date"],
    ]
    group_sizes = contingency_table.groupingSets(
        grouping_sets, "run_date", "earlier", "later"
    ).agg(F.sum("customers").alias("size"))

    def count_same_cluster_pairs(by_earlier: bool, by_later: bool) -> Column:
        """Count ordered customer pairs sharing a cluster in the selected runs, as a decimal to avoid long overflow."""
        in_grouping_set = (col("earlier").isNotNull() == by_earlier) & (
            col("later").isNotNull() == by_later
        )
        size = col("size").cast("decimal(18,0)")
        return F.sum(when(in_grouping_set, size * (size - 1)))

    totals = group_sizes.groupBy("run_date").agg(
        F.max("size").alias("shared_customers"),
        count_same_cluster_pairs(True, True).alias("in_both"),
        count_same_cluster_pairs(True, False).alias("in_earlier"),
        count_same_cluster_pairs(False, True).alias("in_later"),
        count_same_cluster_pairs(False, False).alias("pairs"),
    )
    shared_pairs, earlier_pairs, later_pairs, total_pairs = map(
        col, ("in_both", "in_earlier", "in_later", "pairs")
    )
    expected_pairs = earlier_pairs.cast("double") * later_pairs / total_pairs
    adjusted_rand = (
        when(total_pairs == 0, None)
        .when((shared_pairs == earlier_pairs) & (shared_pairs == later_pairs), 1.0)
        .when((earlier_pairs == total_pairs) | (later_pairs == total_pairs), 0.0)
        .otherwise(
            (shared_pairs - expected_pairs)
            / ((earlier_pairs + later_pairs).cast("double") / 2 - expected_pairs)
        )
    )
    totals = totals.select(
        "run_date", "shared_customers", adjusted_rand.alias("adjusted_rand")
    )
    return (
        _get_run_pairs(calendar)
        .join(totals, "run_date", "left")
        .fillna(0, ["shared_customers"])
    )


def compute_feature_drift(
    history: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the mean, the previous run's mean and the exact Kolmogorov-Smirnov distance per run and feature."""
    calendar = _build_run_calendar(history)
    keys = ["run_date", "feature"]
    run_stats = history.groupBy("run_date").agg(
        count("*").alias("rows"),
        *(exact_mean(name).cast("double").alias(name) for name in features),
    )
    pair_stats = Lookup(
        _explode_to_run_pairs(
            run_stats.unpivot(["run_date", "rows"], list(features), "feature", "mean"),
            calendar,
        )
        .groupBy(*keys)
        .agg(
            _max_for_side("mean", later=True).alias("mean_value"),
            _max_for_side("mean", later=False).alias("previous_mean"),
            _max_for_side("rows", later=True).alias("later_rows"),
            _max_for_side("rows", later=False).alias("earlier_rows"),
        )
        .join(_get_run_pairs(calendar), "run_date"),
        keys,
    )
    value_counts = (
        _explode_to_run_pairs(
            history.unpivot("run_date", list(features), "feature", "value"), calendar
        )
        .groupBy(*keys, "value")
        .agg(
            count_if("is_later").alias("later"),
            count_if(~col("is_later")).alias("earlier"),
        )
    )
    cdf_difference = F.abs(
        col("later") / col("later_rows") - col("earlier") / col("earlier_rows")
    )
    return (
        pair_stats.attach(
            cumulative_aggregate(value_counts, keys, ["value"], ["later", "earlier"])
        )
        .groupBy(*keys, "previous_run_date", "mean_value", "previous_mean")
        .agg(F.max(cdf_difference).alias("ks_distance"))
    )


def build_segment_periods(
    history: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Collapse consecutive runs in which a customer has the same segment name into validity periods (SCD Type 2).

    ``valid_to`` is the first run after the period, or null if it is still open. Absence from a run closes the period.
    """
    # Gaps and islands: the run number minus the row number is constant across consecutive runs.
    period_id = col("run_no") - row_number().over(
        Window.partitionBy("customer_id", "description").orderBy("run_no")
    )
    return (
        label_customer_segments(history, thresholds)
        .join(broadcast(_build_run_calendar(history)), "run_date")
        .withColumn("stretch", period_id)
        .groupBy("customer_id", "description", "stretch")
        .agg(
            F.min("run_date").alias("valid_from"),
            max_by("next_run", "run_no").alias("valid_to"),
            count("*").cast("int").alias("runs"),
        )
        .select("customer_id", "valid_from", "valid_to", "description", "runs")
    )


def find_inactive_valuable_customers(
    history: DataFrame, days: int = 90, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return customers in a valuable segment in the latest run who have not purchased for at least ``days`` days."""
    return (
        label_customer_segments(filter_latest_run(history), thresholds)
        .filter((col("description") != INACTIVE) & (col("recency_days") >= days))
        .select("customer_id", "description", "recency_days", "monetary_value")
    )
