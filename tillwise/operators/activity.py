"""Customer activity metrics: distinct-customer sketches per store, cohort retention and activity periods."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    months_between,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillwise.functions.dates import (
    ANALYSIS_DATE,
    TimestampLike,
    as_timestamp_ntz,
    month_start,
)

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

LAPSE_DAYS = 90


def build_monthly_sketches(pos: DataFrame) -> DataFrame:
    """Count lines with a customer id and build a HyperLogLog sketch of their customers, per store and month."""
    return (
        pos.dropna(subset=["customer_id", "store_id", "purchase_time"])
        .groupBy("store_id", month_start(col("purchase_time")).alias("sale_month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing twelve-month distinct customers for each store and month with sales."""
    is_current_month = col("months_on") == 0

    def estimate_distinct(sketch: Column) -> Column:
        # Force a union: an unmerged sketch's estimate depends on insertion order, but a merged sketch's does not.
        merged = hll_union_agg(sketch)
        return hll_sketch_estimate(hll_union(merged, merged))

    return (
        sketches.withColumn("months_on", explode(sequence(lit(0), lit(11))))
        .groupBy("store_id", add_months("sale_month", "months_on").alias("sale_month"))
        .agg(
            F.sum(when(is_current_month, col("line_count"))).alias("line_count"),
            estimate_distinct(when(is_current_month, col("customers"))).alias(
                "month_customers"
            ),
            estimate_distinct(col("customers")).alias("year_customers"),
        )
        .filter(col("line_count").isNotNull())
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers and retention rate by first-purchase month and ``months_since`` that month.

    Both windows run over one row per month, so partition size is bounded by the number of months.
    """
    first_month = F.min("sale_month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        lines.select(
            "customer_id", month_start(col("purchase_time")).alias("sale_month")
        )
        .dropna()
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            months_between("sale_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(count("*").alias("customers"))
        .withColumn("retention", col("customers") / cohort_size)
    )


def build_visit_intervals(visits: DataFrame, gap_days: int = LAPSE_DAYS) -> DataFrame:
    """Aggregate distinct visits into one interval per customer and time bucket of ``gap_days`` days.

    No gap within a bucket can end an activity period, so even a shared store card reduces to a few rows per year.
    """
    bucket = floor(unix_date(col("purchase_time").cast("date")) / gap_days).alias(
        "slot"
    )
    return (
        visits.groupBy("customer_id", bucket)
        .agg(
            F.min("purchase_time").alias("first_purchase"),
            F.max("purchase_time").alias("last_purchase"),
            count("*").alias("visits"),
        )
        .drop("slot")
    )


def merge_visit_intervals(
    intervals: DataFrame, gap_days: int = LAPSE_DAYS
) -> DataFrame:
    """Merge intervals at most ``gap_days`` apart into one sorted array of activity periods (``spells``) per customer.

    Periods are more than ``gap_days`` apart, so the array length is bounded by the date range.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("first_purchase")
    previous_end = F.max("last_purchase").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap",
            col("first_purchase") - previous_end > lit(timedelta(days=gap_days)),
        )
        .withColumn("spell", count_if("after_gap").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            struct(
                F.min("first_purchase").alias("first_purchase"),
                F.max("last_purchase").alias("last_purchase"),
                F.sum("visits").alias("visits"),
            ).alias("joined")
        )
        .groupBy("customer_id")
        .agg(sort_array(collect_list("joined")).alias("spells"))
    )


def explode_activity_periods(
    customers: DataFrame,
    as_of: TimestampLike = ANALYSIS_DATE,
    gap_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Return one row per period, ``lapsed`` if another follows or it ended over ``gap_days`` before ``as_of``."""
    has_next_period = col("position") < col("spells") - 1
    gap_exceeded = as_timestamp_ntz(as_of) - col("spell.last_purchase") > lit(
        timedelta(days=gap_days)
    )
    return customers.select(
        "customer_id",
        posexplode("spells").alias("position", "spell"),
        size("spells").alias("spells"),
    ).select("customer_id", "spell.*", (has_next_period | gap_exceeded).alias("lapsed"))
