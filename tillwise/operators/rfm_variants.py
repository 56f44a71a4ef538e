"""RFM variants with alternative time windows, pricing rules and groupings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, when

from tillwise.functions.dates import ANALYSIS_DATE, TimestampLike, as_timestamp_ntz
from tillwise.functions.distance import sum_columns
from tillwise.operators import rfm
from tillwise.operators.asof import asof_join
from tillwise.operators.groups import get_values_at_ranks
from tillwise.operators.prices import (
    MIN_TIMESTAMP,
    get_list_prices,
    build_price_history,
)
from tillwise.sources.scratch import materialise_with_count


def compute_trailing_rfm(
    pos: DataFrame, product: DataFrame, days: int = 365
) -> DataFrame:
    """Compute RFM over a trailing window of ``days`` days, ending at midnight after the latest sale of any kind.

    The window is pushed down to the scan as a literal predicate, so older line items are never joined or shuffled.
    """
    last_sale_date = (
        pos.agg(F.max("purchase_time").cast("date")).first()[0] or ANALYSIS_DATE.date()
    )
    at = last_sale_date + timedelta(days=1)
    recent_sales = pos.filter(
        col("purchase_time") >= as_timestamp_ntz(at - timedelta(days=days))
    )
    return rfm.rfm_dataset(recent_sales, product, at).select(
        "customer_id", lit(at).alias("analysis_date"), *rfm.FEATURES
    )


def compute_deduplicated_rfm(
    pos: DataFrame, product: DataFrame, at: TimestampLike = ANALYSIS_DATE
) -> DataFrame:
    """Compute RFM after deduplicating resent line items, using the maximum price per product code.

    ``raw_monetary_value`` is the standard RFM spend without deduplication, to show the impact of double counting.
    """
    raw_lines = rfm.filter_identified_sales(pos).drop("loaded_at")
    lines = raw_lines.groupBy(*raw_lines.columns).agg(
        F.sum("quantity").alias("units_sent")
    )
    prices = product.groupBy("product_code").agg(
        F.max("price").alias("price"), F.sum("price").alias("charged")
    )
    lines = rfm.build_price_lookup(prices).attach(lines).select("*", rfm.line_value())
    totals = lines.groupBy("customer_id").agg(
        rfm.last_purchase(),
        rfm.purchase_frequency(),
        rfm.monetary_value(lines),
        rfm.sum_money(lines, col("units_sent") * col("charged")).alias(
            "raw_monetary_value"
        ),
    )
    return rfm.with_recency(totals, at)


def compute_sale_price_rfm(
    pos: DataFrame,
    product: DataFrame,
    changes: DataFrame,
    at: TimestampLike = ANALYSIS_DATE,
) -> DataFrame:
    """Compute RFM using the price in effect at each purchase time, or the list price if the time is null."""
    lines = rfm.filter_identified_sales(pos).withColumn(
        "changed_at", greatest("purchase_time", as_timestamp_ntz(MIN_TIMESTAMP))
    )
    priced_lines = asof_join(
        lines,
        build_price_history(product, changes),
        "product_code",
        "changed_at",
        "price",
    )
    return rfm.with_recency(
        rfm.aggregate_rfm(rfm.select_transaction_values(priced_lines)), at
    )


def compute_category_rfm(
    pos: DataFrame, product: DataFrame, at: TimestampLike = ANALYSIS_DATE
) -> DataFrame:
    """Compute RFM per customer and product category, plus one ``overall`` row per customer, in a single scan."""
    lines = rfm.repartition_by_visit(
        rfm.valued_lines(pos, product, by=["category"]), weight=2
    )
    # Unlike grouping sets, explode preserves the partitioning, so visits are counted without an extra shuffle.
    totals = (
        lines.withColumn("overall", explode(lit([False, True])))
        .withColumn("category", when(~col("overall"), col("category")))
        .groupBy("customer_id", "overall", "category")
        .agg(rfm.last_purchase(), rfm.purchase_frequency(), rfm.monetary_value(lines))
    )
    return rfm.with_recency(totals, at).select(
        "customer_id", "overall", "category", *rfm.FEATURES
    )


def compute_rfm_snapshots(
    pos: DataFrame, product: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute an RFM snapshot as of midnight on each date, using purchases strictly before it.

    Line items are scanned once and aggregated per interval between dates; only those aggregates are carried forward.
    """
    dates = sorted(set(dates))
    purchase_time = col("purchase_time")
    first_snapshot_date = coalesce(
        *(when(purchase_time < as_timestamp_ntz(day), lit(day)) for day in dates)
    )
    lines = rfm.valued_lines(
        pos.filter(purchase_time < as_timestamp_ntz(dates[-1])), product
    ).withColumn("first_counted", first_snapshot_date)
    partial_totals = (
        rfm.aggregate_rfm(lines, ["customer_id", "first_counted"])
        .repartition("customer_id")
        .withColumn("analysis_date", explode(lit(dates)))
        .filter(col("analysis_date") >= col("first_counted"))
    )
    return rfm.with_recency(
        rfm.combine_totals(partial_totals, ["analysis_date", "customer_id"]),
        col("analysis_date"),
    )


def with_quantile_scores(customers: DataFrame, levels: int = 5) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score`` from 1 to ``levels``. Ties receive the same score.

    A score is 1 + floor(levels * w / n), where w of the n customers rank strictly lower. This adds one point for
    each exact quantile boundary the customer exceeds, so only the boundary values need to be computed.
    """
    customers, num_customers = materialise_with_count(
        rfm.filter_complete_customers(customers)
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary_value"),
    }
    boundaries = get_values_at_ranks(
        customers,
        metrics,
        [-(-level * num_customers // levels) for level in range(1, levels)],
    )
    return customers.withColumns(
        {
            score_column: sum_columns(
                [
                    lit(1),
                    *(
                        (metric > boundary).cast("int")
                        for boundary in boundaries[score_column]
                    ),
                ]
            )
            for score_column, metric in metrics.items()
        }
    )
