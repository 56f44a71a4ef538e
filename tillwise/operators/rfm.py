"""From till lines and a price list to recency, frequency and monetary value (RFM) per customer.

Recency is whole days since the last purchase. Frequency counts distinct purchase times, so a basket is one
visit however many lines it has. Monetary value is the exact sum of quantity times list price. Anonymous
lines and lines of unlisted products count for nothing; repeated lines and repeated listings each count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct
from pyspark.sql.types import DecimalType

from tillwise.functions.dates import (
    ANALYSIS_DATE,
    TimestampLike,
    as_timestamp_ntz,
    recency_days,
)
from tillwise.operators.groups import repartition_by_input_size
from tillwise.operators.joins import Lookup

FEATURES = ("recency_days", "frequency", "monetary_value")
FEATURES_SCHEMA = "recency_days bigint, frequency bigint, monetary_value decimal(33,2)"

# The columns that the calculation needs from each source.
POS_COLUMNS = ("customer_id", "product_code", "quantity", "purchase_time")
PRODUCT_COLUMNS = ("product_code", "price")

_TOTAL_DIGITS = 33
_COMPACT_DIGITS = 18


def filter_identified_sales(pos: DataFrame) -> DataFrame:
    """The lines that carry a loyalty card."""
    return pos.filter(col("customer_id").isNotNull())


def build_price_lookup(prices: DataFrame) -> Lookup:
    """Price-list rows, ready to be attached to lines of exactly their product code. A null code matches nothing."""
    return Lookup(
        prices.filter(col("product_code").isNotNull()), ["product_code"], even=True
    )


def price_sales(pos: DataFrame, product: DataFrame) -> DataFrame:
    """One row for each line and each listing of exactly its product code, with that listing's price."""
    return build_price_lookup(product.select(*PRODUCT_COLUMNS)).attach(pos)


def line_value() -> Column:
    """Quantity times price: negative for a return, null if either is unknown."""
    return (col("quantity") * col("price")).alias("transaction_value")


def select_transaction_values(priced: DataFrame) -> DataFrame:
    """Who bought, when, and for how much, line by line."""
    return priced.select("customer_id", "purchase_time", line_value())


def sum_unit_prices(product: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What one unit of each code adds to a customer's spend: the ``price`` summed over its ``listings``."""
    charge = F.sum("price")
    kind = product.schema["price"].dataType
    if isinstance(kind, DecimalType) and kind.precision < _COMPACT_DIGITS:
        # Decimals of up to 18 digits travel as longs, which matters once per till line.
        charge = charge.cast(DecimalType(_COMPACT_DIGITS, kind.scale))
    return product.groupBy("product_code", *by).agg(
        charge.alias("price"), count("*").alias("listings")
    )


def valued_lines(
    pos: DataFrame, product: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """The lines that count towards RFM, each with its ``transaction_value`` and the product columns ``by``.

    Totals come out as from :func:`price_sales`, but listings are summed first, so a code that is listed many
    times does not multiply its lines.
    """
    return (
        build_price_lookup(sum_unit_prices(product, by))
        .attach(filter_identified_sales(pos))
        .select("*", line_value())
    )


def last_purchase() -> Column:
    """Aggregate: the latest purchase time."""
    return F.max("purchase_time").alias("last_purchase_date")


def purchase_frequency() -> Column:
    """Aggregate: the number of distinct purchase times."""
    return count_distinct("purchase_time").alias("frequency")


def sum_money(lines: DataFrame, value: Column | str) -> Column:
    """Aggregate: the exact sum, null if all are null. Sums of sums keep the width of a first sum."""
    kind = lines.select(value).schema[0].dataType
    total = F.sum(value)
    return (
        total.cast(DecimalType(_TOTAL_DIGITS, kind.scale))
        if isinstance(kind, DecimalType)
        else total
    )


def monetary_value(lines: DataFrame) -> Column:
    """Aggregate: the total value of the lines."""
    return sum_money(lines, "transaction_value").alias("monetary_value")


def repartition_by_visit(
    lines: DataFrame, by: Sequence[str] = ("customer_id",), weight: int = 1
) -> DataFrame:
    """Bring each visit's lines together, in tasks of bounded size. A house card's visits are spread over all tasks.

    This comes before any totalling: a join by product scatters the lines of a visit, so that totalling them where
    they lie would hold every line in memory and merge next to none.
    """
    return repartition_by_input_size(lines, [*by, "purchase_time"], weight)


def aggregate_rfm(lines: DataFrame, by: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Last purchase, frequency and spend per group. Lines are reduced to visits before they meet by group."""
    return (
        repartition_by_visit(lines, by)
        .groupBy(*by)
        .agg(last_purchase(), purchase_frequency(), monetary_value(lines))
    )


def combine_totals(parts: DataFrame, by: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Add up totals that count different visits."""
    return parts.groupBy(*by).agg(
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("frequency").alias("frequency"),
        sum_money(parts, "monetary_value").alias("monetary_value"),
    )


def with_analysis_date(rows: DataFrame, at: TimestampLike = ANALYSIS_DATE) -> DataFrame:
    """Stamp every row with the moment that recency is measured to."""
    return rows.withColumn("analysis_date", as_timestamp_ntz(at))


def with_recency(totals: DataFrame, at: TimestampLike = ANALYSIS_DATE) -> DataFrame:
    """Turn ``last_purchase_date`` into ``recency_days``. The moment is no cut-off: later purchases count."""
    days = recency_days(col("last_purchase_date"), at).alias("recency_days")
    return totals.select(
        *(days if name == "last_purchase_date" else name for name in totals.columns)
    )


def rfm_dataset(
    pos: DataFrame,
    product: DataFrame,
    at: TimestampLike = ANALYSIS_DATE,
    by: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """The three features per customer, or per any other grouping of the lines."""
    return with_recency(aggregate_rfm(valued_lines(pos, product), by), at)


def filter_complete_customers(rfm: DataFrame) -> DataFrame:
    """The customers who have both a purchase time and a value, and so can be scored."""
    return rfm.filter(
        col("recency_days").isNotNull() & col("monetary_value").isNotNull()
    )


def sort_by_customer(rows: DataFrame) -> DataFrame:
    """The rows in rising order of customer id, sorted in parallel ranges."""
    return rows.orderBy(asc_nulls_last("customer_id"))
