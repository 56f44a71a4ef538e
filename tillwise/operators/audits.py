"""Data quality checks for POS lines, product listings and cards that distort RFM metrics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, when

from tillwise.functions.dates import ANALYSIS_DATE, TimestampLike, as_timestamp_ntz
from tillwise.operators.groups import repartition_by_input_size, top_n_per_group
from tillwise.operators.joins import Lookup
from tillwise.operators.rfm import POS_COLUMNS, build_price_lookup

ANONYMOUS = "anonymous"
UNKNOWN_PRODUCT = "unknown_product"


def summarise_listings(product: DataFrame) -> DataFrame:
    """Return the listing count and price range for each product code."""
    return (
        product.filter(col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(
            count("*").alias("listings"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
    )


def classify_lines(
    pos: DataFrame, product: DataFrame, as_of: TimestampLike = ANALYSIS_DATE
) -> DataFrame:
    """Return each line exactly once, with ``outcome`` set to its first failed check, or 'ok'.

    Lines are joined only to codes with a listing issue, so a large price list alone does not force a shuffle.
    """
    issue = (
        when(col("listings").isNull(), UNKNOWN_PRODUCT)
        .when(col("listings") > 1, "repeated_product")
        .when(col("highest_price").isNull(), "no_value")
    )
    codes = (
        pos.select("product_code")
        .distinct()
        .join(summarise_listings(product), "product_code", "left")
    )
    invalid_codes = codes.select("product_code", issue.alias("_fault")).dropna(
        subset="_fault"
    )
    outcome = (
        when(col("customer_id").isNull(), ANONYMOUS)
        .when(col("_fault").isNotNull(), col("_fault"))
        .when(col("quantity").isNull(), "no_value")
        .when(col("purchase_time").isNull(), "no_time")
        .when(col("purchase_time") > as_timestamp_ntz(as_of), "after_analysis_date")
        .otherwise("ok")
    )
    lines = Lookup(invalid_codes, ["product_code"], even=True).attach(pos, "left")
    return lines.select(*pos.columns, outcome.alias("outcome"))


def filter_dropped_lines(outcomes: DataFrame) -> DataFrame:
    """Return the lines excluded from the RFM build, with the reason in ``outcome``."""
    return outcomes.filter(col("outcome").isin(ANONYMOUS, UNKNOWN_PRODUCT))


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count total and duplicate lines per store and outcome."""
    line_keys = ["store_id", *POS_COLUMNS]
    line_counts = (
        repartition_by_input_size(outcomes, line_keys, weight=2)
        .groupBy("outcome", *line_keys)
        .count()
    )
    return line_counts.groupBy("store_id", "outcome").agg(
        F.sum("count").alias("line_count"),
        F.sum(col("count") - 1).alias("repeated_lines"),
    )


def find_listing_issues(pos: DataFrame, product: DataFrame) -> DataFrame:
    """Return unlisted, duplicated or unpriced codes, with counts of the non-anonymous lines and customers affected.

    Lines with a valid listing, the vast majority, are filtered out before distinct customers are counted.
    """
    listings = summarise_listings(product)
    is_valid = (col("listings") == 1) & col("highest_price").isNotNull()
    affected_sales = (
        build_price_lookup(listings.filter(is_valid).select("product_code"))
        .without(pos.filter(col("product_code").isNotNull()))
        .groupBy("product_code")
        .agg(
            count("customer_id").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    invalid_codes = listings.filter(~is_valid).join(
        affected_sales, "product_code", "full"
    )
    problem = (
        when(col("listings") == 0, "unlisted")
        .when(col("listings") > 1, "repeated")
        .otherwise("unpriced")
    )
    filled = invalid_codes.fillna(0, ["listings", "line_count", "customers"])
    return filled.select(
        "product_code", problem.alias("problem"), *invalid_codes.columns[1:]
    )


def find_heavy_hitter_cards(pos: DataFrame, min_percent: float = 2) -> DataFrame:
    """Return the cards that account for at least ``min_percent`` of a store's non-anonymous lines, with exact counts.

    At most 100 / min_percent cards per store can qualify, so only that many are joined to the store totals.
    """
    card_counts = (
        pos.filter(col("customer_id").isNotNull() & col("store_id").isNotNull())
        .groupBy("store_id", "customer_id")
        .agg(count("*").alias("card_lines"))
    )
    store_totals = card_counts.groupBy("store_id").agg(
        F.sum("card_lines").alias("store_lines")
    )
    candidates = top_n_per_group(
        card_counts, ["store_id"], [desc("card_lines")], math.floor(100 / min_percent)
    )
    return (
        candidates.join(store_totals, "store_id")
        .filter(col("card_lines") * 100 >= col("store_lines") * min_percent)
        .drop("place")
    )
