"""List prices and price change history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillwise.functions.dates import as_timestamp_ntz

# Sentinel timestamp that orders the list price before every price change.
MIN_TIMESTAMP = datetime.min


def get_list_prices(product: DataFrame) -> DataFrame:
    """Return the maximum list price per product code, or null if the code has no price."""
    return (
        product.filter(col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.max("price").alias("price"))
    )


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per product code by ``changed_at``, breaking ties by highest ``change_id``."""
    latest = F.max(struct("changed_at", "change_id", "price", "delisted")).alias(
        "latest"
    )
    return (
        changes.groupBy("product_code").agg(latest).select("product_code", "latest.*")
    )


def build_price_history(product: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's price effective from each ``changed_at``, starting with its list price (null if missing).

    Delistings and changes with a null price do not affect the price, but their product codes are still included.
    """
    is_price_update = ~col("delisted") & col("price").isNotNull()
    all_products = product.select("product_code", "price").unionByName(
        changes.select("product_code"), True
    )
    initial_prices = get_list_prices(all_products).withColumn(
        "changed_at", as_timestamp_ntz(MIN_TIMESTAMP)
    )
    price_events = (
        changes.filter(is_price_update)
        .drop("delisted")
        .unionByName(initial_prices, allowMissingColumns=True)
    )
    latest_price = F.max(struct("change_id", "price"))["price"]
    return price_events.groupBy("product_code", "changed_at").agg(
        latest_price.alias("price")
    )
