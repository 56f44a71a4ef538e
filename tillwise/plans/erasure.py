"""Erase customers whose retention period has expired."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tillwise.functions.dates import TimestampLike, as_timestamp_ntz, month_start
from tillwise.operators.joins import Lookup
from tillwise.sources.folders import Folder, VersionedFolder

log = logging.getLogger(__name__)

# Tables that contain customer IDs, mapped to the date column used for retention.
DATE_COLUMN_BY_TABLE = {
    "pos": "loaded_at",
    "rfm_extract": "analysis_date",
    "segment_history": "run_date",
}
# Tables whose rows are anonymised rather than deleted, so that sales figures do not change.
_ANONYMISED_TABLES = {"pos"}


def erase_expired(
    tables: Mapping[str, DataFrame], cutoff: TimestampLike, folder: Folder
) -> DataFrame:
    """Write copies of the tables without the customers who have no row in any table on or after ``cutoff``.

    The purged tables are published atomically as ``<table>.parquet`` in the folder's next version, so an interrupted
    run leaves all tables unchanged. Only retained IDs are ever written, even in intermediate results. The input and
    earlier versions are not deleted: their owner must drop them to complete the erasure.

    Returns counts per table and month of erased rows and of remaining rows, anonymous rows and customers.
    """
    recent_ids = (
        tables[name]
        .filter(col(DATE_COLUMN_BY_TABLE[name]) >= as_timestamp_ntz(cutoff))
        .select("customer_id")
        for name in tables
    )
    retained_ids = Lookup(
        reduce(DataFrame.union, recent_ids).distinct().withColumn("_stays", lit(True)),
        ["customer_id"],
    )
    versions = VersionedFolder(folder)
    with versions.publish() as version:
        for name, df in tables.items():
            _purge_rows(df, retained_ids, name in _ANONYMISED_TABLES).write.parquet(
                f"{version.folder}/{name}.parquet"
            )
    latest_folder = versions.newest().folder
    log.info("The purged tables are in %s; drop their earlier copies", latest_folder)

    def read_purged(name: str) -> DataFrame:
        return folder.spark.read.schema(tables[name].schema).parquet(
            f"{latest_folder}/{name}.parquet"
        )

    return reduce(
        DataFrame.union,
        (
            _summarise_erasure(name, df, read_purged(name))
            for name, df in tables.items()
        ),
    )


def _purge_rows(df: DataFrame, retained_ids: Lookup, anonymise: bool) -> DataFrame:
    """Drop or anonymise expired customers' rows. Anonymous rows bypass the join to avoid skew on the null key."""
    customer_id = col("customer_id")
    identified = retained_ids.attach(
        df.filter(customer_id.isNotNull()), "left" if anonymise else "inner"
    )
    identified = identified.withColumn(
        "customer_id", when(col("_stays"), customer_id)
    ).drop("_stays")
    return identified.union(df.filter(customer_id.isNull()))


def _summarise_erasure(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    month = month_start(col(DATE_COLUMN_BY_TABLE[name])).alias("row_month")
    customer_id = col("customer_id")
    before_counts = before.groupBy(month).agg(count(customer_id).alias("identified"))
    after_counts = after.groupBy(month).agg(
        count("*").alias("rows_left"),
        count_if(customer_id.isNull()).alias("anonymous_left"),
        count_distinct(customer_id).alias("customers_left"),
    )
    erased = col("identified") - (col("rows_left") - col("anonymous_left"))
    joined = before_counts.join(after_counts, "row_month", "left").fillna(0)
    return joined.select(
        lit(name).alias("table_name"),
        "row_month",
        erased.alias("rows_erased"),
        *after_counts.columns[1:],
    )
