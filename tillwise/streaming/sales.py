"""Streaming jobs that ingest POS line items into the warehouse and compute sales metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillwise.operators import rfm
from tillwise.operators.audits import ANONYMOUS, UNKNOWN_PRODUCT
from tillwise.plans.intake import UploadLoader
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import materialise
from tillwise.sources.stored import AppendTable
from tillwise.streaming.job import StreamJob, UpsertJob, deduplicate_locally
from tillwise.streaming.prices import StreamPrices

PRICED = "priced"

_TRANSACTION_SCHEMA = (
    "customer_id bigint, product_code string, purchase_time timestamp_ntz, transaction_value decimal(23,2), "
    "outcome string"
)
_DAILY_ACTIVITY_SCHEMA = "store_id bigint, sale_date date, customers bigint, visits bigint, revenue decimal(33,2), late_pairs bigint"


class TransactionStream(StreamJob):
    """Appends priced line items to the transactions table, and quarantines anonymous sales and unknown products.

    The stream is stateless, so adaptive query execution (AQE) plans the join and handles skew as in a batch job.
    """

    def __init__(self, folder: Folder, product: DataFrame):
        super().__init__(folder)
        self._listings = rfm.build_price_lookup(
            materialise(product.select(*rfm.PRODUCT_COLUMNS))
        )
        self.transactions = AppendTable(folder / "transactions", _TRANSACTION_SCHEMA)
        self.quarantine = AppendTable(folder / "quarantine", _TRANSACTION_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*rfm.POS_COLUMNS)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        identified_df = rfm.filter_identified_sales(batch_df)
        anonymous_df = batch_df.filter(col("customer_id").isNull())
        priced_df = self._listings.attach(identified_df).select("*", rfm.line_value())
        unmatched_df = self._listings.without(identified_df)
        self.transactions.append(self._marked(priced_df, PRICED), batch_name)
        self.quarantine.append(
            self._marked(anonymous_df, ANONYMOUS).union(
                self._marked(unmatched_df, UNKNOWN_PRODUCT)
            ),
            batch_name,
        )

    def _marked(self, lines_df: DataFrame, outcome: str) -> DataFrame:
        return lines_df.withColumn("outcome", lit(outcome)).to(self.transactions.schema)

    def read(self) -> DataFrame:
        return self.transactions.read().unionByName(self.quarantine.read())


class DailyActivityStream(UpsertJob):
    """Maintains customer counts, visit counts and revenue from identified customers per store and sale date.

    A line item loaded more than ``grace_period`` after the sale counts only towards ``late_pairs``, once per
    matching price list row. Lateness comes from the row's timestamps rather than a watermark, so the result
    does not depend on arrival order.
    """

    def __init__(
        self,
        folder: Folder,
        prices: StreamPrices,
        grace_period: timedelta = timedelta(days=7),
    ):
        super().__init__(folder, ["store_id", "sale_date"], _DAILY_ACTIVITY_SCHEMA)
        self._prices, self._grace = prices, grace_period

    def transform(self, stream_df: DataFrame) -> DataFrame:
        key_columns = self.table.key
        purchase_time = col("purchase_time")
        is_late = col("is_late")
        # Derive these before the price join so that it carries a date and a flag instead of two timestamps.
        sales_df = stream_df.filter(purchase_time.isNotNull()).withColumns(
            {
                "sale_date": purchase_time.cast("date"),
                "is_late": col("loaded_at") - purchase_time > lit(self._grace),
            }
        )

        # After the roll-up, a row with a timestamp is one visit, and a row without is one customer per store and day.
        visits_df = self._prices.listed_baskets(
            sales_df.filter(~is_late), [*key_columns, "customer_id", "purchase_time"]
        )
        rollup_df = deduplicate_locally(
            visits_df.withColumnRenamed("purchase_time", "visit"), roll_up="visit"
        ).dropDuplicates()
        amounts_df = self._prices.valued_lines(sales_df).select(
            *key_columns,
            when(~is_late, col("transaction_value")).alias("value"),
            when(is_late, col("listings")).alias("late"),
        )
        facts_df = rollup_df.unionByName(amounts_df, allowMissingColumns=True)
        return facts_df.groupBy(*key_columns).agg(
            (count("customer_id") - count("visit")).alias("customers"),
            count("visit").alias("visits"),
            rfm.sum_money(facts_df, "value").alias("revenue"),
            coalesce(F.sum("late"), lit(0)).alias("late_pairs"),
        )


class UploadStream(StreamJob):
    """Ingests uploaded CSV files as they arrive. Rejected files are quarantined and do not stop the stream."""

    def __init__(self, folder: Folder, loader: UploadLoader):
        super().__init__(folder)
        self._loader = loader

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        # Prefix the query ID: batch IDs start at 0 per query, and the loader's tables may be shared or outlive it.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self._loader.load(batch_df, f"{query_id}-{batch_name}")

    def read(self) -> DataFrame:
        return self._loader.ledger()
