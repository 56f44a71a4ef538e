"""Streaming jobs that maintain per-customer metrics from POS line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, inline, lag, lit

from tillwise.clustering.lloyd import assign_clusters
from tillwise.clustering.model import Model
from tillwise.clustering.profiles import label_clusters
from tillwise.functions.dates import ANALYSIS_DATE, TimestampLike
from tillwise.functions.naming import Thresholds
from tillwise.operators import activity, rfm
from tillwise.plans.incremental import IncrementalRfm
from tillwise.sources.folders import Folder
from tillwise.sources.models import centres_to_frame
from tillwise.sources.scratch import cached
from tillwise.sources.stored import AppendTable
from tillwise.streaming.job import StreamJob, UpsertJob, deduplicate_locally
from tillwise.streaming.prices import StreamPrices

_ACTIVITY_PERIODS_SCHEMA = "spells array<struct<first_purchase: timestamp_ntz, last_purchase: timestamp_ntz, visits: bigint>>"
_SEGMENT_TRANSITION_SCHEMA = "load_date date, from_cluster int, to_cluster int, from_description string, to_description string"


def _deduplicate_visits(lines_df: DataFrame) -> DataFrame:
    return deduplicate_locally(
        lines_df.select("customer_id", "purchase_time").dropna()
    ).dropDuplicates()


def _build_cluster_name_map(
    folder: Folder, model: Model, thresholds: Thresholds
) -> Column:
    """Build a literal map from cluster ID to the segment name derived from its saved centroid."""
    labels_df = label_clusters(centres_to_frame(folder.spark, model), thresholds)
    return create_map(
        *(
            lit(value)
            for row in labels_df.select("cluster", "description").collect()
            for value in row
        )
    )


class RfmStream(UpsertJob):
    """Maintains one RFM row per customer.

    The state store holds the distinct visits and per-customer totals, so the cost of a micro-batch is
    proportional to its size and only updated customers are written.
    """

    columns = f"customer_id bigint, {rfm.FEATURES_SCHEMA}"

    def __init__(
        self, folder: Folder, prices: StreamPrices, at: TimestampLike = ANALYSIS_DATE
    ):
        super().__init__(folder, ["customer_id"], self.columns)
        self._prices, self._at = prices, at

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lines_df = self._prices.valued_lines(stream_df)
        visits_df = _deduplicate_visits(
            self._prices.listed_baskets(stream_df, ["customer_id", "purchase_time"])
        )
        facts_df = visits_df.unionByName(
            lines_df.select("customer_id", "transaction_value"), True
        )
        frequency = count("purchase_time").alias("frequency")
        totals_df = facts_df.groupBy("customer_id").agg(
            rfm.last_purchase(), frequency, rfm.monetary_value(facts_df)
        )
        return rfm.with_recency(totals_df, self._at)


class LiveSegments(RfmStream):
    """Maintains each customer's RFM row and the segment assigned by a saved model."""

    columns = f"{RfmStream.columns}, cluster int, description string"

    def __init__(
        self,
        folder: Folder,
        prices: StreamPrices,
        model: Model,
        at: TimestampLike = ANALYSIS_DATE,
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(folder, prices, at)
        self._model = model
        self._names = _build_cluster_name_map(folder, model, thresholds)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scored_df = assign_clusters(
            rfm.filter_complete_customers(super().transform(stream_df)), self._model
        )
        return scored_df.withColumn("description", self._names[col("cluster")])


class SegmentAlerts(StreamJob):
    """Appends an alert whenever the line items loaded on a given day change a customer's segment.

    Each micro-batch is evaluated per load date, so processing a backlog produces the same alerts as daily
    runs would. A customer's initial segment assignment does not trigger an alert.
    """

    def __init__(
        self,
        folder: Folder,
        product: DataFrame,
        model: Model,
        at: TimestampLike = ANALYSIS_DATE,
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(folder)
        self._product = product
        self._model = model
        self._at = at
        self._names = _build_cluster_name_map(folder, model, thresholds)
        self._customers = IncrementalRfm(folder / "customers")
        self._alerts = AppendTable(
            folder / "alerts",
            f"customer_id bigint, {_SEGMENT_TRANSITION_SCHEMA}, {rfm.FEATURES_SCHEMA}",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*rfm.POS_COLUMNS, "loaded_at")

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        if self._customers.totals.holds(batch_name):
            return
        daily_df = self._customers.increments(
            batch_df, self._product, batch_name, daily=True
        )
        # The stored totals have a null load date, so they sort before the batch's daily increments.
        with cached(
            self._customers.totals.read(daily_df).unionByName(daily_df, True)
        ) as increments_df:
            self._alerts.append(self._moves(increments_df), batch_name)
            self._customers.totals.upsert(rfm.combine_totals(increments_df), batch_name)

    def _moves(self, increments_df: DataFrame) -> DataFrame:
        customer_window = Window.partitionBy("customer_id").orderBy("load_date")
        running_totals_df = increments_df.withColumns(
            {
                "last_purchase_date": F.max("last_purchase_date").over(customer_window),
                "frequency": F.sum("frequency").over(customer_window),
                "monetary_value": F.sum("monetary_value").over(customer_window),
            }
        )
        return (
            assign_clusters(
                rfm.filter_complete_customers(
                    rfm.with_recency(running_totals_df, self._at)
                ),
                self._model,
            )
            .withColumns(
                {
                    "from_cluster": lag("cluster").over(customer_window),
                    "to_cluster": col("cluster"),
                }
            )
            .filter(col("from_cluster") != col("to_cluster"))
            .withColumns(
                {
                    f"{prefix}_description": self._names[col(f"{prefix}_cluster")]
                    for prefix in ("from", "to")
                }
            )
            .to(self._alerts.schema)
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class LapseStream(UpsertJob):
    """Maintains each customer's activity periods. A late-arriving visit may extend a period or merge two."""

    output_mode = "append"

    def __init__(
        self,
        folder: Folder,
        at: TimestampLike = ANALYSIS_DATE,
        gap_days: int = activity.LAPSE_DAYS,
    ):
        super().__init__(
            folder, ["customer_id"], f"customer_id bigint, {_ACTIVITY_PERIODS_SCHEMA}"
        )
        self._at, self._gap_days = at, gap_days

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_visits(stream_df)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        with cached(activity.build_visit_intervals(batch_df, self._gap_days)) as new_df:
            stored_df = self.table.read(new_df).select("customer_id", inline("spells"))
            self.table.upsert(
                activity.merge_visit_intervals(
                    stored_df.unionByName(new_df), self._gap_days
                ),
                batch_name,
            )

    def read(self) -> DataFrame:
        return activity.explode_activity_periods(
            self.table.read(), self._at, self._gap_days
        )
