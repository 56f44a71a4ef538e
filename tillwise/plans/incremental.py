"""Update RFM incrementally by merging new POS lines instead of running a full rebuild."""

from __future__ import annotations

import logging
import operator
import re
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from tillwise.functions.dates import (
    ANALYSIS_DATE,
    TimestampLike,
    as_timestamp_ntz,
    month_start,
    recency_days,
)
from tillwise.operators import rfm
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import cached, new_scratch_folder
from tillwise.sources.stored import AppendTable, KeyedTable

log = logging.getLogger(__name__)

_TOTALS_SCHEMA = "customer_id bigint, last_purchase_date timestamp_ntz, frequency bigint, monetary_value decimal(33,2)"
_JOURNAL_SCHEMA = (
    "customer_id bigint, purchase_time timestamp_ntz, load_date date, monetary_value decimal(33,2), "
    "is_new boolean, sale_month date"
)
_YEAR_BATCH_PATTERN = re.compile(r"loaded-(\d+)-until-([\dT.]+)-lines-(\d+)")


class IncrementalRfm:
    """Maintains running totals per customer, with a journal of visits that keeps frequency exact.

    Spend and last purchase can be aggregated across batches, but a basket may span several batches and must be
    counted once. The journal is partitioned by sale month, so a batch is checked only against the months it touches.
    """

    def __init__(self, folder: Folder):
        self.totals = KeyedTable(folder / "totals", ["customer_id"], _TOTALS_SCHEMA)
        self._journal = AppendTable(
            folder / "visits", _JOURNAL_SCHEMA, partition_by=["sale_month"]
        )

    def merged_batches(self) -> list[str]:
        """Return the IDs of the batches merged into the totals, oldest first."""
        return self.totals.batches()

    def increments(
        self, pos: DataFrame, product: DataFrame, batch_id: str, daily: bool = False
    ) -> DataFrame:
        """Return the batch's increments to each customer's totals, split by ``load_date`` if ``daily`` is set.

        The batch is journalled only once, so repeated calls return the same result, even after an interruption.
        """
        grain = ["customer_id", "load_date"] if daily else ["customer_id"]
        if not self._journal.holds(batch_id):
            lines = rfm.valued_lines(pos, product).withColumn(
                "load_date", col("loaded_at").cast("date")
            )
            with cached(
                lines.groupBy(*grain, "purchase_time").agg(rfm.monetary_value(lines))
            ) as visits:
                self._enter(
                    visits, visits.agg(_collect_sale_months()).first()[0], batch_id
                )
        return self._added_by(batch_id, grain)

    def _enter(self, visits: DataFrame, months: list[date], batch_id: str) -> None:
        """Append a batch's visits to the journal, flagging first occurrences with ``is_new``."""
        visit_keys = ["customer_id", "purchase_time"]
        visits = visits.withColumn("sale_month", month_start(col("purchase_time")))
        # The batch's size is known, so Spark broadcasts a small batch instead of shuffling the journal.
        existing = self._journal.read().filter(
            col("sale_month").isin(months) & col("is_new")
        )
        combined = existing.join(visits, visit_keys, "semi").unionByName(
            visits, allowMissingColumns=True
        )
        visit_window = Window.partitionBy(*visit_keys).orderBy(
            desc_nulls_last("is_new"), "load_date"
        )
        entries = combined.withColumn("turn", row_number().over(visit_window)).filter(
            col("is_new").isNull()
        )
        is_new = (col("turn") == 1) & col("purchase_time").isNotNull()
        self._journal.append(
            entries.withColumn("is_new", is_new).drop("turn"), batch_id
        )

    def _added_by(
        self, batch_id: str, grain: Sequence[str] = ("customer_id",)
    ) -> DataFrame:
        entries = self._journal.read(batch_id).withColumnRenamed(
            "purchase_time", "last_purchase_date"
        )
        return rfm.combine_totals(
            entries.withColumn("frequency", col("is_new").cast("int")), grain
        )

    def merge(self, pos: DataFrame, product: DataFrame, batch_id: str) -> None:
        """Upsert a batch into the customer totals. Merging the same batch again is a no-op."""
        if self.totals.holds(batch_id):
            log.info("Batch %s is already merged", batch_id)
            return
        self.totals.merge(
            self.increments(pos, product, batch_id), rfm.combine_totals, batch_id
        )

    def merge_load_years(self, pos: DataFrame, product: DataFrame) -> None:
        """Merge new lines from a growing archive, as one batch per calendar year of ``loaded_at``, oldest first.

        The archive is priced and scanned once. Each batch ID records its year's high-water mark and cumulative line
        count, so later lines for that year are merged as another batch. If the line count up to a high-water mark has
        changed, nothing new is merged and a ``ValueError`` is raised: the table must be rebuilt.
        """
        merged_ids = set(self.merged_batches())
        watermarks = {}
        for batch_id in filter(_YEAR_BATCH_PATTERN.fullmatch, self._journal.batches()):
            if batch_id not in merged_ids:
                self.totals.merge(
                    self._added_by(batch_id), rfm.combine_totals, batch_id
                )
            year, watermark, line_count = _YEAR_BATCH_PATTERN.fullmatch(
                batch_id
            ).groups()
            watermarks[int(year)] = datetime.fromisoformat(watermark), int(line_count)

        visits = _aggregate_visits_by_year(
            pos, product, [watermark for watermark, _ in watermarks.values()]
        )
        with new_scratch_folder(pos.sparkSession, "arrivals").staging() as staging_dir:
            visits.write.parquet(staging_dir.path, partitionBy=["year", "is_merged"])
            visits = pos.sparkSession.read.schema(visits.schema).parquet(
                staging_dir.path
            )
            agg_exprs = F.sum("lines"), F.max("reached"), _collect_sale_months()
            partition_stats = sorted(
                visits.groupBy("year", "is_merged").agg(*agg_exprs).collect()
            )
            actual_counts = {
                year: line_count
                for year, is_merged, line_count, *_ in partition_stats
                if is_merged
            }
            if actual_counts != (
                expected_counts := {
                    year: line_count for year, (_, line_count) in watermarks.items()
                }
            ):
                raise ValueError(
                    f"Merged lines per year were {expected_counts} and are now {actual_counts}; rebuild the table"
                )
            for year, _, line_count, watermark, months in (
                row for row in partition_stats if not row.is_merged
            ):
                batch_id = f"loaded-{year}-until-{watermark:%Y%m%dT%H%M%S.%f}-lines-{line_count + actual_counts.get(year, 0)}"
                batch_visits = visits.filter(
                    (col("year") == year)
                    & ~col("is_merged")
                    & col("customer_id").isNotNull()
                )
                self._enter(
                    batch_visits.select(
                        "customer_id", "purchase_time", "monetary_value"
                    ),
                    months,
                    batch_id,
                )
                self.totals.merge(
                    self._added_by(batch_id), rfm.combine_totals, batch_id
                )

    def read(self, as_of: TimestampLike = ANALYSIS_DATE) -> DataFrame:
        """Return the current RFM features. Recency is computed at read time, so it never needs refreshing."""
        totals = self.totals.read().withColumn(
            "recency_days", recency_days(col("last_purchase_date"), as_of)
        )
        return totals.select("customer_id", "last_purchase_date", *rfm.FEATURES)


def _collect_sale_months() -> Column:
    return collect_set(month_start(col("purchase_time")))


def _aggregate_visits_by_year(
    pos: DataFrame, product: DataFrame, watermarks: Sequence[datetime]
) -> DataFrame:
    """Return visits after each year's high-water mark, with line counts. Other lines are only counted per year."""
    loaded_at = col("loaded_at")
    merged_conditions = (
        (F.year(loaded_at) == ts.year) & (loaded_at <= as_timestamp_ntz(ts))
        for ts in watermarks
    )
    lines = rfm.build_price_lookup(rfm.sum_unit_prices(product)).attach(pos, "left")
    lines = lines.select(
        "*",
        rfm.line_value(),
        reduce(operator.or_, merged_conditions, lit(False)).alias("is_merged"),
    )
    should_merge = (
        ~col("is_merged") & col("listings").isNotNull() & col("customer_id").isNotNull()
    )
    visit_keys = (
        when(should_merge, col(name)).alias(name)
        for name in ("customer_id", "purchase_time")
    )
    return lines.groupBy(F.year(loaded_at).alias("year"), "is_merged", *visit_keys).agg(
        rfm.monetary_value(lines),
        count("*").alias("lines"),
        F.max(loaded_at).alias("reached"),
    )
