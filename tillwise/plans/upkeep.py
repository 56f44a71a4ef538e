"""Maintenance jobs for the warehouse's auxiliary tables. Each is idempotent and safe to interrupt."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from tillwise.functions.naming import Thresholds
from tillwise.operators import history, prices
from tillwise.operators.features import get_latest_rows, prepare_points
from tillwise.operators.rfm import FEATURES_SCHEMA
from tillwise.operators.rfm_variants import compute_rfm_snapshots
from tillwise.sources.csv_files import export_csv, read_csv
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import materialise
from tillwise.sources.stored import DatedTable, KeyedTable, OverwriteTable

log = logging.getLogger(__name__)

_SNAPSHOT_SCHEMA = f"analysis_date date, customer_id bigint, {FEATURES_SCHEMA}"
_PRICE_SCHEMA = "product_code string, price decimal(12,2), change_id bigint, changed_at timestamp_ntz, delisted boolean"
_SEGMENT_SCHEMA = "customer_id bigint, run_date date, cluster int, description string, first_run_date date"


def backfill_snapshots(
    pos: DataFrame,
    product: DataFrame,
    folder: Folder,
    dates: Sequence[date],
    redo: bool = False,
) -> DataFrame:
    """Write an RFM snapshot for each missing date and return the full table.

    With ``redo``, existing snapshots for the given dates are overwritten too. Other dates are never modified.
    """
    table = DatedTable(folder, "analysis_date", _SNAPSHOT_SCHEMA)
    pending_dates = sorted(set(dates) - (set() if redo else table.holds(dates)))
    if pending_dates:
        table.replace(compute_rfm_snapshots(pos, product, pending_dates), pending_dates)
    return table.read().select(*table.schema.names)


def compact_loads(loads: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the table in ``folder`` with each customer's latest valid RFM row and return the result."""
    compacted = get_latest_rows(prepare_points(loads))
    table = OverwriteTable(folder, compacted.schema)
    table.replace(compacted)
    return table.read()


class PriceList:
    """A persisted price list with one price per product code.

    A delisted code keeps a tombstone row, so that an older, late-arriving change cannot restore it.
    """

    def __init__(self, folder: Folder):
        self._table = KeyedTable(folder, ["product_code"], _PRICE_SCHEMA)

    def start_from(self, product: DataFrame) -> None:
        """Seed the table with list prices, once. Any change takes precedence, regardless of when it is applied."""
        list_prices = (
            prices.get_list_prices(product)
            .withColumn("delisted", lit(False))
            .to(self._table.schema)
        )
        self._table.merge(list_prices, prices.deciding_changes, "listing")

    def apply(self, changes: DataFrame) -> None:
        """Apply inserts, updates and delistings. Changes may be duplicated or arrive out of order."""
        self._table.merge(prices.deciding_changes(changes), prices.deciding_changes)

    def read(self) -> DataFrame:
        """Return each listed product code with its price and the change that set it, if any."""
        return self._table.read().filter(~col("delisted")).drop("delisted")


class CurrentSegments:
    """A table of each customer's most recent segment and first run date."""

    def __init__(self, folder: Folder, thresholds: Thresholds = Thresholds()):
        self._table = KeyedTable(folder, ["customer_id"], _SEGMENT_SCHEMA)
        self._thresholds = thresholds

    def merge_runs(self, runs: DataFrame) -> None:
        """Upsert the unmerged runs one at a time. The result does not depend on their order."""
        merged_ids = set(self._table.batches())
        run_date = col("run_date")
        pending_dates = [
            day for day in history.list_run_dates(runs) if str(day) not in merged_ids
        ]
        segments = history.label_customer_segments(
            runs.filter(run_date.isin(pending_dates)), self._thresholds
        )
        segments = materialise(
            segments.withColumn("first_run_date", run_date).select(
                *self._table.schema.names
            )
        )
        for day in pending_dates:
            self._table.merge(
                segments.filter(run_date == day), _get_latest_segments, str(day)
            )

    def read(self) -> DataFrame:
        return self._table.read()


def _get_latest_segments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.max("run_date").alias("run_date"),
        max_by("cluster", "run_date").alias("cluster"),
        max_by("description", "run_date").alias("description"),
        F.min("first_run_date").alias("first_run_date"),
    )


def export_winback_lists(
    runs: DataFrame, folder: Folder, quiet_days: int = 90
) -> DataFrame:
    """Export inactive customers in high-value segments as CSV, partitioned by segment, and read them back.

    The lists are published together in ``folder``, replacing all previous exports.
    """
    inactive_customers = history.find_inactive_valuable_customers(runs, quiet_days)
    export_csv(inactive_customers, folder, partition_by=["description"])
    log.info("The current lists are in %s", folder)
    return read_csv(folder, inactive_customers.schema)
