"""Ingestion jobs that quarantine invalid data so that nothing is dropped silently."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillwise.operators import audits, uploads
from tillwise.operators.features import filter_incomplete_rows, prepare_points
from tillwise.operators.joins import semi_join_batch
from tillwise.sources.scratch import cached
from tillwise.sources.warehouse import Target, Warehouse

log = logging.getLogger(__name__)

_UPLOAD_FIELDS_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in uploads.UPLOAD_COLUMNS.items()
)
_RECORD_SCHEMA = (
    f"upload_id bigint, record_no int, store_id bigint, {_UPLOAD_FIELDS_DDL}"
)
_REJECT_SCHEMA = "upload_id bigint, store_id bigint, received_at timestamp_ntz, csv_text string, reason string"
_OUTCOME_SCHEMA = "upload_id bigint, status string, rows_loaded bigint"


def clean_extract(
    extract: DataFrame, target: Target, rejects_table: str = "rfm_rejects"
) -> DataFrame:
    """Append invalid RFM rows unchanged to ``rejects_table`` and return the valid rows with numeric features."""
    target.append_table(filter_incomplete_rows(extract), rejects_table)
    return prepare_points(extract)


def audit_lines(
    pos: DataFrame,
    product: DataFrame,
    target: Target,
    quarantine_table: str = "pos_quarantine",
) -> DataFrame:
    """Quarantine the lines that the RFM build drops and return counts of all lines by store and outcome."""
    outcomes = audits.classify_lines(pos, product)
    target.append_table(audits.filter_dropped_lines(outcomes), quarantine_table)
    return audits.count_outcomes(outcomes)


class UploadLoader:
    """Loads uploaded CSV files into a table of POS lines. Each file is processed once and is all-or-nothing.

    A ledger table tracks every processed file. It is written last, so an interrupted load can be completed by
    rerunning it with the same batch ID.
    """

    def __init__(self, warehouse: Warehouse, table: str = "uploaded_lines"):
        self._warehouse = warehouse
        self._records = table
        self._rejects = f"{table}_rejected"
        self._ledger = f"{table}_ledger"

    def load(self, files: DataFrame, batch_id: str) -> int:
        """Load the files that are not yet in the ledger and return the number of records written."""
        if self._warehouse.holds(self._ledger, batch_id):
            return 0
        new_files = files.dropDuplicates(["upload_id"])
        if self._warehouse.has_table(self._ledger):
            new_files = new_files.join(
                semi_join_batch(self.ledger(), files, ["upload_id"]),
                "upload_id",
                "anti",
            )
        with cached(uploads.parse_uploads(new_files)) as parsed:
            record_count = self._warehouse.append_table(
                uploads.get_accepted_records(parsed), self._records, batch_id
            )
            rejected_count = self._warehouse.append_table(
                uploads.get_rejected_files(parsed), self._rejects, batch_id
            )
            file_count = self._warehouse.append_table(
                uploads.summarise_uploads(parsed), self._ledger, batch_id
            )
        log.info(
            "Batch %s: %d new files, %d refused, %d records loaded",
            batch_id,
            file_count,
            rejected_count,
            record_count,
        )
        return record_count

    def records(self) -> DataFrame:
        """Return the POS lines from all valid files."""
        return self._warehouse.read_table(self._records, if_absent=_RECORD_SCHEMA)

    def rejected(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        return self._warehouse.read_table(self._rejects, if_absent=_REJECT_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return one row per processed file."""
        return self._warehouse.read_table(self._ledger, if_absent=_OUTCOME_SCHEMA)
