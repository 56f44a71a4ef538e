"""Test JDBC reads and writes against an embedded, in-process Derby database."""

import logging
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.samples import NOTES, NOTES_SCHEMA
from tests.support import assert_same_rows, make_failing_frame, to_tuples, sql
from tillwise.queries.rfm import RFM_DATASET_SQL
from tillwise.session import create_local_frame
from tillwise.sources.database import embedded_database


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield embedded_db.in_schema("sales")


def list_user_tables(database):
    tables_df = database.read_query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T';  -- not views"
    )
    return {name for (name,) in to_tuples(tables_df)}


def test_append_preserves_values_and_matches_columns_by_name(spark, database):
    notes_df = create_local_frame(spark, NOTES, NOTES_SCHEMA)
    assert database.append_table(notes_df, "notes") == 4
    assert (
        database.append_table(notes_df.select(*reversed(notes_df.columns)), "notes")
        == 4
    )
    for partition_column in (None, "id", "unit price", "SEEN"):
        stored_df = database.read_table("notes", partition_column)
        assert stored_df.rdd.getNumPartitions() > 1
        assert_same_rows(stored_df, NOTES * 2)
    with pytest.raises(ValueError, match="no column extra"):
        database.append_table(notes_df.selectExpr("id", "1 extra"), "notes")
    assert list_user_tables(database) == {"NOTES"}


def test_outlier_does_not_skew_partitioned_read(spark, database):
    database.append_table(
        spark.range(20_000).selectExpr("if(id = 0, -1000000000, id) id"), "numbers"
    )
    partition_counts_df = (
        database.read_table("numbers", "id").groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in to_tuples(partition_counts_df)]
    assert (
        sum(sizes) == 20_000
        and max(sizes) < 1.5 * 20_000 / spark.sparkContext.defaultParallelism
    )


def test_high_precision_decimal_preserves_scale(spark, database):
    database.append_table(
        spark.sql("SELECT cast(12.34 AS decimal(33,2)) total"), "totals"
    )
    assert to_tuples(database.read_table("totals")) == [(Decimal("12.34"),)]


def test_empty_or_failing_dataframe_creates_no_schema(spark, database):
    assert database.append_table(spark.range(0), "numbers") == 0
    with pytest.raises(Exception, match="made-up failure"):
        database.append_table(make_failing_frame(spark), "numbers")
    assert database.read_query(
        "SELECT schemaname FROM sys.sysschemas WHERE schemaname = 'SALES'"
    ).isEmpty()


def test_constraint_violation_rolls_back_batch(spark, database):
    database.append_table(spark.range(2), "numbers")
    database.execute('ALTER TABLE sales.numbers ADD CHECK ("id" < 399)')
    with pytest.raises(Exception, match="check constraint"):
        database.append_table(spark.range(0, 400, 1, 4), "numbers", "monday")
    assert database.read_table("numbers").count() == 2 and not database.holds(
        "numbers", "monday"
    )
    assert list_user_tables(database) == {"NUMBERS", "LOADED_BATCHES"}


def test_append_with_batch_id_is_idempotent(spark, database):
    rows_written = [
        database.append_table(spark.range(3), "numbers", batch_id)
        for batch_id in ("monday", "monday", "tuesday")
    ]
    assert rows_written == [3, 0, 3] and database.read_table("numbers").count() == 6


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, properties):
        monkeypatch.undo()
        for _ in range(2):
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    assert database.append_table(spark.range(3), "numbers") == 3
    assert database.read_table("numbers").count() == 3 and list_user_tables(
        database
    ) == {"NUMBERS"}
