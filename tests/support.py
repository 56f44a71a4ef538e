"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.session import create_local_frame
from tillwise.sources.folders import Folder
from tillwise.sources.tables import SCHEMAS


def pos_row(
    customer_id, code, quantity, purchase_time, store=1, load_time="2025-01-05"
):
    """Build a POS line item, parsing its timestamps from ISO strings."""
    return (
        customer_id,
        code,
        quantity,
        purchase_time and datetime.fromisoformat(purchase_time),
        store,
        datetime.fromisoformat(load_time),
    )


def product_row(code, price, name=None, category=None):
    return code, price and Decimal(price), name, category


def table(spark, name, rows) -> DataFrame:
    return create_local_frame(spark, rows, SCHEMAS[name])


def write_tables(directory: Path, **tables) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(connection.sql(statement))


def to_tuples(result) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def to_pandas(df: DataFrame):
    return df.toArrow().to_pandas()


def _row_sort_key(row):
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual, expected = (
        sorted(to_tuples(result), key=_row_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_failing_frame(spark) -> DataFrame:
    """Return a DataFrame whose ``id`` column raises an error in the last partition."""
    failing_col = when(col("id") == 399, raise_error("made-up failure")).otherwise(
        col("id")
    )
    return spark.range(0, 400, 1, 8).select(failing_col.alias("id"))


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def crash_before_publishing(monkeypatch, path_substring: str, skip: int = 0) -> None:
    """Simulate one crash just before publishing a path containing ``path_substring``, after ``skip`` matches."""
    original_publish = Folder.publish
    remaining_skips = [skip]

    def publish_or_crash(target, staged):
        if path_substring in target.path:
            remaining_skips[0] -= 1
            if remaining_skips[0] == -1:
                raise Stopped(target.path)
        original_publish(target, staged)

    monkeypatch.setattr(Folder, "publish", publish_or_crash)
