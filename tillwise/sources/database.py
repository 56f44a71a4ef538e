"""JDBC source and sink for relational databases."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from datetime import date
from functools import cached_property
from itertools import pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillwise.session import is_local
from tillwise.sources.folders import validate_batch_name
from tillwise.sources.scratch import materialise_with_count, new_scratch_folder
from tillwise.sources.warehouse import match_columns

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tillwise.jdbc."

_BATCH_LOG_TABLE = "loaded_batches"
_STAGING_ATTEMPTS = 3
_SAMPLES_PER_RANGE = 200
_PARTITION_COLUMN_TYPES = NumericType, DateType, TimestampNTZType
# Matches a trailing semicolon and any comment after it. The semicolon is not valid in a subquery.
_TERMINATOR_PATTERN = re.compile(r";\s*(--[^\n']*)?\s*\Z")
# Embedded Derby loads a table twice as fast with table-level locking as with row-level locking.
_DERBY_SETTINGS = {"derby.storage.rowLocking": "false", "derby.locks.waitTimeout": "-1"}


class Database:
    """A JDBC client scoped to one database schema, or to the default schema if none is given.

    ``options`` are Spark's JDBC options: ``url``, plus ``user``, ``password`` and others as needed. They are
    never logged. ``numPartitions`` limits the number of connections per read or write.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], schema: str | None = None
    ):
        self.spark = spark
        self.schema = schema
        defaults = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            "numPartitions": "16",
        }
        self._properties = {**defaults, **options}
        self._url = self._properties.pop("url")
        self._db2_family = self._url.startswith(("jdbc:derby:", "jdbc:db2:"))

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database | None:
        """Create a client from the session's ``spark.tillwise.jdbc.*`` settings, or return None if no URL is set."""
        keys = [key for key in spark.conf.getAll if key.startswith(SETTINGS_PREFIX)]
        options = {
            key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key) for key in keys
        }
        return cls(spark, options) if "url" in options else None

    def in_schema(self, schema: str) -> Database:
        """Return a client for another schema in the same database. The schema need not exist yet."""
        return Database(self.spark, {"url": self._url, **self._properties}, schema)

    def _connect(self) -> closing[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        if driver_class := self._properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        return closing(jvm.java.sql.DriverManager.getConnection(self._url, properties))

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for statement in statements:
                        jdbc_statement.execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _quote(self, name: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._url
        ).quoteIdentifier(name)

    @cached_property
    def _stored_case(self) -> Callable[[str], str]:
        """The case-folding function that the database applies to unquoted identifiers."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                return str.upper
            return str.lower if metadata.storesLowerCaseIdentifiers() else str

    def _name(self, table: str | None = None) -> str:
        return ".".join(
            self._quote(self._stored_case(part))
            for part in (self.schema, table)
            if part
        )

    def has_table(self, table: str) -> bool:
        with self._connect() as connection:
            schema = (
                self._stored_case(self.schema)
                if self.schema
                else connection.getSchema()
            )
            table_name = self._stored_case(table)
            tables = connection.getMetaData().getTables(None, schema, table_name, None)
            return _has_metadata_row(tables, TABLE_SCHEM=schema, TABLE_NAME=table_name)

    def _ensure_schema(self) -> None:
        if self.schema:
            with self._connect() as connection:
                schema_exists = _has_metadata_row(
                    connection.getMetaData().getSchemas(),
                    TABLE_SCHEM=self._stored_case(self.schema),
                )
            if not schema_exists:
                self.execute(f"CREATE SCHEMA {self._name()}")

    def read_query(self, query: str, partition_column: str | None = None) -> DataFrame:
        """Push a query down to the database and return the result with the query's column names.

        If a numeric, date or timestamp ``partition_column`` is given, range partitions are read in parallel. The
        database then runs the query once per partition, so it must return the same rows every time.
        """
        relation = f"({_TERMINATOR_PATTERN.sub('', query)}\n) result_rows"
        return (
            self._scan_ranges(relation, partition_column)
            if partition_column
            else self._scan(relation)
        )

    def read_table(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table in parallel, range-partitioned on a numeric, date or timestamp column (the first by default)."""
        return self._scan_ranges(self._name(table), partition_column)

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, relation, predicates=predicates, properties=self._properties
        )

    def _scan_ranges(self, relation: str, partition_column: str | None) -> DataFrame:
        """Read a relation in range partitions with roughly equal row counts.

        Equal-width ranges are prone to skew: a single POS clock reset to the year 2000 would push nearly all rows
        into the last partition.
        """
        unpartitioned_df = self._scan(relation)
        candidate_columns = (
            field.name
            for field in unpartitioned_df.schema
            if isinstance(field.dataType, _PARTITION_COLUMN_TYPES)
        )
        if not (partition_column := partition_column or next(candidate_columns, None)):
            return unpartitioned_df
        quoted_column = self._quote(
            {name.lower(): name for name in unpartitioned_df.columns}.get(
                partition_column.lower(), partition_column
            )
        )
        boundaries = self._borders(relation, quoted_column)
        return (
            self._scan(relation, _build_range_predicates(quoted_column, boundaries))
            if boundaries
            else unpartitioned_df
        )

    def _borders(self, relation: str, column: str) -> list:
        """Return partition boundaries: column quantiles estimated from a few thousand values sampled by the database."""
        num_partitions = min(
            int(self._properties["numPartitions"]),
            self.spark.sparkContext.defaultParallelism,
        )
        [non_null_count] = self.read_query(
            f"SELECT COUNT({column}) AS filled FROM {relation}"
        ).first()
        fraction = _SAMPLES_PER_RANGE * num_partitions / max(non_null_count, 1)
        random_expr = (
            "RANDOM()"
            if self._url.startswith(("jdbc:postgresql:", "jdbc:derby:"))
            else "RAND()"
        )
        sample_df = self.read_query(
            f"SELECT {column} FROM {relation} WHERE {column} IS NOT NULL AND {random_expr} < {fraction:E}"
        )
        sample = sorted(
            value for [value] in sample_df.take(2 * _SAMPLES_PER_RANGE * num_partitions)
        )
        return sorted(
            {
                sample[len(sample) * i // num_partitions]
                for i in range(1, num_partitions)
                if sample
            }
        )

    def holds(self, table: str, batch: str) -> bool:
        """Return whether the named batch has already been loaded into the table."""
        if not self.has_table(_BATCH_LOG_TABLE):
            return False
        query = f"SELECT entry FROM {self._name(_BATCH_LOG_TABLE)} WHERE entry = {_batch_log_literal(table, batch)}"
        return not self.read_query(query).isEmpty()

    def ensure_table(self, df: DataFrame, table: str) -> None:
        """Create the database schema and an empty table with the DataFrame's columns, if they do not exist."""
        if not self.has_table(table):
            self._ensure_schema()
            empty_df = df.limit(0).to(self._storable(df.schema).toNullable())
            empty_df.write.jdbc(
                self._url, self._name(table), properties=self._properties
            )

    def append_table(self, df: DataFrame, table: str, batch: str | None = None) -> int:
        """Append rows atomically, matching columns by name, and return the number of rows written.

        The DataFrame is fully materialised before the database is modified. Its rows are written to a staging table,
        then moved to the target in one transaction. An empty DataFrame creates nothing, and appending a named batch
        is idempotent.
        """
        if batch and self.holds(table, batch):
            return 0
        target_table = self._name(table)
        table_exists = self.has_table(table)
        schema = (
            self._scan(target_table).schema
            if table_exists
            else self._storable(df.schema)
        )
        df, row_count = materialise_with_count(match_columns(df, schema, target_table))
        if not row_count:
            return 0

        self._ensure_schema()
        if batch and not self.has_table(_BATCH_LOG_TABLE):
            self.execute(
                f"CREATE TABLE {self._name(_BATCH_LOG_TABLE)} (entry VARCHAR(400) NOT NULL PRIMARY KEY)"
            )
        with self._staged(df, row_count) as staging_table:
            if table_exists:
                columns = ", ".join(map(self._quote, df.columns))
                statements = [
                    f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {staging_table}"
                ]
            else:
                rename_template = (
                    "RENAME TABLE {} TO {}"
                    if self._db2_family
                    else "ALTER TABLE {} RENAME TO {}"
                )
                statements = [
                    rename_template.format(
                        staging_table, self._quote(self._stored_case(table))
                    )
                ]
            if batch:
                statements.append(
                    f"INSERT INTO {self._name(_BATCH_LOG_TABLE)} VALUES ({_batch_log_literal(table, batch)})"
                )
            self.execute(*statements)
        log.info("Appended %d rows to %s", row_count, target_table)
        return row_count

    def _storable(self, schema: StructType) -> StructType:
        """Cap decimal precision at 31 for Derby and Db2, preserving scale. Spark would reduce it and lose the cents."""
        max_precision = 31 if self._db2_family else 38
        return StructType(
            [
                (
                    StructField(
                        field.name,
                        DecimalType(
                            min(data_type.precision, max_precision), data_type.scale
                        ),
                    )
                    if isinstance(data_type := field.dataType, DecimalType)
                    else field
                )
                for field in schema
            ]
        )

    @contextmanager
    def _staged(self, df: DataFrame, expected_count: int) -> Iterator[str]:
        """Write the DataFrame to a new staging table in parallel, yield its qualified name, and drop it on exit.

        Tasks commit independently, so a task that fails just after committing is retried and writes duplicate
        rows. A row count check detects this, and the write is then retried with a new table.
        """
        for _ in range(_STAGING_ATTEMPTS):
            table = f"staging_{uuid.uuid4().hex}"
            qualified_name = self._name(table)
            try:
                df.write.jdbc(self._url, qualified_name, properties=self._properties)
                if (
                    self.read_query(
                        f"SELECT COUNT(*) AS staged FROM {qualified_name}"
                    ).first()[0]
                    == expected_count
                ):
                    yield qualified_name
                    return
            finally:
                if self.has_table(table):
                    self.execute(f"DROP TABLE {qualified_name}")
        raise RuntimeError(
            f"The staged rows did not add up to {expected_count} in {_STAGING_ATTEMPTS} attempts"
        )


def _has_metadata_row(result_set: JavaObject, **expected: str | None) -> bool:
    """Return whether any metadata row matches these values exactly. JDBC's own filters interpret wildcards."""
    with closing(result_set):
        while result_set.next():
            if all(
                result_set.getString(column) == value
                for column, value in expected.items()
            ):
                return True
    return False


def _batch_log_literal(table: str, batch: str) -> str:
    return "'" + f"{table}/{validate_batch_name(batch)}".replace("'", "''") + "'"


def _build_range_predicates(column: str, boundaries: Sequence) -> list[str]:
    """Build predicates that assign every row to exactly one partition, with nulls in the first."""
    literals = [
        f"'{boundary}'" if isinstance(boundary, date) else str(boundary)
        for boundary in boundaries
    ]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}" for start, end in pairwise(literals)
    ]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {literals[-1]}",
    ]


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-process Derby database for running JDBC jobs in local mode."""
    if not is_local(spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    with new_scratch_folder(spark, "database").staging() as folder:
        location = urlparse(folder.path)
        url = f"jdbc:derby:{'' if location.scheme == 'file' else 'memory:'}{location.path}"
        property_statements = (
            f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY{setting}"
            for setting in _DERBY_SETTINGS.items()
        )
        Database(spark, {"url": url, "create": "true"}).execute(*property_statements)
        _shut_down_embedded_database(spark, url)
        try:
            yield Database(spark, {"url": url})
        finally:
            _shut_down_embedded_database(spark, url)


def _shut_down_embedded_database(spark: SparkSession, url: str) -> None:
    """Shut down an embedded database. The next connection restarts it and applies any changed settings."""
    try:
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
    except Py4JJavaError as error:
        # Derby always raises on shutdown: 08006 on success, or XJ004 if the database was not open.
        if error.java_exception.getSQLState() not in ("08006", "XJ004"):
            raise
