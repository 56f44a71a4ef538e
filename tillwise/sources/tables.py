"""Input table schemas and helpers for batch, streaming and SQL reads."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.functions.identifiers import quoted
from tillwise.sources.folders import Folder

SCHEMAS = {
    "pos": (
        "customer_id bigint, product_code string, quantity int, purchase_time timestamp_ntz, "
        "store_id bigint, loaded_at timestamp_ntz"
    ),
    "product": "product_code string, price decimal(12,2), product_name string, category string",
    "price_changes": (
        "change_id bigint, product_code string, price decimal(12,2), delisted boolean, "
        "changed_at timestamp_ntz"
    ),
    "pos_uploads": "upload_id bigint, store_id bigint, received_at timestamp_ntz, csv_text string",
    "rfm_extract": (
        "customer_id bigint, recency_days string, frequency string, monetary_value string, analysis_date date"
    ),
    "segment_history": (
        "customer_id bigint, recency_days bigint, frequency bigint, monetary_value decimal(18,2), "
        "cluster int, run_date date"
    ),
    "saved_centres": (
        "model_id bigint, cluster int, recency_days decimal(18,4), frequency decimal(18,4), "
        "monetary_value decimal(18,4)"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
}


def select_columns(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Select ``columns`` case-insensitively. Missing columns raise ``ValueError`` instead of being null-filled."""
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in columns if name.lower() not in available_columns
    ]
    if missing_columns:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_columns)}")
    return df.selectExpr(*map(quoted, columns)).toDF(*columns)


def read_table(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet path (any source containing a slash or ending in ``.parquet``) or a catalog table."""
    is_path = "/" in source or source.endswith(".parquet")
    df = spark.read.parquet(source) if is_path else spark.table(source)
    return select_columns(df, columns, source) if columns else df


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` and cast it to its declared schema."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return read_table(spark, f"{data_dir}/{table_name}.parquet", schema.names).to(
        schema
    )


def read_stream(
    spark: SparkSession, path: str, table_name: str, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a stream with the table's declared schema.

    Unless overridden in ``options``, micro-batches are limited to about 1 GB per core.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger", f"{spark.sparkContext.defaultParallelism << 30}"
        )
    if Folder(spark, path).is_file():
        # The file source accepts only directories and globs, so convert the file name to a glob.
        path = re.sub(r"[^/]+\Z", lambda match: "{" + match[0] + "}", path)
    return spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(path)


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a stream."""
    return read_stream(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a Spark SQL query with each DataFrame in ``tables`` registered as a temp view under its key.

    The views exist only while the query is analysed. Any temp views they shadow are restored afterwards.
    """
    catalog = spark.catalog
    shadowed_views = {
        name: spark.table(name)
        for name in tables
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    }
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)
    finally:
        for name in tables:
            catalog.dropTempView(name)
        for name, df in shadowed_views.items():
            df.createTempView(name)
