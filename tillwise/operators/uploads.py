"""Parse and validate uploaded CSV files of POS lines, accepting or rejecting each file as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillwise.functions import csv_text

# Required header columns and their types. The header may list them in any order.
UPLOAD_COLUMNS = {
    "customer_id": "bigint",
    "product_code": "string",
    "quantity": "int",
    "purchase_time": "timestamp_ntz",
}


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add typed ``records`` for each valid file and a rejection ``reason`` for each invalid one.

    Each file is validated within a single row, so all-or-nothing acceptance does not shuffle its records.
    Only rejected files keep their ``csv_text``.
    """
    text = col("csv_text")
    files = (
        uploads.withColumn("_lines", csv_text.split_records(text))
        .withColumn(
            "_lines",
            zip_with(
                "_lines", transform("_lines", csv_text.split_fields), _unquote_fields
            ),
        )
        .withColumns(
            {
                "_header": get("_lines", 0),
                "_lines": F.slice("_lines", 2, size("_lines")),
            }
        )
        .withColumns(
            {
                f"_at_{name}": array_position("_header", name).cast("int") - 1
                for name in UPLOAD_COLUMNS
            }
        )
        .withColumn("records", transform("_lines", _parse_record))
        .withColumn("_faults", zip_with("_lines", "records", _get_record_error))
    )
    numbered_errors = transform(
        "_faults", lambda error, i: concat(format_string("record %d: ", i + 1), error)
    )
    reason = (
        when(csv_text.has_unclosed_quote(text), "unclosed quote")
        .when(text.isNull() | ~text.rlike(r"[^\r\n]"), "empty file")
        .when(
            ~sort_array("_header").eqNullSafe(lit(sorted(UPLOAD_COLUMNS))),
            "wrong header",
        )
        .otherwise(get(array_compact(numbered_errors), 0))
    )
    is_valid = col("reason").isNull()
    validated = files.select(*uploads.columns, "records", reason.alias("reason"))
    return validated.withColumns(
        {"records": when(is_valid, col("records")), "csv_text": when(~is_valid, text)}
    )


def _unquote_fields(line: Column, fields: Column) -> Column:
    """Return the unquoted fields, or null if rejoining them does not reproduce the line."""
    return when(array_join(fields, ",") == line, transform(fields, csv_text.unquote))


def _get_field(values: Column, name: str) -> Column:
    return get(values, col(f"_at_{name}"))


def _parse_record(values: Column) -> Column:
    return struct(
        *(
            csv_text.try_cast_strict(_get_field(values, name), dtype).alias(name)
            for name, dtype in UPLOAD_COLUMNS.items()
        )
    )


def _get_record_error(values: Column, record: Column) -> Column:
    error = when(values.isNull(), "broken quoting").when(
        size(values) != len(UPLOAD_COLUMNS), "wrong field count"
    )
    for name, dtype in UPLOAD_COLUMNS.items():
        error = error.when(
            _get_field(values, name).isNotNull() & record[name].isNull(),
            f"{name} is no {dtype}",
        )
    return error


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records of valid files, numbered from 1 within each file."""
    records = parsed.select(
        "upload_id", "store_id", posexplode("records").alias("position", "record")
    )
    return records.select(
        "upload_id", (col("position") + 1).alias("record_no"), "store_id", "record.*"
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the rejected files with their raw content and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).drop("records")


def summarise_uploads(parsed: DataFrame) -> DataFrame:
    """Return each file's status (loaded or rejected) and loaded record count."""
    return parsed.select(
        "upload_id",
        when(col("reason").isNull(), "loaded").otherwise("rejected").alias("status"),
        coalesce(array_size("records"), lit(0)).cast("bigint").alias("rows_loaded"),
    )
