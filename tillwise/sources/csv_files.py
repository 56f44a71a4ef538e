"""Read and write CSV folders in the dialect that database bulk loaders expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwise.sources.folders import Folder, generate_batch_name

_EXPORT_MARKER = "_tillwise_export"

# RFC 4180 quoting. By default, Spark escapes with backslashes, trims values and drops microseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files to a folder in parallel, each with a header and no index column.

    Nulls and empty strings are both written as empty fields. The output is staged and published only when complete.
    A previous export is moved to a sibling ``_superseded`` folder. Raises ``FileExistsError`` if the path exists
    and is not a previous export.
    """
    if folder.exists() and not (folder / _EXPORT_MARKER).exists():
        raise FileExistsError(
            f"{folder} is taken by something other than an earlier export"
        )
    with folder.staging() as staging_folder:
        df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(
            staging_folder.path
        )
        (staging_folder / _EXPORT_MARKER).write_text("")
        if folder.exists():
            (
                folder.parent()
                / "_superseded"
                / f"{folder.name}-{generate_batch_name()}"
            ).publish(folder)
        folder.publish(staging_folder)


def read_csv(folder: Folder, schema: StructType) -> DataFrame:
    """Read a CSV export with an explicit schema. Empty fields are read as null."""
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # By default, the parser treats a NUL next to a quote as an escape character and drops it.
    return reader.csv(folder.path, charToEscapeQuoteEscaping='"').to(
        schema.toNullable()
    )
