"""Test CSV exports and uploads against the standard library's CSV reader."""

import csv
import itertools
from pathlib import Path

import pytest
from tests.brute_force import expected_uploads
from tests.samples import NOTES, NOTES_SCHEMA
from tests.support import assert_same_rows, to_tuples
from tillwise.queries.streams import stream_upload_ingest
from tillwise.queries.transfer import csv_bulk_load, csv_export
from tillwise.session import create_local_frame
from tillwise.sources.csv_files import export_csv, read_csv
from tillwise.sources.tables import load


def test_exported_values_round_trip_through_stdlib_reader(spark, awkward_dir, folder):
    product_df = load(spark, awkward_dir, "product")
    export_csv(product_df.repartition(3), folder)
    records = []
    for path in Path(folder.path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file, strict=True)
        assert header == product_df.columns
        records += data_rows
    assert_same_rows(
        records,
        [
            ["" if value is None else str(value) for value in row]
            for row in to_tuples(product_df)
        ],
    )


def test_export_overwrites_only_previous_exports(
    spark, awkward_dir, sample_dir, folder
):
    csv_export(spark, sample_dir, folder.path)
    assert (
        csv_export(spark, awkward_dir, folder.path).count()
        == load(spark, awkward_dir, "product").count()
    )
    assert len(list((folder / "_superseded").names())) == 1
    (folder / "theirs" / "kept.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), folder / "theirs")
    assert list((folder / "theirs").names()) == ["kept.txt"]


def test_export_preserves_timestamp_microseconds(spark, folder):
    notes_df = create_local_frame(spark, NOTES, NOTES_SCHEMA)
    export_csv(notes_df, folder)
    assert_same_rows(
        read_csv(folder, notes_df.schema), [(*row[:3], row[3] or None) for row in NOTES]
    )


def test_special_character_combinations_round_trip(spark, folder):
    texts = ["".join(chars) for chars in itertools.product('",\n\r \\#\0é', repeat=4)]
    df = create_local_frame(spark, zip(texts, texts), "first string, last string")
    export_csv(df, folder)
    assert_same_rows(read_csv(folder, df.schema), df)


def test_loads_valid_files_and_rejects_invalid_files_entirely(spark, data_dir):
    expected_records, expected_ledger = expected_uploads(data_dir)
    assert_same_rows(csv_bulk_load(spark, data_dir), expected_records)
    assert_same_rows(stream_upload_ingest(spark, data_dir), expected_ledger)
