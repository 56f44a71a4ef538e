"""Tests that merges and backfills are order-independent, idempotent and recoverable after a crash."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, pmod, xxhash64

from tests.support import (
    Stopped,
    assert_same_rows,
    to_tuples,
    sql,
    crash_before_publishing,
)
from tillwise.operators.history import list_run_dates
from tillwise.plans import upkeep
from tillwise.plans.incremental import IncrementalRfm
from tillwise.queries import inputs
from tillwise.queries import upkeep as statements
from tillwise.sources.tables import load


def split_into_three_batches(df):
    """Split rows into three batches by row hash, so baskets, product codes and time ranges span batches."""
    return [df.filter(pmod(xxhash64(*df.columns), 3) == bucket) for bucket in range(3)]


def test_incremental_merge_of_arbitrary_batches_matches_full_rebuild(
    spark, awkward_dir, folder, monkeypatch
):
    pos_df, product_df = inputs.load_sales(spark, awkward_dir)
    batches = dict(zip("abc", split_into_three_batches(pos_df)))
    IncrementalRfm(folder).merge(batches["a"], product_df, "a")
    crash_before_publishing(monkeypatch, "/totals/")
    with pytest.raises(Stopped):
        IncrementalRfm(folder).merge(batches["b"], product_df, "b")

    table = IncrementalRfm(folder)
    assert table.merged_batches() == ["a"]
    for batch_id in "acbb":
        table.merge(batches[batch_id], product_df, batch_id)
    table.merge(pos_df.limit(0), product_df, "nothing")
    assert table.merged_batches() == ["a", "c", "b", "nothing"]
    assert_same_rows(
        table.read(), sql(awkward_dir, statements.RFM_INCREMENTAL_MERGE_SQL)
    )


def test_incremental_merge_resumes_partially_merged_year(
    spark, sample_dir, tmp_path, folder, monkeypatch
):
    pos_df, product_df = inputs.load_sales(spark, sample_dir)
    product_df.write.parquet(str(tmp_path / "product.parquet"))
    pos_df.filter("loaded_at < '2024-07-01'").write.parquet(
        str(tmp_path / "pos.parquet")
    )
    crash_before_publishing(monkeypatch, "/totals/", skip=1)
    with pytest.raises(Stopped):
        statements.rfm_incremental_merge(spark, str(tmp_path), folder.path)

    table = IncrementalRfm(folder / "incremental-rfm")
    expected = sql(sample_dir, statements.RFM_INCREMENTAL_MERGE_SQL)
    for _ in range(2):
        assert_same_rows(
            statements.rfm_incremental_merge(spark, sample_dir, folder.path), expected
        )
        assert [batch_id.split("-")[1] for batch_id in table.merged_batches()] == [
            "2023",
            "2024",
            "2024",
            "2025",
        ]
    with pytest.raises(ValueError, match="rebuild"):
        table.merge_load_years(pos_df.union(pos_df.limit(1)), product_df)
    assert_same_rows(table.read(), expected)


def test_backfill_fills_missing_dates_and_recomputes_only_requested_dates(
    spark, awkward_dir, folder
):
    pos_df, product_df = inputs.load_sales(spark, awkward_dir)
    dates = [date(2024, month, 1) for month in (2, 3, 10)]
    expected = [
        row
        for row in to_tuples(sql(awkward_dir, statements.RFM_SNAPSHOT_BACKFILL_SQL))
        if row[0] in dates
    ]
    upkeep.backfill_snapshots(pos_df, product_df, folder, dates[1:2])
    assert_same_rows(
        upkeep.backfill_snapshots(pos_df, product_df, folder, dates), expected
    )
    assert_same_rows(
        upkeep.backfill_snapshots(pos_df.limit(0), product_df, folder, dates), expected
    )

    recomputed_df = upkeep.backfill_snapshots(
        pos_df.filter("customer_id = 99"), product_df, folder, dates[:1], redo=True
    )
    assert_same_rows(
        recomputed_df, [row for row in expected if row[0] != dates[0] or row[1] == 99]
    )


def test_price_list_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, folder
):
    product_df, changes_df = (
        load(spark, awkward_dir, name) for name in ("product", "price_changes")
    )
    prices = upkeep.PriceList(folder)
    for batch_df in [
        *split_into_three_batches(changes_df),
        changes_df.filter("change_id < 100"),
    ]:
        prices.apply(batch_df)
        prices.start_from(product_df)
    assert_same_rows(prices.read(), sql(awkward_dir, statements.PRICE_LIST_MERGE_SQL))


def test_late_arriving_stale_change_does_not_restore_delisted_product(spark, folder):
    def make_price_change(change_id, year, delisted):
        return spark.sql(
            f"SELECT {change_id}L change_id, 'A' product_code, {change_id}.00 price, {delisted} delisted, "
            f"TIMESTAMP_NTZ '{year}-01-01' changed_at"
        )

    prices = upkeep.PriceList(folder)
    prices.apply(make_price_change(1, 2024, delisted=True))
    prices.apply(make_price_change(2, 2023, delisted=False))
    assert prices.read().isEmpty()
    prices.apply(make_price_change(3, 2024, delisted=False))
    assert to_tuples(prices.read().select("product_code", "price")) == [("A", 3)]


def test_older_run_does_not_overwrite_newer_segment(
    spark, awkward_dir, folder, monkeypatch
):
    history_df = inputs.load_segment_history(spark, awkward_dir)
    table = upkeep.CurrentSegments(folder)
    table.merge_runs(
        history_df.filter(col("run_date") == list_run_dates(history_df)[-1])
    )
    crash_before_publishing(monkeypatch, "2022-04-01")
    with pytest.raises(Stopped):
        table.merge_runs(history_df)
    for _ in range(2):
        table.merge_runs(history_df)
    assert_same_rows(table.read(), sql(awkward_dir, statements.CURRENT_SEGMENTS_SQL))


def test_compaction_rerun_overwrites_previous_table(spark, awkward_dir, folder):
    loads_df = load(spark, awkward_dir, "rfm_extract")
    upkeep.compact_loads(
        loads_df.withColumn("customer_id", -col("customer_id")), folder
    )
    assert_same_rows(
        upkeep.compact_loads(loads_df, folder),
        sql(awkward_dir, statements.RFM_LATEST_LOAD_SQL),
    )


def test_winback_export_overwrites_previous_lists(spark, awkward_dir, folder):
    history_df = inputs.load_segment_history(spark, awkward_dir)
    exported_df = upkeep.export_winback_lists(history_df, folder)
    files = list(Path(folder.path).glob("description=*/*.csv"))
    assert (
        len({file.parent for file in files})
        == exported_df.select("description").distinct().count()
        == 2
    )
    assert all(
        file.read_text().startswith("customer_id,recency_days,monetary_value\n")
        for file in files
    )

    subset_rows = to_tuples(
        upkeep.export_winback_lists(history_df.filter("cluster = 6"), folder)
    )
    files = list(Path(folder.path).rglob("*.csv"))
    assert len({file.parent for file in files}) == 1
    assert (
        sum(len(file.read_text().splitlines()) - 1 for file in files)
        == len(subset_rows)
        > 0
    )
    assert upkeep.export_winback_lists(history_df, folder, quiet_days=10_000).isEmpty()
    assert not list(Path(folder.path).rglob("*.csv"))
