"""Tests that Arrow batch sizes are bounded and Python workers release memory after each task."""

import weakref
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.batches import make_text_udf
from tillwise.llm.documents import select_keyed_texts
from tillwise.llm.language_id import train_language_model

TEXTS, TEXT_BYTES = 1200, 10_000


def long_texts(spark: SparkSession) -> DataFrame:
    """Return 12 MB of synthetic documents with no language label in a single partition."""
    columns = "id doc_id", f"rpad(id, {TEXT_BYTES}, ' word') text", "string(null) lang"
    return spark.range(TEXTS, numPartitions=1).selectExpr(*columns)


def measure_batch_bytes(docs: DataFrame) -> list[int]:
    row_counts_df = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    return [row.n * TEXT_BYTES for row in row_counts_df.collect()]


def test_arrow_batches_are_bounded_and_include_all_texts(spark):
    batch_sizes = measure_batch_bytes(
        select_keyed_texts(long_texts(spark.newSession()))
    )
    assert sum(batch_sizes) == TEXTS * TEXT_BYTES and max(batch_sizes) <= 2**22


def test_language_model_training_limits_batch_size(spark):
    docs = long_texts(spark.newSession())
    train_language_model(docs)
    assert max(measure_batch_bytes(docs)) <= 2**22


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    assert measure_batch_bytes(select_keyed_texts(long_texts(session))) == [
        TEXTS * TEXT_BYTES
    ]


def test_udf_releases_both_memory_pools_after_freeing_task_state(spark, monkeypatch):
    live_functions = weakref.WeakSet()
    live_counts_at_release = []

    def prepare():
        live_functions.add(compute := lambda texts: pc.binary_length(texts))
        return compute

    mock_pool = SimpleNamespace(
        release_unused=lambda: live_counts_at_release.append(len(live_functions))
    )
    for name in ("default_memory_pool", "system_memory_pool"):
        monkeypatch.setattr(pa, name, lambda: mock_pool)
    lengths = make_text_udf("int", prepare).func(
        iter([pa.array(["a", "bc"]), pa.array(["def"])])
    )
    assert [batch.to_pylist() for batch in lengths] == [[1, 2], [3]]
    assert live_counts_at_release == [0, 0]
