import re

import numpy as np

import corpus_pipeline
from tests.llm.corpus import (
    reference_contamination,
    collect_by_id,
    make_documents,
    reference_token_ids,
    reference_near_duplicates,
    generate_text,
    table,
    load_texts,
)
from tillwise.llm.packing import assemble_sequences
from tillwise.llm.queries import load


def test_pipeline_output_matches_brute_force(spark, sample_dir):
    texts = collect_by_id(
        corpus_pipeline.language_id(
            spark, load(spark, sample_dir, "documents"), sample_dir
        ),
        "text",
    )
    assert len(texts) >= 0.99 * len(load_texts(sample_dir))

    min_id_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", texts[doc_id]): doc_id
        for doc_id in sorted(texts, reverse=True)
    }
    exact_deduped = {doc_id: texts[doc_id] for doc_id in min_id_by_text.values()}
    near_deduped = {
        doc_id: texts[doc_id]
        for doc_id, (_, root) in reference_near_duplicates(exact_deduped, 5).items()
        if root == doc_id
    }
    items = [(row["item_id"], row["text"]) for row in table(sample_dir, "benchmark")]
    clean_texts = {
        doc_id: texts[doc_id]
        for doc_id, (_, hit_positions, _) in reference_contamination(
            near_deduped, items, 10
        ).items()
        if not hit_positions
    }
    assert len(texts) > len(exact_deduped) > len(near_deduped) > len(clean_texts)

    token_counts_df = (
        corpus_pipeline.run_pipeline(spark, sample_dir).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(ids) + 1
        for doc_id, ids in zip(clean_texts, reference_token_ids(clean_texts.values()))
    }


def test_packing_preserves_all_tokens_in_assembled_sequences(spark):
    texts = [
        None,
        generate_text(1, 2000),
        *(generate_text(seed, 10 * seed) for seed in range(2, 12)),
    ]
    packed_df = corpus_pipeline.packing(spark, make_documents(spark, texts), "")
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens = [[] for _ in texts]
    for row in packed_df.orderBy("piece").collect():
        tokens[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert tokens == [[*ids, 0] for ids in reference_token_ids(texts)]


def test_pipeline_recovers_from_shuffle_output_loss_after_each_checkpoint(
    spark, data_root, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    dataframe_cls = type(spark.range(0))
    spark_env = spark.sparkContext._jsc.env()
    baseline_df = corpus_pipeline.run_pipeline(spark, data_dir)
    original_checkpoint = dataframe_cls.checkpoint
    checkpoints = []

    def checkpoint_and_drop_shuffle_output(df):
        checkpoints.append(original_checkpoint(df))
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpoints[-1]

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_drop_shuffle_output)
    columns = ["doc_id", "piece", "ids_crc32"]
    recovered_rows = (
        corpus_pipeline.run_pipeline(spark, data_dir).select(columns).collect()
    )
    assert (
        sorted(recovered_rows) == sorted(baseline_df.select(columns).collect())
        and len(checkpoints) > 5
    )
