import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
)
from tillwise.llm import queries
from tillwise.llm.language_id import (
    TrainingSettings,
    identify_languages,
    keep_identified,
    train_language_model,
)
from tillwise.llm.quality import (
    best_drop_share,
    fit_ranker,
    preferences_from_labels,
    rank_documents,
    threshold_by_quantile,
)
from tillwise.session import create_local_frame

# Synthetic languages: two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "lo", "mi"],
    "ak": ["akl", "oim", "lmk"],
    "gr": ["αβ", "γο", "λη"],
}


def generate_sentence(language: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_sentence(language, seed, 12), language)
        for language in SYLLABLES
        for seed in range(80)
    ]
    return create_local_frame(
        spark,
        [*rows, (None, "xx"), ("kalo", None), ("", "ka")],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_identifies_language_from_full_text(spark, model):
    mostly_greek_text = f"{generate_sentence('ka', 0, 2)} {'1234 ' * 50_000} {generate_sentence('gr', 0, 500)}"
    texts = [
        generate_sentence("ka", 500, 5),
        generate_sentence("ak", 500, 5),
        generate_sentence("gr", 500, 5).upper(),
        mostly_greek_text,
    ]
    docs = make_documents(spark, [*texts, None, "", "12 !?", "漢字"])
    predictions = collect_by_id(identify_languages(docs, model), "lang_pred", "score")
    assert [predictions[doc_id][0] for doc_id in range(4)] == ["ka", "ak", "gr", "gr"]
    assert [predictions[doc_id] for doc_id in range(4, 8)] == [("und", 0)] * 3 + [
        ("ak", pytest.approx(1 / 3))
    ]
    assert collect_by_id(keep_identified(docs, model), "text") == dict(enumerate(texts))


def test_training_is_partition_invariant_and_l1_increases_sparsity(labelled, model):
    retrained_model = train_language_model(labelled.repartition(5))
    assert retrained_model.temperature == model.temperature
    np.testing.assert_allclose(retrained_model.weights, model.weights, atol=1e-5)
    assert (
        0
        < len(train_language_model(labelled, TrainingSettings(l1=0.5)).active)
        < len(model.active)
    )


def test_empty_model_predicts_undetermined_and_drops_only_text_without_letters(
    spark, labelled
):
    empty_model = train_language_model(labelled.filter("lang IS NULL"))
    docs = make_documents(spark, ["kalo", "12", None])
    assert set(
        collect_by_id(
            identify_languages(docs, empty_model), "lang_pred", "score"
        ).values()
    ) == {("und", 0)}
    assert collect_by_id(keep_identified(docs, empty_model), "text") == {0: "kalo"}


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    is_correct, scores = zip(
        *(
            (row.lang_pred == true_labels[row.doc_id], row.score)
            for row in predictions
            if row.held_out
        )
    )
    assert (
        np.mean(is_correct) >= 0.98
        and abs(np.mean(scores) - np.mean(is_correct)) <= 0.02
    )


def test_held_out_quality_predictions_are_accurate(spark, sample_dir):
    true_labels = {row["doc_id"]: row["quality"] for row in table(sample_dir, "labels")}
    predictions = queries.quality_scores(spark, sample_dir).collect()
    assert len(predictions) == len(table(sample_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_learns_graded_ranking_from_pairwise_preferences(spark):
    def generate_partly_uppercase_text(seed: int) -> str:
        text = generate_text(seed, 200)
        return (
            text[: len(text) * (seed % 5) // 5].upper()
            + text[len(text) * (seed % 5) // 5 :]
        )

    docs = make_documents(
        spark, [*map(generate_partly_uppercase_text, range(150)), *EDGE_CASE_TEXTS]
    )
    pairs = [(seed, seed + 1) for seed in range(100) if seed % 5 < 4] + [
        (None, 1),
        (0, 10**6),
    ]
    ranked_df = rank_documents(
        docs,
        fit_ranker(
            docs, create_local_frame(spark, pairs, "winner_id long, loser_id long")
        ),
    )
    strengths = collect_by_id(ranked_df, "strength")
    assert np.isfinite(list(strengths.values())).all()
    assert [seed % 5 for seed in sorted(range(100, 150), key=strengths.get)] == sorted(
        [0, 1, 2, 3, 4] * 10
    )[::-1]
    held_out_df = threshold_by_quantile(
        ranked_df.filter(col("doc_id").between(100, 149)), 0.4
    )
    assert collect_by_id(held_out_df, "predicted") == {
        seed: int(seed % 5 < 3) for seed in range(100, 150)
    }


def test_preference_pairs_scale_linearly_and_skip_null_or_conflicting_labels(spark):
    rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (0, 1),
        (1, 1),
        (None, 1),
        (500, None),
    ]
    pairs = preferences_from_labels(
        create_local_frame(spark, rows, "doc_id long, quality int")
    ).collect()
    assert len(pairs) <= 4 * 400 and all(
        winner % 4 > 0 and loser % 4 == 0 for winner, loser in pairs
    )
    assert {doc_id for pair in pairs for doc_id in pair} == set(range(1, 400))


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs = make_documents(spark, ["a", "B!", None])
    labels = create_local_frame(spark, labels, "doc_id long, quality int")
    ranked_df = rank_documents(docs, fit_ranker(docs, preferences_from_labels(labels)))
    scored_df = threshold_by_quantile(ranked_df, best_drop_share(ranked_df, labels))
    assert set(collect_by_id(scored_df, "predicted").values()) == {predicted}
