"""Document quality scoring with a Bradley-Terry model (Bradley and Terry, 1952), thresholded at a corpus quantile.

A document's strength is a linear combination of piecewise-linear functions of its text features. The probability that
one document is preferred to another is the logistic function of their difference in strength.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwise.llm.batches import flatten_lists, make_text_udf
from tillwise.llm.documents import select_keyed_texts, uniform
from tillwise.llm.text_features import FEATURES, extract_features
from tillwise.operators.joins import semi_join_batch, skew_safe_join
from tillwise.sources.scratch import materialise, materialise_with_count

PASS_SCORE = 0.7

# Each feature's effect may change its slope at these values.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1])
_BASIS_SIZE = len(FEATURES) * (len(_KNOTS) - 1)
_PAIRS_PER_TASK, _MAX_TASKS = 2**15, 256
_NEWTON_STEPS, _SETTLED = 50, 1e-6
_STRENGTH_STEP = 1 / 256


def preferences_from_labels(
    labels: DataFrame, num_rounds: int = 4, sample_per_label: int = 10_000
) -> DataFrame:
    """Build ``(winner_id, loser_id)`` pairs in which a document with ``quality`` 1 is preferred to one with 0.

    Samples at most about ``sample_per_label`` documents per label. In each of ``num_rounds`` rounds they are hashed
    into small buckets, and each is paired with one document of the opposite label from its bucket. Rows with nulls
    and ids with conflicting labels are skipped.
    """
    valid_labels = _drop_conflicting_labels(labels)
    label_counts = dict(valid_labels.groupBy("good").count().collect())
    num_positive, num_negative = (label_counts.get(label, 1) for label in (True, False))
    sampled = valid_labels.filter(
        uniform("doc_id")
        < sample_per_label / when(col("good"), num_positive).otherwise(num_negative)
    )
    num_buckets = max(1, min(num_positive, num_negative, sample_per_label) // 3)
    assignments = sampled.withColumn("draw", explode(sequence(lit(1), lit(num_rounds))))
    assignments = assignments.withColumn(
        "heat", pmod(xxhash64("draw", "doc_id"), lit(num_buckets))
    )
    opposite_label_docs = assignments.groupBy(
        "draw", "heat", (~col("good")).alias("good")
    ).agg(min_by("doc_id", xxhash64("doc_id", "draw")).alias("rival"))
    return assignments.join(opposite_label_docs, ["draw", "heat", "good"]).select(
        when(col("good"), col("doc_id")).otherwise(col("rival")).alias("winner_id"),
        when(col("good"), col("rival")).otherwise(col("doc_id")).alias("loser_id"),
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, ridge: float = 3e-3
) -> np.ndarray:
    """Fit weights by Newton's method, minimising L2-regularised mean logistic loss on pairwise feature differences.

    Spark aggregates the gradient and Hessian. Pairs that reference a missing document are skipped; if no pairs
    remain, all weights are 0.
    """
    pairs = materialise(
        preferences.select(
            col("winner_id").cast("long"), col("loser_id").cast("long")
        ).dropna()
    )
    referenced_ids = pairs.select(
        explode(array("winner_id", "loser_id")).alias("doc_id")
    )
    features = make_text_udf("array<double>", lambda: _feature_lists)("text")
    doc_features = semi_join_batch(
        select_keyed_texts(docs), referenced_ids, ["doc_id"]
    ).select("doc_id", features.alias("features"))
    doc_features = materialise(
        doc_features.groupBy("doc_id").agg(F.min("features").alias("features"))
    )
    for side in ("winner", "loser"):
        pairs = skew_safe_join(
            pairs, doc_features.toDF(f"{side}_id", side), [f"{side}_id"]
        )
    pairs, num_pairs = materialise_with_count(pairs.select("winner", "loser"))
    pairs = pairs.coalesce(min(_MAX_TASKS, 1 + num_pairs // _PAIRS_PER_TASK))

    weights = np.zeros(_BASIS_SIZE)
    for _ in range(_NEWTON_STEPS if num_pairs else 0):
        partial_sums = pairs.mapInArrow(
            partial(_gradient_and_hessian, weights), "sums array<double>"
        ).toArrow()
        derivatives = (
            flatten_lists(partial_sums["sums"])[0]
            .reshape(-1, _BASIS_SIZE + 1, _BASIS_SIZE)
            .sum(axis=0)
            / num_pairs
        )
        gradient = derivatives[0] + ridge * weights
        step = np.linalg.solve(derivatives[1:] + ridge * np.eye(_BASIS_SIZE), gradient)
        weights = weights - step
        if gradient @ step < _SETTLED:
            break
    return weights


def rank_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id`` and ``strength``, computed only from its full text. Null text counts as empty."""
    strength_udf = make_text_udf(
        "double",
        lambda: lambda texts: pa.array(
            (_piecewise_linear_basis(extract_features(texts)) * weights).sum(axis=1)
        ),
    )
    return materialise(
        select_keyed_texts(docs).select(
            "doc_id", strength_udf("text").alias("strength")
        )
    )


def best_drop_share(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the strength quantile whose threshold misclassifies the fewest labels, taking the middle one on ties."""
    labelled = skew_safe_join(
        ranked, _drop_conflicting_labels(labels), ["doc_id"], "left"
    )
    _, (cum_docs, cum_positive, cum_negative) = _histogram(
        labelled, lit(True), col("good"), ~col("good")
    )
    errors = cum_positive + cum_negative[-1] - cum_negative
    best_indices = np.flatnonzero(errors == errors.min())
    return (
        float(cum_docs[best_indices[len(best_indices) // 2]] / cum_docs[-1])
        if cum_negative[-1]
        else 0.0
    )


def threshold_by_quantile(ranked: DataFrame, drop_share: float) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 0 for roughly the bottom ``drop_share`` of rows and 1 otherwise.

    The score is the probability of being preferred to a fixed reference, calibrated so that a document at the
    threshold scores ``PASS_SCORE``. Rows with equal strength get the same prediction.
    """
    bins, (cum_docs,) = _histogram(ranked, lit(True))
    thresholds = (
        np.concatenate([bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2])
        * _STRENGTH_STEP
    )
    threshold = (
        float(thresholds[np.abs(cum_docs - drop_share * cum_docs[-1]).argmin()])
        if len(bins)
        else 0.0
    )
    reference_strength = threshold - math.log(PASS_SCORE / (1 - PASS_SCORE))
    scored = ranked.withColumn(
        "score", 1 / (1 + exp(reference_strength - col("strength")))
    )
    return scored.withColumn("predicted", (col("score") >= PASS_SCORE).cast("int"))


def _drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    binary_labels = labels.select(
        col("doc_id").cast("long"), (col("quality") > 0).alias("good")
    ).dropna()
    doc_labels = binary_labels.groupBy("doc_id").agg(
        F.min("good").alias("good"), F.max("good").alias("ever_good")
    )
    return doc_labels.filter(col("good") == col("ever_good")).drop("ever_good")


def _histogram(ranked: DataFrame, *conditions: Column) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty strength bins and, per condition, the matching row count below each bin and in total.

    Features lie between 0 and 1, so the weights alone bound the number of bins.
    """
    strength_bin = floor(col("strength") / _STRENGTH_STEP)
    rows = sorted(
        ranked.groupBy(strength_bin).agg(*map(count_if, conditions)).collect()
    )
    table = np.array(rows, np.int64).reshape(len(rows), 1 + len(conditions))
    return table[:, 0], np.cumulative_sum(table[:, 1:].T, axis=1, include_initial=True)


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURES), extract_features(texts).ravel()
    )


def _piecewise_linear_basis(features: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position in every knot interval, clipped to [0, 1]."""
    return np.clip(
        (features.reshape(-1, 1) - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1
    ).reshape(-1, _BASIS_SIZE)


def _gradient_and_hessian(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's gradient followed by the rows of its Hessian, as one flat array."""
    sums = np.zeros((_BASIS_SIZE + 1, _BASIS_SIZE))
    for batch in batches:
        differences = _piecewise_linear_basis(
            flatten_lists(batch["winner"])[0]
        ) - _piecewise_linear_basis(flatten_lists(batch["loser"])[0])
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        sums[0] -= error_prob @ differences
        sums[1:] += (differences.T * (error_prob * (1 - error_prob))) @ differences
    yield pa.record_batch({"sums": [sums.ravel()]})
