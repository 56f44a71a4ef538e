"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded sample using
follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., 2013): in each epoch the sample's
shards are trained in parallel and Spark averages their updates. Temperature scaling, fitted on held-out documents,
then converts the logits to calibrated probabilities (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    avg,
    col,
    lit,
    log,
    pmod,
    xxhash64,
)

from tillwise.llm.batches import (
    flatten_lists,
    limit_batch_size,
    offsets_to_row_indices,
    releasing_memory,
    run_offsets,
    iter_slices,
    struct_array,
    make_text_udf,
)
from tillwise.llm.documents import select_keyed_texts, uniform
from tillwise.operators.groups import repartition_by_group_count
from tillwise.sources.scratch import materialise

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
# Fibonacci hashing: an odd multiplier near 2**32 / golden ratio spreads n-grams across the feature buckets.
_HASH_MULTIPLIER = 0x9E3779B1
_SLICE_BYTES = 2**16
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling settings and FTRL hyperparameters.

    Up to about ``sample_per_language`` distinct texts are sampled per language, of which ``calibration_share`` is
    held out to fit the temperature. ``learning_rate`` and ``smoothing`` are FTRL's alpha and beta; ``l1`` and ``l2``
    are the elastic-net penalties.
    """

    sample_per_language: int = 4000
    calibration_share: float = 0.15
    shards_per_language: int = 2
    epochs: int = 3
    batch_size: int = 8
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.002
    l2: float = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """A sparse classifier with an ``idf`` per feature and a ``weights`` row per ``active`` feature (non-zero after L1)."""

    languages: list[str]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(
        self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        weight_rows = np.full(_NUM_FEATURES, -1, np.int32)
        weight_rows[self.active] = np.arange(len(self.active))
        weight_rows = weight_rows[features]
        active_indices = np.flatnonzero(weight_rows >= 0)
        return _row_sums(
            self.weights[weight_rows[active_indices]] * values[active_indices, None],
            np.searchsorted(active_indices, offsets),
        )


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows where either is null. The result is independent of row order."""
    limit_batch_size(docs.sparkSession)
    labelled_docs = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    language_counts = (
        labelled_docs.groupBy("lang")
        .agg(F.count("*"), approx_count_distinct("text"))
        .head(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model tells at most {MAX_LANGUAGES} languages apart")
    if not language_counts:
        return LanguageModel(
            [],
            np.ones(_NUM_FEATURES, np.float32),
            np.zeros(0, np.int64),
            np.zeros((0, 0), np.float32),
        )
    languages, row_counts, distinct_counts = map(list, zip(*sorted(language_counts)))
    idf = (
        np.log((1 + sum(row_counts)) / (1 + _document_frequencies(labelled_docs))) + 1
    ).astype(np.float32)

    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    fractions = lit(
        [settings.sample_per_language / max(count, 1) for count in distinct_counts]
    )
    sampled_docs = (
        labelled_docs.select("text", label.alias("label"))
        .filter(uniform("text") < fractions[col("label")])
        .distinct()
    )
    hashed_docs = sampled_docs.withColumn("order", xxhash64("text", "label"))
    num_shards = settings.shards_per_language * len(languages)
    sharded_docs = repartition_by_group_count(
        hashed_docs.withColumn("shard", pmod("order", lit(num_shards))), ["shard"]
    )
    # Shuffle the sample once, as text. The vectors are several times larger, so they are never shuffled.
    sample = materialise(
        sharded_docs.sortWithinPartitions("shard", "order")
        .withColumn("calibrates", uniform("order") < settings.calibration_share)
        .withColumn("vector", _make_vectoriser_udf(docs.sparkSession, idf)("text"))
        .select("shard", "label", "calibrates", "vector.*")
    ).coalesce(num_shards)
    active_features, weights = _fit(
        sample.filter(~col("calibrates")), len(languages), settings
    )
    temperature = _fit_temperature(
        LanguageModel(languages, idf, active_features, weights),
        sample.filter("calibrates"),
    )
    return LanguageModel(languages, idf, active_features, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its probability ``score`` for each row's full text.

    Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Duplicate rows and rows with a null id are preserved.
    """
    predictions = select_keyed_texts(docs).select(
        "doc_id", _make_predict_udf(docs.sparkSession, model)("text").alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``. An empty model only drops rows with no letters."""
    keyed_docs = select_keyed_texts(docs, whole_row=True)
    if not model.languages:
        return keyed_docs.filter(col("text").rlike(r"\p{L}")).select("row.*")
    predictions = keyed_docs.select(
        "row", _make_predict_udf(docs.sparkSession, model)("text").score.alias("score")
    )
    return predictions.filter((col("score") > 0) & (col("score") >= min_score)).select(
        "row.*"
    )


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's hashed character n-grams, returning feature indices, counts and row offsets (CSR layout).

    Letters are lower-cased. Any other character is a word boundary, which may only start or end an n-gram.
    """
    padded_texts = [
        f" {(text or b'').decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lowercase_table[alphabet] = [
        ord(char.lower()[0]) * char.isalpha() for char in map(chr, alphabet.tolist())
    ]
    code_points = lowercase_table[code_points]
    is_letter = code_points > 0
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS,
        [len(text) for text in padded_texts],
    )

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    has_valid_interior = np.ones(len(code_points) + 1, bool)
    has_letter = np.zeros(len(code_points) + 1, bool)
    for end_offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[end_offset:]
        ) * _HASH_MULTIPLIER
        has_letter = has_letter[:-1] | is_letter[end_offset:]
        has_valid_interior = has_valid_interior[:-1] & (
            is_letter[end_offset - 1 : -1] if end_offset > 1 else True
        )
        keys.append(
            (row_prefixes[: len(hashes)] | hashes >> 32 - _FEATURE_BITS).compress(
                has_letter & has_valid_interior
            )
        )
    keys = np.sort(np.concatenate(keys))
    run_boundaries = run_offsets(keys)
    keys = keys[run_boundaries[:-1]]
    offsets = np.searchsorted(
        keys >> _FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    return (keys % _NUM_FEATURES).astype(np.int32), np.diff(run_boundaries), offsets


def _tf_idf(
    idf: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse, L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    features, counts, offsets = count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(_row_sums(values**2, offsets))
    return features, values / np.repeat(norms, np.diff(offsets)), offsets


def _document_frequencies(labelled_docs: DataFrame) -> np.ndarray:
    @releasing_memory
    def count_partition_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                np.add.at(totals, count_ngrams(batch["text"][row_slice])[0], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "documents": totals[totals > 0]}
        )

    partial_counts = labelled_docs.select("text").mapInArrow(
        count_partition_frequencies, "feature long, documents long"
    )
    counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        counts["feature"].to_numpy(), counts["documents"].to_numpy(), _NUM_FEATURES
    )


def _make_vectoriser_udf(
    spark: SparkSession, idf: np.ndarray
) -> Callable[[str], Column]:
    broadcast_idf = spark.sparkContext.broadcast(idf)

    def vectorise(texts: pa.Array) -> pa.Array:
        features, values, offsets = _tf_idf(broadcast_idf.value, texts)
        to_list_array = partial(pa.ListArray.from_arrays, offsets)
        return struct_array(
            features=to_list_array(features), values=to_list_array(values)
        )

    return make_text_udf(
        "features array<int>, values array<float>", lambda: vectorise, _SLICE_BYTES
    )


def _fit(
    training_set: DataFrame, num_classes: int, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL and return the indices and weights of the features with a non-zero weight."""
    # FTRL accumulators per feature and language: z (adjusted gradients, column "pull") and n (squared gradients).
    state = np.zeros((2, _NUM_FEATURES * num_classes), np.float32)
    for _ in range(settings.epochs):
        state_indices = np.flatnonzero(state[1])
        broadcast_state = training_set.sparkSession.sparkContext.broadcast(
            (state_indices, state[:, state_indices])
        )
        deltas = training_set.mapInArrow(
            releasing_memory(
                lambda batches: (
                    _train_shard(shard, *broadcast_state.value, num_classes, settings)
                    for shard in _iter_shards(batches)
                )
            ),
            "cell long, pull float, squares float",
        )
        deltas = (
            deltas.groupBy("cell")
            .agg(avg("pull").alias("pull"), avg("squares").alias("squares"))
            .toArrow()
        )
        state[:, deltas["cell"].to_numpy()] += [
            deltas["pull"].to_numpy(),
            deltas["squares"].to_numpy(),
        ]
        broadcast_state.unpersist()
    weights = _ftrl_weights(*state, settings).reshape(_NUM_FEATURES, num_classes)
    active_features = np.flatnonzero(weights.any(axis=1))
    return active_features, weights[active_features]


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per shard. The partition must be sorted by ``shard``."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy()))
    )
    for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0]):
        yield pa.Table.from_batches(shard_chunks).combine_chunks()


def _train_shard(
    shard: pa.Table,
    state_indices: np.ndarray,
    initial_state: np.ndarray,
    num_classes: int,
    settings: TrainingSettings,
) -> pa.RecordBatch:
    """Run one mini-batch FTRL pass over a shard and return the accumulator deltas."""
    state = np.zeros((2, _NUM_FEATURES * num_classes), np.float32)
    state[:, state_indices] = initial_state
    z, n = state.reshape(2, _NUM_FEATURES, num_classes)
    for batch in shard.to_batches(settings.batch_size):
        (features, offsets), values = (
            flatten_lists(batch["features"]),
            flatten_lists(batch["values"])[0],
        )
        unique_features, column_indices = np.unique(features, return_inverse=True)
        inputs = np.zeros((len(batch), len(unique_features)), np.float32)
        inputs[offsets_to_row_indices(offsets), column_indices] = values
        weights = _ftrl_weights(z[unique_features], n[unique_features], settings)
        errors = np.exp(_log_softmax(inputs @ weights))
        errors[np.arange(len(batch)), batch["label"].to_numpy()] -= 1
        gradient = inputs.T @ errors
        old_n = n[unique_features]
        n[unique_features] = new_n = old_n + gradient**2
        z[unique_features] += (
            gradient
            - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.learning_rate * weights
        )
    state[:, state_indices] -= initial_state
    changed_indices = np.flatnonzero(state.any(axis=0))
    return pa.record_batch(
        {
            "cell": changed_indices,
            "pull": state[0, changed_indices],
            "squares": state[1, changed_indices],
        }
    )


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Return the weights that minimise the regularised cumulative loss. They are exactly zero where ``|z| <= l1``."""
    denominator = (
        settings.smoothing + np.sqrt(n)
    ) / settings.learning_rate + settings.l2
    return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / denominator


def _fit_temperature(model: LanguageModel, calibration_set: DataFrame) -> float:
    """Return the temperature that minimises log loss on the calibration set.

    Weak regularisation towards 1 prevents overconfident predictions when the set has no misclassifications.
    """

    @releasing_memory
    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (features, offsets), values = (
                flatten_lists(batch["features"]),
                flatten_lists(batch["values"])[0],
            )
            logits, label_indices = model.logits(features, values, offsets), (
                np.arange(len(batch)),
                batch["label"].to_numpy(),
            )
            losses = [
                -_log_softmax(logits.astype(float) / temperature)[label_indices].sum()
                for temperature in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": losses})

    batch_losses = calibration_set.mapInArrow(
        compute_losses, "temperature double, loss double"
    )
    total_losses = batch_losses.groupBy("temperature").agg(
        (F.sum("loss") + log("temperature") ** 2 / 2).alias("loss")
    )
    return min(
        ((row.loss, row.temperature) for row in total_losses.collect()),
        default=(0, 1.0),
    )[1]


def _make_predict_udf(
    spark: SparkSession, model: LanguageModel
) -> Callable[[str], Column]:
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    return make_text_udf(
        "lang_pred string, score double",
        lambda: partial(_predict, LanguageModel(**broadcast_model.value)),
        _SLICE_BYTES,
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    if not model.languages:
        return struct_array(
            lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
        )
    features, values, offsets = _tf_idf(model.idf, texts)
    log_probs = _log_softmax(
        model.logits(features, values, offsets).astype(float) / model.temperature
    )
    has_letter = np.diff(offsets) > 0
    predicted_languages = pa.array([UNDETERMINED, *model.languages]).take(
        (log_probs.argmax(axis=1) + 1) * has_letter
    )
    return struct_array(
        lang_pred=predicted_languages, score=np.exp(log_probs.max(axis=1)) * has_letter
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums
