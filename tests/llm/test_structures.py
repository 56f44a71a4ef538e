"""Test the executor-side array routines against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, sliding_windows, split_words
from tillwise.llm.batches import iter_slices
from tillwise.llm.fm_index import FmIndex, suffix_array
from tillwise.llm.packing import best_fit
from tillwise.llm.quotient_filter import QuotientFilter
from tillwise.llm.words import TokenizedTexts, iter_ngram_ids

quick_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
texts = st.lists(
    st.none() | st.text("abAé \n\x00", max_size=60) | st.sampled_from(EDGE_CASE_TEXTS),
    min_size=1,
    max_size=6,
)
fingerprints = st.lists(
    st.integers(0, 9) | st.integers(0, 2**64 - 1) | st.integers(2**64 - 9, 2**64 - 1),
    min_size=1,
)


@quick_settings
@given(texts, st.integers(1, 100))
def test_slices_cover_all_texts_within_byte_limit(values, max_bytes):
    batches = [
        values[batch_slice]
        for batch_slice in iter_slices(pa.array(values, pa.string()), max_bytes)
    ]
    assert sum(batches, []) == values
    assert all(
        len(batch) == 1
        or sum(len((text or "").encode()) for text in batch) <= max_bytes
        for batch in batches
    )


@quick_settings
@given(texts, st.booleans(), st.integers(1, 7))
def test_ngram_ids_are_equal_iff_words_are_equal(values, fold_case, ngram_size):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *values], pa.string())[1:], fold_case=fold_case
    )
    expected = [split_words(text, fold_case=fold_case) for text in values]
    assert [word.decode() for word in tokenized.spelled().to_pylist()] == sum(
        expected, []
    )
    *_, ngram_ids = iter_ngram_ids(tokenized.hashes(), ngram_size)
    ngrams = sum((sliding_windows(words, ngram_size) for words in expected), [])
    ngram_ids = ngram_ids[tokenized.windows(ngram_size)]
    assert (
        len(set(zip(ngrams, ngram_ids, strict=True)))
        == len(set(ngrams))
        == len(set(ngram_ids))
    )


@quick_settings
@given(st.lists(fingerprints, min_size=1, max_size=4))
def test_quotient_filters_of_any_size_merge_losslessly(partitions):
    filters = [
        QuotientFilter.of(
            *np.unique(np.array(partition, np.uint64), return_counts=True)
        )
        for partition in partitions
    ]
    values, counts = QuotientFilter.merge(
        QuotientFilter.from_bytes(qf.to_bytes()) for qf in filters
    ).entries()
    assert list(zip(values.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


@quick_settings
@given(st.lists(st.integers(1, 2) | st.just(2**20), max_size=200))
def test_suffix_array_sorts_suffixes(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@quick_settings
@given(
    st.lists(st.integers(0, 4), max_size=150),
    st.lists(st.lists(st.integers(-1, 8), min_size=1, max_size=3), min_size=1),
    st.integers(1, 20),
)
def test_fm_index_finds_every_occurrence(text, phrases, sample_rate):
    padded = np.array([phrase + [0] * (3 - len(phrase)) for phrase in phrases])
    matches = FmIndex(np.array(text, int), sample_rate).find(
        padded, np.array([len(phrase) for phrase in phrases])
    )
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@quick_settings
@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20)):
        assert (
            offset
            == bin_loads[bin_id]
            == max(
                (load for load in bin_loads.values() if load + length <= 20), default=0
            )
        )
        bin_loads[bin_id] += length
