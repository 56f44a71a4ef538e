"""Language-agnostic document features that distinguish prose from menus and all-caps, symbol-heavy or repetitive text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tillwise.llm.batches import offsets_to_row_indices
from tillwise.llm.words import TokenizedTexts, doubling_widths, iter_ngram_ids

# Byte classes whose fraction of the text is a feature; any other ASCII byte counts as a symbol.
_BYTE_CLASSES = {
    "symbols": b"",
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\r\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "bars": b"|",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_MAX_NGRAM_LENGTH = 8

FEATURES = (
    *_BYTE_CLASSES,
    *(f"repeated_{width}_grams" for width in doubling_widths(_MAX_NGRAM_LENGTH)),
    "stutters",
    "repeated_lines",
    "unfinished_lines",
    "short_words",
    "long_words",
    "brevity",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with values in [0, 1]. Null text is treated as empty."""
    words = TokenizedTexts(texts, fold_case=True)
    lines = TokenizedTexts(texts, b"\n\r")
    n_rows = len(texts)
    hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.offsets)

    def word_ratio(selector: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[selector], minlength=n_rows) / np.maximum(
            words.counts, 1
        )

    class_ids = np.frombuffer(words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(
        offsets_to_row_indices(words.byte_offsets) * len(_BYTE_CLASSES) + class_ids,
        minlength=n_rows * len(_BYTE_CLASSES),
    )
    repeat_ratios = (
        words.repeated(ngram_ids, words.windows(width)) / np.maximum(words.counts, 1)
        for width, ngram_ids in zip(
            doubling_widths(_MAX_NGRAM_LENGTH),
            iter_ngram_ids(hashes, _MAX_NGRAM_LENGTH),
        )
    )
    bigram_starts = words.windows(2)
    line_count = np.maximum(lines.counts, 1)
    lacks_end_punctuation = ~np.isin(
        lines.data[lines.starts + lines.lengths - 1], list(b".!?\"'")
    )
    return np.column_stack(
        [
            class_counts.reshape(n_rows, -1) / np.diff(words.byte_offsets)[:, None],
            *repeat_ratios,
            word_ratio(
                bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
            ),
            lines.repeated(lines.hashes(), lines.windows(1)) / line_count,
            np.bincount(
                offsets_to_row_indices(lines.offsets)[lacks_end_punctuation],
                minlength=n_rows,
            )
            / line_count,
            word_ratio(words.lengths <= 3),
            word_ratio(words.lengths >= 12),
            1 / np.sqrt(1 + words.counts),
        ]
    )
