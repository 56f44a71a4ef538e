"""Broadcast a byte-level BPE tokenizer to the executors and encode texts with a per-word cache."""

from __future__ import annotations

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwise.llm.batches import (
    binary_array,
    flatten_lists,
    lengths_to_offsets,
    text_bytes,
)

DEFAULT_FILE = "byte_bpe_50k.json"
ENCODE_BYTES = 2**22

# Visible characters whose category is stable across recent Unicode versions: Latin, Greek, Cyrillic, common punctuation.
STABLE_CODEPOINT_RANGES = [(0x0021, 0x007E), (0x00A1, 0x04FF), (0x2010, 0x2027)]

# The pre-tokenization regex used by every byte-level tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Non-ASCII characters that the regex may treat as whitespace.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_PLAIN_WORD_PATTERN = (
    r"^[ \n]["
    + "".join(f"{chr(low)}-{chr(high)}" for low, high in STABLE_CODEPOINT_RANGES)
    + "]{1,64}$"
)
_MEMORY_BYTES = 2**25


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the :class:`Encoder` arguments for a JSON file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

    Texts are encoded in pieces, which gives the same ids only if no step depends on context across the boundaries of
    the byte-level split pattern. Any other kind of tokenizer raises ``ValueError``.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    pre_tokenizer_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    model_supported = "merges" in model and not (
        model.get("dropout") or config.get("normalizer")
    )
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    if not (pre_tokenizer_supported and model_supported and added_tokens_supported):
        raise ValueError(
            "Only byte-level BPE without normaliser, prefix space or dropout is supported"
        )
    return spark.sparkContext.broadcast(
        (tokenizer_json, _mergeable_ranks(model, Tokenizer.from_str(tokenizer_json)))
    )


class Encoder:
    """Produces the same ids as the ``tokenizers`` library, without truncation, padding or added special tokens.

    The split pattern never joins whitespace to the visible character before it and has no lookbehind, so a text
    can be split wherever whitespace follows a visible character, and each distinct word encoded once. If ``ranks``
    is given, words matching ``_PLAIN_WORD_PATTERN`` use ``tiktoken``, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.post_processor = None
        self.specials = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        self._by_rank = None
        if ranks:
            self._by_rank = tiktoken.Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(np.int32)
        self._ends_in_space = np.zeros(2**16, bool)
        self._ends_in_space[
            [
                int.from_bytes(chr(codepoint).encode()[-2:], "big")
                for codepoint in _UNICODE_SPACES
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null text is treated as empty."""
        data, text_offsets = text_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        after_non_ascii = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
        is_boundary[after_non_ascii] = ~self._ends_in_space[
            data[after_non_ascii - 2].astype(np.int64) << 8 | data[after_non_ascii - 1]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        use_tiktoken = self._are_plain(words.take(misses))
        for indices, encode in (
            (misses[use_tiktoken], self._encode_by_rank),
            (misses[~use_tiktoken], self._encode_by_library),
        ):
            if len(indices):
                cache_indices[indices] = len(self._words) + np.arange(len(indices))
                self._words = pa.concat_arrays([self._words, words.take(indices)])
                self._ids = pa.concat_arrays([self._ids, encode(words.take(indices))])
        return self._ids.take(cache_indices)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        for special_token in self.specials:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, special_token))
        return is_plain.to_numpy(zero_copy_only=False) & (self._by_rank is not None)

    def _encode_by_rank(self, words: pa.Array) -> pa.Array:
        data, offsets = text_bytes(words)
        ids = self._by_rank.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_by_library(self, words: pa.Array) -> pa.Array:
        decoded = (word.decode(errors="replace") for word in words.to_pylist())
        return pa.array(
            [
                self.library.encode(word, add_special_tokens=False).ids
                for word in decoded
            ],
            self._ids.type,
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def _mergeable_ranks(model: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if merging by lowest id may differ from the model's merge list.

    The two are equivalent if ids increase along the merge list and each token encodes to itself: two adjacent tokens
    that concatenate to a token are then always the pair that the list specifies for it.
    """
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    # Visible Latin-1 characters map to their own byte; the other bytes are assigned code points from 256 upwards.
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    char_to_byte = {
        chr(256 + non_printable.index(byte) if byte in non_printable else byte): byte
        for byte in range(256)
    }
    tokens = [*char_to_byte, *merged_tokens]
    if any(
        [part.value for part in tokenizer.model.tokenize(token)] != [token]
        for token in tokens
    ):
        return None
    if model.get("ignore_merges") or any(
        vocabulary[prev] >= vocabulary[curr] for prev, curr in pairwise(merged_tokens)
    ):
        return None
    return {bytes(map(char_to_byte.get, token)): vocabulary[token] for token in tokens}
