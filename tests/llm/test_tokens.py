import json
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    reference_token_ids,
    generate_text,
    load_texts,
)
from tillwise.llm import queries
from tillwise.llm.packing import (
    PackingSettings,
    assemble_sequences,
    split_into_pieces,
    pack,
)
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.tokenizer import STABLE_CODEPOINT_RANGES, Encoder, broadcast_tokenizer
from tillwise.session import create_local_frame

# Fragments that trigger edge cases in the pre-tokenization regex when concatenated.
FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\u200b\ufeff",
    *[
        "  ",
        "'",
        "'s",
        "'ll",
        "'r",
        "e",
        "l",
        "word",
        "7",
        "42",
        "!",
        "é",
        "à",
        "漢",
        "🙂",
    ],
    *["<|endoftext|>", "<|end", "|>"],
]


def generate_fragment_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=num_fragments))


def assert_contiguous(rows, capacity) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_encoder_matches_reference_token_ids(spark):
    definition, ranks = broadcast_tokenizer(spark).value
    stable_chars = (
        chr(codepoint)
        for low, high in STABLE_CODEPOINT_RANGES
        for codepoint in range(low, high + 1)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_fragment_text(seed, seed % 40) for seed in range(3000)),
    ]
    texts += [f" {char}'s a{char}a 1{char}1\n{char}{char}!" for char in stable_chars]
    encoder = Encoder(definition, ranks)
    for batch in (texts[::2], texts):
        ids, offsets = encoder.encode(pa.array(batch))
        assert ranks and [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(batch)


def test_out_of_order_merges_fall_back_to_library_tokenizer(spark, tmp_path):
    definition = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    definition["model"]["merges"][:2] = definition["model"]["merges"][1::-1]
    (tmp_path / "swapped.json").write_text(json.dumps(definition))
    assert broadcast_tokenizer(spark, str(tmp_path / "swapped.json")).value[1] is None


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(97, 48), (64, 6)])
def test_chunked_token_counts_match_full_text_counts(spark, chunk_chars, overlap_chars):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_fragment_text(seed, 20 * seed) for seed in range(40)),
        generate_text(1, 3000),
    ]
    texts += [
        " " * 700 + "end",
        "<|endoftext|>" * 90,
        f"{generate_text(2, 50)} {'ab' * 400} {generate_text(3, 50)}",
        "漢字" * 300,
    ]
    counts_df = count_tokens(
        make_documents(spark, texts),
        chunk_chars=chunk_chars,
        overlap_chars=overlap_chars,
    )
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == {
        doc_id: (len((text or "").encode()), len(ids))
        for doc_id, (text, ids) in enumerate(zip(texts, reference_token_ids(texts)))
    }


def test_count_tokens_preserves_large_duplicate_rows_and_null_ids(spark):
    texts = [
        generate_text(1, 30_000),
        generate_text(1, 30_000),
        generate_text(2, 20_000),
        "short",
    ]
    ids = [None, None, None, 1]
    actual = Counter(
        (row.doc_id, row.n_tokens)
        for row in count_tokens(make_documents(spark, texts, ids)).collect()
    )
    assert actual == Counter(zip(ids, map(len, reference_token_ids(texts))))


def test_rejects_tokenizer_that_is_unsafe_for_chunking(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 * seed) for seed in range(40)),
        *(" a" * count for count in (62, 63, 64, 127)),
    ]
    packed_df = pack(
        split_into_pieces(make_documents(spark, texts), capacity=64),
        PackingSettings(capacity=64),
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        sequence = sequences[row.sequence_id]
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.length == 64 or row.piece == 0
        )
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        tokens_by_doc[row.doc_id] += np.frombuffer(sequence.ids, "<u4")[
            row.offset : row.offset + row.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*ids, 0] for doc_id, ids in enumerate(reference_token_ids(texts))
    }


@pytest.mark.parametrize(
    ("lengths", "most_sequences"),
    [
        ([1] * 250, 3),
        ([51] * 300, 300),
        (random.Random(0).choices(range(1, 60), k=2000), 640),
    ],
    ids=["merged at the root", "nothing fits together", "mixed"],
)
def test_multilevel_packing_assigns_each_piece_once(spark, lengths, most_sequences):
    pieces_df = create_local_frame(
        spark, [(length, "extra") for length in lengths], "length long, item string"
    )
    rows = pack(
        pieces_df, PackingSettings(capacity=100, min_items=8, max_items=32, fan_in=4)
    ).collect()
    assert sorted((row.length, row.item) for row in rows) == sorted(
        (length, "extra") for length in lengths
    )
    assert assert_contiguous(rows, 100) <= most_sequences + 1


def test_token_queries_match_reference_tokenizer(spark, sample_dir):
    texts = load_texts(sample_dir)
    tokens_by_doc = dict(zip(texts, reference_token_ids(texts.values())))
    assert collect_by_id(
        queries.token_counts(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
    ) == {
        doc_id: (len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in tokens_by_doc.items()
    }
    rows = queries.packed_pieces(spark, sample_dir).collect()
    for row in rows:
        piece = [*tokens_by_doc[row.doc_id], 0][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(piece, "<u4"))
    total_tokens = sum(len(ids) + 1 for ids in tokens_by_doc.values())
    assert sum(row.length for row in rows) == total_tokens
    assert assert_contiguous(rows, 2048) <= 1.005 * math.ceil(total_tokens / 2048)
