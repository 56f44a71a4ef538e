"""Small synthetic corpora and plain Python reference implementations of the operators."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tillwise.session import create_local_frame

# Synthetic edge cases: blank text, no spaces, Unicode whitespace, control characters, mixed scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "one  two",
    "one\ttwo",
    " one two ",
    "x" * 5000,
    "x" * 4999 + "y",
    "Ärger ärger\u00a0 \u3000 nbsp\u2028 \n end\u0085  .",
    "nul\x00byte \x01 \x1c mark",
    "漢字かな交じり文 🙂🙂 ΑΒΓ αβγ",
    "12345 !!! ???",
    "again " * 200,
]
# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "row text_hash found normal score kept component component_id fingerprint item length piece path parts start "
    "starts document lead tile count guess strength n_tokens _key_doc_id"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 11)))
        for _ in range(n_words)
    )


def mutate_text(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_documents(spark, texts, ids=None, partitions=3):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_frame(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}


def collect_by_id(df, *columns) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text, pattern=r"[^\x20\x09-\x0D]+", fold_case=False) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if fold_case else text or ""
    )


def sliding_windows(words, window_size) -> list[tuple]:
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def reference_token_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_near_duplicates(texts: dict, shingle_size: int) -> dict:
    """Return each document's shingle count and component ID using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, fold_case=True)
        shingles[doc_id] = (
            set(sliding_windows(words, min(shingle_size, len(words))))
            if words
            else set()
        )

    def is_similar(left, right):
        if not left or 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        intersection_size = len(left & right)
        return 5 * intersection_size >= 4 * (len(left) + len(right) - intersection_size)

    roots = reference_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(shingles[pair[0]], shingles[pair[1]])
        ),
    )
    return {doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles}


def reference_substring_dedup(texts: dict, window_size: int) -> dict:
    """Return each document's word count and the words not covered by any window that repeats in the corpus."""
    words_by_id = {doc_id: split_words(text) for doc_id, text in texts.items()}
    window_counts = Counter(
        window
        for words in words_by_id.values()
        for window in sliding_windows(words, window_size)
    )
    result = {}
    for doc_id, words in words_by_id.items():
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words, window_size))
            if window_counts[window] > 1
        ]
        removed_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        result[doc_id] = len(words), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return result


def reference_contamination(texts: dict, items: list, ngram_size: int) -> dict:
    """Return each document's words, the positions covered by benchmark n-grams, and the matched item IDs."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text, pattern, fold_case=True)
        for ngram in (
            sliding_windows(words, min(ngram_size, len(words))) if words else []
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    result = {}
    for doc_id, text in texts.items():
        words = split_words(text, pattern, fold_case=True)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start, window in enumerate(sliding_windows(words, length)):
                if window in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[window]
        result[doc_id] = words, hit_positions, sorted(map(str, matched_ids - {None}))
    return result
