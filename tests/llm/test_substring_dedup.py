import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_text,
    generate_text,
    sha256,
    load_texts,
    reference_substring_dedup,
    split_words,
)
from tests.support import executed_plan
from tillwise.llm import queries
from tillwise.llm.substring_dedup import remove_repeats
from tillwise.llm.suffix_tree import Suffixes, leaf_dtype

PASSAGE = generate_text(1, 80).split()
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(10 + seed, seed)} {' '.join(PASSAGE)}\n{generate_text(100 + seed, 40)}"
        for seed in range(60)
    ),
    *(
        f"first {generate_text(2, 35)} last",
        f"other\t{generate_text(2, 35)}",
        generate_text(3, 34),
        generate_text(3, 34),
        generate_text(2, 35).upper(),
    ),
    *(" ".join(PASSAGE[:20]), " ".join(PASSAGE[20:40])),
    f"{generate_text(4, 50)} between {generate_text(4, 50)}",
    *(mutate_text(generate_text(5, 300), 4, seed) for seed in range(3)),
    " ".join(random.Random(0).choices("ab", k=3000)),
    f"{generate_text(6, 120_000)} {generate_text(7, 36)}",
    generate_text(7, 40),
    *[generate_text(8, 70)] * 3,
    f"{generate_text(8, 45)} {generate_text(9, 45)}",
]


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(35, 2**21), (35, 100), (8, 300), (1, 2**21)]
)
def test_remove_repeats_matches_brute_force_for_any_group_size(
    spark, window, group_suffixes
):
    rows = remove_repeats(
        make_documents(spark, TEXTS), window, group_suffixes
    ).collect()
    expected = reference_substring_dedup(dict(enumerate(TEXTS)), window)
    assert {
        row.doc_id: (row.n_words, split_words(row.text)) for row in rows
    } == expected
    for row in rows:
        assert (
            row.n_covered
            == sum(end - start for start, end in row.spans)
            == row.n_words - len(split_words(row.text))
        )
        assert row.spans or row.text == (TEXTS[row.doc_id] or "")


def test_duplicate_rows_count_as_repeats_but_shared_ids_do_not(spark):
    docs_df = make_documents(
        spark,
        [
            generate_text(1, 40),
            generate_text(1, 40),
            generate_text(2, 50),
            generate_text(3, 60),
        ],
        ids=[None, None, None, 0],
    )
    actual = [
        (row.n_words, row.n_covered, row.doc_id)
        for row in remove_repeats(docs_df).collect()
    ]
    assert sorted(actual, key=lambda row: row[0]) == [
        (40, 40, None),
        (40, 40, None),
        (50, 0, None),
        (60, 0, 0),
    ]


def test_frequent_prefixes_are_extended_to_reduce_skew():
    text = " ".join(f"the same {word}" for word in generate_text(1, 4000).split())
    suffixes = Suffixes(
        pa.record_batch({"document": [0], "tag": [0], "text": [text]}), 8
    )
    starts = suffixes.words.windows(8)[::3]

    def get_max_group_size(frequent_prefixes):
        groups = suffixes.deal(
            starts, range(4), np.sort(np.array(frequent_prefixes, np.uint64)), 40
        )
        return max(map(len, groups["records"].to_pylist())) // leaf_dtype(4).itemsize

    assert get_max_group_size([]) == len(starts)
    assert (
        get_max_group_size([suffixes.prefixes[0][0], suffixes.prefixes[1][0]])
        < len(starts) / 15
    )


def test_repeated_passages_matches_brute_force_and_scans_input_once(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert executed_plan(result_df).count("FileScan") == 1
    assert collect_by_id(result_df, "n_words", "n_removed", "kept_sha256") == {
        doc_id: (
            word_count,
            word_count - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for doc_id, (word_count, retained_words) in reference_substring_dedup(
            load_texts(sample_dir), 35
        ).items()
    }
