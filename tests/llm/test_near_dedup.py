import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_text,
    reference_components,
    reference_near_duplicates,
    generate_text,
    load_texts,
)
from tillwise.llm import minhash, near_dedup, queries
from tillwise.llm.components import connected_components
from tillwise.llm.minhash import MinHashSettings
from tillwise.llm.near_dedup import drop_near_duplicates, near_duplicates
from tillwise.session import create_local_frame


def make_borderline_texts() -> list:
    """Generate texts near the similarity threshold.

    Includes edited variants, a transitive chain, pairs exactly at and just below the threshold, and shared boilerplate.
    """
    base = generate_text(1, 120)
    passage = generate_text(2, 90)
    chain_words = generate_text(3, 400).split()
    boundary_words = generate_text(4, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(mutate_text(base, 1 + seed % 4, seed) for seed in range(60)),
        *(
            mutate_text(mutate_text(base, 4, seed % 7), 1, 100 + seed)
            for seed in range(20)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{passage} {generate_text(200 + seed // 2, 30)} ending{seed}"
            for seed in range(20)
        ),
        *(f"{passage} {generate_text(300 + seed, 8 + seed)}" for seed in range(40)),
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
        *[generate_text(5, 40), generate_text(5, 40).upper()] * 15,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_documents", [256, 6])
def test_components_match_brute_force_across_tile_sizes(spark, block_documents):
    texts = make_borderline_texts()
    result_df = near_duplicates(
        make_documents(spark, texts), MinHashSettings(block_documents=block_documents)
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == reference_near_duplicates(dict(enumerate(texts)), 5)


def make_similar_groups(group_size: int) -> list[str]:
    """Generate two near-duplicate groups about 70% similar to each other, plus a few below-threshold variants of each."""
    passage = generate_text(1, 250)
    bases = [f"{passage} {generate_text(seed, 50)}" for seed in (2, 3)]
    near_duplicate_texts = [
        f"{base} ending{i}" for i in range(group_size) for base in bases
    ]
    return near_duplicate_texts + [
        mutate_text(base, 9, seed) for seed in range(3) for base in bases
    ]


def test_large_disconnected_groups_scale_linearly(spark, monkeypatch):
    original_per_tile = near_dedup._per_tile
    rows_processed = Counter()

    def per_tile_spy(rows, compute, schema):
        rows_processed[group_size] += rows.count()
        return original_per_tile(rows, compute, schema)

    monkeypatch.setattr(near_dedup, "_per_tile", per_tile_spy)
    for group_size in (100, 400):
        result_df = near_duplicates(
            make_documents(spark, make_similar_groups(group_size)),
            MinHashSettings(block_documents=8),
        )
        assert (
            sorted(Counter(collect_by_id(result_df, "component_id").values()).values())
            == [1] * 6 + [group_size] * 2
        )
    assert rows_processed[400] <= 5 * rows_processed[100]


def test_finds_single_edge_between_two_large_groups(spark):
    texts = make_similar_groups(60)
    passage = generate_text(1, 250)
    suffix_a = generate_text(2, 50).split()
    suffix_b = generate_text(3, 50).split()
    texts += [" ".join([passage, *suffix[:20]]) for suffix in (suffix_a, suffix_b)]
    expected = reference_near_duplicates(dict(enumerate(texts)), 5)
    assert (
        expected[1][1]
        == 0
        != reference_near_duplicates(dict(enumerate(texts[:-1])), 5)[1][1]
    )
    result_df = near_duplicates(
        make_documents(spark, texts), MinHashSettings(block_documents=4)
    )
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected


def test_finds_single_matching_pair_across_tiles_of_non_duplicates(spark):
    passage = generate_text(1, 90)
    short_doc_ids = (150, 151)
    texts = [
        f"{passage} {generate_text(100 + doc_id, 8 if doc_id in short_doc_ids else 20)}"
        for doc_id in range(400)
    ]
    expected = reference_near_duplicates(dict(enumerate(texts)), 4)
    assert [
        (root, doc_id) for doc_id, (_, root) in expected.items() if root != doc_id
    ] == [short_doc_ids]
    result_df = near_duplicates(
        make_documents(spark, texts),
        MinHashSettings(shingle_words=4, block_documents=4),
    )
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected


def test_handles_duplicate_rows_and_null_ids(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    docs = make_documents(
        spark,
        [text_a, text_a, text_a, mutate_text(text_a, 1, 0), text_b, text_b],
        ids=[None, 1, 1, 2, 2, 3],
    )
    assert Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in near_duplicates(docs).collect()
    ) == {
        (None, None, True): 1,
        (1, 1, True): 2,
        (2, 1, False): 2,
        (3, 1, False): 1,
    }
    assert Counter(row.doc_id for row in drop_near_duplicates(docs).collect()) == {
        None: 1,
        1: 2,
    }


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_near_duplicates(load_texts(sample_dir), 4)
    assert collect_by_id(
        queries.near_duplicate_groups(spark, sample_dir),
        "n_shingles",
        "component_id",
        "kept",
    ) == {
        doc_id: (n_shingles, root, root == doc_id)
        for doc_id, (n_shingles, root) in expected.items()
    }


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for n_matches, probability in enumerate(minhash.posterior(32, 0.8)):
        density = grid**n_matches * (1 - grid) ** (32 - n_matches)
        assert probability == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), rel=1e-4
        )


@pytest.mark.parametrize(
    ("shared_words", "least", "most"), [(84, 300, 300), (54, 0, 2)]
)
def test_screening_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared_words, least, most
):
    settings = MinHashSettings()
    texts = [
        " ".join(generate_text(seed, 104).split()[:n_words])
        for seed in range(150)
        for n_words in (104, shared_words)
    ]
    placeholder_columns = dict.fromkeys(
        ["lead", "tile", "doc_id", "text_hash", "side", "component"],
        np.arange(len(texts)),
    )
    tile = pa.table(
        placeholder_columns
        | {"signature": minhash.sketch(settings, pa.array(texts)).field("signature")}
    )
    assert (
        least
        <= len(minhash.screen(settings.band_rows, settings.least_matches(), tile))
        <= most
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 700))]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(140)]
    edges_df = create_local_frame(
        spark,
        [*edges, *edges, (7, None), (None, None), (2000, 2000)],
        "one long, other long",
    )
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
