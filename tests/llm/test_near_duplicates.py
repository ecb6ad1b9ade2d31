"""Test signatures against the published algorithm and clusters against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from quietbid.llm.batches import GOLDEN_GAMMA, mix64
from quietbid.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from quietbid.llm.superminhash import compute_signatures
from tests.llm.corpus import (
    LONG_DOC_WORD_COUNT,
    make_documents,
    make_random_words,
    collect_rows_by_doc_id,
    make_edge_case_documents,
    make_random_text,
    words_of,
)


def compute_reference_clusters(texts: list[str], shingle_size: int) -> list[tuple]:
    tokenized = [words_of(text, folded=True) for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([roots[a], roots[b]])
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def make_edge_case_texts() -> list[str]:
    """Build a cluster near the threshold, a transitive chain, distinct texts sharing a passage, and very short texts."""
    rng = random.Random(0)
    base_words = make_random_words(90, "base")
    chain_words = make_random_words(400, "line")

    def make_variant(variant_id: int) -> str:
        positions = rng.sample(range(90), rng.randint(1, 4))
        return " ".join(
            f"x{variant_id % 7}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    texts = [make_variant(i) for i in range(160)]
    texts += [" ".join(chain_words[start : start + 49]) for start in range(0, 200, 5)]
    texts += [" ".join(chain_words[start : start + 49]) for start in range(260, 350, 6)]
    texts += [
        f"{make_random_text(50, 'passage')} {make_random_text(rng.randint(4, 30), seed)}"
        for seed in range(80)
    ]
    texts += ["a b", "A\tb", "a b c", "É", "é", "", "", *texts[:10]]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("tile_shingles", [1200, 400_000])
def test_clusters_match_all_pairs_reference_for_any_tile_size(
    spark, splitting_spark, tile_shingles
):
    texts = make_edge_case_texts()
    session = splitting_spark if tile_shingles < 10_000 else spark
    clusters_df = group_near_duplicates(
        make_documents(session, texts), SimilaritySettings(tile_shingles=tile_shingles)
    )
    assert sorted(clusters_df.collect()) == compute_reference_clusters(texts, 5)


def test_early_termination_matches_full_permutation_signatures():
    num_slots, rng = 16, np.random.default_rng(0)
    sets = [
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 0, 2, 7, 300, 30)
    ]
    expected = np.full((len(sets), num_slots), 2**64 - 1, np.uint64)
    for signature, elements in zip(expected, sets, strict=True):
        for element in elements:
            order = list(range(num_slots))
            for rank, bits in enumerate(
                mix64(
                    element
                    + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
                ).tolist()
            ):
                swap_index = rank + (bits % 2**32 * (num_slots - rank) >> 32)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                signature[order[rank]] = min(
                    signature[order[rank]], rank << 48 | bits >> 16
                )
    assert (compute_signatures(sets, num_slots) == expected).all()


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    num_slots = 128
    unions = np.random.default_rng(0).integers(2**64, size=(1500, 40), dtype=np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :30]), num_slots)
        == compute_signatures(list(unions[:, 10:]), num_slots)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / num_slots


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    near_duplicate_df = docs.filter("doc_id = 4").withColumns(
        {"doc_id": docs.n_chars, "text": docs.text.substr(500, 10**7)}
    )
    deduplicated_df = drop_near_duplicates(docs.union(near_duplicate_df))
    assert deduplicated_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_rows_by_doc_id(deduplicated_df)] == [
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        None,
        None,
    ]
    clusters = group_near_duplicates(docs).collect()
    assert all(row.kept and row.component_id == row.doc_id for row in clusters)
    assert sorted(row.n_shingles for row in clusters) == [0] * 4 + [1] + [56] * 5 + [
        LONG_DOC_WORD_COUNT - 4
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
