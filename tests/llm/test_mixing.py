"""Tests for source mixing: per-source targets, splitting-tree allocation and output shards."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quietbid.llm.mixing import MixSettings, mix_sources
from quietbid.llm.splitting_tree import (
    allocate_to_shards,
    hypergeometric,
    multivariate_hypergeometric,
)
from quietbid.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    words_of,
)

SMALL_BLOCK_SETTINGS = MixSettings(block_words=16, shard_blocks=5)


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            s: (budget - sum(capped.values())) * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_mixture_meets_word_targets_and_shards_match_reported_usage(
    spark, splitting_spark
):
    rng = random.Random(0)
    weights = {"": 3, "B": 1, "a": 2, "é": 3, "😀": 1, None: 2}
    sources = rng.choices(list(weights), [1, 30, 6, 9, 6, 12], k=150)
    texts = [
        " ".join(f"{doc_id}.{word}" for word in range(rng.choice([0, 1, 9, 16, 70])))
        for doc_id in range(150)
    ]
    sizes = Counter(
        source
        for source, text in zip(sources, texts, strict=True)
        for _ in text.split()
    )

    mixture = mix_sources(
        make_documents(spark, texts, sources), (3, 1, 2), SMALL_BLOCK_SETTINGS
    )

    usage = mixture.usage().collect()
    chunks = mixture.shards().collect()
    targets = compute_reference_targets(sizes, weights)
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        source_chunks = [chunk for chunk in chunks if chunk.source == source]
        word_counts = Counter(
            word for chunk in source_chunks for word in chunk.text.split()
        )
        assert word_counts.total() == math.floor(target + 0.5)
        assert (
            len(word_counts) == min(word_counts.total(), sizes[source])
            and max(word_counts.values()) <= 2
        )
    for chunk in chunks:
        assert (
            chunk.text.split()
            == texts[chunk.doc_id].split()[chunk.first_word :][: chunk.n_words]
        )
    sampled_counts = Counter(
        chunk.doc_id for chunk in chunks for _ in range(chunk.n_words)
    )
    assert {row.doc_id: row.taken for row in usage} == {
        doc_id: sampled_counts[doc_id] for doc_id in range(150)
    }
    blocks_per_shard = Counter(
        shard for shard, _ in {(chunk.shard, chunk.slot) for chunk in chunks}
    )
    assert set(blocks_per_shard.values()) <= {4, 5}

    repartitioned_mixture = mix_sources(
        make_documents(splitting_spark, texts, sources).repartition(3),
        (3, 1, 2),
        SMALL_BLOCK_SETTINGS,
    )
    assert set(repartitioned_mixture.shards().collect()) == set(chunks)


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = make_documents(spark, ["w " * 100] * 3, ["a", None, "unlisted"])
    usage_df = mix_sources(docs_df, {"a": 2, None: 1}, MixSettings(volume=0.5)).usage()
    assert {row.source: row.taken for row in usage_df.collect()} == {
        "a": 100,
        None: 50,
        "unlisted": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs_df, [1, -1])


def test_allocates_each_draw_once_across_balanced_shards(spark):
    quotas = {0: 1, 1: 0, 2: 700, 3: 299, 4: 3}
    shards = allocate_to_shards(
        create_small_df(spark, list(quotas.items()), "source_no int, blocks long"),
        77,
        0,
    ).collect()
    allocations = [allocation for shard in shards for allocation in shard.holdings]
    draws = sorted(
        (a.source_no, a.first_draw + n) for a in allocations for n in range(a.blocks)
    )
    assert draws == [
        (source, n) for source, quota in quotas.items() for n in range(quota)
    ]
    assert sorted(shard.shard for shard in shards) == list(range(77))
    assert {
        sum(allocation.blocks for allocation in shard.holdings) for shard in shards
    } == {13, 14}


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, n_trials = [3, 1, 4], 20_000
    sample = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(5).cast("long"), col("id")
    )
    for outcome, frequency in (
        spark.range(n_trials).groupBy(sample.alias("sample")).count().collect()
    ):
        assert sum(outcome) == 5
        assert frequency / n_trials == pytest.approx(
            math.prod(map(math.comb, counts, outcome)) / math.comb(8, 5), abs=0.012
        )


def test_hypergeometric_has_expected_mean_and_stddev_for_large_population(spark):
    params = (lit(size).cast("long") for size in (100_000, 300_000, 200_000))
    samples = np.array(
        spark.range(1000).select(hypergeometric(*params, col("id"))).collect()
    )
    z_scores = (samples - 50_000) / math.sqrt(200_000 * 0.25 * 0.75 * 0.5)
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.1)


def test_handles_edge_case_rows(spark):
    mixture = mix_sources(make_edge_case_documents(spark), [1], MixSettings(volume=9))
    assert [row.taken == 2 * row.size for row in mixture.usage().collect()] == [
        True
    ] * len(EDGE_CASE_ROWS)
    word_counts = Counter(
        word for row in mixture.shards().collect() for word in words_of(row.text)
    )
    assert word_counts == Counter(
        word for _, text, *_ in EDGE_CASE_ROWS * 2 for word in words_of(text)
    )


def test_handles_empty_input(spark):
    mixture = mix_sources(make_documents(spark, []), [1])
    assert mixture.usage().collect() == mixture.shards().collect() == []
