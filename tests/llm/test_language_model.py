"""Tests for the frequency filter's error bounds and for model scores against an exact-count reference."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from quietbid.llm.frequency_filter import (
    build_filter_shard,
    count_keys_by_shard,
    dequantise,
    quantise,
    lookup_levels,
    truncate_keys,
)
from quietbid.llm.language_model import ModelSettings, train_language_model
from tests.llm.corpus import (
    LONG_DOC_WORD_COUNT,
    collect_column_by_doc_id,
    make_documents,
    make_edge_case_documents,
    words_of,
)

END_TOKEN = None
SCORING_STRATEGIES = [
    pytest.param(ModelSettings(), id="broadcast"),
    pytest.param(ModelSettings(broadcast_bytes=0), id="routed"),
]


def make_sentences(count: int, seed: int) -> list[str]:
    """Generate sentences in which each word is followed by one of the next three in a cyclic vocabulary."""
    rng = random.Random(seed)
    step_sequences = (
        [rng.randrange(60), *rng.choices([1, 2, 3], k=rng.randint(0, 60))]
        for _ in range(count)
    )
    return [
        " ".join(f"{rng.choice('wW')}{word_id % 60}" for word_id in np.cumsum(steps))
        for steps in step_sequences
    ]


def compute_reference_scores(
    training_texts: list[str], texts: list[str], settings: ModelSettings
) -> list[tuple]:
    def extract_ngrams(text: str) -> list[list[tuple]]:
        tokens = [END_TOKEN, *words_of(text, folded=True), END_TOKEN]
        return [
            [
                tuple(tokens[end - n : end])
                for n in range(1, min(settings.order, end) + 1)
            ]
            for end in range(2, len(tokens) + 1)
        ]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def estimate_probability(ngrams: list[tuple]) -> float:
        estimate = (counts[ngrams[0]] + 1) / total
        for ngram in ngrams[1:]:
            if context_count := counts[ngram[:-1]]:
                weight = (
                    settings.trust
                    * context_count
                    / (context_count + settings.half_trust_count)
                )
                estimate = (
                    weight * counts[ngram] / context_count + (1 - weight) * estimate
                )
        return estimate

    return [
        (
            len(ngrams_by_token),
            sum(counts[ngrams[0]] > 0 for ngrams in ngrams_by_token),
            pytest.approx(
                sum(
                    math.log10(estimate_probability(ngrams[:1]))
                    for ngrams in ngrams_by_token
                ),
                rel=1e-12,
            ),
            pytest.approx(
                sum(
                    math.log10(estimate_probability(ngrams))
                    for ngrams in ngrams_by_token
                ),
                abs=0.5 + 0.04 * len(ngrams_by_token),
            ),
        )
        for ngrams_by_token in map(extract_ngrams, texts)
    ]


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    cells = build_filter_shard(keys, counts)

    levels, absent_levels = (
        lookup_levels(cells, np.array([len(cells)]), query_keys)
        for query_keys in (keys, absent_keys)
    )

    assert (levels >= quantise(counts)).all()
    assert (levels > quantise(counts)).mean() < 0.015 and (
        absent_levels > 0
    ).mean() < 0.015
    assert dequantise(quantise(counts)) == pytest.approx(counts, rel=0.21)


@pytest.mark.parametrize("shards", [1, 7, 12_500_000])
def test_truncated_keys_keep_their_shard_and_rarely_collide(shards):
    keys = np.append(
        np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64),
        np.uint64([0, 2**64 - 1]),
    )
    truncated_keys = truncate_keys(keys, shards)
    assert np.array_equal(
        count_keys_by_shard(np.sort(truncated_keys), shards),
        count_keys_by_shard(np.sort(keys), shards),
    )
    assert len(np.unique(truncated_keys)) >= len(keys) - 10


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    training_texts = make_sentences(400, 0)
    texts = [*make_sentences(40, 1), "w1 Unknown É w2", ""]
    settings = ModelSettings(order=order, shard_text_bytes=4000)

    def train_and_score(model_settings: ModelSettings) -> list:
        model = train_language_model(
            make_documents(spark, training_texts), model_settings
        )
        return [
            row[1:]
            for row in sorted(model.score(make_documents(spark, texts)).collect())
        ]

    broadcast_scores = train_and_score(settings)
    assert broadcast_scores == compute_reference_scores(training_texts, texts, settings)
    assert broadcast_scores == train_and_score(replace(settings, broadcast_bytes=0))


def test_held_out_text_scores_above_shuffled_text_and_baseline(spark):
    words = " ".join(make_sentences(5, 1)).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    model = train_language_model(make_documents(spark, make_sentences(400, 0)))
    fluent, shuffled = sorted(model.score(make_documents(spark, texts)).collect())
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert (
        fluent.score > fluent.base_score + 0.5 * len(words)
        and shuffled.score < shuffled.base_score
    )


@pytest.mark.parametrize("settings", SCORING_STRATEGIES)
def test_handles_edge_case_rows(spark, settings):
    docs_df = make_edge_case_documents(spark)
    scored_rows = train_language_model(docs_df, settings).score(docs_df).collect()
    assert sorted(row.n_tokens for row in scored_rows) == [1] * 4 + [2] + [61] * 5 + [
        LONG_DOC_WORD_COUNT + 1
    ]
    assert all(
        row.n_known == row.n_tokens and -math.inf < row.score < 0 for row in scored_rows
    )


@pytest.mark.parametrize("settings", SCORING_STRATEGIES)
def test_handles_empty_input(spark, settings):
    model = train_language_model(make_documents(spark, []), settings)
    assert model.score(make_documents(spark, [])).collect() == []
    assert collect_column_by_doc_id(
        model.score(make_documents(spark, ["a b"])), "score"
    ) == [0.0]
