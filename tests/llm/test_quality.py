"""Tests for document-level quality rules and host-level filtering."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from quietbid.llm.quality import (
    extract_domain,
    drop_low_quality,
    fit_prior,
    evaluate_quality,
)
from quietbid.sources.tables import create_small_df
from tests.llm.corpus import (
    LONG_DOC_WORD_COUNT,
    collect_column_by_doc_id,
    make_documents,
    collect_rows_by_doc_id,
    make_edge_case_documents,
    make_random_text,
    words_of,
)


def measures(text: str) -> tuple:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "😀", "<#", "\n", "\r\n", "\t", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=length % 60)) for length in range(400)]
    quality_df = evaluate_quality(make_documents(spark, texts)).orderBy("doc_id")
    actual = quality_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert actual == list(map(measures, texts))


def test_rules_fail_only_beyond_thresholds(spark):
    repeated_text = make_random_text(15, "half")
    cases = {
        make_random_text(50, 1): (False, True),
        make_random_text(49, 2): (True, False),
        f"{repeated_text} {make_random_text(30, 3)} {repeated_text}": (False, True),
        f"{repeated_text} {make_random_text(29, 4)} {repeated_text}": (True, False),
        make_random_text(50, 5) + "#" * 15: (False, True),
        make_random_text(50, 6) + "#" * 16: (False, False),
        make_random_text(50, 7) + "\nx" * 4: (False, True),
        make_random_text(50, 8) + "\nx" * 5: (False, False),
    }
    quality_df = evaluate_quality(make_documents(spark, list(cases))).orderBy("doc_id")
    assert quality_df.select("base_failed", "kept").collect() == list(cases.values())


def test_drops_all_pages_of_low_quality_host_unless_sample_is_small(either_spark):
    counts_by_host = {f"site{n}": (18, 2) for n in range(30)} | {
        "spam": (20, 60),
        "small": (1, 2),
        None: (20, 60),
    }
    rows = [
        (text, host)
        for host, (good, bad) in counts_by_host.items()
        for text in [make_random_text(50, 0)] * good + ["x"] * bad
    ]
    docs = make_documents(either_spark, *zip(*rows, strict=True))

    retained_counts = Counter(row.source for row in drop_low_quality(docs).collect())

    assert retained_counts == {
        host: good for host, (good, _) in counts_by_host.items() if host != "spam"
    }


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(2, 200, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    prior = fit_prior(
        create_small_df(
            spark,
            list(zip(doc_counts, failure_counts, strict=True)),
            "documents long, failed long",
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.12)


def test_extracts_domain_from_url(spark):
    urls = make_documents(
        spark, ["https://user@WWW.Example.org:80/a", "not a url", None]
    )
    assert collect_column_by_doc_id(
        urls.withColumn("host", extract_domain(col("text"))), "host"
    ) == ["example.org", None, None]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_rows_by_doc_id(filtered_df) == [
        (4,),
        (5,),
        (5,),
        (6,),
        (6,),
        (None,),
    ]
    assert sorted(row.n_words for row in evaluate_quality(docs).collect()) == [
        0
    ] * 4 + [1] + [60] * 5 + [LONG_DOC_WORD_COUNT]


def test_empty_input(spark):
    assert (
        drop_low_quality(make_documents(spark, [])).collect()
        == evaluate_quality(make_documents(spark, [])).collect()
        == []
    )
