"""Test chunking against the rolling hash definition and repeated spans against a brute-force window index."""

import random
from collections import defaultdict
from itertools import count, islice

import numpy as np
import pytest

from quietbid.llm.batches import CASE_SENSITIVE_WORD_TABLE, TokenizedBatch, merge_spans
from quietbid.llm.chunking import (
    GEAR_TABLE,
    WINDOW_WORDS,
    split_into_chunks,
    compute_gear_hashes,
)
from quietbid.llm.substrings import find_repeats, remove_repeats
from tests.llm.corpus import (
    collect_column_by_doc_id,
    make_documents,
    make_random_words,
    collect_rows_by_doc_id,
    make_edge_case_documents,
    make_random_text,
    words_of,
)


def digests(*texts: str) -> list[set[int]]:
    chunks = split_into_chunks(
        TokenizedBatch([text.encode() for text in texts], CASE_SENSITIVE_WORD_TABLE)
    )
    return [set(chunks.digests[chunks.text_of == i]) for i in range(len(texts))]


def compute_reference_spans(texts: list[str]) -> list[tuple]:
    window_index = defaultdict(list)
    repeated = defaultdict(list)
    removed = defaultdict(list)
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - 49):
            window_index[tuple(words[start : start + 50])].append((doc_id, start))
    for matches in (matches for matches in window_index.values() if len(matches) > 1):
        for spans, occurrences in ((repeated, matches), (removed, matches[1:])):
            for doc_id, start in occurrences:
                spans[doc_id].append((start, start + 50))
    merged = (
        [list(map(tuple, merge_spans(spans[doc_id]))) for doc_id in range(len(texts))]
        for spans in (repeated, removed)
    )
    return list(zip(range(len(texts)), *merged, strict=True))


def test_vectorized_hash_matches_rolling_hash():
    content = make_random_text(40, 0).encode()
    expected = [0]
    for byte in content:
        expected.append(((expected[-1] << 1) + int(GEAR_TABLE[byte])) % 2**16)
    assert compute_gear_hashes(content).tolist() == expected[1:]


def test_insertion_changes_only_nearby_chunks():
    words = make_random_words(3000, 0)
    original, shifted = digests(
        " ".join(words), " ".join([*words[:1500], "inserted", *words[1500:]])
    )
    assert len(original) > 3000 / WINDOW_WORDS and 0 < len(original - shifted) <= 8


def test_fifty_word_passage_contains_full_chunk_even_with_single_letter_words():
    rng = random.Random(0)
    for trial in range(500):
        passage = (
            " ".join(rng.choices("abcdefgh", k=50))
            if trial % 2
            else make_random_text(50, trial)
        )
        texts = (
            f"{make_random_text(rng.randrange(30), seed)} {passage} {make_random_text(trial % 5, seed)}"
            for seed in "ab"
        )
        assert set.intersection(*digests(*texts))


def test_chunks_are_independent_of_other_texts_in_batch():
    texts = [make_random_text(length, length) for length in np.arange(40).tolist()]
    assert digests(*texts) == [digests(text)[0] for text in texts]


@pytest.mark.parametrize("common_from", [10, 10**6])
def test_repeated_spans_match_brute_force_reference(spark, monkeypatch, common_from):
    monkeypatch.setattr("quietbid.llm.substrings._SAMPLE_SHARE", 0.5)
    monkeypatch.setattr("quietbid.llm.substrings._COMMON_FROM", common_from)
    rng = random.Random(0)
    passages = [
        make_random_text(length, length) for length in (20, 49, 50, 51, 80, 300)
    ]
    parts = (
        f"{make_random_text(rng.randrange(1, 40), ('own', i))} {rng.choice(passages)}"
        for i in count()
    )
    texts = [rng.choice(" \n").join(islice(parts, doc_id % 4)) for doc_id in range(80)]
    texts += [
        texts[3],
        "same " * 200,
        f"{make_random_text(7, 'line')}\n" * 30,
        make_random_text(500, "clean"),
    ]
    repeats_df = find_repeats(make_documents(spark, texts))
    assert sorted(repeats_df.drop("text").collect()) == compute_reference_spans(texts)


def test_earlier_excerpts_do_not_mask_repeated_passage(spark):
    texts = []
    for i in range(30):
        words = make_random_words(52 + i // 2, ("quoted", i))
        excerpts = [words[:49], words[-49:]] if i % 2 else [words[:49]]
        texts += [" ".join(excerpt) for excerpt in excerpts]
        texts += [
            f"{make_random_text(copy_index, (i, copy_index))} {' '.join(words)}"
            for copy_index in range(2 + i % 12)
        ]
    rng = random.Random(0)
    source_words = make_random_words(400, "source")
    for length in range(20, 90):
        texts.append(
            " ".join(
                word
                for start in rng.choices(range(350), k=3)
                for word in source_words[start : start + length]
            )
        )
    repeats_df = find_repeats(make_documents(spark, texts))
    assert sorted(repeats_df.drop("text").collect()) == compute_reference_spans(texts)


def test_low_min_words_removes_repeats_shorter_than_a_chunk(spark):
    texts = [
        f"a {make_random_text(10, 0)}",
        None,
        f"b {make_random_text(10, 0)} c",
        make_random_text(9, 0),
    ]
    assert collect_column_by_doc_id(
        remove_repeats(make_documents(spark, texts), min_words=10), "text"
    ) == [texts[0], None, "b  c", texts[3]]


def test_whitespace_does_not_affect_chunks_or_spans(spark):
    passages = [make_random_words(51, ("spaced", i)) for i in range(60)]
    single_spaced = [" ".join(words) for words in passages]
    padded = [
        separator + separator.join(words)
        for words, separator in zip(
            passages, ["\r\n    ", "  ", "\r\n\t"] * 20, strict=True
        )
    ]
    repeats_df = find_repeats(make_documents(spark, single_spaced + padded))
    assert sorted(repeats_df.drop("text").collect()) == compute_reference_spans(
        single_spaced + padded
    )
    assert digests(*padded) == digests(*single_spaced)


def test_remove_repeats_keeps_only_first_occurrence(spark):
    passage = make_random_text(50, 0)
    texts = [f"First:\n{passage}", f"Später\t{passage}\nEnde", passage]
    assert collect_column_by_doc_id(
        remove_repeats(make_documents(spark, texts)), "text"
    ) == [texts[0], "Später\t\nEnde", ""]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_rows_by_doc_id(
        cleaned_df, "text", "n_chars"
    ) == collect_rows_by_doc_id(docs, "text", "n_chars")


def test_empty_input(spark):
    assert find_repeats(make_documents(spark, [])).collect() == []
