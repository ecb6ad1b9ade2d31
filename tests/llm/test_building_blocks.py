"""Tests for the shared column expressions and array helpers against plain Python equivalents."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from quietbid.llm import batches
from quietbid.llm.columns import merge_span_array, prefix_scan, words
from quietbid.llm.shared_array import SharedArray
from quietbid.sources.tables import create_small_df
from tests.llm.corpus import words_of

TEXTS_STRATEGY = st.lists(st.text("aAb\x00é😀 \n\x1c\xa0", max_size=40), max_size=6)


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(database=None, deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, length):
    _, hashes = batches.shingles(
        batches.TokenizedBatch(
            [text.encode() for text in texts], batches.LOWERCASE_WORD_TABLE
        ),
        length,
    )
    tokenized = [words_of(text, folded=True) for text in texts]
    shingles = [
        tuple(tokens[i : i + length])
        for tokens in tokenized
        if tokens
        for i in range(max(len(tokens) - length, 0) + 1)
    ]
    assert (
        len(set(zip(hashes, shingles, strict=True)))
        == len(set(hashes))
        == len(set(shingles))
    )


def test_batching_preserves_whole_texts_and_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    text_batches = list(
        batches.iter_text_batches(pa.array(["a" * 5000, None, "é", "b" * 900, ""]))
    )
    assert len(text_batches) > 1
    assert sum(text_batches, []) == [b"a" * 5000, b"", "é".encode(), b"b" * 900, b""]


def test_prefix_scan_computes_running_totals_for_any_length(spark):
    arrays = [list(range(1, length + 1)) for length in range(20)]
    arrays_df = create_small_df(
        spark, [(values,) for values in arrays], "values array<int>"
    )
    assert [
        row[0] for row in arrays_df.select(prefix_scan(col("values"))).collect()
    ] == [list(accumulate(values)) for values in arrays]


def test_merges_adjacent_overlapping_and_nested_spans(spark):
    spans = [(20, 21), (0, 5), (5, 7), (1, 2), (8, 15), (9, 16), (0, 5)]
    spans_df = create_small_df(
        spark, [(spans,), ([],)], "spans array<struct<start: int, end: int>>"
    )
    assert spans_df.select(merge_span_array(col("spans"))).collect() == [
        ([(0, 7), (8, 16), (20, 21)],),
        ([],),
    ]
    assert batches.merge_spans(spans) == [[0, 7], [8, 16], [20, 21]]


def test_splits_words_on_ascii_whitespace_only(spark):
    text = "\t a\x0bb\xa0c\x1cd\r\n😀 "
    assert spark.range(1).select(words(lit(text))).first()[0] == [
        "a",
        "b\xa0c\x1cd",
        "😀",
    ]


def test_workers_read_shared_array_without_copying(spark):
    shared = SharedArray(spark.sparkContext, 100_000, lambda array: array.fill(3))

    def inspect_array(_) -> tuple:
        return (
            int(np.sum(shared.value)),
            shared.value.flags.aligned,
            shared.value.flags.writeable,
        )

    assert spark.sparkContext.parallelize([0], 1).map(inspect_array).collect() == [
        (300_000, True, False)
    ]
