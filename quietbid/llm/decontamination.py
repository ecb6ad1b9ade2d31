"""Detect benchmark contamination in training text, and remove the matching passages or documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. The hashes of all word
windows (n-grams) in the benchmark are broadcast. Every document window is looked up in this index, and
each hit is verified against the actual words to rule out hash collisions. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quietbid.llm.batches import (
    LOWERCASE_TERM_TABLE,
    TokenizedBatch,
    remove_word_spans,
    iter_ngram_hashes,
    merge_spans,
    shingles,
    make_text_udf,
)
from quietbid.llm.columns import (
    merge_span_array,
    make_struct,
    text_or_empty,
    total_span_length,
)
from quietbid.llm.documents import replace_text
from quietbid.scaling.scratch import materialize

_HITS_SCHEMA = (
    "n_words long, spans array<struct<start: int, end: int>>, item_ids array<string>"
)
# A lookup table on the leading hash bits rejects most windows without a binary search.
_PREFILTER_BITS = 23


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if at least ``min_hit_percent`` of its words fall within benchmark windows.

    A benchmark with more than ``broadcast_bytes`` of text is split into partitions of about that size, each
    requiring one pass over the corpus. A partition's index is about five times the size of its text.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    broadcast_bytes: int = 16 * 2**20


DEFAULT_RULE = ContaminationRule()


class BenchmarkIndex(NamedTuple):
    """Benchmark windows sorted by hash. Each is ``content[start:end]`` and belongs to ``item_ids[item]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    screen: np.ndarray
    lengths: frozenset[int]
    content: bytes
    item_ids: Sequence[str | None]

    def suspects(self, window_hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the window hashes that are present in the index."""
        candidates = np.flatnonzero(self.screen[_leading_bits(window_hashes)])
        positions = np.searchsorted(self.hashes, window_hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        return candidates[self.hashes[positions] == window_hashes[candidates]]

    def items_with(self, window_hash: np.uint64, window: bytes) -> set[str | None]:
        """Return the IDs of the items that contain the exact word sequence in ``window``."""
        query_words = window.split()
        candidates = range(
            self.hashes.searchsorted(window_hash),
            self.hashes.searchsorted(window_hash, "right"),
        )
        matches = (
            i
            for i in candidates
            if self.content[self.starts[i] : self.ends[i]].split() == query_words
        )
        return {self.item_ids[self.items[i]] for i in matches}


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. An item shorter than the window size forms a single window,
    and an item with no words is ignored. ``spans`` are word index ranges; ``item_ids`` are distinct, sorted,
    non-null strings. Null or empty texts have no words and are not contaminated. Long texts are never
    truncated, duplicate rows are kept, and an empty benchmark produces no hits.
    """
    annotated_df = _annotate_contamination(
        docs.select("doc_id", "text"), benchmark, rule
    )
    return annotated_df.select(
        "doc.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    return (
        _annotate_contamination(docs, benchmark, rule)
        .filter(~col("contaminated"))
        .select("doc.*")
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Remove every word covered by a benchmark window, keeping all rows of ``docs``. Null texts stay null."""
    return replace_text(
        _annotate_contamination(docs, benchmark, rule),
        remove_word_spans(col("doc.text"), col("spans"), LOWERCASE_TERM_TABLE),
    )


def build_benchmark_index(
    item_ids: Sequence[str | None], texts: Sequence[bytes], window_words: int
) -> BenchmarkIndex:
    batch = TokenizedBatch(texts, LOWERCASE_TERM_TABLE)
    window_starts, hashes = shingles(batch, window_words)
    order = np.argsort(hashes)
    window_starts, hashes = window_starts[order], hashes[order]
    item_indices = batch.text_of[window_starts]
    lengths = np.minimum(batch.counts[item_indices], window_words)
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[_leading_bits(hashes)] = True
    locations = (
        values.astype(np.int32)
        for values in (
            batch.starts[window_starts],
            batch.ends[window_starts + lengths - 1],
            item_indices,
        )
    )
    return BenchmarkIndex(
        hashes,
        *locations,
        prefilter,
        frozenset(np.unique(lengths).tolist()),
        batch.content,
        item_ids,
    )


def match_windows(texts: Sequence[bytes], index: BenchmarkIndex) -> dict[str, Sequence]:
    """Return each text's word count, the word ranges that match benchmark windows, and the matching item IDs."""
    batch = TokenizedBatch(texts, LOWERCASE_TERM_TABLE)
    remaining = batch.remaining()
    spans = defaultdict(list)
    item_ids = defaultdict(set)
    match_cache = {}
    for length, window_hashes in iter_ngram_hashes(
        batch.hashes(), max(index.lengths, default=0)
    ):
        if length not in index.lengths:
            continue
        candidates = index.suspects(window_hashes)
        for word_idx in candidates[remaining[candidates] >= length].tolist():
            window = batch.content[
                batch.starts[word_idx] : batch.ends[word_idx + length - 1]
            ]
            if window not in match_cache:
                match_cache[window] = index.items_with(window_hashes[word_idx], window)
            if match_cache[window]:
                text_idx = int(batch.text_of[word_idx])
                start = word_idx - int(batch.first[text_idx])
                spans[text_idx].append((start, start + length))
                item_ids[text_idx] |= match_cache[window]
    return {
        "n_words": batch.counts,
        "spans": [
            list(map(tuple, merge_spans(spans[text_idx])))
            for text_idx in range(len(texts))
        ],
        "item_ids": [
            list(item_ids[text_idx] - {None}) for text_idx in range(len(texts))
        ],
    }


def _annotate_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    hits_by_partition = _iter_hits_by_partition(col("doc.text"), benchmark, rule)
    df = docs.select(struct("*").alias("doc")).withColumn(
        "hits", next(hits_by_partition)
    )
    for partition_hits in hits_by_partition:
        merged_hits = make_struct(
            n_words=col("hits.n_words"),
            spans=merge_span_array(concat("hits.spans", "more.spans")),
            item_ids=array_union("hits.item_ids", "more.item_ids"),
        )
        df = (
            materialize(df, "benchmark-pass")
            .withColumn("more", partition_hits)
            .select("doc", merged_hits.alias("hits"))
        )
    df = df.select("doc", "hits.*").withColumn("n_hit", total_span_length(col("spans")))
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= rule.min_hit_percent * col("n_words")
    )
    return df.withColumns(
        {"item_ids": sort_array("item_ids"), "contaminated": is_contaminated}
    )


def _iter_hits_by_partition(
    text: Column, benchmark: DataFrame, rule: ContaminationRule
) -> Iterator[Column]:
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.length("text"))).first()[0] or 1
    n_partitions = math.ceil(total_bytes / rule.broadcast_bytes)
    for partition_id in range(n_partitions):
        yield _find_hits(
            text,
            items_df.filter(
                pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition_id
            ),
            rule,
        )


def _find_hits(text: Column, items_df: DataFrame, rule: ContaminationRule) -> Column:
    items_table = items_df.toArrow()
    index = build_benchmark_index(
        items_table["item_id"].to_pylist(),
        items_table["text"].to_pylist(),
        rule.window_words,
    )
    broadcast_index = items_df.sparkSession.sparkContext.broadcast(tuple(index))
    return make_text_udf(
        lambda texts: match_windows(texts, BenchmarkIndex(*broadcast_index.value)),
        _HITS_SCHEMA,
    )(text)


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
