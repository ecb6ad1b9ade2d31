"""Substring deduplication of long passages using content-defined chunking.

Chunks are deduplicated by digest: the first occurrence, by ``doc_id`` and position, is the original.
Chunk boundaries rarely align with passage boundaries, so the words around each duplicate chunk are
compared with those around its original. This verifies the match and finds the passage's exact
boundaries. Only digests and word fingerprints are compared, and a passage with n copies takes n comparisons.

This resolves every passage that contains the first occurrence of some chunk. In any other passage,
all chunks may point to shorter excerpts of it, so its sliding windows are deduplicated by their own digests.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    inline,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quietbid.llm.batches import (
    CASE_SENSITIVE_WORD_TABLE,
    TokenizedBatch,
    remove_word_spans,
    concat_ranges,
    make_text_udf,
    iter_text_batches,
)
from quietbid.llm.chunking import MIN_CHUNK_WORDS, split_into_chunks, digests
from quietbid.llm.columns import merge_span_array, make_struct
from quietbid.llm.documents import (
    with_row_key,
    materialize_with_cleanup,
    make_row_key,
    replace_text,
)
from quietbid.scaling.scratch import materialize

MIN_PASSAGE_WORDS = 50

# A digest is treated as a hot key from about this many occurrences, estimated from a sample of the documents.
_COMMON_FROM = 1000
_SAMPLE_SHARE = 0.01
_MOST_COMMON_DIGESTS = 200_000
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_DIGESTS_TYPE = "array<struct<start: int, digest: long>>"


def find_repeats(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Return ``doc_id``, the ``repeated`` and ``removed`` word spans, and the remaining ``text`` for each input row.

    A repeated passage is a run of at least ``min_words`` words that occurs in two documents or twice in
    one, ignoring whitespace. All occurrences are marked as repeated, and all but the first are removed.

    Null and empty texts are unchanged, and texts are searched in full regardless of length. Rows with
    the same id and text are treated as one document: they get the same result and do not count as
    repeats of each other. Null ids sort last. Empty input gives empty output.
    """
    texts = _select_keyed_texts(docs)
    annotated = _annotate_repeats(texts, texts, min_words)
    return annotated.select(
        "key.doc_id", "repeated", "removed", _strip_removed_spans("text").alias("text")
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Return all rows of ``docs`` with their text replaced by the deduplicated text from :func:`find_repeats`."""
    return replace_text(
        _annotate_repeats(with_row_key(docs), _select_keyed_texts(docs), min_words),
        _strip_removed_spans("doc.text"),
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text``. All joins use this same projection so they can reuse one shuffle of the corpus."""
    return docs.select(make_row_key().alias("key"), "text")


def _strip_removed_spans(text_col: str) -> Column:
    return remove_word_spans(col(text_col), col("removed"), CASE_SENSITIVE_WORD_TABLE)


def _annotate_repeats(df: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    regions = materialize_with_cleanup(
        texts.sparkSession,
        "copied-regions",
        lambda: _regions(_find_duplicate_chunks(texts), min_words),
    )
    matched_spans = _passages_to_spans(
        _find_matching_passages(regions.drop("chunks"), texts, min_words)
    )
    window_spans = _passages_to_spans(
        _find_duplicate_windows(
            _find_unresolved_windows(regions, matched_spans, texts, min_words),
            min_words,
        )
    )
    annotated = df.join(
        _merge_spans_by_document(matched_spans.union(window_spans)), "key", "left"
    )
    return annotated.withColumns(
        {
            name: coalesce(name, array().cast(_SPANS_TYPE))
            for name in ("repeated", "removed")
        }
    )


def _regions(duplicate_chunks: DataFrame, min_words: int) -> DataFrame:
    """Group duplicate chunks by document, original and shift into comparison regions, padded on both sides.

    Both ends are rounded outwards to a grid over the original, so even an original with millions of
    partial copies has few distinct regions to look up.
    """
    lower = F.min("start") - min_words + col("shift")
    upper = F.max("start") + MIN_CHUNK_WORDS + min_words + col("shift")
    grid_size = call_function("shiftleft", lit(1), log2(upper - lower).cast("int") - 2)
    start = lower - pmod(lower, grid_size) - col("shift")
    end = upper + pmod(-upper, grid_size) - col("shift")
    chunk_starts = sort_array(collect_set("start")).alias("chunks")
    return duplicate_chunks.groupBy("key", "original", "shift").agg(
        start.alias("start"), end.alias("end"), chunk_starts
    )


def _find_matching_passages(
    regions: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return the passages where words ``start`` to ``end`` of ``key`` match ``original`` at an offset of ``shift``."""

    def make_location(key_col: str, shift: Column | int) -> Column:
        return make_struct(
            key=col(key_col), start=col("start") + shift, end=col("end") + shift
        )

    candidates = _with_fingerprints(regions, texts).withColumn(
        "place", make_location("original", col("shift"))
    )
    original_regions = regions.select(
        inline(array(make_location("original", col("shift"))))
    ).distinct()
    originals = (
        _with_fingerprints(original_regions, texts)
        .select(make_location("key", 0), "prints")
        .toDF("place", "theirs")
    )

    def match_fingerprints(left: pa.Array, right: pa.Array) -> pa.Array:
        runs = [
            _find_matching_runs(a.as_py(), b.as_py(), min_words)
            for a, b in zip(left, right, strict=True)
        ]
        return pa.array(
            runs, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        )

    runs = candidates.join(originals, "place").withColumn(
        "run", explode(arrow_udf(match_fingerprints, _SPANS_TYPE)("prints", "theirs"))
    )
    return runs.selectExpr(
        "key",
        "original",
        "shift",
        "start + run.start AS start",
        "start + run.end AS end",
    )


def _find_duplicate_chunks(texts: DataFrame) -> DataFrame:
    """Return every chunk after the first with its digest, with the ``original`` document and the ``shift`` to it.

    For most digests, one shuffle finds the first occurrence. Hot digests would skew that shuffle, so
    their first occurrence is precomputed and they are salted. Both paths give the same result.
    """
    chunk_udf = make_text_udf(_build_chunk_lists, f"chunks {_DIGESTS_TYPE}")
    chunked_docs = materialize(
        texts.select("key", chunk_udf("text")["chunks"].alias("chunks")), "chunks"
    )
    chunks = chunked_docs.select("key", inline("chunks")).select(
        "digest", struct("key", "start").alias("place")
    )
    hot_candidates = chunks.join(
        broadcast(_find_frequent_digests(chunked_docs)), "digest"
    ).filter("place.key <= seen_in")
    hot_originals = hot_candidates.groupBy("digest").agg(F.min("place").alias("first"))

    salt = when(col("first").isNotNull(), xxhash64("place"))
    first_occurrence = coalesce(
        "first", F.min("place").over(Window.partitionBy("digest", salt))
    )
    duplicates = (
        chunks.join(broadcast(hot_originals), "digest", "left")
        .withColumn("first", first_occurrence)
        .filter("place <> first")
    )
    return duplicates.selectExpr(
        "place.*", "first.key AS original", "first.start - place.start AS shift"
    )


def _find_frequent_digests(chunked_docs: DataFrame) -> DataFrame:
    """Estimate the frequent digests from a document sample. ``seen_in`` is the first sampled document containing each."""
    sampled = chunked_docs.sample(_SAMPLE_SHARE, seed=0).select("key", inline("chunks"))
    digest_counts = sampled.groupBy("digest").agg(
        count("*").alias("times"), F.min("key").alias("seen_in")
    )
    frequent = digest_counts.filter(col("times") >= _COMMON_FROM * _SAMPLE_SHARE)
    return frequent.orderBy(desc("times")).limit(_MOST_COMMON_DIGESTS).drop("times")


def _build_chunk_lists(texts: Sequence[bytes]) -> dict:
    chunks = split_into_chunks(TokenizedBatch(texts, CASE_SENSITIVE_WORD_TABLE))
    return {
        "chunks": _build_digest_lists(
            len(texts), chunks.text_of, chunks.starts, chunks.digests
        )
    }


def _build_digest_lists(
    n_texts: int, text_indices: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> pa.Array:
    entries = pa.StructArray.from_arrays(
        [starts.astype(np.int32), hashes], ["start", "digest"]
    )
    return pa.ListArray.from_arrays(
        text_indices.searchsorted(np.arange(n_texts + 1)), entries
    )


def _find_unresolved_windows(
    regions: DataFrame, matched_spans: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``digest`` and ``place`` of each ``min_words``-word window not yet classified as original or duplicate."""

    def hash_windows(
        all_texts: pa.Array, chunks: pa.Array, duplicate_spans: pa.Array
    ) -> pa.Array:
        results, offset = [], 0
        for batch in iter_text_batches(all_texts):
            rows = slice(offset, offset := offset + len(batch))
            results.append(
                _build_window_lists(
                    TokenizedBatch(batch, CASE_SENSITIVE_WORD_TABLE),
                    chunks[rows],
                    duplicate_spans[rows],
                    min_words,
                )
            )
        return pa.concat_arrays(results)

    chunks = regions.groupBy("key").agg(flatten(collect_list("chunks")).alias("chunks"))
    duplicate_span = when(col("is_copy"), struct("start", "end"))
    duplicate_spans = matched_spans.groupBy("key").agg(
        collect_list(duplicate_span).alias("copies")
    )
    # Shorter windows may not contain a full chunk, so they can also repeat in texts with no duplicate chunks.
    joined = texts.join(
        chunks, "key", "inner" if min_words >= MIN_PASSAGE_WORDS else "left"
    ).join(duplicate_spans, "key", "left")
    windows = joined.select(
        "key",
        inline(arrow_udf(hash_windows, _DIGESTS_TYPE)("text", "chunks", "copies")),
    )
    return windows.select("digest", struct("key", "start").alias("place"))


def _build_window_lists(
    words: TokenizedBatch,
    duplicate_chunks: pa.Array,
    duplicate_spans: pa.Array,
    min_words: int,
) -> pa.Array:
    """Return the start and digest of each text's unresolved windows.

    A window is resolved if it lies inside one of ``duplicate_spans`` or fully determines an original chunk.
    In the latter case, every other occurrence contains the same chunk and has already been compared with it.
    """

    def to_batch_offsets(lists: pa.Array, positions: pa.Array) -> np.ndarray:
        return (
            np.repeat(words.first[:-1], lists.value_lengths().fill_null(0).to_numpy())
            + positions.to_numpy()
        )

    chunks = split_into_chunks(words)
    text_offsets = words.first[chunks.text_of]
    is_original = ~np.isin(
        text_offsets + chunks.starts,
        to_batch_offsets(duplicate_chunks, duplicate_chunks.flatten()),
    )
    span_starts, span_ends = (
        to_batch_offsets(duplicate_spans, positions)
        for positions in duplicate_spans.flatten().flatten()
    )
    first_resolved = np.concatenate(
        [
            (text_offsets + np.maximum(chunks.until - min_words, 0))[is_original],
            span_starts,
        ]
    )
    last_resolved = np.concatenate(
        [(text_offsets + chunks.since)[is_original], span_ends - min_words]
    )
    bounds = first_resolved, np.maximum(last_resolved + 1, first_resolved)
    start_counts, end_counts = (
        np.bincount(bound, minlength=len(words.starts) + 1) for bound in bounds
    )
    starts = np.flatnonzero(
        ((start_counts - end_counts).cumsum()[:-1] == 0)
        & (words.remaining() >= min_words)
    )
    text_indices = words.text_of[starts]
    hashes = digests(words, starts, starts + min_words)
    return _build_digest_lists(
        len(words.counts), text_indices, starts - words.first[text_indices], hashes
    )


def _find_duplicate_windows(windows: DataFrame, min_words: int) -> DataFrame:
    """Return each duplicate window as a passage that points to an earlier occurrence.

    To avoid skew from frequent windows, deduplicate in two stages: within salted groups, then across
    the first occurrences of those groups.
    """
    n_salts = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_spec = Window.partitionBy("digest", pmod(xxhash64("place"), lit(n_salts)))
    merge_spec = Window.partitionBy(
        "digest", when(col("place") != col("first"), xxhash64("place"))
    )
    with_first = windows.withColumn(
        "first", F.min("place").over(salted_spec)
    ).withColumn("first", F.min("first").over(merge_spec))
    duplicates = with_first.filter("place <> first")
    passages = duplicates.selectExpr(
        "place.*", "first.key AS original", "first.start - place.start AS shift"
    )
    return passages.withColumn("end", col("start") + min_words)


def _with_fingerprints(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``prints``: a four-byte fingerprint per word of ``key`` from ``start`` to ``end``, zero-padded outside the text."""

    def fingerprint_regions(
        all_texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        results = []
        for batch in iter_text_batches(all_texts):
            words = TokenizedBatch(batch, CASE_SENSITIVE_WORD_TABLE)
            for fingerprints in np.split(
                words.hashes().astype(np.uint32) | np.uint32(1), words.first[1:]
            )[:-1]:
                spans = zip(
                    starts[len(results)].as_py(),
                    ends[len(results)].as_py(),
                    strict=True,
                )
                results.append(
                    [
                        _slice_with_padding(fingerprints, start, end)
                        for start, end in spans
                    ]
                )
        return pa.array(results, pa.list_(pa.binary()))

    regions_by_doc = regions.groupBy("key").agg(
        collect_list(struct(*regions.drop("key").columns)).alias("regions")
    )
    fingerprints = arrow_udf(fingerprint_regions, "array<binary>")(
        "text", "regions.start", "regions.end"
    )
    joined = texts.join(regions_by_doc, "key").withColumn("prints", fingerprints)
    return joined.select("key", inline(arrays_zip("regions", "prints"))).select(
        "key", "regions.*", "prints"
    )


def _slice_with_padding(fingerprints: np.ndarray, start: int, end: int) -> bytes:
    left_padding = bytes(max(-start, 0) * fingerprints.itemsize)
    return (left_padding + fingerprints[max(start, 0) : end].tobytes()).ljust(
        (end - start) * fingerprints.itemsize, b"\0"
    )


def _find_matching_runs(
    left: bytes, right: bytes, min_words: int
) -> list[tuple[int, int]]:
    left_hashes = np.frombuffer(left, np.uint32)
    right_hashes = np.frombuffer(right, np.uint32)
    breaks = np.concatenate(
        [
            [-1],
            np.flatnonzero((left_hashes != right_hashes) | (left_hashes == 0)),
            [len(left_hashes)],
        ]
    )
    return [
        (breaks[i] + 1, breaks[i + 1])
        for i in np.flatnonzero(np.diff(breaks) > min_words)
    ]


def _passages_to_spans(passages: DataFrame) -> DataFrame:
    """Return the duplicate and original span of each passage, keeping only the longest per document, side and start."""

    def make_span(key_col: str, shift: Column | int, *, is_copy: bool) -> Column:
        return make_struct(
            key=col(key_col),
            start=col("start") + shift,
            end=col("end") + shift,
            is_copy=lit(is_copy),
        )

    span_pair = array(
        make_span("key", 0, is_copy=True),
        make_span("original", col("shift"), is_copy=False),
    )
    return (
        passages.select(inline(span_pair))
        .groupBy("key", "is_copy", "start")
        .agg(F.max("end").alias("end"))
    )


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    span = struct("start", "end")
    spans_by_doc = spans.groupBy("key").agg(
        collect_list(span).alias("repeated"),
        collect_list(when(col("is_copy"), span)).alias("removed"),
    )
    return spans_by_doc.withColumns(
        {name: merge_span_array(col(name)) for name in ("repeated", "removed")}
    )
