"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text gets one end token, which also
serves as the context for its first word. All training n-grams are counted, without pruning. Tasks
pre-aggregate counts in packed arrays and emit one row of keys per shard: eight bytes per unigram,
whose count must be exact, and four per higher-order n-gram.

A model within the broadcast threshold is broadcast to the executors, so scoring needs no shuffle. A
larger model stays sharded and lookups are routed to its shards. Both strategies give the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from quietbid.llm.batches import (
    LOWERCASE_WORD_TABLE,
    GOLDEN_GAMMA,
    TokenizedBatch,
    ddl_to_arrow_schema,
    distinct,
    configure_arrow_batch_size,
    find_run_starts,
    mix64,
    make_text_udf,
    iter_text_batches,
)
from quietbid.llm.frequency_filter import (
    build_filter_shard,
    count_keys_by_shard,
    dequantise,
    rebase_keys_to_shard,
    lookup_levels,
    truncate_keys,
)
from quietbid.llm.shared_array import SharedArray
from quietbid.scaling.scratch import materialize

_END_TOKEN = np.uint64(1)
_KEYS_PER_FLUSH = 2**20
_KEYS_SCHEMA = "shard int, lower_halves binary, upper_halves binary"
_KEY_COUNTS_SCHEMA = f"{_KEYS_SCHEMA}, counts binary"
_SHARDS_SCHEMA = "shard int, cells binary, tokens binary, token_counts binary, n_cells long, n_distinct long, n_tokens long"
_PROBES_SCHEMA = f"{_KEYS_SCHEMA}, batch long"
_PROBE_RESULTS_SCHEMA = "batch long, shard int, levels binary, token_counts binary"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ModelSettings:
    """Model settings. An n-gram's interpolation weight is at most ``trust``, and half that at context count ``half_trust_count``.

    The remaining weight goes to the next lower order. One task builds a shard per ``shard_text_bytes`` of text.
    """

    order: int = 2
    trust: float = 0.6
    half_trust_count: float = 100.0
    shard_text_bytes: int = 8 * 2**20
    broadcast_bytes: int = 256 * 2**20


DEFAULT_MODEL_SETTINGS = ModelSettings()


class NgramCounts(NamedTuple):
    """A log-frequency Bloom filter, plus exact unigram counts for the baseline model."""

    cells: np.ndarray
    shard_sizes: np.ndarray
    tokens: np.ndarray
    token_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized frequency level of every key and the exact count of each unigram key."""
        unigram_keys = keys[_is_unigram(keys)]
        indices = self.tokens.searchsorted(unigram_keys)
        matches = np.flatnonzero(indices < len(self.tokens))
        matches = matches[self.tokens[indices[matches]] == unigram_keys[matches]]
        exact_counts = np.zeros(len(unigram_keys), np.int64)
        exact_counts[matches] = self.token_counts[indices[matches]]
        return lookup_levels(self.cells, self.shard_sizes, keys), exact_counts


class Ngrams:
    """The n-gram ``keys`` of a batch of texts, grouped by order. ``ends`` holds the index of each n-gram's last token."""

    def __init__(self, texts: Sequence[bytes], order: int, n_shards: int) -> None:
        words = TokenizedBatch(texts, LOWERCASE_WORD_TABLE)
        tokens = np.insert(words.hashes(), words.first[1:], _END_TOKEN)
        self.lengths = words.counts + 1
        self.starts = np.cumsum(self.lengths) - self.lengths
        position = np.arange(len(tokens)) - np.repeat(self.starts, self.lengths)
        self.ends = [
            np.flatnonzero(position >= length - 2) for length in range(1, order + 1)
        ]
        ngram_hashes = tokens
        keys = [mix64(tokens) | np.uint64(1)]
        for ends in self.ends[1:]:
            ngram_hashes = np.roll(ngram_hashes, 1) * GOLDEN_GAMMA + tokens
            keys.append(
                truncate_keys(mix64(ngram_hashes[ends]), n_shards) & ~np.uint64(1)
            )
        self.keys = np.concatenate(keys)

    def per_token(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Scatter per-key values into one token-aligned array per order, with 0 where the context is too short."""
        for ends in self.ends:
            token_values = np.zeros(self.lengths.sum())
            token_values[ends], values = values[: len(ends)], values[len(ends) :]
            yield token_values

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to smoothed probabilities, given the training token count and vocabulary size."""

    settings: ModelSettings
    n_tokens: int
    n_distinct: int

    def scores(
        self,
        ngrams: Ngrams,
        keys: np.ndarray,
        key_indices: np.ndarray,
        lookup_results: Sequence[np.ndarray],
    ) -> dict:
        """Score texts whose n-grams are ``keys[key_indices]``, using the :meth:`NgramCounts.look_up` results for ``keys``."""
        levels, token_counts = lookup_results
        exact_counts = token_counts[
            (np.cumsum(_is_unigram(keys)) - 1)[key_indices[: ngrams.lengths.sum()]]
        ]
        lower_order_counts, *higher_order_counts = ngrams.per_token(
            dequantise(levels)[key_indices]
        )
        probability = self._add_one(lower_order_counts)
        for ends, counts in zip(ngrams.ends[1:], higher_order_counts, strict=True):
            context_counts = np.zeros_like(lower_order_counts)
            context_counts[ends] = lower_order_counts[ends - 1]
            # An n-gram cannot be more frequent than its prefix or suffix. Clipping removes many filter overestimates.
            lower_order_counts = np.minimum(
                counts, np.minimum(context_counts, lower_order_counts)
            )
            weight = self.settings.trust / (
                context_counts + self.settings.half_trust_count
            )
            probability += weight * (lower_order_counts - context_counts * probability)
        return {
            "n_tokens": ngrams.lengths,
            "n_known": ngrams.per_text(np.sign(exact_counts)),
            "base_score": ngrams.per_text(np.log10(self._add_one(exact_counts))),
            "score": ngrams.per_text(np.log10(np.minimum(probability, 1))),
        }

    def _add_one(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.n_tokens + self.n_distinct + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model split into ``n_shards`` shards. ``shards`` is materialized, with one row per non-empty shard."""

    shards: DataFrame
    n_shards: int
    n_cells: int
    smoothing: Smoothing

    @property
    def size_in_bytes(self) -> int:
        return 8 * (self.n_cells + self.n_shards + 2 * self.smoothing.n_distinct)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row of ``docs``.

        ``score`` comes from the n-gram model, and ``base_score`` from exact unigram counts with add-one
        smoothing. Null or empty text is scored as just the end token. Long texts are never truncated,
        duplicate rows are preserved, and empty input returns an empty result.
        """
        texts = docs.select("doc_id", "text")
        can_broadcast = self.size_in_bytes <= self.smoothing.settings.broadcast_bytes
        return (
            self._score_by_broadcast(texts)
            if can_broadcast
            else self._score_by_routing(texts)
        )

    def _score_by_broadcast(self, texts: DataFrame) -> DataFrame:
        n_shards = self.n_shards
        smoothing = self.smoothing
        sizes = np.zeros((2, n_shards), np.int64)
        for shard, *shard_sizes in self.shards.select(
            "shard", "n_cells", "n_distinct"
        ).collect():
            sizes[:, shard] = shard_sizes
        cells = self._broadcast("cells", sizes[0])
        tokens, token_counts = (
            self._broadcast(name, sizes[1]) for name in ("tokens", "token_counts")
        )

        def score_batch(batch: Sequence[bytes]) -> dict:
            ngrams = Ngrams(batch, smoothing.settings.order, n_shards)
            keys, key_indices = np.unique(ngrams.keys, return_inverse=True)
            counts = NgramCounts(
                cells.value, sizes[0], tokens.value, token_counts.value.view(np.int64)
            )
            return smoothing.scores(ngrams, keys, key_indices, counts.look_up(keys))

        return texts.select(
            "doc_id", make_text_udf(score_batch, _SCORES_SCHEMA)("text").alias("of")
        ).select("doc_id", "of.*")

    def _broadcast(self, column: str, sizes: np.ndarray) -> SharedArray:
        """Broadcast a column of all shards as one array. Shards are streamed to the driver to avoid holding a second copy."""

        def fill_buffer(buffer: np.ndarray) -> None:
            shard_views = np.split(buffer, np.cumsum(sizes))
            for shard, packed in self.shards.select("shard", column).toLocalIterator():
                shard_views[shard][:] = np.frombuffer(packed, np.uint64)

        return SharedArray(
            self.shards.sparkSession.sparkContext, sizes.sum(), fill_buffer
        )

    def _score_by_routing(self, texts: DataFrame) -> DataFrame:
        """Score texts in hash-partitioned batches. Each batch sends one probe per shard to look up its distinct keys."""
        n_shards = self.n_shards
        smoothing = self.smoothing
        order = self.smoothing.settings.order
        probes_schema = ddl_to_arrow_schema(_PROBES_SCHEMA)
        results_schema = ddl_to_arrow_schema(_PROBE_RESULTS_SCHEMA)

        def extract_ngrams(batch: pa.Table) -> Ngrams:
            return Ngrams(
                [text for chunk in iter_text_batches(batch["text"]) for text in chunk],
                order,
                n_shards,
            )

        def build_probes(batch: pa.Table) -> pa.Table:
            columns, sizes = _pack_keys(distinct(extract_ngrams(batch).keys), n_shards)
            return pa.table(
                [*columns, pa.repeat(batch["batch"][0], len(sizes))],
                schema=probes_schema,
            )

        def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
            cells = _unpack_values(shard["cells"], np.uint64)
            tokens = _unpack_values(shard["tokens"], np.uint64)
            counts = NgramCounts(
                cells,
                np.array([len(cells)]),
                tokens,
                _unpack_values(shard["token_counts"], np.int64),
            )
            keys, sizes = _unpack_keys(probes, n_shards)
            levels, exact_counts = counts.look_up(keys)
            packed_results = _pack_values(levels, sizes), _pack_values(
                exact_counts, _count_unigrams(keys, sizes)
            )
            return pa.table(
                [probes["batch"], probes["shard"], *packed_results],
                schema=results_schema,
            )

        def score_batch(batch: pa.Table, probe_results: pa.Table) -> pa.Table:
            ngrams = extract_ngrams(batch)
            probe_results = probe_results.sort_by("shard")
            lookup_results = _unpack_values(
                probe_results["levels"], np.uint8
            ), _unpack_values(probe_results["token_counts"], np.int64)
            scores = smoothing.scores(
                ngrams, *np.unique(ngrams.keys, return_inverse=True), lookup_results
            )
            return pa.table(
                {"doc_id": batch["doc_id"], **scores, "copies": batch["copies"]}
            )

        n_batches = _estimate_partition_count(
            texts, smoothing.settings.shard_text_bytes // 4
        )
        batches = texts.groupBy("doc_id", "text").agg(count("*").alias("copies"))
        batches = batches.withColumn(
            "batch", pmod(xxhash64("doc_id", "text"), lit(n_batches))
        )
        probes = batches.groupBy("batch").applyInArrow(build_probes, _PROBES_SCHEMA)
        probe_results = (
            probes.groupBy("shard")
            .cogroup(self.shards.groupBy("shard"))
            .applyInArrow(probe_shard, _PROBE_RESULTS_SCHEMA)
        )
        output_schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}, copies long"
        scored = (
            batches.groupBy("batch")
            .cogroup(probe_results.groupBy("batch"))
            .applyInArrow(score_batch, output_schema)
        )
        return scored.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
            "copies"
        )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> LanguageModel:
    """Train an n-gram model on the ``text`` column of ``docs``. Nulls are treated as empty, and rows are not deduplicated.

    A model trained on empty input has no vocabulary and assigns probability 1 to every text.
    """
    configure_arrow_batch_size(docs.sparkSession)
    n_shards = _estimate_partition_count(docs, settings.shard_text_bytes)
    counts_schema = ddl_to_arrow_schema(_KEY_COUNTS_SCHEMA)
    shards_schema = ddl_to_arrow_schema(_SHARDS_SCHEMA)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = (
            texts for batch in batches for texts in iter_text_batches(batch["text"])
        )
        for key_batch in _rebatch_arrays(
            (Ngrams(texts, settings.order, n_shards).keys for texts in text_batches),
            _KEYS_PER_FLUSH,
        ):
            keys, counts = np.unique(key_batch, return_counts=True)
            columns, sizes = _pack_keys(keys, n_shards)
            yield pa.record_batch(
                [*columns, _pack_values(counts.astype(np.uint32), sizes)], counts_schema
            )

    def build_shard_table(partial_counts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_build_shard(partial_counts, n_shards)], shards_schema
        )

    key_counts = docs.select("text").mapInArrow(count_ngrams, _KEY_COUNTS_SCHEMA)
    shards = materialize(
        key_counts.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard_table, _SHARDS_SCHEMA),
        "ngrams",
    )
    n_cells, n_tokens, n_distinct = (
        shards.agg(*map(F.sum, ("n_cells", "n_tokens", "n_distinct"))).fillna(0).first()
    )
    return LanguageModel(
        shards, n_shards, n_cells, Smoothing(settings, n_tokens, n_distinct)
    )


def _build_shard(partial_counts: pa.Table, n_shards: int) -> dict:
    keys, _ = _unpack_keys(partial_counts, n_shards)
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = find_run_starts(keys)
    keys = keys[run_starts]
    counts = np.add.reduceat(
        _unpack_values(partial_counts["counts"], np.uint32)[order],
        run_starts,
        dtype=np.int64,
    )
    cells = build_filter_shard(keys, counts)
    unigram_mask = _is_unigram(keys)
    return {
        "shard": partial_counts["shard"][0].as_py(),
        "cells": cells.tobytes(),
        "tokens": keys[unigram_mask].tobytes(),
        "token_counts": counts[unigram_mask].tobytes(),
        "n_cells": len(cells),
        "n_distinct": unigram_mask.sum(),
        "n_tokens": counts[unigram_mask].sum(),
    }


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the unigram keys, which have their lowest bit set."""
    return (keys & np.uint64(1)).astype(bool)


def _count_unigrams(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the unigrams in each consecutive segment of ``keys``. Segments must be non-empty."""
    return np.add.reduceat(_is_unigram(keys), np.cumsum(sizes) - sizes, dtype=np.int64)


def _pack_keys(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[list[pa.Array], np.ndarray]:
    """Pack keys into one row per shard and return the columns and per-row key counts. Only unigrams keep their upper 32 bits."""
    shards, sizes = count_keys_by_shard(sorted_keys, n_shards)
    upper = (sorted_keys[_is_unigram(sorted_keys)] >> np.uint64(32)).astype(np.uint32)
    halves = _pack_values(sorted_keys.astype(np.uint32), sizes), _pack_values(
        upper, _count_unigrams(sorted_keys, sizes)
    )
    return [pa.array(shards), *halves], sizes


def _unpack_keys(rows: pa.Table, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows produced by :func:`_pack_keys` and return the keys and per-row key counts."""
    sizes = pc.binary_length(rows["lower_halves"]).to_numpy() // 4
    lower, upper = (
        _unpack_values(rows[name], np.uint32)
        for name in ("lower_halves", "upper_halves")
    )
    keys = rebase_keys_to_shard(
        lower, np.repeat(rows["shard"].to_numpy(), sizes), n_shards
    )
    unigram_mask = _is_unigram(keys)
    keys[unigram_mask] = upper.astype(np.uint64) << np.uint64(32) | lower[unigram_mask]
    return keys, sizes


def _estimate_partition_count(docs: DataFrame, bytes_per_partition: int) -> int:
    # Add a fixed per-row overhead, since rows with empty text still have a cost.
    total_bytes = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[
        0
    ]
    return math.ceil((total_bytes or 1) / bytes_per_partition)


def _rebatch_arrays(
    arrays: Iterator[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    pending = []
    for values in arrays:
        pending.append(values)
        if sum(map(len, pending)) >= target_size:
            yield np.concatenate(pending)
            pending = []
    if pending:
        yield np.concatenate(pending)


def _pack_values(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each consecutive segment of ``values`` into one binary value."""
    offsets = (np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_values(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(
        b"".join(b"".join(chunk.to_pylist()) for chunk in packed.chunks), dtype
    )
