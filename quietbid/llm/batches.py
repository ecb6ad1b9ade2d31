"""Vectorized tokenization and hashing of text batches within a task, avoiding per-word Python loops."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, size, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Process texts in slices of about this size so the arrays fit in the CPU cache.
SLICE_BYTES = 2**20
_BYTES_PER_ROW = 256
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)


def build_translation_table(separators: bytes, *, fold_case: bool) -> bytes:
    """Build a translation table that maps ``separators`` to spaces and optionally lowercases ASCII letters."""
    upper = string.ascii_uppercase.encode() if fold_case else b""
    return bytes.maketrans(separators + upper, b" " * len(separators) + upper.lower())


CASE_SENSITIVE_WORD_TABLE = build_translation_table(
    string.whitespace.encode(), fold_case=False
)
LOWERCASE_WORD_TABLE = build_translation_table(
    string.whitespace.encode(), fold_case=True
)
LOWERCASE_TERM_TABLE = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), fold_case=True
)


class TokenizedBatch:
    """UTF-8 texts split into words, indexed across the batch. Text ``i`` spans words ``first[i]:first[i + 1]``.

    ``content`` holds the translated, space-padded texts; ``starts`` and ``ends`` are byte offsets into it.
    """

    def __init__(self, texts: Sequence[bytes], table: bytes) -> None:
        self.content = b" ".join([b"", *texts, b" " * 8]).translate(table)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_word = np.frombuffer(self.content, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes if set. Reads 8-byte chunks."""
        chunks = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=(1,))
        lengths = (self.ends - self.starts).clip(0, stem_bytes)

        def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
                + bytes_left.astype(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
        )
        return hashes

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return self.first[1:][self.text_of] - np.arange(len(self.starts))

    def byte_span(self, text: int, first_word: int, end_word: int) -> tuple[int, int]:
        """Return the start and end byte offsets of a non-empty word range, relative to its text."""
        text_offset = self.text_starts[text]
        word_offset = self.first[text]
        return int(self.starts[word_offset + first_word] - text_offset), int(
            self.ends[word_offset + end_word - 1] - text_offset
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers where each input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def iter_ngram_hashes(
    hashes: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``n`` from 1 to ``max_n`` with the hashes of the n-grams starting at each word."""
    ngram_hashes = hashes
    for n in range(1, max_n + 1):
        yield n, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + hashes[n:]


def shingles(words: TokenizedBatch, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each ``shingle_size``-word shingle. A shorter, non-empty text is one shingle."""
    remaining = words.remaining()
    starts = np.flatnonzero(
        remaining >= np.minimum(words.counts, shingle_size)[words.text_of]
    )
    lengths = np.minimum(remaining[starts], shingle_size)
    hashes = np.empty(len(starts), np.uint64)
    for n, ngram_hashes in iter_ngram_hashes(words.hashes(), shingle_size):
        mask = lengths == n
        hashes[mask] = ngram_hashes[starts[mask]]
    return starts, hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def merge_spans(spans: Sequence[Sequence[int]]) -> list[list[int]]:
    """Sort half-open spans and merge those that are adjacent or overlapping."""
    merged: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def remove_word_spans_from_bytes(
    text: bytes, spans: Sequence[Sequence[int]], table: bytes
) -> bytes:
    """Remove already merged word spans from ``text``, preserving the bytes on either side of each span."""
    words = TokenizedBatch([text], table)
    boundaries = [
        0,
        *(offset for span in spans for offset in words.byte_span(0, *span)),
        len(text),
    ]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )


def iter_text_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield texts in order as batches of UTF-8 bytes. Nulls become empty, and no text is split across batches."""
    texts = texts.cast(pa.large_binary())
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield [text or b"" for text in texts[start:end].to_pylist()]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a batch size.

    By default a batch can reach 64 MiB, and the JVM and the Python worker each hold multiple copies.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 8 * SLICE_BYTES)


def ddl_to_arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))


def make_text_udf(
    batch_fn: Callable[[list[bytes]], Mapping[str, Sequence]], fields: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps each text to a struct of ``fields`` by calling ``batch_fn`` on each batch."""
    configure_arrow_batch_size(SparkSession.active())
    schema = ddl_to_arrow_schema(fields)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            pa.RecordBatch.from_pydict(batch_fn(batch), schema)
            for batch in iter_text_batches(texts)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(process_texts, StructType.fromDDL(fields))


def remove_word_spans(text: Column, spans: Column, table: bytes) -> Column:
    """Remove the already merged word ``spans`` from ``text``. Texts without spans are not sent to Python."""

    def remove_from_text(
        content: bytes | None, text_spans: list[dict] | None
    ) -> bytes | None:
        return content and remove_word_spans_from_bytes(
            content, [(span["start"], span["end"]) for span in text_spans], table
        )

    def remove_from_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts.to_pylist(), batch_spans.to_pylist()),
            pa.binary(),
        )

    affected_text = when(size(spans) > 0, text.cast("binary"))
    return coalesce(
        arrow_udf(remove_from_batch, "binary")(affected_text, spans).cast("string"),
        text,
    )
