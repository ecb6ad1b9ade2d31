"""Content-defined chunking of text using a Gear rolling hash.

A boundary is placed after each word that has the minimum Gear hash in any 12-word sliding window. Unlike the
usual bit mask test, this bounds the distance between boundaries without forcing any at fixed offsets. A chunk
extends from one boundary to the first boundary at least 18 words later, since shorter phrases recur by chance
in a large corpus. Every boundary starts a chunk, so chunks overlap and are independent of earlier chunks:
a 50-word passage contains the same complete chunk wherever it is inserted. Whitespace runs are collapsed
to a single space before hashing, so this also holds regardless of spacing.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quietbid.llm.batches import GOLDEN_GAMMA, TokenizedBatch, find_run_starts, mix64

GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)
# A byte no longer affects the hash after this many shifts.
_GEAR_BYTES = 16
WINDOW_WORDS = 12
MIN_CHUNK_WORDS = 18


class Chunks(NamedTuple):
    """Parallel arrays of each chunk's text index, starting word offset within that text, and digest.

    The words from ``since`` to ``until`` determine both boundaries, so any text containing them produces the chunk.
    """

    text_of: np.ndarray
    starts: np.ndarray
    digests: np.ndarray
    since: np.ndarray
    until: np.ndarray


def compute_gear_hashes(content: bytes) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, vectorized by window doubling."""
    hashes = GEAR_TABLE.take(np.frombuffer(content, np.uint8))
    for step in _window_doubling_steps(_GEAR_BYTES):
        hashes[step:] += hashes[:-step] << np.uint16(step)
    return hashes


def split_into_chunks(batch: TokenizedBatch) -> Chunks:
    boundaries, context_starts, context_ends = _find_chunk_boundaries(batch)
    end_indices = boundaries.searchsorted(boundaries + MIN_CHUNK_WORDS)
    start_indices = np.flatnonzero(end_indices < len(boundaries))
    start_indices = start_indices[
        batch.text_of[boundaries[start_indices]]
        == batch.text_of[boundaries[end_indices[start_indices]]]
    ]
    end_indices = end_indices[start_indices]
    starts = boundaries[start_indices] + 1
    ends = boundaries[end_indices] + 1
    text_indices = batch.text_of[starts]
    offsets = batch.first[text_indices]
    return Chunks(
        text_indices,
        starts - offsets,
        digests(batch, starts, ends),
        context_starts[start_indices] - offsets,
        context_ends[end_indices] - offsets,
    )


def digests(batch: TokenizedBatch, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word range from prefix sums, rescaled to be independent of its position."""
    powers = np.full(len(batch.starts), GOLDEN_GAMMA).cumprod()
    inverse_powers = np.full(
        len(batch.starts), pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.insert((batch.hashes() * powers).cumsum(), 0, 0)
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _find_chunk_boundaries(
    batch: TokenizedBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index of the word before each boundary, and the start and end of the boundary's context.

    The context starts at the first word hashed by the last window that selects the boundary, and ends where
    the first such window ends. Windows whose hashes would depend on an adjacent text are excluded.
    """
    content, starts, ends = _normalize_whitespace(batch)
    window_minima = compute_gear_hashes(content)[ends - 1].astype(
        np.int64
    ) << 31 | np.arange(len(ends))
    for step in _window_doubling_steps(WINDOW_WORDS):
        window_minima[:-step] = np.minimum(window_minima[:-step], window_minima[step:])
    has_full_context = ends - starts[batch.first[batch.text_of]] >= _GEAR_BYTES - 1
    windows = np.flatnonzero(has_full_context & (batch.remaining() >= WINDOW_WORDS))
    min_indices = window_minima[windows] & (2**31 - 1)
    run_starts = find_run_starts(min_indices)
    run_ends = run_starts + np.diff(run_starts, append=len(min_indices)) - 1
    context_starts = (
        starts.searchsorted(ends[windows[run_ends]] - (_GEAR_BYTES - 1), "right") - 1
    )
    return min_indices[run_starts], context_starts, windows[run_starts] + WINDOW_WORDS


def _normalize_whitespace(
    batch: TokenizedBatch,
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the content with exactly one space before each word, and the words' new start and end offsets."""
    content = np.frombuffer(batch.content, np.uint8)
    keep_mask = content != ord(" ")
    keep_mask[batch.starts - 1] = True
    lengths = batch.ends - batch.starts
    ends = np.cumsum(lengths + 1)
    return content[keep_mask].tobytes(), ends - lengths, ends


def _window_doubling_steps(width: int) -> list[int]:
    """Return the increments that grow a window from 1 to ``width``, at most doubling it each time."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
