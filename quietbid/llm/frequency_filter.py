"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores counts of 64-bit keys in about two bytes each.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for every level
up to that one. A lookup probes successive levels until the first miss, so a level is never underestimated
and is overestimated about 1% of the time. Keys are sharded by range so that tasks can
build their shards independently.
"""

from __future__ import annotations

import math

import numpy as np

from quietbid.llm.batches import GOLDEN_GAMMA, mix64

_BITS_PER_INSERTION = 12
# All bits for an insertion fall in one 64-bit cell, so a probe needs a single memory access.
_BITS_SET_PER_KEY = 5

# Levels begin at 1, 2, 3, 4, 6, 8, 11, 16 and so on: two levels per doubling.
_LEVEL_LOWER_BOUNDS = np.unique(np.rint(2 ** (np.arange(124) / 2))).astype(np.int64)
_LEVEL_MIDPOINTS = np.concatenate(
    [
        [0],
        (_LEVEL_LOWER_BOUNDS[:-1] + _LEVEL_LOWER_BOUNDS[1:] - 1) / 2,
        _LEVEL_LOWER_BOUNDS[-1:],
    ]
)
_LEVEL_SALTS = (
    np.arange(1, len(_LEVEL_LOWER_BOUNDS) + 1, dtype=np.uint64) * GOLDEN_GAMMA
)


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, "right")


def dequantise(levels: np.ndarray) -> np.ndarray:
    return _LEVEL_MIDPOINTS[levels]


def count_keys_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the non-empty shards and the number of keys in each."""
    return np.unique(
        _scale_to_range(sorted_keys, n_shards).astype(np.int32), return_counts=True
    )


def rebase_keys_to_shard(
    keys: np.ndarray, shard_ids: np.ndarray, n_shards: int
) -> np.ndarray:
    """Map each key to the smallest key in the given shard that has the same lower 32 bits."""
    upper_bits = (
        (shard_ids.astype(np.uint64) << np.uint64(32)) + np.uint64(n_shards - 1)
    ) // np.uint64(n_shards)
    return upper_bits << np.uint64(32) | keys.astype(np.uint32)


def truncate_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Reduce each key to a value determined by its shard and lower 32 bits, so only four bytes need to be sent.

    In a shard of a million keys, the added collisions are far rarer than the filter's own false positives.
    """
    return rebase_keys_to_shard(keys, _scale_to_range(keys, n_shards), n_shards)


def build_filter_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one filter shard, sized for its distinct ``keys`` and their counts."""
    levels = quantise(counts)
    cells = np.zeros(math.ceil(levels.sum() * _BITS_PER_INSERTION / 64), np.uint64)
    for level, salt in enumerate(_LEVEL_SALTS[: levels.max()]):
        keys = keys[levels > level]
        levels = levels[levels > level]
        hashes = mix64(keys + salt)
        np.bitwise_or.at(
            cells, _scale_to_range(hashes, len(cells)), _make_bit_mask(hashes)
        )
    return cells


def lookup_levels(
    cells: np.ndarray, shard_sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent. ``cells`` holds all shards in order; a shard of size 0 has no keys."""
    shard_ids = _scale_to_range(keys, len(shard_sizes))
    offsets = (np.cumsum(shard_sizes) - shard_sizes)[shard_ids]
    sizes = shard_sizes[shard_ids]
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(sizes)
    for salt in _LEVEL_SALTS:
        if not len(active):
            break
        hashes = mix64(keys[active] + salt)
        mask = _make_bit_mask(hashes)
        active = active[
            cells[offsets[active] + _scale_to_range(hashes, sizes[active])] & mask
            == mask
        ]
        levels[active] += 1
    return levels


def _scale_to_range(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Map hashes to ``[0, size)`` using their upper 32 bits, preserving order."""
    return ((hashes >> np.uint64(32)).view(np.int64) * size) >> 32


def _make_bit_mask(hashes: np.ndarray) -> np.ndarray:
    mask = np.zeros_like(hashes)
    for bit in range(_BITS_SET_PER_KEY):
        mask |= np.uint64(1) << ((hashes >> np.uint64(6 * bit)) & np.uint64(63))
    return mask
