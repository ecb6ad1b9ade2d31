"""Shingle sets, SuperMinHash signatures (Ertl, 2017), and exact similarity clustering within a task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from quietbid.llm.batches import (
    LOWERCASE_WORD_TABLE,
    GOLDEN_GAMMA,
    TokenizedBatch,
    distinct,
    concat_ranges,
    mix64,
    shingles,
)

_EMPTY_SLOT = np.uint64(2**64 - 1)
# A signature value packs a rank into the high bits and a random fraction into this many low bits.
_FRACTION_BITS = 48


def build_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = TokenizedBatch(texts, LOWERCASE_WORD_TABLE)
    starts, hashes = shingles(words, shingle_words)
    return [
        distinct(hashes[start:end])
        for start, end in pairwise(np.searchsorted(starts, words.first))
    ]


def compute_signatures(sets: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute one signature row per set. Two rows match in a slot with probability equal to their Jaccard similarity.

    Each element has its own random permutation of the slots, generated by an incremental Fisher-Yates
    shuffle. Its candidate value for a slot is the slot's rank in that permutation plus a random fraction,
    and each slot keeps the minimum. All elements advance one rank per iteration. A set stops early
    once all its slots are filled, because a higher rank cannot lower any minimum.
    """
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT)
    sizes = np.array([len(elements) for elements in sets], np.int64)
    states = np.concatenate([np.empty(0, np.uint64), *sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    unfinished = sizes > 0
    permutations = permutation_offsets = None

    for rank in range(n_slots):
        if not len(states):
            break
        states += GOLDEN_GAMMA
        random_bits = mix64(states)
        swap_index = rank + (
            (random_bits.astype(np.uint32).astype(np.int64) * (n_slots - rank)) >> 32
        )
        slot = permutations[permutation_offsets + swap_index] if rank else swap_index
        candidate = np.uint64(rank << _FRACTION_BITS) | (
            random_bits >> np.uint64(64 - _FRACTION_BITS)
        )
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slot, candidate)

        unfinished[unfinished] = signatures[unfinished].max(axis=1) == _EMPTY_SLOT
        is_active = unfinished[set_ids]
        states = states[is_active]
        set_ids = set_ids[is_active]
        swap_index = swap_index[is_active]
        if rank:
            permutation_offsets = permutation_offsets[is_active]
        else:
            # Large sets finish after one iteration, so permutations are stored only for elements of small sets.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(states)
            )
            permutation_offsets = np.arange(len(states)) * n_slots
        permutations[permutation_offsets + swap_index] = permutations[
            permutation_offsets + rank
        ]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots. Slots are salted by position, so different bands get different keys."""
    n_rows, n_slots = signatures.shape
    slot_hashes = mix64(signatures + np.arange(n_slots, dtype=np.uint64) * GOLDEN_GAMMA)
    return (
        slot_hashes.reshape(n_rows, n_bands, n_slots // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def cluster_similar_sets(
    sets: Sequence[np.ndarray], roots: np.ndarray, min_percent: int
) -> np.ndarray:
    """Cluster non-empty sets by Jaccard similarity using union-find, and return each set's lowest root.

    A pair is compared only if it is not already in one cluster and could reach ``min_percent``, given
    how many elements each side shares with any other set. Groups of near-duplicates and groups of
    unrelated sets both cost about one pass.
    """
    sizes = np.array([len(elements) for elements in sets])
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    shared_ids = element_ids[is_shared]
    n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    starts = np.cumsum(n_shared) - n_shared

    def meets_threshold(
        overlap: np.ndarray, current: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (sizes[current] + sizes[others] - overlap)

    roots = roots.copy()
    in_current = np.zeros(len(frequencies), bool)
    candidates = np.flatnonzero(100 * n_shared >= min_percent * sizes)
    for position, current in enumerate(candidates):
        others = candidates[position + 1 :]
        others = others[roots[others] != roots[current]]
        others = others[
            meets_threshold(
                np.minimum(n_shared[current], n_shared[others]), current, others
            )
        ]
        if not len(others):
            continue
        current_ids = shared_ids[starts[current] : starts[current] + n_shared[current]]
        lengths = n_shared[others]
        in_current[current_ids] = True
        in_both = in_current[shared_ids[concat_ranges(starts[others], lengths)]]
        in_current[current_ids] = False
        overlaps = np.add.reduceat(
            in_both, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        roots_to_merge = np.append(
            roots[others[meets_threshold(overlaps, current, others)]], roots[current]
        )
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


def select_rare_prefixes(
    sets: Sequence[np.ndarray], sample: Sequence[np.ndarray], min_percent: int
) -> list[np.ndarray]:
    """Return each set's prefix, rarest in ``sample`` first, long enough that the prefixes of similar sets overlap."""
    sorted_sample = np.sort(np.concatenate([np.empty(0, np.uint64), *sample]))

    def select_prefix(elements: np.ndarray) -> np.ndarray:
        frequency = sorted_sample.searchsorted(
            elements, "right"
        ) - sorted_sample.searchsorted(elements)
        max_unmatched = len(elements) * (100 - min_percent) // 100
        return elements[np.argsort(frequency, kind="stable")[: max_unmatched + 1]]

    return [select_prefix(elements) for elements in sets]
