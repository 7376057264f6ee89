"""Word n-gram shingling, MinHash sketches and exact Jaccard similarity."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ambit.llm.batches import lengths_to_offsets, expand_run_indices, to_utf8_buffers

# An odd multiplier for polynomial hashes modulo 2**64, and its modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_SHINGLE_BATCH_SIZE = 4096


class Shingler:
    """Hashes word n-grams for batches of texts, caching the power tables between calls."""

    def __init__(self, n_words: int):
        self._n_words = n_words
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than the shingle length yields a single shingle.
        """
        word_hashes, word_counts = self._word_hashes(*to_utf8_buffers(texts))
        padding = self._n_words - 1
        # Zero-pad between texts so a short text's only shingle does not overlap the next text.
        padded = np.zeros(len(word_hashes) + padding * (len(texts) + 1), np.uint64)
        padded[
            np.arange(len(word_hashes))
            + padding * np.repeat(np.arange(len(texts)), word_counts)
        ] = word_hashes
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self._n_words):
            shingles *= np.uint64(_HASH_BASE)
            shingles += padded[offset : offset + len(shingles)]
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        text_ids, positions = expand_run_indices(shingle_counts)
        hashes = _mix64(
            shingles[lengths_to_offsets(word_counts + padding)[text_ids] + positions]
        ).view(np.int64)
        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
            hashes[start:end].sort()
        is_first = (positions == 0) | (hashes != np.roll(hashes, 1))
        sizes = np.bincount(text_ids[is_first], minlength=len(texts))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes).astype(np.int32), hashes[is_first]
        )

    def _word_hashes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's hash, computed from polynomial prefix sums, and each text's word count."""
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        if len(self._powers) < len(data):
            self._powers = np.full(len(data), _HASH_BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(
                len(data), _HASH_BASE_INVERSE, np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        # Add 1 so zero bytes affect the hash. UTF-8 never contains byte 255, so this cannot overflow.
        np.multiply(self._powers[: len(data)], data + np.uint8(1), out=prefix_sums[1:])
        prefix_sums.cumsum(out=prefix_sums)
        hashes = (prefix_sums[ends + 1] - prefix_sums[starts]) * self._inverse_powers[
            starts
        ]
        return _mix64(hashes), np.diff(starts.searchsorted(offsets))


def compute_minhash_sketches(
    sets: pa.ListArray, n_permutations: int, seed: int
) -> np.ndarray:
    """Return a matrix of 16-bit MinHash values, with one row per set and one column per permutation.

    Two sets match in a column with probability equal to their Jaccard similarity. Empty sets get zeros.
    """
    multipliers = np.random.default_rng(seed).integers(
        2**32, size=n_permutations, dtype=np.uint32
    ) | np.uint32(1)
    hashes = sets.flatten().to_numpy().astype(np.uint32)
    sizes = sets.value_lengths().to_numpy()
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    sketches = np.zeros((len(sets), n_permutations), np.int16)
    sketches[sizes > 0] = np.array(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    ).T
    return sketches


def jaccard_similarities(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise Jaccard similarities between two blocks of sets.

    Intersection sizes are computed by multiplying incidence matrices of the shared shingles.
    """
    hashes = np.concatenate([block.flatten().to_numpy() for block in (left, right)])
    sizes = np.concatenate(
        [block.value_lengths().to_numpy() for block in (left, right)]
    ).astype(np.int64)
    order = hashes.argsort(kind="stable")
    hashes = hashes[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    # The sort is stable, so a shingle is shared if it occurs first in a left set and last in a right set.
    is_shared = (
        (set_ids[is_first] < len(left)) & (set_ids[np.roll(is_first, -1)] >= len(left))
    )[is_first.cumsum() - 1]
    set_ids = set_ids[is_shared]
    columns = is_first[is_shared].cumsum() - 1
    intersection_sizes = np.zeros((len(left), len(right)))
    n_shared = columns.max(initial=-1) + 1
    for start in range(0, n_shared, _SHINGLE_BATCH_SIZE):
        batch = slice(*columns.searchsorted([start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sizes), min(_SHINGLE_BATCH_SIZE, n_shared - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersection_sizes += incidence[: len(left)] @ incidence[len(left) :].T
    return intersection_sizes / (
        np.add.outer(sizes[: len(left)], sizes[len(left) :]) - intersection_sizes
    )


def majority_set(sets: pa.ListArray) -> np.ndarray:
    """Return the shingles found in more than half of the sets. For near-duplicates, this recovers the original."""
    shingles, counts = np.unique(sets.flatten(), return_counts=True)
    return shingles[2 * counts > len(sets)]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so every output bit depends on all input bits."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
