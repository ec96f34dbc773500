"""Shingle sets and parity sketches for near-duplicate detection.

In a parity sketch, each shingle toggles the bit indexed by its hash. Shared shingles cancel out, so
the Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
difference. Sparse sketches have one bit per 64-bit hash and are split into blocks to generate join
keys. Dense sketches are reduced to a few bits per shingle for fast comparison.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import xxhash

# Maximum set size in each band. Each band is about 1.5 times as wide as the previous one.
BAND_UPPER_BOUNDS = tuple(
    accumulate(range(52), lambda bound, _: bound * 3 // 2 + 1, initial=1)
)

# Extra blocks beyond the pigeonhole minimum, so that frequent block keys can be dropped.
_EXTRA_BLOCK_RATIO = 0.25

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent is from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit hashes. A text shorter than ``words`` is one shingle."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        num_shingles = max(len(words) - self.words, 0) + 1
        shingle_hashes = word_hashes[:num_shingles]
        for offset in range(1, min(self.words, len(words))):
            shingle_hashes = (
                shingle_hashes * _ODD_MULTIPLIER
                + word_hashes[offset : offset + num_shingles]
            )
        sorted_hashes = np.sort(
            (shingle_hashes ^ shingle_hashes >> 32) * _ODD_MULTIPLIER
        )
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def blocks(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(band, spare, block_keys)`` for each size band that could contain a match.

        Two sets are joined in the smaller set's band. If they differ in at most d shingles, they
        differ in at most d blocks, so they share one of their first d + 1 blocks under any global
        ordering. The last ``spare`` blocks in that ordering can therefore be dropped (prefix
        filtering). Empty blocks always come last. A block's key is the XOR of its set bit positions
        and a salt derived from its index and band.
        """
        size, percent = len(shingles), self.percent
        if not size:
            return
        prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(shingles))
        min_band = bisect_left(BAND_UPPER_BOUNDS, -(-size * percent // 100))
        for band in range(min_band, bisect_left(BAND_UPPER_BOUNDS, size) + 1):
            upper_bound = BAND_UPPER_BOUNDS[band]
            num_blocks = (
                int(
                    (upper_bound * (100 - percent) // percent + 1)
                    * (1 + _EXTRA_BLOCK_RATIO)
                )
                + 1
            )
            max_match_size = (
                size * 100 // percent if size <= upper_bound else upper_bound
            )
            prefix_length = self.max_difference(size + max_match_size) + 1

            block_ids = np.arange(num_blocks, dtype=np.uint64)
            bounds = np.append(
                shingles.searchsorted(block_ids * np.uint64(2**64 // num_blocks)), size
            )
            salts = (block_ids << 6 | band) * _ODD_MULTIPLIER
            keys = prefix_xor[bounds[1:]] ^ prefix_xor[bounds[:-1]] ^ salts
            is_nonempty = bounds[1:] > bounds[:-1]
            num_keys = max(np.count_nonzero(is_nonempty), prefix_length)
            yield band, num_keys - prefix_length, np.append(
                keys[is_nonempty], keys[~is_nonempty]
            )[:num_keys]

    def max_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the largest symmetric difference at which two sets of this total size match."""
        return total_size * (100 - self.percent) // (100 + self.percent)


class SketchedSets:
    """A group of shingle sets for pairwise comparison.

    Most pairs are pruned by the Hamming distance of their dense sketches. The remaining candidates
    are verified exactly.
    """

    def __init__(self, texts: Iterable[bytes], config: SimilarityConfig) -> None:
        self._limit = config.max_difference
        self._sets = list(map(config.shingles, texts))
        self._sizes = np.array(list(map(len, self._sets)))
        num_bits = 64 * (self._limit(2 * int(self._sizes.max())) // 4 + 1)
        self._sketches = np.stack(
            [dense_sketch(shingles, num_bits) for shingles in self._sets]
        )

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield ``(lower_index, higher_index, jaccard)`` for each matching pair of sets."""
        for i in range(len(self._sets)):
            for j in self._close(i, np.arange(i)):
                if jaccard := self._verified(i, j):
                    yield int(j), i, jaccard

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Merge the component labels of matching sets, skipping pairs that share a label."""
        labels = labels.copy()
        for i in range(len(self._sets)):
            candidates = self._close(i, np.flatnonzero(labels[:i] != labels[i]))
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if self._verified(i, j):
                    labels[labels == labels[i]] = labels[j]
                    candidates = candidates[labels[candidates] != labels[i]]
        return labels

    def _close(self, i: int, candidates: np.ndarray) -> np.ndarray:
        differing_bits = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[i]
        )
        max_distances = self._limit(self._sizes[candidates] + self._sizes[i])
        return candidates[differing_bits.sum(axis=1, dtype=int) <= max_distances]

    def _verified(self, i: int, j: int) -> float | None:
        """Return the exact Jaccard similarity of two sets, or None if it is below the threshold."""
        difference = len(np.setxor1d(self._sets[i], self._sets[j], assume_unique=True))
        total_size = int(self._sizes[i] + self._sizes[j])
        is_match = difference <= self._limit(total_size)
        return (
            (total_size - difference) / (total_size + difference) if is_match else None
        )


def dense_sketch(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Build a parity sketch of ``num_bits`` bits, which must be a multiple of 64."""
    bucket_counts = np.bincount(
        (shingles % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(bucket_counts & 1).view(np.uint64)
