"""Find all word n-grams in a text that also occur in a set of source texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of leading hash bits in the prefilter table, which lets most n-grams skip binary search.
_PREFIX_BITS = 22


class QuoteIndex:
    """An n-gram hash index over sources, each given as a (word hashes, n-gram length) pair."""

    def __init__(self, sources: Iterable[tuple[Sequence[int], int]]) -> None:
        source_ngrams, self._lengths = [], set()
        for word_hashes, length in sources:
            source_ngrams.append(
                np.unique(_ngram_hashes(np.array(word_hashes, np.uint32), length))
            )
            self._lengths.add(length)
        hashes = np.concatenate([np.empty(0, np.uint64), *source_ngrams])
        order = hashes.argsort()
        self._hashes = hashes[order]
        self._sources = np.repeat(
            np.arange(len(source_ngrams), dtype=np.int32), [*map(len, source_ngrams)]
        )[order]
        self._has_prefix = np.zeros(2**_PREFIX_BITS, bool)
        self._has_prefix[_hash_prefixes(hashes)] = True

    def find(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, word offset in that text, source indices) for each matching n-gram.

        There are no false negatives, but matching is by hash, so the caller must verify each match.
        """
        for length in self._lengths:
            hashes = _ngram_hashes(word_hashes, length)
            positions = np.flatnonzero(self._has_prefix[_hash_prefixes(hashes)])
            lows = np.searchsorted(self._hashes, hashes[positions], "left")
            highs = np.searchsorted(self._hashes, hashes[positions], "right")
            text_indices = np.searchsorted(offsets, positions, "right") - 1
            is_match = (lows < highs) & (
                positions + length <= offsets[text_indices + 1]
            )
            candidates = text_indices, positions - offsets[text_indices], lows, highs
            for text_idx, position, low, high in zip(
                *(arr[is_match].tolist() for arr in candidates)
            ):
                yield text_idx, position, self._sources[low:high]


def _ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(min(length, len(word_hashes))):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _hash_prefixes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFIX_BITS)).view(np.int64)
