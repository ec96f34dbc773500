"""Re-Pair grammar compression (Larsson and Moffat, 2000) for token ids, with random access.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each symbol below
``len(terminals)`` maps to one token id. The rest are nonterminals that expand to a pair of symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txflow.llm.batches import lengths_to_offsets

_MAGIC = b"RPG1"

# A rule costs as much to store as three symbols: its pair and its expansion length.
_MIN_PAIR_COUNT = 4

# Stop once a pass shortens the sequence by less than this fraction.
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol ``sequence`` with its ``rules`` and expansion ``lengths`` in tokens."""

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Compress token ids, replacing all frequent pairs in each pass.

        Where two pairs overlap, the more frequent one takes precedence.
        """
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used).astype(np.uint32)
        sequence = (np.cumsum(is_used) - 1).astype(np.uint32)[ids]
        rules = [np.zeros((0, 2), np.uint32)]
        lengths = np.ones(len(terminals), np.uint32)
        while len(sequence) >= 2 * _MIN_PAIR_COUNT:
            prev_length = len(sequence)
            sequence, pairs = _replace_frequent_pairs(sequence, len(lengths))
            rules.append(pairs)
            lengths = np.concatenate(
                [lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]]
            )
            if prev_length - len(sequence) < _MIN_GAIN * prev_length:
                break
        return cls(terminals, np.concatenate(rules), lengths, sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)`` without expanding symbols outside the range."""
        ids = np.empty(stop - start, np.uint32)
        lengths = self.lengths.astype(np.int64)
        offsets = np.cumsum(lengths[self.sequence]) - start
        first, last = np.searchsorted(offsets, [0, len(ids) - 1], "right")
        symbols = self.sequence[first : last + 1].astype(np.int64)
        offsets = offsets[first : last + 1] - lengths[symbols]
        left_symbols, right_symbols = self.rules.T.astype(np.int64, order="C")
        while len(symbols):
            if offsets.min() < 0 or offsets.max() >= len(ids):
                overlaps = (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[overlaps]
                offsets = offsets[overlaps]
            is_terminal = symbols < len(self.terminals)
            leaves = np.flatnonzero(is_terminal)
            nonterminals = np.flatnonzero(~is_terminal)
            ids[offsets[leaves]] = self.terminals[symbols[leaves]]
            rule_ids = symbols[nonterminals] - len(self.terminals)
            offsets = offsets[nonterminals]
            symbols = np.concatenate([left_symbols[rule_ids], right_symbols[rule_ids]])
            offsets = np.concatenate(
                [offsets, offsets + lengths[symbols[: len(rule_ids)]]]
            )
        return ids

    def to_bytes(self) -> bytes:
        """Serialize as a magic number followed by each array's length and four byte planes.

        All values are little-endian uint32. The high byte planes are nearly constant, so they take
        almost no space after file-level compression.
        """
        arrays = (self.terminals, self.rules.ravel(), self.lengths, self.sequence)
        return _MAGIC + b"".join(
            len(array).to_bytes(4, "little")
            + array.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
            for array in arrays
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        if not data.startswith(_MAGIC):
            raise ValueError("not a stored grammar")
        arrays, offset = [], len(_MAGIC)
        for _ in range(4):
            count = int.from_bytes(data[offset : offset + 4], "little")
            planes = np.frombuffer(data, np.uint8, 4 * count, offset + 4).reshape(
                4, count
            )
            arrays.append(np.stack(planes, axis=1).ravel().view("<u4"))
            offset += 4 + 4 * count
        terminals, rules, lengths, sequence = arrays
        return cls(terminals, rules.reshape(-1, 2), lengths, sequence)


def _replace_frequent_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs with new symbols and return the shortened sequence and new rules."""
    padded_ranks = np.pad(_rank_pairs(sequence, num_symbols), 1)
    ranks = padded_ranks[1:-1]
    positions = np.flatnonzero(
        (ranks > 0) & (ranks >= padded_ranks[:-2]) & (ranks >= padded_ranks[2:])
    )

    # Adjacent positions are selected only in a run of one symbol. Keep every other one.
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    positions = positions[(positions - run_start) & 1 == 0]
    pair_ids = ranks[positions].astype(np.intp)
    is_rule = np.bincount(pair_ids) >= _MIN_PAIR_COUNT
    selected = np.flatnonzero(is_rule[pair_ids])
    positions = positions[selected]
    rule_ids = (np.cumsum(is_rule) - 1)[pair_ids[selected]]

    rule_positions = np.empty(np.count_nonzero(is_rule), np.int64)
    rule_positions[rule_ids] = positions
    rules = np.stack([sequence[rule_positions], sequence[rule_positions + 1]], axis=1)
    sequence[positions] = num_symbols + rule_ids
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence[np.flatnonzero(keep_mask)], rules


def _rank_pairs(sequence: np.ndarray, num_symbols: int) -> np.ndarray:
    """Rank the pair at each position by ascending frequency, using 0 if too rare for a rule."""
    pairs, positions = _sort_pairs(sequence, num_symbols)
    is_frequent = pairs[_MIN_PAIR_COUNT - 1 :] == pairs[: 1 - _MIN_PAIR_COUNT]
    starts, stops = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    counts = stops - starts + _MIN_PAIR_COUNT - 1

    # Break frequency ties with a hash so that repeated passages are segmented consistently.
    pair_ids = np.arange(len(counts))
    ranks = np.empty(len(counts), np.int32)
    ranks[np.argsort(counts << 32 | pair_ids * 0x9E3779B1 & 0xFFFFFFFF)] = pair_ids + 1
    frequent = np.repeat(starts - lengths_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )
    rank_by_position = np.zeros(len(pairs), np.int32)
    rank_by_position[positions[frequent]] = np.repeat(ranks, counts)
    return rank_by_position


def _sort_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all adjacent pairs as sorted integer keys, along with their original positions."""
    keys = np.multiply(sequence[:-1], num_symbols, dtype=np.int64)
    keys += sequence[1:]
    position_bits = len(keys).bit_length()
    if (num_symbols * num_symbols).bit_length() + position_bits > 63:
        positions = np.argsort(keys)
        return keys[positions], positions
    # Pack the position into each key so that a plain sort can replace the much slower argsort.
    keys <<= position_bits
    keys |= np.arange(len(keys))
    keys.sort()
    pairs = keys >> position_bits
    keys &= (1 << position_bits) - 1
    return pairs, keys
