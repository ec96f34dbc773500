"""A discrete hidden Markov model with scaled forward-backward recursions and re-estimation.

Sequences are batched in descending order of length, so each time step is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from txflow.llm.batches import lengths_to_offsets

# States are initialised in groups of three with rare transitions between groups. This lets each
# group learn a type of text, while the states within it model word order.
_STATES_PER_GROUP = 3
_CROSS_GROUP_WEIGHT = 0.005

# Additive smoothing for initial-state and transition counts.
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters, stacked in a single ``table`` with one column per state.

    The rows hold the initial state distribution, the state distribution at later positions, the
    transitions from each state, and the emissions of each symbol. Expected counts use the same
    layout, so they can be summed across partitions.
    """

    table: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model with emissions from ``frequencies``, randomly perturbed per state."""
        rng = np.random.default_rng(seed)
        emission = frequencies[:, None] * rng.lognormal(
            0, 1, (len(frequencies), num_states)
        )
        group_ids = np.arange(num_states) // _STATES_PER_GROUP
        emission *= rng.lognormal(0, 1, (len(frequencies), num_states))[:, group_ids]
        transition_weights = rng.dirichlet(np.ones(num_states), num_states)
        transition_weights *= np.where(
            group_ids[:, None] == group_ids, 1, _CROSS_GROUP_WEIGHT
        )
        transition = transition_weights / transition_weights.sum(axis=1)[:, None]
        initial = np.full((2, num_states), 1 / num_states)
        return cls(np.vstack([initial, transition, emission / emission.sum(axis=0)]))

    @classmethod
    def estimated(
        cls, counts: np.ndarray, pseudo_counts: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a model from expected counts.

        Each symbol's pseudo-count is split across states in proportion to their occupancy.
        """
        initial, transition, emission = _split_parameters(counts)
        smoothed = np.vstack([initial, transition]) + _PSEUDO_COUNT
        occupancy = emission.sum(axis=0) + _PSEUDO_COUNT
        emission = emission + np.outer(pseudo_counts, occupancy / occupancy.sum())
        return cls(
            np.vstack(
                [
                    smoothed / smoothed.sum(axis=1)[:, None],
                    emission / emission.sum(axis=0),
                ]
            )
        )

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence, marginalised over all paths."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        totals = np.zeros(len(order))
        for *_, scale in _forward(
            self.table, symbols, starts, lengths, np.zeros_like(order)
        ):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, segment: int
    ) -> tuple[np.ndarray, float]:
        """Return the Baum-Welch expected counts and total log10 likelihood of the sequences.

        Sequences are split into segments of at most ``segment`` symbols. Every symbol is counted;
        only transitions across segment boundaries are omitted.
        """
        table = self.table.astype(np.float32)
        starts, lengths, initial_rows = _split_segments(offsets, segment)
        steps = list(_forward(table, symbols, starts, lengths, initial_rows))
        observations, posteriors, scales = zip(*steps)

        _, transition, emission = _split_parameters(table)
        counts = np.zeros(table.shape)
        initial_counts, transition_counts, emission_counts = _split_parameters(counts)
        beta = np.ones_like(posteriors[0])
        for t in range(len(steps) - 1, 0, -1):
            step_symbols, alpha, scale = steps[t]
            num_active = len(alpha)
            weighted_beta = (
                emission.take(step_symbols, axis=0) * beta[:num_active] / scale[:, None]
            )
            transition_counts += posteriors[t - 1][:num_active].T @ weighted_beta
            alpha *= beta[:num_active]
            beta[:num_active] = weighted_beta @ transition.T
        posteriors[0][:] *= beta

        transition_counts *= transition
        np.add.at(initial_counts, initial_rows, posteriors[0])
        observations = np.concatenate(observations)
        for state, weights in enumerate(
            np.concatenate([gamma.T for gamma in posteriors], axis=1)
        ):
            emission_counts[:, state] = np.bincount(
                observations, weights, len(emission)
            )
        return counts, float(np.log10(np.concatenate(scales)).sum(dtype=np.float64))


def _split_parameters(table: np.ndarray) -> list[np.ndarray]:
    return np.split(table, [2, 2 + table.shape[1]])


def _split_segments(
    offsets: np.ndarray, segment: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segment starts, lengths and continuation flags (1 if mid-sequence), longest first."""
    counts = -(-np.diff(offsets) // segment)
    sequence_ids = np.repeat(np.arange(len(counts)), counts)
    segment_indices = (
        np.arange(len(sequence_ids)) - lengths_to_offsets(counts)[sequence_ids]
    )
    starts = offsets[sequence_ids] + segment_indices * segment
    lengths = np.minimum(offsets[sequence_ids + 1] - starts, segment)
    order = np.argsort(-lengths, kind="stable")
    return starts[order], lengths[order], np.minimum(segment_indices, 1)[order]


def _forward(
    table: np.ndarray,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    initial_rows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(observations, alpha, scale)`` for the sequences still active at each time step.

    ``alpha`` is the state distribution given the symbols so far, and ``scale`` is the probability
    of the current symbol given the preceding ones.
    """
    initial, transition, emission = _split_parameters(table)
    predicted = initial[initial_rows]
    ones = np.ones(len(transition), table.dtype)
    for t, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
    ):
        observations = symbols[starts[:num_active] + t].astype(np.intp)
        alpha = emission.take(observations, axis=0)
        alpha *= predicted[:num_active]
        scale = alpha @ ones
        alpha /= scale[:, None]
        predicted = alpha @ transition
        yield observations, alpha, scale
