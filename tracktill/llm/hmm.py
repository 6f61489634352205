"""Batched forward-backward algorithm for a hidden Markov model (HMM).

Each time step is vectorised across sequences. Very long sequences are split into segments that are
processed in parallel. The boundary conditions of each segment are precomputed from the segments'
transfer matrices, so the results are exactly those of the unsplit sequence.
"""

import dataclasses
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tracktill.llm.arrays import lengths_to_offsets, owners, chunk_slices

# Batch size in symbols. Training uses four bytes per state for each symbol.
SYMBOLS_AT_ONCE = 1 << 20

# A transfer matrix costs one recursion per state, so splitting only pays off with many segments.
LONGEST_UNCUT = 1 << 15
PIECE_SYMBOLS = 1 << 10


class PackedBatch(NamedTuple):
    """A batch of segments, sorted by descending length and packed in time-major order."""

    pieces: np.ndarray
    symbols: np.ndarray
    lanes: np.ndarray
    steps: list[slice]
    lasts: np.ndarray


class SequenceSegments(NamedTuple):
    """Each segment's ``sequence`` index, initial state distribution (``entering``) and relative
    likelihood of the rest of the sequence given the state just after the segment (``beyond``).
    """

    offsets: np.ndarray
    sequence: np.ndarray
    entering: np.ndarray
    beyond: np.ndarray


def _iter_packed_batches(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[PackedBatch]:
    """Yield packed batches of segments of similar length. Segments must be non-empty."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    for chunk in chunk_slices(lengths[longest_first], SYMBOLS_AT_ONCE):
        indices = longest_first[chunk]
        active_counts = np.searchsorted(
            -lengths[indices], -np.arange(lengths[indices[0]])
        )
        bounds = lengths_to_offsets(active_counts)
        step = owners(bounds)
        lanes = np.arange(len(step)) - bounds[step]
        steps = list(itertools.starmap(slice, itertools.pairwise(bounds.tolist())))
        last_idx = bounds[lengths[indices] - 1] + np.arange(len(indices))
        yield PackedBatch(
            indices, symbols[offsets[indices][lanes] + step], lanes, steps, last_idx
        )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclasses.dataclass(frozen=True)
class Hmm:
    """An HMM with strictly positive parameters.

    They are indexed as ``start[state]``, ``transition[state, next]`` and
    ``emission[symbol, state]``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def _transfers(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each segment's transfer matrix, up to a scale factor.

        Entry (i, j) is the probability of emitting the segment and then moving to state j, given
        initial state i.
        """
        transfers = np.empty((len(offsets) - 1, *self.transition.shape))
        for batch in _iter_packed_batches(symbols, offsets):
            products = np.tile(np.eye(len(self.start)), (len(batch.pieces), 1, 1))
            for step in batch.steps:
                active = products[: step.stop - step.start]
                active[:] = (
                    active * self.emission[batch.symbols[step], None] @ self.transition
                )
                active /= active.sum(axis=(1, 2), keepdims=True)
            transfers[batch.pieces] = products
        return transfers

    def _pieces(self, symbols: np.ndarray, offsets: np.ndarray) -> SequenceSegments:
        long_ids = np.flatnonzero(np.diff(offsets) > LONGEST_UNCUT)
        split_points = [
            np.arange(offsets[i], offsets[i + 1], PIECE_SYMBOLS) for i in long_ids
        ]
        bounds = np.unique(np.concatenate([offsets, *split_points]))
        first_segments = np.searchsorted(bounds, offsets)
        start_probs = np.tile(self.start, (len(bounds) - 1, 1))
        suffix_probs = np.ones_like(start_probs)
        for first, stop in zip(first_segments[long_ids], first_segments[long_ids + 1]):
            transfers = self._transfers(symbols, bounds[first : stop + 1])
            for seg in range(first + 1, stop):
                start_probs[seg] = _normalise(
                    start_probs[seg - 1] @ transfers[seg - 1 - first]
                )
            for seg in reversed(range(first + 1, stop)):
                suffix_probs[seg - 1] = _normalise(
                    transfers[seg - first] @ suffix_probs[seg]
                )
        return SequenceSegments(
            bounds, owners(first_segments), start_probs, suffix_probs
        )

    def _forward(
        self, batch: PackedBatch, segments: SequenceSegments
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each time step's slice, normalised forward probabilities and scale factors."""
        ones = np.ones((len(self.start), 1), self.start.dtype)
        predicted = segments.entering[batch.pieces]
        for step in batch.steps:
            alpha = self.emission.take(batch.symbols[step], axis=0)
            alpha *= predicted[: len(alpha)]
            scale = alpha.dot(ones)
            alpha /= scale
            yield step, alpha, scale
            predicted = alpha.dot(self.transition)

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        segments = self._pieces(symbols, offsets)
        totals = np.zeros(len(segments.sequence))
        for batch in _iter_packed_batches(symbols, segments.offsets):
            scales = np.empty((len(batch.symbols), 1))
            for step, _, scale in self._forward(batch, segments):
                scales[step] = scale
            totals[batch.pieces] = np.bincount(batch.lanes, np.log10(scales.ravel()))
        return np.bincount(segments.sequence, totals)

    def _posteriors(
        self, batch: PackedBatch, segments: SequenceSegments
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior state probabilities and the expected transition counts."""
        probs = np.empty((len(batch.symbols), len(self.start)), self.start.dtype)
        for step, alpha, _ in self._forward(batch, segments):
            probs[step] = alpha

        transition_t = self.transition.T.copy()
        suffix_probs = segments.beyond[batch.pieces]
        last_alpha = probs[batch.lasts]
        last_beta = suffix_probs @ transition_t
        last_alpha /= (last_alpha * last_beta).sum(axis=1, keepdims=True)
        probs[batch.lasts] = last_alpha * last_beta
        has_next = (np.diff(segments.sequence, append=-1) == 0)[batch.pieces]
        transition_weights = (last_alpha[has_next].T @ suffix_probs[has_next]).astype(
            np.float64
        )

        for later, earlier in itertools.pairwise(reversed(batch.steps)):
            prev_probs = probs[earlier.start : earlier.start + later.stop - later.start]
            posterior_ratio = probs[later] / prev_probs.dot(self.transition)
            transition_weights += prev_probs.T.dot(posterior_ratio)
            prev_probs *= posterior_ratio.dot(transition_t)
        return probs, transition_weights * self.transition

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Baum-Welch start, transition and emission counts in :meth:`stacked` layout."""
        hmm_f32 = Hmm(
            *(param.astype(np.float32) for param in dataclasses.astuple(self))
        )
        segments = hmm_f32._pieces(symbols, offsets)
        counts = np.zeros_like(self.stacked())
        starts, transitions, emissions = unstack_parameters(counts)
        is_first = np.diff(segments.sequence, prepend=-1) > 0
        for batch in _iter_packed_batches(symbols, segments.offsets):
            posteriors, batch_transitions = hmm_f32._posteriors(batch, segments)
            starts += posteriors[batch.steps[0]][is_first[batch.pieces]].sum(axis=0)
            transitions += batch_transitions
            # Accumulate emission counts in chunks that fit in the CPU cache.
            for first in range(0, len(posteriors), 1 << 16):
                rows = slice(first, first + (1 << 16))
                observed = batch.symbols[rows].astype(np.int64)
                by_state = [
                    np.bincount(observed, p, len(emissions)) for p in posteriors[rows].T
                ]
                emissions += np.array(by_state).T
        return counts

    def stacked(self) -> np.ndarray:
        return np.vstack([self.start, self.transition, self.emission])


def unstack_parameters(
    stacked: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_states = stacked.shape[1]
    return stacked[0], stacked[1 : n_states + 1], stacked[n_states + 1 :]


def reestimate_hmm(counts: np.ndarray, emission_prior: np.ndarray) -> Hmm:
    """Re-estimate the HMM from expected counts (the M-step).

    Starts and transitions use add-one smoothing; emissions are smoothed with ``emission_prior``.
    """
    starts, transitions, emissions = unstack_parameters(counts)
    emissions = emissions + emission_prior[:, None]
    return Hmm(
        _normalise(starts + 1),
        _normalise(transitions + 1),
        emissions / emissions.sum(axis=0),
    )
