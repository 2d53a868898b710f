"""Hidden Markov model with scaled forward-backward passes over a batch of sequences.

Long sequences are split into segments, each summarized by a small transfer matrix. Chaining these
matrices gives the exact state probabilities at the boundaries, after which segments are processed
in parallel. Neither the probabilities held in memory nor the number of steps in a pass grow with
the longest text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from listinglab.llm.segments import PackedSegments, Segments

# Additive smoothing for expected counts, to avoid zero probabilities.
PSEUDO_COUNT = 0.1
# A high initial self-transition probability separates languages and styles in a few iterations.
INITIAL_PERSISTENCE = 0.9
# Number of state probabilities (symbols x states) that a task holds in memory at once.
BELIEFS_AT_ONCE = 2**21


@dataclass(frozen=True)
class Hmm:
    """HMM parameters: `start[state]`, `transition[state, next]` and `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def near(cls, symbol_counts: np.ndarray, n_states: int, seed: int) -> Hmm:
        """Initialize a model whose emissions are random perturbations of the symbol counts."""
        noise = np.random.default_rng(seed).lognormal(
            size=(len(symbol_counts), n_states)
        )
        emission = (symbol_counts[:, None] + PSEUDO_COUNT) * noise
        transition = (
            INITIAL_PERSISTENCE * np.eye(n_states)
            + (1 - INITIAL_PERSISTENCE) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
        )

    def refitted(self, counts: np.ndarray) -> Hmm:
        """Return the model re-estimated from the summed `expected_counts` (the M-step)."""
        n_states = len(self.start)
        starts, transitions, emissions = np.split(
            counts.reshape(-1, n_states) + PSEUDO_COUNT, [1, 1 + n_states]
        )
        transition_probs = transitions / transitions.sum(axis=1, keepdims=True)
        return Hmm(
            starts[0] / starts.sum(),
            transition_probs,
            emissions / emissions.sum(axis=0),
        )

    @property
    def size(self) -> int:
        return self.start.size + self.transition.size + self.emission.size

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each of the concatenated, non-empty sequences."""
        segments = Segments(symbols, lengths)
        totals = np.zeros(len(lengths))
        priors, _ = self._at_cuts(segments)
        for batch in segments.in_lockstep(self._symbols_at_once):
            _, scale = self._forward(batch, priors[batch.segments])
            per_segment = np.bincount(batch.lane, np.log10(scale))
            np.add.at(totals, segments.sequence[batch.segments], per_segment)
        return totals

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return expected start, transition and emission counts as a flat array (the E-step)."""
        segments = Segments(symbols, lengths)
        counts = np.zeros(self.size)
        priors, suffix_probs = self._at_cuts(segments)
        for batch in segments.in_lockstep(self._symbols_at_once):
            ids = batch.segments
            belief, scale = self._forward(batch, priors[ids])
            transitions = self._backward(
                batch, belief, scale, suffix_probs[ids], segments.closes[ids]
            )
            starts = segments.opens[ids] @ belief[: len(ids)]
            emissions = [
                np.bincount(batch.symbols, weights, len(self.emission))
                for weights in belief.T
            ]
            counts += np.vstack([starts, transitions, np.transpose(emissions)]).ravel()
        return counts

    @property
    def _symbols_at_once(self) -> int:
        return BELIEFS_AT_ONCE // len(self.start)

    def _forward(
        self, batch: PackedSegments, priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state probabilities and P(symbol | earlier symbols) at each step."""
        belief = self.emission.take(batch.symbols, axis=0)
        scale = np.empty((len(batch.symbols), 1))
        ones = np.ones((len(self.start), 1))
        for start, end in batch.steps:
            alpha = belief[start:end]
            alpha *= priors[: end - start]
            alpha /= alpha.dot(ones, out=scale[start:end])
            priors = alpha.dot(self.transition)
        return belief, scale[:, 0]

    def _backward(
        self,
        batch: PackedSegments,
        belief: np.ndarray,
        scale: np.ndarray,
        suffix_probs: np.ndarray,
        is_final: np.ndarray,
    ) -> np.ndarray:
        """Smooth `belief` into posteriors in place and return the expected transition counts."""
        messages = self.emission.take(batch.symbols, axis=0)
        transition_t = self.transition.T.copy()
        messages /= scale[:, None]
        message = suffix_probs / (
            belief[batch.last] * suffix_probs.dot(transition_t)
        ).sum(axis=1, keepdims=True)
        counts = belief[batch.last[~is_final]].T.dot(message[~is_final])
        beta = message.dot(transition_t)
        messages[batch.last] *= beta
        belief[batch.last] *= beta
        for (start, end), (prev_start, _) in pairwise(reversed(batch.steps)):
            prev_step = slice(prev_start, prev_start + end - start)
            message = messages[start:end]
            counts += belief[prev_step].T.dot(message)
            beta = message.dot(transition_t)
            messages[prev_step] *= beta
            belief[prev_step] *= beta
        return counts * self.transition

    def _at_cuts(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages at each segment's boundaries.

        These are the prior over its first state, and the scaled likelihood of the rest of the
        sequence given the next segment's first state.
        """
        priors = np.tile(self.start, (len(segments.sizes), 1))
        suffix_probs, transfers = np.ones_like(priors), {}
        for batch in segments.in_lockstep(self._symbols_at_once, only_cut=True):
            transfers.update(zip(batch.segments.tolist(), self._transfers(batch)))
        boundaries = np.flatnonzero(~segments.closes).tolist()
        for i in boundaries:
            forward = priors[i].dot(transfers[i])
            priors[i + 1] = forward / forward.sum()
        for i in reversed(boundaries):
            backward = transfers[i + 1].dot(suffix_probs[i + 1])
            suffix_probs[i] = backward / backward.sum()
        return priors, suffix_probs

    def _transfers(self, batch: PackedSegments) -> np.ndarray:
        """Return each segment's transfer matrix: scaled P(symbols, next state | first state)."""
        products = np.eye(len(self.start))[:, None, :].repeat(
            len(batch.segments), axis=1
        )
        emission_probs = self.emission.take(batch.symbols, axis=0)
        for start, end in batch.steps:
            active = products[:, : end - start]
            weights = emission_probs[start:end] / active.sum(axis=0).sum(
                axis=1, keepdims=True
            )
            np.matmul(active * weights, self.transition, out=active)
        return products.swapaxes(0, 1)
