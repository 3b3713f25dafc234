"""A linear-chain conditional random field (Lafferty et al., 2001) on batches of sequences, in NumPy.

Sequences are concatenated, one row per token. When sorted by descending length, the sequences long enough to have a
given position form a prefix, so each step of a recursion is one vectorised operation and no padding is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from motorlake.llm.adam import Adam
from motorlake.llm.batches import chunk_by_size

BACKGROUND_LABEL = 0
DECODE_BATCH_TOKENS = 2**14


@dataclass(frozen=True)
class Crf:
    """A CRF with feature weights and transition scores. ``BACKGROUND_LABEL`` precedes and follows every sequence.

    Features are passed as one array per template, holding a feature index for each token.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        labels: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
        steps: int = 80,
        l2_penalty: float = 0.3,
    ) -> Self:
        """Maximise the L2-regularised conditional log-likelihood. ``shape`` is ``(n_features, n_labels)``."""
        n_labels = shape[1]
        active_features, dense_features = np.unique(
            np.array(features), return_inverse=True
        )
        model = cls(
            np.zeros((len(active_features), n_labels)), np.zeros((n_labels, n_labels))
        )
        padded = np.append(
            np.insert(labels, np.cumsum(lengths) - lengths, BACKGROUND_LABEL),
            BACKGROUND_LABEL,
        )
        observed_transitions = np.bincount(
            padded[:-1] * n_labels + padded[1:], minlength=n_labels**2
        ).reshape(n_labels, -1)
        learning_rate = np.ones(1)
        optimizer = Adam(
            [model.weights, model.transitions], [learning_rate, learning_rate]
        )
        for learning_rate[0] in np.linspace(0.4, 0.02, steps if len(labels) else 0):
            errors, expected_transitions = model.marginals(
                model.emissions(dense_features), lengths
            )
            errors[np.arange(len(labels)), labels] -= 1
            gradients = [
                sum(
                    np.bincount(ids, error, len(active_features))
                    for ids in dense_features
                )
                for error in errors.T.copy()
            ]
            optimizer.step(
                np.transpose(gradients) + l2_penalty * model.weights,
                expected_transitions
                - observed_transitions
                + l2_penalty * model.transitions,
            )
        weights = np.zeros(shape, np.float32)
        weights[active_features] = model.weights
        return cls(weights, model.transitions)

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the emission score of each label at each token."""
        scores = self.weights.take(features[0], axis=0)
        for ids in features[1:]:
            scores += self.weights.take(ids, axis=0)
        return scores

    def marginals(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label probabilities and expected transition counts using forward-backward."""
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        last_rows = np.cumsum(lengths) - 1
        first_rows, *later_rows = _token_indices_by_position(lengths)
        forward = np.empty_like(exp_emissions)
        backward = np.empty_like(exp_emissions)
        forward[first_rows], backward[last_rows] = (
            _normalise_rows(
                exp_transitions[BACKGROUND_LABEL] * exp_emissions[first_rows]
            ),
            exp_transitions[:, BACKGROUND_LABEL],
        )
        for rows in later_rows:
            forward[rows] = _normalise_rows(
                forward[rows - 1] @ exp_transitions * exp_emissions[rows]
            )
        transition_counts = np.zeros_like(exp_transitions)
        for rows in reversed(later_rows):
            message = _normalise_rows(exp_emissions[rows] * backward[rows])
            backward[rows - 1] = message @ exp_transitions.T
            totals = (forward[rows - 1] * backward[rows - 1]).sum(axis=1, keepdims=True)
            transition_counts += (
                (forward[rows - 1] / totals).T @ message * exp_transitions
            )
        label_probs = _normalise_rows(forward * backward)
        transition_counts[BACKGROUND_LABEL] += label_probs[first_rows].sum(axis=0)
        transition_counts[:, BACKGROUND_LABEL] += label_probs[last_rows].sum(axis=0)
        return label_probs, transition_counts

    def decode(self, features: Sequence[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence. Sequences must be non-empty.

        A path that leaves the background label incurs a transition cost in both directions. If no run of tokens in a
        sequence can offset that cost, the all-background path is provably optimal and Viterbi is skipped.
        """
        labels = np.zeros(lengths.sum(), np.int8)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        for chunk in chunk_by_size(lengths, DECODE_BATCH_TOKENS):
            rows = slice(offsets[chunk.start], offsets[chunk.stop])
            emissions = self.emissions([ids[rows] for ids in features])
            needs_viterbi = self._may_leave_background(emissions, lengths[chunk])
            token_mask = np.repeat(needs_viterbi, lengths[chunk])
            if needs_viterbi.any():
                labels[rows][token_mask] = self.viterbi(
                    emissions[token_mask], lengths[chunk][needs_viterbi]
                )
        return labels

    def viterbi(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the labels on the highest-scoring path through each sequence. Ties resolve to the lower label."""
        first_rows, *later_rows = _token_indices_by_position(lengths)
        scores = emissions.astype(np.float64)
        labels = np.empty(len(emissions), np.int8)
        last_rows = np.cumsum(lengths) - 1
        scores[first_rows] += self.transitions[BACKGROUND_LABEL]
        for rows in later_rows:
            scores[rows] += (scores[rows - 1, :, None] + self.transitions).max(axis=1)
        labels[last_rows] = (
            scores[last_rows] + self.transitions[:, BACKGROUND_LABEL]
        ).argmax(axis=1)
        for rows in reversed(later_rows):
            labels[rows - 1] = (
                scores[rows - 1] + self.transitions.T[labels[rows]]
            ).argmax(axis=1)
        return labels

    def _may_leave_background(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Flag the sequences whose best path may contain a non-background label.

        Each transition score is split between its non-background endpoints, so a run of labels can outscore the
        background only if at least one of its tokens does.
        """
        relative_transitions = (
            self.transitions - self.transitions[BACKGROUND_LABEL, BACKGROUND_LABEL]
        )
        shares = np.where(
            np.arange(len(relative_transitions)) == BACKGROUND_LABEL, 1.0, 0.5
        )
        max_gain = (relative_transitions * shares[:, None]).max(axis=0) + (
            relative_transitions * shares
        ).max(axis=1)
        max_gain[BACKGROUND_LABEL] = 0
        is_candidate = (emissions + max_gain).argmax(axis=1) != BACKGROUND_LABEL
        return np.logical_or.reduceat(is_candidate, np.cumsum(lengths) - lengths)


def _token_indices_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of the tokens at each sequence position."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    return [starts[:count] + position for position, count in enumerate(batch_sizes)]


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
