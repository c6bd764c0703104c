"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from typing import NamedTuple

import numpy as np

from snapdelta.llm.adam import Parameters, minimise


class ChainModel(NamedTuple):
    """A CRF with emission score `features @ weights` for label 1 and transition score `transitions[a, b]` from a to b.

    Sequences are batched: `features` has one row per item, and `is_start` marks the first item of each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        # With two labels, only the margin of the best path ending in 1 over the best path ending in 0 is needed.
        margins, margin = [], 0.0
        for score, is_first in zip(
            (features @ self.weights).tolist(), is_start.tolist()
        ):
            margin = (
                score
                if is_first
                else score
                + max(trans_01, margin + trans_11)
                - max(trans_00, margin + trans_10)
            )
            margins.append(margin)

        labels, threshold = [], 0.0
        for margin, is_first in zip(reversed(margins), reversed(is_start.tolist())):
            labels.append(margin > threshold)
            threshold = (
                0.0
                if is_first
                else trans_01 - trans_11 if labels[-1] else trans_00 - trans_10
            )
        return np.array(labels[::-1], bool)

    def expectations(
        self, features: np.ndarray, timesteps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get each item's marginal probability of label 1 and the expected transition counts.

        `timesteps` holds the item indices at each sequence position, starting from the second.
        """
        potentials = np.exp(self.transitions)
        emissions = np.exp(np.clip(features @ self.weights, -30, 30)[:, None] * [0, 1])
        alpha = _normalise_probabilities(emissions)
        beta = np.ones_like(emissions)
        for indices in timesteps:
            alpha[indices] = _normalise_probabilities(
                alpha[indices - 1] @ potentials * emissions[indices]
            )
        counts = np.zeros((2, 2))
        for indices in reversed(timesteps):
            weighted_beta = emissions[indices] * beta[indices]
            prev_beta = weighted_beta @ potentials.T
            beta[indices - 1] = _normalise_probabilities(prev_beta)
            prev_alpha = alpha[indices - 1]
            counts += potentials * (
                (prev_alpha / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)).T
                @ weighted_beta
            )
        return _normalise_probabilities(alpha * beta)[:, 1], counts

    def fitted(
        self,
        features: np.ndarray,
        is_start: np.ndarray,
        labels: np.ndarray,
        l2_reg: float = 0.5,
        num_steps: int = 80,
    ) -> "ChainModel":
        """Return a model fitted to `labels` under a Gaussian prior with precision `l2_reg`, centred on this model."""
        timesteps = indices_by_timestep(is_start)
        non_starts = np.flatnonzero(~is_start)
        observed_counts = np.bincount(
            2 * labels[non_starts - 1] + labels[non_starts], minlength=4
        ).reshape(2, 2)

        def compute_gradient(params: Parameters) -> Parameters:
            model = ChainModel(**params)
            marginals, expected_counts = model.expectations(features, timesteps)
            return {
                "weights": (marginals - labels) @ features
                + l2_reg * (model.weights - self.weights),
                "transitions": expected_counts
                - observed_counts
                + l2_reg * (model.transitions - self.transitions),
            }

        return ChainModel(
            **minimise(self._asdict(), compute_gradient, num_steps, rate=0.2)
        )


def indices_by_timestep(is_start: np.ndarray) -> list[np.ndarray]:
    """Group item indices by position within their sequence, starting from the second position."""
    has_previous = np.append(~is_start, False)
    timesteps, indices = [], np.flatnonzero(is_start)
    while len(indices := indices[has_previous[indices + 1]] + 1):
        timesteps.append(indices)
    return timesteps


def _normalise_probabilities(weights: np.ndarray) -> np.ndarray:
    return weights / (weights[:, :1] + weights[:, 1:])
