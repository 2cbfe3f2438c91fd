"""A linear-chain conditional random field with the labels 0 and 1 (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Learning rate and moment decay rates of the Adam optimiser.
_RATE = 0.3
_MOMENTUM_DECAY = 0.9
_SCALE_DECAY = 0.99


@dataclass(frozen=True)
class LinearChainCRF:
    """Score a label sequence as ``features @ weights`` for each item labelled 1, plus ``transitions[prev, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def indifferent(cls, num_features: int) -> LinearChainCRF:
        """Return a zero-initialised model, which scores all label sequences equally."""
        return cls(np.zeros(num_features), np.zeros((2, 2)))

    def decode(self, features: np.ndarray) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to label 1."""
        if not len(features):
            return []
        first_emission, *remaining_emissions = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        score_0, score_1 = 0.0, first_emission
        backpointers = []
        for emission in remaining_emissions:
            best_to_0 = max((score_0 + trans_00, 0), (score_1 + trans_10, 1))
            best_to_1 = max((score_0 + trans_01, 0), (score_1 + trans_11, 1))
            score_0 = best_to_0[0]
            score_1 = best_to_1[0] + emission
            backpointers.append((best_to_0[1], best_to_1[1]))
        labels = [int(score_1 >= score_0)]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return P(label 1) per item and expected transition counts using the forward-backward algorithm.

        ``features`` has the axes ``(position, sequence, feature)``.
        """
        emissions = features @ self.weights
        potentials = np.exp(
            np.stack([np.minimum(-emissions, 0), np.minimum(emissions, 0)], axis=-1)
        )
        exp_transitions = np.exp(self.transitions)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for t in range(1, len(features)):
            forward[t] = _normalise_pairs(
                forward[t - 1] @ exp_transitions * potentials[t]
            )
            backward[-t - 1] = _normalise_pairs(
                (backward[-t] * potentials[-t]) @ exp_transitions.T
            )
        prev_scores = forward[:-1].reshape(-1, 2)
        next_scores = (potentials * backward)[1:].reshape(-1, 2)
        norms = ((prev_scores @ exp_transitions) * next_scores).sum(
            axis=-1, keepdims=True
        )
        return _normalise_pairs(forward * backward)[..., 1], exp_transitions * (
            prev_scores.T @ (next_scores / norms)
        )


def _normalise_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])


def fit(
    features: np.ndarray, labels: np.ndarray, l2: float = 0.1, steps: int = 150
) -> LinearChainCRF:
    """Maximise the L2-regularised log-likelihood of ``labels (position, sequence)`` over equal-length sequences."""
    num_features = features.shape[-1]
    observed_counts = np.bincount((2 * labels[:-1] + labels[1:]).ravel(), minlength=4)
    parameters, moment1, moment2 = np.zeros((3, num_features + 4))
    model = LinearChainCRF.indifferent(num_features)
    for step in range(1, steps + 1):
        probs, expected_counts = model.expectations(features)
        data_grad = np.concatenate(
            [
                np.tensordot(labels - probs, features),
                observed_counts - expected_counts.ravel(),
            ]
        )
        gradient = data_grad - l2 * parameters
        moment1 += (1 - _MOMENTUM_DECAY) * (gradient - moment1)
        moment2 += (1 - _SCALE_DECAY) * (gradient**2 - moment2)
        direction = (
            moment1
            / (1 - _MOMENTUM_DECAY**step)
            / (np.sqrt(moment2 / (1 - _SCALE_DECAY**step)) + 1e-8)
        )
        parameters = parameters + _RATE * direction
        model = LinearChainCRF(
            parameters[:num_features], parameters[num_features:].reshape(2, 2)
        )
    return model
