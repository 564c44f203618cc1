"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of its emission and transition scores (Lafferty, McCallum
and Pereira, 2001).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from halfstar.llm.batches import Ragged
from halfstar.llm.training import sigmoid

# During training only, sequences are split into chunks of this length and processed as a batch.
PIECE_LENGTH = 64

_MIN_FEATURE_SCALE = 0.1
_MAX_STEPS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ChainCrf:
    """`weights` map features to the emission score of label 1; `transitions` is a 2x2 matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: Ragged, penalty: float = 1.0
    ) -> "ChainCrf":
        """Fit the model on one row of features per element and one row of labels per sequence.

        The L2 `penalty` applies to weights scaled by each feature's standard deviation.
        """
        scales = np.append(
            1 / np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE), np.ones(4)
        )

        def build_model(params: np.ndarray) -> ChainCrf:
            weights, transitions = np.split(params * scales, [features.shape[1]])
            return cls(weights, transitions.reshape(2, 2))

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_prob, grad = build_model(params).log_likelihood(features, labels)
            return (
                penalty * params @ params / 2 - log_prob,
                penalty * params - scales * grad,
            )

        return build_model(_minimise_bfgs(loss, np.zeros(len(scales))))

    def log_likelihood(
        self, features: np.ndarray, labels: Ragged
    ) -> tuple[float, np.ndarray]:
        """Return the labels' log-likelihood and its gradient w.r.t. the weights and transitions."""
        positions = (
            np.arange(len(features)) - labels.offsets[labels.row_numbers]
        ) % PIECE_LENGTH
        step_indices = [
            np.flatnonzero(positions == step)
            for step in range(positions.max(initial=0) + 1)
        ]
        emissions = features @ self.weights
        potentials = sigmoid(np.column_stack([-emissions, emissions]))
        log_z, marginals, expected_transitions = self._forward_backward(
            potentials, step_indices
        )

        y_true = labels.values
        non_initial_idx = np.flatnonzero(positions)
        observed_transitions = np.bincount(
            2 * y_true[non_initial_idx - 1] + y_true[non_initial_idx], minlength=4
        )
        score = emissions @ y_true - np.logaddexp(0, emissions).sum()
        score += observed_transitions @ self.transitions.ravel()
        return score - log_z, np.append(
            (y_true - marginals) @ features,
            observed_transitions - expected_transitions.ravel(),
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels of each full sequence, breaking ties in favour of label 1."""
        sequences = Ragged(features @ self.weights, offsets).rows()
        labels = [
            label
            for emissions in sequences
            for label in self._viterbi(emissions.tolist())
        ]
        return np.array(labels, np.bool_)

    def _viterbi(self, emissions: list[float]) -> list[bool]:
        if not emissions:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            to_0 = (score_0 + trans_00, score_1 + trans_10)
            to_1 = (score_0 + trans_01, score_1 + trans_11)
            backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
            score_0, score_1 = max(to_0), max(to_1) + emission
        labels = [score_1 >= score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def _forward_backward(
        self, potentials: np.ndarray, step_indices: list[np.ndarray]
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, label 1 marginals and expected transition counts."""
        factors = np.exp(self.transitions)
        forward = potentials.copy()
        scales = np.empty(len(potentials))
        for step, idx in enumerate(step_indices):
            unnormalized = (
                forward[idx] * (forward[idx - 1] @ factors) if step else forward[idx]
            )
            scales[idx] = unnormalized[:, 0] + unnormalized[:, 1]
            forward[idx] = unnormalized / scales[idx, None]
        backward = np.ones_like(forward)
        expected_transitions = np.zeros((2, 2))
        for idx in reversed(step_indices[1:]):
            weighted_backward = potentials[idx] * backward[idx] / scales[idx, None]
            backward[idx - 1] = weighted_backward @ factors.T
            expected_transitions += factors * (forward[idx - 1].T @ weighted_backward)
        return (
            np.log(scales).sum(),
            forward[:, 1] * backward[:, 1],
            expected_transitions,
        )


def _minimise_bfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise `loss` using BFGS with backtracking line search and the step norm clipped to 1."""
    (value, grad), inv_hessian = loss(x), np.eye(len(x))
    for _ in range(_MAX_STEPS):
        step = -inv_hessian @ grad
        step /= max(np.linalg.norm(step), 1)
        while (trial := loss(x + step))[0] > value:
            step /= 2
        improvement = value - trial[0]
        grad_delta = trial[1] - grad
        x, (value, grad) = x + step, trial
        if improvement <= _TOLERANCE * abs(value):
            break
        if (curvature := step @ grad_delta) > 0:
            projection = np.eye(len(x)) - np.outer(step, grad_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return x
