"""A tree-structured conditional random field with exact sum-product inference and maximum likelihood training.

Each node has a table of log potentials indexed by (parent state, node state), computed as the sum of one learned table
per feature. Root nodes have a virtual parent in state 0.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 250
_LEARNING_RATE = 0.2
_L2 = 1.0


class Forest:
    """Trees stored as one array of parent indices. Parents precede their children, and roots have parent -1."""

    def __init__(self, parents: Sequence[int]):
        depths: list[int] = []
        for parent in parents:
            depths.append(0 if parent < 0 else depths[parent] + 1)
        self._parents = np.asarray(parents)
        self._levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def edge_marginals(self, potentials: np.ndarray) -> np.ndarray:
        """Return each node's joint distribution over (parent state, node state). Messages are vectorized per level."""
        node_count, state_count, _ = potentials.shape
        child_messages = np.zeros((node_count + 1, state_count))
        conditionals = np.empty_like(potentials)
        for level in reversed(self._levels):
            scores = potentials[level] + child_messages[level, None, :]
            upward_messages = np.logaddexp.reduce(scores, axis=2)
            conditionals[level] = np.exp(scores - upward_messages[:, :, None])
            np.add.at(child_messages, self._parents[level], upward_messages)

        # The downward message is the parent's belief without this child's message, which is divided out above.
        beliefs = np.zeros((node_count + 1, state_count))
        joint = np.empty_like(potentials)
        beliefs[-1, 0] = 1
        for level in self._levels:
            joint[level] = edge_probs = (
                beliefs[self._parents[level], :, None] * conditionals[level]
            )
            beliefs[level] = edge_probs.sum(axis=1)
        return joint


def merge_parent_indices(trees: Iterable[Sequence[int]]) -> list[int]:
    """Concatenate the zero-based parent indices of several trees, offsetting them into one index space."""
    parents: list[int] = []
    for tree in trees:
        parents += [parent if parent < 0 else parent + len(parents) for parent in tree]
    return parents


@dataclass(frozen=True)
class TreeModel:
    """Holds one table of log potentials per feature. Features not seen in training are ignored."""

    state_count: int
    weights: dict[str, np.ndarray]

    def potential(self, features: Sequence[str]) -> np.ndarray:
        tables = (
            self.weights[feature] for feature in features if feature in self.weights
        )
        return sum(tables, np.zeros((self.state_count, self.state_count)))


def fit_tree_model(
    parents: Sequence[int],
    features: Sequence[tuple[str, ...]],
    states: Sequence[int],
    state_count: int,
) -> TreeModel:
    """Maximize the likelihood of a forest's states with Adam. The gradient is observed minus expected edge counts."""
    feature_sets = {
        feature_set: idx for idx, feature_set in enumerate(sorted(set(features)))
    }
    feature_names = sorted(
        {name for feature_set in feature_sets for name in feature_set}
    )
    design_matrix = np.array(
        [
            [name in feature_set for name in feature_names]
            for feature_set in map(set, feature_sets)
        ],
        np.float64,
    )
    feature_set_idx = np.array([feature_sets[feature_set] for feature_set in features])
    forest = Forest(parents)
    shape = (state_count, state_count)
    observed = np.zeros((len(parents), *shape))
    observed[
        np.arange(len(parents)), np.append(states, 0)[list(parents)], list(states)
    ] = 1

    # The extra last row is shared across parent states, so what is learned for one generalizes to the others.
    parameters, first_moment, second_moment = np.zeros(
        (3, len(feature_names), state_count + 1, state_count)
    )
    for step in range(1, _NUM_ITERATIONS + 1):
        potentials = np.tensordot(
            design_matrix, parameters[:, :-1] + parameters[:, -1:], 1
        )
        residuals = (
            observed - forest.edge_marginals(potentials[feature_set_idx])
        ).reshape(len(parents), -1)
        edge_gradient = (
            np.array([np.bincount(feature_set_idx, column) for column in residuals.T])
            @ design_matrix
        ).T.reshape(-1, *shape)
        gradient = (
            np.concatenate(
                [edge_gradient, edge_gradient.sum(axis=1, keepdims=True)], axis=1
            )
            - _L2 * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-6)
        )
        parameters += _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction
    return TreeModel(
        state_count, dict(zip(feature_names, parameters[:, :-1] + parameters[:, -1:]))
    )
