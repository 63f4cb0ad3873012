"""A tree-structured conditional random field (CRF), with exact marginals from sum-product message passing.

Each node has a hidden state. Node features determine the unary potentials, and a shared table holds the pairwise
potentials for parent and child states. Trees are processed in batches, one depth level at a time.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

# A tree holds each node's parent index (-1 for the root; parents precede children) and each node's feature names.
Tree = tuple[Sequence[int], Sequence[Sequence[Hashable]]]


class Forest:
    """A batch of trees as flat arrays. Every node needs a feature; out-of-vocabulary features map to index 0."""

    def __init__(self, trees: Sequence[Tree], vocabulary: Mapping[Hashable, int]):
        parents, depths = [], []
        for tree_parents, _ in trees:
            offset = len(parents)
            for parent in tree_parents:
                parents.append(offset + parent)
                depths.append(0 if parent < 0 else depths[offset + parent] + 1)
        self.parents = np.array(parents)
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )[1:]
        features_by_node = list(chain.from_iterable(features for _, features in trees))
        self.feature_counts = np.fromiter(map(len, features_by_node), np.intp)
        self.features = np.fromiter(
            map(vocabulary.get, chain.from_iterable(features_by_node), repeat(0)),
            np.intp,
        )


@dataclass(frozen=True)
class TreeCrf:
    """A tree CRF with log-potentials ``node_weights[feature, state]`` and ``edge_weights[parent_state, child_state]``."""

    vocabulary: Mapping[Hashable, int]
    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return each node's marginal state probabilities, concatenated in tree order."""
        return self.infer(Forest(trees, self.vocabulary))[0]

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the expected edge count for each pair of states."""
        offsets = np.cumsum(forest.feature_counts) - forest.feature_counts
        inside_scores = np.add.reduceat(self.node_weights[forest.features], offsets)
        potentials = np.exp(self.edge_weights)
        upward = np.empty_like(inside_scores)
        for level in reversed(forest.levels):
            upward[level] = _softmax(inside_scores[level]) @ potentials.T
            np.add.at(inside_scores, forest.parents[level], np.log(upward[level]))

        # Root scores now cover the whole tree. Pass each child its parent's belief, dividing out its own message.
        beliefs = _softmax(inside_scores)
        pair_counts = np.zeros_like(potentials)
        for level in forest.levels:
            downward = beliefs[forest.parents[level]] / upward[level]
            pair_counts += potentials * (downward.T @ beliefs[level])
            beliefs[level] *= downward @ potentials
        return beliefs, pair_counts


def train_tree_crf(
    trees: Sequence[Tree],
    states: Sequence[int],
    n_states: int,
    penalty: float = 0.3,
    steps: int = 120,
) -> TreeCrf:
    """Train with Adam to maximise the L2-regularised likelihood of the true node ``states``, given in tree order."""
    feature_names = dict.fromkeys(
        name
        for _, features in trees
        for node_features in features
        for name in node_features
    )
    vocabulary = {name: index for index, name in enumerate(feature_names, start=1)}
    forest = Forest(trees, vocabulary)
    targets = np.eye(n_states)[states]
    true_pair_counts = sum(
        (targets[forest.parents[level]].T @ targets[level] for level in forest.levels),
        np.zeros(n_states),
    )

    weights, first_moment, second_moment = (
        np.zeros((len(vocabulary) + 1 + n_states, n_states)) for _ in range(3)
    )
    model = TreeCrf(vocabulary, weights[:-n_states], weights[-n_states:])
    for step in range(1, steps + 1):
        beliefs, pair_counts = model.infer(forest)
        errors = np.repeat((beliefs - targets).T, forest.feature_counts, axis=1)
        node_gradient = np.column_stack(
            [
                np.bincount(forest.features, state_errors, len(vocabulary) + 1)
                for state_errors in errors
            ]
        )
        gradient = (
            np.vstack((node_gradient, pair_counts - true_pair_counts))
            + penalty * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        weights -= (
            0.4
            * (1 - step / (steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
