"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

A node's emission score is the sum of its sparse feature weights for label 1, and zero for label 0. Each edge type
has its own transition matrix for scoring label pairs. Each time step is vectorized across a batch of chains.
"""

from dataclasses import dataclass

import numpy as np

from riglake.llm.arrays import counts_to_offsets, counts_to_group_ids
from riglake.llm.optimize import minimize


class Chains:
    """A flattened batch of chains: feature indices, each node's feature count and incoming edge type, and lengths."""

    def __init__(
        self,
        features: np.ndarray,
        feature_counts: np.ndarray,
        edges: np.ndarray,
        lengths: np.ndarray,
    ):
        self.features = features
        self.nodes = counts_to_group_ids(feature_counts)
        self.edges = edges
        lengths = lengths[lengths > 0]
        self.lasts = counts_to_offsets(lengths)[1:] - 1
        self.chain = counts_to_group_ids(lengths)
        positions = np.arange(len(edges)) - counts_to_offsets(lengths)[self.chain]
        # Group node indices by time step, starting from the second node of each chain.
        self.steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]
        self.inner = np.flatnonzero(positions > 0)


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: Chains,
        labels: np.ndarray,
        features: int,
        num_edge_types: int,
        l2_penalty: float = 0.2,
    ) -> "ChainModel":
        """Fit the model by maximum likelihood with L2 regularization (a Gaussian prior)."""

        def build_model(params: np.ndarray) -> "ChainModel":
            return cls(
                params[:features], params[features:].reshape(num_edge_types, 2, 2)
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(params).loss(chains, labels)
            return (
                loss + l2_penalty * params @ params / 2,
                gradient + l2_penalty * params,
            )

        return build_model(
            minimize(objective, features + 4 * num_edge_types, tolerance=1e-5)
        )

    def decode(self, chains: Chains) -> np.ndarray:
        """Return the most likely labels using the Viterbi algorithm. Ties resolve to label 0."""
        best_scores = self._node_scores(chains)
        backpointers = np.zeros((len(chains.edges), 2), np.intp)
        for nodes in chains.steps:
            path_scores = (
                best_scores[nodes - 1, :, None] + self.transitions[chains.edges[nodes]]
            )
            backpointers[nodes] = path_scores.argmax(axis=1)
            best_scores[nodes] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for nodes in reversed(chains.steps):
            labels[nodes - 1] = backpointers[nodes, labels[nodes]]
        return labels

    def loss(self, chains: Chains, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the labels' negative log-likelihood and its gradient using the forward-backward algorithm."""
        node_scores = self._node_scores(chains)
        edge_scores = self.transitions[chains.edges]
        forward = node_scores.copy()
        backward = np.zeros_like(node_scores)
        for nodes in chains.steps:
            forward[nodes] += np.logaddexp(
                *(forward[nodes - 1, :, None] + edge_scores[nodes]).transpose(1, 0, 2)
            )
        for nodes in reversed(chains.steps):
            suffix_scores = (
                edge_scores[nodes] + (node_scores[nodes] + backward[nodes])[:, None, :]
            )
            backward[nodes - 1] = np.logaddexp(*suffix_scores.transpose(2, 0, 1))
        log_partition = np.logaddexp(*forward[chains.lasts].T)
        backward -= log_partition[chains.chain, None]

        inner = chains.inner
        pair_errors = np.exp(
            forward[inner - 1, :, None]
            + edge_scores[inner]
            + (node_scores + backward)[inner, None, :]
        )
        pair_errors[np.arange(len(inner)), labels[inner - 1], labels[inner]] -= 1
        node_errors = np.exp(forward[:, 1] + backward[:, 1]) - labels
        weight_grad = np.bincount(
            chains.features, node_errors[chains.nodes], len(self.weights)
        )
        transition_grad = np.eye(len(self.transitions))[
            chains.edges[inner]
        ].T @ pair_errors.reshape(-1, 4)
        observed_score = (
            node_scores[:, 1] @ labels
            + edge_scores[inner, labels[inner - 1], labels[inner]].sum()
        )
        return log_partition.sum() - observed_score, np.concatenate(
            [weight_grad, transition_grad.ravel()]
        )

    def _node_scores(self, chains: Chains) -> np.ndarray:
        scores = np.bincount(
            chains.nodes, self.weights[chains.features], len(chains.edges)
        )
        return np.column_stack([np.zeros(len(scores)), scores])
