"""A factorisation machine for binary classification (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from setsearch.llm.arrays import lengths_to_offsets, owners, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """Non-empty feature vectors in CSR format. Row i spans ``offsets[i]:offsets[i + 1]`` of the other two arrays."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[indices], self.values[indices]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad on the logistic loss with an L2 ``penalty``, run for ``steps`` mini-batches."""

    rank: int = 8
    steps: int = 600
    batch_size: int = 48
    learning_rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 0


class FactorisationMachine:
    """Second-order factorisation machine.

    logit(x) = bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j, where v_i is column i of ``factors``.
    """

    def __init__(self, features: int, rank: int):
        self.bias = 0.0
        self.weights = np.zeros(features)
        self.factors = np.zeros((rank, features))

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        features: int,
        training: TrainingConfig,
    ) -> FactorisationMachine:
        """Train on labels in [0, 1]. Unseen features keep zero parameters; empty input gives an all-zero model."""
        model = cls(features, training.rank)
        rng = np.random.default_rng(training.seed)
        if len(labels) == 0:
            return model
        seen_features = np.flatnonzero(np.bincount(rows.columns))
        model.factors[:, seen_features] = rng.normal(
            0, 0.01, (training.rank, len(seen_features))
        )
        model.bias = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )

        # Initialise the AdaGrad accumulators above zero so that a word seen only once does not take a full step.
        accumulators = np.full((1 + training.rank, features), 1e-4)
        bias_accumulator = 1e-4
        epochs = -(-training.steps * training.batch_size // len(labels))
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
        for batch in order[: training.steps * training.batch_size].reshape(
            training.steps, -1
        ):
            bias_gradient, columns, gradients = model._gradients(
                rows.take(batch), labels[batch]
            )
            gradients += training.penalty * np.vstack(
                [model.weights[columns], model.factors[:, columns]]
            )
            accumulators[:, columns] += gradients**2
            updates = (
                training.learning_rate * gradients / np.sqrt(accumulators[:, columns])
            )
            model.weights[columns] -= updates[0]
            model.factors[:, columns] -= updates[1:]
            bias_accumulator += bias_gradient**2
            model.bias -= (
                training.learning_rate * bias_gradient / np.sqrt(bias_accumulator)
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows)[0])

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and its factor sums, sum_i v_i x_i.

        Runs in time linear in the row length, using the identity
        sum_{i<j} <v_i, v_j> x_i x_j = (||sum_i v_i x_i||^2 - sum_i ||v_i x_i||^2) / 2.
        """
        starts = rows.offsets[:-1]
        factor_sums = np.zeros((len(self.factors), len(rows.offsets) - 1))
        feature_terms = self.weights[rows.columns] * rows.values
        for dim, factor in enumerate(self.factors):
            terms = factor[rows.columns] * rows.values
            factor_sums[dim] = np.add.reduceat(terms, starts)
            feature_terms -= terms**2 / 2
        return (
            self.bias
            + np.add.reduceat(feature_terms, starts)
            + (factor_sums**2).sum(axis=0) / 2,
            factor_sums,
        )

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the bias gradient, the active columns, and the weight and factor gradients for those columns."""
        logits, factor_sums = self.logits(rows)
        errors = (_sigmoid(logits) - labels) / len(labels)
        row_indices = owners(np.diff(rows.offsets))
        columns, column_indices = np.unique(rows.columns, return_inverse=True)
        entry_grads = errors[row_indices] * rows.values
        factor_grads = np.array(
            [
                np.bincount(column_indices, entry_grads * sums[row_indices])
                for sums in factor_sums
            ]
        )
        factor_grads -= self.factors[:, columns] * np.bincount(
            column_indices, entry_grads * rows.values
        )
        return (
            float(errors.sum()),
            columns,
            np.vstack([np.bincount(column_indices, entry_grads), factor_grads]),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
