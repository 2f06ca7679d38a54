"""Non-negative positive-unlabelled learning (Kiryo et al., 2017) on sparse binary features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseExamples:
    """A sparse binary feature matrix of `count` examples in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    count: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's log-odds. The last weight is the bias."""
        return np.bincount(self.rows, weights[self.features], self.count) + weights[-1]

    def mean_gradient(self, margin_grads: np.ndarray, n_weights: int) -> np.ndarray:
        """Return the weight gradient of the mean loss, given the loss derivative at each margin."""
        gradient = np.bincount(
            self.features, margin_grads[self.rows], n_weights
        ).astype(float)
        gradient[-1] = margin_grads.sum()
        return gradient / self.count


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_classifier(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    n_features: int,
    prior: float,
    l1_penalty: float,
    steps: int = 600,
    learning_rate: float = 0.15,
) -> np.ndarray:
    """Fit logistic weights (bias last) from positive and unlabelled examples only.

    A fraction `prior` of the unlabelled examples is positive, so the negative risk is their risk
    as negatives minus `prior` times that of the positives. An estimate below zero indicates
    overfitting and triggers a gradient ascent step instead. Feature weights are constrained to be
    non-negative and regularized by `l1_penalty`. The sigmoid loss is bounded, so a slightly
    misspecified prior cannot make the weights diverge.
    """
    n_weights = n_features + 1
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    weights[-1] = np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))
    if not (positives.count and unlabelled.count):
        return weights
    for step in range(1, steps + 1):
        risk, gradient = _negative_loss_and_gradient(unlabelled, weights)
        risk_of_positives, gradient_of_positives = _negative_loss_and_gradient(
            positives, weights
        )
        gradient -= prior * gradient_of_positives
        if risk < prior * risk_of_positives:
            gradient = -gradient
        else:
            # An example's positive-label and negative-label losses sum to 1.
            gradient -= prior * gradient_of_positives
        gradient[:-1] += l1_penalty

        # Adam update, with the learning rate decaying linearly to zero.
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights -= learning_rate * (1 - (step - 1) / steps) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _negative_loss_and_gradient(
    examples: SparseExamples, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean loss and its gradient, treating all examples as negatives."""
    losses = sigmoid(examples.margins(weights))
    return losses.mean(), examples.mean_gradient(losses * (1 - losses), len(weights))
