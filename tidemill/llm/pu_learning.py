"""Train a classifier from positive and unlabelled examples (PU learning).

The negative-class risk is estimated without labelled negatives, as the risk on unlabelled rows minus the contribution
of positives. An estimate below zero indicates overfitting and triggers a gradient ascent step (Kiryo et al. 2017).
The class prior comes from the best-bin estimator (Garg et al. 2021).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NUM_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4
# Adam's decay rates for the first and second moments of the gradient.
_ADAM_BETAS = 0.9, 0.999
_PRIOR_RANGE = 0.02, 0.98
_BIN_RISK = 0.1


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows.

    The highest-scoring rows are nearly all positive, so the ratio of the unlabelled to the positive fraction in that
    top bin estimates the prior. The bin with the lowest upper confidence bound is used. Scores are cross-fitted: each
    of two folds is scored by a model trained on the other.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    models = [
        _fit_adam(
            positives[1 - fold :: 2], unlabelled[1 - fold :: 2], _logistic_gradients
        )
        for fold in (0, 1)
    ]
    positive_scores, unlabelled_scores = (
        np.sort(
            np.concatenate(
                [
                    rows[fold::2] @ model.weights + model.intercept
                    for fold, model in enumerate(models)
                ]
            )
        )
        for rows in (positives, unlabelled)
    )
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(scores, positive_scores) / len(scores)
        for scores in (positive_scores, unlabelled_scores)
    )
    confidence_margin = sum(
        np.sqrt(np.log(4 / _BIN_RISK) / (2 * len(scores)))
        for scores in (positive_scores, unlabelled_scores)
    )
    best_bin = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], *_PRIOR_RANGE)
    )


def fit_non_negative_pu(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> LinearModel:
    """Minimise the non-negative PU risk with sigmoid loss. If either sample is empty, every score is the prior."""
    if not len(positives) or not len(unlabelled):
        return LinearModel(
            np.zeros(positives.shape[1]), float(np.log(prior / (1 - prior)))
        )

    def compute_gradients(
        on_positives: np.ndarray, on_unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_grads, unlabelled_grads = (
            scores * (1 - scores) for scores in (on_positives, on_unlabelled)
        )
        negative_class_risk = on_unlabelled.mean() - prior * on_positives.mean()
        if negative_class_risk < 0:
            return prior * positive_grads, -unlabelled_grads
        return -2 * prior * positive_grads, unlabelled_grads

    return _fit_adam(
        positives, unlabelled, compute_gradients, start=_logistic_gradients
    )


GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _logistic_gradients(
    on_positives: np.ndarray, on_unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradients for classifying positive versus unlabelled rows."""
    return on_positives - 1, on_unlabelled


def _fit_adam(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    gradient_fn: GradientFn,
    start: GradientFn | None = None,
) -> LinearModel:
    """Run full-batch Adam on standardised features. ``gradient_fn`` differentiates the risk by each row's logit."""
    mean = unlabelled.mean(axis=0)
    std = unlabelled.std(axis=0)
    std[std < 1e-9] = 1
    design_matrices = [
        np.column_stack(((rows - mean) / std, np.ones(len(rows))))
        for rows in (positives, unlabelled)
    ]
    weights = np.zeros(len(mean) + 1)
    for objective in filter(None, (start, gradient_fn)):
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step in range(1, _NUM_STEPS + 1):
            logit_grads = objective(
                *(sigmoid(rows @ weights) for rows in design_matrices)
            )
            gradient = sum(
                grad @ rows / len(rows)
                for grad, rows in zip(logit_grads, design_matrices, strict=True)
            )
            gradient += _WEIGHT_DECAY * weights
            first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - _ADAM_BETAS[0] ** step)
                / (np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-8)
            )
            weights -= _LEARNING_RATE * (1 - step / (_NUM_STEPS + 1)) * direction
    coefficients = weights[:-1] / std
    return LinearModel(coefficients, float(weights[-1] - mean @ coefficients))
