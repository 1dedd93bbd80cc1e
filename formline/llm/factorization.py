"""A second-order factorization machine for sparse binary features (Rendle, 2010).

Each row lists the distinct indices of its features, so the cost per row is independent of the total number of features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from formline.llm.ragged import Ragged

_LEARNING_RATE = 0.1
_MOMENTUM, _SQUARED_MOMENTUM = 0.9, 0.99

# Features with a higher penalty get a lower learning rate. Otherwise the thousands in a long row jointly overshoot.
_FULL_WEIGHT_STEP_PENALTY = 0.5
_FULL_FACTOR_STEP_PENALTY = 0.05


@dataclass(frozen=True)
class FactorizationMachine:
    """Models a row's log odds as the sum of the bias, its feature weights and their pairwise factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def chances(self, features: Ragged) -> np.ndarray:
        """Predict the probability of label 1 for each row. Pairwise interactions are computed in linear time."""
        return _forward_pass(self, features)[0]


def fit_factorization_machine(
    batches: Iterator[tuple[Ragged, np.ndarray]],
    n_rows: int,
    n_positives: int,
    feature_counts: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    n_steps: int,
    seed: int,
) -> FactorizationMachine:
    """Minimise the total log loss with proximal Adam, which shrinks uninformative parameters to exactly 0.

    The bias is capped at the prior log odds, so the absence of label 0 features is not in itself evidence for label 1.

    Args:
        batches: one mini-batch of features and labels per step.
        n_rows: number of distinct rows that the batches are sampled from.
        n_positives: number of those rows with label 1.
        feature_counts: number of rows containing each feature.
        penalties: per-feature regularization strength for the absolute weight (L1), the factor norm (group lasso) and
            the squared factor norm (L2). With L2 alone, many tiny factors could overfit a long row at almost no cost.
        rank: number of latent factors per feature; 0 gives a linear model.
    """
    bias = np.log([(n_positives + 0.5) / (n_rows - n_positives + 1)])
    n_features = len(penalties)
    if n_positives in (0, n_rows):
        return FactorizationMachine(
            bias, np.zeros(n_features), np.zeros((n_features, rank))
        )
    # Per-feature state: weight and factors, their first moments, one second moment per group, and the average penalty.
    state = np.zeros((n_features, 2 * (1 + rank) + 3), np.float32)
    state[:, 1 : 1 + rank] = np.random.default_rng(seed).standard_normal(
        (n_features, rank), np.float32
    )
    state *= 0.02 * np.sqrt(feature_counts / n_rows)[:, None]
    is_active = np.zeros(n_features, bool)
    positions = np.zeros(n_features, np.intp)
    last_steps = np.zeros(n_features, np.float32)
    bias_moment1, bias_moment2 = np.zeros((2, 1))
    max_bias = bias.copy()
    for step, (features, labels) in enumerate(islice(batches, n_steps), 1):
        # Update the features in this batch, plus those with a nonzero weight, which momentum still affects.
        is_active[features.values] = True
        active = np.flatnonzero(is_active)
        positions[active], active_state = (
            np.arange(len(active)),
            state.take(active, axis=0).T.copy(),
        )
        params, moment1, moment2, (avg_penalty,) = np.split(
            active_state, [1 + rank, -3, -1]
        )
        model = FactorizationMachine(bias, params[0], params[1:].T)
        batch = features.with_values(positions.take(features.values))
        bias_gradient, gradients = _gradients(model, batch, labels)
        # Spread each feature's penalty over its rows, so a rare feature is regularized when it receives a gradient.
        penalty = penalties[active].astype(np.float32)
        batch_penalty = (
            penalty
            * np.bincount(batch.values, minlength=len(active))
            / (feature_counts[active] * len(labels))
        )

        last_step, last_steps[active] = last_steps[active], step
        magnitudes = np.stack(
            [gradients[0], np.abs(gradients[1:]).max(axis=0, initial=0)]
        )
        _update_moving_average(moment1, gradients, _MOMENTUM, last_step, step)
        _update_moving_average(avg_penalty, batch_penalty, _MOMENTUM, last_step, step)
        _update_moving_average(
            moment2, np.square(magnitudes), _SQUARED_MOMENTUM, last_step, step
        )
        _update_moving_average(bias_moment1, bias_gradient, _MOMENTUM, step - 1, step)
        _update_moving_average(
            bias_moment2, np.square(bias_gradient), _SQUARED_MOMENTUM, step - 1, step
        )

        lr = _LEARNING_RATE * (1 - (step - 1) / n_steps)
        weight_lr, factor_lr = (
            lr * limit / np.maximum(penalty, limit)
            for limit in (_FULL_WEIGHT_STEP_PENALTY, _FULL_FACTOR_STEP_PENALTY)
        )
        bias = np.minimum(
            bias - lr * bias_moment1 / (np.sqrt(bias_moment2) + 1e-9), max_bias
        )
        _descend(params[:1], moment1[:1], moment2[0], weight_lr, avg_penalty, 0)
        # Warm up the norm penalty, since factors that are all 0 receive no gradient.
        _descend(
            params[1:],
            moment1[1:],
            moment2[1],
            factor_lr,
            avg_penalty * min(1, 10 * step / n_steps),
            avg_penalty,
        )
        state[active], is_active[active] = active_state.T, params[0] != 0
    state[last_steps == 0] = 0
    return FactorizationMachine(bias, state[:, 0], state[:, 1 : 1 + rank])


def _update_moving_average(
    average: np.ndarray,
    value: np.ndarray,
    decay: float,
    last_step: np.ndarray | int,
    step: int,
) -> None:
    """Advance a bias-corrected moving average in place from ``last_step`` to ``step``. Skipped steps count as 0."""
    average *= (decay ** (step - last_step) - decay**step) / (1 - decay**step)
    average += (1 - decay) / (1 - decay**step) * value


def _descend(
    params: np.ndarray,
    moment1: np.ndarray,
    moment2: np.ndarray,
    lr: np.ndarray,
    norm_penalty: np.ndarray,
    l2_penalty: np.ndarray | float,
) -> None:
    """Apply an Adam step followed by proximal shrinkage to each column of ``params``, in place."""
    step_sizes = lr / (np.sqrt(moment2) + norm_penalty + 1e-9)
    params -= step_sizes * moment1
    norms = np.sqrt(np.einsum("kf,kf->f", params, params))
    params *= np.maximum(norms - step_sizes * norm_penalty, 0) / (
        norms * (1 + 2 * step_sizes * l2_penalty) + 1e-12
    )


def _forward_pass(
    model: FactorizationMachine, features: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted probabilities and the per-row sums of each latent factor."""
    squared_norms = np.einsum("fk,fk->f", model.factors, model.factors)
    features = features.where(
        ((squared_norms > 0) | (model.weights != 0)).take(features.values)
    )
    sums = np.zeros((1 + model.factors.shape[1], len(features)))
    nonempty_rows = np.flatnonzero(features.lengths)
    for row_sums, values in zip(
        sums, (model.weights - squared_norms / 2, *model.factors.T), strict=True
    ):
        row_sums[nonempty_rows] = np.add.reduceat(
            values.take(features.values), features.offsets[nonempty_rows]
        )
    logits = model.bias + sums[0] + sum(np.square(sums[1:])) / 2
    return np.exp(-np.logaddexp(0, -logits)), sums[1:]


def _gradients(
    model: FactorizationMachine, features: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean log loss gradients for the bias and for the weights and factors (one column per feature)."""
    probabilities, factor_sums = _forward_pass(model, features)
    errors = (probabilities - labels) / len(labels)
    n_features = len(model.weights)
    gradients = np.empty((1 + len(factor_sums), n_features), np.float32)
    for gradient, row_terms in zip(
        gradients, (errors, *(errors * factor_sums)), strict=True
    ):
        gradient[:] = np.bincount(
            features.values, np.repeat(row_terms, features.lengths), n_features
        )
    for gradient, factor in zip(gradients[1:], model.factors.T, strict=True):
        gradient -= gradients[0] * factor
    return errors.sum(keepdims=True), gradients
