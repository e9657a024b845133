"""A second-order factorization machine over binary term features (Rendle, 2010).

Training makes repeated passes over a DataFrame. The executors sum the loss and its gradient over
their partitions, and the driver, which holds only the parameters, takes a quasi-Newton step.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.storage.scratch import materialize_with_metric

# L2 regularization strength: each weight and factor w adds PENALTY * w**2 / 2 to the loss.
PENALTY = 0.3

# Stop once the relative loss improvement over the last _PATIENCE steps is within _TOLERANCE.
_TOLERANCE = 0.01
_PATIENCE = 3
_LBFGS_HISTORY_SIZE = 10

# Each pass uses one task per _ENTRIES_PER_TASK nonzero entries, capped at _MAX_TASKS.
_ENTRIES_PER_TASK = 500_000
_MAX_TASKS = 64


class FactorizationMachine(NamedTuple):
    """Model parameters: a bias, plus a weight and a column of latent factors for each term.

    The interaction weight of two terms is the dot product of their factor columns.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: pa.ListArray) -> np.ndarray:
        """Return the log-odds of label 1 for each row, given as a list of distinct term indices.

        Features are not normalized by length, since one insult makes even a long text toxic.
        """
        return _forward(self, *_entries(rows))[0]

    def flat(self) -> np.ndarray:
        """Return all parameters as a flat vector."""
        return np.concatenate([[self.bias], self.weights, self.factors.ravel()])

    def like(self, params: np.ndarray) -> FactorizationMachine:
        """Build a model of the same shape from a flat parameter vector."""
        weights, factors = np.split(params[1:], [len(self.weights)])
        return FactorizationMachine(
            params[0], weights, factors.reshape(self.factors.shape)
        )


class _LossEvaluation(NamedTuple):
    """The loss, its gradient and an approximate Hessian diagonal for one parameter vector."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def quantize(values: np.ndarray, bits: int = 24) -> np.ndarray:
    """Round to multiples of 2**-bits so that sums are exact and independent of order."""
    return np.round(values * 2**bits) / 2**bits


def fit_factorization_machine(
    df: DataFrame, initial_model: FactorizationMachine
) -> FactorizationMachine:
    """Minimize L2-regularized log loss on (label, columns) rows, starting at ``initial_model``."""
    train_df, n_entries = materialize_with_metric(df, F.sum(F.size("columns") + 1))
    train_df = train_df.coalesce(min(ceil(n_entries / _ENTRIES_PER_TASK), _MAX_TASKS))
    penalties = np.full(len(initial_model.flat()), PENALTY)
    penalties[0] = 0

    def evaluate_loss(params: np.ndarray) -> _LossEvaluation:
        partition_fn = partial(
            _compute_partial_loss, machine=initial_model.like(params)
        )
        partial_sums = train_df.mapInArrow(
            partition_fn, "sums array<double>"
        ).toArrow()["sums"]
        (loss,), gradient, curvature = np.split(
            sum(partial_sums.to_numpy()), [1, 1 + len(params)]
        )
        l2_grad = penalties * params
        return _LossEvaluation(
            loss + l2_grad @ params / 2, gradient + l2_grad, curvature + PENALTY
        )

    return initial_model.like(_minimize_lbfgs(evaluate_loss, initial_model.flat()))


def _minimize_lbfgs(
    evaluate_loss: Callable[[np.ndarray], _LossEvaluation], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS (Liu and Nocedal, 1989) with a backtracking line search."""
    current = evaluate_loss(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = [current.loss]
    while (
        len(losses) <= _PATIENCE
        or losses[-1 - _PATIENCE] > (1 + _TOLERANCE) * current.loss
    ):
        step = _compute_search_direction(current, history)
        while (candidate := evaluate_loss(params + step)).loss > current.loss:
            # Shrink the step by quadratic interpolation from both losses and the current slope.
            descent = -current.gradient @ step
            step *= max(descent / (2 * (candidate.loss - current.loss + descent)), 0.1)
        grad_diff = candidate.gradient - current.gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params, current = params + step, candidate
        losses.append(current.loss)
    return params


def _compute_search_direction(
    current: _LossEvaluation, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -current.gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction /= current.curvature
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / current.curvature))
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _compute_partial_loss(
    batches: Iterator[pa.RecordBatch], machine: FactorizationMachine
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's loss, gradient and curvature as a single row."""
    total = np.zeros(1 + 2 * len(machine.flat()))
    n_terms = len(machine.weights)
    for batch in batches:
        (terms, sizes), labels = _entries(batch["columns"]), batch["label"].to_numpy()
        logits, factor_sums = _forward(machine, terms, sizes)
        probs = sigmoid(logits)
        loss = quantize(np.logaddexp(0, logits) - labels * logits).sum()
        errors = quantize(probs - labels)
        variances = quantize(probs * (1 - probs))
        entry_errors = errors.repeat(sizes)
        sum_by_term = partial(np.bincount, terms, minlength=n_terms)
        factor_grads = [
            sum_by_term(quantize(entry_errors * (sums.repeat(sizes) - factors[terms])))
            for sums, factors in zip(factor_sums, machine.factors)
        ]
        curvatures = [
            variances.sum(),
            *[sum_by_term(variances.repeat(sizes))] * (1 + len(factor_grads)),
        ]
        total += np.hstack(
            [loss, errors.sum(), sum_by_term(entry_errors), *factor_grads, *curvatures]
        )
    yield pa.record_batch({"sums": [total]})


def _entries(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened term indices and the number of terms in each row."""
    return rows.flatten().to_numpy().astype(np.intp), np.diff(rows.offsets.to_numpy())


def _forward(
    machine: FactorizationMachine, terms: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the logit and the factor sums of each row."""
    nonempty_rows = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[nonempty_rows]
    components = [machine.weights, (machine.factors**2).sum(axis=0), *machine.factors]
    totals = np.zeros((len(components), len(sizes)))
    totals[:, nonempty_rows] = [
        np.add.reduceat(component.take(terms), starts) for component in components
    ]
    linear = totals[0]
    squared_norms = totals[1]
    factor_sums = totals[2:]
    return (
        machine.bias + linear + ((factor_sums**2).sum(axis=0) - squared_norms) / 2,
        factor_sums,
    )
