"""Linear models under any smooth convex loss, fitted by Newton's method.

Each step is one Spark aggregation that yields the mean loss, its gradient and its Hessian. With a
handful of features this converges in a handful of scans, where gradient methods need dozens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    signum,
    when,
)

from gloomcast.runtime import cached

# Line search step sizes, all evaluated in one scan when a full step overshoots.
_BACKTRACKING_STEP_SIZES = 0.5 ** np.arange(1, 25)
# Expected relative loss decrease that would be lost to rounding at the smallest step size.
_MIN_LOSS_DECREASE = 1e-8


class ConvergenceError(ArithmeticError):
    """Raised when a fit fails to converge."""


@dataclass(frozen=True)
class Loss:
    """A row's loss and its first two derivatives, each a function of the row's linear score."""

    value: Callable[[Column], Column]
    slope: Callable[[Column], Column]
    curvature: Callable[[Column], Column]


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``coefficients`` holds the feature weights, then the intercept."""

    features: tuple[str, ...]
    coefficients: np.ndarray
    n: int
    mean_loss: float

    def score(self) -> Column:
        return _score(self.features, self.coefficients)


def sigmoid(score: Column) -> Column:
    return 1 / (1 + exp(-score))


def logistic_loss(label: str) -> Loss:
    """Return the negative log-likelihood loss for a boolean label."""
    outcome = col(label).cast("double")
    return Loss(
        value=lambda z: greatest(z, lit(0.0)) - outcome * z + log1p(exp(-F.abs(z))),
        slope=lambda z: sigmoid(z) - outcome,
        curvature=lambda z: sigmoid(z) * sigmoid(-z),
    )


def huber_loss(target: str, delta: float) -> Loss:
    """Return the Huber loss: quadratic for residuals up to ``delta`` and linear beyond it.

    The linear part is given a small curvature, which keeps steps finite when few rows fit well
    and does not change the optimum.
    """

    def residual(z: Column) -> Column:
        return z - col(target)

    def clipped_abs_residual(z: Column) -> Column:
        return least(F.abs(residual(z)), lit(delta))

    def damping(z: Column) -> Column:
        return 1e-4 * delta / F.abs(residual(z))

    return Loss(
        value=lambda z: clipped_abs_residual(z)
        * (F.abs(residual(z)) - clipped_abs_residual(z) / 2),
        slope=lambda z: signum(residual(z)) * clipped_abs_residual(z),
        curvature=lambda z: when(clipped_abs_residual(z) < delta, 1.0).otherwise(
            damping(z)
        ),
    )


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    loss: Loss,
    start: Sequence[float] | None = None,
    tolerance: float = 1e-12,
    max_steps: int = 200,
) -> LinearFit | None:
    """Minimise the mean loss over ``df``, which must have no nulls; ``None`` if it is empty.

    The fit converges when the expected loss decrease is below ``tolerance`` (as when separable
    classes drive the loss to zero) or is lost to rounding. Otherwise it raises ``ConvergenceError``.
    """
    features = tuple(features)
    coefficients = (
        np.zeros(len(features) + 1) if start is None else np.array(start, dtype=float)
    )
    with cached(df):
        objective = _Objective(df, features, loss)
        current = objective.at(coefficients)
        if current is None:
            return None
        for _ in range(max_steps):
            step = current.newton_step()
            expected_decrease = -current.gradient @ step
            if expected_decrease < tolerance:
                return LinearFit(
                    features, current.coefficients + step, current.n, current.mean_loss
                )
            candidate = objective.at(current.coefficients + step)
            if candidate.mean_loss >= current.mean_loss:
                backtracked = current.coefficients + np.outer(
                    _BACKTRACKING_STEP_SIZES, step
                )
                candidate = objective.at(objective.best_of(backtracked))
            if candidate.mean_loss >= current.mean_loss:
                if expected_decrease > _MIN_LOSS_DECREASE * current.mean_loss:
                    raise ConvergenceError(
                        f"no step lowers the loss, although {expected_decrease:.3g} is left"
                    )
                return LinearFit(
                    features, current.coefficients, current.n, current.mean_loss
                )
            current = candidate
    raise ConvergenceError(f"the optimum was not reached in {max_steps} steps")


def _score(features: Sequence[str], coefficients: np.ndarray) -> Column:
    terms = zip(coefficients.tolist(), [*features, "1"], strict=True)
    return expr(" + ".join(f"{weight!r}D * {name}" for weight, name in terms))


@dataclass(frozen=True)
class _Point:
    coefficients: np.ndarray
    n: int
    mean_loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    def newton_step(self) -> np.ndarray:
        """Return the minimum-norm step, using a unit-diagonal Hessian for scale invariance."""
        scale = np.sqrt(np.diag(self.hessian))
        scale[scale == 0] = 1.0
        scaled_hessian = self.hessian / np.outer(scale, scale)
        return (
            -np.linalg.lstsq(scaled_hessian, self.gradient / scale, rcond=1e-13)[0]
            / scale
        )


class _Objective:
    def __init__(self, df: DataFrame, features: tuple[str, ...], loss: Loss) -> None:
        self._rows = df
        self._features = features
        self._loss = loss
        score = col("_score")
        self._per_row = {
            "_value": loss.value(score),
            "_slope": loss.slope(score),
            "_curvature": loss.curvature(score),
        }
        inputs = [*features, "1"]
        self._pairs = np.triu_indices(len(inputs))
        gradient = [f"sum(_slope * {x})" for x in inputs]
        hessian = [
            f"sum(_curvature * {inputs[i]} * {inputs[j]})" for i, j in zip(*self._pairs)
        ]
        self._sums = ["count(*)", "sum(_value)"]
        self._sums += [f"array({', '.join(sums)})" for sums in (gradient, hessian)]

    def at(self, coefficients: np.ndarray) -> _Point | None:
        scored = self._rows.withColumn("_score", _score(self._features, coefficients))
        n, total_loss, gradient, upper = (
            scored.withColumns(self._per_row).selectExpr(self._sums).first()
        )
        if not n:
            return None
        hessian = np.zeros((len(gradient), len(gradient)))
        hessian[self._pairs] = hessian.T[self._pairs] = upper
        return _Point(
            coefficients, n, total_loss / n, np.array(gradient) / n, hessian / n
        )

    def best_of(self, candidates: np.ndarray) -> np.ndarray:
        scores = array(*[_score(self._features, candidate) for candidate in candidates])
        scored = self._rows.select(
            "*", posexplode(scores).alias("_candidate", "_score")
        )
        losses = scored.groupBy("_candidate").agg(
            F.sum(self._per_row["_value"]).alias("_loss")
        )
        return candidates[losses.orderBy("_loss", "_candidate").first()[0]]
