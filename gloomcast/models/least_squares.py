"""Ordinary least squares for one model or for millions, as a single Spark aggregation.

One scan computes each group's means and covariances. The normal equations are then solved in column
expressions, so nothing is collected and a fit is just another lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from gloomcast.runtime import materialize

INTERCEPT = "intercept"

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def coefficient(feature: str) -> str:
    """Return the column name of a feature's coefficient in a fitted model."""
    return f"coef_{feature}"


def ols(
    df: DataFrame, target: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fit one model per group, returning ``n``, ``intercept``, the coefficients and ``r2``.

    The input must not contain nulls. A constant feature gets a null coefficient, and one that is
    collinear with earlier features gets 0.
    """
    fits = _solve(_moments(df, [*features, target], by), len(features))
    return _summarize_fit(fits, features, by)


def ols_fixed_effects(
    df: DataFrame, target: str, features: Sequence[str], by: str
) -> DataFrame:
    """Fit like ``ols``, but with shared coefficients and a separate intercept per group.

    The coefficients are estimated from within-group variation, and ``r2`` is the within R-squared.
    """
    num_features = len(features)
    group_moments = materialize(_moments(df, [*features, target], [by]))
    cov_columns = [
        _cov_column_name(*pair) for pair in _upper_triangle(num_features + 1)
    ]
    pooled_cov = group_moments.agg(
        *[F.expr(f"sum(n * {name}) / sum(n) AS {name}") for name in cov_columns]
    )
    shared_fit = _solve(pooled_cov, num_features).select(struct("*")).scalar()
    fits = (
        group_moments.drop(*cov_columns)
        .withColumn("shared", shared_fit)
        .select("*", "shared.*")
    )
    return _summarize_fit(fits, features, [by])


def prediction(model: Column, features: Sequence[str]) -> Column:
    """Return the prediction for each row; ``model`` is an ``ols`` result row as a struct."""
    terms = [
        coalesce(model[coefficient(name)], lit(0.0)) * col(name) for name in features
    ]
    return sum(terms, model[INTERCEPT])


def model_terms(model: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot a single fit to one row per ``term``. Dropped features get coefficient 0."""
    terms = [
        f"IF(n > 0, coalesce({coefficient(name)}, 0), NULL) AS {name}"
        for name in features
    ]
    wide_df = model.selectExpr("n", "r2", INTERCEPT, *terms)
    long_df = wide_df.unpivot(
        ["n", "r2"], [*features, INTERCEPT], "term", "coefficient"
    )
    return long_df.select("term", "coefficient", "n", "r2")


def _cov_column_name(row: int, column: int) -> str:
    return f"cov_{min(row, column)}_{max(row, column)}"


def _upper_triangle(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _moments(df: DataFrame, variables: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute the count, means and covariances. A constant variable has a variance of exactly 0.

    Sharing one count keeps the aggregation buffer for five features and a target under Spark's
    100-field limit for whole-stage code generation, which makes it several times faster.
    """
    means = [
        f"try_divide(sum({x}), count(*)) AS mean_{i}" for i, x in enumerate(variables)
    ]
    agg_exprs = ["count(*) AS n", *means]
    for i, j in _upper_triangle(len(variables)):
        x, y = variables[i], variables[j]
        moment = (
            f"IF(min({x}) < max({x}), var_pop({x}), 0)"
            if i == j
            else f"covar_pop({x}, {y})"
        )
        agg_exprs.append(f"{moment} AS {_cov_column_name(i, j)}")
    return df.groupBy(*by).agg(*map(F.expr, agg_exprs))


def _solve(moments: DataFrame, num_features: int) -> DataFrame:
    """Run Gauss-Jordan elimination on the covariance matrix, with one projection per feature.

    Afterwards the target's column holds the coefficients, and its diagonal entry holds the residual
    variance. The original variances are kept as ``var_<i>``.
    """
    system = moments.selectExpr(
        "*", *[f"{_cov_column_name(i, i)} AS var_{i}" for i in range(num_features + 1)]
    )
    for k in range(num_features):
        pivot = _cov_column_name(k, k)
        inverse = f"IF({pivot} > {_COLLINEARITY_TOLERANCE} * var_{k} AND var_{k} > 0, 1 / {pivot}, 0)"
        updates = {}
        for i, j in _upper_triangle(num_features + 1):
            if j > k:
                factor = f"{_cov_column_name(k, j)} * {inverse}"
                updates[_cov_column_name(i, j)] = (
                    factor
                    if i == k
                    else f"{_cov_column_name(i, j)} - {_cov_column_name(i, k)} * {factor}"
                )
        system = system.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        )
    return system


def _summarize_fit(
    solved: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    y = len(features)
    mean_contribution = " + ".join(
        f"{_cov_column_name(i, y)} * mean_{i}" for i in range(y)
    )
    return solved.selectExpr(
        *by,
        "n",
        f"mean_{y} - ({mean_contribution}) AS {INTERCEPT}",
        *[
            f"IF(var_{i} > 0, {_cov_column_name(i, y)}, NULL) AS {coefficient(name)}"
            for i, name in enumerate(features)
        ],
        f"1 - try_divide(greatest({_cov_column_name(y, y)}, 0), var_{y}) AS r2",
    )
