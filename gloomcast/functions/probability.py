"""Tail probabilities, evaluated in the JVM with the Commons Math library bundled with Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, try_reflect, when

# P-values below this threshold add no useful information and are reported as 0.
NEGLIGIBLE_P = 1e-9

# Conventional significance levels and their star notation.
SIGNIFICANCE_LEVELS = ((0.001, "***"), (0.01, "**"), (0.05, "*"))

# Cap on degrees of freedom: higher values lose precision without changing the distribution.
_NORMAL_APPROX_DOF = 1e9


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    method = lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta")
    return try_reflect(*method, x, a, b).cast("double")


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided Student's t p-value for ``dof`` degrees of freedom; null if ``t`` is.

    With a small t and a very large sample, the beta function's argument is too close to 1 to
    represent, so that case is computed from the complement.
    """
    dof = least(dof, lit(_NORMAL_APPROX_DOF))
    t_squared = t * t
    shape = dof / 2.0
    half = lit(0.5)
    denominator = t_squared + dof
    small_t_p_value = 1.0 - _regularized_beta(t_squared / denominator, half, shape)
    large_t_p_value = _regularized_beta(dof / denominator, shape, half)
    return when(t_squared < 1, small_t_p_value).when(t_squared >= 1, large_t_p_value)


def reported_p_value(p_value: Column) -> Column:
    """Replace p-values below ``NEGLIGIBLE_P`` with 0 for reporting."""
    return when(p_value < NEGLIGIBLE_P, 0.0).otherwise(p_value)


def significance_marks(p_value: Column) -> Column:
    """Return one to three stars, or an empty string for a non-significant or undefined p-value."""
    star_exprs = [when(p_value < level, stars) for level, stars in SIGNIFICANCE_LEVELS]
    return coalesce(*star_exprs, lit(""))
