"""Regression models relating weather, audio features and the index."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from gloomcast.functions.numeric import is_present
from gloomcast.models import least_squares, newton
from gloomcast.operators.relational import max_date, nan_to_null
from gloomcast.runtime import create_local_dataframe
from gloomcast.schemas import (
    DOUBLE,
    INDEX_COLUMN,
    LONG,
    AVG_FEATURE_COLUMNS,
    STRING,
    WEATHER_PREDICTORS,
    make_struct,
)

HOLDOUT_DAYS = 14


def _fill_missing_measures(history: DataFrame) -> DataFrame:
    """Fill missing weather predictors with 0 to avoid dropping the row."""
    return history.fillna(0.0, WEATHER_PREDICTORS)


def _training_rows(history: DataFrame) -> DataFrame:
    return _fill_missing_measures(history.filter(is_present(INDEX_COLUMN)))


def split_by_date(
    history: DataFrame, days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split the history into training rows and a holdout of its last ``days`` calendar days."""
    cutoff = (max_date(history, "date") or date.max) - timedelta(days=days)
    return history.filter(col("date") <= cutoff), history.filter(col("date") > cutoff)


def fit_weather_model(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit an OLS regression of the index on the five weather predictors, overall or per group."""
    return least_squares.ols(
        _training_rows(history), INDEX_COLUMN, WEATHER_PREDICTORS, by
    )


def weather_regression(history: DataFrame) -> DataFrame:
    """Return the overall weather model as one row per term, with its R-squared."""
    return least_squares.model_terms(fit_weather_model(history), WEATHER_PREDICTORS)


def city_weather_regressions(history: DataFrame, min_rows: int = 20) -> DataFrame:
    """Fit a weather model for each city that has at least ``min_rows`` scored days."""
    short_names = (
        "coef_temp",
        "coef_humidity",
        "coef_clouds",
        "coef_rain",
        "coef_wind",
    )
    renames = dict(
        zip(
            map(least_squares.coefficient, WEATHER_PREDICTORS), short_names, strict=True
        )
    )
    fits = fit_weather_model(history, by=["city"])
    return fits.filter(col("n") >= min_rows).withColumnsRenamed(renames)


def apply_weather_model(history: DataFrame, model: DataFrame) -> DataFrame:
    """Return each row's ``actual`` index and the index ``predicted`` by a one-row weather model."""
    df = _fill_missing_measures(history).withColumn(
        "model", model.select(struct("*")).scalar()
    )
    predicted = least_squares.prediction(col("model"), WEATHER_PREDICTORS)
    return nan_to_null(df).select(
        "city", "date", col(INDEX_COLUMN).alias("actual"), predicted.alias("predicted")
    )


def robust_weather_regression(history: DataFrame, delta: float = 0.1) -> DataFrame:
    """Fit the weather model with Huber loss, penalising residuals beyond ``delta`` linearly."""
    terms = (*WEATHER_PREDICTORS, least_squares.INTERCEPT)
    ols_coefficients = dict(
        weather_regression(history).select("term", "coefficient").collect()
    )
    fit = newton.fit_linear(
        _training_rows(history).select(*WEATHER_PREDICTORS, INDEX_COLUMN),
        WEATHER_PREDICTORS,
        newton.huber_loss(INDEX_COLUMN, delta),
        start=[ols_coefficients[term] or 0.0 for term in terms],
    )
    if fit is None:
        rows = [(term, None, 0, None) for term in terms]
    else:
        rows = [
            (*term, fit.n, fit.mean_loss)
            for term in zip(terms, fit.coefficients.tolist())
        ]
    schema = make_struct(term=STRING, coefficient=DOUBLE, n=LONG, mean_loss=DOUBLE)
    return create_local_dataframe(history.sparkSession, rows, schema)


def rain_from_music(history: DataFrame) -> DataFrame:
    """Predict each city-day's rain probability by logistic regression on its chart means alone.

    The index contains weather terms, so it always correlates with rain. This model avoids that
    target leakage.
    """
    valid_df = history.filter(
        is_present(*AVG_FEATURE_COLUMNS) & col("is_rainy").isNotNull()
    )
    fit = newton.fit_linear(
        valid_df.select(*AVG_FEATURE_COLUMNS, "is_rainy"),
        AVG_FEATURE_COLUMNS,
        newton.logistic_loss("is_rainy"),
    )
    probability = newton.sigmoid(fit.score() if fit else lit(0.0))
    return valid_df.select(
        "city", "date", "is_rainy", probability.alias("rain_probability")
    )
