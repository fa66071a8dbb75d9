"""Queries that train models on the mood history and song data."""

from pyspark.sql import DataFrame, SparkSession

from gloomcast.models import fixed_effects, label_forecast, weather_models
from gloomcast.plans import reports
from gloomcast.queries.inputs import history
from gloomcast.sources.lake import Lake
from gloomcast.sources.tables import read_table


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of the depression index on five weather predictors."""
    return weather_models.weather_regression(history(spark, data_dir))


def city_weather_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate weather regression for each city."""
    return weather_models.city_weather_regressions(history(spark, data_dir))


def robust_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust weather regression that downweights storms and outlier scores."""
    return weather_models.robust_weather_regression(history(spark, data_dir))


def regression_holdout(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train and save the weather model, then score a holdout set of the last two weeks."""
    return reports.run_regression_holdout(Lake(spark, root), history(spark, data_dir))


def rain_effect_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain on valence with city and date fixed effects."""
    return fixed_effects.rain_effect_two_way(history(spark, data_dir))


def rain_from_music(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well a chart's audio features alone predict whether it rained."""
    return weather_models.rain_from_music(history(spark, data_dir))


def mood_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mood labels for the last two weeks from weather and each region's history."""
    return label_forecast.mood_label_classifier(history(spark, data_dir))
