"""Correlations, hypothesis tests and confidence intervals over the mood history."""

from pyspark.sql import DataFrame, SparkSession

from gloomcast.models import bootstrap
from gloomcast.operators import statistics
from gloomcast.plans import reports
from gloomcast.queries.inputs import history
from gloomcast.sources.lake import Lake


def pearson_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the depression index with five weather measures and three audio features."""
    return statistics.pearson_screen(history(spark, data_dir))


def rain_cohort_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores on rainy and dry city-days: means, standard deviations, ratio and t-test."""
    return statistics.two_sample_ttest(
        statistics.summarize_cohorts(history(spark, data_dir))
    )


def city_rain_valence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each city for lower valence on rainy days, controlling the false discovery rate."""
    return statistics.city_rain_valence_test(history(spark, data_dir))


def lagged_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate valence with weather lagged by zero to seven days."""
    return statistics.lagged_weather_correlation(history(spark, data_dir))


def bootstrap_rain_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the rainy-to-dry ratios, clustered by region."""
    return bootstrap.bootstrap_rain_ratio(history(spark, data_dir))


def analysis_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the history partitioned by date and save the full statistical report as one table."""
    lake = Lake(spark, root)
    lake.combined.replace(history(spark, data_dir))
    return reports.write_analysis_report(lake, lake.combined.read())
