"""Temporal and geographic trends in the depression index, and the quality of its inputs."""

from pyspark.sql import DataFrame, SparkSession

from gloomcast.operators import neighbours, trends, weather
from gloomcast.operators.charts import listener_charts
from gloomcast.queries.inputs import history, scored_history
from gloomcast.sources.tables import Tables, read_table


def worst_week_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's worst seven-day window by depression index, along with its baseline."""
    return trends.worst_week_per_city(scored_history(spark, data_dir))


def weekly_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the weekly depression index to region, country and global level."""
    return trends.weekly_geo_rollup(scored_history(spark, data_dir))


def map_heat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the depression index into heatmap cells at three zoom levels."""
    return trends.aggregate_heatmap_cells(scored_history(spark, data_dir))


def approx_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily median and tail percentiles of the depression index and rainfall."""
    return trends.approx_daily_percentiles(scored_history(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error against same-day values, by country and lead time in days."""
    return weather.forecast_error_by_lead(
        read_table(spark, data_dir, "weather_snapshots")
    )


def rescore_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore city-days missing cloud cover or humidity by imputing from the nearest city."""
    return neighbours.rescore_from_neighbours(history(spark, data_dir))
