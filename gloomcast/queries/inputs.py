"""Input readers shared by the query modules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gloomcast.operators.dashboard import dashboard_filter
from gloomcast.sources.tables import read_table


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all city-day rows written by previous runs, including unscored rows."""
    return read_table(spark, data_dir, "mood_history")


def scored_history(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the history rows that have an index value, optionally filtered to a date range."""
    return dashboard_filter(history(spark, data_dir), start, end)
