"""Formatted and combined layer queries: transform raw snapshots into scored city-days."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from gloomcast.operators import charts
from gloomcast.schemas import AVG_FEATURE_COLUMNS
from gloomcast.sources.dataset import Dates
from gloomcast.sources.lake import Lake
from gloomcast.sources.tables import Tables, read_table


def region_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean audio features per chart, including region-days with no weather data."""
    summaries = charts.summarize_charts(read_table(spark, data_dir, "chart_snapshots"))
    return charts.current_mood(summaries).select(
        "source", "region", "fetch_date", *AVG_FEATURE_COLUMNS, "track_count"
    )
