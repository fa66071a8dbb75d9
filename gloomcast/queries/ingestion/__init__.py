"""Queries that run ingestion jobs and return the resulting raw snapshots as flattened rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gloomcast.operators.chart_building import position_in_id
from gloomcast.operators.weather import flatten_weather
from gloomcast.plans import fetch, ingest
from gloomcast.schemas import (
    AUDIO_FEATURES,
    CATALOG_SOURCE,
    DAILY_WEATHER_COLUMNS,
    LISTENER_SOURCE,
    LOCATION_COLUMNS,
    PLAYLIST_SOURCE,
)
from gloomcast.sources.lake import Lake
from gloomcast.sources.tables import Tables


def plan_provider_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the API requests a fetch would make for weather, charts, playlist pages and features."""
    tables = Tables(spark, data_dir)
    inputs = (
        tables[name]
        for name in ("sites", "country_names", "playlists", "playlist_pages")
    )
    return fetch.plan_requests(*inputs)
