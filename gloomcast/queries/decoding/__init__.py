"""Queries that decode provider responses and lookup tables into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from gloomcast.operators import chart_building, sites
from gloomcast.operators.relational import latest_per_key
from gloomcast.operators.weather import SNAPSHOT_KEY
from gloomcast.schemas import DAILY_WEATHER_COLUMNS
from gloomcast.sources import catalog, decoders, payloads
from gloomcast.sources.lake import Lake
from gloomcast.sources.tables import read_table


def decode_chart_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all listener chart responses, including superseded ones, into one row per entry."""
    parsed = payloads.parse_distinct_responses(
        read_table(spark, data_dir, "chart_responses"), payloads.CHART
    )
    return decoders.decode_chart_payloads(parsed).select(
        "response_id",
        "pos",
        "region",
        "country_name",
        "fetch_date",
        "name",
        "artist",
        "listeners",
    )


def decode_playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each region's daily playlist in order, using the latest parseable version of each page."""
    parsed = payloads.parse_responses(
        read_table(spark, data_dir, "playlist_pages"), payloads.PLAYLIST
    )
    pages = chart_building.latest_pages(parsed, payloads.PLAYLIST)
    return decoders.decode_playlist_pages(pages).select(
        "region", "fetch_date", "pos", "page", "track_id", "name", "artists"
    )


def decode_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest audio features for each track ID."""
    batches = read_table(spark, data_dir, "feature_batches")
    features = decoders.decode_audio_features(
        payloads.parse_distinct_responses(batches, payloads.FEATURES)
    )
    return chart_building.latest_audio_features(features)


def decode_forecast_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all forecast responses into one row per three-hour slot."""
    responses = read_table(spark, data_dir, "weather_responses")
    slots = decoders.decode_forecast_slots(
        payloads.parse_distinct_responses(responses, payloads.FORECAST)
    )
    weather_columns = (
        "temp",
        "humidity",
        "clouds",
        "wind_speed",
        "rain_3h",
        "condition",
    )
    return slots.select(
        "response_id",
        "pos",
        "city",
        "fetch_date",
        "slot_time",
        "slot_date",
        *weather_columns
    )


def decode_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid observation for each site and date."""
    responses = read_table(spark, data_dir, "weather_responses")
    valid_responses = payloads.validate_responses(responses, payloads.CURRENT).filter(
        "reason IS NULL"
    )
    observations = decoders.decode_current_weather(valid_responses)
    latest_observations = latest_per_key(observations, SNAPSHOT_KEY, ["response_id"])
    weather_columns = (
        "temp",
        "feels_like",
        "pressure",
        "humidity",
        "wind_speed",
        "wind_deg",
        "clouds",
    )
    return sites.enrich_with_site(
        latest_observations, read_table(spark, data_dir, "sites")
    ).select(
        *SNAPSHOT_KEY,
        "lat",
        "lon",
        "timezone",
        "dt",
        *weather_columns,
        "rain",
        "conditions"
    )


def decode_archive_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all archive responses into daily rows, preserving zeros and converting wind to m/s."""
    responses = read_table(spark, data_dir, "weather_responses")
    daily_weather = decoders.decode_archive_daily(
        payloads.parse_distinct_responses(responses, payloads.ARCHIVE),
        zero_is_missing=False,
        wind_divisor=decoders.KMH_PER_METRE_PER_SECOND,
    )
    return daily_weather.select(
        "response_id", "date", "city", *DAILY_WEATHER_COLUMNS, "defaults_used"
    )


def scan_chart_catalog(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the catalogs to the lake and read them back as rows of country, position and song."""
    lake = Lake(spark, root)
    lake.catalogs.replace(read_table(spark, data_dir, "chart_catalogs"))
    return catalog.scan_chart_catalog(lake)


def site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site with the country name used to request its chart."""
    country_names = read_table(spark, data_dir, "country_names")
    return sites.build_site_dimension(
        read_table(spark, data_dir, "sites"), country_names
    )
