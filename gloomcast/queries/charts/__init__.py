"""Queries on music charts: data quality, song statistics and cross-chart comparisons."""

from pyspark.sql import DataFrame, SparkSession

from gloomcast.operators import chart_building, charts, markets, song_histories, songs
from gloomcast.operators.weather import get_observed_weather
from gloomcast.queries import decoding
from gloomcast.sources.tables import read_table


def _read_chart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_snapshots")


def _read_listener_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.listener_charts(_read_chart_snapshots(spark, data_dir))


def tag_weather_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each listener chart with its country's weather on the same day."""
    latest_snapshots = charts.latest_charts(
        _read_listener_snapshots(spark, data_dir), "country"
    )
    weather = get_observed_weather(read_table(spark, data_dir, "weather_snapshots"))
    return chart_building.tag_weather_context(
        latest_snapshots.drop("source", "snapshot_id"), weather
    )


def chart_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist for each tracked region and date, falling back to the global playlist."""
    sites = read_table(spark, data_dir, "sites")
    return songs.playlists_with_fallback(_read_chart_snapshots(spark, data_dir), sites)


def track_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that formatting would impute or clamp, per source, date and feature."""
    return charts.track_quality_audit(_read_chart_snapshots(spark, data_dir))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two music sources for each region and day."""
    return songs.compute_source_agreement(_read_chart_snapshots(spark, data_dir))


def mirrored_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions with identical charts, which are therefore not independent observations."""
    return songs.find_duplicate_charts(_read_chart_snapshots(spark, data_dir))


def chart_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regions into markets whose listener charts largely overlap, directly or transitively."""
    return markets.chart_overlap_groups(_read_listener_snapshots(spark, data_dir))


def rainy_day_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's lift in listener chart appearances on rainy days."""
    weather = read_table(spark, data_dir, "weather_snapshots")
    return songs.compute_song_rain_lift(
        _read_listener_snapshots(spark, data_dir), weather
    )


def top_artists_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most charted artists per country, plus an "other" bucket."""
    return songs.top_artists_with_other(_read_listener_snapshots(spark, data_dir))


def approx_chart_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct song and artist counts per source, daily and overall."""
    return songs.approx_chart_reach(_read_chart_snapshots(spark, data_dir))


def approx_dominant_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: songs with enough chart entries to skew every region's mood."""
    return songs.approx_dominant_songs(_read_chart_snapshots(spark, data_dir))


def link_song_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant from both sources to a canonical song and its features."""
    return song_histories.link_song_identities(
        _read_chart_snapshots(spark, data_dir),
        decoding.decode_playlist_pages(spark, data_dir),
        read_table(spark, data_dir, "song_features"),
    )


def chart_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries, exits, re-entries and rank changes between consecutive charts, with valence."""
    return song_histories.compute_chart_movements(
        _read_chart_snapshots(spark, data_dir)
    )
