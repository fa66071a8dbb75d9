"""Streaming queries that replay input tables and return their output once fully processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gloomcast.runtime import run_concurrently
from gloomcast.schemas import AVERAGED_FEATURES
from gloomcast.sources.lake import Lake
from gloomcast.sources.tables import Tables
from gloomcast.streaming import layers, responses, scores
from gloomcast.streaming.feeds import compute_files_per_batch, replay


def _replay_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, *[partial(replay, Tables(spark, data_dir), name) for name in names]
    )


def _build_scored_lake(spark: SparkSession, data_dir: str) -> tuple[Lake, int]:
    """Return a lake with the history as its combined layer, and files per batch for 3 batches."""
    lake = Lake(spark)
    lake.combined.replace(Tables(spark, data_dir)["mood_history"])
    return lake, compute_files_per_batch(len(lake.combined.read().inputFiles()), 3)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the combined layer as chart and weather snapshots arrive in either order."""
    streams = _replay_tables(spark, data_dir, "chart_snapshots", "weather_snapshots")
    return layers.incremental_refresh(Lake(spark), *streams).read()


def stream_format_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming snapshot's cleaned tracks to the track log exactly once."""
    log = layers.append_track_log(
        Lake(spark), *_replay_tables(spark, data_dir, "chart_snapshots")
    )
    columns = (
        "snapshot_id",
        "pos",
        "source",
        "region",
        "fetch_date",
        "track_id",
        "name",
        "artists",
    )
    return log.read().select(*columns, *AVERAGED_FEATURES)


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily weather per city as newer forecasts revise individual time slots."""
    streams = _replay_tables(spark, data_dir, "weather_responses")
    return responses.update_daily_weather(Lake(spark), *streams).read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation per city, even when readings arrive out of order."""
    streams = _replay_tables(spark, data_dir, "weather_responses")
    return (
        responses.update_latest_conditions(Lake(spark), *streams)
        .read()
        .drop("dt", "bucket")
    )


def stream_playlist_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the playlist track and audio feature streams, keeping tracks not yet matched."""
    streams = _replay_tables(spark, data_dir, "playlist_pages", "feature_batches")
    return responses.update_playlist_features(Lake(spark), *streams).read()


def stream_bulk_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly failure rate of search index bulk loads."""
    streams = _replay_tables(spark, data_dir, "bulk_responses")
    return (
        responses.update_bulk_failure_rates(Lake(spark), *streams)
        .read()
        .drop("landed_on")
    )


def stream_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily count, mean, min and max per mood label as scores arrive."""
    return scores.update_dashboard_totals(*_build_scored_lake(spark, data_dir)).read()


def stream_gloomy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track streaks of three or more consecutive gloomy days per city as scores arrive."""
    streaks = scores.update_gloomy_streaks(*_build_scored_lake(spark, data_dir))
    return scores.gloomy_spells(streaks.read())
