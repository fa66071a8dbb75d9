"""Streaming jobs that process landed provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds

from gloomcast.functions.dates import utc_day
from gloomcast.operators.bulk_results import hourly_failure_rates, summarize_responses
from gloomcast.operators.relational import union_by_name
from gloomcast.operators.weather import daily_weather
from gloomcast.sources import decoders
from gloomcast.sources.dataset import Dataset
from gloomcast.sources.lake import Lake
from gloomcast.sources.payloads import (
    CURRENT,
    FEATURES,
    FORECAST,
    PLAYLIST,
    parse_responses,
)
from gloomcast.streaming.sinks import (
    DeduplicationSpec,
    get_job_folder,
    update_derived_table,
    upsert_latest_events,
)

_SLOT_READINGS = ("dt", "temp", "humidity", "clouds", "wind_speed", "condition")
_DAILY_MEANS = ("temp_avg", "humidity_avg", "clouds_avg", "wind_speed_avg")
_TRACK_KEY = ("region", "fetch_date", "track_id")


def update_daily_weather(lake: Lake, responses: DataFrame) -> Dataset:
    """Update daily weather aggregates per city using the latest forecast for each time slot."""
    slots = decoders.decode_forecast_slots(parse_responses(responses, FORECAST)).dropna(
        subset=_SLOT_READINGS
    )
    events = slots.selectExpr(
        "city",
        "slot_date AS weather_date",
        "response_id",
        "pos",
        "rain_3h",
        *_SLOT_READINGS,
    )
    dedup_spec = DeduplicationSpec(
        ["city", "dt"], ["response_id", "pos"], "weather_date"
    )
    return update_derived_table(
        events,
        dedup_spec,
        _aggregate_daily_weather,
        get_job_folder(lake, "daily_weather"),
    )


def _aggregate_daily_weather(slots: DataFrame) -> DataFrame:
    daily_aggregates = daily_weather(slots, ["city", "weather_date"])
    # Set near-zero means to zero: readings that cancel out leave floating-point error that depends on summation order.
    normalized_means = {
        name: expr(f"IF(abs({name}) <= 1e-9, 0, {name})") for name in _DAILY_MEANS
    }
    return daily_aggregates.withColumns(normalized_means)


def update_latest_conditions(
    lake: Lake, responses: DataFrame, buckets: int = 16
) -> Dataset:
    """Upsert the latest observation per city by event time, so older readings never overwrite newer ones.

    Cities are hash-partitioned into ``buckets`` buckets, and each micro-batch rewrites only those it has readings for.
    The bucket count must not change for the lifetime of the table.
    """
    readings = decoders.decode_current_weather(parse_responses(responses, CURRENT))
    observations = readings.dropna(subset=["dt", "temp"]).selectExpr(
        "city",
        "response_id",
        "try_cast(dt AS timestamp) AS observed_at",
        "temp",
        "humidity",
        "clouds",
        "rain AS rain_1h",
        "get(conditions, 0) AS condition",
        "dt",
        f"int(pmod(xxhash64(city), {buckets:d})) AS bucket",
    )
    dedup_spec = DeduplicationSpec(["city"], ["dt", "response_id"], "bucket")
    return upsert_latest_events(
        observations, dedup_spec, get_job_folder(lake, "latest_conditions")
    )


def update_playlist_features(
    lake: Lake, playlist_responses: DataFrame, feature_responses: DataFrame
) -> Dataset:
    """Update playlist tracks with their audio features, keeping unmatched tracks.

    Features may arrive before or after their track.
    """
    common_columns = (*_TRACK_KEY, "response_id", "pos")
    items = decoders.decode_playlist_items(
        parse_responses(playlist_responses, PLAYLIST)
    )
    features = decoders.decode_audio_features(
        parse_responses(feature_responses, FEATURES)
    )
    events = union_by_name(
        [
            items.selectExpr(*common_columns, "struct(name) AS item"),
            features.selectExpr(
                *common_columns, "struct(valence, energy, tempo) AS features"
            ),
        ]
    )
    events = events.withColumn("is_item", col("item").isNotNull())
    dedup_spec = DeduplicationSpec(
        [*_TRACK_KEY, "is_item"], ["response_id", "pos"], "fetch_date"
    )
    return update_derived_table(
        events,
        dedup_spec,
        _match_track_features,
        get_job_folder(lake, "playlist_features"),
    )


def _match_track_features(events: DataFrame) -> DataFrame:
    agg_exprs = [F.max(name).alias(name) for name in ("item", "features")]
    tracks = events.groupBy(*_TRACK_KEY).agg(*agg_exprs).filter("item IS NOT NULL")
    matched_expr = "features IS NOT NULL AS matched"
    return tracks.selectExpr(*_TRACK_KEY, "item.name", matched_expr, "features.*")


def update_bulk_failure_rates(lake: Lake, responses: DataFrame) -> Dataset:
    """Update bulk indexing failure rates per UTC hour, partitioned by the ``landed_on`` date."""

    def aggregate_hourly_rates(summaries: DataFrame) -> DataFrame:
        return _with_landing_date(hourly_failure_rates(summaries), "hour_start")

    events = _with_landing_date(summarize_responses(responses), "fetched_at").drop(
        "first_failures"
    )
    dedup_spec = DeduplicationSpec(["response_id"], [], "landed_on")
    return update_derived_table(
        events,
        dedup_spec,
        aggregate_hourly_rates,
        get_job_folder(lake, "bulk_failures"),
    )


def _with_landing_date(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn("landed_on", utc_day(unix_seconds(timestamp_column)))
