"""Schemas for each provider's JSON payloads, with strict parsing and validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gloomcast.functions.json import with_parsed_json
from gloomcast.schemas import TRACK_FEATURES


@dataclass(frozen=True)
class Feed:
    """The schema and validation rules for one response type.

    ``container`` is the path to the data within the parsed ``body``, and ``complete`` is a SQL
    predicate on ``body`` that checks that all required fields are present.
    """

    name: str
    schema: str
    container: str
    complete: str = "true"
    request_key: str = "region"

    def select(self, responses_df: DataFrame) -> DataFrame:
        """Filter responses to this feed. Weather feeds share a table and differ by endpoint."""
        return (
            responses_df.filter(f"endpoint = '{self.name}'")
            if self in WEATHER_FEEDS
            else responses_df
        )


def _all_not_null_sql(parent: str, *fields: str) -> str:
    return " AND ".join(f"{parent}.{field} IS NOT NULL" for field in fields)


CHART = Feed(
    name="chart",
    schema="""struct<tracks: struct<track: array<struct<
        name: string, listeners: string, artist: struct<name: string>>>>>""",
    container="body.tracks.track",
    complete=f"forall(body.tracks.track, entry -> {_all_not_null_sql('entry', 'name', 'artist.name')})",
)

PLAYLIST = Feed(
    name="playlist",
    schema="""struct<next: string, items: array<struct<track: struct<
        id: string, name: string, artists: array<struct<name: string>>>>>>""",
    container="body.items",
)

FEATURES = Feed(
    name="features",
    schema=f"struct<audio_features: array<{TRACK_FEATURES.simpleString()}>>",
    container="body.audio_features",
)

_SLOT_FIELDS = ("dt", "main.temp", "main.humidity", "clouds.all", "wind.speed")
FORECAST = Feed(
    name="forecast",
    schema="""struct<list: array<struct<
        dt: bigint, main: struct<temp: double, humidity: double>, clouds: struct<all: double>,
        wind: struct<speed: double>, rain: struct<`3h`: double>,
        weather: array<struct<id: int>>>>>""",
    container="body.list",
    complete=f"""forall(body.list, slot ->
        {_all_not_null_sql('slot', *_SLOT_FIELDS)} AND get(slot.weather, 0).id IS NOT NULL)""",
    request_key="city",
)

CURRENT = Feed(
    name="current",
    schema="""struct<
        dt: bigint, timezone: int,
        main: struct<temp: double, feels_like: double, pressure: double, humidity: double>,
        wind: struct<speed: double, deg: double>, clouds: struct<all: double>,
        weather: array<struct<id: int>>, rain: struct<`1h`: double>>""",
    container="body.main",
    complete=_all_not_null_sql(
        "body", *_SLOT_FIELDS, "main.feels_like", "main.pressure", "weather"
    ),
    request_key="city",
)

# Maps each daily measure to its archive array field and the default for missing values.
ARCHIVE_SERIES = {
    "temp_avg": ("temperature_2m_mean", 15.0),
    "temp_min": ("temperature_2m_min", 10.0),
    "temp_max": ("temperature_2m_max", 20.0),
    "humidity_avg": ("relative_humidity_2m_mean", 50.0),
    "clouds_avg": ("cloud_cover_mean", 30.0),
    "wind_speed_avg": ("wind_speed_10m_mean", 5.0),
    "total_rain_3h": ("precipitation_sum", 0.0),
}
ARCHIVE_LISTS = tuple(series for series, _ in ARCHIVE_SERIES.values())
_ARCHIVE_FIELDS = ", ".join(f"{series}: array<double>" for series in ARCHIVE_LISTS)
ARCHIVE = Feed(
    name="archive",
    schema=f"struct<daily: struct<{_ARCHIVE_FIELDS}>>",
    container="body.daily",
    complete=_all_not_null_sql(
        "body.daily",
        *[series for series in ARCHIVE_LISTS if series != "precipitation_sum"],
    ),
    request_key="city",
)

BULK = Feed(
    name="bulk",
    schema="""struct<items: array<struct<index: struct<
        _id: string, status: int, error: struct<type: string>>>>>""",
    container="body.items",
)

CATALOG = Feed(
    name="catalog", schema="map<string, array<array<string>>>", container="body"
)

WEATHER_FEEDS = (FORECAST, CURRENT, ARCHIVE)


def parse_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's payloads into ``body``, which is null unless the payload is a JSON object."""
    return with_parsed_json(feed.select(responses_df), "body", "payload", feed.schema)


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``response_id``."""
    return responses_df.dropDuplicates(["response_id"])


def parse_distinct_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate a feed's responses, then apply ``parse_responses``."""
    return parse_responses(deduplicate_responses(feed.select(responses_df)), feed)


def validate_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``body`` and ``reason``, which names the first failed check or is null if all pass."""
    return parse_responses(responses_df, feed).selectExpr(
        "*",
        f"""CASE WHEN payload IS NULL OR payload = '' THEN 'empty'
                 WHEN body IS NULL THEN 'malformed'
                 WHEN {feed.container} IS NULL THEN 'no_data'
                 WHEN NOT ({feed.complete}) THEN 'missing_field'
            END AS reason""",
    )


def select_validation_results(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Project validated responses onto the columns shared by all feeds."""
    return validated_df.selectExpr(
        f"'{feed.name}' AS feed",
        "response_id",
        f"{feed.request_key} AS request_key",
        "fetch_date",
        "fetched_at",
        "reason",
        "payload",
    )


def quarantine(validated_df: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Split validated responses into accepted rows and quarantine records."""
    accepted_df = validated_df.filter("reason IS NULL").drop("payload", "reason")
    rejected_df = select_validation_results(
        validated_df.filter("reason IS NOT NULL"), feed
    )
    return accepted_df, rejected_df
