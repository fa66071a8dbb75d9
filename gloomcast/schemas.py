"""Explicit schemas for the input tables and lake datasets. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LISTENER_SOURCE = "lastfm"
PLAYLIST_SOURCE = "spotify"
CATALOG_SOURCE = "catalog"
GLOBAL_CHART = "global"

REGION_DAY_KEY = ("region", "fetch_date")

# Label for the total row across all dates in a per-day report.
ALL_DAYS = "all"

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *make_struct(**fields)])


_LOCATION_FIELDS = dict(
    city=STRING, country=STRING, region=STRING, lat=DOUBLE, lon=DOUBLE
)
LOCATION_COLUMNS = tuple(_LOCATION_FIELDS)

_AUDIO_FEATURE_FIELDS = dict(
    danceability=DOUBLE,
    energy=DOUBLE,
    key=INT,
    loudness=DOUBLE,
    mode=INT,
    speechiness=DOUBLE,
    acousticness=DOUBLE,
    instrumentalness=DOUBLE,
    liveness=DOUBLE,
    valence=DOUBLE,
    tempo=DOUBLE,
    duration_ms=LONG,
    time_signature=INT,
)
AUDIO_FEATURES = tuple(_AUDIO_FEATURE_FIELDS)

# Audio features with values in the range [0, 1].
UNIT_INTERVAL_FEATURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)
AVERAGED_FEATURES = (
    "valence",
    "energy",
    "danceability",
    "acousticness",
    "tempo",
    "loudness",
)
AVG_FEATURE_COLUMNS = tuple(f"avg_{feature}" for feature in AVERAGED_FEATURES)

WEATHER_MEASURES = (
    "temp_avg",
    "temp_min",
    "temp_max",
    "humidity_avg",
    "clouds_avg",
    "wind_speed_avg",
    "total_rain_3h",
)
_DAILY_WEATHER_FIELDS = dict(dict.fromkeys(WEATHER_MEASURES, DOUBLE), is_rainy=BOOLEAN)
DAILY_WEATHER_COLUMNS = tuple(_DAILY_WEATHER_FIELDS)

# Weather measures used as predictors of the depression index in statistics and models.
WEATHER_PREDICTORS = (
    "temp_avg",
    "humidity_avg",
    "clouds_avg",
    "total_rain_3h",
    "wind_speed_avg",
)

INDEX_COLUMN = "depression_index"
MEASURES = (*WEATHER_MEASURES, *AVG_FEATURE_COLUMNS, INDEX_COLUMN)

# Lookup tables

SITES = make_struct(**_LOCATION_FIELDS)
COUNTRY_NAMES = make_struct(country=STRING, country_name=STRING)
PLAYLISTS = make_struct(region=STRING, playlist_id=STRING)
CHART_CATALOGS = make_struct(week_start=DATE, payload=STRING)
SONG_FEATURES = make_struct(
    feature_id=LONG, name=STRING, artist=STRING, **_AUDIO_FEATURE_FIELDS
)

# Provider responses


def _make_response_schema(**request_fields: DataType) -> StructType:
    return make_struct(
        response_id=LONG,
        **request_fields,
        fetch_date=DATE,
        fetched_at=TIMESTAMP,
        payload=STRING,
    )


CHART_RESPONSES = _make_response_schema(region=STRING, country_name=STRING)
PAGED_RESPONSES = _make_response_schema(region=STRING, page=INT)
WEATHER_RESPONSES = _make_response_schema(endpoint=STRING, city=STRING)
BULK_RESPONSES = _make_response_schema()
TRACK_FEATURES = make_struct(id=STRING, **_AUDIO_FEATURE_FIELDS)

QUARANTINE = _make_response_schema(feed=STRING, request_key=STRING, reason=STRING)
VALIDATED_RESPONSES = _make_response_schema(
    feed=STRING, request_key=STRING, reason=STRING, verdict=STRING
)

# Raw layer

_TRACK_FIELDS = dict(
    track_id=STRING,
    name=STRING,
    artists=ArrayType(STRING),
    lastfm_listeners=LONG,
    **_AUDIO_FEATURE_FIELDS,
)
_CHART_FIELDS = dict(
    snapshot_id=LONG,
    source=STRING,
    region=STRING,
    fetch_date=DATE,
    fetched_at=TIMESTAMP,
    country=STRING,
    city=STRING,
    country_name=STRING,
    track_count=LONG,
)
CHART_SNAPSHOTS = make_struct(
    **_CHART_FIELDS, tracks=ArrayType(make_struct(**_TRACK_FIELDS))
)

# A chart snapshot plus provenance fields that only some ingestion jobs populate.
RAW_CHARTS = make_struct(
    **_CHART_FIELDS,
    weather_mood=STRING,
    week_start=DATE,
    catalog_key=STRING,
    tracks=ArrayType(make_struct(**_TRACK_FIELDS, entry=INT)),
)

_OBSERVATION = make_struct(
    dt=LONG,
    temp=DOUBLE,
    feels_like=DOUBLE,
    pressure=DOUBLE,
    humidity=DOUBLE,
    wind_speed=DOUBLE,
    wind_deg=DOUBLE,
    clouds=DOUBLE,
    weather=ArrayType(make_struct(id=INT)),
    rain=DOUBLE,
)
WEATHER_SNAPSHOTS = make_struct(
    snapshot_id=LONG,
    **_LOCATION_FIELDS,
    fetch_date=DATE,
    fetched_at=TIMESTAMP,
    source=STRING,
    current=make_struct(
        lat=DOUBLE, lon=DOUBLE, timezone=INT, data=ArrayType(_OBSERVATION)
    ),
    forecast_daily=ArrayType(make_struct(date=DATE, **_DAILY_WEATHER_FIELDS)),
)

# Formatted layer

_CHART_ENTRY_FIELDS = dict(
    source=STRING, region=STRING, fetch_date=DATE, pos=INT, track_id=STRING, name=STRING
)
TRACKS = make_struct(
    **_CHART_ENTRY_FIELDS, artists=STRING, **_AUDIO_FEATURE_FIELDS, listeners=LONG
)
NEUTRAL_TRACKS = make_struct(
    **_CHART_ENTRY_FIELDS,
    artist=STRING,
    **_AUDIO_FEATURE_FIELDS,
    listeners=LONG,
    ingestion_date=DATE,
)
WEATHER_DAYS = make_struct(
    **_LOCATION_FIELDS,
    fetch_date=DATE,
    pos=INT,
    weather_date=DATE,
    **_DAILY_WEATHER_FIELDS,
)

# Combined layer

COMBINED = make_struct(
    city=STRING,
    country=STRING,
    region=STRING,
    date=DATE,
    lat=DOUBLE,
    lon=DOUBLE,
    **_DAILY_WEATHER_FIELDS,
    **dict.fromkeys(AVG_FEATURE_COLUMNS, DOUBLE),
    track_count=LONG,
    depression_index=DOUBLE,
    mood_category=STRING,
    computation_date=DATE,
    source=STRING,
)

# Like a search index, the serving table stores its measures as 32-bit types.
SERVING = make_struct(
    doc_id=STRING,
    city=STRING,
    country=STRING,
    region=STRING,
    date=DATE,
    location=make_struct(lat=DOUBLE, lon=DOUBLE),
    **dict.fromkeys(WEATHER_MEASURES, FLOAT),
    is_rainy=BOOLEAN,
    **dict.fromkeys(AVG_FEATURE_COLUMNS, FLOAT),
    track_count=INT,
    depression_index=FLOAT,
    mood_category=STRING,
    computation_date=DATE,
    source=STRING,
)
