"""Test data builders. All locations, songs, readings and payloads are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gloomcast.sources.tables import TABLE_SCHEMAS

FETCHED_AT = datetime(2024, 5, 1, 2, 0, 0, 123456, tzinfo=UTC)
MIDNIGHT_EPOCH_SECONDS = int(datetime(2024, 5, 1, tzinfo=UTC).timestamp())
SPECIAL_CHARS_TEXT = ' Ünï "quoted", back\\slash\nnew line 日本 🎵 '


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Wednesday, 1 May 2024."""
    return date(2024, 4, 30) + timedelta(days=day_number)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet_file(path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_lake_file(lake, path: str, content) -> None:
    """Write a file under the lake root, serializing non-string content as indented JSON."""
    file = Path(str(lake.root / path))
    file.parent.mkdir(parents=True, exist_ok=True)
    if not isinstance(content, str):
        content = json.dumps(content, indent=2, default=str, ensure_ascii=False)
    file.write_text(content, "utf-8")


def write_input_tables(folder, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def site(city="Alby", region="north", country="XA", lat=50.0, lon=5.0) -> dict:
    return dict(city=city, country=country, region=region, lat=lat, lon=lon)


def track(name="Song", artist="Band", **fields) -> dict:
    return (
        dict(track_id=f"id-{name}", name=name, artists=[artist], valence=0.5) | fields
    )


def chart(snapshot_id, tracks, region="north", on=1, source="lastfm", **fields) -> dict:
    metadata = dict(snapshot_id=snapshot_id, fetch_date=day(on), fetched_at=FETCHED_AT)
    return (
        metadata
        | dict(source=source, region=region, country="XA", tracks=tracks)
        | fields
    )


def daily(on=1, **fields) -> dict:
    defaults = dict(
        temp_avg=12.0,
        humidity_avg=0.0,
        clouds_avg=0.0,
        total_rain_3h=0.0,
        is_rainy=False,
    )
    return dict(date=day(on)) | defaults | fields


def forecast(snapshot_id, days, city="Alby", on=1, **site_fields) -> dict:
    metadata = dict(snapshot_id=snapshot_id, fetch_date=day(on), fetched_at=FETCHED_AT)
    return metadata | site(city, **site_fields) | dict(forecast_daily=days)


def city_day(city="Alby", on=1, index=0.5, **fields) -> dict:
    score = dict(
        depression_index=index, mood_category="Calm", avg_valence=0.5, track_count=1
    )
    return (
        site(city)
        | daily(on)
        | score
        | dict(computation_date=day(on), source="lastfm")
        | fields
    )


def make_response(response_id, body, on=1, **request_fields) -> dict:
    """Build a raw API response record, serializing ``body`` as JSON unless it is a str or None."""
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    record = dict(
        response_id=response_id,
        fetch_date=day(on),
        fetched_at=FETCHED_AT,
        payload=payload,
    )
    request_defaults = dict(
        region="north",
        country_name="northland",
        page=0,
        city="Alby",
        endpoint="forecast",
    )
    return record | request_defaults | request_fields


def slot(hour=0, temp=10.0, code=800, **fields) -> dict:
    return {
        "dt": MIDNIGHT_EPOCH_SECONDS + int(hour * 3600),
        "main": {"temp": temp, "humidity": 50, "feels_like": temp, "pressure": 1010},
        "clouds": {"all": 20},
        "wind": {"speed": 3},
        "weather": [{"id": code}],
    } | fields


def make_listener_payload(*names: str) -> dict:
    return {
        "tracks": {
            "track": [{"name": name, "artist": {"name": "Band"}} for name in names]
        }
    }


def make_playlist_payload(*ids: str, more: bool = False) -> dict:
    items = [
        {"track": {"id": id_, "name": f"Song {id_}", "artists": []}} for id_ in ids
    ]
    return {"items": items, "next": "another-page" if more else None}


def make_audio_features_payload(*ids: str, valence: float = 0.5) -> dict:
    return {"audio_features": [{"id": id_, "valence": valence} for id_ in ids]}


def make_bulk_response_payload(**errors: str | None) -> dict:
    """Build a bulk API response from a mapping of document IDs to error types."""
    items = [
        {
            "_id": id_,
            "status": 400 if error else 201,
            "error": error and {"type": error},
        }
        for id_, error in errors.items()
    ]
    return {"errors": False, "items": [{"index": item} for item in items]}


def history(spark: SparkSession, *days: dict) -> DataFrame:
    return create_df(spark, "mood_history", days)


def snapshots(spark: SparkSession, *charts: dict) -> DataFrame:
    return create_df(spark, "chart_snapshots", charts)


def create_weather_snapshots_df(spark: SparkSession, *forecasts: dict) -> DataFrame:
    return create_df(spark, "weather_snapshots", forecasts)
