"""Decode parsed payloads into typed rows.

Every decoder takes responses with the ``body`` column added by ``payloads.parse_responses`` and
passes their other columns through. Unless noted, decoders are stateless and support streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gloomcast.functions.dates import utc_day
from gloomcast.schemas import AUDIO_FEATURES, REGION_DAY_KEY
from gloomcast.sources.payloads import ARCHIVE_LISTS, ARCHIVE_SERIES

KMH_PER_METRE_PER_SECOND = 3.6

# Precipitation threshold, in millimetres, above which an archive day counts as rainy.
RAINY_ABOVE_MM = 0.5


def _passthrough_columns(parsed_df: DataFrame) -> list[str]:
    return [name for name in parsed_df.columns if name not in ("payload", "body")]


def _explode_items(
    parsed_df: DataFrame, array_expr: str, *field_exprs: str
) -> DataFrame:
    """Explode an array into rows with ``pos`` and ``field_exprs`` evaluated on each ``item``."""
    passthrough_cols = _passthrough_columns(parsed_df)
    items_df = parsed_df.selectExpr(
        *passthrough_cols, f"posexplode({array_expr}) AS (pos, item)"
    )
    return items_df.selectExpr(*passthrough_cols, "pos", *field_exprs)


def decode_chart_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return one row per listener chart entry. Counts that are not plain digits default to 0."""
    return _explode_items(
        parsed_df,
        "body.tracks.track",
        "item.name",
        "item.artist.name AS artist",
        r"IF(item.listeners RLIKE r'\A[0-9]{1,18}\z', bigint(item.listeners), 0) AS listeners",
    )


_PLAYABLE_TRACKS = "filter(body.items.track, track -> track.id <> '')"


def decode_playlist_items(parsed_df: DataFrame) -> DataFrame:
    """Return one row per playlist track that has an id; ``pos`` is relative to the page."""
    return _explode_items(
        parsed_df,
        _PLAYABLE_TRACKS,
        "item.id AS track_id",
        "item.name",
        "coalesce(item.artists.name, array()) AS artists",
    )


def decode_playlist_pages(pages_df: DataFrame) -> DataFrame:
    """Decode deduplicated playlist pages into tracks, numbering ``pos`` across pages.

    Offsets are a running total over pages, computed before exploding them. Batch only.
    """
    preceding_pages_window = (
        Window.partitionBy(*REGION_DAY_KEY)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.sum(F.expr(f"size({_PLAYABLE_TRACKS})")).over(preceding_pages_window)
    items_df = decode_playlist_items(pages_df.withColumn("offset", offset))
    return items_df.withColumn("pos", F.expr("int(pos + coalesce(offset, 0))")).drop(
        "offset"
    )


def decode_audio_features(parsed_df: DataFrame) -> DataFrame:
    """Explode audio feature batches, dropping entries without a track id."""
    feature_exprs = [f"item.{feature}" for feature in AUDIO_FEATURES]
    features_df = _explode_items(
        parsed_df, "body.audio_features", "item.id AS track_id", *feature_exprs
    )
    return features_df.filter("track_id <> ''")


def decode_forecast_slots(parsed_df: DataFrame) -> DataFrame:
    """Return one row per three-hour forecast slot, keeping only its first condition code."""
    slots_df = _explode_items(
        parsed_df,
        "body.list",
        "item.dt",
        "item.main.temp",
        "item.main.humidity",
        "item.clouds.all AS clouds",
        "item.wind.speed AS wind_speed",
        "coalesce(item.rain.`3h`, 0) AS rain_3h",
        "get(item.weather, 0).id AS condition",
    )
    return slots_df.withColumns(
        {"slot_time": col("dt").try_cast("timestamp"), "slot_date": utc_day(col("dt"))}
    )


def decode_current_weather(parsed_df: DataFrame) -> DataFrame:
    """Flatten each response to one observation. Time zone, wind direction and rain default to 0."""
    return parsed_df.selectExpr(
        *_passthrough_columns(parsed_df),
        "coalesce(body.timezone, 0) AS timezone",
        "body.dt",
        "body.main.*",
        "body.wind.speed AS wind_speed",
        "coalesce(body.wind.deg, 0) AS wind_deg",
        "body.clouds.all AS clouds",
        "coalesce(body.rain.`1h`, 0) AS rain",
        "body.weather.id AS conditions",
    )


def decode_archive_daily(
    parsed_df: DataFrame,
    zero_is_missing: bool = True,
    wind_divisor: float = 1.0,
    rain_threshold_mm: float = RAINY_ABOVE_MM,
) -> DataFrame:
    """Zip the archive's parallel arrays into daily rows, filling missing readings with defaults.

    With ``zero_is_missing``, a reading of exactly 0 is also treated as missing; disable it to keep
    freezing and cloudless days. ``wind_divisor`` applies to measured wind speed, not its default.
    """
    arrays_sql = ", ".join(
        f"coalesce(body.daily.{series}, array())" for series in ARCHIVE_LISTS
    )
    reading_exprs = {
        measure: f"item.`{index}`" for index, measure in enumerate(ARCHIVE_SERIES)
    }
    if zero_is_missing:
        reading_exprs = {
            measure: f"nullif({expr}, 0)" for measure, expr in reading_exprs.items()
        }
    reading_exprs["wind_speed_avg"] += f" / {float(wind_divisor)}D"
    missing_count_sql = " + ".join(
        f"int({expr} IS NULL)" for expr in reading_exprs.values()
    )
    daily_df = _explode_items(
        parsed_df,
        f"arrays_zip({arrays_sql})",
        "date_add(fetch_date, pos) AS date",
        *[
            f"coalesce({reading_exprs[measure]}, {default}D) AS {measure}"
            for measure, (_, default) in ARCHIVE_SERIES.items()
        ],
        f"{missing_count_sql} AS defaults_used",
    )
    return daily_df.withColumn(
        "is_rainy", col("total_rain_3h") > rain_threshold_mm
    ).drop("pos")


def decode_bulk_items(parsed_df: DataFrame) -> DataFrame:
    """Return the indexing result for each document in a bulk request."""
    return _explode_items(
        parsed_df,
        "body.items.index",
        "item._id AS doc_id",
        "item.status",
        "item.error IS NOT NULL AS failed",
        "item.error.type AS error_type",
    )


def decode_catalog_lists(parsed_df: DataFrame) -> DataFrame:
    """Return one row per catalog key, with its ``songs`` as ``[title, artist]`` pairs."""
    return parsed_df.selectExpr(
        *_passthrough_columns(parsed_df), "explode(body) AS (catalog_key, songs)"
    )
