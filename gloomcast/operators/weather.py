"""From three-hourly readings to daily weather snapshots, and from snapshots to flat days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, first, struct, when

from gloomcast.functions.dates import SECONDS_PER_DAY
from gloomcast.functions.numeric import round_to_tenth, round_to_tenth_sql
from gloomcast.operators.relational import (
    top_n_per_group,
    latest_per_partition_key,
    latest_per_key,
    union_by_name,
)
from gloomcast.operators.sites import enrich_with_site
from gloomcast.schemas import DAILY_WEATHER_COLUMNS, LOCATION_COLUMNS, WEATHER_MEASURES

SNAPSHOT_KEY = ("city", "fetch_date")

# Condition codes below this one stand for thunder, drizzle, rain, snow or fog.
CLEAR_SKY_CODE = 800

# The archive's humidity and cloud cover are kept as they come.
ROUNDED_ARCHIVE_MEASURES = (
    "temp_avg",
    "temp_min",
    "temp_max",
    "wind_speed_avg",
    "total_rain_3h",
)


def daily_weather(
    slots: DataFrame, keys: Sequence[str], rainy_below: int = CLEAR_SKY_CODE
) -> DataFrame:
    """Reduce slots to one row per ``keys``, which name a place and a day, however few it has.

    A day is rainy if any slot's condition says so, whatever amount fell.
    """
    return slots.groupBy(*keys).agg(
        count("*").cast("int").alias("slots"),
        avg("temp").alias("temp_avg"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        avg("humidity").alias("humidity_avg"),
        avg("clouds").alias("clouds_avg"),
        avg("wind_speed").alias("wind_speed_avg"),
        F.sum("rain_3h").alias("total_rain_3h"),
        (F.min("condition") < rainy_below).alias("is_rainy"),
    )


def round_weather_measures(
    days: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Daily weather at the precision in which it is stored."""
    return days.withColumns({measure: round_to_tenth(measure) for measure in measures})


def with_daily_forecast(
    forecasts: DataFrame, rainy_below: int = CLEAR_SKY_CODE
) -> DataFrame:
    """Put ``forecast_daily`` in the place of each forecast's parsed ``body``.

    These are the figures of ``daily_weather`` at one decimal and in date order, found in the row.
    They mean nothing for a forecast that lacks readings.
    """

    def total(values: str) -> str:
        return f"aggregate({values}, 0D, (sum, value) -> sum + coalesce(value, 0))"

    figures = {
        "temp_avg": f"{total('slots.main.temp')} / size(slots)",
        "temp_min": "array_min(slots.main.temp)",
        "temp_max": "array_max(slots.main.temp)",
        "humidity_avg": f"{total('slots.main.humidity')} / size(slots)",
        "clouds_avg": f"{total('slots.clouds.all')} / size(slots)",
        "wind_speed_avg": f"{total('slots.wind.speed')} / size(slots)",
        "total_rain_3h": total("slots.rain.`3h`"),
    }
    day_of = f"floor({{}} / {SECONDS_PER_DAY})".format
    by_day = f"""transform(
        sort_array(array_distinct(transform(body.list, slot -> {day_of('slot.dt')}))),
        number -> filter(body.list, slot -> {day_of('slot.dt')} <=> number))"""
    exact = f"""transform({by_day}, slots -> struct(
        date_from_unix_date(try_cast({day_of('slots[0].dt')} AS int)) AS date,
        {', '.join(f'{value} AS {name}' for name, value in figures.items())},
        exists(slots, slot -> get(slot.weather, 0).id < {rainy_below:d}) AS is_rainy))"""
    rounded = f"""transform({exact}, day -> struct(
        day.date AS date,
        {', '.join(f"{round_to_tenth_sql('day.' + name)} AS {name}" for name in figures)},
        day.is_rainy AS is_rainy))"""
    return forecasts.withColumn("forecast_daily", expr(rounded)).drop("body")


def nest_weather_snapshot(
    forecasts: DataFrame, observations: DataFrame, sites: DataFrame
) -> DataFrame:
    """One snapshot per site and date with a forecast: its newest, and its newest observation.

    Both are chosen in one aggregation, and the site is looked up only for what remains.
    """
    reading = """struct(timezone, array(struct(
        dt, temp, feels_like, pressure, humidity, wind_speed, wind_deg, clouds,
        transform(conditions, code -> named_struct('id', code)) AS weather, rain)) AS data)"""
    shared = (*SNAPSHOT_KEY, "response_id")
    parts = [
        forecasts.selectExpr(
            *shared, "(response_id, fetched_at, forecast_daily) AS forecast"
        ),
        observations.selectExpr(*shared, f"{reading} AS reading"),
    ]
    newest = [
        expr(f"max_by({part}, IF({part} IS NULL, NULL, response_id)) AS {part}")
        for part in ("forecast", "reading")
    ]
    chosen = union_by_name(parts).groupBy(*SNAPSHOT_KEY).agg(*newest)
    return enrich_with_site(chosen.filter("forecast IS NOT NULL"), sites).selectExpr(
        "forecast.response_id AS snapshot_id",
        *LOCATION_COLUMNS,
        "fetch_date",
        "forecast.fetched_at",
        "string(NULL) AS source",
        "IF(reading IS NULL, NULL, struct(lat, lon, reading.timezone, reading.data)) AS current",
        "forecast.forecast_daily",
    )


def build_archive_snapshots(days: DataFrame, sites: DataFrame) -> DataFrame:
    """File the newest version of each archive day as a one-day snapshot under its own date."""
    newest = enrich_with_site(
        latest_per_key(days, ["city", "date"], ["response_id"]), sites
    )
    return round_weather_measures(newest, ROUNDED_ARCHIVE_MEASURES).selectExpr(
        "response_id AS snapshot_id",
        *LOCATION_COLUMNS,
        "date AS fetch_date",
        "fetched_at",
        "'archive' AS source",
        f"array(struct(date, {', '.join(DAILY_WEATHER_COLUMNS)})) AS forecast_daily",
    )


def latest_weather(snapshots: DataFrame, folders: int | None = None) -> DataFrame:
    """The newest snapshot of each city and fetch date.

    Given the number of ``folders`` that they fill, they come grouped by date.
    """
    if folders is None:
        return latest_per_key(snapshots, SNAPSHOT_KEY, ["snapshot_id"])
    return latest_per_partition_key(
        snapshots, ["fetch_date"], "city", ["snapshot_id"], folders
    )


def flatten_weather(snapshots: DataFrame) -> DataFrame:
    """One row per day of each snapshot, under both its ``fetch_date`` and its ``weather_date``."""
    days = snapshots.selectExpr(
        *LOCATION_COLUMNS, "fetch_date", "posexplode(forecast_daily) AS (pos, day)"
    )
    measures = [f"day.{name}" for name in DAILY_WEATHER_COLUMNS]
    return days.selectExpr(
        *LOCATION_COLUMNS, "fetch_date", "pos", "day.date AS weather_date", *measures
    )


def _select_daily_arrays(snapshots: DataFrame, measures: Sequence[str]) -> DataFrame:
    """The days as parallel lists, which unlike whole days read only their own columns."""
    lists = [f"forecast_daily.{name}" for name in measures]
    return snapshots.selectExpr(
        *LOCATION_COLUMNS,
        "fetch_date",
        "snapshot_id",
        "forecast_daily.date AS dates",
        *lists,
    )


def explode_forecast_days(snapshots: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Some measures of the newest snapshots: each date's first entry, with its ``lead_days``."""
    entries = f"posexplode(arrays_zip(dates, {', '.join(measures)})) AS (pos, day)"
    return (
        latest_weather(_select_daily_arrays(snapshots, measures))
        .selectExpr(*LOCATION_COLUMNS, "fetch_date", "dates", entries)
        .filter("array_position(dates, day.dates) = pos + 1")
        .select(*LOCATION_COLUMNS, "fetch_date", "day.*")
        .withColumnRenamed("dates", "weather_date")
        .withColumn("lead_days", datediff("weather_date", "fetch_date"))
    )


def summarize_weather(snapshots: DataFrame) -> DataFrame:
    """Reduce every snapshot to the first entry for its own day, row by row. Works on streams."""
    own_day = expr("int(array_position(dates, fetch_date)) - 1")
    lists = _select_daily_arrays(snapshots, DAILY_WEATHER_COLUMNS).withColumn(
        "own_day", own_day
    )
    return lists.selectExpr(
        *LOCATION_COLUMNS,
        "fetch_date",
        "snapshot_id",
        "own_day >= 0 AS has_own_day",
        *[f"get({name}, own_day) AS {name}" for name in DAILY_WEATHER_COLUMNS],
    )


def get_latest_weather_summaries(summaries: DataFrame) -> DataFrame:
    """The newest summary of each city and date, if it covers its own day."""
    return latest_weather(summaries).filter("has_own_day").drop("has_own_day")


def get_observed_weather(snapshots: DataFrame) -> DataFrame:
    """Each city's weather as known on the day itself, which is what gets scored.

    Earlier snapshots forecast the same day too, and using them would count it several times.
    """
    return get_latest_weather_summaries(summarize_weather(snapshots))


def get_observed_weather_from_days(weather_days: DataFrame) -> DataFrame:
    """``observed_weather`` for snapshots that are already flat."""
    own_days = weather_days.filter("weather_date = fetch_date")
    return top_n_per_group(own_days, SNAPSHOT_KEY, ["pos"], 1).drop(
        "rank", "pos", "weather_date"
    )


def _mean_absolute_error(measure: str) -> Column:
    return expr(f"avg(abs({measure} - actual.{measure}))")


def forecast_error_by_lead(snapshots: DataFrame) -> DataFrame:
    """How far forecasts were from the same-day figures, by country and days of lead."""
    compared = ("temp_avg", "humidity_avg", "clouds_avg", "total_rain_3h", "is_rainy")
    same_day = when(col("lead_days") == 0, struct(*compared))
    actual = first(same_day, ignorenulls=True).over(
        Window.partitionBy("city", "weather_date")
    )
    return (
        explode_forecast_days(snapshots, compared)
        .filter("lead_days >= 0")
        .withColumn("actual", actual)
        .filter("lead_days > 0 AND actual IS NOT NULL")
        .groupBy("country", "lead_days")
        .agg(
            count("*").alias("pairs"),
            _mean_absolute_error("temp_avg").alias("temp_mae"),
            _mean_absolute_error("humidity_avg").alias("humidity_mae"),
            _mean_absolute_error("clouds_avg").alias("clouds_mae"),
            _mean_absolute_error("total_rain_3h").alias("rain_mae"),
            expr("avg(double(is_rainy = actual.is_rainy)) AS rain_agreement"),
        )
    )
