"""Temporal and geographic aggregates of the scored history. Each takes ``dashboard_filter`` output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from gloomcast.functions.dates import week_start
from gloomcast.functions.numeric import round_to_nine_decimals
from gloomcast.schemas import INDEX_COLUMN


def worst_week_per_city(
    scored: DataFrame, days: int = 7, min_scored_days: int = 4
) -> DataFrame:
    """Return each city's rolling window with the highest mean index, along with its overall mean.

    A window spans ``days`` calendar days, ends on a scored day and must contain at least
    ``min_scored_days`` scored days. Ties are broken by the earliest end date.
    """
    city_window = Window.partitionBy("city").orderBy("day")
    rolling_window = city_window.rangeBetween(1 - days, 0)
    rolling_stats = scored.withColumn("day", unix_date("date")).withColumns(
        {
            "week_end": col("date"),
            "days_scored": count("*").over(rolling_window).cast("int"),
            "week_mean": avg(INDEX_COLUMN).over(rolling_window),
        }
    )
    sort_key = struct(round_to_nine_decimals(col("week_mean")), -col("day"))
    worst_week = max_by(
        struct("week_end", "days_scored", "week_mean"),
        when(col("days_scored") >= min_scored_days, sort_key),
    )
    return (
        rolling_stats.groupBy("city")
        .agg(worst_week.alias("worst"), avg(INDEX_COLUMN).alias("city_mean"))
        .filter("worst IS NOT NULL")
        .select("city", "worst.*", "city_mean")
    )


def _partial_aggregates() -> list[Column]:
    return [
        count("*").alias("days"),
        F.sum(INDEX_COLUMN).alias("index_sum"),
        F.max(INDEX_COLUMN).alias("index_max"),
    ]


def _final_aggregates() -> list[Column]:
    return [
        F.sum("days").alias("city_days"),
        count_distinct("city").alias("cities"),
        (F.sum("index_sum") / F.sum("days")).alias("mean_index"),
        F.max("index_max").alias("max_index"),
    ]


def weekly_geo_rollup(scored: DataFrame) -> DataFrame:
    """Roll up the index by week at the region, country and world levels.

    Rows are pre-aggregated by city and week before being expanded to the three levels.
    """
    city_weeks = scored.groupBy(
        "city", "region", "country", week_start("date").alias("week_start")
    ).agg(
        *_partial_aggregates(),
        count_if("is_rainy").alias("rainy"),
        count("is_rainy").alias("flagged"),
    )
    levels_sql = "stack(3, 'region', region, 'country', country, 'world', 'all') AS (level, place)"
    return (
        city_weeks.selectExpr("*", levels_sql)
        .groupBy("level", "place", "week_start")
        .agg(
            *_final_aggregates(),
            try_divide(F.sum("rainy"), F.sum("flagged")).alias("rainy_share"),
        )
    )


def aggregate_heatmap_cells(
    scored: DataFrame, cell_sizes: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate the index into square grid cells for each of ``cell_sizes``, given in degrees."""
    city_aggregates = scored.groupBy("city", "lat", "lon").agg(*_partial_aggregates())
    return (
        city_aggregates.withColumn("cell_degrees", explode(lit(list(cell_sizes))))
        .groupBy(
            "cell_degrees",
            expr("int(floor(lat / cell_degrees)) AS cell_y"),
            expr("int(floor(lon / cell_degrees)) AS cell_x"),
        )
        .agg(*_final_aggregates())
    )


def approx_daily_percentiles(
    scored: DataFrame,
    measures: Sequence[str] = (INDEX_COLUMN, "total_rain_3h"),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate daily p10, p50 and p90 with a relative rank error of at most ``1 / accuracy``."""
    unpivoted = scored.unpivot("date", list(measures), "measure", "value").filter(
        "value IS NOT NULL"
    )
    percentiles = unpivoted.groupBy("date", "measure").agg(
        count("*").alias("n"),
        percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("p"),
    )
    return percentiles.selectExpr(
        "date", "measure", "n", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90"
    )
