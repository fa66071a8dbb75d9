"""Dashboard panel queries. Each panel takes the output of ``dashboard_filter``."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    lit,
    median,
    stddev_pop,
    try_divide,
    when,
)

from gloomcast.functions.dates import date_range_filter, week_start
from gloomcast.functions.numeric import round_to_nine_decimals, clamp, is_present
from gloomcast.operators.calendars import build_date_spine, fill_missing_dates
from gloomcast.operators.medians import exact_medians
from gloomcast.operators.relational import (
    BUCKET_COLUMNS,
    top_n_per_group,
    nan_to_null,
    top_keys,
    top_n_with_other,
)
from gloomcast.runtime import materialize
from gloomcast.schemas import DOUBLE, INDEX_COLUMN

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
LEADERBOARD_COLUMNS = (
    "city",
    "avg_valence",
    "is_rainy",
    "clouds_avg",
    INDEX_COLUMN,
    "mood_category",
)


@dataclass(frozen=True)
class Viewport:
    """An inclusive map bounding box. It crosses the antimeridian if ``west`` exceeds ``east``."""

    west: float = -90.0
    east: float = 180.0
    south: float = -66.51326
    north: float = 66.51326

    def contains(self, lat: Column, lon: Column) -> Column:
        within_west = lon >= self.west
        within_east = lon <= self.east
        in_lon_range = (
            within_west & within_east
            if self.west <= self.east
            else within_west | within_east
        )
        return in_lon_range & lat.between(self.south, self.north)


def dashboard_filter(
    history: DataFrame,
    start: date | None = None,
    end: date | None = None,
    cities: Collection[str] | None = None,
) -> DataFrame:
    """Return the scored rows for the given date range and cities, replacing NaN with null."""
    condition = is_present(INDEX_COLUMN) & date_range_filter("date", start, end)
    if cities is not None:
        condition &= col("city").isin(list(cities))
    return nan_to_null(history.filter(condition))


def _row_count_agg() -> Column:
    return count("*").alias("row_count")


def _mean_index_agg() -> Column:
    return avg(INDEX_COLUMN).alias("mean_index")


def drill_down(scored: DataFrame, n: int = 5) -> DataFrame:
    """Return the rows of the top ``n`` cities by median index."""
    top_cities = top_keys(
        scored, "city", round_to_nine_decimals(median(INDEX_COLUMN)), n
    )
    return scored.join(top_cities, "city", "left_semi")


def map_points(
    scored: DataFrame, viewport: Viewport = Viewport(), sigma: float = 3.0
) -> DataFrame:
    """Return the city-days in the viewport, with the index scaled to a ``colour`` from 0 to 1.

    The colour scale spans the visible values, clamped to ``sigma`` standard deviations around
    their mean so that a single outlier does not dominate the scale.
    """
    visible = scored.filter(viewport.contains(col("lat"), col("lon")))
    min_index = F.min(INDEX_COLUMN)
    max_index = F.max(INDEX_COLUMN)
    mean = avg(INDEX_COLUMN)
    margin = stddev_pop(INDEX_COLUMN) * sigma
    bounds = array(
        clamp(mean - margin, min_index, max_index),
        clamp(mean + margin, min_index, max_index),
    )
    scale = visible.agg(bounds).scalar()
    low = col("scale_low")
    high = col("scale_high")
    return (
        visible.select("city", "date", "lat", "lon", INDEX_COLUMN)
        .withColumns({"scale_low": scale[0], "scale_high": scale[1]})
        .withColumn(
            "colour", try_divide(clamp(col(INDEX_COLUMN), low, high) - low, high - low)
        )
    )


def top_cities_by_median(scored: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` cities by median index, plus an "Other" bucket."""
    bucketed = top_n_with_other(
        scored, "city", round_to_nine_decimals(median(INDEX_COLUMN)), n
    )
    medians = exact_medians(bucketed, BUCKET_COLUMNS, INDEX_COLUMN)
    return medians.withColumnsRenamed({"median": "median_index", "count": "row_count"})


def city_daily_series(scored: DataFrame, n: int = 10) -> DataFrame:
    """Return the daily mean index of the top ``n`` cities and "Other", including empty days."""
    bucketed = top_n_with_other(
        scored, "city", round_to_nine_decimals(avg(INDEX_COLUMN)), n
    )
    daily_means = materialize(
        bucketed.groupBy(*BUCKET_COLUMNS, "date").agg(
            _mean_index_agg(), _row_count_agg()
        )
    )
    return (
        fill_missing_dates(daily_means, BUCKET_COLUMNS, build_date_spine(daily_means))
        .fillna(0, "row_count")
        .select("rank", "date", "bucket", "is_other", "mean_index", "row_count")
    )


def index_extremes(scored: DataFrame) -> DataFrame:
    """Return the maximum index, minimum index and row count."""
    return scored.agg(
        F.max(INDEX_COLUMN).alias("highest"),
        F.min(INDEX_COLUMN).alias("lowest"),
        _row_count_agg(),
    )


def rain_vs_index_trend(scored: DataFrame) -> DataFrame:
    """Return the daily mean index and median rainfall across all cities, including empty days."""
    daily_means = materialize(
        scored.groupBy("date").agg(_mean_index_agg(), _row_count_agg())
    )
    return (
        fill_missing_dates(daily_means, [], build_date_spine(daily_means))
        .join(exact_medians(scored, ["date"], "total_rain_3h"), "date", "left")
        .fillna(0, "row_count")
        .selectExpr("date", "mean_index", "median AS median_rain", "row_count")
    )


def mood_distribution(scored: DataFrame, n: int = 5) -> DataFrame:
    """Return the count and percentage of labelled city-days for the top ``n`` moods and "Other"."""
    labelled = scored.filter("mood_category IS NOT NULL")
    counts = labelled.groupBy("mood_category").count()
    total = counts.agg(F.sum("count")).scalar()
    return (
        top_n_with_other(counts, "mood_category", F.sum("count"), n)
        .groupBy(*BUCKET_COLUMNS)
        .agg(F.sum("count").alias("row_count"))
        .withColumn("percent", col("row_count") * 100.0 / total)
    )


def city_summary(scored: DataFrame, n: int = 10) -> DataFrame:
    """Return mean index, temperature and rainfall for the top ``n`` cities by index and "Other"."""
    bucketed = top_n_with_other(
        scored, "city", round_to_nine_decimals(avg(INDEX_COLUMN)), n
    )
    return bucketed.groupBy(*BUCKET_COLUMNS).agg(
        _mean_index_agg(),
        avg("temp_avg").alias("mean_temp"),
        avg("total_rain_3h").alias("mean_rain"),
        _row_count_agg(),
    )


def heatmap_calendar(scored: DataFrame) -> DataFrame:
    """Pivot the index by weekday, with one row per city and week, including empty weeks."""
    week_start_date = week_start("date")
    weekday = F.weekday("date")
    weekday_aggs = [
        F.max(when(weekday == day_number, col(INDEX_COLUMN))).alias(day_name)
        for day_number, day_name in enumerate(WEEKDAYS)
    ]
    pivoted = scored.groupBy("city", week_start_date.alias("week_start")).agg(
        *weekday_aggs
    )
    return fill_missing_dates(
        pivoted,
        ["city"],
        build_date_spine(scored, week_start_date, step=7),
        "week_start",
    )


def leaderboard(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` cities by index, with their music and weather inputs."""
    ranked = top_n_per_group(scored, ["date"], [desc(INDEX_COLUMN), "city"], k)
    return ranked.select("date", "rank", *LEADERBOARD_COLUMNS)


def gloomiest_days(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` city-days by index across all dates."""
    top_city_days = scored.orderBy(desc(INDEX_COLUMN), "city", "date").limit(k)
    return top_city_days.select("date", *LEADERBOARD_COLUMNS)


PANEL_COLUMNS = (
    "city",
    "date",
    "lat",
    "lon",
    "temp_avg",
    "total_rain_3h",
    INDEX_COLUMN,
    "mood_category",
)
PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "map_points": map_points,
    "top_cities_by_median": top_cities_by_median,
    "city_daily_series": city_daily_series,
    "index_extremes": index_extremes,
    "rain_vs_index_trend": rain_vs_index_trend,
    "mood_distribution": mood_distribution,
    "city_summary": city_summary,
}


def unpivot_panel(name: str, panel: DataFrame) -> DataFrame:
    """Unpivot a panel to the shared long format: one row per panel row and metric."""

    def first_existing_column(candidates: tuple[str, ...], default: object) -> Column:
        existing_cols = [column for column in candidates if column in panel.columns]
        return col(existing_cols[0]) if existing_cols else lit(default)

    metric_cols = [field.name for field in panel.schema if field.dataType == DOUBLE]
    id_cols = {
        "panel": lit(name),
        "item": first_existing_column(("city", "bucket"), ""),
        "is_other": first_existing_column(("is_other",), False),
        "day": first_existing_column(("date",), "").cast("string"),
    }
    return panel.withColumns(id_cols).unpivot(
        list(id_cols), metric_cols, "metric", "value"
    )
