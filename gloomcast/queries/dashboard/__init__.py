"""Dashboard panel queries over the scored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gloomcast.operators import dashboard
from gloomcast.operators.relational import union_by_name
from gloomcast.plans import reports
from gloomcast.queries.inputs import history, scored_history
from gloomcast.schemas import INDEX_COLUMN
from gloomcast.sources.lake import Lake

# The date range shown when the dashboard first loads.
DEFAULT_START = date(2024, 2, 1)
DEFAULT_END = date(2024, 2, 29)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Recompute and save all panels for a date range, and return their metrics in long format."""
    panels = reports.refresh_dashboard(
        Lake(spark, root), history(spark, data_dir), start, end
    )
    return union_by_name(
        dashboard.unpivot_panel(name, panel) for name, panel in panels.items()
    )


def dashboard_drilldown(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Return daily rows for the five cities with the highest median index in a date range."""
    columns = (
        "temp_avg",
        "total_rain_3h",
        "is_rainy",
        "avg_valence",
        INDEX_COLUMN,
        "mood_category",
    )
    top_city_days = dashboard.drill_down(scored_history(spark, data_dir, start, end))
    return top_city_days.select("city", "date", *columns)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored city-days in the map viewport, each with a color value."""
    return dashboard.map_points(scored_history(spark, data_dir))


def top_cities_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by median index, plus an "other" bucket (bar chart)."""
    return dashboard.top_cities_by_median(scored_history(spark, data_dir))


def city_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily index for the top ten cities by index, plus an "other" bucket (line chart)."""
    return dashboard.city_daily_series(scored_history(spark, data_dir))


def index_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum index (metric panel)."""
    return dashboard.index_extremes(scored_history(spark, data_dir))


def rain_vs_index_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean index and median rainfall per day (trend chart)."""
    return dashboard.rain_vs_index_trend(scored_history(spark, data_dir))


def mood_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of city-days in each mood category (pie chart)."""
    return dashboard.mood_distribution(scored_history(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate mean index, temperature and rain for the top ten cities by index, plus "other"."""
    return dashboard.city_summary(scored_history(spark, data_dir))


def heatmap_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's index by week and weekday (calendar heatmap)."""
    return dashboard.heatmap_calendar(scored_history(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by index for each day."""
    return dashboard.leaderboard(scored_history(spark, data_dir))


def gloomiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten city-days by index across the full history."""
    return dashboard.gloomiest_days(scored_history(spark, data_dir))
