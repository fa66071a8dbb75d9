"""Data lake coverage checks: pending partitions, gaps, profiling and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    grouping,
    when,
)

from gloomcast.functions.numeric import is_present
from gloomcast.operators.calendars import (
    build_date_spine,
    fill_missing_dates,
    site_date_grid,
)
from gloomcast.operators.charts import CHART_KEY, chart_length, latest_charts
from gloomcast.operators.relational import union_by_name
from gloomcast.operators.scoring import city_day_index
from gloomcast.operators.weather import (
    SNAPSHOT_KEY,
    latest_weather,
    get_observed_weather,
)
from gloomcast.runtime import repartition_for_fanout
from gloomcast.schemas import ALL_DAYS, INDEX_COLUMN, REGION_DAY_KEY


def pending_partitions(
    charts: DataFrame, weather: DataFrame, combined: DataFrame
) -> DataFrame:
    """Return input counts, output counts and processing status for each music source and date.

    A date is ``done`` once it has combined rows from any source, ``pending`` if both of its inputs
    have been ingested, and otherwise ``waiting``.
    """
    charts = charts.selectExpr("source", "region", "fetch_date AS date")
    weather = weather.selectExpr("city", "fetch_date AS date")
    date_spine = build_date_spine(charts.select("date").union(weather.select("date")))
    region_counts = charts.groupBy("source", "date").agg(
        count_distinct("region").alias("chart_regions")
    )
    city_counts = weather.groupBy("date").agg(
        count_distinct("city").alias("weather_cities")
    )
    output_counts = combined.groupBy("date").agg(count("*").alias("combined_rows"))
    count_cols = ["chart_regions", "weather_cities", "combined_rows"]
    return (
        fill_missing_dates(region_counts, ["source"], date_spine)
        .join(city_counts, "date", "left")
        .join(output_counts, "date", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "source",
            "date",
            *count_cols,
            """CASE WHEN combined_rows > 0 THEN 'done'
                    WHEN chart_regions > 0 AND weather_cities > 0 THEN 'pending'
                    ELSE 'waiting' END AS status""",
        )
    )


def site_date_gaps(sites: DataFrame, history: DataFrame) -> DataFrame:
    """Return the site-days within the history's date range that are ``absent`` or ``unscored``.

    Each city's dates are compared with the date spine as arrays, so only the gaps are exploded.
    """
    dates_by_city = history.groupBy("city").agg(
        collect_list(when(is_present(INDEX_COLUMN), col("date"))).alias("scored"),
        collect_list(when(~is_present(INDEX_COLUMN), col("date"))).alias("unscored"),
    )
    gap_dates = array_except(build_date_spine(history), coalesce("scored", array()))
    return site_date_grid(
        sites.join(dates_by_city, "city", "left"), gap_dates
    ).selectExpr(
        "city",
        "date",
        "country",
        "region",
        "lat",
        "lon",
        "IF(array_contains(unscored, date), 'unscored', 'absent') AS gap",
    )


def profile_records(record_counts: DataFrame, by: str = "day") -> DataFrame:
    """Return exact record, region and city counts per ``dataset`` and ``by``, plus dataset totals.

    Each row of ``record_counts`` is weighted by its ``records`` column.
    """
    return (
        record_counts.filter("records > 0")
        .withColumn("value", col(by).cast("string"))
        .groupingSets([["dataset", "value"], ["dataset"]], "dataset", "value")
        .agg(
            when(grouping("value") == 1, ALL_DAYS).otherwise(col("value")).alias(by),
            F.sum("records").alias("row_count"),
            count_distinct("region").alias("regions"),
            count_distinct("city").alias("cities"),
        )
        .drop("value")
    )


def layer_profile(
    charts: DataFrame, weather: DataFrame, combined: DataFrame, by: str = "day"
) -> DataFrame:
    """Profile tracks, weather days and combined rows by day, region or city, without flattening."""
    track_counts = latest_charts(charts, "city", chart_length().alias("records"))
    weather_day_counts = latest_weather(
        weather.selectExpr(
            *SNAPSHOT_KEY,
            "snapshot_id",
            "region",
            "array_size(forecast_daily.date) AS records",
        )
    )
    profile_exprs = ("region", "city", "fetch_date AS day", "records")
    datasets = [
        track_counts.selectExpr("'tracks' AS dataset", *profile_exprs),
        weather_day_counts.selectExpr("'weather' AS dataset", *profile_exprs),
        combined.selectExpr(
            "'combined' AS dataset", *profile_exprs[:2], "date AS day", "1 AS records"
        ),
    ]
    return profile_records(union_by_name(datasets), by)


def reconcile_regions(
    charts: DataFrame, weather: DataFrame, sites: DataFrame
) -> DataFrame:
    """Reconcile expected and actual counts for every source, region and date.

    ``status`` identifies the first stage with a discrepancy, or is ``ok``.
    """

    def distinct_values(column: str, *dfs: DataFrame) -> DataFrame:
        return union_by_name(df.select(column) for df in dfs).distinct()

    def explode_distinct_values(column: str, *dfs: DataFrame) -> Column:
        return explode(distinct_values(column, *dfs).agg(collect_set(column)).scalar())

    def count_by_keys(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(count("*").alias(count_col))

    regions = distinct_values("region", charts, weather, sites)
    regions = regions.join(
        count_by_keys(sites, "site_count", "region"), "region", "left"
    )
    grid = repartition_for_fanout(regions).withColumn(
        "source", explode_distinct_values("source", charts)
    )
    grid = grid.withColumn(
        "fetch_date", explode_distinct_values("fetch_date", charts, weather)
    )

    formatted_count = chart_length().cast("long").alias("formatted_tracks")
    track_counts = latest_charts(
        charts, col("track_count").alias("declared_tracks"), formatted_count
    )
    weather_counts = count_by_keys(
        get_observed_weather(weather), "weather_cities", *REGION_DAY_KEY
    )
    scored = city_day_index(charts, weather).dropna(subset=INDEX_COLUMN)
    scored = count_by_keys(
        scored.withColumnRenamed("date", "fetch_date"), "scored_cities", *CHART_KEY
    )

    count_cols = ["formatted_tracks", "site_count", "weather_cities", "scored_cities"]
    return (
        grid.join(track_counts, list(CHART_KEY), "left")
        .join(scored, list(CHART_KEY), "left")
        .join(weather_counts, list(REGION_DAY_KEY), "left")
        .withColumn("has_chart", col("formatted_tracks").isNotNull())
        .fillna(0, count_cols)
        .selectExpr(
            "source",
            *REGION_DAY_KEY,
            "declared_tracks",
            *count_cols,
            """CASE WHEN NOT has_chart THEN 'no_chart'
                    WHEN declared_tracks <> formatted_tracks THEN 'count_mismatch'
                    WHEN formatted_tracks = 0 THEN 'empty_chart'
                    WHEN weather_cities < site_count THEN 'weather_missing'
                    WHEN scored_cities < weather_cities THEN 'unscored'
                    ELSE 'ok' END AS status""",
        )
    )
