"""Streaming aggregations over the combined layer.

A rerun overwrites a date's files, so rows from new files cannot simply be appended. The stream is
only used to detect changed dates, which are then recomputed from the layer's current contents.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, trunc, unix_date

from gloomcast.functions.dates import date_range
from gloomcast.functions.numeric import is_present
from gloomcast.operators.relational import distinct_dates
from gloomcast.schemas import DATE, DOUBLE, INDEX_COLUMN, STRING, make_struct
from gloomcast.sources.dataset import Dataset
from gloomcast.sources.lake import Lake
from gloomcast.sources.paths import StorePath
from gloomcast.streaming.feeds import FILES_PER_BATCH, read_dataset_stream
from gloomcast.streaming.sinks import process_available_batches, get_job_folder

GLOOMY_THRESHOLD = 0.9
MIN_SPELL_DAYS = 3

_ONE_DAY = timedelta(days=1)
_GLOOMY_DAYS_SCHEMA = make_struct(city=STRING, date=DATE, depression_index=DOUBLE)
_STREAKS_SCHEMA = make_struct(
    city=STRING,
    start_date=DATE,
    end_date=DATE,
    peak_index=DOUBLE,
    index_sum=DOUBLE,
    end_month=DATE,
)


def update_dashboard_totals(
    lake: Lake, files_per_batch: int = FILES_PER_BATCH
) -> Dataset:
    """Incrementally update counts and the mean, max and min index per date and mood category."""
    job_folder = get_job_folder(lake, "dashboard_totals")
    table = Dataset(
        job_folder / "table",
        _aggregate_dashboard_totals(lake.combined.read([])).schema,
        ("date",),
    )

    def refresh(dates: Collection[date]) -> None:
        table.replace(
            _aggregate_dashboard_totals(lake.combined.read(dates)),
            table.partitions(dates),
        )

    _refresh_changed_dates(lake, job_folder, table, refresh, files_per_batch)
    return table


def update_gloomy_streaks(
    lake: Lake,
    files_per_batch: int = FILES_PER_BATCH,
    threshold: float = GLOOMY_THRESHOLD,
) -> Dataset:
    """Incrementally update each city's streaks of consecutive gloomy days.

    Short streaks are stored too, since late data may extend or merge them; ``gloomy_spells``
    filters by length. Streaks are partitioned by end month, and a batch rewrites only the months
    from its earliest affected date onward. If several sources scored the same city and date, the
    maximum index is used.
    """
    job_folder = get_job_folder(lake, "gloomy_spells")
    gloomy_days = Dataset(job_folder / "days", _GLOOMY_DAYS_SCHEMA, ("date",))
    streaks = Dataset(job_folder / "table", _STREAKS_SCHEMA, ("end_month",))

    def refresh(dates: Collection[date]) -> None:
        gloomy_df = lake.combined.read(dates).filter(
            is_present(INDEX_COLUMN) & (col(INDEX_COLUMN) > threshold)
        )
        daily_max_df = gloomy_df.groupBy("city", "date").agg(
            F.max(INDEX_COLUMN).alias(INDEX_COLUMN)
        )
        gloomy_days.replace(daily_max_df, gloomy_days.partitions(dates))

        # Only streaks overlapping or adjacent to the changed dates can change. The stored streaks
        # determine the date range to recompute.
        lower_bound = min(dates) - _ONE_DAY
        upper_bound = max(dates) + _ONE_DAY
        is_affected = (col("end_date") >= lower_bound) & (
            col("start_date") <= upper_bound
        )
        streaks.recover()
        months = [
            month for month in streaks.dates() if month >= lower_bound.replace(day=1)
        ]
        existing_df = streaks.read(months)
        min_start, max_end = (
            existing_df.filter(is_affected)
            .agg(F.min("start_date"), F.max("end_date"))
            .first()
        )
        recompute_dates = date_range(
            min(min_start or lower_bound, lower_bound),
            max(max_end or upper_bound, upper_bound),
        )
        recomputed_df = _find_streaks(gloomy_days.read(recompute_dates)).filter(
            is_affected
        )
        streaks.rewrite(
            existing_df.filter(~is_affected).unionByName(recomputed_df), months
        )

    _refresh_changed_dates(lake, job_folder, gloomy_days, refresh, files_per_batch)
    return streaks


def gloomy_spells(streaks_df: DataFrame, min_days: int = MIN_SPELL_DAYS) -> DataFrame:
    """Return streaks of at least ``min_days`` days, with their length and mean index."""
    return (
        streaks_df.withColumn("days", datediff("end_date", "start_date") + 1)
        .filter(col("days") >= min_days)
        .selectExpr(
            "city",
            "start_date",
            "end_date",
            "days",
            "peak_index",
            "index_sum / days AS mean_index",
        )
    )


def _refresh_changed_dates(
    lake: Lake,
    job_folder: StorePath,
    derived_table: Dataset,
    refresh: Callable[[Collection[date]], None],
    files_per_batch: int,
) -> None:
    """Refresh dates with new files, and dates in ``derived_table`` with no source files left."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if dates := distinct_dates(batch_df, "date"):
            refresh(dates)

    stream_df = read_dataset_stream(lake.combined, files_per_batch, skip_missing=True)
    process_available_batches(stream_df.select("date"), job_folder, process_batch)

    # The file stream does not report deletions, so persist deleted dates until they are refreshed.
    pending_file = job_folder / "emptied"
    pending_dates = map(
        date.fromisoformat,
        pending_file.read_text().split() if pending_file.exists() else [],
    )
    if deleted_dates := {
        *pending_dates,
        *set(derived_table.dates()).difference(lake.combined.dates()),
    }:
        pending_file.write_text(" ".join(map(str, deleted_dates)))
        refresh(deleted_dates)
        pending_file.write_text("")


def _aggregate_dashboard_totals(city_days_df: DataFrame) -> DataFrame:
    return (
        city_days_df.filter(is_present(INDEX_COLUMN) & col("mood_category").isNotNull())
        .groupBy("date", "mood_category")
        .agg(
            count("*").alias("row_count"),
            count_if("is_rainy").alias("rainy_count"),
            avg(INDEX_COLUMN).alias("mean_index"),
            F.max(INDEX_COLUMN).alias("highest"),
            F.min(INDEX_COLUMN).alias("lowest"),
        )
    )


def _find_streaks(days: DataFrame) -> DataFrame:
    """Group each city's consecutive dates into streaks (gaps and islands).

    The date minus its row number is constant within a streak, so it serves as the grouping key.
    """
    row_number = F.row_number().over(Window.partitionBy("city").orderBy("date"))
    return (
        days.withColumn("run", unix_date("date") - row_number)
        .groupBy("city", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.max(INDEX_COLUMN).alias("peak_index"),
            F.sum(INDEX_COLUMN).alias("index_sum"),
        )
        .withColumn("end_month", trunc("end_date", "month"))
        .drop("run")
    )
