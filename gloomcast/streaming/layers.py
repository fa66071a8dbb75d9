"""Streaming jobs that process incoming chart and weather snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gloomcast.operators.charts import (
    CHART_KEY,
    current_mood,
    flatten_tracks,
    summarize_charts,
)
from gloomcast.operators.relational import distinct_dates, union_by_name
from gloomcast.operators.scoring import score_city_days
from gloomcast.operators.weather import get_latest_weather_summaries, summarize_weather
from gloomcast.plans.combine import superseded_partitions
from gloomcast.runtime import cached
from gloomcast.schemas import LONG, extend_schema
from gloomcast.sources.dataset import Dataset, Dates, FileFormat
from gloomcast.sources.lake import Lake
from gloomcast.streaming.sinks import (
    DeduplicationSpec,
    process_available_batches,
    get_job_folder,
    upsert_latest_events,
)

# Predicate pushdown skips only whole Parquet pages, which hold 20,000 rows by default.
_SMALL_PAGE_PARQUET = FileFormat(
    "parquet", write_options={"parquet.page.row.count.limit": "2000"}
)


def incremental_refresh(
    lake: Lake, charts_df: DataFrame, weather_df: DataFrame
) -> Dataset:
    """Incrementally update the combined layer as chart and weather snapshots arrive in any order.

    Each snapshot is summarized into one narrow row on arrival, so its tracks are never reread.
    A snapshot is ignored unless its id exceeds all earlier ids for the same location and date.
    """
    charts_df = summarize_charts(charts_df)
    weather_df = summarize_weather(weather_df)
    chart_cols = charts_df.columns
    weather_cols = weather_df.columns

    def rescore_dates(summaries_df: DataFrame, dates: Dates) -> None:
        chart_summaries_df = summaries_df.filter("source IS NOT NULL").select(
            *chart_cols
        )
        weather_summaries_df = summaries_df.filter("source IS NULL").select(
            *weather_cols
        )
        lake.combined.for_dates(dates).replace(
            score_city_days(
                current_mood(chart_summaries_df),
                get_latest_weather_summaries(weather_summaries_df),
            ),
            superseded_partitions(
                lake.combined, chart_summaries_df, weather_summaries_df
            ),
        )

    events_df = union_by_name([charts_df, weather_df]).withColumn(
        "place", coalesce("city", "region")
    )
    dedup_spec = DeduplicationSpec(
        ["source", "place", "fetch_date"], ["snapshot_id"], "fetch_date"
    )
    upsert_latest_events(
        events_df,
        dedup_spec,
        get_job_folder(lake, "incremental_refresh"),
        rescore_dates,
    )
    return lake.combined


def append_track_log(lake: Lake, snapshots_df: DataFrame) -> Dataset:
    """Append the cleaned tracks of each incoming snapshot to a log, exactly once.

    Duplicate snapshots share a date, so deduplication scans only the batch's date partitions.
    It needs only each snapshot's first track, so those rows sort first in each file and the other
    Parquet pages are skipped. A replayed batch overwrites its own partitions.
    """
    folder = get_job_folder(lake, "track_log")
    dedup_keys = [*CHART_KEY, "snapshot_id"]
    schema = extend_schema(flatten_tracks(snapshots_df).schema, batch=LONG)
    partition_cols = "source", "fetch_date", "batch"
    track_log = Dataset(
        folder / "table",
        schema,
        partition_cols,
        _SMALL_PAGE_PARQUET,
        sort_by=("pos > 0",),
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            dates = distinct_dates(batch_df, "fetch_date")
            existing_df = track_log.read(dates).filter(
                (col("batch") != batch_id) & (col("pos") == 0)
            )
            new_df = batch_df.dropDuplicates(dedup_keys).join(
                existing_df, dedup_keys, "left_anti"
            )
            track_log.for_dates(dates).replace(
                flatten_tracks(new_df).withColumn("batch", lit(batch_id))
            )

    process_available_batches(snapshots_df, folder, append_batch)
    return track_log
