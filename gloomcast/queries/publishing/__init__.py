"""Queries for end-to-end pipeline runs, the serving table and search index loads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from gloomcast.functions.dates import date_filter
from gloomcast.operators import bulk_results
from gloomcast.operators.charts import listener_charts
from gloomcast.operators.documents import (
    published_documents,
    to_serving_rows,
    with_doc_id,
)
from gloomcast.operators.relational import distinct_dates, max_date, nan_to_null
from gloomcast.plans import backfill, publish, runs
from gloomcast.schemas import CATALOG_SOURCE, INDEX_COLUMN, LISTENER_SOURCE
from gloomcast.sources.bulk_files import read_bulk_ndjson
from gloomcast.sources.lake import Lake
from gloomcast.sources.search_index import build_load_requests
from gloomcast.sources.tables import Tables, read_table


def daily_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Process the latest listener chart date; return its published documents at full precision."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, root)
    if run_date := max_date(tables["chart_responses"], "fetch_date"):
        runs.run_daily_pipeline(lake, tables, run_date)
    scored = with_doc_id(lake.combined.read([run_date], source=[LISTENER_SOURCE])).drop(
        "location"
    )
    return scored.join(lake.serving.read([run_date]), "doc_id", "left_semi")


def scheduled_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the nightly playlist job per date, stopping the last after formatting and resuming it."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, root)
    dates = distinct_dates(tables["playlist_pages"], "fetch_date")
    delay = timedelta(seconds=5)
    runs.run_scheduled_pipeline(lake, tables, dates[:-1], retry_delay=delay)
    runs.run_scheduled_pipeline(
        lake, tables, dates[-1:], retry_delay=delay, stop_after_formatting=True
    )
    runs.run_scheduled_pipeline(lake, tables, dates, retry_delay=delay)
    return published_documents(lake.serving.read())


def backfill_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill missing dates whose inputs are available and return the updated history."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, root)
    backfill.import_history(lake, tables["mood_history"])
    backfill.backfill(lake, tables["chart_snapshots"], tables["weather_snapshots"])
    is_imported = date_filter("date", distinct_dates(tables["mood_history"], "date"))
    return nan_to_null(lake.combined.read()).withColumn("backfilled", ~is_imported)


def backfill_from_archive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the weeks before ingestion began from archived weather and catalog charts."""
    lake = Lake(spark, root)
    backfill.backfill_from_archive(lake, Tables(spark, data_dir))
    return lake.combined.read(source=[CATALOG_SOURCE])


def publish_day(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the typed serving table from the latest date in the history."""
    lake = Lake(spark, root)
    publish.publish_day(lake, read_table(spark, data_dir, "mood_history"))
    id_columns = "doc_id, city, country, region, date"
    return lake.serving.read().selectExpr(
        *id_columns.split(", "),
        "location.lat AS location_lat",
        "location.lon AS location_lon",
        f"* EXCEPT ({id_columns}, location)",
    )


def publish_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the full history as bulk NDJSON files and read the exported documents back."""
    lake = Lake(spark, root)
    publish.publish_history(lake, read_table(spark, data_dir, "mood_history"))
    doc_schema = f"""city string, date date, {INDEX_COLUMN} double, mood_category string,
                location struct<lat: double, lon: double>"""
    bulk_records = read_bulk_ndjson(lake, publish.HISTORY_EXPORT)
    return bulk_records.withColumn("found", from_json("doc", doc_schema)).selectExpr(
        "doc_id",
        "index_name",
        "doc",
        "size(json_object_keys(doc)) AS field_count",
        *[f"found.{name}" for name in ("city", "date", INDEX_COLUMN, "mood_category")],
        "found.location.lat AS location_lat",
        "found.location.lon AS location_lon",
    )


def plan_search_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the history and return the requests to create, load and refresh its search index."""
    lake = Lake(spark, root)
    publish.publish_history(lake, read_table(spark, data_dir, "mood_history"))
    return build_load_requests(read_bulk_ndjson(lake, publish.HISTORY_EXPORT))


def bulk_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bulk API responses per load date: item count, failures and the first errors."""
    return bulk_results.bulk_result_summary(
        read_table(spark, data_dir, "bulk_responses")
    )


def retry_failed_documents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find the documents whose latest load failed and export them for retry."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, root)
    return publish.retry_failed_documents(
        lake, tables["bulk_responses"], tables["mood_history"]
    )
