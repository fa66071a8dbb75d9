"""Lake maintenance queries: quarantine, compaction, inventory, coverage and replication."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gloomcast.operators import coverage
from gloomcast.operators.charts import flatten_tracks, latest_charts
from gloomcast.operators.weather import flatten_weather, latest_weather
from gloomcast.plans import upkeep
from gloomcast.plans.backfill import import_history
from gloomcast.runtime import run_concurrently
from gloomcast.schemas import LISTENER_SOURCE, PLAYLIST_SOURCE
from gloomcast.sources import inventory, payloads
from gloomcast.sources.dataset import Dataset, Dates
from gloomcast.sources.lake import Lake
from gloomcast.sources.tables import Tables, read_table


def quarantine_responses(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate all chart and weather responses and return those quarantined, with the reason."""
    tables = Tables(spark, data_dir)
    feeds = {
        payloads.CHART: tables["chart_responses"],
        payloads.PLAYLIST: tables["playlist_pages"],
        payloads.FEATURES: tables["feature_batches"],
        **dict.fromkeys(payloads.WEATHER_FEEDS, tables["weather_responses"]),
    }
    rejected = upkeep.quarantine_invalid_responses(Lake(spark, root), feeds)
    return rejected.select("feed", "response_id", "request_key", "fetch_date", "reason")


def compact_chart_snapshots(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Keep the latest snapshot per chart and record superseded, duplicate and late writes."""
    snapshots = read_table(spark, data_dir, "chart_snapshots")
    return upkeep.compact_chart_snapshots(Lake(spark, root), snapshots)


def lake_inventory(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the raw and combined layers and summarize their files by dataset and date."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, root)
    run_concurrently(
        spark,
        lambda: lake.raw_charts.replace(tables["chart_snapshots"]),
        lambda: lake.raw_weather.replace(tables["weather_snapshots"]),
        lambda: lake.combined.replace(tables["mood_history"]),
    )
    return inventory.lake_inventory(lake)


def replicate_lake(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    replica_root: str | None = None,
) -> DataFrame:
    """Write all three layers, replicate them to a second store and count the replica's records."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, root)
    replica = Lake(spark, replica_root)
    charts = tables["chart_snapshots"]
    weather = tables["weather_snapshots"]

    def write_layers(
        snapshots: DataFrame,
        get_latest: Callable,
        raw: Dataset,
        flatten: Callable,
        formatted: Dataset,
    ) -> None:
        latest = get_latest(snapshots, folders=raw.folders_for(snapshots))
        formatted.unshuffled().replace(
            flatten(raw.unshuffled().replace_and_read(latest))
        )

    run_concurrently(
        spark,
        lambda: write_layers(
            charts, latest_charts, lake.raw_charts, flatten_tracks, lake.tracks
        ),
        lambda: write_layers(
            weather, latest_weather, lake.raw_weather, flatten_weather, lake.weather
        ),
        lambda: lake.combined.replace(tables["mood_history"]),
    )
    upkeep.replicate_partitions(lake, replica)
    return upkeep.count_records(replica)


def pending_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which inputs and outputs exist for each music source and date."""
    return coverage.pending_partitions(*_read_layer_tables(spark, data_dir))


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, regions and cities per dataset and date, with exact totals."""
    return coverage.layer_profile(*_read_layer_tables(spark, data_dir))


def reconcile_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile track and city counts per region, source and date, and flag incomplete days."""
    tables = Tables(spark, data_dir)
    snapshots = tables["chart_snapshots"], tables["weather_snapshots"]
    return coverage.reconcile_regions(*snapshots, tables["sites"])


def site_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-days that have no valid score and need to be refetched."""
    tables = Tables(spark, data_dir)
    return coverage.site_date_gaps(tables["sites"], tables["mood_history"])


def _read_layer_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return (
        tables["chart_snapshots"],
        tables["weather_snapshots"],
        tables["mood_history"],
    )
