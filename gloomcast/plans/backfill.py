"""Backfill all unprocessed dates with available inputs, in one plan rather than date by date."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from gloomcast.functions.dates import date_range_filter, date_filter
from gloomcast.operators.charts import flatten_tracks, latest_charts, filter_by_source
from gloomcast.operators.relational import distinct_dates, latest_per_key
from gloomcast.operators.songs import SONG_KEY_COLUMNS
from gloomcast.operators.weather import flatten_weather, latest_weather
from gloomcast.plans.combine import combine_formatted
from gloomcast.plans.ingest import ingest_archive_weather, ingest_catalog_charts
from gloomcast.plans.publish import publish_serving_table
from gloomcast.runtime import run_concurrently
from gloomcast.schemas import CATALOG_SOURCE, PLAYLIST_SOURCE
from gloomcast.sources.dataset import Dataset
from gloomcast.sources.decoders import KMH_PER_METRE_PER_SECOND
from gloomcast.sources.lake import Lake
from gloomcast.sources.raw import scan_raw_charts, scan_raw_weather
from gloomcast.sources.tables import Tables

logger = logging.getLogger(__name__)


def backfill(
    lake: Lake,
    charts: DataFrame,
    weather: DataFrame,
    source: str = PLAYLIST_SOURCE,
    start: date | None = None,
    end: date | None = None,
) -> list[date]:
    """Format and combine the pending dates, republish the history, and return those dates.

    Progress is derived from the lake's contents, so a restart processes only the remaining dates.
    """
    in_range = date_range_filter("fetch_date", start, end)
    charts = filter_by_source(charts, [source]).filter(in_range)
    weather = weather.filter(in_range)
    pending = get_pending_dates([charts, weather], done=lake.combined.dates())
    if pending:
        tracks = flatten_tracks(latest_charts(charts, folders=len(pending)))
        weather_days = flatten_weather(latest_weather(weather, folders=len(pending)))
        run_concurrently(
            lake.spark,
            lambda: _write_changed_dates(lake.tracks, tracks, pending, source=[source]),
            lambda: _write_changed_dates(lake.weather, weather_days, pending),
        )
        combine_formatted(lake, [source], pending)
    logger.info("backfilled %d dates", len(pending))
    publish_serving_table(lake, read_history(lake, source))
    return pending


def backfill_from_archive(lake: Lake, tables: Tables) -> list[date]:
    """Score the dates before chart collection began, using archived weather and catalog charts.

    True zeros are preserved and wind speed is converted to m/s for consistency with live data.
    """
    responses = tables["weather_responses"]
    sites = tables["sites"]
    catalogs = tables["chart_catalogs"]
    run_concurrently(
        lake.spark,
        lambda: ingest_archive_weather(
            lake,
            responses,
            sites,
            zero_is_missing=False,
            wind_divisor=KMH_PER_METRE_PER_SECOND,
        ),
        lambda: ingest_catalog_charts(
            lake, catalogs, sites, _get_catalog_song_features(tables)
        ),
    )
    charts = scan_raw_charts(lake, [CATALOG_SOURCE])
    return backfill(lake, charts, scan_raw_weather(lake), CATALOG_SOURCE)


def import_history(lake: Lake, history: DataFrame) -> int:
    """Import historical scores for dates missing from the combined layer; return the count written."""
    return lake.combined.replace(
        history.filter(~date_filter("date", lake.combined.dates()))
    )


def get_pending_dates(
    inputs: Collection[DataFrame], done: Collection[date]
) -> list[date]:
    """Return the unprocessed fetch dates present in every input. Dates in ``done`` are never read."""
    common_dates, *other_dates = (
        df.filter(~date_filter("fetch_date", done)).select("fetch_date").distinct()
        for df in inputs
    )
    for dates in other_dates:
        common_dates = common_dates.join(dates, "fetch_date", "left_semi")
    return distinct_dates(common_dates, "fetch_date")


def read_history(lake: Lake, preferred_source: str) -> DataFrame:
    """Read the combined layer, deduplicated by city and date with ``preferred_source`` taking priority."""
    sources_per_day = Counter(
        date.fromisoformat(day) for _, day in lake.combined.partitions()
    )
    multi_source_dates = [day for day, count in sources_per_day.items() if count > 1]
    history = lake.combined.read(sources_per_day.keys() - multi_source_dates)
    if not multi_source_dates:
        return history
    priority = [col("source") == preferred_source, "source"]
    deduplicated = latest_per_key(
        lake.combined.read(multi_source_dates), ["city", "date"], priority
    )
    return history.union(deduplicated)


def _write_changed_dates(
    target: Dataset, df: DataFrame, dates: Collection[date], **scope
) -> None:
    """Write the date partitions that are missing from ``target`` or whose checksums differ from ``df``."""
    existing_dates = set(dates).intersection(target.dates(**scope))
    unchanged = set()
    if existing_dates:
        incoming = df.filter(date_filter("fetch_date", existing_dates))
        unchanged = _compute_date_checksums(incoming, target) & _compute_date_checksums(
            target.read(existing_dates, **scope), target
        )
    if changed_dates := set(dates).difference(day for day, _ in unchanged):
        stale_partitions = target.partitions(changed_dates, **scope)
        target.unshuffled().replace(
            df.filter(date_filter("fetch_date", changed_dates)), stale_partitions
        )


def _compute_date_checksums(df: DataFrame, target: Dataset) -> set[tuple]:
    row_hash = xxhash64(to_json(struct(*target.schema.names))).cast("decimal(38, 0)")
    return set(map(tuple, df.groupBy("fetch_date").agg(F.sum(row_hash)).collect()))


def _get_catalog_song_features(tables: Tables) -> DataFrame:
    """Return ``catalog_features``, falling back to ``song_features`` for songs missing from it."""
    if "catalog_features" not in tables:
        return tables["song_features"]
    catalog_features = tables["catalog_features"]
    return catalog_features.union(
        tables["song_features"]
        .join(catalog_features, list(SONG_KEY_COLUMNS), "left_anti")
        .select(catalog_features.columns)
    )
