"""Ingest landed provider responses into the raw layer.

An invalid response never fails a job: it is quarantined with a reason and affects only its own
city or region. Each job accepts any number of dates and defaults to all dates in its input.

Snapshots are merged into their date partitions, so a location that fails keeps its earlier data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, get, lit, transform

from gloomcast.functions.dates import date_filter, utc_day
from gloomcast.operators import chart_building, weather
from gloomcast.operators.charts import CHART_KEY
from gloomcast.operators.relational import distinct_dates, union_by_name
from gloomcast.runtime import broadcast_if_small, cached, materialize, run_concurrently
from gloomcast.schemas import CATALOG_SOURCE, LISTENER_SOURCE, PLAYLIST_SOURCE
from gloomcast.sources import decoders, payloads
from gloomcast.sources.dataset import Dates
from gloomcast.sources.lake import Lake
from gloomcast.sources.payloads import (
    ARCHIVE,
    CHART,
    CURRENT,
    FEATURES,
    FORECAST,
    PLAYLIST,
    Feed,
)
from gloomcast.sources.raw import merge_snapshots

logger = logging.getLogger(__name__)

# Include the source so live and archived weather for a city and date never overwrite each other.
_WEATHER_KEY = (*weather.SNAPSHOT_KEY, "source")


@dataclass(frozen=True)
class IngestReport:
    snapshots: int
    quarantined: int


def ingest_weather(
    lake: Lake, responses: DataFrame, sites: DataFrame, dates: Dates = None
) -> IngestReport:
    """Write one snapshot per city and date from the latest valid forecast and observation."""
    live_responses = responses.filter(col("endpoint").isin(FORECAST.name, CURRENT.name))
    responses, dates = _filter_by_dates(live_responses, dates)
    with (
        cached(
            weather.with_daily_forecast(_validate_responses(responses, FORECAST))
        ) as validated_forecasts,
        cached(_validate_responses(responses, CURRENT)) as validated_readings,
    ):
        forecasts, rejected_forecasts = payloads.quarantine(
            validated_forecasts, FORECAST
        )
        readings, rejected_readings = payloads.quarantine(validated_readings, CURRENT)
        observations = decoders.decode_current_weather(readings)
        snapshots = weather.nest_weather_snapshot(forecasts, observations, sites)
        write = partial(
            merge_snapshots, lake.raw_weather, snapshots, _WEATHER_KEY, dates
        )
        feeds = [FORECAST, CURRENT]
        rejected = chain(
            [rejected_forecasts, rejected_readings],
            _find_unknown_site_responses(responses, sites, feeds),
        )
        return _write_snapshots_and_quarantine(lake, write, rejected, feeds, dates)


def parse_same_day_forecasts(responses: DataFrame) -> DataFrame:
    """Derive the same-day rain flag for tagging charts from responses, bypassing the raw layer."""
    forecasts, _ = payloads.quarantine(
        payloads.validate_responses(responses, FORECAST), FORECAST
    )
    same_day_slots = F.filter(
        "body.list", lambda slot: utc_day(slot["dt"]) == col("fetch_date")
    )
    min_weather_code = array_min(
        transform(same_day_slots, lambda slot: get(slot["weather"], 0)["id"])
    )
    same_day_forecasts = forecasts.select(
        *weather.SNAPSHOT_KEY,
        col("response_id").alias("snapshot_id"),
        (min_weather_code < weather.CLEAR_SKY_CODE).alias("is_rainy"),
    )
    return weather.latest_weather(same_day_forecasts).dropna(subset="is_rainy")


def ingest_archive_weather(
    lake: Lake,
    responses: DataFrame,
    sites: DataFrame,
    zero_is_missing: bool = True,
    wind_divisor: float = 1.0,
) -> IngestReport:
    """Write a snapshot for each day in the archive responses to that day's partition."""
    with cached(_validate_responses(responses, ARCHIVE)) as validated:
        accepted, rejected = payloads.quarantine(validated, ARCHIVE)
        daily_weather = decoders.decode_archive_daily(
            accepted, zero_is_missing, wind_divisor
        )
        snapshots = weather.build_archive_snapshots(daily_weather, sites)
        write = partial(merge_snapshots, lake.raw_weather, snapshots, _WEATHER_KEY)
        unmatched = _find_unknown_site_responses(
            ARCHIVE.select(responses), sites, [ARCHIVE]
        )
        return _write_snapshots_and_quarantine(
            lake, write, chain([rejected], unmatched), [ARCHIVE]
        )


def ingest_listener_charts(
    lake: Lake,
    responses: DataFrame,
    sites: DataFrame,
    song_features: DataFrame,
    city_weather: DataFrame,
    dates: Dates = None,
) -> IngestReport:
    """Write each tracked region's top chart, with measured features and that day's weather tag."""
    responses, dates = _filter_by_dates(responses, dates)
    with cached(_validate_responses(responses, CHART)) as validated:
        accepted, rejected = payloads.quarantine(validated, CHART)
        snapshots = chart_building.listener_snapshots(
            accepted, sites, song_features, city_weather
        )
        write = _make_chart_writer(lake, snapshots, LISTENER_SOURCE, dates)
        unmatched = _find_unknown_site_responses(responses, sites, [CHART])
        return _write_snapshots_and_quarantine(
            lake, write, chain([rejected], unmatched), [CHART], dates
        )


def ingest_playlist_charts(
    lake: Lake, pages: DataFrame, batches: DataFrame, dates: Dates = None
) -> IngestReport:
    """Write a snapshot for each region and date whose pages and features have all landed."""
    (pages, page_dates), (batches, batch_dates) = run_concurrently(
        lake.spark,
        partial(_filter_by_dates, pages, dates),
        partial(_filter_by_dates, batches, dates),
    )
    dates = {*page_dates, *batch_dates}
    with (
        cached(_validate_responses(pages, PLAYLIST)) as validated_pages,
        cached(_validate_responses(batches, FEATURES)) as validated_batches,
    ):
        pages, rejected_pages = payloads.quarantine(validated_pages, PLAYLIST)
        batches, rejected_batches = payloads.quarantine(validated_batches, FEATURES)
        pages = chart_building.latest_pages(pages, PLAYLIST)
        batches = chart_building.latest_pages(batches, FEATURES)
        deliveries = materialize(chart_building.playlist_deliveries(pages, batches))
        complete, incomplete = payloads.quarantine(
            deliveries.withColumn("payload", lit(None).cast("string")), PLAYLIST
        )
        snapshots = chart_building.playlist_snapshots(complete, pages, batches)
        write = _make_chart_writer(lake, snapshots, PLAYLIST_SOURCE, dates)
        rejected = [rejected_pages, rejected_batches, incomplete]
        return _write_snapshots_and_quarantine(
            lake, write, rejected, [PLAYLIST, FEATURES], dates
        )


def ingest_catalog_charts(
    lake: Lake,
    catalogs: DataFrame,
    sites: DataFrame,
    song_features: DataFrame | None = None,
    seed: int = 0,
) -> int:
    """Write sampled charts for each catalog's week and return the number written.

    These charts are synthetic, so they are stored under a separate source. They have audio
    features only if ``song_features`` supplies measured ones.
    """
    track_lists = decoders.decode_catalog_lists(
        payloads.parse_responses(catalogs, payloads.CATALOG)
    )
    tracks = materialize(chart_building.catalog_tracks(track_lists, song_features))
    snapshots = chart_building.catalog_snapshots(tracks, sites, seed=seed)
    target = lake.raw_charts.unshuffled()
    written_count = merge_snapshots(
        target, snapshots, CHART_KEY, source=[CATALOG_SOURCE]
    )
    logger.info("sampled %d charts from the catalogues", written_count)
    return written_count


def _filter_by_dates(responses: DataFrame, dates: Dates) -> tuple[DataFrame, Dates]:
    """Return the responses to ingest and their dates, defaulting to all fetch dates present."""
    if dates is None:
        return responses, distinct_dates(responses, "fetch_date")
    return responses.filter(date_filter("fetch_date", dates)), dates


def _validate_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Validate responses, keeping only rejected payloads so the result is small enough to cache."""
    validated = payloads.validate_responses(responses, feed)
    return validated.withColumn("payload", expr("IF(reason IS NULL, NULL, payload)"))


def _find_unknown_site_responses(
    responses: DataFrame, sites: DataFrame, feeds: Sequence[Feed]
) -> Iterator[DataFrame]:
    """Yield quarantine records for valid responses whose city or region is not in ``sites``.

    Unmatched keys are few and are found from the join key alone, so no other payloads are shuffled.
    The generator is lazy, so the lookup runs concurrently with the snapshot write.
    """
    join_key = feeds[0].request_key
    unmatched_keys = materialize(
        responses.select(join_key).distinct().join(sites, join_key, "left_anti")
    )
    if unmatched_keys.isEmpty():
        return
    unmatched_responses = responses.join(
        broadcast_if_small(unmatched_keys), join_key, "left_semi"
    )
    for feed in feeds:
        valid = payloads.validate_responses(unmatched_responses, feed).filter(
            "reason IS NULL"
        )
        yield payloads.select_validation_results(
            valid.withColumn("reason", lit(f"unknown_{join_key}")), feed
        )


def _make_chart_writer(
    lake: Lake, snapshots: DataFrame, source: str, dates: Dates
) -> Callable[[], int]:
    return partial(
        merge_snapshots, lake.raw_charts, snapshots, CHART_KEY, dates, source=[source]
    )


def _write_snapshots_and_quarantine(
    lake: Lake,
    write_snapshots: Callable[[], int],
    rejected: Iterable[DataFrame],
    feeds: Sequence[Feed],
    dates: Dates = None,
) -> IngestReport:
    feed_names = [feed.name for feed in feeds]

    def write_rejected() -> int:
        records = union_by_name(rejected).dropDuplicates(["feed", "response_id"])
        quarantine = lake.quarantine.for_dates(dates)
        return quarantine.replace(
            records, quarantine.partitions(dates or (), feed=feed_names)
        )

    report = IngestReport(
        *run_concurrently(lake.spark, write_snapshots, write_rejected)
    )
    logger.info("ingested %s: %s", " and ".join(feed_names), report)
    return report
