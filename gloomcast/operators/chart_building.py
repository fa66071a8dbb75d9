"""Build chart snapshots from listener charts, playlists and catalogues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    date_add,
    expr,
    get,
    least,
    lit,
    lpad,
    max_by,
    size,
    struct,
    substring,
    substring_index,
    transform,
    unix_date,
    when,
    xxhash64,
)

from gloomcast.functions.lists import collect_in_order, sample_positions
from gloomcast.functions.text import lower_case
from gloomcast.operators.calendars import site_date_grid
from gloomcast.operators.charts import chart_with_fallback
from gloomcast.operators.relational import latest_per_key, lookup_join, union_by_name
from gloomcast.operators.sites import select_representative_sites
from gloomcast.operators.songs import SONG_KEY_COLUMNS, get_latest_song_features
from gloomcast.runtime import broadcast_if_small, repartition_for_fanout
from gloomcast.schemas import (
    AUDIO_FEATURES,
    CATALOG_SOURCE,
    GLOBAL_CHART,
    LISTENER_SOURCE,
    PLAYLIST_SOURCE,
    REGION_DAY_KEY,
)
from gloomcast.sources import decoders
from gloomcast.sources.payloads import Feed
from gloomcast.sources.providers import IDS_PER_BATCH

CHART_SIZE = 50
CATALOG_DAYS = 7
FALLBACK_CATALOG_KEY = "us"


def chart_top_n(entries: DataFrame, n: int = CHART_SIZE) -> DataFrame:
    """Return the first ``n`` entries of each chart."""
    return entries.filter(col("pos") < n)


def position_id(prefix: str, place: Column, pos: Column) -> Column:
    """Build a synthetic track id for charts without ids. It identifies a position, not a song."""
    digits = pos.cast("string")
    padded = when(pos < 1000, lpad(digits, 4, "0")).otherwise(digits)
    return concat_ws("_", lit(prefix), place, padded)


def position_in_id(track_id: Column | str) -> Column:
    """Extract the chart position from a ``position_id``."""
    return substring_index(track_id, "_", -1).cast("int")


def assign_track_ids(entries: DataFrame, prefix: str, place: Column) -> DataFrame:
    """Set each chart entry's ``track_id`` to its ``position_id``."""
    return entries.withColumn("track_id", position_id(prefix, place, col("pos")))


def attach_audio_features(entries: DataFrame, song_features: DataFrame) -> DataFrame:
    """Left join each song's latest audio features; ``feature_id`` is null for unmatched songs."""
    return lookup_join(
        entries, get_latest_song_features(song_features), SONG_KEY_COLUMNS, "left"
    )


def latest_audio_features(features: DataFrame) -> DataFrame:
    """Return the entire latest feature record for each track id, with its occurrence count."""
    latest = max_by(
        struct(*AUDIO_FEATURES, "response_id"), struct("response_id", "pos")
    )
    tracks = features.groupBy("track_id").agg(
        latest.alias("last"), count("*").alias("times_seen")
    )
    return tracks.select("track_id", "last.*", "times_seen")


def nest_chart_snapshot(
    entries: DataFrame,
    track: Column,
    order_by: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Collect each region-day's non-null ``track`` values into ``tracks``, with ``track_count``.

    ``passthrough_cols`` must be constant within each chart.
    """
    charts = entries.groupBy(*REGION_DAY_KEY, *passthrough_cols).agg(
        collect_in_order(track, *order_by).alias("tracks")
    )
    return charts.withColumn("track_count", size("tracks").cast("long"))


def tag_weather_context(
    charts: DataFrame, weather: DataFrame, place: str = "country"
) -> DataFrame:
    """Tag each chart ``[RAIN]``, ``[SUN]`` or ``[NO WX]`` by that day's weather in its ``place``.

    ``weather`` has one row per city and date. If a location has several cities, the most recently
    ingested one is used and recorded in ``weather_city``.
    """
    latest = max_by(struct("city", "is_rainy"), struct("snapshot_id", "city")).alias(
        "weather"
    )
    latest_weather = weather.groupBy(place, "fetch_date").agg(latest)
    return lookup_join(
        charts, latest_weather, [place, "fetch_date"], "left"
    ).selectExpr(
        *charts.columns,
        "weather.city AS weather_city",
        """CASE WHEN weather IS NULL THEN '[NO WX]'
                WHEN weather.is_rainy THEN '[RAIN]'
                ELSE '[SUN]' END AS weather_mood""",
    )


def listener_snapshots(
    responses: DataFrame,
    sites: DataFrame,
    song_features: DataFrame,
    weather: DataFrame,
    chart_size: int = CHART_SIZE,
) -> DataFrame:
    """Build one snapshot per tracked region and date from accepted responses.

    Regional charts take precedence over the global chart, then newer responses over older ones.
    Songs without audio features are dropped; the rest keep their original positions in their ids.
    """
    precedence = [col("country_name") != GLOBAL_CHART, "response_id"]
    selected = latest_per_key(
        responses.filter("size(body.tracks.track) > 0"), REGION_DAY_KEY, precedence
    )
    entries = (
        decoders.decode_chart_payloads(selected)
        .transform(chart_top_n, chart_size)
        .transform(assign_track_ids, LISTENER_SOURCE, substring("country_name", 1, 3))
        .transform(attach_audio_features, song_features)
    )
    track = expr(f"""IF(feature_id IS NULL, NULL, struct(
                track_id, name, array(artist) AS artists, listeners AS lastfm_listeners,
                {', '.join(AUDIO_FEATURES)}))""")
    provenance_cols = ["response_id", "fetched_at", "country_name"]
    charts = nest_chart_snapshot(entries, track, ["pos"], provenance_cols)
    region_days = responses.select(*REGION_DAY_KEY).distinct()
    site_days = lookup_join(region_days, select_representative_sites(sites), ["region"])
    return (
        charts.join(
            tag_weather_context(site_days, weather, place="city"), list(REGION_DAY_KEY)
        )
        .withColumnRenamed("response_id", "snapshot_id")
        .withColumn("source", lit(LISTENER_SOURCE))
        .drop("weather_city")
    )


def latest_pages(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest successfully parsed response for each region, date and page."""
    valid_df = parsed.filter(f"{feed.container} IS NOT NULL").drop("payload")
    return latest_per_key(valid_df, [*REGION_DAY_KEY, "page"], ["response_id"])


def playlist_deliveries(pages: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each region-day's latest response, with a ``reason`` if the delivery is incomplete.

    Both inputs hold one version of each page. ``last_page`` is the first page with no next link,
    and ``items`` is the item count up to it. Later pages and feature batches are stale data from a
    longer version. A delivery is complete if the remaining ones are numbered contiguously from 0.
    """
    common_cols = (*REGION_DAY_KEY, "response_id", "fetched_at")
    parts = [
        pages.selectExpr(*common_cols, "page", "body.next", "size(body.items) AS size"),
        batches.selectExpr(*common_cols, "page AS batch"),
    ]
    delivery_window = f"OVER (PARTITION BY {', '.join(REGION_DAY_KEY)})"
    current_parts = (
        union_by_name(parts)
        .withColumn(
            "last_page", expr(f"min(IF(next <> '', NULL, page)) {delivery_window}")
        )
        .withColumn(
            "items", expr(f"sum(IF(page <= last_page, size, 0)) {delivery_window}")
        )
        .filter(f"last_page IS NULL OR page <= last_page OR {_batch_in_use('batch')}")
    )

    def is_contiguous(column: str) -> str:
        return f"min({column}) = 0 AND max({column}) = count({column}) - 1"

    return current_parts.groupBy(*REGION_DAY_KEY, "last_page", "items").agg(
        F.max("response_id").alias("response_id"),
        F.max("fetched_at").alias("fetched_at"),
        expr(
            f"""CASE WHEN last_page IS NULL OR NOT ({is_contiguous('page')}) THEN 'incomplete_playlist'
                     WHEN NOT coalesce({is_contiguous('batch')}, items = 0) THEN 'incomplete_features'
                END AS reason"""
        ),
    )


def _batch_in_use(batch_col: str) -> str:
    return f"{batch_col} * {IDS_PER_BATCH}L < items"


def playlist_snapshots(
    deliveries: DataFrame, pages: DataFrame, batches: DataFrame
) -> DataFrame:
    """Build one snapshot per delivery, with a track per feature record matching a playlist item.

    Tracks follow the order of the features. Duplicate ids use the last item's name and artists.
    """
    bounds = deliveries.select(*REGION_DAY_KEY, "last_page", "items")
    pages = pages.join(bounds, list(REGION_DAY_KEY)).filter("page <= last_page")
    batches = batches.join(bounds, list(REGION_DAY_KEY)).filter(_batch_in_use("page"))
    track_key = [*REGION_DAY_KEY, "track_id"]
    items = latest_per_key(
        decoders.decode_playlist_items(pages), track_key, ["page", "pos"]
    )
    matched_tracks = lookup_join(
        decoders.decode_audio_features(batches),
        items.select(*track_key, "name", "artists"),
        track_key,
    )
    track = struct("track_id", "name", "artists", *AUDIO_FEATURES)
    charts = nest_chart_snapshot(matched_tracks, track, ["page", "pos"])
    return deliveries.join(charts, list(REGION_DAY_KEY), "left").selectExpr(
        "response_id AS snapshot_id",
        f"'{PLAYLIST_SOURCE}' AS source",
        *REGION_DAY_KEY,
        "fetched_at",
        "coalesce(track_count, 0) AS track_count",
        "coalesce(tracks, array()) AS tracks",
    )


def sample_per_group(
    df: DataFrame,
    array_col: str,
    keys: Sequence[str],
    n: int = CHART_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Add ``drawn``: up to ``n`` positions sampled from each row's ``array_col``, in random order.

    The sample depends only on the seed and the row's ``keys``, so reruns are deterministic.
    """
    seeded = df.withColumn("_draw", xxhash64(lit(seed), *keys))
    positions = sample_positions(col(array_col), n, col("_draw"))
    return seeded.withColumn("drawn", positions).drop("_draw")


def catalog_tracks(
    catalogs: DataFrame, song_features: DataFrame | None = None
) -> DataFrame:
    """Convert each catalogue list's ``songs`` to track structs, with their position as ``entry``.

    If ``song_features`` is given, add audio features and drop the songs that have none.
    """
    keys = ("week_start", "catalog_key")
    entries = catalogs.selectExpr(
        *keys, "posexplode_outer(songs) AS (entry, song)"
    ).selectExpr(*keys, "entry", "get(song, 0) AS name", "get(song, 1) AS artist")
    fields = ["name", array("artist").alias("artists"), "entry"]
    required_col = "entry"
    if song_features is not None:
        entries = attach_audio_features(entries, song_features)
        fields = [*fields, *AUDIO_FEATURES]
        required_col = "feature_id"
    track = when(col(required_col).isNotNull(), struct(*fields))
    return entries.groupBy(*keys).agg(collect_in_order(track, "entry").alias("songs"))


def catalog_snapshots(
    catalogs: DataFrame, sites: DataFrame, chart_size: int = CHART_SIZE, seed: int = 0
) -> DataFrame:
    """Sample a chart for every region on each day of each week of ``catalog_tracks``.

    A country missing from a catalogue uses the fallback list; one with an empty song list gets no
    chart. Where weeks overlap, the later catalogue has the greater snapshot id.

    The grid is partitioned by date before the songs are joined, so the charts need no shuffle.
    """
    regions = sites.groupBy("region").agg(lower_case(F.max("country")).alias("code"))
    join_keys = ["week_start", "catalog_key"]
    region_weeks = chart_with_fallback(
        regions.withColumn("catalog_key", col("code")),
        catalogs.select(*join_keys),
        key="catalog_key",
        period="week_start",
        fallback=FALLBACK_CATALOG_KEY,
    )
    week_dates = array(
        *[date_add("week_start", offset) for offset in range(CATALOG_DAYS)]
    )
    grid = repartition_for_fanout(
        site_date_grid(region_weeks, week_dates, "fetch_date"), "fetch_date", "region"
    )
    non_empty_catalogs = broadcast_if_small(
        catalogs.filter("size(songs) > 0"), weight=size("songs")
    )
    region_days = lookup_join(grid, non_empty_catalogs, join_keys)

    def build_track(song_index: Column, pos: Column) -> Column:
        return get("songs", song_index).withField(
            "track_id", position_id("chart", col("code"), pos)
        )

    return sample_per_group(
        region_days, "songs", ["week_start", *REGION_DAY_KEY], chart_size, seed
    ).select(
        unix_date("week_start").cast("long").alias("snapshot_id"),
        lit(CATALOG_SOURCE).alias("source"),
        *REGION_DAY_KEY,
        "week_start",
        "catalog_key",
        least(size("songs"), lit(chart_size)).cast("long").alias("track_count"),
        transform("drawn", build_track).alias("tracks"),
    )
