"""Clean, aggregate and audit chart snapshots.

A chart is keyed by region, date and source, and only its latest snapshot is used. Where possible,
snapshots are summarized row by row before deduplication, so that only a few numbers are shuffled
instead of the track arrays.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    lit,
    try_divide,
    unix_seconds,
)

from gloomcast.functions.dates import utc_day
from gloomcast.functions.lists import count_non_null
from gloomcast.functions.mood import NEUTRAL_POLICY, STANDARD_POLICY, ScoringPolicy
from gloomcast.operators.calendars import site_date_grid
from gloomcast.operators.relational import (
    latest_per_partition_key,
    latest_per_key,
    lookup_join,
)
from gloomcast.runtime import repartition_for_fanout
from gloomcast.schemas import (
    AUDIO_FEATURES,
    AVERAGED_FEATURES,
    LISTENER_SOURCE,
    UNIT_INTERVAL_FEATURES,
)

CHART_KEY = ("region", "fetch_date", "source")


def filter_by_source(df: DataFrame, sources: Collection[str] | None) -> DataFrame:
    """Filter to the given music sources; ``None`` keeps all rows."""
    return df if sources is None else df.filter(col("source").isin(list(sources)))


def listener_charts(snapshots: DataFrame) -> DataFrame:
    """Return only listener chart snapshots, as opposed to curated playlists."""
    return filter_by_source(snapshots, [LISTENER_SOURCE])


def latest_charts(
    snapshots: DataFrame, *columns: Column | str, folders: int | None = None
) -> DataFrame:
    """Return the latest snapshot of each chart, optionally projecting to ``columns`` first.

    Given ``folders``, the number of partition directories, the result is grouped by source and date.
    """
    if columns:
        snapshots = snapshots.select(*CHART_KEY, "snapshot_id", *columns)
    if folders is None:
        return latest_per_key(snapshots, CHART_KEY, ["snapshot_id"])
    return latest_per_partition_key(
        snapshots, ["source", "fetch_date"], "region", ["snapshot_id"], folders
    )


def chart_length(field: str = "valence") -> Column:
    """Count a snapshot's tracks using a single ``field``, so that the others can be pruned."""
    return expr(f"coalesce(array_size(tracks.{field}), 0)")


def _flatten_tracks(
    snapshots: DataFrame, policy: ScoringPolicy, artists_expr: str, listeners_expr: str
) -> DataFrame:
    entries = snapshots.selectExpr(
        "snapshot_id", *CHART_KEY, "posexplode(tracks) AS (pos, track)"
    )
    return entries.select(
        "snapshot_id",
        "source",
        "region",
        "fetch_date",
        "pos",
        "track.track_id",
        "track.name",
        expr(artists_expr),
        *[
            policy.clean(name, col(f"track.{name}")).alias(name)
            for name in AUDIO_FEATURES
        ],
        expr(listeners_expr),
    )


def flatten_tracks(snapshots: DataFrame) -> DataFrame:
    """Explode to one row per track under the standard policy, with comma-separated artists."""
    return _flatten_tracks(
        snapshots,
        STANDARD_POLICY,
        "concat_ws(',', track.artists) AS artists",
        f"IF(source = '{LISTENER_SOURCE}', coalesce(track.lastfm_listeners, 0), NULL) AS listeners",
    )


def flatten_tracks_neutral(snapshots: DataFrame) -> DataFrame:
    """Explode to one row per track under the neutral policy, keeping only the first artist."""
    tracks = _flatten_tracks(
        snapshots,
        NEUTRAL_POLICY,
        "get(track.artists, 0) AS artist",
        "track.lastfm_listeners AS listeners",
    )
    return tracks.withColumn("ingestion_date", col("fetch_date"))


def region_mood(tracks: DataFrame) -> DataFrame:
    """Aggregate flattened tracks to unweighted feature means and a non-null id count per chart."""
    return tracks.groupBy(*CHART_KEY).agg(
        *[avg(feature).alias(f"avg_{feature}") for feature in AVERAGED_FEATURES],
        F.count("track_id").alias("track_count"),
    )


def feature_mean(feature: str, policy: ScoringPolicy = STANDARD_POLICY) -> Column:
    """Return the mean of a cleaned feature over a snapshot's tracks; null if it has no values."""
    values = col(f"tracks.{feature}")
    zero = lit(0.0)
    total = aggregate(
        values,
        zero,
        lambda acc, value: acc + coalesce(policy.clean(feature, value), zero),
    )
    count = array_size(values) if feature in policy.filled else count_non_null(values)
    return try_divide(total, count)


def summarize_charts(
    snapshots: DataFrame, policy: ScoringPolicy = STANDARD_POLICY
) -> DataFrame:
    """Reduce each snapshot to its feature means, row by row. Supports streaming."""
    return snapshots.select(
        *CHART_KEY,
        "snapshot_id",
        (chart_length() > 0).alias("has_tracks"),
        *[
            feature_mean(name, policy).alias(f"avg_{name}")
            for name in AVERAGED_FEATURES
        ],
        count_non_null(col("tracks.track_id")).cast("long").alias("track_count"),
    )


def current_mood(summaries: DataFrame) -> DataFrame:
    """Return each chart's latest summary if it has tracks: ``region_mood`` without flattening."""
    return (
        latest_charts(summaries).filter("has_tracks").drop("snapshot_id", "has_tracks")
    )


def chart_with_fallback(
    locations: DataFrame, charts: DataFrame, key: str, period: str, fallback: str
) -> DataFrame:
    """For each location and period, join the chart matching ``key`` or else the ``fallback`` chart.

    ``charts`` must have at most one row per key and period, and ``period`` is a date column. In the
    result, ``key`` identifies the chart used and ``is_fallback`` marks rows that fell back.
    """
    matched_df = lookup_join(locations, charts, [key]).withColumn(
        "is_fallback", lit(False)
    )
    fallback_charts = charts.filter(col(key) == fallback)
    periods = fallback_charts.agg(collect_set(period)).scalar()
    unmatched_df = lookup_join(
        site_date_grid(locations, periods, period), charts, [key, period], "left_anti"
    )
    # Safe to broadcast: there is at most one fallback chart per date, regardless of input size.
    fallback_df = repartition_for_fanout(unmatched_df.drop(key)).join(
        broadcast(fallback_charts), period
    )
    return matched_df.unionByName(fallback_df.withColumn("is_fallback", lit(True)))


def landing_history(snapshots: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
    """Describe each chart's latest snapshot, with counts of superseded and redelivered snapshots."""
    delivery_counts = snapshots.groupBy(*CHART_KEY).agg(
        F.count("*").alias("deliveries"),
        count_distinct("snapshot_id").alias("versions"),
    )
    latest_metadata = latest_snapshots.select(
        *CHART_KEY,
        "snapshot_id",
        "fetched_at",
        chart_length().alias("tracks_held"),
        (utc_day(unix_seconds("fetched_at")) > col("fetch_date")).alias("is_late"),
    )
    return latest_metadata.join(
        delivery_counts, ["source", "region", "fetch_date"]
    ).selectExpr(
        "* EXCEPT (deliveries, versions)",
        "versions - 1 AS superseded",
        "deliveries - versions AS redelivered",
    )


def track_quality_audit(snapshots: DataFrame) -> DataFrame:
    """Count the values that cleaning would impute or clamp, per source, date and feature."""
    violation_structs = ", ".join(
        f"""named_struct(
            'feature', '{name}',
            'missing', size(tracks.{name}) - size(array_compact(tracks.{name})),
            'below_zero',
                IF(array_min(tracks.{name}) < 0, size(filter(tracks.{name}, x -> x < 0)), 0),
            'above_one',
                IF(array_max(tracks.{name}) > 1, size(filter(tracks.{name}, x -> x > 1)), 0))"""
        for name in UNIT_INTERVAL_FEATURES
    )
    charts = latest_charts(
        snapshots,
        chart_length().alias("length"),
        expr(f"array({violation_structs})").alias("faults"),
    )
    return (
        charts.filter("length > 0")
        .select("source", "fetch_date", "length", inline("faults"))
        .groupBy("source", "fetch_date", "feature")
        .agg(
            F.sum("length").alias("track_rows"),
            *[
                F.sum(metric).alias(metric)
                for metric in ("missing", "below_zero", "above_one")
            ],
            expr("count_if(missing = length) AS blank_charts"),
        )
    )
