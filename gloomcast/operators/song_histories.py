"""Song entity resolution and position changes between consecutive charts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    lag,
    lead,
    lower,
    posexplode,
    size,
    struct,
    trim,
)

from gloomcast.functions.mood import STANDARD_POLICY
from gloomcast.operators.charts import chart_length, latest_charts
from gloomcast.operators.graph import connected_components
from gloomcast.operators.relational import lookup_join, union_by_name
from gloomcast.operators.songs import (
    SONG_KEY_COLUMNS,
    track_field_arrays,
    explode_tracks,
)
from gloomcast.runtime import materialize
from gloomcast.schemas import PLAYLIST_SOURCE

TRACKS_PER_TASK = 200_000


def link_song_identities(
    snapshots: DataFrame, playlist_tracks: DataFrame, song_features: DataFrame
) -> DataFrame:
    """Map each spelling to its song's canonical spelling, spelling count and latest ``feature_id``.

    Spellings match if they differ only in case and surrounding spaces, or share a playlist provider
    track ID. Matching is transitive, and the spelling that sorts first is canonical. Listener chart
    IDs are ignored because they do not identify songs.
    """
    fields = ("track_id", "name", "artists")
    chart_tracks = explode_tracks(
        snapshots.select("source", *track_field_arrays(*fields)), *fields
    )
    source_dfs = [
        chart_tracks.selectExpr(
            *SONG_KEY_COLUMNS,
            f"IF(source = '{PLAYLIST_SOURCE}', track_id, NULL) AS track_id",
        ),
        playlist_tracks.selectExpr("name", "get(artists, 0) AS artist", "track_id"),
        song_features.select(*SONG_KEY_COLUMNS, "feature_id"),
    ]
    normalized_key = struct(
        *[lower(trim(column)).alias(column) for column in SONG_KEY_COLUMNS]
    )
    deduplicated = (
        union_by_name(source_dfs)
        .dropna(subset=SONG_KEY_COLUMNS)
        .groupBy(*SONG_KEY_COLUMNS, "track_id")
    )
    deduplicated = deduplicated.agg(F.max("feature_id").alias("feature_id"))
    deduplicated = materialize(deduplicated.withColumn("node", normalized_key))

    tracks_with_id = deduplicated.filter("track_id <> ''")
    min_node_per_id = tracks_with_id.groupBy("track_id").agg(F.min("node").alias("hub"))
    components = connected_components(
        lookup_join(tracks_with_id, min_node_per_id, ["track_id"]).select("node", "hub")
    )

    spellings = deduplicated.groupBy(*SONG_KEY_COLUMNS, "node").agg(
        F.max("feature_id").alias("feature_id")
    )
    spellings = lookup_join(spellings, components, ["node"], "left")
    spellings = materialize(spellings.withColumn("root", coalesce("root", "node")))
    canonical_songs = spellings.groupBy("root").agg(
        F.min(
            struct(
                *[col(column).alias(f"song_{column}") for column in SONG_KEY_COLUMNS]
            )
        ).alias("least"),
        count("*").alias("spellings"),
        F.max("feature_id").alias("feature_id"),
    )
    resolved = lookup_join(spellings.drop("feature_id"), canonical_songs, ["root"])
    return resolved.select(*SONG_KEY_COLUMNS, "least.*", "spellings", "feature_id")


def compute_chart_movements(snapshots: DataFrame) -> DataFrame:
    """Compute each song's movement and mean-valence contributions across consecutive charts.

    ``movement`` is ``new``, ``return``, ``up``, ``down``, ``same`` or ``exit``. Empty charts are
    skipped. Each window partition holds at most one row per chart date of a single region.
    """
    region_keys = ("source", "region")
    chart_window = Window.partitionBy(*region_keys).orderBy("fetch_date")
    charts = latest_charts(snapshots, *track_field_arrays("name", "artists", "valence"))
    # Size partitions by track count; AQE would size them by the chart rows before the explode.
    total_tracks = snapshots.agg(F.sum(chart_length())).first()[0] or 0
    default_parallelism = snapshots.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(default_parallelism, math.ceil(total_tracks / TRACKS_PER_TASK))
    charts = charts.filter("size(name) > 0").repartition(num_partitions, *region_keys)
    charts = charts.select(
        *region_keys,
        "fetch_date",
        lag("fetch_date").over(chart_window).alias("previous_date"),
        lead("fetch_date").over(chart_window).alias("next_date"),
        size("name").alias("length"),
        arrays_zip("name", "artists", "valence").alias("tracks"),
    )
    chart_cols = charts.drop("tracks").columns
    tracks = charts.select(*chart_cols, posexplode("tracks").alias("pos", "track"))
    valence_contribution = F.sum(
        STANDARD_POLICY.clean("valence", col("valence"))
    ) / col("length")
    chart_entries = (
        tracks.selectExpr(
            *chart_cols, "pos", "track.*", "get(track.artists, 0) AS artist"
        )
        .dropna(subset=SONG_KEY_COLUMNS)
        .groupBy(*chart_cols, *SONG_KEY_COLUMNS)
        .agg(
            struct(
                "fetch_date",
                F.min("pos").alias("pos"),
                valence_contribution.alias("part"),
            ).alias("now")
        )
    )

    song_window = Window.partitionBy(*region_keys, *SONG_KEY_COLUMNS).orderBy(
        "fetch_date"
    )
    song_history = chart_entries.withColumns(
        {
            "last": lag("now").over(song_window),
            "again": lead("fetch_date").over(song_window),
        }
    )
    # Emit one row per chart entry, plus an exit row if the song is missing from the next chart.
    movements = song_history.selectExpr(
        *region_keys,
        *SONG_KEY_COLUMNS,
        "last IS NULL AS is_new",
        """stack(2, fetch_date, previous_date, now, IF(last.fetch_date = previous_date, last, NULL),
                    nullif(next_date, again), fetch_date, NULL, now)
           AS (fetch_date, previous_date, now, before)""",
    )
    return movements.dropna(subset=["fetch_date", "previous_date"]).selectExpr(
        *region_keys,
        "fetch_date",
        *SONG_KEY_COLUMNS,
        "previous_date",
        "now.pos",
        "before.pos AS previous_pos",
        """CASE WHEN now IS NULL THEN 'exit' WHEN is_new THEN 'new'
                WHEN before IS NULL THEN 'return' WHEN now.pos < before.pos THEN 'up'
                WHEN now.pos > before.pos THEN 'down' ELSE 'same' END AS movement""",
        "coalesce(now.part, 0) AS valence_part",
        "coalesce(before.part, 0) AS previous_valence_part",
    )
