"""Questions about the songs and artists in the charts.

Track ids cannot be compared across sources, and some only name a position. A song is therefore a
track's name and first artist, both present and compared exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    instr,
    length,
    lit,
    posexplode,
    substr,
    substring_index,
    try_divide,
    zip_with,
)

from gloomcast.functions.mood import STANDARD_POLICY
from gloomcast.operators.charts import (
    chart_length,
    chart_with_fallback,
    feature_mean,
    latest_charts,
    filter_by_source,
)
from gloomcast.operators.relational import (
    BUCKET_COLUMNS,
    latest_per_key,
    lookup_join,
    top_n_with_other,
)
from gloomcast.operators.weather import get_observed_weather
from gloomcast.runtime import materialize
from gloomcast.schemas import (
    ALL_DAYS,
    GLOBAL_CHART,
    LISTENER_SOURCE,
    PLAYLIST_SOURCE,
    REGION_DAY_KEY,
)

SONG_KEY_COLUMNS = ("name", "artist")


def track_field_arrays(*fields: str) -> list[Column]:
    """Track fields as parallel lists. Unlike whole tracks, these read only their own columns."""
    return [col(f"tracks.{field}").alias(field) for field in fields]


def explode_tracks(charts: DataFrame, *fields: str) -> DataFrame:
    """One row per track from ``track_lists``; ``artists`` also gives the first as ``artist``."""
    others = [name for name in charts.columns if name not in fields]
    tracks = charts.select(*others, inline(arrays_zip(*fields)))
    return (
        tracks.withColumn("artist", get("artists", 0))
        if "artists" in fields
        else tracks
    )


def explode_songs(charts: DataFrame) -> DataFrame:
    """One row per chart entry that is a song, from lists of names and artists."""
    tracks = explode_tracks(charts, "name", "artists")
    return tracks.filter("name IS NOT NULL AND artist IS NOT NULL").drop("artists")


def get_latest_chart_songs(snapshots: DataFrame) -> DataFrame:
    """One row per song entry in the newest snapshot of each chart."""
    return explode_songs(
        latest_charts(snapshots, *track_field_arrays("name", "artists"))
    )


def get_latest_song_features(song_features: DataFrame) -> DataFrame:
    """The newest measurement of each song."""
    return latest_per_key(
        song_features.dropna(subset=SONG_KEY_COLUMNS), SONG_KEY_COLUMNS, ["feature_id"]
    )


def song_key(name: Column, artist: Column) -> Column:
    """A song as one string, null unless both parts are present. ``split_song_key`` reverses it."""
    return concat(length(name), lit(":"), name, artist)


def split_song_key(key: Column) -> tuple[Column, Column]:
    """The ``name`` and ``artist`` that a ``song_key`` was made from."""
    name_start = instr(key, ":") + 1
    name_length = substring_index(key, ":", 1).cast("int")
    name = substr(key, name_start, name_length)
    artist = substr(key, name_start + name_length)
    return name.alias("name"), artist.alias("artist")


def distinct_song_keys() -> Column:
    """The ``song_key`` of each different song in a snapshot."""
    keys = zip_with(
        "tracks.name",
        "tracks.artists",
        lambda name, artists: song_key(name, get(artists, 0)),
    )
    return array_except(keys, array(lit(None)))


def playlists_with_fallback(snapshots: DataFrame, sites: DataFrame) -> DataFrame:
    """The tracks of every tracked region's playlist on each date, or else of the global one."""
    fields = ("track_id", "name", "artists", "valence")
    playlists = latest_charts(
        filter_by_source(snapshots, [PLAYLIST_SOURCE]), *track_field_arrays(*fields)
    )
    chosen = chart_with_fallback(
        sites.selectExpr("region", "region AS chart").distinct(),
        playlists.filter("size(valence) > 0").withColumnRenamed("region", "chart"),
        key="chart",
        period="fetch_date",
        fallback=GLOBAL_CHART,
    )
    entries = posexplode(arrays_zip(*fields)).alias("pos", "track")
    return chosen.select(*REGION_DAY_KEY, entries, "is_fallback").selectExpr(
        "* EXCEPT (track)",
        "track.track_id",
        "track.name",
        "get(track.artists, 0) AS artist",
        "track.valence",
    )


def compute_source_agreement(snapshots: DataFrame) -> DataFrame:
    """Compare the two sources' charts of the same region and day, by songs and by mean valence."""

    def charts_of(source: str) -> DataFrame:
        newest = latest_charts(
            filter_by_source(snapshots, [source]),
            distinct_song_keys().alias(source),
            feature_mean("valence").alias(f"{source}_valence"),
        )
        return newest.filter(f"{source}_valence IS NOT NULL").drop(
            "source", "snapshot_id"
        )

    return (
        charts_of(LISTENER_SOURCE)
        .join(charts_of(PLAYLIST_SOURCE), list(REGION_DAY_KEY))
        .selectExpr(
            *REGION_DAY_KEY,
            "size(lastfm) AS lastfm_songs",
            "size(spotify) AS spotify_songs",
            "size(array_intersect(lastfm, spotify)) AS shared_songs",
            "try_divide(shared_songs, lastfm_songs + spotify_songs - shared_songs) AS overlap",
            "lastfm_valence",
            "spotify_valence",
        )
    )


def find_duplicate_charts(snapshots: DataFrame) -> DataFrame:
    """The charts that list the same songs in the same order as another of their source and date.

    Charts are compared by a SHA-256 digest, so neither tracks nor pairs of charts are shuffled.
    """
    content = "to_json(array(tracks.name, transform(tracks.artists, artists -> get(artists, 0))))"
    digests = latest_charts(
        snapshots,
        expr(f"unhex(sha2({content}, 256)) AS digest"),
        chart_length("name").alias("chart_length"),
    )
    charts = materialize(digests.filter("chart_length > 0"))
    group = ("source", "fetch_date", "digest")
    groups = charts.groupBy(*group).agg(
        F.min("region").alias("first_region"), count("*").alias("group_size")
    )
    return lookup_join(charts, groups.filter("group_size > 1"), group).select(
        "source", "fetch_date", "region", "first_region", "group_size", "chart_length"
    )


def compute_song_rain_lift(charts: DataFrame, weather: DataFrame) -> DataFrame:
    """For each song, the rainy and dry city-days on which it charted, and its ``lift`` in rain.

    ``charts`` are the snapshots of one source. Cities are counted per region-day before they meet
    the songs, so a region's number of cities does not multiply its chart.
    """
    city_days = (
        get_observed_weather(weather)
        .filter("is_rainy IS NOT NULL")
        .groupBy(*REGION_DAY_KEY)
        .agg(expr("count_if(is_rainy) AS rainy"), expr("count_if(NOT is_rainy) AS dry"))
    )
    lengths = latest_charts(charts, chart_length().alias("length"))
    with_chart = city_days.join(
        lengths.filter("length > 0"), list(REGION_DAY_KEY), "left_semi"
    )
    rainy_share = try_divide(F.sum("rainy"), F.sum("rainy") + F.sum("dry"))
    usual_share = with_chart.agg(rainy_share).scalar()

    listed = latest_charts(charts, distinct_song_keys().alias("songs"))
    counts = (
        listed.join(city_days, list(REGION_DAY_KEY))
        .select("rainy", "dry", explode("songs").alias("song"))
        .groupBy("song")
        .agg(
            F.sum("rainy").alias("rainy_days"),
            F.sum("dry").alias("dry_days"),
            rainy_share.alias("share"),
        )
    )
    lift = try_divide("share", usual_share).alias("lift")
    return counts.select(*split_song_key(col("song")), "rainy_days", "dry_days", lift)


def top_artists_with_other(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Each country's ``n`` most charted first artists and the rest, with audience and mood."""
    fields = ("artists", "lastfm_listeners", "valence")
    entries = explode_tracks(
        latest_charts(snapshots, "country", *track_field_arrays(*fields)), *fields
    )
    artists = (
        entries.filter("country IS NOT NULL AND artist IS NOT NULL")
        .groupBy("country", "artist")
        .agg(
            count("*").alias("entries"),
            expr("sum(coalesce(lastfm_listeners, 0)) AS listeners"),
            F.sum(STANDARD_POLICY.clean("valence", col("valence"))).alias("valence"),
        )
    )
    bucketed = top_n_with_other(
        materialize(artists), "artist", F.sum("entries"), n, ["country"]
    )
    return bucketed.groupBy("country", *BUCKET_COLUMNS).agg(
        F.sum("entries").alias("entries"),
        F.sum("listeners").alias("listeners"),
        (F.sum("valence") / F.sum("entries")).alias("mean_valence"),
    )


def approx_chart_reach(snapshots: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate the distinct songs and artists per source, daily and over all dates.

    Daily HyperLogLog sketches with ``2 ** precision`` registers are merged for the totals, so the
    tracks are read once and only sketches are shuffled. The default errs by about 0.6 percent.
    """
    charts = snapshots.select(
        "source", "fetch_date", *track_field_arrays("name", "artists")
    )
    credits = explode_tracks(charts, "name", "artists").selectExpr(
        "source", "fetch_date", "name", "posexplode_outer(artists) AS (credit, artist)"
    )
    # Hashing first lets the sketch count empty strings, which it would otherwise skip.
    items = {
        "songs": "IF(credit = 0 AND name IS NOT NULL AND artist IS NOT NULL, "
        "xxhash64(name, artist), NULL)",
        "artists": "IF(artist IS NOT NULL, xxhash64(artist), NULL)",
    }
    daily = credits.groupBy("source", "fetch_date").agg(
        *[
            hll_sketch_agg(expr(item), precision).alias(name)
            for name, item in items.items()
        ]
    )
    return (
        daily.withColumn(
            "day", expr(f"explode(array(string(fetch_date), '{ALL_DAYS}'))")
        )
        .groupBy("source", "day")
        .agg(*[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in items])
    )


def approx_dominant_songs(
    snapshots: DataFrame, share: float = 0.002, tolerance: float = 0.0005
) -> DataFrame:
    """The songs that fill at least ``share`` of a source's chart places.

    A frequent-items sketch of fixed size stands in for counting the long tail. No song at or above
    ``share`` is missed, and none below ``share - tolerance`` is reported.
    """
    # A sketch that tracks m items is off by less than 3.5 / m of the total.
    error = tolerance / 2
    tracked = math.ceil(3.5 / error)
    reported = math.ceil(1 / (share - tolerance))
    sketches = (
        get_latest_chart_songs(snapshots)
        .withColumn("song", song_key(col("name"), col("artist")))
        .groupBy("source")
        .agg(
            expr(
                f"approx_top_k(song, {reported}, {max(tracked, reported)}) AS frequent"
            ),
            count("*").alias("total_entries"),
        )
    )
    return (
        sketches.select(
            "source", "total_entries", inline("frequent").alias("song", "entries")
        )
        .filter(col("entries") >= col("total_entries") * (share - error))
        .select("source", *split_song_key(col("song")), "entries", "total_entries")
    )
