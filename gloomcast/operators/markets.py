"""Cluster regions into music markets by the similarity of their song sets.

Two regions are linked if the Jaccard similarity of their songs meets a threshold. The similarity
join is exact, but avoids comparing all pairs by using the prefix and positional filters of Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): with each song set sorted
by ascending frequency, linked regions must share a song in their prefixes. Worldwide hits sort
last, so they count towards similarity without generating candidate pairs.

Many near-duplicate regions would still share prefix songs, creating hot keys. These regions are
therefore merged first by comparing each with a pivot region, and regions that are already
connected are excluded from candidate generation.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    expr,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from gloomcast.operators.graph import connected_components
from gloomcast.operators.relational import lookup_join
from gloomcast.operators.songs import SONG_KEY_COLUMNS, get_latest_chart_songs
from gloomcast.runtime import materialize

_BITMAP_WORDS = 16


def chart_overlap_groups(
    snapshots: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    hot_key_threshold: int = 64,
) -> DataFrame:
    """Return each region's song count, market (identified by its minimum region) and market size.

    ``snapshots`` must come from one source. ``hot_key_threshold`` is the number of regions per song
    above which they are merged first and compared in blocks; it affects performance, not results.
    """
    song_sets = materialize(_build_region_song_sets(snapshots))
    prefixes = _build_prefix_index(song_sets, threshold)

    pivots = materialize(_select_hot_song_pivots(prefixes, hot_key_threshold))
    if pivots.isEmpty():
        edges = _verify_candidate_pairs(
            _generate_candidate_pairs(prefixes, prefixes, threshold),
            song_sets,
            threshold,
        )
    else:
        pivot_pairs = (
            lookup_join(prefixes, pivots, ["song"]).select("region", "other").distinct()
        )
        components = connected_components(
            _verify_candidate_pairs(pivot_pairs, song_sets, threshold)
        )
        candidates = _find_unconnected_candidates(
            _with_group_region(prefixes, components), threshold, hot_key_threshold
        )
        edges = _verify_candidate_pairs(candidates, song_sets, threshold).union(
            components
        )

    regions = _with_group_region(
        song_sets.select("region", "songs"), connected_components(edges)
    )
    group_sizes = regions.groupBy("group_region").agg(F.count("*").alias("group_size"))
    return lookup_join(regions, group_sizes, ["group_region"]).select(
        "region", "songs", "group_region", "group_size"
    )


def _build_region_song_sets(snapshots: DataFrame) -> DataFrame:
    """Return each region's song count and the songs ``shared`` with other regions, rarest first.

    Shared songs are encoded as unique integer IDs. Array size is bounded by chart length times the
    number of dates. ``bitmap`` is an XOR signature that flips one bit for each shared song.
    """
    region_songs = materialize(
        get_latest_chart_songs(snapshots).select("region", *SONG_KEY_COLUMNS).distinct()
    )
    shared_songs = (
        region_songs.groupBy(*SONG_KEY_COLUMNS)
        .agg(F.count("*").alias("reach"))
        .filter("reach > 1")
    )
    song_ids = materialize(
        shared_songs.withColumn("song", monotonically_increasing_id())
    )
    bitmap_words = [
        f"bit_xor(IF(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0))"
        for word in range(_BITMAP_WORDS)
    ]
    bit_position = f"IF(song IS NULL, NULL, int(pmod(xxhash64(name, artist), {64 * _BITMAP_WORDS})))"
    return (
        lookup_join(region_songs, song_ids, SONG_KEY_COLUMNS, "left")
        .withColumn("bit", expr(bit_position))
        .groupBy("region")
        .agg(
            F.count("*").alias("songs"),
            expr(
                "sort_array(collect_list(IF(reach > 1, (reach, song), NULL))).song AS shared"
            ),
            expr(f"array({', '.join(bitmap_words)}) AS bitmap"),
        )
    )


def _build_prefix_index(song_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each region's prefix: the songs that could be its first match with a linked region.

    ``left`` counts the remaining songs, including the current one, and bounds the pair's overlap.
    """
    songs = song_sets.selectExpr(
        "region",
        "songs",
        "bitmap",
        "size(shared) AS held",
        "posexplode(shared) AS (pos, song)",
    ).selectExpr(
        "song", "region", "songs", "held", "bitmap", "bigint(held - pos) AS left"
    )
    return songs.filter(_meets_threshold(col("left"), col("songs"), threshold))


def _select_hot_song_pivots(prefixes: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Select a pivot region by hash, independently for each song that is a hot key."""
    pivot = min_by("region", xxhash64("song", "region"))
    song_pivots = prefixes.groupBy("song").agg(
        pivot.alias("other"), F.count("*").alias("regions")
    )
    return song_pivots.filter(col("regions") > hot_key_threshold).drop("regions")


def _with_group_region(regions: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.withColumnRenamed("node", "region")
    joined = regions.join(roots, "region", "left")
    return joined.withColumn("group_region", coalesce("root", "region")).drop("root")


def _find_unconnected_candidates(
    prefixes: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return the candidate pairs that are not yet in the same component.

    Every such pair has a region outside the largest group for its shared song, so only those
    regions go on the probe side. Each song's regions are hashed into blocks to salt the join.
    """
    song_stats = (
        prefixes.groupBy("song", "group_region")
        .count()
        .groupBy("song")
        .agg(
            max_by("group_region", struct("count", "group_region")).alias("largest"),
            ceil(F.sum("count") / block_size).alias("blocks"),
            F.count("*").alias("groups"),
        )
    )
    indexed = lookup_join(prefixes, song_stats.filter("groups > 1"), ["song"])
    probes = indexed.filter("group_region <> largest")
    return _generate_candidate_pairs(
        probes.withColumn("block", expr("explode(sequence(0, blocks - 1))")),
        indexed.withColumn("block", expr("pmod(xxhash64(region), blocks)")),
        threshold,
        on=("song", "block"),
        apart="group_region",
    )


def _generate_candidate_pairs(
    probes: DataFrame,
    indexed: DataFrame,
    threshold: Fraction,
    on: tuple[str, ...] = ("song",),
    apart: str = "region",
) -> DataFrame:
    """Return the distinct region pairs that share a prefix song and could meet the threshold.

    Each differing bitmap bit implies a song that only one of the regions has. This bound prunes
    dissimilar pairs inside the join, before they are materialized.
    """
    pairs = probes.alias("a").join(indexed.alias("b"), list(on))
    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{n}] ^ b.bitmap[{n}])" for n in range(_BITMAP_WORDS)
    )
    max_overlap = least(
        "a.left", "b.left", expr(f"(a.held + b.held - ({hamming_distance})) DIV 2")
    )
    is_candidate = _meets_threshold(
        max_overlap, col("a.songs") + col("b.songs") - max_overlap, threshold
    )
    return (
        pairs.filter(is_candidate & (col(f"a.{apart}") != col(f"b.{apart}")))
        .selectExpr(
            "greatest(a.region, b.region) AS region",
            "least(a.region, b.region) AS other",
        )
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, song_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (``region``, ``other``) pairs whose Jaccard similarity meets the threshold."""
    song_sets = song_sets.drop("bitmap")
    other_song_sets = song_sets.toDF("other", "other_songs", "other_shared")
    joined = lookup_join(
        lookup_join(pairs, song_sets, ["region"]), other_song_sets, ["other"]
    )
    # overlap / (a + b - overlap) >= t is equivalent to overlap / (a + b) >= t / (1 + t).
    overlap = size(array_intersect("shared", "other_shared")).cast("long")
    is_similar = _meets_threshold(
        overlap, col("songs") + col("other_songs"), threshold / (1 + threshold)
    )
    return joined.filter(is_similar).select("region", "other")


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    return count * threshold.denominator >= total * threshold.numerator
