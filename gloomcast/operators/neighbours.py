"""Nearest-neighbour imputation of missing weather readings.

Locations are 3D points on a sphere, so the antimeridian and poles need no special handling. They
are indexed in a cubic grid at several resolutions. One donor per cell first gives each recipient
an upper bound on its nearest-neighbour distance. Donors are then compared at the finest resolution
covering that bound, so dense clusters of cities use small cells and avoid an all-pairs join.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asin,
    coalesce,
    col,
    cos,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    xxhash64,
)

from gloomcast.functions.mood import gloom_index
from gloomcast.operators.relational import lookup_join, nan_to_null
from gloomcast.runtime import materialize
from gloomcast.schemas import INDEX_COLUMN

EARTH_RADIUS_KM = 6371.0
IMPUTED_COLUMNS = ("clouds_avg", "humidity_avg")

_SCALES, _SCALE_RATIO = 6, 5
# Distances are compared at six decimal places, so pad the search radius to include ties.
_DISTANCE_TOLERANCE_KM = 1e-5


def rescore_from_neighbours(
    history: DataFrame, max_distance_km: float = 200.0
) -> DataFrame:
    """Rescore city-days missing clouds or humidity by imputing from the nearest same-day donor.

    Distance ties are broken by ascending city name. With no donor in range, the index stays null.
    """
    city_days = nan_to_null(history)
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in IMPUTED_COLUMNS))
    has_valid_coords = expr("abs(lat) <= 90 AND abs(lon) <= 180")
    incomplete = city_days.filter(col("avg_valence").isNotNull() & ~is_complete)
    donors = city_days.filter(is_complete & has_valid_coords).groupBy(
        "date", "lat", "lon"
    )
    donors = donors.agg(
        F.min(struct("city", "lat", "lon", *IMPUTED_COLUMNS)).alias("donor")
    )
    recipients = incomplete.filter(has_valid_coords).select(
        "city", "date", "lat", "lon"
    )

    joined = incomplete.join(
        _find_nearest_donors(recipients, materialize(donors), max_distance_km),
        ["city", "date"],
        "left",
    )
    imputed = joined.withColumns(
        {name: coalesce(name, f"donor.{name}") for name in IMPUTED_COLUMNS}
    )
    return imputed.select(
        "city",
        "date",
        col("donor.city").alias("donor_city"),
        "distance_km",
        *IMPUTED_COLUMNS,
        gloom_index(col("avg_valence")).alias(INDEX_COLUMN),
    )


def _find_nearest_donors(
    recipients: DataFrame, donors: DataFrame, max_distance_km: float
) -> DataFrame:
    radii = lit([float(max_distance_km) / _SCALE_RATIO**n for n in range(_SCALES)])
    cell_keys = ["date", "cube"]
    distance = _haversine_distance_km(col("donor"))
    donor_cells = donors.withColumn("reach", explode(radii))
    donor_cells = donor_cells.select(
        "date", _grid_cell_hash(0, 0, 0).alias("cube"), "donor"
    )

    def join_nearby_donors(df: DataFrame, candidates: DataFrame) -> DataFrame:
        # Cell width is twice the search radius, so the eight cells around a point cover the radius.
        nearby_cells = array(
            *[_grid_cell_hash(*offsets) for offsets in product((-0.5, 0.5), repeat=3)]
        )
        # Force a sort-merge join: Spark's size estimates ignore the fan-out and would broadcast.
        candidates = candidates.hint("merge")
        return lookup_join(
            df.withColumn("cube", explode(nearby_cells)), candidates, cell_keys
        )

    # Any same-day donor gives an upper bound on the distance, so an arbitrary one per cell is fine.
    sample_location = struct(
        *[first(f"donor.{name}").alias(name) for name in ("lat", "lon")]
    )
    cell_samples = donor_cells.groupBy(*cell_keys).agg(sample_location.alias("donor"))
    search_bounds = (
        join_nearby_donors(recipients.withColumn("reach", explode(radii)), cell_samples)
        .groupBy(*recipients.columns)
        .agg(least(F.min(distance), lit(max_distance_km)).alias("bound"))
        .withColumn(
            "reach", array_min(F.filter(radii, lambda radius: radius >= col("bound")))
        )
    )
    sort_key = struct(
        F.round(distance, 6).alias("rounded"), "donor", distance.alias("distance_km")
    )
    return (
        join_nearby_donors(search_bounds, donor_cells)
        .groupBy("city", "date")
        .agg(F.min(sort_key).alias("best"))
        .filter(col("best.rounded") <= max_distance_km)
        .select("city", "date", "best.donor", "best.distance_km")
    )


def _grid_cell_hash(*offsets: float) -> Column:
    """Hash a grid cell's resolution and position. Collisions only add extra candidates."""
    lat, lon = radians("lat"), radians("lon")
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    scale = EARTH_RADIUS_KM / (2 * (col("reach") + _DISTANCE_TOLERANCE_KM))
    axes = zip(unit_vector, offsets, strict=True)
    return xxhash64("reach", *[floor(coord * scale + offset) for coord, offset in axes])


def _haversine_distance_km(other: Column) -> Column:
    """Return the great-circle distance in kilometres using the haversine formula."""
    sin_half_dlat, sin_half_dlon = (
        sin(radians(other[name] - col(name)) / 2) for name in ("lat", "lon")
    )
    cos_lat_product = cos(radians("lat")) * cos(radians(other["lat"]))
    half_chord = sqrt(
        least(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon,
            lit(1.0),
        )
    )
    return 2 * EARTH_RADIUS_KM * asin(half_chord)
