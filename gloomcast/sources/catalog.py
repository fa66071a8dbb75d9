"""Read chart catalogs: one multiline JSON file per week, mapping country codes to songs."""

from pyspark.sql import DataFrame

from gloomcast.sources.decoders import decode_catalog_lists
from gloomcast.sources.lake import Lake
from gloomcast.sources.payloads import CATALOG, parse_responses


def scan_chart_catalog(lake: Lake) -> DataFrame:
    """Return one row per catalog entry, with its week, country and position."""
    song_lists = decode_catalog_lists(parse_responses(lake.catalogs.read(), CATALOG))
    return song_lists.selectExpr("*", "posexplode(songs) AS (pos, song)").selectExpr(
        "week_start",
        "catalog_key AS country",
        "pos",
        "get(song, 0) AS name",
        "get(song, 1) AS artist",
    )
