"""Call the provider APIs and land their raw responses in the response tables.

Landing is append-only. A date can be fetched again, and the ingest jobs use the latest response.
Each job returns the responses that it landed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gloomcast.operators.chart_building import latest_pages
from gloomcast.operators.relational import lookup_join, union_by_name
from gloomcast.operators.sites import select_representative_sites, build_site_dimension
from gloomcast.runtime import materialize, create_local_dataframe
from gloomcast.schemas import GLOBAL_CHART, STRING, make_struct
from gloomcast.sources import decoders, payloads
from gloomcast.sources.providers import (
    Providers,
    build_archive_requests,
    build_chart_requests,
    build_feature_requests,
    build_playlist_requests,
    build_weather_requests,
)
from gloomcast.sources.tables import Tables


def plan_requests(
    sites: DataFrame, country_names: DataFrame, playlists: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the ``feed``, ``request_key``, ``page`` and ``url`` of each request a fetch would make.

    This is a dry run, so it can be checked against provider quotas beforehand. Playlist pagination
    and feature batches depend on the responses, so they are estimated from the latest date on which
    each playlist's ``pages`` landed.
    """
    parsed_pages = latest_pages(
        payloads.parse_responses(pages, payloads.PLAYLIST), payloads.PLAYLIST
    )
    last_fetch_date = F.max("fetch_date").over(Window.partitionBy("region"))
    previous_pages = parsed_pages.join(playlists, "region", "left_semi").withColumn(
        "last_day", last_fetch_date
    )
    previous_pages = materialize(previous_pages.filter("fetch_date = last_day"))
    next_page_requests = previous_pages.selectExpr(
        "region", "page + 1 AS page", "body.next AS url"
    )
    chart_names = _get_chart_names(_get_chart_regions(sites, country_names))
    request_specs = [
        (build_weather_requests(sites), "endpoint", "city", "0"),
        (build_chart_requests(chart_names), "'chart'", "country_name", "0"),
        (build_playlist_requests(playlists), "'playlist'", "region", "0"),
        (next_page_requests.filter("url <> ''"), "'playlist'", "region", "page"),
        (
            build_feature_requests(decoders.decode_playlist_pages(previous_pages)),
            "'features'",
            "region",
            "page",
        ),
    ]
    return union_by_name(
        requests.selectExpr(
            f"{feed} AS feed", f"{key} AS request_key", f"{page} AS page", "url"
        )
        for requests, feed, key, page in request_specs
    )


def fetch_weather(
    tables: Tables, providers: Providers, sites: DataFrame, fetch_date: date
) -> DataFrame:
    """Fetch and land the forecast and current weather for every site."""
    return tables.land(
        "weather_responses", providers.fetch(build_weather_requests(sites)), fetch_date
    )


def fetch_archive(
    tables: Tables, providers: Providers, sites: DataFrame, start: date, end: date
) -> DataFrame:
    """Fetch and land historical weather for every site from ``start`` to ``end``."""
    responses = providers.fetch(build_archive_requests(sites, start, end))
    return tables.land("weather_responses", responses, start)


def fetch_listener_charts(
    tables: Tables,
    providers: Providers,
    sites: DataFrame,
    country_names: DataFrame,
    fetch_date: date,
) -> DataFrame:
    """Fetch and land each region's chart, plus the global chart for regions with no entries."""
    regions = _get_chart_regions(sites, country_names)
    charts = materialize(
        providers.fetch(build_chart_requests(_get_chart_names(regions)))
    )

    non_empty_charts = payloads.parse_responses(charts, payloads.CHART).filter(
        "size(body.tracks.track) > 0"
    )
    fallback_regions = lookup_join(
        regions, non_empty_charts, ["country_name"], "left_anti"
    )
    chart_mapping = regions.unionByName(
        fallback_regions.withColumn("country_name", lit(GLOBAL_CHART))
    )
    return tables.land(
        "chart_responses",
        lookup_join(chart_mapping, charts, ["country_name"]),
        fetch_date,
    )


def fetch_playlists(
    tables: Tables, providers: Providers, playlists: DataFrame, fetch_date: date
) -> tuple[DataFrame, DataFrame]:
    """Fetch and land all pages of each region's playlist, then the audio features of their tracks."""
    responses = providers.fetch(build_playlist_requests(playlists), paged=True)
    pages = tables.land("playlist_pages", responses, fetch_date)
    tracks = decoders.decode_playlist_pages(
        payloads.parse_responses(pages, payloads.PLAYLIST)
    )
    return pages, tables.land(
        "feature_batches", providers.fetch(build_feature_requests(tracks)), fetch_date
    )


def _get_chart_regions(sites: DataFrame, country_names: DataFrame) -> DataFrame:
    representative_sites = sites.join(
        select_representative_sites(sites), "city", "left_semi"
    )
    return build_site_dimension(representative_sites, country_names).select(
        "region", "country_name"
    )


def _get_chart_names(regions: DataFrame) -> DataFrame:
    global_chart = create_local_dataframe(
        regions.sparkSession, [(GLOBAL_CHART,)], make_struct(country_name=STRING)
    )
    return regions.select("country_name").union(global_chart)
