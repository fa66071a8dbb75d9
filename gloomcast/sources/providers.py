"""Requests to the chart and weather providers, planned as tables and sent from tasks.

A request table has a ``url`` without credentials. Those are added inside the task, so they appear
in no plan, log or stored row.
"""

from __future__ import annotations

import base64
import json
import os
import time
from collections.abc import Iterator
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    inline,
    lit,
    struct,
    url_encode,
)
from pyspark.sql.pandas.types import to_arrow_schema

from gloomcast.functions.lists import collect_in_order
from gloomcast.schemas import INT, STRING, TIMESTAMP, extend_schema
from gloomcast.sources.http import HttpClient, Request, Response
from gloomcast.sources.payloads import ARCHIVE, ARCHIVE_LISTS, CURRENT, FORECAST

# The providers' public endpoints.
CHART_API = "https://ws.audioscrobbler.com/2.0/"
PLAYLIST_API = "https://api.spotify.com/v1/"
PLAYLIST_TOKEN_API = "https://accounts.spotify.com/api/token"
WEATHER_API = "https://api.openweathermap.org/data/2.5/"
ARCHIVE_API = "https://archive-api.open-meteo.com/v1/archive"

ENTRIES_PER_PAGE = 50
IDS_PER_BATCH = 100
_REQUESTS_PER_ARROW_BATCH = 256


@dataclass(frozen=True, repr=False)
class Credentials:
    lastfm_api_key: str = ""
    openweather_api_key: str = ""
    spotify_client_id: str = ""
    spotify_client_secret: str = ""

    @classmethod
    def from_environment(cls) -> Credentials:
        """Each field from the environment variable of its name in upper case."""
        return cls(*[os.environ.get(field.name.upper(), "") for field in fields(cls)])


def _build_url(address: Column | str, **parameters: object) -> Column:
    pairs = [
        concat(lit(f"{name}="), url_encode(lit(value).cast("string")))
        for name, value in parameters.items()
    ]
    return concat(lit(address), lit("?"), concat_ws("&", *pairs)).alias("url")


def _format_coordinate(name: str) -> Column:
    """A coordinate as a plain decimal, where a small double would print with an exponent."""
    return col(name).cast("decimal(9, 6)")


def build_weather_requests(sites: DataFrame) -> DataFrame:
    """A forecast and a current-weather request for each site."""
    place = {
        "lat": _format_coordinate("lat"),
        "lon": _format_coordinate("lon"),
        "units": "metric",
    }
    calls = [
        struct(
            lit(feed.name).alias("endpoint"),
            _build_url(WEATHER_API + resource, **place),
        )
        for feed, resource in ((FORECAST, "forecast"), (CURRENT, "weather"))
    ]
    return sites.select("city", inline(array(*calls)))


def build_archive_requests(sites: DataFrame, start: date, end: date) -> DataFrame:
    """One request per site for all days of a past range."""
    url = _build_url(
        ARCHIVE_API,
        latitude=_format_coordinate("lat"),
        longitude=_format_coordinate("lon"),
        start_date=start,
        end_date=end,
        daily=",".join(ARCHIVE_LISTS),
        timezone="UTC",
    )
    return sites.select("city", lit(ARCHIVE.name).alias("endpoint"), url)


def build_chart_requests(names: DataFrame) -> DataFrame:
    """One request per distinct ``country_name``, however many regions share it."""
    url = _build_url(
        CHART_API,
        method="geo.gettoptracks",
        country=col("country_name"),
        format="json",
        limit=ENTRIES_PER_PAGE,
    )
    return names.select("country_name").distinct().select("country_name", url)


def build_playlist_requests(playlists: DataFrame) -> DataFrame:
    """The request for the first page of each region's ``playlist_id``."""
    address = format_string(
        PLAYLIST_API + "playlists/%s/tracks", url_encode("playlist_id")
    )
    wanted = "items(track(id,name,artists(name))),next"
    return playlists.select(
        "region", _build_url(address, limit=ENTRIES_PER_PAGE, fields=wanted)
    )


def build_feature_requests(tracks: DataFrame) -> DataFrame:
    """Cut each region's playlist into numbered batches of ids, one request each."""
    page = floor(col("pos") / IDS_PER_BATCH).cast("int").alias("page")
    ids = array_join(collect_in_order(col("track_id"), "pos"), ",")
    return tracks.groupBy("region", page).agg(
        _build_url(PLAYLIST_API + "audio-features", ids=ids)
    )


@dataclass(frozen=True)
class Providers:
    """Access to all providers."""

    credentials: Credentials
    client: HttpClient = HttpClient()

    def fetch(self, requests: DataFrame, paged: bool = False) -> DataFrame:
        """Send every request, and put ``fetched_at`` and ``payload`` in place of its ``url``.

        Refusals are kept as they came, for the ingest jobs to check. With ``paged``, a request is
        followed through its ``next`` links and gives one row per ``page``.
        """
        keys = extend_schema(
            requests.drop("url").schema, **({"page": INT} if paged else {})
        )
        schema = extend_schema(keys, fetched_at=TIMESTAMP, payload=STRING)
        arrow_schema = to_arrow_schema(schema)

        def send_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            connection = _ProviderSession(self.credentials, self.client)
            for batch in batches:
                for start in range(0, batch.num_rows, _REQUESTS_PER_ARROW_BATCH):
                    chunk = batch.slice(start, _REQUESTS_PER_ARROW_BATCH).to_pylist()
                    answers = [
                        row
                        for asked in chunk
                        for row in connection.answer(asked, paged)
                    ]
                    yield pa.RecordBatch.from_pylist(answers, arrow_schema)

        return requests.repartition(self.client.connections).mapInArrow(
            send_all, schema
        )


class _ProviderSession:
    """One task's calls. It holds a token for the playlist provider and renews it in time."""

    def __init__(self, credentials: Credentials, client: HttpClient) -> None:
        self._credentials = credentials
        self._client = client
        self._token, self._renew_at = "", float("-inf")

    def answer(self, request: dict, paged: bool) -> Iterator[dict]:
        url, visited = request["url"], set()
        while url and url not in visited:
            response = self._client.send(self._signed(url))
            landed = {"fetched_at": datetime.now(UTC), "payload": response.text}
            yield {"page": len(visited)} | request | landed
            visited.add(url)
            url = _get_next_page_url(response) if paged else ""

    def _signed(self, url: str) -> Request:
        if url.startswith(CHART_API):
            return Request(
                f"{url}&{urlencode({'api_key': self._credentials.lastfm_api_key})}"
            )
        if url.startswith(WEATHER_API):
            return Request(
                f"{url}&{urlencode({'appid': self._credentials.openweather_api_key})}"
            )
        if url.startswith(PLAYLIST_API):
            return Request(
                url, headers={"Authorization": f"Bearer {self._fresh_token()}"}
            )
        return Request(url)

    def _fresh_token(self) -> str:
        if time.monotonic() >= self._renew_at:
            login = (
                self._credentials.spotify_client_id,
                self._credentials.spotify_client_secret,
            )
            encoded = base64.b64encode(":".join(login).encode()).decode()
            headers = {"Authorization": f"Basic {encoded}"}
            request = Request(
                PLAYLIST_TOKEN_API, "POST", headers, "grant_type=client_credentials"
            )
            response = self._client.send(request)
            if not response.ok:
                raise ConnectionError(
                    f"the playlist provider gave no token ({response.status})"
                )
            grant = json.loads(response.text)
            self._token = grant["access_token"]
            self._renew_at = time.monotonic() + grant["expires_in"] / 2
        return self._token


def _get_next_page_url(response: Response) -> str:
    """The link to the following page, if there is one and it stays with the provider."""
    try:
        link = str(json.loads(response.text)["next"])
    except (KeyError, TypeError, ValueError):
        return ""
    return link if link.startswith(PLAYLIST_API) else ""
