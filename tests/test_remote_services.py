"""Test the provider and search engine clients using fake transports, without network access.

All credentials, tokens and responses in this module are dummy values.
"""

import io
import json
import sys
import urllib.error
import urllib.request
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from gloomcast.operators.bulk_results import bulk_result_summary
from gloomcast.plans import fetch, publish
from gloomcast.queries.ingestion import plan_provider_requests
from gloomcast.queries.publishing import plan_search_load
from gloomcast.sources.http import (
    UNREACHABLE,
    HttpClient,
    Request,
    Response,
    send_over_network,
)
from gloomcast.sources.providers import PLAYLIST_API, Credentials, Providers
from gloomcast.sources.search_index import SearchIndex
from gloomcast.sources.tables import Tables
from tests.building import (
    city_day,
    day,
    create_df,
    make_playlist_payload,
    make_response,
    site,
    write_parquet_file,
    write_input_tables,
)
from tests.comparing import column, rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def echoing_providers(request):
    """Echo the request in the response body so tests can inspect it in the landed payloads."""
    parsed_url = urlsplit(request.url)
    query = dict(parse_qsl(parsed_url.query))
    body = {
        "path": parsed_url.path,
        "query": query,
        "login": request.headers.get("Authorization"),
    }
    if parsed_url.path.endswith("/token"):
        body = {"access_token": "made-up-token", "expires_in": 3600}
    elif query.get("country") in ("north & land", "global"):
        body["tracks"] = {"track": [{"name": "a", "artist": {"name": "Band"}}]}
    elif parsed_url.path.endswith("/tracks"):
        offset = int(query.get("offset", 0))
        body["items"] = [{"track": {"id": str(n)}} for n in range(offset, offset + 50)]
        next_url = f"{PLAYLIST_API}playlists/list/tracks?offset={offset + 50}"
        body["next"] = next_url if offset < 100 else "https://elsewhere.invalid/tracks"
    return Response(200, json.dumps(body))


def picky_search_engine(request):
    if request.method == "HEAD":
        return Response(404)
    if not request.url.endswith("/_bulk"):
        return Response(200, "{}")
    assert request.body.endswith("\n") and "ndjson" in request.headers["Content-Type"]
    items = [json.loads(line) for line in request.body.splitlines()[::2]]
    for item in items:
        if item["index"]["_id"].startswith("Refused"):
            item["index"]["error"] = {"type": "mapping"}
    return Response(200, json.dumps({"items": items}))


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, str(tmp_path / "tables"))


@pytest.fixture
def providers():
    client = HttpClient(echoing_providers, connections=2)
    return Providers(Credentials("chart-key", "weather-key", "id", "secret"), client)


def parse_response_bodies(responses_df, order_by):
    return [
        json.loads(payload) for payload in column(responses_df, "payload", order_by)
    ]


def test_client_retries_only_transient_errors():
    statuses = iter([429, UNREACHABLE, 200, 404, 503, 503, 503])
    client = HttpClient(lambda _: Response(next(statuses)), first_pause_seconds=0)
    assert [client.send(Request("unused")).status for _ in range(3)] == [200, 404, 503]


def test_network_transport_converts_exceptions_to_responses(monkeypatch):
    rate_limit_error = urllib.error.HTTPError(
        "unused", 429, "slow down", {}, io.BytesIO(b"later")
    )
    errors = [rate_limit_error, TimeoutError()]

    def raise_next_error(*_, **__):
        raise errors.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", raise_next_error)
    responses = [
        send_over_network(Request("https://provider.invalid")) for _ in range(2)
    ]
    assert responses == [Response(429, "later"), Response(UNREACHABLE)]


def test_weather_is_fetched_per_site_with_increasing_response_ids(
    spark, tables, providers
):
    sites_df = create_df(spark, "sites", [site(lat=0.00005)])
    live_df = fetch.fetch_weather(tables, providers, sites_df, day(9))
    archive_df = fetch.fetch_archive(tables, providers, sites_df, day(1), day(8))

    expected_query = {
        "lat": "0.000050",
        "lon": "5.000000",
        "units": "metric",
        "appid": "weather-key",
    }
    sent_requests = [
        (body["path"].split("/")[-1], body["query"])
        for body in parse_response_bodies(live_df, "endpoint")
    ]
    assert sent_requests == [("weather", expected_query), ("forecast", expected_query)]
    (archive_body,) = parse_response_bodies(archive_df, "city")
    assert (
        archive_body["query"]["end_date"] == "2024-05-08"
        and "appid" not in archive_body["query"]
    )
    assert max(column(live_df, "response_id")) < min(column(archive_df, "response_id"))
    assert tables["weather_responses"].count() == 3
    assert tables["weather_responses"].columns == live_df.columns
    partition_dirs = {
        file.split("/")[-2] for file in tables["weather_responses"].inputFiles()
    }
    assert partition_dirs == {"fetch_date=2024-05-01", "fetch_date=2024-05-09"}


def test_append_keeps_unpartitioned_table_layout(spark, tables, providers, tmp_path):
    existing_file = tmp_path / "tables/weather_responses.parquet/earlier.parquet"
    write_parquet_file(existing_file, "weather_responses", [make_response(70, None)])
    fetch.fetch_archive(
        tables, providers, create_df(spark, "sites", [site()]), day(1), day(8)
    )
    existing_id, new_id = column(tables["weather_responses"], "response_id")
    assert existing_id == 70 < new_id


def test_requests_are_planned_from_sites_and_latest_playlists(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        sites=[site("Alby"), site("Crea", "south")],
        playlists=[dict(region="north", playlist_id="list")],
        playlist_pages=[
            make_response(1, make_playlist_payload("old")),
            make_response(
                2, make_playlist_payload(*map(str, range(100)), more=True), on=2
            ),
            make_response(3, make_playlist_payload("last"), on=2, page=1),
            make_response(4, make_playlist_payload("unlisted"), region="south"),
        ],
    )
    planned_requests = rows(plan_provider_requests(spark, input_dir))
    assert [row[:3] for row in planned_requests] == sorted(
        [("chart", name, 0) for name in ("global", "xa")]
        + [
            (feed, city, 0)
            for feed in ("current", "forecast")
            for city in ("Alby", "Crea")
        ]
        + [
            (feed, "north", page)
            for feed in ("features", "playlist")
            for page in (0, 1)
        ]
    )
    assert planned_requests[5][3].endswith("audio-features?ids=last")


def test_search_load_plan_includes_each_history_row_once(spark, data_dir):
    create_request, *bulk_requests, refresh_request = sorted(
        plan_search_load(spark, data_dir).collect()
    )
    assert (
        "geo_point" in create_request.body
        and refresh_request.path == "city_days/_refresh"
    )
    actions = [
        line for request in bulk_requests for line in request.body.split("\n")[:-1:2]
    ]
    history_keys = rows(Tables(spark, data_dir)["mood_history"], "city", "date")
    expected = sorted(f"{city}_{date}" for city, date in history_keys)
    assert sorted(json.loads(action)["index"]["_id"] for action in actions) == expected
    assert max(request.documents for request in bulk_requests) == 1000


def test_region_without_chart_falls_back_to_global_chart(spark, tables, providers):
    sites_df = create_df(
        spark, "sites", [site("Alby"), site("Brea"), site("Crea", "south", "XB")]
    )
    country_names_df = create_df(spark, "country_names", [("XA", "north & land")])
    responses_df = fetch.fetch_listener_charts(
        tables, providers, sites_df, country_names_df, day(1)
    )
    assert rows(responses_df, "region", "country_name") == [
        ("north", "north & land"),
        ("south", "global"),
        ("south", "xb"),
    ]
    assert {
        body["query"]["api_key"]
        for body in parse_response_bodies(responses_df, "region")
    } == {"chart-key"}


def test_playlists_are_paginated_and_features_fetched_in_batches_of_100(
    spark, tables, providers
):
    playlists_df = create_df(spark, "playlists", [("north", "list")])
    pages_df, batches_df = fetch.fetch_playlists(
        tables, providers, playlists_df, day(1)
    )
    assert (column(pages_df, "page"), column(batches_df, "page")) == ([0, 1, 2], [0, 1])
    response_bodies = parse_response_bodies(batches_df, "page")
    ids = [
        [int(id_) for id_ in body["query"]["ids"].split(",")]
        for body in response_bodies
    ]
    assert ids == [list(range(100)), list(range(100, 150))]
    assert {body["login"] for body in response_bodies} == {"Bearer made-up-token"}


def test_load_search_index_posts_batches_and_stores_responses(spark, lake, tables):
    records = [city_day(city) for city in ("A", "B", "C", "D", "Refused")]
    publish.publish_history(lake, create_df(spark, "mood_history", records))
    client = HttpClient(picky_search_engine, connections=1)
    index = SearchIndex("http://search.invalid", client=client, documents_per_request=2)
    publish.load_search_index(lake, index, tables, day(2))
    assert rows(bulk_result_summary(tables["bulk_responses"])) == [
        (day(2), 3, 0, 5, 1, ["Refused_2024-05-01"], ["mapping"])
    ]


def test_existing_index_is_recreated_only_when_requested():
    sent_requests = []
    client = HttpClient(lambda request: sent_requests.append(request) or Response(200))
    SearchIndex("http://search.invalid/", client=client).create()
    SearchIndex("http://search.invalid/", client=client).create(afresh=True)
    assert [request.method for request in sent_requests] == [
        "HEAD",
        "HEAD",
        "DELETE",
        "PUT",
    ]
    field_mappings = json.loads(sent_requests[-1].body)["mappings"]["properties"]
    field_types = [
        field_mappings[name]["type"]
        for name in ("city", "date", "location", "depression_index")
    ]
    assert field_types == ["keyword", "date", "geo_point", "float"]


def test_unreachable_search_engine_raises_connection_error():
    client = HttpClient(lambda _: Response(UNREACHABLE), attempts=1)
    with pytest.raises(ConnectionError):
        SearchIndex("http://search.invalid", client=client).create()
