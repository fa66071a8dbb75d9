import json
from collections import Counter

import pytest

from gloomcast.operators.chart_building import sample_per_group
from gloomcast.operators.weather import flatten_weather
from gloomcast.plans import ingest
from gloomcast.plans.ingest import IngestReport
from gloomcast.queries import ingestion as queries
from gloomcast.sources.payloads import ARCHIVE_LISTS
from tests.building import (
    day,
    make_audio_features_payload,
    create_df,
    make_listener_payload,
    make_playlist_payload,
    make_response,
    site,
    slot,
    write_input_tables,
)
from tests.comparing import column, rows

# Synthetic error page representing any non-JSON response.
ERROR_PAGE = "<html>try again later</html>"


def make_weather_inputs(spark, *responses):
    sites_df = create_df(spark, "sites", [site("Alby"), site("Brea")])
    return create_df(spark, "weather_responses", list(responses)), sites_df


def test_aggregates_slots_by_utc_date_and_treats_fog_as_rainy(spark, lake):
    slots = [slot(24, temp=2.45), slot(0, temp=0.0, code=741), slot(23.9999, temp=0.5)]
    ingest.ingest_weather(
        lake, *make_weather_inputs(spark, make_response(1, {"list": slots}))
    )
    daily_df = flatten_weather(lake.raw_weather.read())
    assert rows(
        daily_df, "pos", "weather_date", "temp_avg", "total_rain_3h", "is_rainy"
    ) == [
        (0, day(1), 0.2, 0.0, True),
        (1, day(2), 2.5, 0.0, False),
    ]


def test_quarantines_invalid_weather_responses_and_ingests_valid_ones(spark, lake):
    inputs = make_weather_inputs(
        spark,
        make_response(1, {"list": [slot()]}),
        *[make_response(2, ERROR_PAGE)] * 2,
        make_response(3, {"list": []}, city="Brea"),
        make_response(4, {"list": [slot()]}, city="alby"),
        make_response(5, slot(temp=7.0), endpoint="current"),
        make_response(6, slot(wind={}), endpoint="current"),
    )
    assert ingest.ingest_weather(lake, *inputs) == IngestReport(
        snapshots=2, quarantined=3
    )
    result_df = lake.raw_weather.read().selectExpr(
        "city", "size(forecast_daily)", "current.data.temp"
    )
    assert rows(result_df) == [("Alby", 1, [7.0]), ("Brea", 0, None)]
    assert rows(lake.quarantine.read(), "response_id", "reason") == [
        (2, "malformed"),
        (4, "unknown_city"),
        (6, "missing_field"),
    ]
    assert ERROR_PAGE in column(lake.quarantine.read(), "payload")


def test_archive_ingest_takes_all_fields_from_latest_response_per_date(spark, lake):
    def make_archive_payload(temps, rain):
        empty_fields = [
            "temperature_2m_min",
            "temperature_2m_max",
            "relative_humidity_2m_mean",
        ]
        daily_arrays = dict.fromkeys(
            [*empty_fields, "cloud_cover_mean", "wind_speed_10m_mean"], []
        )
        return {
            "daily": daily_arrays
            | {"temperature_2m_mean": temps, "precipitation_sum": rain}
        }

    inputs = make_weather_inputs(
        spark,
        make_response(
            1, make_archive_payload([1.25, 2.0], [0.54, 9.0]), endpoint="archive"
        ),
        make_response(2, make_archive_payload([None], None), on=2, endpoint="archive"),
        make_response(3, make_archive_payload(None, [1.0]), endpoint="archive"),
    )
    assert ingest.ingest_archive_weather(lake, *inputs) == IngestReport(2, 1)
    daily_df = flatten_weather(
        lake.raw_weather.read().filter("source = 'archive' AND current IS NULL")
    )
    assert rows(daily_df, "fetch_date", "temp_avg", "total_rain_3h", "is_rainy") == [
        (day(1), 1.2, 0.5, True),
        (day(2), 15.0, 0.0, False),
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_live_and_archive_weather_for_same_date_do_not_overwrite_each_other(
    spark, lake, order
):
    archive_payload = {"daily": dict.fromkeys(ARCHIVE_LISTS, [1.0])}
    inputs = make_weather_inputs(
        spark,
        make_response(1, {"list": [slot()]}),
        make_response(2, archive_payload, endpoint="archive"),
        make_response(3, archive_payload, endpoint="archive", city="Brea"),
    )
    first_job, second_job = [ingest.ingest_archive_weather, ingest.ingest_weather][
        ::order
    ]
    for job in (first_job, second_job, first_job):
        job(lake, *inputs)
    assert rows(lake.raw_weather.read(), "snapshot_id", "city", "source") == [
        (1, "Alby", None),
        (2, "Alby", "archive"),
        (3, "Brea", "archive"),
    ]


def test_snapshot_id_increases_only_when_content_changes(spark, lake):
    responses = [
        make_response(5, {"list": [slot()]}),
        make_response(1, slot(), endpoint="current"),
    ]
    for response_count, expected_id in [(1, 5), (1, 5), (2, 6), (2, 6)]:
        ingest.ingest_weather(
            lake, *make_weather_inputs(spark, *responses[:response_count])
        )
        assert column(lake.raw_weather.read(), "snapshot_id") == [expected_id]


def ingest_listeners(spark, lake, *responses):
    sites_df = create_df(
        spark, "sites", [site("Alby"), site("Zeal"), site("Crea", "south")]
    )
    song_valences = [("a", 0.1), ("a", 0.9), ("c", 0.3)]
    features = [
        dict(feature_id=n, name=name, artist="Band", valence=valence)
        for n, (name, valence) in enumerate(song_valences)
    ]
    rainy_weather_df = create_df(
        spark,
        "weather_responses",
        [make_response(1, {"list": [slot(code=500)]}, city="Zeal")],
    )
    return ingest.ingest_listener_charts(
        lake,
        create_df(spark, "chart_responses", list(responses)),
        sites_df,
        create_df(spark, "song_features", features),
        ingest.parse_same_day_forecasts(rainy_weather_df),
    )


def test_listener_charts_prefer_country_over_global_and_preserve_positions(spark, lake):
    report = ingest_listeners(
        spark,
        lake,
        make_response(
            1, make_listener_payload("a", "unmeasured", "c", *["unmeasured"] * 47, "a")
        ),
        make_response(2, make_listener_payload("c"), country_name="global"),
        make_response(
            3, make_listener_payload("c"), region="south", country_name="global"
        ),
        make_response(4, make_listener_payload(), region="south"),
        make_response(5, make_listener_payload("a"), region="untracked"),
    )
    assert report == IngestReport(2, 1)
    columns = (
        "city",
        "weather_mood",
        "track_count",
        "tracks.track_id",
        "tracks.valence",
    )
    assert rows(lake.raw_charts.read(), *columns) == [
        ("Crea", "[NO WX]", 1, ["lastfm_glo_0000"], [0.3]),
        ("Zeal", "[RAIN]", 2, ["lastfm_nor_0000", "lastfm_nor_0002"], [0.9, 0.3]),
    ]


def test_chart_rerun_overwrites_only_reingested_regions(spark, lake):
    initial_responses = [
        make_response(1, make_listener_payload("a")),
        make_response(2, make_listener_payload("a"), region="south"),
    ]
    for _ in range(2):
        ingest_listeners(spark, lake, *initial_responses)
    assert column(lake.raw_charts.read(), "snapshot_id") == [1, 2]
    rerun_responses = [
        make_response(3, make_listener_payload("unmeasured")),
        make_response(4, ERROR_PAGE, region="south"),
    ]
    assert ingest_listeners(spark, lake, *rerun_responses) == IngestReport(1, 1)
    result_rows = rows(lake.raw_charts.read(), "region", "tracks.name")
    assert result_rows == [("north", []), ("south", ["a"])]


def test_playlist_ingest_requires_all_pages_and_preserves_feature_order(spark, lake):
    renamed_track_payload = {"items": [{"track": {"id": "a", "name": "Renamed"}}]}
    pages = [
        make_response(
            1, make_playlist_payload("a", "b", *["featureless"] * 98, more=True)
        ),
        make_response(2, renamed_track_payload, page=1),
        make_response(3, make_playlist_payload("a", more=True), region="unfinished"),
        make_response(4, make_playlist_payload("a"), region="gap", page=1),
        make_response(5, make_playlist_payload("a"), region="waiting"),
    ]
    batches = [
        make_response(1, make_audio_features_payload("a"), page=1),
        make_response(2, make_audio_features_payload("b", "stranger", "a")),
        make_response(3, make_audio_features_payload("a"), region="unfinished"),
        make_response(4, make_audio_features_payload("a"), region="gap"),
        make_response(5, ERROR_PAGE, region="waiting"),
    ]
    ingest.ingest_playlist_charts(
        lake,
        create_df(spark, "playlist_pages", pages),
        create_df(spark, "feature_batches", batches),
    )
    result_rows = rows(lake.raw_charts.read(), "region", "track_count", "tracks.name")
    assert result_rows == [("north", 3, ["Song b", "Renamed", "Renamed"])]
    assert rows(lake.quarantine.read(), "request_key", "reason") == [
        ("gap", "incomplete_playlist"),
        ("unfinished", "incomplete_playlist"),
        ("waiting", "incomplete_features"),
        ("waiting", "malformed"),
    ]


def test_ignores_stale_pages_and_batches_from_longer_playlist_version(spark, lake):
    pages = [
        make_response(
            1,
            {"items": [{"track": {"id": id_, "name": "Old"}} for id_ in "ab"]},
            page=2,
        ),
        make_response(2, make_playlist_payload("a") | {"next": ""}),
        make_response(3, make_playlist_payload(), region="silent"),
    ]
    batches = [
        make_response(1, make_audio_features_payload("a"), page=3),
        make_response(2, make_audio_features_payload("a", "b")),
    ]
    report = ingest.ingest_playlist_charts(
        lake,
        create_df(spark, "playlist_pages", pages),
        create_df(spark, "feature_batches", batches),
    )
    result_rows = rows(lake.raw_charts.read(), "region", "tracks.name")
    assert (report.quarantined, result_rows) == (
        0,
        [("north", ["Song a"]), ("silent", [])],
    )


def test_sample_per_group_is_uniform_over_ordered_samples(spark):
    groups_df = spark.range(24_000).selectExpr(
        "id", "array('a', 'b', 'c', 'd') AS members"
    )
    samples = (
        sample_per_group(groups_df, "members", ["id"], n=2)
        .toArrow()["drawn"]
        .to_pylist()
    )
    counts = Counter(map(tuple, samples))
    assert list(counts.values()) == pytest.approx([2000] * 12, rel=0.08)
