import pytest

from gloomcast.operators.chart_building import latest_audio_features, latest_pages
from gloomcast.sources import catalog, decoders, payloads
from gloomcast.sources.payloads import (
    ARCHIVE,
    CHART,
    CURRENT,
    FEATURES,
    FORECAST,
    PLAYLIST,
)
from tests.building import (
    SPECIAL_CHARS_TEXT,
    day,
    create_df,
    make_playlist_payload,
    make_response,
    slot,
)
from tests.comparing import column, rows


def parsed(spark, feed, *responses):
    table_by_feed = {
        CHART: "chart_responses",
        PLAYLIST: "playlist_pages",
        FEATURES: "feature_batches",
    }
    records = [row | {"endpoint": feed.name} for row in responses]
    return payloads.parse_responses(
        create_df(spark, table_by_feed.get(feed, "weather_responses"), records), feed
    )


def test_validation_assigns_expected_rejection_reasons(spark):
    # The invalid payloads are synthetic test data.
    expected = {
        None: "empty",
        "": "empty",
        " ": "malformed",
        "<html>busy</html>": "malformed",
        "null": "malformed",
        '[{"list": []}]': "malformed",
        '{"list": [': "malformed",
        '{"list": []': "malformed",
        '{"list": []} and more': "malformed",
        '{"list": []}{"list": []}': "malformed",
        '{"list": []}, {}': "malformed",
        '{"list": []}]}': "malformed",
        '{"list": []}]}}': "malformed",
        '{"list":[]}],"x":[1': "malformed",
        '{"list":[]}],"x":[': "malformed",
        '{"list":[]}],"found":[{"list":[]}': "malformed",
        "{'list': []}": "malformed",
        '{"list": [], "extra": NaN}': "malformed",
        '{"cod": "429"}': "no_data",
        '{"list": null}': "no_data",
        '{"LIST": []}': "no_data",
        '{"list": [null]}': "missing_field",
        '{"list": [{"dt": 1}]}': "missing_field",
        '{"list": []}': None,
        '\n {"closed": false, "corrupt": "x",\n "list": []} \n': None,
    }
    responses_df = create_df(
        spark,
        "weather_responses",
        [make_response(*pair) for pair in enumerate(expected)],
    )
    assert (
        dict(
            rows(
                payloads.validate_responses(responses_df, FORECAST), "payload", "reason"
            )
        )
        == expected
    )


def test_quarantine_splits_responses_and_preserves_invalid_payload(spark):
    # The second payload is deliberately truncated.
    bodies = [{"list": [slot()]}, '{"list": [{"dt"', {"list": [slot(weather=[])]}]
    responses_df = create_df(
        spark, "weather_responses", [make_response(*pair) for pair in enumerate(bodies)]
    )
    accepted_df, rejected_df = payloads.quarantine(
        payloads.validate_responses(responses_df, FORECAST), FORECAST
    )
    assert column(accepted_df, "response_id") == [0]
    assert rows(rejected_df, "response_id", "reason") == [
        (1, "malformed"),
        (2, "missing_field"),
    ]
    assert column(rejected_df, "payload", "response_id")[0] == bodies[1]


def test_listener_counts_parse_ascii_digits_and_default_to_zero(spark):
    expected_counts = {"007": 7, "9" * 18: 10**18 - 1}
    expected_counts |= dict.fromkeys(
        ["1,204", " 5", "5\n", "-3", "٣", "9" * 19, "", None], 0
    )
    entries = [
        {"name": SPECIAL_CHARS_TEXT, "listeners": text} for text in expected_counts
    ] + [None]
    result_df = decoders.decode_chart_payloads(
        parsed(spark, CHART, make_response(1, {"tracks": {"track": entries}}))
    )
    assert column(result_df, "listeners", "pos") == [*expected_counts.values(), 0]
    assert column(result_df, "name", "pos") == [SPECIAL_CHARS_TEXT] * len(
        expected_counts
    ) + [None]


def test_playlist_positions_are_contiguous_across_latest_valid_pages(spark):
    invalid_items = [
        None,
        {"track": None},
        {"track": {"id": None}},
        {"track": {"id": ""}},
    ]
    item_with_artists = {"track": {"id": "a", "artists": [{"name": "X"}, None, {}]}}
    pages_df = parsed(
        spark,
        PLAYLIST,
        make_response(1, make_playlist_payload("old")),
        make_response(2, {"items": [{"track": {"id": "a"}}]}, page=3),
        make_response(3, {"items": [*invalid_items, item_with_artists]}),
        make_response(4, {"error": "slow down"}),
        make_response(5, make_playlist_payload(), page=1),
    )
    result_df = decoders.decode_playlist_pages(latest_pages(pages_df, PLAYLIST))
    assert rows(result_df, "pos", "page", "track_id", "artists") == [
        (0, 0, "a", ["X", None, None]),
        (1, 3, "a", []),
    ]


def test_latest_audio_features_takes_all_fields_from_last_record(spark):
    older_payload = {
        "audio_features": [{"id": "a", "valence": 0.1, "tempo": 90}, None, {"id": ""}]
    }
    newer_payload = {
        "audio_features": [{"id": "a", "valence": 0.2}, {"id": "a", "valence": 1.3}]
    }
    features_df = decoders.decode_audio_features(
        parsed(
            spark,
            FEATURES,
            make_response(2, newer_payload),
            make_response(1, older_payload),
        )
    )
    result_df = latest_audio_features(features_df)
    assert rows(result_df, "track_id", "valence", "tempo", "times_seen") == [
        ("a", 1.3, None, 3)
    ]


def test_forecast_slot_uses_first_condition_and_defaults_rain_to_zero(spark):
    slots = [
        slot(weather=[{"id": 800}, {"id": 500}]),
        slot(24, weather=[], rain={"3h": 1.5}),
        None,
    ]
    result_df = decoders.decode_forecast_slots(
        parsed(spark, FORECAST, make_response(1, {"list": slots}))
    )
    assert rows(result_df, "pos", "slot_date", "condition", "rain_3h") == [
        (0, day(1), 800, 0.0),
        (1, day(2), None, 1.5),
        (2, None, None, 0.0),
    ]


def test_current_weather_defaults(spark):
    reading = slot(weather=[{"id": 500}, {}])
    result_df = decoders.decode_current_weather(
        parsed(spark, CURRENT, make_response(1, reading))
    )
    assert rows(result_df, "timezone", "wind_deg", "rain", "conditions") == [
        (0, 0, 0, [500, None])
    ]


@pytest.mark.parametrize(
    ("zero_is_missing", "first"), [(True, (15, 30)), (False, (0, 0))]
)
def test_archive_zeros_use_defaults_only_when_treated_as_missing(
    spark, zero_is_missing, first
):
    daily_arrays = {"temperature_2m_mean": [0, None], "cloud_cover_mean": [0]}
    responses_df = parsed(spark, ARCHIVE, make_response(1, {"daily": daily_arrays}))
    result_df = decoders.decode_archive_daily(responses_df, zero_is_missing)
    assert rows(result_df, "date", "temp_avg", "clouds_avg") == [
        (day(1), *first),
        (day(2), 15, 30),
    ]


def test_archive_wind_unit_conversion_skips_default_value(spark):
    daily_arrays = {"wind_speed_10m_mean": [36, None], "precipitation_sum": [0.5, 0.54]}
    responses_df = parsed(spark, ARCHIVE, make_response(1, {"daily": daily_arrays}))
    result_df = decoders.decode_archive_daily(responses_df, wind_divisor=3.6)
    assert rows(result_df, "date", "wind_speed_avg", "is_rainy", "defaults_used") == [
        (day(1), 10.0, False, 5),
        (day(2), 5.0, True, 6),
    ]


def test_catalog_scan_preserves_text_and_skips_unparseable_files(spark, lake):
    # The second catalog is deliberately truncated.
    valid_json = (
        '{\r\n "us": [["A \\"b\\"", "日本"], ["Only"], null],\n "xa": [], "xb": null\n}'
    )
    weekly_catalogs = [
        (day(1), valid_json),
        (day(8), valid_json[:20]),
        (day(15), None),
        (day(22), ""),
    ]
    lake.catalogs.replace(create_df(spark, "chart_catalogs", weekly_catalogs))
    assert rows(catalog.scan_chart_catalog(lake)) == [
        (day(1), "us", 0, 'A "b"', "日本"),
        (day(1), "us", 1, "Only", None),
        (day(1), "us", 2, None, None),
    ]
