import pytest

from gloomcast.functions.mood import NEUTRAL_POLICY, STANDARD_POLICY
from gloomcast.operators import charts, weather
from gloomcast.sources.tables import read_table
from tests.building import (
    chart,
    city_day,
    daily,
    day,
    forecast,
    create_weather_snapshots_df,
    snapshots,
    track,
)
from tests.comparing import assert_same_rows, column, rows


def test_flatten_tracks_applies_standard_and_neutral_cleaning_policies(spark):
    tracks = [
        track(valence=None, artists=["A", None, "B"]),
        track(valence=-0.2, artists=[]),
        track(valence=1.4, artists=None),
        None,
    ]
    snapshots_df = snapshots(
        spark, chart(1, tracks), chart(2, None, "east"), chart(3, [], "west")
    )
    standard_df = charts.flatten_tracks(snapshots_df)
    neutral_df = charts.flatten_tracks_neutral(snapshots_df)
    assert column(standard_df, "valence", "pos") == [0, 0, 1, 0]
    assert column(standard_df, "artists", "pos") == ["A,B", "", "", ""]
    assert column(neutral_df, "valence", "pos") == [0.5, -0.2, 1.4, 0.5]
    assert column(neutral_df, "artist", "pos") == ["A", None, None, None]


def test_means_ignore_null_tempo_and_track_count_ignores_null_ids(spark):
    tracks = [
        track(tempo=100.0),
        track(),
        track(tempo=120.0, track_id=None, valence=None),
    ]
    mood_df = charts.current_mood(
        charts.summarize_charts(snapshots(spark, chart(1, tracks)))
    )
    actual = rows(mood_df, "avg_tempo", "avg_loudness", "track_count", "avg_valence")
    assert actual == [(110.0, None, 2, pytest.approx(1 / 3))]


@pytest.mark.parametrize(
    ("policy", "flatten"),
    [
        (STANDARD_POLICY, charts.flatten_tracks),
        (NEUTRAL_POLICY, charts.flatten_tracks_neutral),
    ],
)
def test_array_means_match_flattened_track_means(spark, data_dir, policy, flatten):
    snapshots_df = read_table(spark, data_dir, "chart_snapshots")
    assert_same_rows(
        charts.current_mood(charts.summarize_charts(snapshots_df, policy)),
        charts.region_mood(flatten(charts.latest_charts(snapshots_df))),
    )


def test_forecast_errors_ignore_pairs_with_null_values(spark):
    snapshots_df = create_weather_snapshots_df(
        spark,
        forecast(1, [daily(3, temp_avg=15.0, is_rainy=None), daily(9)], on=1),
        forecast(2, [daily(3, temp_avg=None, is_rainy=True)], on=2),
        forecast(3, [daily(2), daily(3), daily(3, temp_avg=0.0)], on=3),
    )
    result_df = weather.forecast_error_by_lead(snapshots_df)
    assert rows(result_df, "lead_days", "pairs", "temp_mae", "rain_agreement") == [
        (1, 1, None, 0.0),
        (2, 1, 3.0, None),
    ]
