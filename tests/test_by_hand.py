"""Test reports against manually calculated results, including ties and missing values."""

import math
import random

import pytest

from gloomcast.operators import coverage, dashboard, song_histories, songs, trends
from gloomcast.operators.neighbours import rescore_from_neighbours
from gloomcast.operators.song_histories import (
    compute_chart_movements,
    link_song_identities,
)
from gloomcast.queries import trends as queries
from tests.building import (
    chart,
    city_day,
    daily,
    day,
    forecast,
    create_weather_snapshots_df,
    create_df,
    history,
    site,
    snapshots,
    track,
    write_input_tables,
)
from tests.comparing import assert_same_rows, column, rows, run_named_sql


@pytest.fixture(scope="module")
def scored(spark):
    days = [
        city_day("B", 1, 1.0, is_rainy=True),
        city_day("A", 1, 1.0, is_rainy=None),
        city_day("C", 1, 0.25, region="south"),
        city_day("D", 1, math.nan),
        city_day("D", 2, None),
        city_day("A", 3, 0.5),
        city_day("B", 3, 0.5),
        city_day("C", 6, 0.75, region="south", is_rainy=None),
    ]
    return dashboard.dashboard_filter(history(spark, *days))


def test_rankings_break_ties_by_city_name_and_skip_unscored_days(scored):
    assert rows(dashboard.leaderboard(scored, k=2), "date", "rank", "city") == [
        (day(1), 1, "A"),
        (day(1), 2, "B"),
        (day(3), 1, "A"),
        (day(3), 2, "B"),
        (day(6), 1, "C"),
    ]
    top_days = [
        (row.city, row.date) for row in dashboard.gloomiest_days(scored, k=4).collect()
    ]
    assert top_days == [("A", day(1)), ("B", day(1)), ("C", day(6)), ("A", day(3))]
    assert rows(dashboard.drill_down(scored, n=1), "city", "date") == [
        ("A", day(1)),
        ("A", day(3)),
    ]


def test_daily_series_groups_remaining_cities_as_other_and_keeps_empty_days(scored):
    series_df = dashboard.city_daily_series(scored, n=1)
    expected = {("A", 1): (1.0, 1), ("A", 3): (0.5, 1)}
    expected |= {
        ("Other", 1): (0.625, 2),
        ("Other", 3): (0.5, 1),
        ("Other", 6): (0.75, 1),
    }
    assert rows(series_df, "bucket", "date", "mean_index", "row_count") == [
        (bucket, day(n), *expected.get((bucket, n), (None, 0)))
        for bucket in ("A", "Other")
        for n in range(1, 7)
    ]


def test_weekly_rollup_aggregates_source_rows_and_ignores_null_rain_flags(scored):
    first_week, second_week = day(-1), day(6)
    overall_stats = [
        (first_week, 5, 3, 0.65, 1.0, 0.25),
        (second_week, 1, 1, 0.75, 0.75, None),
    ]
    assert rows(trends.weekly_geo_rollup(scored)) == [
        *[("country", "XA", *week) for week in overall_stats],
        ("region", "north", first_week, 4, 2, 0.75, 1.0, 1 / 3),
        ("region", "south", first_week, 1, 1, 0.25, 0.25, 0.0),
        ("region", "south", *overall_stats[1]),
        *[("world", "all", *week) for week in overall_stats],
    ]


def test_other_artists_bucket_averages_over_chart_entries(spark):
    tracks = [
        track(artist="B", valence=1.5, lastfm_listeners=5),
        track(artist="B", valence=None),
        *[track(artist="A", valence=0.25, lastfm_listeners=1)] * 2,
        track(artist="C", valence=0.5, lastfm_listeners=2),
        track(artist=None),
    ]
    charts = [chart(1, [track(artist="Z")] * 9), chart(2, tracks)]
    charts += [chart(3, tracks, "stateless", country=None)]
    assert rows(songs.top_artists_with_other(snapshots(spark, *charts), n=1)) == [
        ("XA", 1, "A", False, 2, 2, 0.25),
        ("XA", 2, "Other", True, 3, 7, 0.5),
    ]


def test_layer_profile_counts_latest_snapshots_and_distinct_locations(spark):
    charts = [chart(1, [track()] * 9), *[chart(2, [track(), None], city="Alby")] * 2]
    charts += [chart(3, [track()], on=2), chart(4, None, "south")]
    layers = (
        snapshots(spark, *charts),
        create_weather_snapshots_df(
            spark, forecast(1, [daily(), daily(2)]), forecast(2, [], "Brea")
        ),
        history(spark),
    )
    assert rows(coverage.layer_profile(*layers)) == [
        ("tracks", "2024-05-01", 2, 1, 1),
        ("tracks", "2024-05-02", 1, 1, 0),
        ("tracks", "all", 3, 1, 1),
        ("weather", "2024-05-01", 2, 1, 1),
        ("weather", "all", 2, 1, 1),
    ]
    by_region_df = coverage.layer_profile(*layers, by="region").filter(
        "region = 'north'"
    )
    assert rows(by_region_df, "dataset", "row_count") == [("tracks", 3), ("weather", 2)]


def test_reconciliation_reports_first_failed_check_per_region(spark):
    charts = [chart(1, [], "b", track_count=2), chart(2, None, "c")]
    charts += [chart(3, [track()], region, track_count=1) for region in "def"]
    weather = [forecast(1, [daily(2)], "D", region="d")]
    weather += [forecast(2, [daily()] * 2, "F", region="f")]
    weather += [forecast(3, [daily(clouds_avg=None)], "E", region="e")]
    sites_df = create_df(
        spark, "sites", [site(region.upper(), region) for region in "adef"]
    )
    result_df = coverage.reconcile_regions(
        snapshots(spark, *charts),
        create_weather_snapshots_df(spark, *weather),
        sites_df,
    )
    statuses = "no_chart count_mismatch empty_chart weather_missing unscored ok"
    assert column(result_df, "status", "region") == statuses.split()
    assert rows(result_df)[-1] == ("lastfm", "f", day(1), 1, 1, 1, 1, 1, "ok")


def test_chart_movements_compare_consecutive_non_empty_charts(spark):
    tracks_by_day = {1: "abcd", 2: "", 3: "baee", 9: "bc"}
    charts = [
        chart(n, [track(name) for name in names], on=n)
        for n, names in tracks_by_day.items()
    ]
    columns = ("fetch_date", "name", "movement", "pos", "previous_pos", "valence_part")
    assert rows(compute_chart_movements(snapshots(spark, *charts)), *columns) == [
        (day(3), "a", "down", 1, 0, 0.125),
        (day(3), "b", "up", 0, 1, 0.125),
        (day(3), "c", "exit", None, 2, 0),
        (day(3), "d", "exit", None, 3, 0),
        (day(3), "e", "new", 2, None, 0.25),
        (day(9), "a", "exit", None, 1, 0),
        (day(9), "b", "same", 0, 0, 0.25),
        (day(9), "c", "return", 1, None, 0.25),
        (day(9), "e", "exit", None, 2, 0),
    ]


def test_chart_movements_keep_partition_size_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(song_histories, "TRACKS_PER_TASK", 100)
    tracks = [track("a"), track("b")]
    charts = [
        chart(n, tracks, f"r{region}", n) for region in range(1000) for n in (1, 2)
    ]
    partition_ids_df = compute_chart_movements(snapshots(spark, *charts)).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = column(partition_ids_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 100


def test_links_songs_by_normalized_name_and_playlist_track_id_but_not_positional_id(
    spark,
):
    spotify_chart = chart(
        1, [track("Él", track_id="1"), track("Live", track_id="1")], source="spotify"
    )
    lastfm_chart = chart(2, [track(" éL ", track_id="9"), track("El", track_id="1")])
    playlist_tracks = [
        ("LIVE", ["Band"], "2"),
        ("Remix", ["Band"], "2"),
        ("Remix", [], "3"),
    ]
    result_df = link_song_identities(
        snapshots(spark, spotify_chart, lastfm_chart),
        create_df(
            spark,
            "name string, artists array<string>, track_id string",
            playlist_tracks,
        ),
        create_df(
            spark, "song_features", [dict(feature_id=4, name="Remix", artist="Band")]
        ),
    )
    expected = [
        (name, " éL ", 5, 4) for name in (" éL ", "LIVE", "Live", "Remix", "Él")
    ]
    actual = rows(result_df, "name", "song_name", "spellings", "feature_id")
    assert actual == sorted([*expected, ("El", "El", 1, None)])


def test_neighbour_imputation_crosses_the_antimeridian_and_is_not_transitive(spark):
    days = [
        city_day("Needy", lat=0.0, lon=180.0, clouds_avg=None, humidity_avg=100.0),
        city_day("West", lat=0.0, lon=179.0, clouds_avg=10.0),
        city_day("East", lat=0.0, lon=-179.0, clouds_avg=50.0),
        city_day("Other day", 2, lat=0.0, lon=180.0),
        city_day("Far", lat=1.7, lon=180.0, clouds_avg=math.nan),
    ]
    assert rows(rescore_from_neighbours(history(spark, *days)).drop("date")) == [
        ("Far", None, None, None, 0.0, None),
        (
            "Needy",
            "East",
            pytest.approx(6371 * math.pi / 180),
            50.0,
            100.0,
            pytest.approx(0.6),
        ),
    ]


def test_nearest_neighbour_matches_brute_force_across_densities(spark, tmp_path):
    rng, days = random.Random(4), []
    for n in range(1500):
        lat, lon = rng.choice([(89.5, 0), (-20, 179.9), (50, 5)])
        stddev = 10 ** rng.uniform(-5, 1)
        coordinates = dict(lat=rng.gauss(lat, stddev), lon=rng.gauss(lon, stddev))
        days.append(
            city_day(f"C{n}", **coordinates, clouds_avg=rng.choice([None, 1.0, 2.0]))
        )
    data_dir = write_input_tables(tmp_path, mood_history=days)
    expected = run_named_sql("rescore_from_neighbours", data_dir)
    assert_same_rows(queries.rescore_from_neighbours(spark, data_dir), expected)
