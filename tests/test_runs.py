import json
import os
import time
from datetime import timedelta

import numpy as np
import pytest

from gloomcast import cli
from gloomcast.operators.weather import flatten_weather
from gloomcast.plans import backfill, runs
from gloomcast.plans.lease import RunInProgress, exclusive_run
from gloomcast.plans.publish import publish_dates
from gloomcast.plans.runs import STAGES
from gloomcast.queries.publishing import backfill_from_archive, backfill_history
from gloomcast.sources.lake import Lake
from gloomcast.sources.payloads import ARCHIVE_LISTS
from gloomcast.sources.tables import Tables
from tests import building
from tests.building import (
    chart,
    city_day,
    daily,
    day,
    forecast,
    create_df,
    make_response,
    slot,
    track,
)
from tests.comparing import assert_same_rows, column, get_data_file_mtimes, rows


@pytest.fixture
def tables(spark, tmp_path):
    folder = building.write_input_tables(
        tmp_path / "tables",
        sites=[building.site()],
        song_features=[dict(feature_id=1, name="a", artist="Band")],
        chart_responses=[make_response(1, building.make_listener_payload("a"))],
        weather_responses=[make_response(1, {"list": [slot()]})],
    )
    return Tables(spark, folder)


@pytest.fixture
def stages(monkeypatch):
    """Stages that only note that they ran, and fail as often as ``failures`` says."""
    calls, failures = [], {}

    def noting(name):
        def stage(_):
            calls.append(name)
            if calls.count(name) <= failures.get(name, 0):
                raise OSError(f"{name} failed")
            return 1

        stage.__name__ = name
        return stage

    for name in STAGES:
        monkeypatch.setattr(runs.DayRun, name, noting(name))
    return calls, failures


def nightly(lake, tables, **options):
    runs.run_scheduled_pipeline(
        lake, tables, [day(1)], retry_delay=timedelta(0), **options
    )


def test_a_daily_run_can_be_repeated_and_copies_its_layers(
    spark, lake, tables, tmp_path
):
    replica = Lake(spark, tmp_path / "replica")
    runs.run_daily_pipeline(lake, tables, day(1))
    runs.run_daily_pipeline(lake, tables, day(1), replica=replica)
    published = rows(lake.serving.read(), "doc_id", "depression_index")
    assert published == [("Alby_2024-05-01", float(np.float32(1.09)))]
    for store in (lake, replica):
        layers = (
            store.raw_charts,
            store.raw_weather,
            store.tracks,
            store.weather,
            store.combined,
        )
        assert [layer.read().count() for layer in layers] == [1] * 5


def test_a_run_for_a_date_without_responses_keeps_what_the_date_has(
    spark, lake, tables
):
    scored = create_df(spark, "mood_history", [city_day(on=9)])
    lake.raw_weather.replace(
        create_df(spark, "weather_snapshots", [forecast(1, [daily(9)], on=9)])
    )
    lake.combined.replace(scored)
    publish_dates(lake, scored, [day(9)])
    stored = get_data_file_mtimes(lake.raw_weather.path) | get_data_file_mtimes(
        lake.combined.path
    )
    runs.run_daily_pipeline(lake, tables, day(9))
    assert stored.items() <= get_data_file_mtimes(lake.root).items()
    assert column(lake.serving.read(), "doc_id") == ["Alby_2024-05-09"]


def test_a_date_whose_scores_are_withdrawn_is_no_longer_served(lake, tables, tmp_path):
    runs.run_daily_pipeline(lake, tables, day(1))
    assert lake.serving.dates() == [day(1)]
    emptied = [make_response(2, {"list": []})]
    building.write_parquet_file(
        tmp_path / "tables/weather_responses.parquet", "weather_responses", emptied
    )
    runs.run_daily_pipeline(lake, tables, day(1))
    assert lake.combined.dates() == lake.serving.dates() == []


def test_the_command_line_runs_a_day_under_the_neutral_policy(
    spark, lake, tables, capsys
):
    places = ["--tables", tables.folder, "--lake", str(lake.root)]
    cli.main(["daily", *places, "--date", "2024-05-01", "--neutral"], spark)
    assert column(lake.neutral_combined.read(), "depression_index") == [0.545]
    assert "Slightly Melancholic" in capsys.readouterr().out


def test_a_scheduled_stage_is_retried_twice_and_a_restart_resumes_there(
    lake, tables, stages
):
    calls, failures = stages
    failures.update(ingest_weather=2, combine=3)
    with pytest.raises(OSError, match="combine"):
        nightly(lake, tables)
    assert [calls.count(name) for name in STAGES] == [1, 3, 1, 1, 3, 0]
    nightly(lake, tables)
    assert [calls.count(name) for name in STAGES] == [1, 3, 1, 1, 4, 1]


def test_a_run_stopped_after_formatting_finishes_once(lake, tables, stages):
    calls, _ = stages
    nightly(lake, tables, stop_after_formatting=True)
    assert sorted(calls) == sorted(STAGES[:4])
    nightly(lake, tables)
    nightly(lake, tables)
    assert calls[4:] == ["combine", "publish"]


def test_a_run_that_came_before_its_responses_is_not_taken_for_done(
    lake, tables, tmp_path
):
    nightly(lake, tables)
    for name, body in {
        "playlist_pages": building.make_playlist_payload("a"),
        "feature_batches": building.make_audio_features_payload("a"),
    }.items():
        building.write_parquet_file(
            tmp_path / "tables" / f"{name}.parquet", name, [make_response(1, body)]
        )
    nightly(lake, tables)
    assert column(lake.serving.read(), "doc_id") == ["Alby_2024-05-01"]


def test_only_one_scheduled_run_is_active(lake, tables, stages):
    with exclusive_run(lake.root / "runs" / "leases"), pytest.raises(RunInProgress):
        nightly(lake, tables)
    nightly(lake, tables)


def test_a_living_run_keeps_its_lease_and_a_killed_one_loses_it(lake):
    leases = lake.root / "leases"
    expiry = timedelta(seconds=2)
    with exclusive_run(leases, expiry):
        time.sleep(2.5)
        with pytest.raises(RunInProgress), exclusive_run(leases, expiry):
            pass

    abandoned = (leases / 1).claim_file()
    os.utime(str(abandoned), (0, 0))
    with exclusive_run(leases, expiry):
        assert sorted(leases.child_names()) == ["1", "2"]


def test_backfill_does_only_what_is_missing(spark, lake, monkeypatch):
    lake.combined.replace(create_df(spark, "mood_history", [city_day("Old", 2)]))
    finished = get_data_file_mtimes(lake.combined.path)
    music = [chart(n, [track()], on=n, source="spotify") for n in (1, 2, 3)] + [
        chart(4, [], on=4)
    ]
    inputs = (
        create_df(spark, "chart_snapshots", music),
        create_df(
            spark,
            "weather_snapshots",
            [forecast(n, [daily(n)], on=n) for n in (2, 3, 4)],
        ),
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backfill, "combine_formatted", lambda *_: 1 / 0)
        backfill.backfill(lake, *inputs)
    formatted = get_data_file_mtimes(lake.root / "formatted")

    assert backfill.backfill(lake, *inputs) == [day(3)]
    assert backfill.backfill(lake, *inputs) == []
    assert lake.tracks.dates() == lake.weather.dates() == [day(3)]
    assert (finished | formatted).items() <= get_data_file_mtimes(lake.root).items()
    assert column(lake.serving.read(), "doc_id") == [
        "Alby_2024-05-03",
        "Old_2024-05-02",
    ]


def test_backfill_does_not_score_a_stale_formatted_folder(spark, lake):
    older = forecast(1, [daily()])
    lake.weather.replace(
        flatten_weather(building.create_weather_snapshots_df(spark, older))
    )
    newer = forecast(2, [daily(is_rainy=True)]), forecast(3, [daily()], "Brea")
    music = building.snapshots(spark, chart(1, [track()], source="spotify"))
    backfill.backfill(
        lake, music, building.create_weather_snapshots_df(spark, older, *newer)
    )
    assert rows(lake.combined.read(), "city", "depression_index") == [
        ("Alby", 0.65),
        ("Brea", 0.5),
    ]


def test_a_second_backfill_returns_the_same_rows_from_the_same_files(
    spark, lake, tmp_path
):
    folder = building.write_input_tables(
        tmp_path / "tables",
        mood_history=[city_day(on=2)],
        chart_snapshots=[chart(1, [track()], source="spotify")],
        weather_snapshots=[forecast(1, [daily()])],
    )
    first = backfill_history(spark, folder, str(lake.root)).toArrow()
    written = get_data_file_mtimes(lake.combined.path)
    assert_same_rows(backfill_history(spark, folder, str(lake.root)), first)
    assert sorted(first["backfilled"].to_pylist()) == [False, True]
    assert get_data_file_mtimes(lake.combined.path) == written


def test_past_days_are_scored_from_the_archive_and_measured_catalogue_songs(
    spark, tmp_path
):
    songs = [[name, "Band"] for name in ("sad", "glad", "unmeasured")]
    catalogue = json.dumps({"us": songs, "xb": songs[2:]})
    folder = building.write_input_tables(
        tmp_path,
        sites=[building.site(), building.site("Crea", "south", "XB")],
        chart_catalogs=[dict(week_start=day(1), payload=catalogue)],
        catalog_features=[dict(feature_id=0, name="glad", artist="Band", valence=0.8)],
        song_features=[
            dict(feature_id=n, name=name, artist="Band", valence=valence)
            for n, (name, valence) in enumerate([("sad", 0.2), ("glad", 0.1)])
        ],
        weather_responses=[
            make_response(
                n,
                {"daily": dict.fromkeys(ARCHIVE_LISTS, [50, 50])},
                7,
                endpoint="archive",
            )
            | dict(city=city)
            for n, city in enumerate(["Alby", "Crea"])
        ],
    )
    found = backfill_from_archive(spark, folder)
    assert rows(found, "city", "date", "track_count", "depression_index", "source") == [
        ("Alby", day(7), 2, 0.725, "catalog")
    ]


def test_the_history_has_one_row_where_two_sources_scored_a_city(spark, lake):
    days = [
        city_day(on=2),
        city_day(),
        *[city_day(c, source="spotify") for c in ("Alby", "Brea")],
    ]
    lake.combined.replace(create_df(spark, "mood_history", days))
    assert rows(backfill.read_history(lake, "lastfm"), "date", "city", "source") == [
        (day(1), "Alby", "lastfm"),
        (day(1), "Brea", "spotify"),
        (day(2), "Alby", "lastfm"),
    ]
