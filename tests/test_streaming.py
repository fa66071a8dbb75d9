"""Each job call simulates a restart: it resumes from its checkpoint and reads only new data."""

import pytest
from pyspark.errors import StreamingQueryException

from gloomcast.sources.dataset import Dataset
from gloomcast.sources.paths import StorePath
from gloomcast.sources.tables import TABLE_SCHEMAS, Tables
from gloomcast.streaming import layers, responses, scores
from gloomcast.streaming.feeds import replay, read_dataset_stream, read_raw_streams
from gloomcast.streaming.sinks import (
    DeduplicationSpec,
    process_available_batches,
    upsert_latest_events,
)
from tests import building
from tests.building import (
    chart,
    city_day,
    daily,
    day,
    write_lake_file,
    forecast,
    create_df,
    make_response,
    slot,
    track,
)
from tests.comparing import column, get_data_file_mtimes, rows


class LandingDirectory:
    """A landing directory for one table's Parquet files, exposed as a streaming source."""

    def __init__(self, spark, base_dir, table_name):
        self._folder = base_dir / table_name
        self._table = table_name
        self._folder.mkdir()
        self.stream = read_dataset_stream(
            Dataset(StorePath(spark, str(self._folder)), TABLE_SCHEMAS[table_name]), 1
        )

    def land(self, *records):
        file_index = len(list(self._folder.iterdir()))
        building.write_parquet_file(
            self._folder / f"{file_index}.parquet", self._table, list(records)
        )
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table_name: LandingDirectory(spark, tmp_path, table_name)


def interrupt_before_commit(monkeypatch, method_name, job):
    """Run a job and make it fail after writing its output but before committing the batch."""
    original_write = getattr(Dataset, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Dataset, method_name, write_then_fail)
        job()


def test_replay_delivers_all_rows_in_multiple_batches(spark, tiny_dir, lake):
    tables, batch_sizes = Tables(spark, tiny_dir), []
    process_available_batches(
        replay(tables, "mood_history"),
        lake.root,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == tables["mood_history"].count()


def test_incremental_refresh_inserts_updates_and_deletes_scores(lake, inbox):
    chart_source = inbox("chart_snapshots")
    weather_source = inbox("weather_snapshots")

    def refresh_and_collect():
        combined = layers.incremental_refresh(
            lake, chart_source.stream, weather_source.stream
        )
        return rows(combined.read(), "date", "avg_valence")

    chart_source.land(chart(5, [track(valence=0.2)], on=1))
    weather_source.land(forecast(1, [daily(2)], on=2))
    assert refresh_and_collect() == []

    chart_source.land(
        chart(6, [track(valence=0.4)], on=2), chart(4, [track(valence=0.9)], on=1)
    )
    weather_source.land(forecast(2, [daily(1)], on=1))
    assert refresh_and_collect() == [(day(1), 0.2), (day(2), 0.4)]

    second_day_mtimes = get_data_file_mtimes(
        lake.combined.path / "source=lastfm/date=2024-05-02"
    )
    chart_source.land(chart(7, [], on=1))
    assert refresh_and_collect() == refresh_and_collect() == [(day(2), 0.4)]
    assert get_data_file_mtimes(lake.combined.path) == second_day_mtimes


def test_incremental_refresh_reads_both_raw_layouts_and_ignores_duplicate_ids(
    spark, lake
):
    def refresh_and_collect():
        return column(
            layers.incremental_refresh(lake, *read_raw_streams(lake)).read(),
            "avg_valence",
        )

    write_lake_file(
        lake, "raw/weather/fetch_date=2024-05-01/w.json", [forecast(1, [daily()])]
    )
    write_lake_file(lake, "raw/weather/2024-05-02/w.json", [forecast(1, [daily(2)])])
    assert refresh_and_collect() == []
    write_lake_file(lake, "raw/lastfm/2024-05-02/north.json", chart(None, [track()]))
    for snapshot_id, valence, expected in [(1, 0.0, 0.0), (2, 0.1, 0.1), (2, 0.2, 0.1)]:
        snapshots = [chart(snapshot_id, [track(valence=valence)])]
        lake.raw_charts.replace(create_df(spark, "chart_snapshots", snapshots))
        assert refresh_and_collect() == [expected, 0.5]


def test_incremental_refresh_preserves_scores_without_streamed_inputs(
    spark, lake, inbox
):
    lake.combined.replace(building.history(spark, city_day(source="spotify")))
    chart_stream = inbox("chart_snapshots").land(chart(1, [track()]))
    weather_stream = inbox("weather_snapshots").land(forecast(1, [daily()]))
    combined = layers.incremental_refresh(lake, chart_stream, weather_stream)
    assert column(combined.read(), "source") == ["lastfm", "spotify"]


def test_track_log_appends_each_snapshot_exactly_once(lake, inbox, monkeypatch):
    source = inbox("chart_snapshots")
    first_snapshot = chart(1, [track(), track()])
    stream = source.land(first_snapshot, first_snapshot)
    interrupt_before_commit(
        monkeypatch, "replace", lambda: layers.append_track_log(lake, stream)
    )
    track_log = layers.append_track_log(
        lake, source.land(first_snapshot, chart(2, [track()]), chart(3, None))
    )
    assert rows(track_log.read(), "snapshot_id", "pos") == [(1, 0), (1, 1), (2, 0)]


@pytest.mark.parametrize("dates", [1, 4])
def test_logged_snapshot_scan_skips_most_track_rows(lake, inbox, dates):
    snapshots = [chart(n, [track()] * 50, on=n % dates) for n in range(200 * dates)]
    log_df = layers.append_track_log(
        lake, inbox("chart_snapshots").land(*snapshots)
    ).read()
    snapshot_ids_df = log_df.filter("pos = 0").select("snapshot_id")
    assert len(snapshot_ids_df.collect()) == len(
        snapshots
    ) and log_df.count() == 50 * len(snapshots)
    scan = snapshot_ids_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < log_df.count() / 4


def test_track_log_keeps_edge_cases_and_never_matches_null_keys_across_batches(
    lake, inbox
):
    source = inbox("chart_snapshots")
    null_tracks = [None, track(None)]
    edge_cases = [
        chart(1, null_tracks, ""),
        chart(2, []),
        chart(3, None),
        chart(4, [track("a")], None),
    ]
    source.land(*edge_cases, *edge_cases)
    track_log = layers.append_track_log(
        lake, source.land(*edge_cases, chart(1, [track("b")]), chart(None, null_tracks))
    )
    assert rows(track_log.read(), "snapshot_id", "region", "pos", "name") == [
        (1, "", 0, None),
        (1, "", 1, None),
        (1, "north", 0, "b"),
        *[(4, None, 0, "a")] * 2,
        (None, "north", 0, None),
        (None, "north", 1, None),
    ]


def test_daily_weather_uses_latest_forecast_per_slot(lake, inbox, monkeypatch):
    source = inbox("weather_responses")
    newer_slots = [slot(3, temp=50.0), slot(3, temp=0.1), slot(6, wind={})]
    stream = source.land(make_response(2, {"list": newer_slots}))
    interrupt_before_commit(
        monkeypatch, "rewrite", lambda: responses.update_daily_weather(lake, stream)
    )
    older_slots = [slot(0, temp=0.2), slot(3, code=500), slot(6, temp=-0.3)]
    table = responses.update_daily_weather(
        lake, source.land(make_response(1, {"list": older_slots}))
    )
    assert rows(table.read(), "slots", "temp_avg", "temp_max", "is_rainy") == [
        (3, 0.0, 0.2, False)
    ]


def test_out_of_range_timestamps_do_not_block_the_stream(lake, inbox):
    # The last two timestamps are deliberately invalid: one in milliseconds, one far out of range.
    slots = [slot(), slot(dt=building.MIDNIGHT_EPOCH_SECONDS * 1000), slot(dt=2**62)]
    stream = inbox("weather_responses").land(make_response(1, {"list": slots}))
    table = responses.update_daily_weather(lake, stream)
    assert column(table.read([day(1)]), "slots") == [1]


def test_stale_reading_does_not_overwrite_newer_reading(lake, inbox):
    source = inbox("weather_responses")
    fresh_responses = [
        make_response(n, slot(9, temp=float(n)), endpoint="current") for n in (2, 1)
    ]
    responses.update_latest_conditions(lake, source.land(*fresh_responses))
    stale_response = make_response(3, slot(8), endpoint="current")
    assert rows(
        responses.update_latest_conditions(lake, source.land(stale_response)).read(),
        "temp",
    ) == [(2,)]


def test_new_reading_rewrites_only_the_affected_city_bucket(lake, inbox):
    source = inbox("weather_responses")
    readings = [
        make_response(n, slot(), endpoint="current", city=f"C{n}") for n in range(60)
    ]
    table = responses.update_latest_conditions(lake, source.land(*readings), buckets=4)
    mtimes_before = get_data_file_mtimes(table.path)
    newer_reading = make_response(99, slot(1, temp=30.0), endpoint="current", city="C7")
    responses.update_latest_conditions(lake, source.land(newer_reading), buckets=4)
    assert (
        len(mtimes_before) == 4
        and len(mtimes_before.keys() & get_data_file_mtimes(table.path)) == 3
    )
    assert column(table.read(), "temp") == [10.0] * 59 + [30.0]


def test_rows_read_per_batch_stay_constant_when_upserting_the_same_keys(lake, inbox):
    source, row_counts = inbox("song_features"), []
    for version in range(20):
        source.land(
            *[dict(feature_id=version, name=name, artist="Band") for name in "abc"]
        )
    dedup_spec = DeduplicationSpec(["name", "artist"], ["feature_id"], "artist")
    state = upsert_latest_events(
        source.stream,
        dedup_spec,
        lake.root,
        lambda df, _: row_counts.append(df.count()),
    )
    assert row_counts == [3] * 20 and len(get_data_file_mtimes(state.path)) == 1
    assert column(state.read(), "feature_id") == [19] * 3


def test_tracks_and_features_join_regardless_of_arrival_order(lake, inbox):
    playlist_source = inbox("playlist_pages")
    feature_source = inbox("feature_batches")

    def update_and_collect(page, feature_batch):
        table = responses.update_playlist_features(
            lake, playlist_source.land(page), feature_source.land(feature_batch)
        )
        return rows(table.read(), "track_id", "matched", "valence")

    early_features = make_response(
        1, building.make_audio_features_payload("b", valence=None)
    )
    assert update_and_collect(
        make_response(1, building.make_playlist_payload("a")), early_features
    ) == [("a", False, None)]
    late_features = make_response(
        2, building.make_audio_features_payload("a", "stranger")
    )
    assert update_and_collect(
        make_response(2, building.make_playlist_payload("b")), late_features
    ) == [
        ("a", True, 0.5),
        ("b", True, None),
    ]


def test_bulk_responses_are_deduplicated_across_batches(lake, inbox):
    source = inbox("bulk_responses")
    bulk_response = make_response(
        1, building.make_bulk_response_payload(a=None, b="busy")
    )
    source.land(bulk_response)
    table = responses.update_bulk_failure_rates(
        lake, source.land(bulk_response, make_response(2, None))
    )
    assert rows(
        table.read(), "responses", "unreadable", "item_count", "failure_rate"
    ) == [(2, 1, 2, 0.5)]


def score(lake, *days):
    lake.combined.replace(building.history(lake.spark, *days))


def delete_day_partition(lake, day_number):
    lake.combined.replace(
        building.history(lake.spark), lake.combined.partitions([day(day_number)])
    )


def test_totals_recover_from_failure_and_reflect_reruns_without_double_counting(
    lake, monkeypatch
):
    first_day_records = [
        city_day(index=0.25, is_rainy=True),
        city_day("Crea", index=float("nan")),
    ]
    score(lake, *first_day_records, city_day(on=2))
    interrupt_before_commit(
        monkeypatch, "replace", lambda: scores.update_dashboard_totals(lake)
    )
    score(lake, *first_day_records, city_day("Brea", index=0.75))
    expected_totals = [
        (day(1), "Calm", 2, 1, 0.5, 0.75, 0.25),
        (day(2), "Calm", 1, 0, 0.5, 0.5, 0.5),
    ]
    assert rows(scores.update_dashboard_totals(lake).read()) == expected_totals
    delete_day_partition(lake, 2)
    assert rows(scores.update_dashboard_totals(lake).read()) == expected_totals[:1]


def test_gloomy_streaks_merge_and_split_across_month_boundary_on_rescore(
    lake, monkeypatch
):
    def update_and_collect():
        streaks = scores.update_gloomy_streaks(lake, files_per_batch=5)
        return rows(
            scores.gloomy_spells(streaks.read()), "start_date", "days", "mean_index"
        )

    boundary_records = [city_day(on=27, index=0.9), city_day(on=35, index=float("nan"))]
    score(
        lake,
        *[city_day(on=n, index=1.0) for n in (28, 29, 30, 31, 33, 34)],
        *boundary_records,
    )
    assert update_and_collect() == [(day(28), 4, 1.0)]
    score(lake, city_day(on=32, index=1.7))
    interrupt_before_commit(monkeypatch, "rewrite", update_and_collect)
    assert update_and_collect() == [(day(28), 7, pytest.approx(1.1))]

    score(lake, city_day(on=31, index=0.1))
    assert update_and_collect() == [
        (day(28), 3, 1.0),
        (day(32), 3, pytest.approx(3.7 / 3)),
    ]
    delete_day_partition(lake, 33)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Dataset, "rewrite", lambda *_: 1 / 0)
        update_and_collect()
    assert update_and_collect() == [(day(28), 3, 1.0)]
