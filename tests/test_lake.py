import gzip
import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gloomcast import cli
from gloomcast.plans import upkeep
from gloomcast.plans.publish import publish_day
from gloomcast.runtime import run_concurrently, get_shared_folder
from gloomcast.sources.dataset import Dataset
from gloomcast.sources.inventory import list_lake_files, lake_inventory
from gloomcast.sources.lake import Lake
from gloomcast.sources.payloads import WEATHER_FEEDS
from gloomcast.sources.tables import read_table
from tests.building import (
    SPECIAL_CHARS_TEXT,
    chart,
    city_day,
    daily,
    day,
    write_lake_file,
    forecast,
    create_df,
    history,
    track,
)
from tests.comparing import assert_same_rows, column, rows


def land(lake, *days):
    charts = [chart(n, [track(SPECIAL_CHARS_TEXT), None], on=n) for n in days]
    lake.raw_charts.replace(create_df(lake.spark, "chart_snapshots", charts))
    forecasts = [forecast(n, [daily(n)], on=n) for n in days]
    lake.raw_weather.replace(create_df(lake.spark, "weather_snapshots", forecasts))


def test_rerun_overwrites_only_matching_source_and_date_partition(spark, lake):
    existing_df = history(
        spark, city_day(), city_day(on=2), city_day(on=2, source="a/b c")
    )
    lake.combined.replace(existing_df)
    lake.combined.replace(
        history(spark, city_day("Brea", 2)), [("lastfm", "2024-05-02")]
    )
    assert rows(lake.combined.read(), "date", "source", "city") == [
        (day(1), "lastfm", "Alby"),
        (day(2), "a/b c", "Alby"),
        (day(2), "lastfm", "Brea"),
    ]
    assert lake.combined.read([day(2), day(9)], source=["a/b c"]).count() == 1


def test_replace_and_read_returns_only_written_partitions(spark, lake):
    lake.combined.replace(history(spark, city_day("Old"), city_day("Old", 2)))
    records = [
        city_day("A"),
        city_day("B", 2, source="a/b c"),
        city_day("C", source=None),
    ]
    assert column(lake.combined.replace_and_read(history(spark, *records)), "city") == [
        "A",
        "B",
        "C",
    ]
    assert lake.combined.replace_and_read(history(spark)).isEmpty()


def test_replace_clears_recomputed_partition_with_no_rows(spark, lake):
    lake.combined.replace(history(spark, *[city_day(on=n) for n in (1, 2, 3)]))
    recomputed_partitions = lake.combined.partitions([day(2), day(3)])
    assert (
        lake.combined.replace(history(spark, city_day(on=3)), recomputed_partitions)
        == 1
    )
    assert (
        lake.combined.dates()
        == column(lake.combined.read(), "date")
        == [day(1), day(3)]
    )


def test_missing_dataset_reads_as_empty_and_non_partition_filter_raises(lake):
    assert lake.tracks.read().schema == lake.tracks.schema
    assert lake.tracks.read().isEmpty()
    with pytest.raises(ValueError, match="not partitioned by city"):
        lake.tracks.read(city=["Alby"])


def test_next_upsert_recovers_partition_lost_by_interrupted_upsert(
    spark, lake, monkeypatch
):
    lake.combined.replace(history(spark, city_day("Alby"), city_day("Brea")))

    def clear_partition_and_interrupt(dataset, *_):
        (partition_dir,) = dataset.partitions().values()
        history(spark).write.partitionBy("date").parquet(
            str(partition_dir), mode="overwrite"
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Dataset, "_replace", clear_partition_and_interrupt)
        lake.combined.upsert(
            history(spark, city_day("Brea", index=0.9)), ["city", "date"]
        )

    lake.combined.upsert(history(spark, city_day("Crea")), ["city", "date"])
    result_rows = rows(lake.combined.read(), "city", "depression_index")
    assert result_rows == [("Alby", 0.5), ("Brea", 0.9), ("Crea", 0.5)]


def test_snapshots_round_trip_through_raw_json(spark, lake):
    snapshots = [
        forecast(1, [None, daily(temp_avg=0.1 + 0.2), {}], SPECIAL_CHARS_TEXT),
        forecast(2, [], ""),
    ]
    snapshots_df = create_df(
        spark, "weather_snapshots", [*snapshots, forecast(3, None)]
    )
    lake.raw_weather.replace(snapshots_df)
    assert_same_rows(lake.raw_weather.read(), snapshots_df)


WEATHER_FOLDERS = ["raw/weather/2024-05-01", "raw/weather/fetch_date=2024-05-01"]


def test_inventory_counts_only_data_files(spark, tmp_path):
    lake = Lake(spark, tmp_path / "a lake 2020-01-01")
    land(lake, 1)
    lake.combined.replace(history(spark, city_day(on=2, source="spotify")))
    publish_day(lake, lake.combined.read())
    for name in (
        "east.json",
        "west.json",
        "west.json.tmp",
        "_SUCCESS",
        ".west.json.swp",
    ):
        write_lake_file(lake, f"raw/lastfm/2024-05-03/{name}", {})

    inventory_rows = rows(lake_inventory(lake))
    assert [row[:4] for row in inventory_rows] == [
        ("combined", "spotify", day(2), 1),
        ("raw", "lastfm", day(1), 1),
        ("raw", "lastfm", day(3), 2),
        ("raw", "weather", day(1), 1),
        ("serving", "serving", day(2), 1),
    ]
    assert inventory_rows[2][4:] == (4, "raw/lastfm/2024-05-03/east.json")
    assert column(lake_inventory(lake, "raw/wea"), "dataset") == ["weather"]
    assert lake_inventory(lake, "no/such/prefix").isEmpty()


def test_cli_lists_all_files(spark, lake, capsys):
    for n in range(60):
        write_lake_file(lake, f"raw/lastfm/{day(n)}/deeper/empty.json", "")
    assert column(list_lake_files(lake, f"raw/lastfm/{day(7)}/de"), "size_bytes") == [0]
    for command in ("inventory", "files"):
        cli.main([command, "--lake", str(lake.root)], spark)
        assert capsys.readouterr().out.count("empty.json") == 60


def read_lake_files(lake, pattern="*"):
    root = Path(str(lake.root))
    data_files = (
        file
        for file in root.rglob(pattern)
        if file.is_file() and file.name[0] not in "._"
    )
    return {str(file.relative_to(root)): file.read_bytes() for file in data_files}


def test_sync_preserves_file_names_and_contents(spark, lake, tmp_path):
    replica = Lake(spark, tmp_path / "a replica")
    land(lake, 1)
    lake.combined.replace(history(spark, city_day(), city_day(on=2)))
    write_lake_file(lake, "raw/lastfm/2024-05-01/1.json", "new")
    write_lake_file(lake, "raw/lastfm/2024-05-01/2.json", "")
    write_lake_file(replica, "raw/lastfm/2024-05-01/1.json", "old")
    write_lake_file(replica, "raw/lastfm/2024-05-09/3.json", "other")

    assert upkeep.sync_files(lake, replica, [day(1), day(7)]) == 5
    assert [upkeep.sync_files(lake, replica) for _ in range(2)] == [1, 0]
    assert read_lake_files(replica) == read_lake_files(lake) | {
        "raw/lastfm/2024-05-09/3.json": b"other"
    }

    lake.combined.replace(history(spark, city_day("Brea"), city_day(on=3)))
    with pytest.raises(upkeep.StaleReplicaError, match="date=2024-05-01"):
        upkeep.sync_files(lake, replica)
    assert column(replica.combined.read(), "city") == ["Alby"] * 3


def test_replication_propagates_partition_deletes(spark, lake, tmp_path):
    replica = Lake(spark, tmp_path / "replica")
    lake.combined.replace(history(spark, city_day(), city_day(on=2)))
    upkeep.replicate_partitions(lake, replica)
    lake.combined.replace(history(spark), lake.combined.partitions([day(1)]))
    upkeep.replicate_partitions(lake, replica)
    assert column(replica.combined.read(), "date") == [day(2)]


def test_replication_copies_new_partitions_verbatim_including_duplicates_and_nulls(
    spark, lake, tmp_path
):
    replica = Lake(spark, tmp_path / "a replica")
    charts = [chart(1, [track(SPECIAL_CHARS_TEXT), None])] * 2
    charts += [
        chart(2, None, None, source="a/b c%"),
        chart(None, [], "", fetch_date=None),
    ]
    lake.raw_charts.replace(create_df(spark, "chart_snapshots", charts))
    scores = [
        city_day(),
        city_day(),
        city_day(None, source=None),
        city_day("", date=None),
    ]
    lake.combined.replace(history(spark, *scores))

    assert upkeep.replicate_partitions(lake, replica) == 8
    assert read_lake_files(replica) == read_lake_files(lake)
    assert_same_rows(replica.raw_charts.read(), lake.raw_charts.read())
    assert_same_rows(replica.combined.read(), lake.combined.read())


def test_replication_rewrites_only_partitions_with_data_in_target(
    spark, lake, tmp_path
):
    replica = Lake(spark, tmp_path / "replica")
    replica.combined.replace(history(spark, city_day("Old"), city_day("Old", 2)))
    replica.combined.replace(history(spark), replica.combined.partitions([day(2)]))
    lake.combined.replace(history(spark, *[city_day("New", n) for n in (1, 2, 3)]))

    assert upkeep.replicate_partitions(lake, replica) == 3
    assert column(replica.combined.read(), "city") == ["New"] * 3
    copied_files = read_lake_files(replica).keys() & read_lake_files(lake).keys()
    assert {Path(file).parent.name for file in copied_files} == {
        f"date={day(n)}" for n in (2, 3)
    }


@pytest.mark.parametrize("compression", ["none", "deflate"])
def test_replication_copies_and_counts_non_gzip_raw_data(
    spark, lake, tmp_path, compression
):
    replica = Lake(spark, tmp_path / "replica")
    snapshots_df = create_df(
        spark, "weather_snapshots", [forecast(n, [daily()], f"C{n}") for n in range(3)]
    )
    snapshots_df.write.partitionBy("fetch_date").json(
        str(lake.raw_weather.path), compression=compression
    )
    assert upkeep.replicate_partitions(lake, replica) == 3
    assert_same_rows(replica.raw_weather.read(), lake.raw_weather.read())


@pytest.mark.parametrize("pattern", ["*.gz", "*.parquet"])
def test_replication_fails_on_truncated_file(spark, lake, tmp_path, pattern):
    replica = Lake(spark, tmp_path / "replica")
    lake.raw_charts.replace(create_df(spark, "chart_snapshots", [chart(1, [track()])]))
    lake.combined.replace(history(spark, city_day()))
    # Deliberately truncate the synthetic test file.
    ((path, content),) = read_lake_files(lake, pattern).items()
    Path(str(lake.root / path)).write_bytes(content[:-20])
    with pytest.raises(Exception, match=Path(path).name):
        upkeep.replicate_partitions(lake, replica)
    assert path not in read_lake_files(replica)


def test_union_history_aligns_columns_by_name(spark, lake, tmp_path):
    legacy_dataset = Lake(spark, tmp_path / "older").combined
    partition_dir = Path(str(legacy_dataset.path / "source=lastfm/date=2024-05-01"))
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"lat": [float("nan")], "city": ["Alby"]}),
        partition_dir / "part-0.parquet",
    )
    lake.combined.replace(history(spark, city_day(), city_day(on=2)))
    result_df = upkeep.union_history(
        {"new": lake.combined, "old": legacy_dataset}, [day(1), day(3)]
    )
    assert rows(result_df, "origin", "city", "lat", "lon") == [
        ("new", "Alby", 50.0, 5.0),
        ("old", "Alby", None, None),
    ]


def test_scratch_lakes_get_unique_roots_in_configured_shared_folder(spark):
    first_lake, second_lake = Lake(spark), Lake(spark)
    assert first_lake.root != second_lake.root
    assert str(first_lake.root).startswith(str(get_shared_folder(spark)))


def test_shared_folder_has_no_local_fallback_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_union_of_accepted_and_rejected_responses_equals_deduplicated_input(
    spark, lake, tiny_dir
):
    responses_df = read_table(spark, tiny_dir, "weather_responses")
    rejected_df = upkeep.quarantine_invalid_responses(
        lake, dict.fromkeys(WEATHER_FEEDS, responses_df)
    )
    accepted_df = lake.screened.read(verdict=["accepted"])
    assert set(column(accepted_df, "reason")) == {None} and all(
        column(rejected_df, "reason")
    )
    columns = ("response_id", "fetch_date", "payload")
    assert rows(accepted_df.union(rejected_df), *columns) == rows(
        responses_df.distinct(), *columns
    )
