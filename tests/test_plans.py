"""Test physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from gloomcast.operators.relational import latest_per_key, lookup_join
from gloomcast.plans.reports import refresh_dashboard
from gloomcast.queries import (
    charts,
    dashboard,
    decoding,
    models,
    publishing,
    statistics,
    trends,
    upkeep,
)
from gloomcast.runtime import broadcast_if_small
from gloomcast.sources.dataset import Dataset
from gloomcast.sources.inventory import list_lake_files
from gloomcast.sources.lake import Lake
from gloomcast.sources.tables import Tables
from tests.building import city_day, day, create_df
from tests.comparing import column, get_data_file_mtimes


def get_explain_output(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def crowded(spark):
    """Return a session with auto-broadcast disabled and low AQE thresholds to simulate large tables."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize(
    "query",
    [
        charts.chart_with_fallback,
        charts.rainy_day_songs,
        dashboard.city_daily_series,
        dashboard.heatmap_calendar,
        dashboard.map_points,
        dashboard.mood_distribution,
        models.city_weather_regressions,
        statistics.lagged_weather_correlation,
        upkeep.pending_partitions,
        upkeep.site_date_gaps,
    ],
)
def test_queries_avoid_cross_joins_and_python_udfs(spark, tiny_dir, capsys, query):
    plan = get_explain_output(query(spark, tiny_dir), capsys)
    assert not re.search("CartesianProduct|NestedLoop|Python|InPandas|InArrow", plan)


@pytest.mark.parametrize("query", [charts.tag_weather_context])
def test_scan_prunes_unused_weather_fields(spark, tiny_dir, capsys, query):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", get_explain_output(query(spark, tiny_dir), capsys))
    )
    assert "is_rainy" in read_schemas and "temp_" not in read_schemas


@pytest.mark.parametrize(
    "query",
    [
        decoding.decode_current_weather,
        decoding.decode_playlist_pages,
        decoding.decode_forecast_slots,
    ],
)
def test_payload_is_parsed_once(spark, tiny_dir, capsys, query):
    assert get_explain_output(query(spark, tiny_dir), capsys).count("from_json(") == 1


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each dataset write, keyed by dataset directory name."""
    plans, original_save = {}, Dataset._save

    def spy_save(dataset, df, *args, **kwargs):
        output_df = (
            df.hint("rebalance", *dataset.partition_by) if dataset.rebalance else df
        )
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans[dataset.path.name] = explain(output_df._jdf.queryExecution(), "formatted")
        return original_save(dataset, df, *args, **kwargs)

    monkeypatch.setattr(Dataset, "_save", spy_save)
    return plans


def find_shuffle_inputs(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput.*", plan)


def test_lake_write_and_replication_shuffle_each_table_once(
    spark, tiny_dir, capsys, monkeypatch
):
    written_dfs, original_save = [], Dataset._save

    def spy_save(dataset, df, *args, **kwargs):
        written_dfs.append(
            df.hint("rebalance", *dataset.partition_by) if dataset.rebalance else df
        )
        return original_save(dataset, df, *args, **kwargs)

    monkeypatch.setattr(Dataset, "_save", spy_save)
    upkeep.replicate_lake(spark, tiny_dir)
    assert len(written_dfs) == 10
    assert (
        sum(
            len(find_shuffle_inputs(get_explain_output(df, capsys)))
            for df in written_dfs
        )
        == 3
    )


def test_backfill_shuffles_tracks_and_weather_once(crowded, tiny_dir, written_plans):
    publishing.backfill_from_archive(crowded, tiny_dir)
    assert [
        len(find_shuffle_inputs(written_plans[name])) for name in ("tracks", "weather")
    ] == [1, 1]


def test_dashboard_refresh_scans_history_once(spark, lake, tiny_dir):
    history_df = Tables(spark, tiny_dir)["mood_history"]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    refresh_dashboard(lake, history_df.mapInArrow(count_rows, history_df.schema))
    assert rows_read.value == history_df.count()


def test_file_listing_runs_on_executors(spark, lake):
    lake.combined.replace(
        create_df(spark, "mood_history", [city_day(on=n) for n in (1, 2)])
    )
    files_df = list_lake_files(lake)
    assert files_df.inputFiles() == [] and files_df.count() == 2


def test_date_filter_is_pushed_down_to_scan(spark, tiny_dir, capsys):
    plan = get_explain_output(dashboard.dashboard_drilldown(spark, tiny_dir), capsys)
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert pushed_filters and all(
        "GreaterThanOrEqual(date" in filters for filters in pushed_filters
    )


def test_read_by_date_lists_only_matching_partition(spark, lake):
    lake.combined.replace(
        create_df(spark, "mood_history", [city_day(on=n) for n in (1, 2, 3)])
    )
    (file,) = lake.combined.read([day(2)]).inputFiles()
    assert "date=2024-05-02" in file


def test_latest_per_key_partially_deduplicates_before_shuffle(spark, capsys):
    records_df = spark.range(100).selectExpr("id", "id DIV 50 AS key")
    assert "row_number(), 1, Partial" in get_explain_output(
        latest_per_key(records_df, ["key"], ["id"]), capsys
    )


def test_broadcast_hint_applies_only_within_row_limit(crowded, capsys):
    facts_df = crowded.range(1000)
    lookup_df = crowded.range(10)
    assert "Broadcast" in get_explain_output(
        facts_df.join(broadcast_if_small(lookup_df, limit=10), "id"), capsys
    )
    assert "Broadcast" not in get_explain_output(
        facts_df.join(broadcast_if_small(lookup_df, limit=9), "id"), capsys
    )


def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(crowded, capsys):
    range_df = crowded.range(0, 200_000, 1, 8)
    facts_df = range_df.selectExpr("IF(id < 2000, id, -1) AS key", "rand(1) AS x")
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").agg(F.max("x")), ["key"])
    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_explain_output(joined_df, capsys)


def test_write_splits_only_large_partitions_into_multiple_files(crowded, tmp_path):
    skewed_df = crowded.range(0, 200_000, 1, 8).selectExpr(
        "IF(rand(1) < 0.001, DATE'2024-05-02', DATE'2024-05-01') AS date",
        "'lastfm' AS source",
        "rand(2) AS lat",
    )
    dataset = Lake(crowded, tmp_path).combined
    dataset.replace(skewed_df)
    large_file_count, small_file_count = (
        len(get_data_file_mtimes(path))
        for _, path in sorted(dataset.partitions().items())
    )
    assert large_file_count >= 4 and small_file_count == 1


def test_neighbour_search_uses_sort_merge_joins_on_grid_cells(spark, tiny_dir, capsys):
    plan = get_explain_output(trends.rescore_from_neighbours(spark, tiny_dir), capsys)
    assert (
        re.findall(r"\) (\w+Join).*\nLeft keys.*cube#", plan) == ["SortMergeJoin"] * 2
    )
