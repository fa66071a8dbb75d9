import math
from collections import defaultdict

import pytest

from gloomcast.operators import coverage, dashboard, trends
from gloomcast.plans import reports
from gloomcast.queries import trends as queries
from tests.building import chart, city_day, daily, day, forecast, create_df, site, track
from tests.comparing import column, rows, run_named_sql

NAN = float("nan")


def scored(spark, *days, **filters):
    return dashboard.dashboard_filter(
        create_df(spark, "mood_history", list(days)), **filters
    )


def test_filter_keeps_scored_rows_for_selected_dates_and_cities(spark):
    days = [city_day(on=n, temp_avg=NAN) for n in (1, 2, 3, 4)]
    days += [city_day("alby", 2), city_day("Brea", 2, None), city_day("Brea", 3, NAN)]
    result_df = scored(spark, *days, start=day(2), end=day(3), cities=["Alby", "Brea"])
    assert rows(result_df, "city", "date", "temp_avg") == [
        ("Alby", day(n), None) for n in (2, 3)
    ]


def test_every_panel_handles_empty_input(spark):
    empty_df = scored(spark, city_day(index=NAN))
    panel_rows = {
        name: rows(panel(empty_df)) for name, panel in dashboard.PANELS.items()
    }
    assert panel_rows.pop("index_extremes") == [(None, None, 0)]
    assert not any(panel_rows.values())
    assert dashboard.heatmap_calendar(empty_df).isEmpty()


def test_viewport_can_cross_the_antimeridian(spark):
    cities = [
        city_day(f"at {lon}", lon=float(lon))
        for lon in (169, 170, 180, -180, -170, -169, 0)
    ]
    result_df = dashboard.map_points(
        scored(spark, *cities), dashboard.Viewport(west=170, east=-170)
    )
    assert column(result_df, "lon") == [-180, -170, 170, 180]


def test_colours_saturate_for_outliers_and_are_null_for_equal_values(spark):
    baseline_rows = [city_day(f"city {n}", index=0.1) for n in range(99)]
    result_df = dashboard.map_points(
        scored(spark, *baseline_rows, city_day("storm", index=1.6))
    )
    scale_high = 0.115 + 3 * math.sqrt(0.99 * 0.01) * 1.5
    assert set(column(result_df, "colour")) == {0.0, 1.0}
    assert rows(result_df, "scale_low", "scale_high")[0] == pytest.approx(
        (0.1, scale_high)
    )
    assert set(
        column(dashboard.map_points(scored(spark, *baseline_rows)), "colour")
    ) == {None}


def test_trend_keeps_empty_days_and_ignores_rain_from_unscored_rows(spark):
    days = [
        city_day("Alby", 1, 0.2, total_rain_3h=0.0),
        city_day("Brea", 1, 0.4, total_rain_3h=3.0),
        city_day("Crea", 1, None, total_rain_3h=50.0),
        city_day("Alby", 3, 0.5, total_rain_3h=NAN),
    ]
    assert rows(dashboard.rain_vs_index_trend(scored(spark, *days))) == [
        (day(1), pytest.approx(0.3), 1.5, 2),
        (day(2), None, None, 0),
        (day(3), 0.5, None, 1),
    ]


def test_other_bucket_median_is_computed_from_source_rows(spark):
    values = {"Alby": [1.0], "Brea": [0.1, 0.2, 0.3], "Crea": [0.9]}
    days = [
        city_day(city, n, x) for city, xs in values.items() for n, x in enumerate(xs)
    ]
    assert rows(dashboard.top_cities_by_median(scored(spark, *days), n=1)) == [
        (1, "Alby", False, 1.0, 1),
        (2, "Other", True, 0.25, 4),
    ]


def test_ranking_ignores_floating_point_error(spark):
    days = [city_day("Brea", 1, 0.1 + 0.2), city_day("Alby", 1, 0.3)]
    result_df = dashboard.city_summary(scored(spark, *days))
    assert column(result_df, "bucket", "rank") == ["Alby", "Brea"]


def test_mood_distribution_excludes_null_labels(spark):
    labels = ["b", "b", "a", "c", None]
    days = [city_day(on=n, mood_category=label) for n, label in enumerate(labels)]
    assert rows(dashboard.mood_distribution(scored(spark, *days), n=2)) == [
        (1, "b", False, 2, 50.0),
        (2, "a", False, 1, 25.0),
        (3, "Other", True, 1, 25.0),
    ]


def test_heatmap_calendar_keeps_empty_weeks(spark):
    result_df = dashboard.heatmap_calendar(
        scored(spark, city_day(on=5), city_day(on=13, index=0.7))
    )
    assert rows(result_df, "week_start", "mon", "sun") == [
        (day(-1), None, 0.5),
        (day(6), None, None),
        (day(13), 0.7, None),
    ]


def test_refresh_overwrites_every_panel_and_rejects_reversed_date_range(spark, lake):
    history_df = create_df(
        spark, "mood_history", [city_day(), city_day("Brea", index=0.9)]
    )
    reports.refresh_dashboard(lake, history_df)
    panels = reports.refresh_dashboard(lake, history_df, cities=["Alby"])
    assert rows(panels["index_extremes"]) == [(0.5, 0.5, 1)]
    assert set((lake.root / "reports" / "dashboard").child_names()) == set(
        dashboard.PANELS
    )
    with pytest.raises(ValueError, match="after its end"):
        reports.refresh_dashboard(lake, history_df, day(2), day(1))


def test_worst_week_uses_calendar_days_and_breaks_ties_by_earliest_date(spark):
    days = [city_day(on=n, index=0.5) for n in (1, 3, 5, 7, 8)] + [
        city_day(on=20, index=1.4)
    ]
    days += [city_day("Sparse", n) for n in (1, 4, 7, 10)]
    assert rows(trends.worst_week_per_city(scored(spark, *days))) == [
        ("Alby", day(7), 4, 0.5, pytest.approx(0.65))
    ]


def test_heatmap_cells_floor_negative_coordinates(spark):
    result_df = trends.aggregate_heatmap_cells(
        scored(spark, city_day(lat=-0.2, lon=16.0))
    )
    assert rows(result_df, "cell_degrees", "cell_y", "cell_x") == [
        (1, -1, 16),
        (4, -1, 4),
        (16, -1, 1),
    ]


def test_approx_percentiles_have_rank_error_within_one_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    values = defaultdict(list)
    for row in run_named_sql("scored_history", data_dir).to_pylist():
        for measure in ("depression_index", "total_rain_3h"):
            if row[measure] is not None:
                values[row["date"], measure].append(row[measure])
    actual = rows(queries.approx_daily_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(values)
    for date, measure, n, *estimates in actual:
        ordered = sorted(values[date, measure])
        assert n == len(ordered)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert (
                ordered[int((quantile - 0.01) * n)]
                <= estimate
                <= ordered[int((quantile + 0.01) * n)]
            )


def test_gaps_distinguish_absent_from_unscored_days(spark):
    sites_df = create_df(spark, "sites", [site("Alby"), site("New")])
    days = [city_day(on=1), city_day(on=2, index=NAN), city_day("Unknown", 3)]
    result_df = coverage.site_date_gaps(
        sites_df, create_df(spark, "mood_history", days)
    )
    assert rows(result_df, "city", "date", "gap") == [
        ("Alby", day(2), "unscored"),
        ("Alby", day(3), "absent"),
        *[("New", day(n), "absent") for n in (1, 2, 3)],
    ]
    assert coverage.site_date_gaps(
        sites_df, create_df(spark, "mood_history", [])
    ).isEmpty()


def test_partition_is_pending_when_both_inputs_exist_without_output(spark):
    result_df = coverage.pending_partitions(
        create_df(
            spark, "chart_snapshots", [chart(n, [track()], on=n) for n in (1, 2, 3)]
        ),
        create_df(
            spark,
            "weather_snapshots",
            [forecast(n, [daily()], on=n) for n in (2, 3, 5)],
        ),
        create_df(spark, "mood_history", [city_day(on=2, source="spotify")]),
    )
    assert column(result_df, "status", "date") == [
        "waiting",
        "done",
        "pending",
        "waiting",
        "waiting",
    ]
