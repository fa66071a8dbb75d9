import random
from itertools import product

import numpy as np
import pytest

from gloomcast.models.bootstrap import bootstrap_rain_ratio, draws_in_block
from gloomcast.operators import statistics
from gloomcast.queries import models as model_queries
from gloomcast.queries import statistics as queries
from gloomcast.sources.tables import read_table
from tests.building import city_day, create_df, history
from tests.comparing import assert_same_rows, rows, run_named_sql

NAN = float("nan")


def run_cohort_ttest(spark, rainy, dry):
    labeled_values = (
        [(x, True) for x in rainy]
        + [(x, False) for x in dry]
        + [(5.0, None), (NAN, True)]
    )
    records = [
        city_day(on=n, index=x, is_rainy=is_rainy)
        for n, (x, is_rainy) in enumerate(labeled_values)
    ]
    summary_df = statistics.summarize_cohorts(history(spark, *records).repartition(3))
    return statistics.two_sample_ttest(summary_df).first()


def test_pearson_screen_matches_known_values_and_handles_degenerate_columns(spark):
    ys = [2.0, 4.0, 5.0, 4.0, 5.0, NAN]
    values = [
        (y, n + 1.0, 0.1, -2 * y, float(n) if n < 2 else None) for n, y in enumerate(ys)
    ]
    df = create_df(
        spark, "y double, x double, flat double, mirror double, few double", values
    )
    result_df = statistics.pearson_screen(
        df.repartition(4), "y", ["x", "flat", "mirror", "few"]
    )
    assert rows(result_df) == [
        ("few", 2, None, None, ""),
        ("flat", 5, None, None, ""),
        ("mirror", 5, pytest.approx(-1.0), 0.0, "***"),
        (
            "x",
            5,
            pytest.approx(0.774597, abs=1e-6),
            pytest.approx(0.124027, abs=1e-6),
            "",
        ),
    ]


def test_ttest_uses_pooled_variance(spark):
    result = run_cohort_ttest(spark, [0.8, 0.9, 1.0], [0.3, 0.5, 0.5, 0.7])
    expected = (3, 0.9, 0.1, 4, 0.5, 0.163299, 1.8, 3.703280, 0.013952)
    assert tuple(result) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("rainy", "dry"),
    [([], [0.1, 0.2, 0.3]), ([0.7] * 7, [0.1] * 9), ([0.5], [0.1]), ([], [])],
)
def test_ttest_is_null_for_empty_cohort_or_no_variance(spark, rainy, dry):
    result = run_cohort_ttest(spark, rainy, dry)
    assert (result.n_rainy, result.n_dry) == (len(rainy), len(dry))
    assert result.t is None and result.p_value is None


def test_ttest_allows_single_rainy_day_when_dry_cohort_has_variance(spark):
    result = run_cohort_ttest(spark, [1.0], [0.1, 0.3])
    assert result.std_rainy is None
    assert result.t == pytest.approx(0.8 / np.sqrt(0.02 * 1.5))


@pytest.mark.parametrize("bands", [1, 7, 4096])
def test_q_values_match_benjamini_hochberg(spark, bands):
    rng = random.Random(2)
    p_values = sorted([rng.random() ** 3 for _ in range(300)] + [0.0, 0.04, 1.0] * 20)
    expected = [
        min(p * len(p_values) / (j + 1) for j, p in enumerate(p_values) if j >= i)
        for i in range(360)
    ]
    actual = rows(
        statistics.with_q_values(
            create_df(spark, "p_value double", zip(p_values)), bands
        )
    )
    assert [q for _, q in actual] == pytest.approx(expected)


def test_lagged_correlation_uses_calendar_days_and_reports_every_lag(spark):
    records = [
        city_day(on=n, temp_avg=float(n * n), avg_valence=(n - 2.0) ** 2)
        for n in (1, 3, 5, 7)
    ]
    result_df = statistics.lagged_weather_correlation(
        history(spark, *records, city_day("Brea", 30))
    )
    by_lag = {
        lag: (n, r) for _, lag, n, r in rows(result_df.where("variable = 'temp_avg'"))
    }
    assert result_df.count() == 40
    assert (by_lag[1], by_lag[2], by_lag[4]) == (
        (0, None),
        (3, pytest.approx(1.0)),
        (2, None),
    )


def test_analysis_report_combines_correlation_ttest_and_regression_results(
    spark, data_dir
):
    expected = {}
    for row in run_named_sql("pearson_screen", data_dir).to_pylist():
        for name in ("n", "r", "p_value"):
            expected["pearson", row["variable"], name] = row[name]
    (ttest_row,) = run_named_sql("rain_cohort_ttest", data_dir).to_pylist()
    for cohort, name in product(("rainy", "dry"), ("n", "mean", "std")):
        expected["cohort", cohort, name] = ttest_row[f"{name}_{cohort}"]
    expected |= {
        ("cohort", "comparison", name): ttest_row[name] for name in ("ratio", "p_value")
    }
    for term, coefficient, n, r2 in rows(
        model_queries.weather_regression(spark, data_dir)
    ):
        expected["regression", term, "coefficient"] = coefficient
        expected |= {("regression", "model", "n"): n, ("regression", "model", "r2"): r2}
    actual = rows(queries.analysis_report(spark, data_dir))
    assert len(actual) == 40
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, abs=1e-9)


def test_draws_are_allocated_in_proportion_to_block_size():
    sizes = np.array([5, 0, 20, 1, 74])
    draws = np.array(
        [draws_in_block(sizes, block, 4000, seed=1) for block in range(len(sizes))]
    )
    assert (draws.sum(axis=0) == 100).all()
    assert draws.mean(axis=1) == pytest.approx(sizes, abs=0.3)
    assert draws.var(axis=1) == pytest.approx(sizes * (1 - sizes / 100), rel=0.15)


@pytest.mark.parametrize("regions_per_block", [7, 2000])
def test_confidence_interval_matches_reference_bootstrap(
    spark, data_dir, regions_per_block
):
    history_df = read_table(spark, data_dir, "mood_history")
    history_pdf = run_named_sql("history_without_nan", data_dir).to_pandas()
    actual = rows(bootstrap_rain_ratio(history_df, regions_per_block=regions_per_block))
    assert len(actual) == 2
    for measure, n_regions, ratio, ci_lower, ci_upper in actual:
        valid_pdf = history_pdf.dropna(subset=[measure, "is_rainy"])
        sums = valid_pdf.groupby(["region", "is_rainy"])[measure].agg(["sum", "count"])
        sums = sums.unstack(fill_value=0).to_numpy()
        weights = np.random.default_rng(9).multinomial(
            n_regions, [1 / n_regions] * n_regions, 50_000
        )
        dry_sum, rainy_sum, dry_count, rainy_count = (
            np.vstack([np.ones(len(sums)), weights]) @ sums
        ).T
        observed, *resampled = (rainy_sum / rainy_count) / (dry_sum / dry_count)
        assert ratio == pytest.approx(observed)
        assert np.quantile(resampled, 0.01) <= ci_lower <= np.quantile(resampled, 0.045)
        assert np.quantile(resampled, 0.955) <= ci_upper <= np.quantile(resampled, 0.99)


def test_confidence_interval_is_independent_of_row_order(spark, tiny_dir):
    history_df = read_table(spark, tiny_dir, "mood_history")
    assert_same_rows(
        bootstrap_rain_ratio(history_df.repartition(5)),
        queries.bootstrap_rain_ratio(spark, tiny_dir),
    )


def test_confidence_interval_is_null_for_undefined_ratio(spark):
    result_df = bootstrap_rain_ratio(history(spark, city_day(avg_valence=NAN)))
    assert rows(result_df) == [
        ("avg_valence", 0, None, None, None),
        ("depression_index", 1, None, None, None),
    ]
