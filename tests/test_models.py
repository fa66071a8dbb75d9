"""Test the models against NumPy reference implementations."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from gloomcast.models import least_squares, weather_models
from gloomcast.models.fixed_effects import rain_effect_two_way
from gloomcast.models.label_forecast import mood_label_classifier
from gloomcast.models.newton import ConvergenceError, fit_linear, logistic_loss
from gloomcast.plans.reports import run_regression_holdout
from gloomcast.queries import models as queries
from gloomcast.schemas import INDEX_COLUMN, AVG_FEATURE_COLUMNS, WEATHER_PREDICTORS
from gloomcast.sources.tables import read_table
from tests.building import city_day, create_df, history
from tests.comparing import assert_same_rows, column, rows, run_named_sql

NAN = float("nan")
TERMS = [*WEATHER_PREDICTORS, "intercept"]


@pytest.fixture(scope="module")
def table(data_dir):
    return (
        run_named_sql("history_without_nan", data_dir)
        .to_pandas()
        .sort_values(["city", "date"])
    )


def build_design_matrix(pdf, features=WEATHER_PREDICTORS):
    return np.column_stack([pdf[list(features)].fillna(0), np.ones(len(pdf))])


def fit_ols(x, y):
    coefficients = np.linalg.lstsq(x, y, rcond=None)[0]
    return coefficients, 1 - np.mean((y - x @ coefficients) ** 2) / np.var(y)


def held_out(pdf):
    return pdf.date > pdf.date.max() - timedelta(days=14)


def test_ols_matches_known_solution_with_constant_and_collinear_features(spark):
    points = [(x + 1e6, 0.1, 2 * x, y) for x, y in zip(range(1, 6), (2, 4, 5, 4, 5))]
    points_df = create_df(
        spark, "x double, flat double, twin double, y double", points
    ).repartition(3)
    result_row = least_squares.ols(points_df, "y", ["x", "flat", "twin"]).first()
    assert tuple(result_row) == pytest.approx((5, 2.2 - 0.6e6, 0.6, None, 0.0, 0.6))


def test_fixed_effects_slopes_are_not_confounded_by_group_intercepts(spark):
    points = [("a", 0, 10), ("a", 1, 12), ("b", 5, 0), ("b", 7, 4), ("c", 3, 7)]
    fits_df = least_squares.ols_fixed_effects(
        create_df(spark, "g string, x double, y double", points), "y", ["x"], by="g"
    )
    assert column(fits_df, "coef_x") == pytest.approx([2, 2, 2])
    assert column(fits_df, "intercept", "g") == pytest.approx([10, -10, 1])


def test_weather_regression(spark, data_dir, table):
    scored_pdf = table.dropna(subset=INDEX_COLUMN)
    coefficients, r2 = fit_ols(
        build_design_matrix(scored_pdf), scored_pdf[INDEX_COLUMN]
    )
    assert rows(queries.weather_regression(spark, data_dir)) == [
        (
            term,
            pytest.approx(value, rel=1e-9),
            len(scored_pdf),
            pytest.approx(r2, rel=1e-9),
        )
        for term, value in sorted(zip(TERMS, coefficients))
    ]


def test_regressions_handle_no_valid_rows_and_constant_target(spark):
    unscored_df = history(spark, city_day(index=NAN))
    for model in (
        weather_models.weather_regression,
        weather_models.robust_weather_regression,
    ):
        assert rows(model(unscored_df)) == [
            (term, None, 0, None) for term in sorted(TERMS)
        ]
    constant_target_df = history(
        spark, *[city_day(on=n, index=0.7, temp_avg=float(n)) for n in range(9)]
    )
    result_df = weather_models.weather_regression(constant_target_df)
    assert set(column(result_df, "r2")) == {None}
    assert column(result_df, "coefficient") == pytest.approx([0, 0, 0, 0, 0, 0.7])


def test_city_regressions(spark, data_dir, table):
    history_by_city = {
        city: pdf for city, pdf in table.dropna(subset=INDEX_COLUMN).groupby("city")
    }
    result_rows = rows(queries.city_weather_regressions(spark, data_dir))
    assert [row[0] for row in result_rows] == sorted(
        c for c, pdf in history_by_city.items() if len(pdf) >= 20
    )
    for city, n, intercept, *slopes, r2 in result_rows:
        x = build_design_matrix(history_by_city[city])
        nonconstant_mask = np.ptp(x[:, :-1], axis=0) > 0
        coefficients, expected_r2 = fit_ols(
            x[:, [*nonconstant_mask, True]], history_by_city[city][INDEX_COLUMN]
        )
        assert [slope is not None for slope in slopes] == nonconstant_mask.tolist()
        actual_coefficients = [slope for slope in slopes if slope is not None] + [
            intercept
        ]
        assert actual_coefficients == pytest.approx(coefficients, abs=1e-9)
        assert (n, r2) == (len(x), pytest.approx(expected_r2))


def test_holdout_predicts_last_two_weeks_from_earlier_training_data(
    spark, data_dir, table
):
    train_pdf = table[~held_out(table)].dropna(subset=INDEX_COLUMN)
    test_pdf = table[held_out(table)]
    expected = (
        build_design_matrix(test_pdf)
        @ fit_ols(build_design_matrix(train_pdf), train_pdf[INDEX_COLUMN])[0]
    )
    result_rows = rows(queries.regression_holdout(spark, data_dir))
    assert [row[:2] for row in result_rows] == list(zip(test_pdf.city, test_pdf.date))
    assert [row[3] for row in result_rows] == pytest.approx(expected)


def test_holdout_without_training_rows_returns_null_predictions(spark, lake):
    result_df = run_regression_holdout(
        lake, history(spark, city_day(), city_day(on=14, index=NAN))
    )
    assert rows(result_df, "actual", "predicted") == [(0.5, None), (None, None)]


def compute_huber_loss(x, y, coefficients):
    error = np.abs(y - x @ coefficients)
    return np.mean(np.where(error <= 0.1, error**2 / 2, 0.1 * (error - 0.05)))


def assert_minimizes_huber_loss(result_df, train_pdf):
    x = build_design_matrix(train_pdf)
    y = train_pdf[INDEX_COLUMN].to_numpy()
    reference_coefficients = fit_ols(x, y)[0]
    for _ in range(1000):
        weights = np.sqrt(0.1 / np.maximum(np.abs(y - x @ reference_coefficients), 0.1))
        reference_coefficients = fit_ols(x * weights[:, None], y * weights)[0]
    rows_by_term = {row.term: row for row in result_df.collect()}
    reported_loss = rows_by_term["intercept"].mean_loss
    assert reported_loss == pytest.approx(
        compute_huber_loss(x, y, [rows_by_term[t].coefficient for t in TERMS]), rel=1e-9
    )
    assert reported_loss <= compute_huber_loss(x, y, reference_coefficients) * (
        1 + 1e-9
    )


def test_robust_regression(spark, data_dir, table):
    result_df = queries.robust_weather_regression(spark, data_dir)
    assert_minimizes_huber_loss(result_df, table.dropna(subset=INDEX_COLUMN))


def test_robust_regression_converges_when_almost_every_row_is_an_outlier(spark):
    rng = np.random.default_rng(4)
    records = [
        city_day(
            on=n,
            index=rng.standard_cauchy() * 5,
            temp_avg=rng.normal(),
            wind_speed_avg=n,
        )
        for n in range(60)
    ]
    result_df = weather_models.robust_weather_regression(history(spark, *records))
    assert_minimizes_huber_loss(result_df, pd.DataFrame(records))


def test_rain_probabilities_maximize_likelihood(spark, data_dir, table):
    valid_pdf = table.dropna(subset=[*AVG_FEATURE_COLUMNS, "is_rainy"])
    x = build_design_matrix(valid_pdf, AVG_FEATURE_COLUMNS)
    y = valid_pdf.is_rainy.to_numpy(float)
    p = np.array([row[3] for row in rows(queries.rain_from_music(spark, data_dir))])
    assert fit_ols(x, np.log(p / (1 - p)))[1] == pytest.approx(1.0)
    assert x.T @ (p - y) / len(y) == pytest.approx(np.zeros(7), abs=1e-9)


@pytest.mark.parametrize("flags", [[], [True] * 4, [False, False, True, True]])
def test_rain_probabilities_stay_valid_without_a_finite_optimum(spark, flags):
    records = [
        city_day(on=n, is_rainy=flag, **dict.fromkeys(AVG_FEATURE_COLUMNS, float(n)))
        for n, flag in enumerate(flags)
    ]
    result_df = weather_models.rain_from_music(history(spark, *records))
    assert column(result_df, "rain_probability", "date") == pytest.approx(
        flags * np.ones(1), abs=0.01
    )


def fit_two_way_fixed_effects_with_dummies(pdf):
    valid_pdf = pdf.dropna(subset=["avg_valence", "is_rainy"])
    dummies = pd.get_dummies(valid_pdf[["city", "date"]].astype(str))
    x = np.column_stack([valid_pdf.is_rainy, dummies]).astype(float)
    y = valid_pdf.avg_valence
    coefficients = fit_ols(x, y)[0]
    rmse = np.sqrt(np.mean((y - x @ coefficients) ** 2))
    return (
        len(y),
        valid_pdf.city.nunique(),
        valid_pdf.date.nunique(),
        coefficients[0],
        rmse,
    )


def test_two_way_effect(spark, data_dir, table):
    result_row = queries.rain_effect_two_way(spark, data_dir).first()
    assert tuple(result_row) == pytest.approx(
        fit_two_way_fixed_effects_with_dummies(table), rel=1e-8
    )


def test_two_way_effect_on_staggered_panel_with_little_overlap(spark):
    rng = np.random.default_rng(6)
    records = [
        city_day(
            f"city {start}",
            n,
            avg_valence=rng.random(),
            is_rainy=bool(rng.random() < 0.5),
        )
        for start in [*range(0, 40, 2), 100, 101]
        for n in range(start, start + 4)
    ]
    result_row = rain_effect_two_way(history(spark, *records)).first()
    assert tuple(result_row) == pytest.approx(
        fit_two_way_fixed_effects_with_dummies(pd.DataFrame(records)), rel=1e-8
    )


def test_two_way_effect_is_null_when_rain_is_collinear_with_date_effects(spark):
    records = [
        city_day(city, n, avg_valence=0.1 * n + city_effect, is_rainy=n % 2 == 0)
        for city, city_effect in (("Alby", 0.0), ("Brea", 0.2), ("Crea", 0.3))
        for n in range(5)
        if (city, n) != ("Crea", 2)
    ]
    result_row = rain_effect_two_way(history(spark, *records)).first()
    assert tuple(result_row) == pytest.approx((14, 3, 5, None, 0.0), abs=1e-7)
    assert rows(rain_effect_two_way(history(spark))) == [(0, 0, 0, None, None)]


def test_classifier_outperforms_majority_class_baseline(spark, data_dir, table):
    labelled_pdf = table.assign(test=held_out(table), rain=table.is_rainy.astype(str))
    labelled_pdf = labelled_pdf.dropna(subset="mood_category")
    train_pdf = labelled_pdf[~labelled_pdf.test]
    test_pdf = labelled_pdf[labelled_pdf.test]
    majority_labels = train_pdf.groupby(["city", "rain"]).mood_category.agg(
        lambda s: s.mode().min()
    )
    baseline_predictions = test_pdf.join(
        majority_labels.rename("guess"), on=["city", "rain"]
    ).guess
    baseline_accuracy = np.mean(
        baseline_predictions.fillna(train_pdf.mood_category.mode().min())
        == test_pdf.mood_category
    )

    result_rows = rows(queries.mood_label_classifier(spark, data_dir))
    assert [row[:3] for row in result_rows] == list(
        zip(test_pdf.city, test_pdf.date, test_pdf.mood_category)
    )
    assert (
        np.mean([actual == predicted for *_, actual, predicted in result_rows])
        > baseline_accuracy + 0.02
    )


def test_classifier_has_no_leakage_from_test_set_audio_features_or_index(
    spark, tiny_dir
):
    history_df = read_table(spark, tiny_dir, "mood_history")
    train_df, test_df = weather_models.split_by_date(history_df)
    zeroed_test_df = test_df.withColumns(
        dict.fromkeys([*AVG_FEATURE_COLUMNS, INDEX_COLUMN], lit(0.0))
    )
    assert_same_rows(
        mood_label_classifier(train_df.union(zeroed_test_df)),
        mood_label_classifier(history_df),
    )


def test_classifier_predicts_known_label_for_unseen_city_with_missing_weather(spark):
    unseen_record = city_day(
        "New", 40, region="far", clouds_avg=NAN, humidity_avg=None, is_rainy=None
    )
    train_record = city_day(index=None, avg_valence=None, mood_category="Only")
    assert rows(
        mood_label_classifier(history(spark, train_record, unseen_record)), "predicted"
    ) == [("Only",)]
    assert mood_label_classifier(history(spark, unseen_record)).isEmpty()


@pytest.mark.parametrize("scored", [False, True])
def test_classifier_learns_constant_label_per_city(spark, scored):
    def make_constant_label_record(city_id, day_number):
        index = (0.2, 0.8)[city_id % 2] if scored else None
        label = ("Glad", "Sad")[city_id % 2]
        valence = index and 1 - index
        return city_day(
            f"C{city_id}", day_number, index, avg_valence=valence, mood_category=label
        )

    history_df = history(
        spark,
        *[
            make_constant_label_record(city_id, n)
            for city_id in range(100)
            for n in range(45)
        ],
    )
    result_rows = rows(mood_label_classifier(history_df), "actual", "predicted")
    assert len(result_rows) == 1400 and all(
        actual == predicted for actual, predicted in result_rows
    )


def test_fit_linear_raises_at_step_limit_but_converges_on_separable_classes(spark):
    points_df = create_df(
        spark, "x double, y boolean", [(0.0, False), (1.0, False), (2.0, True)]
    )
    with pytest.raises(ConvergenceError):
        fit_linear(points_df, ["x"], logistic_loss("y"), max_steps=2)
    assert fit_linear(points_df, ["x"], logistic_loss("y")).mean_loss < 1e-10
