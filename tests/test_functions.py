import math
import random
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, timestamp_seconds

from gloomcast.functions import dates, numeric, probability
from gloomcast.functions.lists import collect_in_order
from gloomcast.functions.mood import (
    NEUTRAL_POLICY,
    STANDARD_POLICY,
    MoodScale,
    gloom_index,
    mood_label,
)
from gloomcast.functions.text import lower_case
from tests.building import MIDNIGHT_EPOCH_SECONDS, day, create_df


def evaluate(spark, schema, inputs, expression):
    return create_df(spark, schema, inputs).select(expression).toArrow()[0].to_pylist()


def test_round_to_tenth_matches_python_on_and_near_ties(spark):
    rng = random.Random(1)
    values = [n / 100 for n in range(-5000, 5000)] + [
        rng.uniform(-60, 60) for _ in range(2000)
    ]
    values += [
        math.nextafter(n / 4, direction)
        for n in range(-99, 99)
        for direction in (-1e9, 1e9)
    ]
    actual = evaluate(spark, "x double", zip(values), numeric.round_to_tenth("x"))
    assert actual == [round(value, 1) for value in values]


def test_standard_policy_rounding_matches_numpy(spark):
    values = [n / 100_000 for n in range(-2000, 16_000)] + [0.03125, 0.12345]
    actual = evaluate(spark, "x double", zip(values), STANDARD_POLICY.rounded(col("x")))
    assert actual == np.around(values, 4).tolist()
    assert actual[-2:] == [0.0312, 0.1234]


def test_neutral_policy_rounds_half_away_from_zero(spark):
    actual = evaluate(
        spark, "x double", zip([0.03125, -0.03125]), NEUTRAL_POLICY.rounded(col("x"))
    )
    assert actual == [0.0313, -0.0313]


@pytest.mark.parametrize(
    ("inputs", "index", "label"),
    [
        ((1.0, True, 100.0, 100.0), 0.0, "Happy & Sunny"),
        ((0.75, False, 10.0, 40.0), 0.265, "Happy & Sunny"),
        ((0.75, None, 10.0, 40.0), 0.265, "Happy & Sunny"),
        ((0.5, False, 100.0, 0.0), 0.6, "Slightly Melancholic"),
        ((0.5, True, 50.0, 50.0), 0.725, "Moderately Sad"),
        ((0.25, True, 80.0, 90.0), 1.1625, "Quite Depressed"),
        ((0.0, True, 100.0, 100.0), 1.6, "Deeply Depressed"),
        ((0.5, True, None, 50.0), None, None),
    ],
)
def test_index_and_label(spark, inputs, index, label):
    schema = "valence double, is_rainy boolean, clouds_avg double, humidity_avg double"
    score = gloom_index(col("valence"))
    result_df = create_df(spark, schema, [inputs]).select(
        STANDARD_POLICY.rounded(score), mood_label(score)
    )
    assert tuple(result_df.first()) == (index, label)


def test_boundary_value_is_binned_by_closed_side(spark):
    for closed, label in (("right", "low"), ("left", "high")):
        scale = MoodScale((0.5,), ("low", "high"), closed)
        assert evaluate(spark, "x double", [(0.5,)], mood_label(col("x"), scale)) == [
            label
        ]


@pytest.mark.parametrize(
    "arguments",
    [((0.5,), ("one",)), ((0.6, 0.5), ("a", "b", "c")), ((), ("a",), "both")],
)
def test_mood_scale_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        MoodScale(*arguments)


@pytest.mark.parametrize(
    ("t", "freedom", "expected"),
    [
        (0.0, 5, 1.0),
        (1.0, 1, 0.5),
        (-3.0, 1, 1 - 2 * math.atan(3) / math.pi),
        (0.5, 2, 1 - 0.5 / 1.5),
        (0.001, 10**12, math.erfc(0.001 / math.sqrt(2))),
        (2.0, 10**9, math.erfc(2 / math.sqrt(2))),
        (2.0, 10**12, math.erfc(2 / math.sqrt(2))),
        (None, 5, None),
    ],
)
def test_student_t_p_value_matches_closed_forms(spark, t, freedom, expected):
    p_value = probability.student_t_p_value(col("t"), col("freedom"))
    (actual,) = evaluate(spark, "t double, freedom long", [(t, freedom)], p_value)
    assert actual == pytest.approx(expected)


def test_significance_marks(spark):
    marks = probability.significance_marks(col("p"))
    actual = evaluate(spark, "p double", zip([0.0, 0.001, 0.01, 0.05, None]), marks)
    assert actual == ["***", "**", "*", "", ""]


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    seconds = [MIDNIGHT_EPOCH_SECONDS - 1, MIDNIGHT_EPOCH_SECONDS, -1]
    days = evaluate(spark, "s long", zip(seconds), dates.utc_day(col("s")))
    assert days == [day(0), day(1), date(1969, 12, 31)]
    hours = evaluate(
        spark,
        "s long",
        [(MIDNIGHT_EPOCH_SECONDS - 1,)],
        dates.utc_hour(timestamp_seconds("s")),
    )
    assert hours == [datetime(2024, 4, 30, 23, tzinfo=UTC)]


def test_lower_case_handles_non_ascii_text(spark):
    actual = evaluate(
        spark, "code string", zip(["X-1", "ÖÑ", None]), lower_case(col("code"))
    )
    assert actual == ["x-1", "öñ", None]


def test_date_range_rejects_start_after_end():
    assert dates.date_range(day(1), day(2)) == [day(1), day(2)]
    with pytest.raises(ValueError, match="after its end"):
        dates.date_range(day(2), day(1))


def test_collect_in_order_skips_nulls_and_ignores_input_order(spark):
    items_df = create_df(
        spark, "pos int, item string", [(2, "a"), (0, "z"), (1, None), (3, "m")]
    )
    result_df = items_df.repartition(3).agg(collect_in_order(col("item"), "pos"))
    assert result_df.first()[0] == ["z", "a", "m"]
