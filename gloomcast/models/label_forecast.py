"""Predict a city's mood label from the day's weather, before the day's chart is available.

There are two predictors. The valence model estimates chart valence, the only unknown of the index's
two factors, using per-region intercepts and shared weather coefficients. It maps the resulting
index to the most frequent label for that index value. The city-mode baseline uses each city's most
frequent label on rainy days and on dry days. A backtest selects between them.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from gloomcast.functions.mood import MoodScale, gloom_index, mood_label
from gloomcast.models import least_squares
from gloomcast.models.weather_models import HOLDOUT_DAYS, split_by_date
from gloomcast.operators.relational import lookup_join, nan_to_null
from gloomcast.runtime import materialize, run_concurrently
from gloomcast.schemas import INDEX_COLUMN, WEATHER_PREDICTORS

_PREDICTORS = ("temp_avg", "humidity_avg", "clouds_avg", "total_rain_3h", "rain_flag")

# Labels are counted in bins of asinh(index): narrow for typical values and wide for outliers.
_STEPS_PER_UNIT = 200


def mood_label_classifier(
    history: DataFrame, test_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train on all but the last ``test_days`` and predict labels for that holdout period."""
    train_df, test_df = (
        split_df.filter("mood_category IS NOT NULL")
        for split_df in split_by_date(history, test_days)
    )
    predictions = predict_labels(train_df, test_df)
    return predictions.selectExpr(
        "city", "date", "mood_category AS actual", "predicted"
    )


def predict_labels(
    train_df: DataFrame, days: DataFrame, validation_days: int = 14
) -> DataFrame:
    """Add ``predicted`` to city-days, using only their location and weather.

    Both predictors are backtested on the last ``validation_days`` of the labelled ``train_df``.
    Each city uses the one that was significantly better for it, falling back to the better one
    overall. The result is empty if there are no training rows.
    """
    train_df = nan_to_null(train_df)
    backtest, candidates = run_concurrently(
        days.sparkSession,
        lambda: materialize(
            _backtest_predictors(*split_by_date(train_df, validation_days))
        ),
        lambda: _add_candidate_predictions(train_df, days),
    )
    # Sign test: the lead must exceed two standard deviations under the null of equal accuracy.
    significant_lead = expr("IF(lead * lead > 4 * disputes, lead, NULL)")
    use_valence = coalesce(significant_lead, backtest.agg(F.sum("lead")).scalar()) > 0
    predicted = coalesce(when(use_valence, col("by_valence")), "by_habit")
    predictions = lookup_join(candidates, backtest, ["city"], "left").withColumn(
        "predicted", predicted
    )
    return predictions.select(*days.columns, "predicted").dropna(subset="predicted")


def learn_scale(train_df: DataFrame) -> MoodScale | None:
    """Build a scale from the most frequent label per index bin; ``None`` if no rows are scored."""
    counts = (
        train_df.dropna(subset=[INDEX_COLUMN, "mood_category"])
        .groupBy(
            ceil(asinh(INDEX_COLUMN) * _STEPS_PER_UNIT).alias("step"), "mood_category"
        )
        .agg(
            count("*").alias("count"),
            F.min(INDEX_COLUMN).alias("low"),
            F.max(INDEX_COLUMN).alias("high"),
        )
    )
    bin_mode = _most_frequent(struct("low", "high", "mood_category"))
    bins = [mode for _, mode in sorted(counts.groupBy("step").agg(bin_mode).collect())]
    if not bins:
        return None
    transitions = [
        (lower, upper) for lower, upper in pairwise(bins) if lower[-1] != upper[-1]
    ]
    return MoodScale(
        edges=tuple((lower.high + upper.low) / 2 for lower, upper in transitions),
        labels=(
            bins[0].mood_category,
            *[upper.mood_category for _, upper in transitions],
        ),
    )


def _most_frequent(value: Column | str = "mood_category") -> Column:
    return min_by(value, struct(-col("count"), "mood_category"))


def _backtest_predictors(train_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Per city, count days with exactly one correct predictor and the valence model's net wins."""
    score_diff = expr("int(by_valence = mood_category) - int(by_habit = mood_category)")
    by_city = _add_candidate_predictions(train_df, validation_df).groupBy("city")
    return by_city.agg(
        F.sum(score_diff).alias("lead"), F.sum(F.abs(score_diff)).alias("disputes")
    )


def _add_candidate_predictions(train_df: DataFrame, days: DataFrame) -> DataFrame:
    return _predict_by_valence(train_df, _predict_by_city_mode(train_df, days))


def _predict_by_city_mode(train_df: DataFrame, days: DataFrame) -> DataFrame:
    """Predict the most frequent label per city and rain flag, falling back to the global mode."""
    group_key = struct("city", "is_rainy")
    counts = train_df.groupBy(group_key.alias("situation"), "mood_category").count()
    city_modes = counts.groupBy("situation").agg(_most_frequent().alias("by_habit"))
    global_mode = (
        train_df.groupBy("mood_category").count().agg(_most_frequent()).scalar()
    )
    joined = lookup_join(
        days.withColumn("situation", group_key), city_modes, ["situation"], "left"
    )
    return joined.withColumn("by_habit", coalesce("by_habit", global_mode)).drop(
        "situation"
    )


def _predict_by_valence(train_df: DataFrame, days: DataFrame) -> DataFrame:
    """Predict labels from estimated valence; null for regions with no valence training data."""
    scale = learn_scale(train_df)
    if scale is None:
        return days.withColumn("by_valence", lit(None).cast("string"))
    means = train_df.agg(*[avg(name) for name in WEATHER_PREDICTORS]).first()
    fill_values = {
        name: mean or 0.0 for name, mean in zip(WEATHER_PREDICTORS, means, strict=True)
    }

    def prepare_features(df: DataFrame) -> DataFrame:
        return df.fillna(fill_values).withColumn(
            "rain_flag", expr("IF(is_rainy, 1D, 0D)")
        )

    valence_df = prepare_features(train_df.filter("avg_valence IS NOT NULL"))
    region_fits = least_squares.ols_fixed_effects(
        valence_df, "avg_valence", _PREDICTORS, by="region"
    )
    terms = [least_squares.INTERCEPT, *map(least_squares.coefficient, _PREDICTORS)]
    models = materialize(region_fits.select("region", struct(*terms).alias("model")))
    index = gloom_index(least_squares.prediction(col("model"), _PREDICTORS))
    return (
        lookup_join(prepare_features(days), models, ["region"], "left")
        .withColumn("expected_index", index)
        .withColumn("by_valence", mood_label(col("expected_index"), scale))
        .drop("model", "rain_flag", "expected_index")
    )
