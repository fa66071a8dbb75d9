"""Correlations and hypothesis tests on the history, each from moments aggregated in a single scan.

NaN is treated as missing, and undefined statistics are null.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    datediff,
    desc,
    expr,
    floor,
    inline,
    lead,
    least,
    struct,
    try_divide,
    when,
)

from gloomcast.functions.numeric import is_present
from gloomcast.functions.probability import (
    reported_p_value,
    significance_marks,
    student_t_p_value,
)
from gloomcast.operators.relational import lookup_join, nan_to_null
from gloomcast.runtime import materialize, create_local_dataframe
from gloomcast.schemas import (
    DOUBLE,
    INDEX_COLUMN,
    INT,
    LONG,
    STRING,
    WEATHER_PREDICTORS,
    make_struct,
)

CORRELATION_VARIABLES = (
    *WEATHER_PREDICTORS,
    "avg_valence",
    "avg_energy",
    "avg_danceability",
)


def compute_correlations(
    df: DataFrame, target: str, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r`` between each ``variable`` and the target over ``n`` complete pairs.

    ``r`` is null if there are fewer than three pairs or either column is constant.
    """

    def stddev_sql(name: str, paired_name: str) -> str:
        # Floating-point error from merging partial moments can give a constant column a nonzero stddev.
        stddev = f"stddev_pop(IF({paired_name} IS NULL, NULL, {name}))"
        return f"IF({stddev} > 1e-13 * max(abs({name})), {stddev}, NULL)"

    def correlation_sql(name: str) -> str:
        n = f"count({name}, {target})"
        r = f"covar_pop({name}, {target}) / {stddev_sql(name, target)} / {stddev_sql(target, name)}"
        return f"named_struct('variable', '{name}', 'n', {n}, 'r', IF({n} >= 3, {r}, NULL))"

    results = expr(f"array({', '.join(map(correlation_sql, variables))})")
    return (
        df.groupBy(*by)
        .agg(results.alias("results"))
        .select(*by, inline("results"))
        .withColumn("r", expr("IF(abs(r) > 1, sign(r), r)"))
    )


def pearson_screen(
    history: DataFrame,
    target: str = INDEX_COLUMN,
    variables: Sequence[str] = CORRELATION_VARIABLES,
) -> DataFrame:
    """Correlate the target with each variable, with a two-sided p-value and significance marks."""
    t = expr("r * sqrt(try_divide(n - 2, 1 - r * r))")
    p_value = when(F.abs("r") == 1, 0.0).otherwise(student_t_p_value(t, col("n") - 2))
    return (
        compute_correlations(nan_to_null(history), target, variables)
        .withColumn("p_value", p_value)
        .withColumn("p_value", reported_p_value(col("p_value")))
        .withColumn("significance", significance_marks(col("p_value")))
    )


def lagged_weather_correlation(
    history: DataFrame,
    target: str = "avg_valence",
    variables: Sequence[str] = WEATHER_PREDICTORS,
    max_lag: int = 7,
) -> DataFrame:
    """Correlate each variable with the same city's target 0 to ``max_lag`` calendar days later.

    Each city has one row per date, so every lagged match is within the next ``max_lag`` rows and
    a single window replaces a self-join per lag.
    """
    city_window = Window.partitionBy("city").orderBy("date")
    reading = struct(col("date").alias("later_date"), col(target).alias("later"))
    lead_readings = [
        lead("reading", offset).over(city_window) for offset in range(1, max_lag + 1)
    ]
    pairs = (
        nan_to_null(history)
        .withColumn("reading", reading)
        .withColumn("readings", array("reading", *lead_readings))
        .select("date", *variables, inline("readings"))
        .withColumn("lag_days", datediff("later_date", "date"))
        .filter(col("lag_days") <= max_lag)
    )
    correlations = compute_correlations(pairs, "later", variables, ["lag_days"])
    schema = make_struct(variable=STRING, lag_days=INT)
    lag_grid = create_local_dataframe(
        history.sparkSession, product(variables, range(max_lag + 1)), schema
    )
    return lag_grid.join(broadcast(correlations), schema.names, "left").fillna(0, "n")


def summarize_cohorts(
    history: DataFrame,
    flag: str = "is_rainy",
    value: str = INDEX_COLUMN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute count, mean and sample stddev for the rainy and dry cohorts, and the ratio of means.

    Rows with a null flag are excluded from both cohorts.
    """
    agg_exprs = []
    for cohort, condition in (("rainy", flag), ("dry", f"NOT {flag}")):
        cohort_value = f"IF({condition}, {value}, NULL)"
        agg_exprs += [
            f"count({cohort_value}) AS n_{cohort}",
            f"avg({cohort_value}) AS mean_{cohort}",
            # Force zero for constant columns, where merging partial moments can leave rounding error.
            f"stddev_samp({cohort_value}) * int(min({cohort_value}) < max({cohort_value})) AS std_{cohort}",
        ]
    cohorts = history.filter(is_present(value)).groupBy(*by).agg(*map(expr, agg_exprs))
    return cohorts.withColumn("ratio", try_divide("mean_rainy", "mean_dry"))


def two_sample_ttest(cohorts: DataFrame) -> DataFrame:
    """Add Student's pooled-variance ``t`` and two-sided ``p_value`` to ``summarize_cohorts`` output."""
    sum_of_squares = """coalesce((n_rainy - 1) * std_rainy * std_rainy, 0)
                 + coalesce((n_dry - 1) * std_dry * std_dry, 0)"""
    pooled_variance = f"try_divide({sum_of_squares}, n_rainy + n_dry - 2)"
    standard_error = (
        f"sqrt({pooled_variance} * (try_divide(1, n_rainy) + try_divide(1, n_dry)))"
    )
    return (
        cohorts.withColumn(
            "t", expr(f"try_divide(mean_rainy - mean_dry, {standard_error})")
        )
        .withColumn("p_value", student_t_p_value(col("t"), expr("n_rainy + n_dry - 2")))
        .withColumn("p_value", reported_p_value(col("p_value")))
    )


def city_rain_valence_test(history: DataFrame) -> DataFrame:
    """Run a t-test of rainy versus dry valence per city, corrected for multiple comparisons."""
    cohorts = summarize_cohorts(history, value="avg_valence", by=["city"])
    test_results = two_sample_ttest(
        cohorts.filter("std_rainy + std_dry > 0")
    ).selectExpr(
        "city",
        "n_rainy",
        "n_dry",
        "mean_rainy AS valence_rainy",
        "mean_dry AS valence_dry",
        "p_value",
    )
    return with_q_values(materialize(test_results))


def with_q_values(test_results: DataFrame, num_bands: int = 4096) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` over all rows.

    The adjustment needs a global rank and a running minimum in descending p-value order. To avoid
    a single-partition window, equal p-values are grouped and split into ``num_bands`` value ranges.
    Windows are partitioned by band, and only one aggregate per band is carried between bands.
    """
    # The fourth root assigns more bands to small p-values, where real effects are concentrated.
    band = floor(F.pow("p_value", 0.25) * num_bands)
    band_window = Window.partitionBy("band")
    p_value_counts = test_results.groupBy("p_value").count().withColumn("band", band)

    band_sizes = sorted(p_value_counts.groupBy("band").sum("count").collect())
    rank = col("carried") + F.sum("count").over(band_window.orderBy("p_value"))
    num_tests = sum(size for _, size in band_sizes)
    scaled = _with_preceding_band_aggregate(
        p_value_counts, band_sizes, operator.add, 0.0
    ).select("band", "p_value", (col("p_value") * num_tests / rank).alias("scaled"))

    band_minima = sorted(scaled.groupBy("band").min("scaled").collect(), reverse=True)
    q_value = least(
        F.min("scaled").over(band_window.orderBy(desc("p_value"))), "carried"
    )
    adjusted = _with_preceding_band_aggregate(scaled, band_minima, min, 1.0).select(
        "p_value", q_value.alias("q_value")
    )
    return lookup_join(test_results, adjusted, ["p_value"]).select(
        *test_results.columns, "q_value"
    )


def _with_preceding_band_aggregate(
    df: DataFrame,
    band_aggregates: list[Row],
    combine: Callable[[float, float], float],
    initial: float,
) -> DataFrame:
    """Add ``carried``, the cumulative aggregate of all preceding bands in ``band_aggregates`` order."""
    cumulative = accumulate(
        (value for _, value in band_aggregates), combine, initial=initial
    )
    prefix_rows = zip((band for band, _ in band_aggregates), cumulative)
    band_lookup = create_local_dataframe(
        df.sparkSession, prefix_rows, make_struct(band=LONG, carried=DOUBLE)
    )
    return df.join(broadcast(band_lookup), "band")
