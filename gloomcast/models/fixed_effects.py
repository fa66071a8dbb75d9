"""Estimate the effect of rain on valence with city and date fixed effects.

City effects are absorbed by demeaning within each city. This leaves an OLS regression on rain and
one dummy per date, whose cross-products are accumulated per city in each task. The matrix size
depends only on the number of dates, so it is solved directly, even for an unbalanced panel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, struct

from gloomcast.functions.numeric import is_present
from gloomcast.runtime import create_local_dataframe
from gloomcast.schemas import DOUBLE, LONG, make_struct

_RESULT = make_struct(n=LONG, cities=LONG, dates=LONG, rain_effect=DOUBLE, rmse=DOUBLE)
_CITIES_PER_BATCH = 1024
_TOLERANCE = 1e-10


def rain_effect_two_way(history: DataFrame, outcome: str = "avg_valence") -> DataFrame:
    """Fit the model and return one row with the panel size, ``rain_effect`` and residual ``rmse``.

    The effect is null if rain is collinear with the city and date fixed effects.
    """
    panel = history.filter(
        is_present(outcome) & F.col("is_rainy").isNotNull()
    ).selectExpr(
        "city",
        "unix_date(date) AS day",
        "double(is_rainy) AS rain",
        f"{outcome} AS outcome",
    )
    rows_per_day = dict(panel.groupBy("day").count().collect())
    if not rows_per_day:
        return create_local_dataframe(
            history.sparkSession, [(0, 0, 0, None, None)], _RESULT
        )
    days = np.array(sorted(rows_per_day))
    n = sum(rows_per_day.values())
    gram, n_cities = _cross_products(panel, days)

    date_gram = gram[:-2, :-2]
    cross = gram[:-2, -2:]
    value_gram = gram[-2:, -2:]
    (rain_ss, rain_outcome), (_, rss) = (
        value_gram - cross.T @ _pseudo_inverse(date_gram) @ cross
    )
    effect = None
    if rain_ss > _TOLERANCE * max(value_gram[0, 0], 1.0):
        effect = float(rain_outcome / rain_ss)
        rss -= effect * rain_outcome
    rmse = float(np.sqrt(max(rss, 0.0) / n))
    return create_local_dataframe(
        history.sparkSession, [(n, n_cities, len(days), effect, rmse)], _RESULT
    )


def _pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
    """Return the pseudo-inverse of the date dummies' Gram matrix.

    The matrix is always singular because date effects are identified only up to a constant.
    """
    return np.linalg.pinv(matrix, rcond=1e-12, hermitian=True)


def _cross_products(panel: DataFrame, days: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the Gram matrix of demeaned date dummies, rain and outcome, plus the city count."""
    series = panel.groupBy("city").agg(collect_list(struct("day", "rain", "outcome")))
    partial_sums = series.drop("city").mapInArrow(
        partial(_sum_over_cities, days=days), "cities long, cells array<double>"
    )
    totals = (
        partial_sums.select("cities", posexplode("cells").alias("cell", "value"))
        .groupBy("cell")
        .agg(F.sum("value").alias("value"), F.sum("cities").alias("cities"))
        .toArrow()
        .sort_by("cell")
    )
    size = len(days) + 2
    upper_indices = np.triu_indices(size)
    gram = np.zeros((size, size))
    gram[upper_indices] = gram.T[upper_indices] = totals["value"].to_numpy()
    return gram, totals["cities"][0].as_py()


def _sum_over_cities(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum cross-products over a partition's cities and yield the city count and upper triangle."""
    size = len(days) + 2
    gram, n_cities = np.zeros((size, size)), 0
    for batch in batches:
        n_cities += batch.num_rows
        for start in range(0, batch.num_rows, _CITIES_PER_BATCH):
            _accumulate_cross_products(
                gram, batch.column(0).slice(start, _CITIES_PER_BATCH), days
            )
    yield pa.record_batch(
        {"cities": [n_cities], "cells": [gram[np.triu_indices(size)]]}
    )


def _accumulate_cross_products(
    gram: np.ndarray, series: pa.ListArray, days: np.ndarray
) -> None:
    lengths = series.value_lengths().to_numpy()
    city_idx = np.repeat(np.arange(len(lengths)), lengths)
    day, *columns = (field.to_numpy() for field in series.flatten().flatten())
    day_idx = np.searchsorted(days, day)
    demeaned = np.array(
        [col - (np.bincount(city_idx, col) / lengths)[city_idx] for col in columns]
    )

    observed = np.zeros((len(lengths), len(days)))
    observed[city_idx, day_idx] = 1.0
    gram[:-2, :-2] += np.diag(observed.sum(axis=0)) - (observed.T / lengths) @ observed
    gram[:-2, -2:] += np.array(
        [np.bincount(day_idx, row, len(days)) for row in demeaned]
    ).T
    gram[-2:, -2:] += demeaned @ demeaned.T
