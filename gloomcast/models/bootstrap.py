"""Cluster bootstrap confidence interval for the ratio of rainy to dry means.

Cities in a region share one chart and are not independent, so whole regions are resampled. Each
region is first aggregated to four sums, and regions are hashed into blocks. Each resample's draws
are allocated to blocks multinomially and then sampled within each block. This is equivalent to
sampling with replacement from all regions, but each task only needs its own block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, pmod, xxhash64

from gloomcast.operators.relational import nan_to_null
from gloomcast.runtime import materialize, create_local_dataframe
from gloomcast.schemas import INDEX_COLUMN, STRING, make_struct

_SUMS = {
    "rainy_sum": "sum(IF(is_rainy, value, 0))",
    "rainy_rows": "double(count_if(is_rainy))",
    "dry_sum": "sum(IF(is_rainy, 0, value))",
    "dry_rows": "double(count_if(NOT is_rainy))",
}
_RATIO = """try_divide(
    try_divide(sum(rainy_sum), sum(rainy_rows)), try_divide(sum(dry_sum), sum(dry_rows)))"""

# Caps the length of the block size array sent to every task.
_MAX_BLOCKS = 65_536


def bootstrap_rain_ratio(
    history: DataFrame,
    measures: Sequence[str] = (INDEX_COLUMN, "avg_valence"),
    resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
    regions_per_block: int = 2000,
) -> DataFrame:
    """Return each measure's ``regions`` count, ``ratio`` and interval bounds ``low`` and ``high``.

    The result is deterministic for a given seed, regardless of row order or partitioning.
    """
    region_sums = materialize(
        nan_to_null(history)
        .unpivot(["region", "is_rainy"], list(measures), "measure", "value")
        .where("is_rainy IS NOT NULL AND value IS NOT NULL")
        .groupBy("measure", "region")
        .agg(*[expr(agg_expr).alias(name) for name, agg_expr in _SUMS.items()])
    )
    observed = region_sums.groupBy("measure").agg(
        count("*").alias("regions"), expr(_RATIO).alias("ratio")
    )
    ratios = _resampled_ratios(
        region_sums, measures, resamples, seed, regions_per_block
    )
    tail = (1 - confidence) / 2
    intervals = ratios.groupBy("measure").agg(
        expr(f"percentile_disc({tail}) WITHIN GROUP (ORDER BY ratio) AS low"),
        expr(f"percentile_disc({1 - tail}) WITHIN GROUP (ORDER BY ratio) AS high"),
    )
    return (
        create_local_dataframe(
            history.sparkSession, zip(measures), make_struct(measure=STRING)
        )
        .join(observed, "measure", "left")
        .join(intervals, "measure", "left")
        .selectExpr(
            "measure",
            "coalesce(regions, 0) AS regions",
            "ratio",
            "IF(ratio IS NULL, NULL, low) AS low",
            "IF(ratio IS NULL, NULL, high) AS high",
        )
    )


def _resampled_ratios(
    regions: DataFrame,
    measures: Sequence[str],
    resamples: int,
    seed: int,
    regions_per_block: int,
) -> DataFrame:
    target_blocks = math.ceil(regions.count() / len(measures) / regions_per_block)
    n_blocks = min(max(target_blocks, 1), _MAX_BLOCKS)
    with_block = regions.withColumn("block", pmod(xxhash64("region"), n_blocks))
    block_sizes = {measure: np.zeros(n_blocks, dtype=np.int64) for measure in measures}
    for measure, block_id, size in (
        with_block.groupBy("measure", "block").count().collect()
    ):
        block_sizes[measure][block_id] = size

    def resample(block_pdf: pd.DataFrame) -> pd.DataFrame:
        return _resample_block(block_pdf, block_sizes, resamples, seed)

    schema = "measure string, resample long, " + ", ".join(
        f"{name} double" for name in _SUMS
    )
    return (
        # Blocks are small but CPU-heavy, so base the partition count on blocks, not data size.
        with_block.repartition(n_blocks * len(measures), "measure", "block")
        .groupBy("measure", "block")
        .applyInPandas(resample, schema)
        .groupBy("measure", "resample")
        .agg(expr(_RATIO).alias("ratio"))
    )


def _resample_block(
    regions: pd.DataFrame, block_sizes: dict[str, np.ndarray], resamples: int, seed: int
) -> pd.DataFrame:
    """Compute one block's contribution to the four sums of every resample."""
    measure = regions["measure"].iloc[0]
    block_id = int(regions["block"].iloc[0])
    sums = regions.sort_values("region")[list(_SUMS)].to_numpy()
    rng = np.random.default_rng([seed, block_id, block_id + 1])
    totals = [
        np.bincount(rng.integers(len(sums), size=draws), minlength=len(sums)) @ sums
        for draws in draws_in_block(block_sizes[measure], block_id, resamples, seed)
    ]
    return pd.DataFrame(totals, columns=list(_SUMS)).assign(
        measure=measure, resample=range(resamples)
    )


def draws_in_block(
    block_sizes: np.ndarray, block_id: int, resamples: int, seed: int
) -> np.ndarray:
    """Return the number of draws allocated to one block in each resample.

    Draws are split binomially down a binary tree of block ranges. Each split is seeded by its
    range, so all tasks compute the same splits without coordination.
    """
    low, high = 0, len(block_sizes)
    draws = np.full(resamples, block_sizes.sum())
    while high - low > 1:
        middle = (low + high) // 2
        left_share = block_sizes[low:middle].sum() / max(block_sizes[low:high].sum(), 1)
        left = np.random.default_rng([seed, low, high]).binomial(draws, left_share)
        draws, low, high = (
            (left, low, middle) if block_id < middle else (draws - left, middle, high)
        )
    return draws
