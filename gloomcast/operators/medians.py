"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, percentile, signum

from gloomcast.functions.numeric import clamp
from gloomcast.operators.relational import lookup_join
from gloomcast.runtime import materialize


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, bins_per_unit: int = 1024
) -> DataFrame:
    """Return the ``median`` and ``count`` of ``value_col`` for each group with non-null values.

    Spark's median collects every distinct value of a group in one task. This builds a histogram
    first to find the narrow bins containing the median. Values outside those bins are clamped to
    their bounds, which preserves the median and leaves very few distinct values.
    """
    value = col(value_col)
    histogram = materialize(
        df.filter(value.isNotNull()).groupBy(*keys, value_col).count()
    )
    # A logarithmic scale bounds the number of bins regardless of the value range.
    bin_index = floor(signum(value) * log1p(F.abs(value)) * bins_per_unit)
    bins = histogram.groupBy(*keys, bin_index).agg(
        F.sum("count").alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    group_window = Window.partitionBy(*keys)
    median_bounds = (
        bins.withColumn("reached", F.sum("size").over(group_window.orderBy("low")))
        .withColumn("total", F.sum("size").over(group_window))
        .filter("total BETWEEN 2 * (reached - size) AND 2 * reached")
        .groupBy(*keys)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    median = percentile(clamp(value, col("low"), col("high")), 0.5, col("count"))
    return (
        lookup_join(histogram, median_bounds, keys)
        .groupBy(*keys)
        .agg(median.alias("median"), F.sum("count").alias("count"))
    )
