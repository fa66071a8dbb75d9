"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, pmod, transform, xxhash64

from gloomcast.runtime import create_scratch_folder


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, so later reads can prune columns."""
    spark = df.sparkSession
    path = str(create_scratch_folder(spark, label) / "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, key: str, num_rows: int, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` of ``num_rows`` rows, selected and ordered by hashes of ``key``.

    ``key`` must be unique. Rows are pre-filtered so that each task does not return a full
    ``sample_size`` rows of its own.
    """
    candidates = df.filter(
        pmod(xxhash64(key), lit(max(1, num_rows))) < 1.1 * sample_size + 100
    )
    return candidates.orderBy(F.hash(key), key).limit(sample_size)


def task_count(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return the task count needed to fit ``num_rows`` in memory and keep the cluster busy."""
    return max(
        math.ceil(num_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it repeatedly or inside lambdas."""
    return transform(array(value), body)[0]
