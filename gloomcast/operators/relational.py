"""General-purpose DataFrame operators that tolerate key skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

BUCKET_COLUMNS = ("rank", "bucket", "is_other")
OTHER_BUCKET = "Other"

# Shards are hash-partitioned across tasks, so each task needs several to balance the load.
_SHARDS_PER_TASK = 4


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column so that aggregates skip it."""
    return df.replace(float("nan"), None)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates in sorted order. The date range bounds the result size."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def max_date(df: DataFrame, column: str) -> date | None:
    """Return the latest date in a column, or ``None`` if there are no rows."""
    return df.agg(F.max(column)).first()[0]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in a ``rank`` column.

    Spark also applies the limit in each map task, so at most ``n`` rows per group and task are
    shuffled, regardless of group size.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to ``order_by``."""
    descending_order = [desc(column) for column in order_by]
    return top_n_per_group(df, keys, descending_order, 1, rank="_age").drop("_age")


def latest_per_partition_key(
    df: DataFrame,
    partition_cols: Sequence[str],
    key: str,
    order_by: Sequence[Column | str],
    num_partitions: int,
) -> DataFrame:
    """Keep the latest row per output partition and key, limiting each partition to a few tasks.

    This lets the write reuse the deduplication shuffle. The fewer output partitions there are
    (``num_partitions``), the more tasks each is spread across.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = pmod(
        xxhash64(key),
        lit(math.ceil(_SHARDS_PER_TASK * num_tasks / max(num_partitions, 1))),
    )
    sharded = df.withColumn("_share", shard).repartition(*partition_cols, "_share")
    return latest_per_key(sharded, [*partition_cols, "_share", key], order_by).drop(
        "_share"
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a fact table with skewed keys to a lookup table.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits hot keys across
    tasks. Skew join handling requires both sides to be shuffled for the join itself, so it does not
    apply if one reuses an upstream aggregate's partitioning. A dummy join key prevents that reuse:
    it is always 0, regardless of the key types, but the optimizer cannot constant-fold it.
    """
    dummy_key = F.hash(*join_keys).bitwiseAND(0)
    facts = facts.withColumn("_zero", dummy_key)
    lookup = lookup.withColumn("_zero", dummy_key)
    return facts.join(lookup, [*join_keys, "_zero"], how).drop("_zero")


def top_keys(
    df: DataFrame, key: str, metric: Column, n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` keys by aggregate ``metric``, with their ``rank``.

    Ties are broken by ascending key. If ``group_cols`` is given, keys are ranked within each group.
    """
    scores = df.groupBy(*group_cols, key).agg((-metric).alias("_order"))
    if group_cols:
        return top_n_per_group(scores, group_cols, ["_order", key], n).drop("_order")
    top_scores = scores.orderBy("_order", key).limit(n)
    sorted_keys = top_scores.agg(
        sort_array(collect_list(struct("_order", key)))[key].alias("keys")
    )
    ranked = sorted_keys.select(posexplode("keys").alias("rank", key))
    return broadcast(ranked.withColumn("rank", col("rank") + 1))


def top_n_with_other(
    df: DataFrame, key: str, metric: Column, n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, ``bucket`` and ``is_other`` columns, dropping rows with a null key.

    The top ``n`` keys each get a bucket, and the rest share "Other" at rank ``n + 1``. Grouping
    by the three columns then aggregates that bucket from its rows, not from per-key aggregates.
    """
    df = df.filter(col(key).isNotNull())
    ranked = df.join(
        top_keys(df, key, metric, n, group_cols), [*group_cols, key], "left"
    )
    is_other = col("rank").isNull()
    return ranked.withColumns(
        {
            "bucket": when(is_other, OTHER_BUCKET).otherwise(col(key)),
            "is_other": is_other,
            "rank": coalesce("rank", lit(n + 1)),
        }
    )
