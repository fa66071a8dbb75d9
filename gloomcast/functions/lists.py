"""Expressions for array columns nested in a snapshot. Per-row operations avoid a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    collect_list,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)


def count_non_null(values: Column) -> Column:
    """Count the non-null elements of an array."""
    return array_size(array_compact(values))


def collect_in_order(value: Column, *order_by: str) -> Column:
    """Aggregate a group's non-null values into an array sorted by ``order_by``.

    Use only for groups that form one record, such as a chart's tracks or a forecast's days.
    """
    keyed_value = when(value.isNotNull(), struct(*order_by, value.alias("value")))
    return sort_array(collect_list(keyed_value))["value"]


def sample_positions(values: Column, sample_size: int, seed: Column) -> Column:
    """Sample up to ``sample_size`` array positions, without replacement and in random order.

    Positions are sorted by a hash of ``seed`` and the position, so the same seed reproduces the
    sample and different seeds give independent samples.
    """
    hashed_positions = transform(
        values,
        lambda _, pos: struct(xxhash64(seed, pos).alias("ticket"), pos.alias("pos")),
    )
    return F.slice(sort_array(hashed_positions), 1, sample_size)["pos"]
