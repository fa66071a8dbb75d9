"""Date spines and gap filling, so that dates without data appear in the output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    explode,
    inline,
    lit,
    sequence,
    struct,
    transform,
    unix_date,
)


def build_date_spine(
    df: DataFrame, date_col: Column | str = "date", step: int = 1
) -> Column:
    """Return every ``step``-th date from the first to the last in ``df``, as a scalar subquery.

    The result is null if ``df`` is empty.
    """
    epoch_days = sequence(
        unix_date(F.min(date_col)), unix_date(F.max(date_col)), lit(step)
    )
    return df.agg(transform(epoch_days, date_from_unix_date)).scalar()


def site_date_grid(
    sites: DataFrame, date_spine: Column, date_col: str = "date"
) -> DataFrame:
    """Explode each site into one row per date in ``date_spine``, avoiding a join."""
    return sites.withColumn(date_col, explode(date_spine))


def fill_missing_dates(
    df: DataFrame, keys: Sequence[str], date_spine: Column, date_col: str = "date"
) -> DataFrame:
    """Add a row of nulls to each time series for every ``date_spine`` date that it is missing.

    ``df`` must have at most one row per ``keys`` and date, so the spine bounds each group's size.
    """
    value_cols = [name for name in df.columns if name not in (*keys, date_col)]
    grouped = df.groupBy(*keys).agg(
        collect_list(struct(date_col, *value_cols)).alias("held")
    )
    existing_dates = col("held")[date_col]
    arrays_df = grouped.select(
        *keys,
        concat(existing_dates, array_except(date_spine, existing_dates)).alias(
            date_col
        ),
        *[f"held.{name}" for name in value_cols],
    )
    return arrays_df.select(*keys, inline(arrays_zip(date_col, *value_cols)))
