"""Streaming sinks that incrementally update stored tables.

Rows may arrive arbitrarily late, so a watermark cannot bound Spark's state store. State is kept in
a partitioned dataset instead. It holds only the latest event per key, and each micro-batch reads
and rewrites only the affected partitions.

Every job processes the available data and then returns. Spark replays interrupted batches, and
all writes here are idempotent, so no data is lost or duplicated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gloomcast.operators.relational import latest_per_key
from gloomcast.runtime import cached, create_local_dataframe
from gloomcast.sources.dataset import Dataset
from gloomcast.sources.lake import Lake
from gloomcast.sources.paths import StorePath

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeduplicationSpec:
    """Deduplication rule: for each ``key``, keep the event with the greatest ``order`` values.

    Ties keep the first event seen. Events are partitioned by the ``partition`` column, which must
    be functionally dependent on the key.
    """

    key: Sequence[str]
    order: Sequence[str]
    partition: str


def get_job_folder(lake: Lake, job_name: str) -> StorePath:
    """Return the folder for a job's checkpoint, state and table, which must be kept together."""
    return lake.root / "streams" / job_name


def process_available_batches(
    stream_df: DataFrame,
    job_folder: StorePath,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``write_batch`` on each unprocessed micro-batch, then stop the query."""
    writer = stream_df.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(job_folder / "checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    logger.info("the stream in %s has caught up", job_folder)


def upsert_latest_events(
    events_df: DataFrame,
    dedup_spec: DeduplicationSpec,
    job_folder: StorePath,
    refresh: Callable[[DataFrame, Collection[str]], object] | None = None,
) -> Dataset:
    """Upsert the latest event per key into the state dataset.

    After each merge, ``refresh`` receives the deduplicated events of the affected partitions and
    their partition values.
    """
    state = Dataset(job_folder / "newest", events_df.schema, (dedup_spec.partition,))

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        state.recover()
        with cached(batch_df):
            partition_rows = (
                batch_df.select(col(dedup_spec.partition).cast("string"))
                .distinct()
                .collect()
            )
            if not (affected_partitions := [value for (value,) in partition_rows]):
                return
            partition_filter = {dedup_spec.partition: affected_partitions}
            existing_df = state.read(**partition_filter).withColumn(
                "_stored", lit(True)
            )
            combined_df = existing_df.unionByName(
                batch_df.withColumn("_stored", lit(False))
            )
            state.rewrite(
                latest_per_key(
                    combined_df, dedup_spec.key, [*dedup_spec.order, "_stored"]
                ),
                **partition_filter,
            )
        if refresh:
            refresh(state.read(**partition_filter), affected_partitions)

    process_available_batches(
        events_df.dropna(subset=dedup_spec.partition), job_folder, merge_batch
    )
    return state


def update_derived_table(
    events_df: DataFrame,
    dedup_spec: DeduplicationSpec,
    transform: Callable[[DataFrame], DataFrame],
    job_folder: StorePath,
) -> Dataset:
    """Apply ``transform`` to the deduplicated events and write an identically partitioned table."""
    schema = transform(
        create_local_dataframe(events_df.sparkSession, [], events_df.schema)
    ).schema
    table = Dataset(job_folder / "table", schema, (dedup_spec.partition,))

    def refresh(latest_df: DataFrame, dates: Collection[str]) -> None:
        table.for_dates(dates).replace(transform(latest_df))

    upsert_latest_events(events_df, dedup_spec, job_folder, refresh)
    return table
