"""Lake maintenance jobs: replication, snapshot compaction and response validation."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Set
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    format_string,
    lit,
    regexp_extract,
    substring_index,
)

from gloomcast.operators.charts import landing_history, latest_charts
from gloomcast.operators.relational import nan_to_null, union_by_name
from gloomcast.runtime import materialize, run_concurrently
from gloomcast.sources import files, payloads, raw
from gloomcast.sources.dataset import TEXT_LINES, Dataset, Dates
from gloomcast.sources.lake import Lake
from gloomcast.sources.paths import StorePath

logger = logging.getLogger(__name__)


class StaleReplicaError(RuntimeError):
    """Raised when a replica contains files that a rerun has since replaced at the source."""


def replicate_partitions(source: Lake, target: Lake, dates: Dates = None) -> int:
    """Replicate the raw, formatted and combined layers for ``dates``; return the record count.

    Each source partition overwrites the target's, even if it was emptied. Partitions that exist
    only in the target are unchanged. Swap the lakes to restore from a replica. Files written by
    collectors are copied byte for byte to the same path and are not counted.

    Partitions missing from the target are copied file by file, without decoding records. Existing
    ones go through Spark's writer, which keeps the old data until the new data is fully written.
    """
    raw_pairs = (source.raw_charts, target.raw_charts), (
        source.raw_weather,
        target.raw_weather,
    )
    derived_pairs = tuple(
        zip(source.derived_layers, target.derived_layers, strict=True)
    )
    missing_paths = {
        path
        for pair in raw_pairs + derived_pairs
        for path in _find_missing_partition_paths(*pair, dates)
    }
    copy_jobs = [
        partial(_copy_json_lines, *pair, dates, missing_paths) for pair in raw_pairs
    ]
    copy_jobs += [
        partial(_copy_partitions, *pair, dates, missing_paths) for pair in derived_pairs
    ]
    rewritten_count = sum(run_concurrently(source.spark, *copy_jobs))

    file_name = substring_index("path", "/", -1)
    is_collector_file = col("path").startswith("raw/") & ~raw.written_by_spark(
        file_name
    )
    collector_files = files.list_files(source.root, "raw/", dates).filter(
        is_collector_file
    )
    part_files = files.list_folders(source.root, missing_paths).filter(
        ~is_collector_file & (col("size_bytes") > 0)
    )
    copy_stats = files.copy_files(
        collector_files.union(part_files),
        source.root,
        target.root,
        counted=~is_collector_file,
    )
    record_count = rewritten_count + copy_stats.records
    logger.info(
        "copied %d records to %s, %d files as they are",
        record_count,
        target.root,
        copy_stats.files,
    )
    return record_count


def _find_missing_partition_paths(
    source: Dataset, replica: Dataset, dates: Dates
) -> list[StorePath]:
    """Return paths of partitions missing from the replica whose files all support record counts."""
    if not (partitions := source.partitions(dates)):
        return []
    replica.recover()
    replica_partitions = replica.partitions(dates)
    return [
        path
        for key, path in partitions.items()
        if key not in replica_partitions or replica_partitions[key].is_empty()
        if all(name.endswith(files.COUNTABLE) for name in path.child_names())
    ]


def _copy_partitions(
    source: Dataset,
    replica: Dataset,
    dates: Dates,
    skip_paths: Set[StorePath],
    predicate: Column | None = None,
) -> int:
    if not (partitions := source.partitions(dates)):
        return 0
    to_copy = {key: path for key, path in partitions.items() if path not in skip_paths}
    return replica.unshuffled().replace(
        source.read_folders(to_copy.values(), predicate), to_copy
    )


def _copy_json_lines(
    source: Dataset, replica: Dataset, dates: Dates, skip_paths: Set[StorePath]
) -> int:
    """Copy JSON Lines as plain text, which is lossless and avoids parsing."""
    is_spark_file = raw.written_by_spark(col("_metadata.file_name"))
    return _copy_partitions(
        source.as_text(TEXT_LINES),
        replica.as_text(TEXT_LINES),
        dates,
        skip_paths,
        is_spark_file,
    )


def sync_files(source: Lake, target: Lake, dates: Dates = None) -> int:
    """Copy the data files for ``dates``, preserving names and bytes; return the number copied.

    Files already in the target are skipped, and nothing is deleted. Swap the lakes to restore from
    a replica. A partition rewritten since the last sync has new file names, so copying it would
    duplicate its rows. Such partitions are skipped and raise ``StaleReplicaError`` once everything
    else is copied; use ``replicate_partitions`` to overwrite them.
    """
    folder = regexp_extract("path", "^(.*)/", 1).alias("folder")
    source_files, target_files = (
        materialize(files.list_files(lake.root, dates=dates).select("path", folder))
        for lake in (source, target)
    )
    stale_files = target_files.join(source_files, "path", "left_anti")
    stale_files = stale_files.filter(
        raw.written_by_spark(substring_index("path", "/", -1))
    )
    stale_folders = (
        stale_files.select("folder")
        .distinct()
        .join(source_files, "folder", "left_semi")
    )
    stale_folders = materialize(stale_folders)
    files_to_copy = source_files.join(stale_folders, "folder", "left_anti")
    copied_count = files.copy_files(files_to_copy, source.root, target.root).files
    logger.info("copied %d files to %s", copied_count, target.root)
    if example := stale_folders.first():
        raise StaleReplicaError(
            f"{stale_folders.count()} folders hold older files and were not copied, "
            f"such as {target.root / example.folder}; replicate the layers, or sync to a new root"
        )
    return copied_count


def archive_responses(lake: Lake, responses: DataFrame, dataset: str) -> int:
    """Write each payload verbatim to ``raw/<dataset>/<date>/<id>.json``; return the new file count.

    These files are not snapshots, so use a lake that the formatting jobs do not read.
    """
    path_parts = lit(dataset), col("fetch_date").cast("string"), "response_id"
    file_columns = {
        "path": format_string("raw/%s/%s/%d.json", *path_parts),
        "content": col("payload"),
    }
    deduplicated = payloads.deduplicate_responses(responses.dropna(subset="payload"))
    return files.write_files(deduplicated.withColumns(file_columns), lake.root)


def count_records(lake: Lake) -> DataFrame:
    """Count records and distinct locations per layer, dataset and date, to reconcile a replica."""
    chart_exprs = ("source AS dataset", "fetch_date AS date", "region AS place")
    weather_exprs = ("'weather' AS dataset", "fetch_date AS date", "city AS place")
    score_exprs = ("source AS dataset", "date", "city AS place")
    records = [
        lake.raw_charts.read().selectExpr("'raw' AS layer", *chart_exprs),
        lake.raw_weather.read().selectExpr("'raw' AS layer", *weather_exprs),
        lake.tracks.read().selectExpr("'formatted' AS layer", *chart_exprs),
        lake.weather.read().selectExpr("'formatted' AS layer", *weather_exprs),
        lake.combined.read().selectExpr("'combined' AS layer", *score_exprs),
    ]
    return (
        union_by_name(records)
        .groupBy("layer", "dataset", "date")
        .agg(
            count("*").alias("record_count"),
            count_distinct("place").alias("place_count"),
        )
    )


def compact_chart_snapshots(lake: Lake, snapshots: DataFrame) -> DataFrame:
    """Write only the latest snapshot of each chart and return a summary of those it superseded."""
    logger.info(
        "kept %d snapshots", lake.compacted_charts.replace(latest_charts(snapshots))
    )
    return landing_history(snapshots, lake.compacted_charts.read())


def quarantine_invalid_responses(
    lake: Lake, feeds: Mapping[payloads.Feed, DataFrame]
) -> DataFrame:
    """Store each response unchanged as ``accepted`` or ``quarantine``; return the quarantined rows."""
    results = []
    for feed, responses in feeds.items():
        deduplicated = payloads.deduplicate_responses(feed.select(responses))
        results.append(
            payloads.select_validation_results(
                payloads.validate_responses(deduplicated, feed), feed
            )
        )
    verdict = expr("IF(reason IS NULL, 'accepted', 'quarantine')")
    response_count = lake.screened.overwrite(
        union_by_name(results).withColumn("verdict", verdict)
    )
    logger.info("screened %d responses", response_count)
    return lake.screened.read(verdict=["quarantine"])


def union_history(layers: Mapping[str, Dataset], dates: Dates = None) -> DataFrame:
    """Union several combined layers for ``dates``, tagging each row with its layer's ``origin``."""
    return union_by_name(
        nan_to_null(layer.read(dates)).select(lit(origin).alias("origin"), "*")
        for origin, layer in layers.items()
    )
