"""Streaming file sources for lake datasets and input tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gloomcast.runtime import create_scratch_folder
from gloomcast.sources import raw
from gloomcast.sources.dataset import WHOLE_TEXT_FILES, Dataset, FileFormat
from gloomcast.sources.lake import Lake
from gloomcast.sources.paths import StorePath
from gloomcast.sources.tables import TABLE_SCHEMAS, Tables

FILES_PER_BATCH = 10_000

# Small row groups let a single-file micro-batch be read in parallel across all cores.
_ROW_GROUP_BYTES = 4 * 2**20


def read_dataset_stream(
    dataset: Dataset, files_per_batch: int = FILES_PER_BATCH, skip_missing: bool = False
) -> DataFrame:
    """Stream rows from each file added to a dataset. In-place file changes are not detected.

    A file deleted before it is read fails the stream, unless ``skip_missing`` is set.
    """
    reader = _build_stream_reader(
        dataset.path.spark, dataset.format, files_per_batch
    ).schema(dataset.schema)
    reader = reader.option("ignoreMissingFiles", skip_missing)
    if not dataset.partition_by:
        return reader.load(str(dataset.path))
    dataset.path.ensure_folder()
    partition_glob = dataset.path / f"{dataset.partition_by[0]}=*"
    return reader.load(str(partition_glob), basePath=str(dataset.path))


def read_raw_streams(
    lake: Lake, files_per_batch: int = FILES_PER_BATCH
) -> tuple[DataFrame, DataFrame]:
    """Return the chart and weather snapshot streams, covering both raw layer layouts."""

    def read_both_layouts(
        dataset: Dataset, source_pattern: str, parse_documents: Callable
    ) -> DataFrame:
        document_glob = lake.root / "raw" / source_pattern / "????-??-??" / "*.json"
        documents_df = _build_stream_reader(
            lake.spark, WHOLE_TEXT_FILES, files_per_batch
        ).load(str(document_glob))
        partitioned_df = raw.in_partitions(
            dataset, lambda source: read_dataset_stream(source, files_per_batch)
        )
        return partitioned_df.unionByName(parse_documents(documents_df, dataset.schema))

    return (
        read_both_layouts(lake.raw_charts, "*", raw.charts_in_documents),
        read_both_layouts(lake.raw_weather, raw.WEATHER, raw.weather_in_documents),
    )


def compute_files_per_batch(num_files: int, num_batches: int) -> int:
    """Return the batch size that splits ``num_files`` into about ``num_batches`` micro-batches."""
    return min(max(1, math.ceil(num_files / num_batches)), FILES_PER_BATCH)


def replay(tables: Tables, name: str, num_batches: int = 3) -> DataFrame:
    """Replay an input table in about ``num_batches`` micro-batches to rebuild downstream tables.

    A table with enough files is streamed in place; otherwise it is first split into more files.
    """
    df = tables[name]
    folder = StorePath(tables.spark, tables.path(name))
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        folder = create_scratch_folder(tables.spark, "replay") / name
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(str(folder))
        num_files = len(list(folder.child_names()))
    return read_dataset_stream(
        Dataset(folder, TABLE_SCHEMAS[name]),
        compute_files_per_batch(num_files, num_batches),
    )


def _build_stream_reader(
    spark: SparkSession, file_format: FileFormat, files_per_batch: int
) -> DataStreamReader:
    reader = spark.readStream.format(file_format.name).options(
        **file_format.read_options
    )
    # By default Spark skips files more than a week older than the newest one it has seen.
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
