"""Read and write search engine bulk NDJSON: each action line is followed by a document line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    from_json,
    get,
    lit,
    split,
    struct,
    to_json,
)

from gloomcast.sources.lake import Lake

DEFAULT_INDEX = "city_days"

# Quotes inside JSON strings are always escaped, so this only matches the start of an action.
_ACTION_PREFIX = '{"index":{'


def _folder(lake: Lake, export_name: str) -> str:
    return str(lake.root / "exports" / export_name)


def bulk_lines(index: str) -> Column:
    """Build the action and document lines that index a row's ``doc`` under its ``doc_id``."""
    metadata = struct(lit(index).alias("_index"), col("doc_id").alias("_id"))
    return concat_ws("\n", to_json(struct(metadata.alias("index"))), "doc")


def export_bulk_ndjson(
    lake: Lake,
    documents: DataFrame,
    export_name: str,
    index: str = DEFAULT_INDEX,
    documents_per_file: int = 100_000,
) -> int:
    """Overwrite ``exports/<export_name>`` with ``documents`` and return the document count.

    Each action and its document are written as one record, so they are never split across files.
    """
    observation = Observation()
    writer = (
        documents.select(bulk_lines(index))
        .observe(observation, count("*").alias("pairs"))
        .write
    )
    writer.save(
        _folder(lake, export_name),
        "text",
        "overwrite",
        maxRecordsPerFile=documents_per_file,
    )
    return observation.get["pairs"]


def read_bulk_ndjson(lake: Lake, export_name: str) -> DataFrame:
    """Read an export as one row per ``action``/``doc`` pair, with its document ID and index name.

    The action prefix is the record delimiter, so files are splittable like any other text file.
    """
    records = lake.spark.read.text(_folder(lake, export_name), lineSep=_ACTION_PREFIX)
    lines = records.filter("value <> ''").select(split("value", "\n").alias("lines"))
    pairs = lines.select(
        concat(lit(_ACTION_PREFIX), get("lines", 0)).alias("action"),
        get("lines", 1).alias("doc"),
    )
    action = from_json("action", "index struct<_id: string, _index: string>")
    return pairs.withColumn("target", action["index"]).selectExpr(
        "target._id AS doc_id", "target._index AS index_name", "action", "doc"
    )
