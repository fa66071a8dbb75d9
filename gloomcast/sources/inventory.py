"""File inventory of the lake, built from a distributed listing without opening any files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)

from gloomcast.sources.files import list_files
from gloomcast.sources.lake import Lake
from gloomcast.sources.raw import unescape_name


def list_lake_files(lake: Lake, prefix: str = "") -> DataFrame:
    """List the ``path``, ``layer``, ``dataset``, ``date`` and size of data files under a prefix.

    The dataset is the source or feed if the layer is partitioned by one, otherwise the folder name.
    """
    source = nullif(regexp_extract("path", "/(?:source|feed)=([^/]+)/", 1), lit(""))
    folder = regexp_extract("path", "^(?:[^/=]+/)?([^/=]+)/", 1)
    return list_files(lake.root, prefix).select(
        "path",
        substring_index("path", "/", 1).alias("layer"),
        unescape_name(coalesce(source, folder)).alias("dataset"),
        "date",
        "size_bytes",
    )


def lake_inventory(lake: Lake, prefix: str = "") -> DataFrame:
    """Return the count and total size of data files per layer, dataset and date."""
    return (
        list_lake_files(lake, prefix)
        .groupBy("layer", "dataset", "date")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("path").alias("first_path"),
        )
    )
