"""File-based datasets with an explicit schema and Hive-style ``column=value`` partitions.

Uses Spark's standard directory layout, so other tools can read the data. Assumes a single writer.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, expr, struct
from pyspark.sql.types import StructType

from gloomcast.runtime import cached, create_local_dataframe
from gloomcast.schemas import DATE, STRING, make_struct
from gloomcast.sources.paths import StorePath

Dates = Collection[date | str] | None
PartitionValues = Collection[object] | None
Partition = tuple[str, ...]

_SMALL_DATE_COUNT = 3
# Spark's directory name for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)


JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Gzip is widely supported but not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "10000",
}

PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat(
    "json",
    read_options={"timeZone": "UTC", "mode": "FAILFAST"},
    write_options=JSON_TIMESTAMP_OPTIONS | _GZIP_OPTIONS,
)
TEXT_LINES = FileFormat("text", write_options=_GZIP_OPTIONS)
WHOLE_TEXT_FILES = FileFormat("text", read_options={"wholetext": "true"})


@dataclass(frozen=True)
class Dataset:
    """A file-based table with at most one date partition column.

    The ``dates`` and ``**scope`` arguments are partition filters on the date column and the other
    partition columns respectively, e.g. ``read(days, source=["lastfm"])``. ``None`` means no
    filter. ``sort_by`` lists the SQL expressions used to sort rows within each file.
    """

    path: StorePath
    schema: StructType
    partition_by: tuple[str, ...] = ()
    format: FileFormat = PARQUET
    rebalance: bool = True
    sort_by: tuple[str, ...] = ()

    def unshuffled(self) -> Dataset:
        """Return this dataset with rebalancing disabled, for input already clustered by date."""
        return dataclasses.replace(self, rebalance=False)

    def for_dates(self, dates: Dates) -> Dataset:
        """Return this dataset configured for writing the given dates.

        With only a few dates, each task can write its own file per date, which avoids a shuffle.
        """
        return (
            self.unshuffled()
            if dates is not None and len(dates) <= _SMALL_DATE_COUNT
            else self
        )

    def as_text(self, format: FileFormat) -> Dataset:
        """Return a view of the same files as unparsed text in a ``value`` column."""
        partition_fields = {
            name: self.schema[name].dataType for name in self.partition_by
        }
        return dataclasses.replace(
            self, schema=make_struct(value=STRING, **partition_fields), format=format
        )

    @property
    def date_column(self) -> str:
        return next(
            name for name in self.partition_by if self.schema[name].dataType == DATE
        )

    def partitions(
        self, dates: Dates = None, **scope: PartitionValues
    ) -> dict[Partition, StorePath]:
        """List existing partitions matching the filters; pruned directories are never opened."""
        if dates is not None:
            scope[self.date_column] = dates
        if unknown := scope.keys() - set(self.partition_by):
            raise ValueError(
                f"{self.path} is not partitioned by {', '.join(sorted(unknown))}"
            )
        folders = {(): self.path} if self.path.exists() else {}
        for column in self.partition_by:
            folders = {
                (*parent_values, value): folder
                for parent_values, parent in folders.items()
                for value, folder in _list_partition_folders(
                    parent, column, scope.get(column)
                ).items()
            }
        return folders

    def dates(self, **scope: PartitionValues) -> list[date]:
        """Return the sorted dates of non-empty partitions, using only directory listings."""
        partitions = self.partitions(**scope)
        date_index = self.partition_by.index(self.date_column)
        date_values = {
            key[date_index]
            for key, folder in partitions.items()
            if not folder.is_empty()
        }
        return sorted(map(date.fromisoformat, date_values))

    def read(self, dates: Dates = None, **scope: PartitionValues) -> DataFrame:
        """Read the matching partitions, skipping missing ones. Missing columns are read as null."""
        return self._load(self.partitions(dates, **scope).values())

    def read_folders(
        self, folders: Collection[StorePath], file_filter: Column | None = None
    ) -> DataFrame:
        """Read the given partition directories; ``file_filter`` selects files by ``_metadata``."""
        df = self._load(folders)
        return df.filter(file_filter) if folders and file_filter is not None else df

    def folders_for(self, df: DataFrame) -> int:
        """Count the output partitions that ``df`` would be written to."""
        return df.select(*self.partition_by).distinct().count()

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the entire dataset with ``df`` and return the number of rows written."""
        return self._save(df, "static")["rows"]

    def replace(self, df: DataFrame, recomputed: Collection[Partition] = ()) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written.

        Partitions listed in ``recomputed`` are overwritten even if ``df`` has no rows for them.
        """
        self.recover()
        return self._replace(df, recomputed)

    def replace_and_read(self, df: DataFrame) -> DataFrame:
        """Overwrite the partitions present in ``df`` and read back only those partitions."""
        self.recover()
        written_partitions = self._save(df, "dynamic", track_partitions=True).get(
            "partitions", ()
        )
        keys = {
            tuple(value or _NULL_PARTITION_VALUE for value in key)
            for key in written_partitions
        }
        return self._load(
            folder for key, folder in self.partitions().items() if key in keys
        )

    def upsert(
        self,
        df: DataFrame,
        key_columns: Collection[str],
        dates: Dates = None,
        **scope: PartitionValues,
    ) -> int:
        """Upsert ``df`` on ``key_columns``, replacing matching rows and inserting the rest.

        All rows must match the partition filters, and the key must determine the date. Key
        comparison is null-safe. Only the dates in ``df`` are read and written. Returns the number
        of rows upserted.
        """
        self.recover()
        if not self.partitions(dates, **scope):
            return self.for_dates(dates)._replace(df)
        with cached(df):
            counts_by_date = dict(df.groupBy(self.date_column).count().collect())
            existing = self.read(counts_by_date, **scope).withColumn(
                "_key", struct(*key_columns)
            )
            unchanged = existing.join(
                df.select(struct(*key_columns).alias("_key")), "_key", "left_anti"
            )
            self.rewrite(
                unchanged.unionByName(df, allowMissingColumns=True),
                counts_by_date,
                **scope,
            )
        return sum(counts_by_date.values())

    def rewrite(
        self, df: DataFrame, dates: Dates = None, **scope: PartitionValues
    ) -> None:
        """Overwrite partitions like ``replace`` when ``df`` is derived from those same partitions.

        An interrupted in-place overwrite would lose the data permanently, so it is first staged
        and recorded in a recovery manifest. ``recover`` completes the write from the staged copy.
        """
        stale_partitions = self.partitions(dates, **scope)
        if not stale_partitions:
            self._replace(df)
            return
        staging_dir = (self.path / "_rewrite").new_folder("rows")
        self._copy_at(staging_dir).overwrite(df)
        self._note.write_text(
            json.dumps({"copy": staging_dir.name, "stale": [*stale_partitions]})
        )
        self.recover()
        staging_dir.remove()

    def recover(self) -> None:
        """Complete a pending or interrupted ``rewrite``, if there is one."""
        manifest_json = self._note.read_text() if self._note.exists() else ""
        if manifest_json:
            manifest = json.loads(manifest_json)
            staged = self._copy_at(self.path / "_rewrite" / manifest["copy"])
            self.unshuffled()._replace(
                staged.read(), [tuple(key) for key in manifest["stale"]]
            )
            self._note.write_text("")

    @property
    def _note(self) -> StorePath:
        return self.path / "_rewrite" / "unfinished.json"

    def _copy_at(self, path: StorePath) -> Dataset:
        return dataclasses.replace(self, path=path)

    def _no_rows(self) -> DataFrame:
        return create_local_dataframe(self.path.spark, [], self.schema)

    def _load(self, folders: Iterable[StorePath]) -> DataFrame:
        paths = [str(folder) for folder in folders]
        if not paths:
            return self._no_rows()
        reader = self.path.spark.read.options(
            basePath=str(self.path), **self.format.read_options
        )
        return reader.load(paths, self.format.name, self.schema).selectExpr(
            self.schema.names
        )

    def _replace(self, df: DataFrame, recomputed: Collection[Partition] = ()) -> int:
        scope = {
            name: {key[i] for key in recomputed}
            for i, name in enumerate(self.partition_by)
        }
        existing = self.partitions(**scope) if recomputed else {}
        stale_partitions = {
            key for key in existing.keys() & recomputed if not existing[key].is_empty()
        }
        metrics = self._save(df, "dynamic", track_partitions=bool(stale_partitions))
        for key in stale_partitions - set(metrics.get("partitions", ())):
            # Dynamic overwrite skips partitions with no new rows, so clear them explicitly.
            writer = (
                self._no_rows()
                .write.partitionBy(*self.partition_by)
                .format(self.format.name)
            )
            writer.save(
                str(existing[key]), mode="overwrite", partitionOverwriteMode="static"
            )
        return metrics["rows"]

    def _save(
        self, df: DataFrame, overwrite_mode: str, track_partitions: bool = False
    ) -> dict:
        input_columns = set(df.columns)
        df = df.selectExpr(
            [name for name in self.schema.names if name in input_columns]
        )
        if self.partition_by and self.rebalance:
            # Rebalance to avoid small files and to split skewed dates across tasks.
            df = df.hint("rebalance", *self.partition_by)
        metrics = [count("*").alias("rows")]
        if track_partitions:
            partition_key = struct(
                *[col(name).cast("string") for name in self.partition_by]
            )
            metrics.append(collect_set(partition_key).alias("partitions"))
        observation = Observation()
        df = df.observe(observation, *metrics)
        if self.sort_by:
            # Sort by the partition columns first so that the writer does not add its own sort.
            df = df.sortWithinPartitions(*self.partition_by, *map(expr, self.sort_by))
        writer = df.write.partitionBy(*self.partition_by)
        writer = writer.options(
            partitionOverwriteMode=overwrite_mode, **self.format.write_options
        )
        writer.save(str(self.path), self.format.name, mode="overwrite")
        return observation.get


def _list_partition_folders(
    parent: StorePath, column: str, filter_values: PartitionValues
) -> dict[str, StorePath]:
    prefix = f"{column}="
    folders = {
        unquote(name.removeprefix(prefix)): parent / name
        for name in parent.child_names()
        if name.startswith(prefix)
    }
    if filter_values is None:
        return folders
    return {
        value: folders[value] for value in map(str, filter_values) if value in folders
    }
