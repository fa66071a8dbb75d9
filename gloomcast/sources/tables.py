"""Input tables, each stored as a ``<table>.parquet`` file or folder under a common folder."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from gloomcast import schemas
from gloomcast.runtime import materialize
from gloomcast.sources.paths import StorePath

TABLE_SCHEMAS = {
    "sites": schemas.SITES,
    "country_names": schemas.COUNTRY_NAMES,
    "playlists": schemas.PLAYLISTS,
    "chart_catalogs": schemas.CHART_CATALOGS,
    "song_features": schemas.SONG_FEATURES,
    "catalog_features": schemas.SONG_FEATURES,
    "chart_responses": schemas.CHART_RESPONSES,
    "playlist_pages": schemas.PAGED_RESPONSES,
    "feature_batches": schemas.PAGED_RESPONSES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "bulk_responses": schemas.BULK_RESPONSES,
    "chart_snapshots": schemas.CHART_SNAPSHOTS,
    "weather_snapshots": schemas.WEATHER_SNAPSHOTS,
    "mood_history": schemas.COMBINED,
}


@dataclass(frozen=True)
class Tables:
    """Access a folder's tables by name: ``Tables(spark, folder)["sites"]`` returns a DataFrame."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return StorePath(self.spark, self.path(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(schema.names)
        )

    def land(self, name: str, responses_df: DataFrame, fetch_date: date) -> DataFrame:
        """Append responses to a table, with ids above all existing ones, and return them.

        Responses are materialized once, since evaluating them calls an external service. They are
        partitioned by date unless the existing table is unpartitioned. The id high-water mark is
        saved to a marker file before the write, so the next append need not scan for it.
        """
        folder = StorePath(self.spark, self.path(name))
        marker_file = folder / "_last_response_id"
        last_id = marker_file.read_text() if marker_file.exists() else ""
        if not last_id and not folder.is_empty():
            last_id = self[name].agg(F.max("response_id")).first()[0]
        response_id = monotonically_increasing_id() + int(last_id or 0) + 1
        with_ids_df = responses_df.withColumns(
            {"response_id": response_id, "fetch_date": lit(fetch_date)}
        )
        output_df = materialize(with_ids_df.select(*TABLE_SCHEMAS[name].names))
        marker_file.write_text(
            str(output_df.agg(F.max("response_id")).first()[0] or last_id or 0)
        )

        is_partitioned = next(folder.child_names(), "fetch_date=").startswith(
            "fetch_date="
        )
        output_df.write.parquet(
            str(folder),
            "append",
            partitionBy=["fetch_date"] if is_partitioned else None,
        )
        return output_df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return Tables(spark, folder)[name]
