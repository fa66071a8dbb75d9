"""Dataset layout under the data lake root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gloomcast import schemas
from gloomcast.runtime import create_scratch_folder
from gloomcast.sources.dataset import JSON_LINES, PARQUET, WHOLE_TEXT_FILES, Dataset
from gloomcast.sources.paths import StorePath


class Lake:
    """The raw, formatted and combined layers and their derived datasets, under one root URI.

    If no root is given, the lake uses a scratch folder for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            StorePath(spark, str(root))
            if root
            else create_scratch_folder(spark, "lake")
        )

        def make_dataset(folder, schema, *partition_by, file_format=PARQUET):
            return Dataset(self.root / folder, schema, partition_by, file_format)

        chart_partition_cols = "source", "fetch_date"
        self.raw_charts = make_dataset(
            "raw/charts",
            schemas.RAW_CHARTS,
            *chart_partition_cols,
            file_format=JSON_LINES,
        )
        self.raw_weather = make_dataset(
            "raw/weather",
            schemas.WEATHER_SNAPSHOTS,
            "fetch_date",
            file_format=JSON_LINES,
        )
        self.tracks = make_dataset(
            "formatted/tracks", schemas.TRACKS, *chart_partition_cols
        )
        self.weather = make_dataset(
            "formatted/weather", schemas.WEATHER_DAYS, "fetch_date"
        )
        self.combined = make_dataset("combined", schemas.COMBINED, "source", "date")
        self.serving = make_dataset("serving", schemas.SERVING, "date")

        self.neutral_tracks = make_dataset(
            "formatted_neutral/tracks", schemas.NEUTRAL_TRACKS, *chart_partition_cols
        )
        self.neutral_combined = make_dataset(
            "combined_neutral", schemas.COMBINED, "source", "date"
        )

        self.catalogs = make_dataset(
            "catalogs",
            schemas.CHART_CATALOGS,
            "week_start",
            file_format=WHOLE_TEXT_FILES,
        )
        self.compacted_charts = make_dataset(
            "compacted/charts", schemas.RAW_CHARTS, *chart_partition_cols
        )
        self.quarantine = make_dataset(
            "quarantine", schemas.QUARANTINE, "feed", "fetch_date"
        )
        self.screened = make_dataset(
            "screened", schemas.VALIDATED_RESPONSES, "verdict", "feed", "fetch_date"
        )

    @property
    def derived_layers(self) -> tuple[Dataset, ...]:
        """The formatted and combined datasets for both cleaning policies."""
        return (
            self.tracks,
            self.neutral_tracks,
            self.weather,
            self.combined,
            self.neutral_combined,
        )

    def save_report(self, name: str, df: DataFrame) -> Dataset:
        """Write a report under ``reports/``, overwriting any previous version."""
        report = Dataset(self.root / "reports" / name, df.schema)
        report.overwrite(df)
        return report
