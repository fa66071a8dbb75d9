"""Orchestrate the daily pipeline from ingestion to publishing, on demand or on a schedule."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from gloomcast.operators.charts import filter_by_source
from gloomcast.operators.weather import get_observed_weather
from gloomcast.plans import formatting, ingest
from gloomcast.plans.combine import combine_formatted
from gloomcast.plans.lease import exclusive_run
from gloomcast.plans.publish import publish_dates
from gloomcast.plans.upkeep import replicate_partitions
from gloomcast.runtime import run_concurrently
from gloomcast.schemas import LISTENER_SOURCE, PLAYLIST_SOURCE
from gloomcast.sources.lake import Lake
from gloomcast.sources.paths import StorePath
from gloomcast.sources.raw import scan_raw_weather
from gloomcast.sources.tables import Tables

logger = logging.getLogger(__name__)

STAGES = (
    "ingest_charts",
    "ingest_weather",
    "format_tracks",
    "format_weather",
    "combine",
    "publish",
)

Stage = Callable[[], int]
StageRunner = Callable[[Stage], None]


@dataclass(frozen=True)
class DayRun:
    """Pipeline stages for one date. Each overwrites its own output and returns the row count."""

    lake: Lake
    tables: Tables
    day: date
    source: str
    neutral: bool = False

    def __post_init__(self) -> None:
        if self.source not in (LISTENER_SOURCE, PLAYLIST_SOURCE):
            raise ValueError(f"unknown music source {self.source!r}")

    def prepare(self, run_stage: StageRunner) -> None:
        """Ingest and format the music and weather data in two concurrent branches."""
        music_stages = [self.ingest_charts, self.format_tracks]
        weather_stages = [self.ingest_weather, self.format_weather]
        if self.source == LISTENER_SOURCE:
            # Listener charts are tagged with the day's raw weather, so ingest the weather first.
            run_stage(weather_stages.pop(0))
        run_concurrently(
            self.lake.spark,
            _chain_stages(run_stage, music_stages),
            _chain_stages(run_stage, weather_stages),
        )

    def finish(self, run_stage: StageRunner) -> None:
        """Combine and publish the output of ``prepare``."""
        run_stage(self.combine)
        run_stage(self.publish)

    def ingest_weather(self) -> int:
        inputs = self.tables["weather_responses"], self.tables["sites"]
        return ingest.ingest_weather(self.lake, *inputs, [self.day]).snapshots

    def ingest_charts(self) -> int:
        lake = self.lake
        tables = self.tables
        dates = [self.day]
        if self.source == PLAYLIST_SOURCE:
            inputs = tables["playlist_pages"], tables["feature_batches"]
            return ingest.ingest_playlist_charts(lake, *inputs, dates).snapshots
        inputs = tables["chart_responses"], tables["sites"], tables["song_features"]
        weather = get_observed_weather(scan_raw_weather(lake, dates))
        return ingest.ingest_listener_charts(lake, *inputs, weather, dates).snapshots

    def format_weather(self) -> int:
        return formatting.format_weather(self.lake, [self.day])

    def format_tracks(self) -> int:
        job = (
            formatting.format_tracks_neutral
            if self.neutral
            else formatting.format_tracks
        )
        return job(self.lake, [self.source], [self.day])

    def combine(self) -> int:
        return combine_formatted(
            self.lake, [self.source], [self.day], self.neutral
        ).rows_written

    def publish(self) -> int:
        """Publish the day's scores, or delete this source's documents if its partition was emptied."""
        lake = self.lake
        dates = [self.day]
        sources = [self.source]
        layer = lake.neutral_combined if self.neutral else lake.combined
        partition_paths = layer.partitions(dates, source=sources).values()
        if all(path.is_empty() for path in partition_paths):
            if (
                not partition_paths
                or filter_by_source(lake.serving.read(dates), sources).isEmpty()
            ):
                return 0
        return publish_dates(lake, layer.read(dates, source=sources), dates)


def _chain_stages(run_stage: StageRunner, stages: list[Stage]) -> Callable[[], None]:
    def run_branch() -> None:
        for stage in stages:
            run_stage(stage)

    return run_branch


def _run_once(stage: Stage) -> None:
    stage()


@dataclass
class _ResumableRunner:
    """Skip stages that have a completion marker, and write one only after a stage succeeds.

    A stage that writes no rows may have run before its input arrived, so no marker is written for
    it or for any later stage.
    """

    marks: StorePath
    retries: int
    delay: timedelta
    lacks_input: bool = False

    def __call__(self, stage: Stage) -> None:
        marker = self.marks / f"{stage.__name__}.done"
        if marker.exists():
            return
        if not self._with_retries(stage):
            self.lacks_input = True
        if not self.lacks_input:
            marker.write_text("")

    def _with_retries(self, stage: Stage) -> int:
        for _ in range(self.retries):
            try:
                return stage()
            except Exception:
                logger.exception(
                    "%s failed; retrying in %s", stage.__name__, self.delay
                )
                time.sleep(self.delay.total_seconds())
        return stage()


def run_daily_pipeline(
    lake: Lake,
    tables: Tables,
    day: date,
    source: str = LISTENER_SOURCE,
    replica: Lake | None = None,
    neutral: bool = False,
) -> None:
    """Run all stages for one date, then copy its partitions to ``replica``. Errors propagate."""
    pipeline = DayRun(lake, tables, day, source, neutral)
    pipeline.prepare(_run_once)
    pipeline.finish(_run_once)
    if replica is not None:
        replicate_partitions(lake, replica, [day])


def run_scheduled_pipeline(
    lake: Lake,
    tables: Tables,
    dates: Iterable[date],
    source: str = PLAYLIST_SOURCE,
    retries: int = 2,
    retry_delay: timedelta = timedelta(minutes=5),
    stop_after_formatting: bool = False,
) -> None:
    """Run the pending stages for each date in order. This is the entry point for schedulers.

    Only one scheduled run can be active per lake. After an interruption or failure, a rerun
    resumes from the first incomplete stage.
    """
    with exclusive_run(lake.root / "runs" / "leases"):
        for day in dates:
            pipeline = DayRun(lake, tables, day, source)
            runner = _ResumableRunner(
                lake.root / "runs" / source / day, retries, retry_delay
            )
            pipeline.prepare(runner)
            if not stop_after_formatting:
                pipeline.finish(runner)
