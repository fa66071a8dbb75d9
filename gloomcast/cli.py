"""Command-line interface: ``python -m gloomcast <command> --help``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from gloomcast.functions.dates import (
    InvalidDateRangeError,
    date_range,
    date_range_filter,
)
from gloomcast.operators.bulk_results import bulk_result_summary
from gloomcast.operators.dashboard import dashboard_filter, gloomiest_days
from gloomcast.operators.documents import published_documents
from gloomcast.plans import backfill, fetch, publish, reports, runs, upkeep
from gloomcast.plans.lease import RunInProgress
from gloomcast.plans.refresh import refresh_changed_dates
from gloomcast.queries.registry import all_queries
from gloomcast.runtime import build_session
from gloomcast.schemas import LISTENER_SOURCE, PLAYLIST_SOURCE
from gloomcast.sources.bulk_files import DEFAULT_INDEX
from gloomcast.sources.http import HttpClient
from gloomcast.sources.inventory import list_lake_files, lake_inventory
from gloomcast.sources.lake import Lake
from gloomcast.sources.providers import Credentials, Providers
from gloomcast.sources.raw import scan_raw_charts, scan_raw_weather
from gloomcast.sources.search_index import SearchIndex
from gloomcast.sources.tables import Tables
from gloomcast.streaming.feeds import read_raw_streams
from gloomcast.streaming.layers import incremental_refresh

_OPTIONS = {
    "--tables": dict(required=True, help="folder of the input tables"),
    "--lake": dict(required=True, help="root of the lake"),
    "--source": dict(
        choices=[LISTENER_SOURCE, PLAYLIST_SOURCE], default=LISTENER_SOURCE
    ),
    "--date": dict(type=date.fromisoformat, help="by default today, in UTC"),
    "--start": dict(type=date.fromisoformat, help="first date, included"),
    "--end": dict(type=date.fromisoformat, help="last date, included"),
    "--replica": dict(help="root of a second store to copy the date to"),
    "--neutral": dict(
        action="store_true", help="clean and label under the neutral policy"
    ),
    "--city": dict(
        action="append", dest="cities", help="only this city; may be repeated"
    ),
    "--index": dict(default=DEFAULT_INDEX, help="name of the search index"),
    "--host": dict(required=True, help="address of the search engine"),
    "--afresh": dict(
        action="store_true", help="drop the search index before loading it"
    ),
    "--connections": dict(
        type=int, default=HttpClient.connections, help="tasks calling at once"
    ),
    "--prefix": dict(default="", help="only files whose path starts with this"),
    "--output": dict(
        help="a new folder for the result as Parquet, instead of showing it"
    ),
    "stage": dict(choices=runs.STAGES),
    "target": dict(help="root of the second store"),
    "name": dict(
        choices=sorted(all_queries()), metavar="name", help="one of: %(choices)s"
    ),
}


def _output_results(df: DataFrame, output_path: str | None = None) -> None:
    """Write ``df`` to ``output_path`` as Parquet if given; otherwise print it tab-separated."""
    if output_path:
        df.write.parquet(output_path)
        return
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _today() -> date:
    return datetime.now(UTC).date()


def _run_date(args: Namespace) -> date:
    return args.date or _today()


def _run_dates(args: Namespace) -> list[date]:
    return date_range(args.start or _run_date(args), _run_date(args))


def _build_providers(args: Namespace) -> Providers:
    return Providers(
        Credentials.from_environment(), HttpClient(connections=args.connections)
    )


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the current weather and charts for every site, and land the responses."""
    tables = Tables(spark, args.tables)
    providers = _build_providers(args)
    sites, run_date = tables["sites"], _today()
    fetch.fetch_weather(tables, providers, sites, run_date)
    if args.source == LISTENER_SOURCE:
        fetch.fetch_listener_charts(
            tables, providers, sites, tables["country_names"], run_date
        )
    else:
        fetch.fetch_playlists(tables, providers, tables["playlists"], run_date)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Fetch the weather from --start to --date, and score those dates with catalogue charts."""
    tables = Tables(spark, args.tables)
    dates = _run_dates(args)
    fetch.fetch_archive(
        tables, _build_providers(args), tables["sites"], dates[0], dates[-1]
    )
    backfill.backfill_from_archive(Lake(spark, args.lake), tables)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline for one date, from landed responses to published documents."""
    lake = Lake(spark, args.lake)
    run_date = _run_date(args)
    replica = Lake(spark, args.replica) if args.replica else None
    runs.run_daily_pipeline(
        lake, Tables(spark, args.tables), run_date, args.source, replica, args.neutral
    )
    _output_results(
        gloomiest_days(
            dashboard_filter(published_documents(lake.serving.read([run_date])))
        )
    )


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Rerun a single stage of the daily pipeline."""
    lake = Lake(spark, args.lake)
    tables = Tables(spark, args.tables)
    getattr(
        runs.DayRun(lake, tables, _run_date(args), args.source, args.neutral),
        args.stage,
    )()


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Run the unfinished stages from --start to --date, with retries and no concurrent runs."""
    runs.run_scheduled_pipeline(
        Lake(spark, args.lake),
        Tables(spark, args.tables),
        _run_dates(args),
        args.source,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Score every unprocessed date in the raw layer, and republish the history."""
    lake = Lake(spark, args.lake)
    charts_df = scan_raw_charts(lake, [args.source])
    weather_df = scan_raw_weather(lake)
    backfill.backfill(lake, charts_df, weather_df, args.source, args.start, args.end)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Format and rescore the dates whose raw files are new or rewritten since the last refresh."""
    refresh_changed_dates(Lake(spark, args.lake))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Rescore incrementally from newly landed raw files, without rereading processed files."""
    lake = Lake(spark, args.lake)
    incremental_refresh(lake, *read_raw_streams(lake))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the history as bulk files, optionally limited to a date range."""
    lake = Lake(spark, args.lake)
    history_df = backfill.read_history(lake, args.source).filter(
        date_range_filter("date", args.start, args.end)
    )
    publish.publish_history(lake, history_df, args.index)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the latest export into the search index, and land the responses."""
    lake = Lake(spark, args.lake)
    tables = Tables(spark, args.tables)
    index = SearchIndex(args.host, args.index, HttpClient(connections=args.connections))
    responses_df = publish.load_search_index(
        lake, index, tables, _run_date(args), afresh=args.afresh
    )
    _output_results(bulk_result_summary(responses_df))


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Recompute and store all dashboard panels."""
    lake = Lake(spark, args.lake)
    history_df = backfill.read_history(lake, args.source)
    reports.refresh_dashboard(lake, history_df, args.start, args.end, args.cities)


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Run the statistical analysis over the history and store the report."""
    lake = Lake(spark, args.lake)
    history_df = backfill.read_history(lake, args.source)
    _output_results(
        reports.write_analysis_report(lake, history_df, args.start, args.end)
    )


def _replicate(spark: SparkSession, args: Namespace) -> None:
    """Copy the layers to a replica: --start to --date, or all dates if neither is given."""
    dates = _run_dates(args) if args.start or args.date else None
    upkeep.replicate_partitions(Lake(spark, args.lake), Lake(spark, args.target), dates)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Copy files byte for byte, keeping names: --start to --date, or all if neither is given."""
    dates = _run_dates(args) if args.start or args.date else None
    upkeep.sync_files(Lake(spark, args.lake), Lake(spark, args.target), dates)


def _inventory(spark: SparkSession, args: Namespace) -> None:
    """Summarise the lake's files by layer, dataset and date, newest first."""
    summary_df = lake_inventory(Lake(spark, args.lake), args.prefix)
    _output_results(summary_df.sort("date", ascending=False), args.output)


def _files(spark: SparkSession, args: Namespace) -> None:
    """List the individual files in the lake."""
    _output_results(list_lake_files(Lake(spark, args.lake), args.prefix), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over the input tables."""
    _output_results(all_queries()[args.name](spark, args.tables), args.output)


_COMMANDS = {
    "fetch": (_fetch, "--tables --source --connections"),
    "archive": (_archive, "--tables --lake --start --date --connections"),
    "daily": (_daily, "--tables --lake --source --date --replica --neutral"),
    "stage": (_stage, "--tables --lake --source --date --neutral stage"),
    "nightly": (_nightly, "--tables --lake --source --start --date"),
    "backfill": (_backfill, "--lake --source --start --end"),
    "refresh": (_refresh, "--lake"),
    "stream": (_stream, "--lake"),
    "export": (_export, "--lake --source --start --end --index"),
    "load": (_load, "--tables --lake --host --index --afresh --date --connections"),
    "dashboard": (_dashboard, "--lake --source --start --end --city"),
    "analyse": (_analyse, "--lake --source --start --end"),
    "replicate": (_replicate, "--lake --start --date target"),
    "sync": (_sync, "--lake --start --date target"),
    "inventory": (_inventory, "--lake --prefix --output"),
    "files": (_files, "--lake --prefix --output"),
    "query": (_query, "--tables --output name"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gloomcast", description="Score cities' days on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gloomcast").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (InvalidDateRangeError, RunInProgress, upkeep.StaleReplicaError) as exc:
        raise SystemExit(f"gloomcast: {exc}") from None
