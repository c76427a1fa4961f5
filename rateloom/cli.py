"""Run the jobs from a shell or a scheduler: ``python -m rateloom <job> --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from rateloom.operators.forecast import fitted_forecast, forecast, raw_backward_forecast
from rateloom.plans import normalize, publish, refresh, serve
from rateloom.plans.system import run_pipeline
from rateloom.queries.catalog import QUERIES
from rateloom.schemas import RESPONSES_SCHEMA, STREAM_RECORDS_SCHEMA
from rateloom.session import build_session
from rateloom.sources import lake
from rateloom.sources.folders import compact_small_files
from rateloom.sources.inputs import read_parquet, stream_parquet
from rateloom.sources.tables import tick_table, write_parquet
from rateloom.sources.views import ViewStore
from rateloom.streaming import forecasts, quotes
from rateloom.streaming.runner import Run

_PATH_OPTIONS = {
    "responses": "Parquet folder of polled responses",
    "records": "Parquet folder of quote stream records",
    "lake": "the raw lake",
    "channel": "the live channel",
    "logs": "the tab-separated tick logs",
    "table": "the tick table",
    "quarantine": "where rejected input is set aside",
    "candidates": "Parquet table of candidate kernels",
    "views": "root of the published views",
    "root": "folder for everything the system stores",
    "folder": "the raw lake, or any table or log that streams append to",
    "data": "folder of input tables",
}
_PAGES = {
    "high-low": serve.high_low_page,
    "rolling": serve.rolling_page,
    "projections": serve.projections_page,
    "window": serve.window_page,
    "overview": serve.overview,
}
_MODELS = {
    "fitted": fitted_forecast,
    "fixed": forecast,
    "raw-backward": raw_backward_forecast,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rateloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"rateloom {args.name}")
    result = args.job(spark, args)
    if result is None:
        return
    if args.output:
        write_parquet(result, args.output, mode="errorifexists")
    else:
        result.show(args.rows, truncate=False)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send successful JSON responses to the raw lake and the live channel."""
    responses = stream_parquet(spark, args.responses, RESPONSES_SCHEMA)
    quotes.ingest(
        responses, args.lake, args.channel, args.quarantine, _build_run_config(args)
    )


def log_ticks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the rates in successful responses to the tick logs."""
    normalize.log_ticks(
        read_parquet(spark, args.responses, RESPONSES_SCHEMA),
        args.logs,
        args.currencies,
    )


def import_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a tick table with the valid lines of the tick logs."""
    normalize.import_logs(spark, args.logs, args.table, args.quarantine, args.series)


def normalize_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the tick table from the raw lake."""
    normalize.normalize_lake(
        spark, args.lake, args.table, args.quarantine, args.currencies
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files of each folder in a tree, and show its files and rows before and after."""
    return compact_small_files(spark, args.folder, args.format).orderBy("folder")


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the lake's ticks that the tick table lacks."""
    refresh.backfill(lake.read_lines(spark, args.lake), args.table, args.quarantine)


def publish_views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the daily, hourly, last_week and last_day views of the tick table."""
    publish.publish_batch_views(spark, args.table, args.views, args.scope, args.fan_out)


def nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the tick table from the lake, then publish the four batch views."""
    locations = args.lake, args.table, args.quarantine, args.views
    publish.nightly_refresh(
        spark, *locations, args.scope, args.fan_out, args.currencies
    )


def select_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backtest every candidate kernel and publish each series' best."""
    publish.select_models(spark, args.table, args.candidates, args.views)


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the quote stream, refit each series' model and publish its window and projections."""
    if args.channel:
        records = quotes.read_channel(spark, args.channel)
    else:
        records = stream_parquet(spark, args.records, STREAM_RECORDS_SCHEMA)
    views = ViewStore(spark, args.views)
    model = _MODELS[args.model]
    report = forecasts.consume(
        records,
        args.start,
        views,
        args.quarantine,
        _build_run_config(args),
        args.currencies,
        model,
    )
    print(f"Successful cycles: {report.cycles}")


def system(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new responses, run the batch and the live path, and show the overview page."""
    return run_pipeline(
        stream_parquet(spark, args.responses, RESPONSES_SCHEMA), args.root
    )


def page(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the data of a dashboard page, or of one view, for all series or for one."""
    views = ViewStore(spark, args.views)
    if args.view:
        return serve.load_chart_page(views, args.view, args.series)
    return serve.filter_by_series(_PAGES[args.page](views), args.series)


def extremes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show when each day of a date range reached its high and low."""
    return serve.find_high_low_times(
        tick_table(spark, args.table),
        ViewStore(spark, args.views),
        args.first,
        args.last,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of input tables."""
    return QUERIES[args.query](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rateloom", description="Analytics for exchange-rate time series."
    )
    jobs = parser.add_subparsers(dest="name", metavar="job", required=True)

    def add(job: Callable, *locations: str) -> argparse.ArgumentParser:
        options = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for location in locations:
            options.add_argument(
                f"--{location}", required=True, help=_PATH_OPTIONS[location]
            )
        return options

    _add_streaming_options(add(ingest, "responses", "lake", "channel", "quarantine"))
    add(log_ticks, "responses", "logs").add_argument(
        "--currencies", nargs="+", default=["USD"]
    )
    add(import_logs, "logs", "table", "quarantine").add_argument(
        "--series", help="read --logs as this series' one log"
    )
    _add_currency_options(add(normalize_lake, "lake", "table", "quarantine"))
    _add_display_options(add(compact, "folder")).add_argument(
        "--format", choices=("text", "parquet"), default="text"
    )
    add(backfill, "lake", "table", "quarantine")
    _add_view_options(add(publish_views, "table", "views"))
    _add_currency_options(
        _add_view_options(add(nightly, "lake", "table", "quarantine", "views"))
    )
    add(select_models, "table", "candidates", "views")
    consumer = _add_currency_options(
        _add_streaming_options(add(consume, "views", "quarantine"))
    )
    source = consumer.add_mutually_exclusive_group(required=True)
    for location in ("channel", "records"):
        source.add_argument(f"--{location}", help=_PATH_OPTIONS[location])
    consumer.add_argument(
        "--start",
        type=_instant,
        default=datetime.now(UTC),
        help="replay from an hour before this",
    )
    consumer.add_argument(
        "--model",
        choices=_MODELS,
        default="fitted",
        help="how a window becomes a forecast",
    )
    _add_display_options(add(system, "responses", "root"))
    request = _add_display_options(add(page, "views"))
    request.add_argument("--series", help="show only this series")
    content = request.add_mutually_exclusive_group(required=True)
    content.add_argument("page", nargs="?", choices=_PAGES)
    content.add_argument(
        "--view", choices=serve.CHART_VIEWS, help="load only this view"
    )
    date_range = _add_display_options(add(extremes, "table", "views"))
    date_range.add_argument("first", type=date.fromisoformat)
    date_range.add_argument("last", type=date.fromisoformat)
    _add_display_options(add(query, "data")).add_argument(
        "query", choices=QUERIES, metavar="query", help=", ".join(QUERIES)
    )
    return parser


def _add_streaming_options(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument(
        "--checkpoints",
        required=True,
        help="where the job keeps what it needs to resume",
    )
    options.add_argument(
        "--every",
        help='follow the stream at a pace like "60 seconds"; default: catch up and stop',
    )
    options.add_argument("--seconds", type=float, help="stop after this long")
    return options


def _add_currency_options(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument(
        "--currencies", nargs="+", help="keep only these series; default: all"
    )
    return options


def _add_view_options(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument(
        "--scope",
        choices=("series", "day_hour"),
        default="series",
        help="reach of rolling means",
    )
    options.add_argument(
        "--fan-out",
        action="store_true",
        help="pair each rate with every mean at its time",
    )
    return options


def _add_display_options(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing",
    )
    options.add_argument("--rows", type=int, default=20, help="how many rows to print")
    return options


def _build_run_config(args: argparse.Namespace) -> Run:
    return Run(args.checkpoints, args.every, args.seconds)


def _instant(text: str) -> datetime:
    """An ISO time, taken as UTC unless it names an offset."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
