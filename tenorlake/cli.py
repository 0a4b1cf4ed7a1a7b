"""Command-line interface for batch jobs, streaming jobs and built-in queries."""

import argparse
import datetime as dt
import functools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tenorlake import catalog
from tenorlake.analytics.signals import build_return_features
from tenorlake.conventions import TENOR_TRADING_DAYS
from tenorlake.functions.parsing import DECIMAL_MARKS
from tenorlake.plans import jobs
from tenorlake.plans.date_refresh import refresh_dates
from tenorlake.plans.folder_sync import sync_folder
from tenorlake.plans.spreadsheets import stage_spreadsheets
from tenorlake.portfolio.rebalance import build_signal_weights
from tenorlake.portfolio.settlement import build_settlements
from tenorlake.quality.repair import build_processed_rates
from tenorlake.quality.spot import build_filled_spot
from tenorlake.runtime import get_session
from tenorlake.sources.by_currency import store_by_currency
from tenorlake.sources.export import export_lake, export_matrices
from tenorlake.sources.footers import read_footer_stats
from tenorlake.sources.inputs import stream_parquet
from tenorlake.sources.lake import Lake
from tenorlake.sources.layout import PERIOD_DIVISORS
from tenorlake.sources.migration import import_parquet
from tenorlake.streaming.alerts import apply_alerts
from tenorlake.streaming.daily import apply_corrections, apply_feed, apply_files
from tenorlake.streaming.hourly import apply_bars, apply_live_carry
from tenorlake.streaming.runner import start_stream
from tenorlake.streaming.sessions import apply_sessions
from tenorlake.tables import (
    EXCHANGE_RATE,
    FORWARD_POSITIONS,
    FX_CARRY,
    FX_RETURN,
    QUOTE_FEED,
    QUOTE_FILES,
    QUOTE_SOURCES,
    RATE_CORRECTIONS,
    TableSpec,
)

# Jobs that take one input table.
_LOAD_COMMANDS = {
    "stage-files": (jobs.stage_files, QUOTE_FILES),
    "from-files": (jobs.run_files, QUOTE_FILES),
    "clean-feed": (jobs.clean_feed, QUOTE_FEED),
    "load-feed": (jobs.load_feed, QUOTE_FEED),
    "nightly": (jobs.run_nightly, QUOTE_FEED),
    "upsert-corrections": (jobs.upsert_corrections, RATE_CORRECTIONS),
    "correct": (jobs.run_corrections, RATE_CORRECTIONS),
}

_STREAM_COMMANDS = {
    "feed": (apply_feed, QUOTE_FEED),
    "files": (apply_files, QUOTE_FILES),
    "corrections": (apply_corrections, RATE_CORRECTIONS),
    "bars": (apply_bars, QUOTE_FEED),
    "carry": (apply_live_carry, QUOTE_FEED),
    "sessions": (apply_sessions, QUOTE_FEED),
    "alerts": (apply_alerts, QUOTE_FEED),
}

_DAILY_TABLES = {spec.name: spec for spec in (EXCHANGE_RATE, FX_CARRY, FX_RETURN)}
_LAKE_OPTIONS = ("root", "daily_period", "intraday_period", "run_id")


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    name = options.pop("command")
    if handler is _list_queries:
        return handler()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tenorlake").setLevel(logging.INFO)
    lake_options = {key: options.pop(key) for key in _LAKE_OPTIONS if key in options}
    # The command name and its options identify a step within a run.
    spark = get_session()
    step = f"{name} {sorted(options.items())}"
    handler(
        Lake(spark, **lake_options, step=step) if lake_options else spark, **options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tenorlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")

    def add_command(
        name: str, handler: Callable, help_from: Callable | None = None
    ) -> argparse.ArgumentParser:
        summary = _get_help_text(help_from or handler)
        # Suppress omitted options so that the handler's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, (job, spec) in _LOAD_COMMANDS.items():
        load = _add_lake_args(
            add_command(name, functools.partial(_load, job, spec), help_from=job)
        )
        load.add_argument("path", help=f"Parquet file or folder of {spec.name} rows")

    stage = _add_lake_args(add_command("stage-csv", jobs.stage_csv))
    stage.add_argument("spot_path")
    stage.add_argument("points_path")
    stage.add_argument("--tenor", choices=TENOR_TRADING_DAYS)
    stage.add_argument("--date-formats", nargs="+", metavar="PATTERN")
    stage.add_argument("--refuse-ties", action="store_true")
    stage.add_argument(
        "--decimal-mark", choices=DECIMAL_MARKS, metavar="MARK", help='"." or ","'
    )

    _add_folder_args(add_command("stage-folder", jobs.stage_folder))
    _add_folder_args(add_command("sync-folder", sync_folder))
    spreadsheets = _add_folder_args(
        add_command("stage-spreadsheets", stage_spreadsheets)
    )
    spreadsheets.add_argument("--refuse-ties", action="store_true")

    _add_lake_args(add_command("export", export_lake)).add_argument("path")

    matrices = _add_slice_args(add_command("export-matrices", export_matrices))
    matrices.add_argument("path")
    matrices.add_argument("--tenor-days", type=int)
    matrices.add_argument(
        "--market-convention", dest="units_per_usd", action="store_false"
    )

    migrate = _add_lake_args(add_command("import", _import_table))
    migrate.add_argument("table", choices=_DAILY_TABLES)
    migrate.add_argument("path")
    migrate.add_argument("--rename", nargs=2, action="append", metavar=("OLD", "NEW"))

    carry = _add_slice_args(add_command("carry", jobs.build_carry))
    carry.add_argument("--tenor-days", nargs="+", type=int)
    carry.add_argument(
        "--all-tenors", dest="tenor_days", action="store_const", const=None
    )

    returns = _add_slice_args(add_command("returns", jobs.build_returns))
    returns.add_argument("--warm-up", action="store_true")
    returns.add_argument(
        "--max-dropped-share", type=float, help="fail and store nothing above it"
    )

    _add_lake_args(add_command("refresh-dates", _refresh_dates)).add_argument("path")

    by_currency = _add_lake_args(add_command("by-currency", store_by_currency))
    by_currency.add_argument("path")
    by_currency.add_argument("--buckets", type=int)

    extent = add_command("extent", _print_table_stats)
    extent.add_argument("table", choices=_DAILY_TABLES)
    extent.add_argument("path", help="plain Parquet, such as an export")

    settle_handler = functools.partial(_load, build_settlements, FORWARD_POSITIONS)
    settlements = _add_lake_args(
        add_command("settle", settle_handler, help_from=build_settlements)
    )
    settlements.add_argument(
        "path", help="Parquet file or folder of forward_positions rows"
    )
    settlements.add_argument("--until", type=dt.date.fromisoformat, required=True)

    horizons = _add_slice_args(
        add_command("horizon-returns", jobs.build_horizon_returns)
    )
    horizons.add_argument("--tenors", nargs="+", choices=TENOR_TRADING_DAYS)
    horizons.add_argument("--horizons", nargs="+", type=int, metavar="DAYS")
    horizons.add_argument("--warm-up", action="store_true")

    _add_lake_args(add_command("catch-up", jobs.catch_up_returns))
    _add_lake_args(add_command("process-rates", build_processed_rates))
    _add_lake_args(add_command("fill-spot", build_filled_spot))
    _add_lake_args(add_command("features", build_return_features))
    _add_lake_args(add_command("rebalance", build_signal_weights))
    _add_lake_args(add_command("retired", _print_unused_folders))

    stream = _add_lake_args(add_command("stream", _stream))
    stream.set_defaults(daily_period="day")
    stream.add_argument("name", choices=_STREAM_COMMANDS)
    stream.add_argument("path", help="folder in which Parquet files arrive")
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, e.g. "1 minute"'
    )
    stream.add_argument(
        "--sources", metavar="PATH", help="pause limits for the sessions stream"
    )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=catalog.discover_all_queries(), metavar="name")
    query.add_argument("data_dir", help="folder of <table>.parquet inputs")
    query.add_argument(
        "--output", metavar="PATH", help="new folder for the result as Parquet"
    )

    add_command("list", _list_queries)
    return parser


def _add_lake_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--lake", dest="root", required=True, help="root folder of the lake"
    )
    parser.add_argument(
        "--daily-period", choices=PERIOD_DIVISORS, help="for new daily tables"
    )
    parser.add_argument(
        "--intraday-period", choices=PERIOD_DIVISORS, help="for new intraday ones"
    )
    parser.add_argument(
        "--run-id", help="reuse a stopped run's id, so that nothing is doubled"
    )
    return parser


def _add_folder_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("path", help="folder of CSV files")
    parser.add_argument(
        "--kind", choices=("spot", "points"), help="if no kind=... folder says so"
    )
    return _add_lake_args(parser)


def _add_slice_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--start", type=dt.date.fromisoformat, help="first date, inclusive"
    )
    parser.add_argument(
        "--end", type=dt.date.fromisoformat, help="last date, inclusive"
    )
    parser.add_argument("--currencies", nargs="+", metavar="CODE")
    return _add_lake_args(parser)


def _get_help_text(function: Callable) -> str:
    return function.__doc__.splitlines()[0].split("; returns")[0].rstrip(".")


def _load(
    job: Callable, spec: TableSpec, lake: Lake, path: str, **options: object
) -> None:
    job(lake, lake.spark.read.schema(spec.columns).parquet(path), **options)


def _refresh_dates(lake: Lake, path: str) -> None:
    """Recompute carry and returns for every asof_dt in a Parquet table."""
    refresh_dates(lake, lake.spark.read.parquet(path))


def _print_table_stats(spark: SparkSession, table: str, path: str) -> None:
    """Print a Parquet table's date bounds and row counts from its footers."""
    read_footer_stats(spark, path, _DAILY_TABLES[table]).show()


def _import_table(
    lake: Lake, table: str, path: str, rename: Sequence[Sequence[str]] = ()
) -> None:
    """Merge an external Parquet table into the lake."""
    import_parquet(lake.table(_DAILY_TABLES[table]), path, dict(rename))


def _print_unused_folders(lake: Lake) -> None:
    """Print lake folders that are no longer referenced by any table."""
    for folder in lake.retired_folders():
        print(folder)


def _stream(
    lake: Lake,
    name: str,
    path: str,
    every: str | None = None,
    sources: str | None = None,
) -> None:
    """Update tables from a file stream, stopping once caught up unless --every is set."""
    batch_handler, spec = _STREAM_COMMANDS[name]
    if batch_handler is apply_sessions:
        paths = [sources] if sources else []
        sources_df = lake.spark.read.schema(QUOTE_SOURCES.columns).parquet(*paths)
        batch_handler = functools.partial(apply_sessions, sources=sources_df)
    stream_df = stream_parquet(lake.spark, path, spec)
    start_stream(lake, name, stream_df, batch_handler, every).awaitTermination()


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query and write its result or show the first rows."""
    result_df = catalog.discover_all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _list_queries() -> None:
    """List the built-in queries."""
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.discover_queries(package).items():
            print(f"  {name:30} {_get_help_text(query)}")
