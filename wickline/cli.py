"""CLI for the tracker, streaming jobs, candle store queries and studies, lake scans and built-in jobs."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import lake_reports
from wickline.analytics.indicator_study import indicator_study
from wickline.plans.catalog import discover_jobs
from wickline.schemas import CANDLE_KEY, INPUT_TABLE_SCHEMAS, OHLCV_COLUMNS
from wickline.session import build_session
from wickline.sources.exchange import usable_polls
from wickline.sources.lake import in_time_order, scan_lake
from wickline.sources.lake_files import PartitionPatterns
from wickline.sources.tables import read_raw_table, read_table, read_timeframes
from wickline.storage.candle_store import CandleStore
from wickline.storage.editions import Editions, update_incremental_summary
from wickline.streaming.backlog import ArrivalOrderRunner
from wickline.streaming.pages import LakeIngestJob
from wickline.streaming.polls import FetchOutageJob, LiveTrackerJob
from wickline.streaming.revisions import CandleUpsertJob, LiveRsiJob, RevisionAlertJob
from wickline.streaming.runtime import read_landing_stream
from wickline.streaming.ticks import ClosedBarJob, TickAlertJob
from wickline.tracker.alerts import OversoldRule
from wickline.tracker.run import Tracker, TrackerPaths

# Maps each stream name to its job class and input table.
STREAMS = {
    "tracker": (LiveTrackerJob, "exchange_polls"),
    "outages": (FetchOutageJob, "exchange_polls"),
    "upserts": (CandleUpsertJob, "candle_updates"),
    "rsi": (LiveRsiJob, "candle_updates"),
    "alerts": (RevisionAlertJob, "candle_updates"),
    "bars": (ClosedBarJob, "ticks"),
    "tick-alerts": (TickAlertJob, "ticks"),
    "lake": (LakeIngestJob, "history_pages"),
}
LAKE_VIEWS = {
    "rows": in_time_order,
    "files": lake_reports.file_catalog,
    "research": lake_reports.research_report,
    "hours": lake_reports.hourly_profile,
}
RANGE_OPTIONS = ("symbol", "timeframe", "start_ms", "end_ms")
INDICATOR_OPTIONS = ("column", "period", "window", "quantiles")
CONFIG_HELP = "folder with the watchlist, timeframes and channels tables"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command, and show or write its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(
            "\n".join(
                f"{name:26} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    result_df = options.handler(
        SparkSession.getActiveSession() or build_session(options.cores), options
    )
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(truncate=False)


def _track(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    paths = replace(
        TrackerPaths.under(options.home),
        **_get_provided_options(
            options, [table.name for table in fields(TrackerPaths)]
        ),
    )
    rule = OversoldRule(read_timeframes(spark, options.config))
    tracker = Tracker(spark, paths, read_table(spark, options.config, "channels"), rule)
    polls_df = read_raw_table(spark, "exchange_polls", options.polls, options.format)
    watchlist_df = read_table(spark, options.config, "watchlist")
    if options.whole_pairs:
        watchlist_df = watchlist_df.withColumn("symbol", watchlist_df["instrument"])
    now_ms = options.now_ms or time.time_ns() // 10**6
    if not options.now_ms:
        # The current time only moves forward, so superseded polls will never be needed again.
        latest_polls_store = Editions(spark, f"{options.home}/newest_polls")
        polls_df = update_incremental_summary(
            latest_polls_store, polls_df, partial(usable_polls, now_ms=now_ms)
        )
    if not options.stocks:
        return tracker.run(watchlist_df, polls_df, now_ms)
    stock_feed_df = read_raw_table(spark, "stock_feed", options.stocks, options.format)
    return tracker.run_stocks(
        watchlist_df, stock_feed_df, now_ms, options.lookback
    ).union(tracker.run(watchlist_df, polls_df, now_ms))


def _read_store_range(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = CandleStore(spark, options.store)
    if not store.exists():
        raise SystemExit(f"There is no candle store at {options.store}")
    return store.read_range(**_get_provided_options(options, RANGE_OPTIONS))


def _read_sorted_candles(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _read_store_range(spark, options).orderBy(*CANDLE_KEY)


def _run_indicator_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return indicator_study(
        _read_store_range(spark, options),
        **_get_provided_options(options, INDICATOR_OPTIONS),
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class, table_name = STREAMS[options.job]
    alert_kwargs = {}
    if job_class in (LiveTrackerJob, RevisionAlertJob):
        if not options.config:
            raise SystemExit(f"The {options.job} stream needs --config")
        rule = OversoldRule(read_timeframes(spark, options.config))
        alert_kwargs = {
            "channels": read_table(spark, options.config, "channels"),
            "rule": rule,
        }
    runner = ArrivalOrderRunner(
        job_class(spark, options.home, **alert_kwargs), options.batch_bytes
    )
    source = read_landing_stream(
        spark, options.landing, INPUT_TABLE_SCHEMAS[table_name]
    )
    if options.every:
        for query in runner.start(source, options.every):
            query.awaitTermination()
    else:
        runner.run_available(source)


def _scan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    patterns = PartitionPatterns(
        **_get_provided_options(
            options, [level.name for level in fields(PartitionPatterns)]
        )
    )
    return LAKE_VIEWS[options.view](scan_lake(spark, options.root, patterns))


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    job_kwargs = _get_provided_options(
        options, ["now_ms", "cutoff_ms", "home", "lookback", *INDICATOR_OPTIONS]
    )
    if (
        unsupported_options := job_kwargs.keys()
        - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(
            f"{options.job} does not take {', '.join(sorted(unsupported_options))}"
        )
    return job(spark, options.data, **job_kwargs)


def _get_provided_options(
    options: argparse.Namespace, names: Sequence[str]
) -> dict[str, object]:
    return {
        name: getattr(options, name)
        for name in names
        if getattr(options, name) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wickline", description="Candles, indicators and oversold alerts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--cores",
            help="run on this many cores of this machine; leave out under spark-submit",
        )
        if handler is not _run_stream:
            subparser.add_argument(
                "--output",
                help="write the result to this new Parquet folder instead of showing it",
            )
        return subparser

    track_parser = add_command(
        "track", _track, "refresh stale series and raise new alerts, once"
    )
    track_parser.add_argument("--config", required=True, help=CONFIG_HELP)
    track_parser.add_argument(
        "--polls", required=True, help="the landed exchange polls"
    )
    track_parser.add_argument(
        "--stocks", help="the landed stock downloads, if stocks are to be tracked too"
    )
    track_parser.add_argument(
        "--lookback",
        default="1mo",
        help="how much of a stock download to use, such as 5d or 1mo",
    )
    track_parser.add_argument(
        "--format", default="parquet", help="file format of the polls and downloads"
    )
    track_parser.add_argument(
        "--home", required=True, help="folder for the tracker's tables"
    )
    track_parser.add_argument(
        "--now-ms", type=int, help="the clock in epoch ms; the present by default"
    )
    track_parser.add_argument(
        "--whole-pairs",
        action="store_true",
        help="store candles under BASE/QUOTE instead of BASE",
    )
    for table in fields(TrackerPaths):
        track_parser.add_argument(
            f"--{table.name.replace('_', '-')}",
            help="keep this table somewhere other than in --home",
        )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "run a streaming job on the Parquet files that land in a folder",
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which the input lands"
    )
    stream_parser.add_argument(
        "--home", required=True, help="folder for the job's tables and progress"
    )
    stream_parser.add_argument("--config", help=CONFIG_HELP)
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=2**32,
        help="input for one batch; about 4 GiB by default",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )

    scan_parser = add_command("scan", _scan, "load the matching folders of a lake")
    scan_parser.add_argument("root", help="the lake's top folder")
    scan_parser.add_argument(
        "--view",
        choices=LAKE_VIEWS,
        default="rows",
        help="all rows in time order, or a report on them",
    )
    for level in fields(PartitionPatterns):
        scan_parser.add_argument(f"--{level.name}", help="glob for this folder level")

    read_parser = add_command(
        "read",
        _read_sorted_candles,
        "read candles from a store, each series in time order",
    )
    study_parser = add_command(
        "study",
        _run_indicator_study,
        "compute all indicators over candles of a store, leaving it as it is",
    )
    for store_parser in (read_parser, study_parser):
        store_parser.add_argument(
            "store", help="the candle store's folder, such as <home>/candles"
        )
        store_parser.add_argument("--symbol", help="only this symbol")
        store_parser.add_argument("--timeframe", help="only this timeframe")
        store_parser.add_argument(
            "--start-ms", type=int, help="the first open time in epoch ms"
        )
        store_parser.add_argument(
            "--end-ms", type=int, help="the last open time in epoch ms"
        )

    run_parser = add_command("run", _run, "run a ready-made job on a folder of tables")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--data",
        required=True,
        help="folder that holds each input table as <name>.parquet",
    )
    run_parser.add_argument("--home", help="folder for the tables that the job writes")
    run_parser.add_argument("--now-ms", type=int, help="the clock in epoch ms")
    run_parser.add_argument(
        "--cutoff-ms", type=int, help="where training ends and scoring begins"
    )
    run_parser.add_argument(
        "--lookback", help="how much of a stock download to use, such as 5d or 1mo"
    )
    for indicator_parser in (study_parser, run_parser):
        indicator_parser.add_argument(
            "--column",
            choices=OHLCV_COLUMNS,
            help="the values to measure; close by default",
        )
        indicator_parser.add_argument(
            "--period", type=int, help="bars of smoothing in RSI and ADX; 14 by default"
        )
        indicator_parser.add_argument(
            "--window",
            type=int,
            help="bars in a moving window; 20 for bands and lows by default",
        )
        indicator_parser.add_argument(
            "--quantiles",
            type=float,
            nargs="+",
            help="between 0 and 1; the quartiles by default",
        )
    return parser
