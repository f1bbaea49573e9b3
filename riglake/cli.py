"""The command line: ``python -m riglake <command>``. Results go to standard output as JSON Lines."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from riglake.catalog.sync import SYNC_BATCH_SIZE
from riglake.console import EmptyStatementError, register_temp_views, run_statement
from riglake.feeds.staging import FEEDS, SESSION_FEEDS, STOP_REPORTS, Feed
from riglake.lake.base import Lake
from riglake.lake.by_day import DailyLake
from riglake.lake.by_session import DEFAULT_NAMESPACE, SessionLake
from riglake.lake.landing import (
    NoSessionsError,
    land_new_sessions,
    reland_sessions,
    require_sessions,
)
from riglake.lake.layered import LayeredLake
from riglake.marts.datasets import Marts
from riglake.metadata.listing import list_folders, lookup_metadata
from riglake.metadata.search import search_folders
from riglake.operators.paging import Page
from riglake.plans import named_queries
from riglake.plans.inputs import MissingSourceError, Sources
from riglake.plans.lake import list_sessions
from riglake.plans.samples import session_detail
from riglake.recording import record_extracts, record_scan
from riglake.samples.pages import paginate_gripper, paginate_tracker
from riglake.schemas import SAMPLE_TABLES, TRACKER_TABLE
from riglake.service import DEFAULT_INTERVAL_S, SyncService, iter_cycle_times
from riglake.session import open_session
from riglake.sinks.store import Store
from riglake.sinks.versions import RETAINED_VERSIONS
from riglake.sources.feed_exports import read_export
from riglake.sources.layers import scan_folders
from riglake.sources.tables import stream_table
from riglake.sources.uploads import UploadFolders
from riglake.storage import StoragePath
from riglake.streaming.catalog import follow_scans
from riglake.streaming.feeds import follow_rig_activity, follow_session_feeds
from riglake.streaming.runner import StreamOptions
from riglake.streaming.samples import follow_recordings, follow_uploads

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_USER_ERRORS = (
    NoSessionsError,
    MissingSourceError,
    EmptyStatementError,
    OSError,
    AnalysisException,
)

_FOLDER_HELP = {
    "uploads": "the upload area, with a folder per session",
    "lake": "the sample tables",
    "store": "the catalog and staging tables",
    "data": "the input tables, each as NAME.parquet",
    "target": "the lake or store to write to",
    "checkpoint": "where the stream keeps its progress",
}


def _require_folders(spark: SparkSession, *roots: str | None) -> None:
    """A mistyped path would otherwise read as empty tables."""
    for root in filter(None, roots):
        if not StoragePath(spark, root).exists():
            sys.exit(f"there is nothing at {root}")


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    """The lake at ``--lake``, in whichever layout it has."""
    by_day = DailyLake(spark, args.lake)
    return _with_archive_fallback(
        by_day if by_day.exists() else SessionLake(spark, args.lake, args.namespace),
        args,
    )


def _with_archive_fallback(lake: Lake, args: Arguments) -> Lake:
    if not args.archive:
        return lake
    archive = DailyLake(lake.spark, args.archive)
    if not archive.exists():
        sys.exit(f"there is no lake by day at {args.archive}")
    return LayeredLake(lake, archive.read)


def _open_daily_lake(spark: SparkSession, root: str) -> DailyLake:
    """A lake by day to write to. Starting one on top of a lake by session would hide its sessions."""
    if SessionLake(spark, root).has_partitions():
        sys.exit(f"{root} is laid out by session; compact it into a new folder first")
    return DailyLake(spark, root)


def land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land uploaded CSV files in the lake. Fails if the upload area holds no session folder."""
    uploads = UploadFolders(spark, args.uploads)
    require_sessions(uploads)
    by_day = args.refresh or args.by_day or DailyLake(spark, args.lake).exists()
    lake = (
        _open_daily_lake(spark, args.lake)
        if by_day
        else SessionLake(spark, args.lake, args.namespace).declare()
    )
    report = (reland_sessions if args.refresh else land_new_sessions)(
        _with_archive_fallback(lake, args), uploads
    )
    return report.orderBy("session_id", "table_name")


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rewrite a lake by capture day. A lake that is already laid out so may be its own target."""
    _require_folders(spark, args.lake)
    target = _open_daily_lake(spark, args.target)
    target.compact(_open_lake(spark, args).read_all())
    return target.daily_inventory()


def _extracts(
    spark: SparkSession, args: Arguments, now: datetime
) -> dict[Feed, DataFrame]:
    return {
        feed: read_export(spark, path, now)
        for feed in FEEDS
        if (path := getattr(args, feed.name))
    }


def record(spark: SparkSession, args: Arguments) -> None:
    """Add a scan of the storage layers and the feed exports to a folder of input tables."""
    now = datetime.now(timezone.utc)
    record_scan(scan_folders(spark, dict(args.layer), now), args.data)
    record_extracts(_extracts(spark, args, now), args.data)


def sync(spark: SparkSession, args: Arguments) -> None:
    """Sync the storage layers' metadata and the feed exports into a store, once or at an interval."""
    service = SyncService(
        Store(spark, args.store),
        scan=partial(scan_folders, spark, dict(args.layer)),
        extracts=partial(_extracts, spark, args),
        keep_rollup=args.keep_rollup,
        keep_counts=args.keep_counts,
        keep_states=args.keep_states,
        portion_files=args.portion_files,
    )
    if service.watch(
        islice(iter_cycle_times(args.interval), None if args.watch else 1)
    ):
        sys.exit("the sync failed")


def stream(spark: SparkSession, args: Arguments) -> None:
    """Follow input tables to which Parquet files keep being added."""
    options = StreamOptions(args.checkpoint, args.interval, args.keep_states)

    def arriving(table: str) -> DataFrame:
        return stream_table(spark, args.data, table, args.files_per_batch)

    store = Store(spark, args.target)
    match args.job:
        case "uploads":
            running = follow_uploads(
                arriving("raw_session_files"),
                _open_daily_lake(spark, args.target),
                options,
            )
        case "catalog":
            running = follow_scans(arriving("layer_files"), store, options)
        case "sessions":
            running = follow_session_feeds(
                *(arriving(feed.input_table) for feed in SESSION_FEEDS), store, options
            )
        case "rigs":
            running = follow_rig_activity(
                arriving(STOP_REPORTS.input_table), store, options
            )
        case _:
            running = follow_recordings(arriving(TRACKER_TABLE), store, options)
    running.awaitTermination()


def sessions(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the lake's sessions, or summarise the given ones."""
    sources = Sources(lake=_open_lake(spark, args))
    if args.session_id:
        return session_detail(spark, sources, args.session_id)
    return list_sessions(spark, sources).orderBy("list_position")


def page(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one page of a session's samples."""
    samples = _open_lake(spark, args).read(args.table, [args.session_id])
    request = {"page": Page(args.offset, args.limit)}
    if args.table == TRACKER_TABLE:
        rows = paginate_tracker(
            samples,
            args.session_id,
            request,
            tracker_number=args.tracker,
            display=args.display,
        )
    else:
        rows = paginate_gripper(samples, args.session_id, request, display=args.display)
    return rows.drop("request")


def metadata(spark: SparkSession, args: Arguments) -> DataFrame:
    """List, look up or search the metadata in the upload area."""
    uploads = UploadFolders(spark, args.uploads)
    if args.session_id:
        return lookup_metadata(uploads, args.session_id)
    if args.search is not None:
        return search_folders(uploads, [args.search]).select("session_dir")
    return list_folders(uploads).orderBy("list_position")


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one read-only statement over a lake, a store's tables and the BI views."""
    _require_folders(spark, args.lake, args.store)
    if args.lake:
        lake = _open_lake(spark, args)
        register_temp_views(lake.read_all())
        if isinstance(lake, SessionLake) and args.namespace != DEFAULT_NAMESPACE:
            lake.declare()
    if args.store:
        snapshot = Store(spark, args.store).snapshot()
        register_temp_views(snapshot.read_all() | Marts.from_store(snapshot).by_name())
    return run_statement(spark, args.statement, max_rows=args.max_rows)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a folder of input tables, a lake, a store or an upload area."""
    run = named_queries()[args.name]
    arguments = {name: _parse_value(text) for name, text in args.set}
    accepted = list(inspect.signature(run).parameters)[2:]
    if unknown := sorted(arguments.keys() - set(accepted)):
        sys.exit(
            f"{args.name} has no argument {unknown[0]}; it takes {', '.join(accepted) or 'none'}"
        )
    _require_folders(spark, args.data, args.lake, args.store, args.uploads)
    sources = Sources(
        folder=args.data,
        lake=args.lake and _open_lake(spark, args),
        store=args.store and Store(spark, args.store).snapshot(),
        uploads=args.uploads and UploadFolders(spark, args.uploads),
    )
    return run(spark, sources, **arguments)


def _parse_value(text: str) -> object:
    """An argument written as JSON, or else plain text."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_source_arguments(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--layer", type=_pair, action="append", default=[], metavar="NAME=FOLDER"
    )
    for feed in FEEDS:
        options.add_argument(
            f"--{feed.name.replace('_', '-')}",
            metavar="PATH",
            help="the feed's JSON Lines export",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riglake", description="Land, catalog and analyse robot capture sessions."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Command,
        *required: str,
        optional: Sequence[str] = (),
        has_result: bool = True,
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for folder in (*required, *optional):
            options.add_argument(
                f"--{folder}",
                required=folder in required,
                metavar="FOLDER",
                help=_FOLDER_HELP[folder],
            )
        if "lake" in (*required, *optional):
            options.add_argument(
                "--namespace",
                default=DEFAULT_NAMESPACE,
                help="SQL namespace of a lake by session",
            )
            options.add_argument(
                "--archive",
                metavar="FOLDER",
                help="a lake by day with older sessions; only read",
            )
        if has_result:
            options.add_argument(
                "--output",
                metavar="FOLDER",
                help="write the result to a new Parquet folder",
            )
        return options

    options = command(land, "uploads", "lake")
    options.add_argument(
        "--by-day",
        action="store_true",
        help="lay a new lake out by day instead of by session",
    )
    options.add_argument(
        "--refresh",
        action="store_true",
        help="in a lake by day, replace sessions uploaded again",
    )

    command(compact, "lake", "target")

    _add_source_arguments(command(record, "data", has_result=False))

    options = command(sync, "store", has_result=False)
    _add_source_arguments(options)
    options.add_argument("--watch", action="store_true", help="repeat until stopped")
    options.add_argument(
        "--interval", type=float, default=DEFAULT_INTERVAL_S, metavar="SECONDS"
    )
    options.add_argument(
        "--keep-rollup",
        action="store_true",
        help="maintain the stored daily operator rollup",
    )
    options.add_argument(
        "--keep-counts",
        action="store_true",
        help="record every dataset's size after each cycle",
    )
    options.add_argument(
        "--keep-states",
        type=int,
        default=RETAINED_VERSIONS,
        help="how many cycles' tables stay readable",
    )
    options.add_argument(
        "--portion-files",
        type=int,
        default=SYNC_BATCH_SIZE,
        help="commit after so many files",
    )

    options = command(stream, "data", "target", "checkpoint", has_result=False)
    options.add_argument(
        "job", choices=["uploads", "catalog", "sessions", "rigs", "progress"]
    )
    options.add_argument("--files-per-batch", type=int, default=200)
    options.add_argument(
        "--interval",
        type=int,
        metavar="SECONDS",
        help="keep running; by default, catch up and stop",
    )
    options.add_argument(
        "--keep-states",
        type=int,
        default=RETAINED_VERSIONS,
        help="how many batches' tables stay readable",
    )

    command(sessions, "lake").add_argument("session_id", nargs="*")

    options = command(page, "lake")
    options.add_argument("session_id")
    options.add_argument("--table", choices=SAMPLE_TABLES, default=TRACKER_TABLE)
    options.add_argument("--offset", type=int, default=0)
    options.add_argument("--limit", type=int)
    options.add_argument("--tracker", help="1, 2 or 3 for that pose alone")
    options.add_argument(
        "--display", action="store_true", help="only the columns of the session browser"
    )

    options = command(metadata, "uploads")
    options.add_argument("session_id", nargs="*")
    options.add_argument("--search", metavar="TERM")

    options = command(sql, optional=["lake", "store"])
    options.add_argument("statement")
    options.add_argument("--max-rows", type=int)

    options = command(query, optional=["data", "lake", "store", "uploads"])
    options.add_argument("name", choices=sorted(named_queries()), metavar="name")
    options.add_argument(
        "--set", type=_pair, action="append", default=[], metavar="ARGUMENT=VALUE"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riglake").setLevel(logging.INFO)
    try:
        rows = args.run(open_session(f"riglake {args.run.__name__}"), args)
    except _USER_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    if rows is not None:
        _write_output(rows, args.output)
    return 0


def _write_output(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
        return
    for (line,) in rows.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)
