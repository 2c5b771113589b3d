"""Command-line interface: ``python -m eventsluice <job> ...``, or ``eventsluice/__main__.py`` via ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventsluice.functions.clock import BATCH_SECONDS, SECONDS_PER_HOUR, utc_now
from eventsluice.jobs import parse as parse_jobs
from eventsluice.jobs import scrub, store
from eventsluice.plans import copies, estimates, feeds, payloads, writes
from eventsluice.reports.store import daily_balance, expiry_plan
from eventsluice.schemas import ENVELOPE_SCHEMA
from eventsluice.session import build_session
from eventsluice.sinks.keyed import finish_snapshots
from eventsluice.sinks.quarantine import default_quarantine_path
from eventsluice.sources.avro import read_schema
from eventsluice.sources.folders import date_range, read_folders
from eventsluice.streaming import damaged, dedup, monitors, pace, parse, strict
from eventsluice.streaming.rolling import RollingWatch
from eventsluice.streaming.runner import StreamJob, StreamOptions, run_on_recent_dates

log = logging.getLogger(__name__)

MONITORS = {
    "event-time-counts": monitors.EventTimeCounts,
    "player-state": monitors.PlayerState,
    "session-summary": monitors.SessionSummary,
    "reject-rates": monitors.RejectRates,
    "new-payload-keys": monitors.NewPayloadKeys,
}


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(copies, estimates, feeds, payloads, writes)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("eventsluice").setLevel(logging.INFO)
    args.run(build_session(f"eventsluice {args.job}", endless="drain" in args), args)
    finish_snapshots()


def _run_stream(
    spark: SparkSession,
    args: argparse.Namespace,
    start_query: Callable[[StreamOptions], StreamingQuery],
    make_runner: Callable[[StreamOptions], RollingWatch] | None,
) -> None:
    """Run a streaming query and record its trigger metrics. With ``make_runner``, each date gets its own checkpoint."""
    options = _options(args)
    with pace.recording(
        spark,
        args.output_root,
        args.interval if args.slow_after is None else args.slow_after,
    ):
        if args.dates:
            start_query(options).awaitTermination()
        elif make_runner:
            make_runner(options).run(args.recent_days, args.sweep_seconds)
        else:
            run_on_recent_dates(start_query, options, args.recent_days)


def _dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream from the staging directories and append each batch's distinct records to the store."""
    _run_dedup(
        spark,
        args,
        args.output_root,
        schema=_resolve_schema(spark, args),
        catch_up_at=args.catch_up_at,
    )


def _run_dedup(
    spark: SparkSession, args: argparse.Namespace, store_root: str, **kwargs
) -> None:
    start_query, make_job = dedup.start_dedup_job, dedup.dedup_job
    if args.set_damaged_aside:
        start_query, make_job = (
            damaged.start_guarded_dedup_job,
            damaged.guarded_dedup_job,
        )
    job_args = spark, args.input_root, store_root, args.staging_suffix
    start_query = partial(start_query, *job_args, **kwargs)
    _run_stream(
        spark,
        args,
        start_query,
        lambda options: RollingWatch(make_job(*job_args, options), start_query),
    )


def _dedup_across(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like dedup, but also deduplicate across batches, within a time horizon or over the full history."""
    make_job = dedup.horizon_dedup_job
    start_query = partial(dedup.start_horizon_dedup_job, horizon_seconds=args.horizon)
    if args.forever:
        make_job = dedup.global_dedup_job
        start_query = dedup.start_global_dedup_job
    root = args.output_root
    _run_feed_job(
        spark,
        args,
        partial(make_job, spark, root),
        partial(start_query, output_root=root),
        stateful=args.forever,
    )


def _parse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream from the store, append parsed events and quarantine rejected records."""
    job_args = spark, args.input_root, args.output_root
    if args.strict:
        make_runner = partial(
            strict.StrictWatch,
            *job_args,
            grace_seconds=args.grace,
            recent_days=args.recent_days,
        )
        _run_stream(
            spark,
            args,
            partial(strict.start_strict_parse_job, *job_args, grace_seconds=args.grace),
            make_runner,
        )
    else:
        start_query = partial(parse.start_parse_job, *job_args, args.quarantine)
        _run_stream(
            spark,
            args,
            start_query,
            lambda options: RollingWatch(
                parse.parse_job(*job_args, options), start_query
            ),
        )


def _dedup_and_parse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate and parse in a single streaming query."""
    _run_dedup(
        spark,
        args,
        args.store_root,
        next_stage=parse.parse_stage(args.output_root, args.quarantine),
    )


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a monitoring table from the staging directories."""
    monitor = MONITORS[args.monitor](spark, args.output_root)
    if isinstance(monitor, monitors.NewPayloadKeys) and monitor.is_new():
        monitor.learn(read_folders(spark, args.store_root or args.input_root))
    _run_feed_job(spark, args, monitor.job, monitor.start, monitor.stateful)


def _run_feed_job(
    spark: SparkSession,
    args: argparse.Namespace,
    make_job: Callable[[StreamOptions], StreamJob],
    start_from_stream: Callable[..., StreamingQuery],
    stateful: bool,
) -> None:
    """Run a job that consumes a stream of records from the staging directories."""
    source_args = args.input_root, args.staging_suffix

    def start_query(options: StreamOptions) -> StreamingQuery:
        return start_from_stream(make_job(options).watch(*source_args), options=options)

    _run_stream(
        spark,
        args,
        start_query,
        (
            None
            if stateful
            else lambda options: RollingWatch(
                make_job(options), start_query, *source_args
            )
        ),
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the parsed events for a date range from the store."""
    stored_df = read_folders(spark, args.store_root, date_range(args.first, args.last))
    quarantine_path = args.quarantine or default_quarantine_path(args.output_root)
    log.info(
        "Backfill wrote %s",
        parse_jobs.backfill(
            stored_df, args.first, args.last, args.output_root, quarantine_path
        ),
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reparse quarantined records, coercing invalid numbers to null."""
    quarantine_path = args.quarantine or default_quarantine_path(args.output_root)
    parse.replay_quarantine(spark, quarantine_path, args.output_root)
    if args.salvage:
        parse.salvage_quarantine(spark, quarantine_path, args.output_root)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a date range of the store into a few large, deduplicated files."""
    compacted_dates = store.compact(
        spark,
        args.store_root,
        date_range(args.first, args.last),
        _resolve_schema(spark, args),
    )
    log.info("Compacted %s", ", ".join(map(str, compacted_dates)) or "nothing")


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the staged records in a date range that are not already in the store."""
    staged_df = read_folders(
        spark, args.input_root, date_range(args.first, args.last), args.staging_suffix
    )
    log.info(
        "Added %d files",
        len(store.merge_new_records(staged_df, args.store_root, args.buckets)),
    )


def _scrub(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a date range of the store, quarantine corrupt files and rebuild affected batches from staging."""
    roots = (args.input_root, args.store_root, args.quarantine_root)
    dates = date_range(args.first, args.last)
    report_df = scrub.scrub(
        spark, *roots, dates, args.staging_suffix, _resolve_schema(spark, args)
    )
    report_df.filter("status != 'ok'").orderBy("batch_time").show()
    if not report_df.filter("lost > 0").isEmpty():
        raise SystemExit("Some records are no longer in staging either")


def _balance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show for each date how many records dedup-and-parse has added, holds in the store and has passed on."""
    counts_df = daily_balance(spark, args.store_root, args.output_root)
    counts_df.orderBy("dt", ascending=False).show(args.rows)


def _expiry_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show how many files per date are past the retention period, and whether a stream still needs them."""
    plan_df = expiry_plan(spark, args.store_root, utc_now().date(), args.keep_days)
    if args.output:
        plan_df.write.parquet(args.output)
    else:
        plan_df.groupBy("folder_date", "verdict").count().orderBy(
            "folder_date", "verdict"
        ).show(args.rows)


def _pace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the slowest triggers of the stream that writes to the given output root."""
    pace.read_triggers(spark, args.output_root).orderBy(
        "seconds", ascending=False
    ).show(args.rows, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of archived tables."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _resolve_schema(spark: SparkSession, args: argparse.Namespace) -> str:
    return read_schema(spark, args.schema) if args.schema else ENVELOPE_SCHEMA


def _options(args: argparse.Namespace) -> StreamOptions:
    return StreamOptions(
        interval_seconds=args.interval,
        drain=args.drain,
        first_start=args.first_start,
        dates=args.dates,
        max_files_per_trigger=args.max_files_per_trigger,
        max_bytes_per_trigger=args.max_bytes_per_trigger,
        state_partitions=args.state_partitions,
        checkpoint=args.checkpoint,
    )


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    stream, staging, quarantine, dates, schema, corrupt_files, display = (
        make_parent_parser() for _ in range(7)
    )
    stream.add_argument(
        "--interval",
        type=int,
        default=BATCH_SECONDS,
        help="seconds per batch (default %(default)s)",
    )
    stream.add_argument(
        "--drain", action="store_true", help="take in what has landed, then end"
    )
    stream.add_argument(
        "--dates",
        help="watch the folders that match this glob, such as '2024-03-*', all at once",
    )
    stream.add_argument(
        "--recent-days",
        type=int,
        default=3,
        help="list older folders only once a day (default %(default)s)",
    )
    stream.add_argument(
        "--sweep-seconds",
        type=float,
        default=900,
        help="time between sweeps of recent dates (default %(default)s)",
    )
    stream.add_argument(
        "--slow-after",
        type=float,
        help="flag triggers that take more seconds (default the interval)",
    )
    trigger_limits = stream.add_mutually_exclusive_group()
    trigger_limits.add_argument(
        "--max-bytes-per-trigger",
        type=int,
        help="bound a trigger by its bytes instead of its files",
    )
    trigger_limits.add_argument(
        "--max-files-per-trigger",
        type=int,
        default=StreamOptions.max_files_per_trigger,
        help="further files wait for the next trigger (default %(default)s)",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="parts of the job's state, fixed at its first start",
    )
    stream.add_argument(
        "--checkpoint", help="folder for the job's progress (default inside its output)"
    )
    stream.add_argument(
        "--first-start",
        type=datetime.fromisoformat,
        help="read files that landed from this UTC time on (default now)",
    )
    staging.add_argument(
        "--staging-suffix",
        default=dedup.STAGING,
        help="folder below each date (default %(default)s)",
    )
    quarantine.add_argument(
        "--quarantine",
        help="root for rejected records (default <output_root>/quarantine)",
    )
    schema.add_argument(
        "--schema", help="an Avro schema file, for records other than the envelope"
    )
    corrupt_files.add_argument(
        "--set-damaged-aside",
        action="store_true",
        help="keep files that can't be read apart",
    )
    display.add_argument(
        "--rows",
        type=int,
        default=30,
        help="how many rows to show (default %(default)s)",
    )
    dates.add_argument(
        "--first", type=date.fromisoformat, required=True, help="first date, yyyy-mm-dd"
    )
    dates.add_argument(
        "--last", type=date.fromisoformat, required=True, help="last date, included"
    )

    parser = argparse.ArgumentParser(
        prog="eventsluice", description="De-duplicate, parse and store Avro events."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_command(
        name: str, handler: Callable, path_args: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args.split():
            command.add_argument(path_arg)
        return command

    command = add_command(
        "dedup",
        _dedup,
        "input_root output_root",
        stream,
        staging,
        schema,
        corrupt_files,
    )
    command.add_argument(
        "--merge-backlog",
        dest="catch_up_at",
        action="store_const",
        const=utc_now(),
        help="make one batch of what landed during a stop",
    )
    command = add_command(
        "dedup-across", _dedup_across, "input_root output_root", stream, staging
    )
    dedup_scope = command.add_mutually_exclusive_group()
    dedup_scope.add_argument(
        "--horizon",
        type=int,
        default=SECONDS_PER_HOUR,
        help="seconds to remember a record (default %(default)s)",
    )
    dedup_scope.add_argument(
        "--forever", action="store_true", help="never forget a record"
    )
    command = add_command("parse", _parse, "input_root output_root", stream, quarantine)
    command.add_argument(
        "--strict", action="store_true", help="let one bad record fail its whole batch"
    )
    command.add_argument(
        "--grace",
        type=int,
        default=strict.GRACE_SECONDS,
        help="seconds a strict batch waits (default %(default)s)",
    )
    add_command(
        "dedup-and-parse",
        _dedup_and_parse,
        "input_root store_root output_root",
        stream,
        staging,
        quarantine,
        corrupt_files,
    )
    command = add_command(
        "monitor", _monitor, "input_root output_root", stream, staging
    )
    command.add_argument("--monitor", choices=MONITORS, required=True)
    command.add_argument(
        "--store-root",
        help="where new-payload-keys learns the known keys (default input_root)",
    )
    add_command("backfill", _backfill, "store_root output_root", dates, quarantine)
    command = add_command("replay", _replay, "output_root", quarantine)
    command.add_argument(
        "--salvage",
        action="store_true",
        help="also repair broken payloads whose meaning is plain",
    )
    add_command("compact", _compact, "store_root", dates, schema)
    command = add_command("merge", _merge, "input_root store_root", dates, staging)
    command.add_argument(
        "--buckets", type=int, help="parts that a new index of digests starts with"
    )
    add_command(
        "scrub", _scrub, "input_root store_root quarantine_root", dates, staging, schema
    )
    add_command("balance", _balance, "store_root output_root", display)
    command = add_command("expiry-plan", _expiry_plan, "store_root", display)
    command.add_argument(
        "--keep-days", type=int, required=True, help="how many dates before today stay"
    )
    command.add_argument(
        "--output", help="a new Parquet folder for the verdict on every file"
    )
    add_command("pace", _pace, "output_root", display)
    command = add_command("query", _query, "")
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output",
        help="a new Parquet folder for the result (default: show the first rows)",
    )
    return parser
