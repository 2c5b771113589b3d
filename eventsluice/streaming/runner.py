"""Shared infrastructure for streaming jobs: options, metadata persisted across restarts, and query startup.

A job's *batch* is a landing-time interval (30 seconds by default), not the micro-batch that Spark processes in one
trigger. A trigger may contain many batches, after downtime, or only part of one. Job output is independent of trigger
boundaries, so a backlog of several days can be processed in a single trigger.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsluice.filesystem import Folder, literal_glob
from eventsluice.functions import clock
from eventsluice.functions.identity import record_digest
from eventsluice.functions.names import column
from eventsluice.schemas import ENVELOPE_SCHEMA
from eventsluice.session import cached, close_stale_callback_connections, settings
from eventsluice.sinks.dated import MAX_FEW_TARGETS, DataFile, stream_write_id
from eventsluice.sources.arrivals import stream_new_files
from eventsluice.sources.folders import Dates, date_range, watch_folders, watch_listing
from eventsluice.sources.progress import JobProgress
from eventsluice.task_files import resolve_task_uri

# Observation name for a trigger's first and last batch time (epoch milliseconds) in Spark's progress reports.
BATCH_METRICS = "batches"

_ARRIVALS = "arrivals"

# State grows with the data, so store it on executor disks and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system without Hadoop's native library, the default manager spawns a process for each file stat.
_MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# A trigger's rows are processed by ordinary batch queries, so let AQE size partitions and split skewed ones.
_TRIGGER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming job.

    :param interval_seconds: the batch interval.
    :param trigger_seconds: how often to poll for new files; defaults to the batch interval.
    :param drain: process all available files and then stop, instead of running continuously.
    :param first_start: files that landed earlier are never read. Defaults to the time of the job's first start.
        The value is persisted and can't be changed on restart.
    :param dates: the date folders to watch, as a list or a glob; defaults to all.
    :param own_date: watch only this date, with its own checkpoint; see :mod:`eventsluice.streaming.rolling`.
    :param max_files_per_trigger: the maximum number of files per trigger. The rest are deferred to the next trigger.
    :param max_bytes_per_trigger: limit each trigger by bytes instead. A larger file is processed in its own trigger.
    :param state_partitions: the number of state store partitions, fixed at a stateful job's first start; defaults to
        ``spark.sql.shuffle.partitions``. Each partition adds a fixed overhead to every trigger.
    :param checkpoint: the checkpoint location; defaults to a hidden folder in the job's output.
    :param now: the UTC clock used to finalize batches and close dates; override it to replay historical data.
    """

    interval_seconds: int = clock.BATCH_SECONDS
    trigger_seconds: float | None = None
    drain: bool = False
    first_start: datetime | None = None
    dates: Dates = None
    own_date: date | None = None
    max_files_per_trigger: int | None = 20_000
    max_bytes_per_trigger: int | None = None
    state_partitions: int | None = None
    checkpoint: str | None = None
    now: Callable[[], datetime] = clock.utc_now


@dataclass(frozen=True)
class BatchRange:
    """A trigger's first and last batch. Only a backlog spans enough batches to need repartitioning before writing."""

    first: datetime
    last: datetime
    is_backlog: bool


class HighWaterMark:
    """A monotonically increasing timestamp, persisted as the name of a marker in a folder."""

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._name = name
        self._own_marker = None

    def get(self) -> datetime | None:
        timestamps = self._folder.numbers(self._name)
        return clock.from_epoch_millis(max(timestamps)) if timestamps else None

    def advance(self, timestamp: datetime) -> datetime:
        """Advance to ``timestamp`` if it is later than the current value, and return the resulting high-water mark."""
        current = self.get()
        millis = clock.to_epoch_millis(timestamp)
        if current and clock.to_epoch_millis(current) >= millis:
            return current
        self._folder.mark(f"{self._name}/{millis}")
        if self._own_marker:
            self._folder.discard_own(self._own_marker)
        self._own_marker = f"{self._name}/{millis}"
        return clock.from_epoch_millis(millis)


class StreamJob:
    """A streaming job's identity and checkpointed progress.

    ``input_root`` and ``suffix`` (the subfolder under each date) distinguish jobs with the same name and output.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_root: str,
        options: StreamOptions,
        input_root: str = "",
        suffix: str = "",
    ):
        if input_root:
            name += (
                "-"
                + hashlib.sha256(
                    Folder(spark, f"{input_root}/{suffix}").root.encode()
                ).hexdigest()[:12]
            )
        self.reads, self.suffix = input_root, suffix
        self.spark = spark
        self.options = options
        self.progress = JobProgress(
            spark, options.checkpoint or f"{output_root}/_checkpoints/{name}"
        )
        self._output_root = output_root
        self._folder = self.progress.folder
        if not self._folder.exists("job.json"):
            # File modification times have millisecond precision.
            start = clock.as_utc(options.first_start or options.now()).isoformat(
                timespec="milliseconds"
            )
            self._folder.write_text(
                "job.json",
                json.dumps({"id": uuid.uuid4().hex[:12], "first_start": start}),
            )
        metadata = json.loads(self._folder.read_text("job.json"))
        self.id: str = metadata["id"]
        self.query_name = f"{name}-{self.id}"
        self.first_start = datetime.fromisoformat(metadata["first_start"])

    def watch(
        self, root: str, suffix: str = "", schema: str = ENVELOPE_SCHEMA
    ) -> DataFrame:
        """Stream the records from files that land at or after the job's first start."""
        return self._watch(partial(watch_folders, schema=schema), root, suffix)

    def watch_listing(self, root: str, suffix: str = "") -> DataFrame:
        """Stream one row per file that :meth:`watch` would read."""
        return self._watch(watch_listing, root, suffix)

    def watch_arrivals(self, root: str, suffix: str = "") -> DataFrame | None:
        """Stream new files for all dates by listing modified folders. Return None if only Hadoop can access them."""
        self._check_apart(root, suffix)
        options = self.options
        if (
            options.drain
            or options.own_date
            or options.dates is not None
            or literal_glob(suffix) != suffix
        ):
            raise ValueError(
                "A job that follows changed folders watches one folder of every date until it is stopped"
            )
        uris = [
            resolve_task_uri(self.spark, Folder(self.spark, path))
            for path in (root, self._folder.path(_ARRIVALS))
        ]
        if not all(uris):
            return None
        if not self._folder.exists(_ARRIVALS) and (
            self.progress.has_begun(None) or self.progress.is_by_date()
        ):
            raise ValueError(
                f"{self._folder.root} has listed all folders so far, and can't follow changed folders"
            )
        limits = options.max_files_per_trigger, options.max_bytes_per_trigger
        return stream_new_files(self.spark, *uris, suffix, self.first_start, *limits)

    def _check_apart(self, root: str, suffix: str) -> None:
        if (
            not suffix.strip("/")
            and Folder(self.spark, root).root
            == Folder(self.spark, self._output_root).root
        ):
            raise ValueError(
                f"A job that watches the dated folders of {root} can't write to them as well"
            )

    def _watch(
        self, create_stream: Callable[..., DataFrame], root: str, suffix: str
    ) -> DataFrame:
        self._check_apart(root, suffix)
        if self._folder.exists(_ARRIVALS):
            raise ValueError(
                f"{self._folder.root} has followed changed folders so far, and must go on that way"
            )
        options, day = self.options, self.options.own_date
        if day:
            self.progress.check_turn(day)
        landed_df = create_stream(
            self.spark,
            root,
            [day] if day else options.dates,
            suffix,
            since=self.first_start,
            max_files_per_trigger=options.max_files_per_trigger,
            max_bytes_per_trigger=options.max_bytes_per_trigger,
        )
        if not day or not self.progress.has_begun(None):
            return landed_df
        # The job migrated from a single checkpoint. Exclude the files it processed, looking them up once per date.
        if not self._folder.exists(f"inherited/{day}/_COMPLETE"):
            processed_df = self.progress.taken_files([day], by_date=False).select(
                "file_name"
            )
            processed_df.write.parquet(
                self._folder.path(f"inherited/{day}"), mode="append"
            )
            self._folder.mark(f"inherited/{day}/_COMPLETE")
        processed_df = self.spark.read.schema("file_name string").parquet(
            literal_glob(self._folder.path(f"inherited/{day}"))
        )
        return landed_df.join(processed_df, "file_name", "left_anti").select(
            *map(column, landed_df.columns)
        )

    def is_sweep(self) -> bool:
        """Return whether this run ingests late-arriving files for a closed date."""
        return self.progress.is_closed(self.options.own_date)

    def perhaps_begun(
        self, batches: Collection[datetime], trigger_id: int
    ) -> list[datetime]:
        """Return the batches that an earlier trigger may have partially processed; usually there are none.

        Each trigger saves the latest batch time so far with the checkpoint, which avoids listing the output.
        """
        current_path = f"newest/{trigger_id}"
        previous_path = f"newest/{trigger_id - 1}"
        if self._folder.exists(previous_path):
            latest_batch = datetime.fromisoformat(self._folder.read_text(previous_path))
        else:
            latest_batch = (
                max([clock.utc_now(), *batches]) if trigger_id else datetime.min
            )
        if not self._folder.exists(current_path):
            self._folder.write_text(
                current_path, max([latest_batch, *batches]).isoformat()
            )
        return [batch for batch in batches if batch <= latest_batch]

    def batch_time(self, catch_up_at: datetime | None = None) -> Column:
        """Return each row's batch time. Rows landed up to this or an earlier run's ``catch_up_at`` share one batch."""
        high_water_mark = HighWaterMark(self._folder, "catch-up")
        landed_at = F.col("landed_at")
        if catch_up_at := (
            high_water_mark.advance(catch_up_at)
            if catch_up_at
            else high_water_mark.get()
        ):
            landed_at = F.greatest(landed_at, clock.time_literal(catch_up_at))
        return clock.batch_time(landed_at, self.options.interval_seconds)

    def span(self, df: DataFrame) -> BatchRange | None:
        """Return the ``batch_time`` range of a trigger's rows, or None if there are no rows."""
        first, last = df.agg(F.min("batch_time"), F.max("batch_time")).first()
        if first is None:
            return None
        return BatchRange(
            first,
            last,
            last - first
            >= timedelta(seconds=MAX_FEW_TARGETS * self.options.interval_seconds),
        )

    def write_id(self, trigger_id: int) -> str:
        """Return a write ID that is stable across retries of a trigger, so that replays are idempotent."""
        return stream_write_id(self.id, trigger_id)

    def wrote_earlier(self, file: DataFile, trigger_id: int) -> bool:
        """Return whether this job wrote the file in a different trigger."""
        return file.job_id == self.id and file.trigger != trigger_id

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], object],
        stateful: bool = False,
    ) -> StreamingQuery:
        """Call ``handler`` with each trigger's rows and ID. After a crash, the last trigger is replayed."""
        day = self.options.own_date
        if day and stateful:
            raise ValueError(
                "A job with state can't leave it behind in the checkpoint of one date"
            )
        if not day and self.progress.is_by_date():
            raise ValueError(
                f"{self._folder.root} has a checkpoint for each date, and can't watch all dates again"
            )
        if "batch_time" in stream.columns:
            first, last = (
                clock.epoch_millis(agg_func("batch_time"))
                for agg_func in (F.min, F.max)
            )
            stream = stream.observe(
                BATCH_METRICS, first.alias("first"), last.alias("last")
            )

        def process_trigger(df: DataFrame, batch_id: int) -> None:
            close_stale_callback_connections(self.spark)
            trigger_id = (
                self.progress.trigger_number(day, batch_id) if day else batch_id
            )
            with settings(df.sparkSession, _TRIGGER_SETTINGS):
                if not stateful:
                    handler(df, trigger_id)
                    return
                # Materializing the rows updates the state, so it must happen once, even if no write needs them.
                with cached(df):
                    df.count()
                    handler(df, trigger_id)

        writer = stream.writeStream.queryName(self.query_name).foreachBatch(
            process_trigger
        )
        writer = writer.outputMode("update" if stateful else "append")
        if self.options.drain:
            writer = writer.trigger(availableNow=True)
        else:
            seconds = self.options.trigger_seconds or self.options.interval_seconds
            writer = writer.trigger(processingTime=f"{seconds} seconds")
        # The query copies the session configuration when it starts.
        with settings(
            self.spark,
            self._state_settings() if stateful else self._checkpoint_settings(),
        ):
            return writer.start(checkpointLocation=self.progress.checkpoint(day))

    def _unless_set(self, defaults: dict[str, str]) -> dict[str, str]:
        return {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }

    def _checkpoint_settings(self) -> dict[str, str]:
        return (
            self._unless_set(_MOUNTED_FS_DEFAULTS) if self._folder.mounted_path else {}
        )

    def _state_settings(self) -> dict[str, str]:
        conf = self._unless_set(_STATE_STORE_DEFAULTS)
        if self.options.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.options.state_partitions)
        return conf


def run_on_recent_dates(
    start: Callable[[StreamOptions], StreamingQuery],
    options: StreamOptions,
    days: int,
    restart_seconds: int = clock.SECONDS_PER_DAY,
) -> None:
    """Run a job until it is stopped, listing only the last ``days`` days' folders on each trigger.

    A stream's input paths are fixed at startup, so the job restarts from its checkpoint every ``restart_seconds``.
    Each cycle first drains all folders, so files that land in older ones are delayed but not lost. Use this for jobs
    that need a single checkpoint; otherwise prefer :class:`~eventsluice.streaming.rolling.RollingWatch`.
    """
    while True:
        start(replace(options, drain=True)).awaitTermination()
        if options.drain:
            return
        now = clock.utc_now()
        recent_dates = date_range(
            (now - timedelta(days=days)).date(),
            (now + timedelta(seconds=restart_seconds)).date(),
        )
        query = start(replace(options, dates=recent_dates))
        if query.awaitTermination(restart_seconds):
            return
        query.stop()


def deduplicate_stream(
    stream: DataFrame,
    fields: Sequence[str],
    time_col: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Emit each distinct combination of ``fields`` once, in its first trigger, however late its duplicates arrive.

    The output has the record's ``digest``, the ``keep_cols``, and its earliest ``time_col`` in that trigger; no other
    record data is kept in state. Unlike ``dropDuplicates``, an aggregation picks the earliest occurrence and combines
    duplicates of a hot key before the shuffle. Start the job with ``stateful=True``.
    """
    return (
        stream.withColumn("_trigger", F.current_timestamp())
        .groupBy(record_digest(fields).alias("digest"), *keep_cols)
        .agg(
            F.min(time_col).alias(time_col),
            (F.min("_trigger") == F.max("_trigger")).alias("_is_new"),
        )
        .filter("_is_new")
        .drop("_is_new")
    )
