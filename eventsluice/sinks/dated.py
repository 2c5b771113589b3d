"""A date-partitioned dataset of Snappy-compressed Avro files.

::

    <root>/<yyyy-MM-dd>/<timestamp>-<write id>-<part>.avro    data files; writes append to the partition
    <root>/_pending/<write id>-<attempt>/                     staged output that is not visible yet
    <root>/_finished/<write id>                               commit marker of a write
    <root>/_replaced/<write id>/<yyyy-MM-dd>/                 files superseded by a write

Spark writes to a staging directory, and nothing becomes visible until all tasks have succeeded. The attempt is then
marked complete and its files are moved into place; Spark tasks list and move them unless there are only a few. The next
writer completes the moves of an interrupted job, and a write ID that has a commit marker is not written again. A batch
can therefore be replayed after any crash without changing what readers, including downstream streams, have already
seen. Stored records are never deleted.
"""

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime
from itertools import batched
from posixpath import basename
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventsluice.filesystem import Folder, literal_glob
from eventsluice.functions import clock
from eventsluice.functions.names import HIDDEN_PREFIXES
from eventsluice.operators.conform import conform_to_schema
from eventsluice.session import settings
from eventsluice.sinks.small_files import (
    TASK_COL,
    is_flat_schema,
    write_partitioned_by_key,
)
from eventsluice.sources.avro import read_avro, read_avro_files, write_avro
from eventsluice.sources.folders import (
    DATE_GLOB,
    Dates,
    build_folder_glob,
    read_folders,
)
from eventsluice.task_files import PAGE_FILES, move_tree

log = logging.getLogger(__name__)

# With up to this many output partitions or batch timestamps, tasks write reasonably sized files without rebalancing.
MAX_FEW_TARGETS = 3
# Per-file overhead dominates when writing to many targets, so even small shuffle partitions get their own task.
COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}

_MILLIS_COL = "_millis"
_FOLDER_COL = "_folder"
_COMPLETE_MARKER = "_COMPLETE"
_FILE_NAME_PATTERN = re.compile(
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]+(?:\.[0-9]+){3})-([^-]+)-"
)
_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)-.*[.-](c[0-9]+)\.")
# A streaming write ID starts with the job ID and the trigger number.
_STREAM_WRITE_ID_PATTERN = r"([0-9a-f]{12})\.([0-9]+)\b"
# Above this many timestamps, listing the whole partition is faster than matching every file name against each one.
_TIMESTAMPS_PER_PATTERN = 200


def new_write_id(prefix: str = "batch") -> str:
    return f"{prefix}.{uuid.uuid4().hex[:16]}"


def stream_write_id(job_id: str, trigger: int) -> str:
    return f"{job_id}.{trigger}"


def parse_stream_write_id(file_name: Column) -> tuple[Column, Column]:
    """Extract ``job_id`` and ``trigger`` from a file name. Both are null for files not written by a stream."""
    write_id = F.get(F.split(file_name, "-"), 4)
    job_id, trigger = (
        F.regexp_extract(write_id, f"^{_STREAM_WRITE_ID_PATTERN}", group)
        for group in (1, 2)
    )
    return F.nullif(job_id, F.lit("")).alias("job_id"), trigger.try_cast("long").alias(
        "trigger"
    )


def parse_batch_time(file_name: Column) -> Column:
    """Extract ``batch_time`` from a file name, or null if it has no valid timestamp."""
    return clock.parse_batch_timestamp_column(
        F.substring_index(file_name, "-", 4)
    ).alias("batch_time")


@dataclass(frozen=True)
class DataFile:
    """A data file and the metadata in its name: batch time, write ID and, for streaming writes, job ID and trigger."""

    name: str
    batch_time: datetime | None
    write_id: str | None

    @property
    def job_id(self) -> str | None:
        return (
            match[1]
            if (match := re.match(_STREAM_WRITE_ID_PATTERN, self.write_id or ""))
            else None
        )

    @property
    def trigger(self) -> int | None:
        return (
            int(match[2])
            if (match := re.match(_STREAM_WRITE_ID_PATTERN, self.write_id or ""))
            else None
        )

    @classmethod
    def named(cls, name: str) -> "DataFile":
        if match := _FILE_NAME_PATTERN.match(basename(name)):
            with suppress(ValueError):
                return cls(name, clock.parse_batch_timestamp(match[1]), match[2])
        return cls(name, None, None)


class DatePartitionedDataset:
    """The dataset under ``root``, written with the Avro ``schema`` if given, otherwise with the DataFrame's schema."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, root)
        self.root = self.folder.root

    def append(
        self,
        rows: DataFrame,
        at: datetime | Column | None = None,
        *,
        folder: date | str | Column | None = None,
        write_id: str | None = None,
        gather: bool = False,
    ) -> int:
        """Append ``rows`` and return the number written. Empty input creates no data files or partitions.

        :param at: batch timestamp used in file names: a datetime, a column, or None for the current time.
        :param folder: target partition: a date, a name, or a per-row column. Defaults to the date of ``at``.
        :param write_id: idempotency key of letters, digits, dots and underscores. Repeating a write with the same ID
            is a no-op.
        :param gather: rebalance first, to avoid one file per task for every partition or timestamp when rows span many
            of them. Spark splits any partition that is too large for one task.
        """
        write_id = write_id or new_write_id()
        if not re.fullmatch(r"[A-Za-z0-9._]+", write_id):
            raise ValueError(f"{write_id!r} can't be used as a write id")
        if self.is_finished(write_id):
            log.info("%s already holds write %s", self.root, write_id)
            return 0
        attempt_dir = f"_pending/{write_id}-{uuid.uuid4().hex}"
        try:
            n_written = self._write(
                rows, clock.utc_now() if at is None else at, folder, gather, attempt_dir
            )
            if n_written:
                self.folder.mark(f"{attempt_dir}/{_COMPLETE_MARKER}")
        except Exception:
            self.folder.discard_own(attempt_dir)
            raise
        if n_written:
            self._publish(attempt_dir)
        self.folder.discard_own(attempt_dir)
        return n_written

    def replace(
        self,
        old_files: list[DataFile],
        rows: DataFrame,
        *,
        write_id: str | None = None,
        **kwargs,
    ) -> int:
        """Append ``rows``, then archive ``old_files``. A failure in between leaves both visible, never neither."""
        write_id = write_id or new_write_id()
        n_written = self.append(rows, write_id=write_id, **kwargs)
        self.set_aside(
            (file for file in old_files if file.write_id != write_id), write_id
        )
        return n_written

    def set_aside(self, files: Iterable[DataFile], write_id: str) -> None:
        """Archive files by moving them under ``_replaced``. Retention is left to the dataset's owners."""
        for file_batch in batched(files, PAGE_FILES):
            self.folder.move_all(
                {file.name: f"_replaced/{write_id}/{file.name}" for file in file_batch}
            )

    def is_empty(self) -> bool:
        self.finish_pending()
        return not self.folder.glob(DATE_GLOB)

    def is_finished(self, write_id: str) -> bool:
        self.finish_pending()
        return self.folder.exists(f"_finished/{write_id}")

    def finish_pending(self) -> None:
        """Finish committing any fully staged write whose job was interrupted while moving its files."""
        for complete_marker in self.folder.glob(f"_pending/*/{_COMPLETE_MARKER}"):
            attempt_dir = complete_marker.removesuffix(f"/{_COMPLETE_MARKER}")
            commit_marker = f"_finished/{self._write_id(attempt_dir)}"
            if self.folder.exists(commit_marker):
                continue
            try:
                self._publish(attempt_dir)
            except (OSError, Py4JJavaError):
                # The original job may still be running and may have committed and cleaned up the attempt concurrently.
                if not self.folder.exists(commit_marker):
                    raise

    def files(
        self, dates: Iterable[date] | None = None, suffix: str = ""
    ) -> list[DataFile]:
        """List the visible files for the given dates, excluding subdirectories such as staging directories."""
        self.finish_pending()
        folders = filter(
            self.folder.is_folder, self.folder.glob(build_folder_glob(dates, suffix))
        )
        names = sorted(
            f"{folder}/{name}"
            for folder in folders
            for name in self.folder.names(folder)
        )
        visible_names = (
            name for name in names if not basename(name).startswith(HIDDEN_PREFIXES)
        )
        return [
            DataFile.named(name)
            for name in visible_names
            if name.endswith(".avro") or not self.folder.is_folder(name)
        ]

    def files_stamped(self, timestamp_prefixes: Iterable[str]) -> list[DataFile]:
        """List the files whose names start with any of the given full or partial timestamps.

        Only matching names are fetched, unless a date has more than ``_TIMESTAMPS_PER_PATTERN`` prefixes.
        """
        self.finish_pending()
        prefixes_by_date = defaultdict(list)
        for prefix in timestamp_prefixes:
            prefixes_by_date[prefix[:10]].append(prefix)
        files = []
        for day, day_prefixes in prefixes_by_date.items():
            prefix_glob = (
                f"{{{','.join(day_prefixes)}}}"
                if len(day_prefixes) <= _TIMESTAMPS_PER_PATTERN
                else ""
            )
            names, prefixes = self.folder.glob(f"{day}/{prefix_glob}*"), tuple(
                day_prefixes
            )
            files += [
                DataFile.named(name)
                for name in names
                if basename(name).startswith(prefixes)
            ]
        return files

    def files_of(self, write_id: str) -> list[DataFile]:
        """List the files from the given write that are directly under a date partition."""
        days = filter(self.folder.is_folder, self.folder.glob(DATE_GLOB))
        id_token = f"-{write_id}-"
        names = (
            f"{day}/{name}"
            for day in days
            for name in self.folder.names(day)
            if id_token in name and name[0] != "."
        )
        return list(map(DataFile.named, sorted(names)))

    def read(self, dates: Dates = None, suffix: str = "") -> DataFrame:
        """Read the given dates, adding ``dt`` from the partition and ``stamp`` and ``batch_time`` from the file name."""
        landed_df = read_folders(self.spark, self.root, dates, suffix, self.schema)
        timestamp_str = F.substring_index("file_name", "-", 4)
        metadata_cols = {
            "dt": F.col("folder_date"),
            "stamp": timestamp_str,
            "batch_time": clock.parse_batch_timestamp_column(timestamp_str),
        }
        return landed_df.withColumns(
            {
                name: value
                for name, value in metadata_cols.items()
                if name not in landed_df.columns
            }
        )

    def read_matching(
        self, pattern: str, read_schema: StructType | None = None
    ) -> DataFrame:
        """Read the directories matching a glob, adding a ``folder`` column with their path relative to the root."""
        paths = [
            literal_glob(self.folder.path(name)) for name in self.folder.glob(pattern)
        ]
        depth = pattern.count("/") + 1
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        return read_avro(self.spark, paths, read_schema or self.schema).withColumn(
            "folder", folder
        )

    def read_files(self, files: Iterable[DataFile]) -> DataFrame:
        """Read exactly the given files, adding ``dt`` and ``batch_time`` columns."""
        records_df = read_avro_files(
            self.spark, [self.folder.path(file.name) for file in files], self.schema
        )
        day = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        ).try_cast("date")
        return records_df.withColumns(
            {"dt": day, "batch_time": parse_batch_time(F.col("_metadata.file_name"))}
        )

    def _write(
        self,
        rows: DataFrame,
        at: datetime | Column,
        folder: date | str | Column | None,
        gather: bool,
        attempt_dir: str,
    ) -> int:
        """Stage rows under ``<attempt_dir>/_millis=<batch time>/_folder=<folder>``, with the levels in either order.

        Static partition values go directly into the path instead of a column, which reduces or avoids sorting in tasks.
        On a mounted file system, rebalanced batches with a flat schema go to ``_task=<task>/<batch time>`` instead.
        """
        batch_millis = (
            clock.to_epoch_millis(at)
            if isinstance(at, datetime)
            else clock.epoch_millis(at)
        )
        partition_spec = {_MILLIS_COL: batch_millis} | (
            {} if folder is None else {_FOLDER_COL: folder}
        )
        static_partitions = [
            f"{key}={value}"
            for key, value in partition_spec.items()
            if not isinstance(value, Column)
        ]
        dynamic_partitions = {
            key: F.coalesce(
                value, F.raise_error("A row has no folder or no batch time")
            )
            for key, value in partition_spec.items()
            if isinstance(value, Column)
        }
        if dynamic_partitions:
            rows = rows.withColumns(dynamic_partitions)
        if self.schema:
            rows = conform_to_schema(rows, self.schema, keep=list(dynamic_partitions))
        if gather and dynamic_partitions:
            rows = rows.hint("rebalance", *dynamic_partitions)
        observation = Observation()
        output_dir = "/".join([attempt_dir, *static_partitions])
        with settings(rows.sparkSession, COALESCE_SETTINGS if gather else {}):
            if (
                gather
                and list(dynamic_partitions) == [_MILLIS_COL]
                and self.folder.mounted_path
                and is_flat_schema(self.schema)
            ):
                return write_partitioned_by_key(
                    rows, self.folder, output_dir, self.schema, _MILLIS_COL
                )
            observed_df = rows.observe(observation, F.count("*").alias("rows"))
            write_avro(
                observed_df,
                self.folder.path(output_dir),
                self.schema,
                list(dynamic_partitions),
            )
        return observation.get["rows"]

    def _publish(self, attempt_dir: str) -> None:
        move_tree(self.spark, self.folder, attempt_dir, _get_committed_name)
        self.folder.mark(f"_finished/{self._write_id(attempt_dir)}")

    @staticmethod
    def _write_id(attempt_dir: str) -> str:
        return basename(attempt_dir).partition("-")[0]


def _get_committed_name(name: str) -> str | None:
    """Return the final relative path of a staged file, or None if it is not a data file."""
    _, attempt_name, *partition_dirs, file_name = name.split("/")
    if not all("=" in segment for segment in partition_dirs):
        return None
    partition_spec = dict(segment.split("=") for segment in partition_dirs)
    if TASK_COL in partition_spec:
        batch_millis = file_name
        part_id = f"{partition_spec[TASK_COL]}.c000"
    elif match := _PART_FILE_PATTERN.match(file_name):
        batch_millis = partition_spec[_MILLIS_COL]
        part_id = ".".join(match.groups())
    else:
        return None
    batch_time = clock.from_epoch_millis(int(batch_millis))
    folder = unquote(partition_spec.get(_FOLDER_COL, batch_time.date().isoformat()))
    return f"{folder}/{clock.format_batch_timestamp(batch_time)}-{attempt_name.partition('-')[0]}-{part_id}.avro"
