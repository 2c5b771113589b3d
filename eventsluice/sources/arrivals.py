"""Streaming source that discovers new files in date partitions without relisting unchanged folders.

Spark's file source fetches the status of every file on every trigger, so a long-running job slows down as its input
grows. This source checks each folder's modification time and only lists the folders that changed. Folders without a
usable modification time, as on object stores, are listed on every trigger. Each trigger's files are recorded in a
numbered *manifest* under ``notes_uri``, which makes replays deterministic.
"""

import heapq
import os
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from datetime import datetime
from fnmatch import fnmatchcase
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from eventsluice.filesystem import Folder
from eventsluice.functions.clock import from_epoch_micros, to_epoch_millis
from eventsluice.functions.names import HIDDEN_PREFIXES
from eventsluice.sources.folders import DATE_GLOB, read_landed_files

# A folder's mtime resolution may be too coarse to reflect a second change within this interval.
SETTLING_SECONDS = 5
# Copy tools can backdate a folder's mtime, so even unchanged folders are relisted at this interval.
_QUIET_PERIOD_SECONDS = 900
# The Hadoop shell adds this suffix while a copy is in progress, and Spark's readers skip such files.
IN_PROGRESS_SUFFIX = "._COPYING_"


def stream_new_files(
    spark: SparkSession,
    root_uri: str,
    notes_uri: str,
    suffix: str,
    since: datetime,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the root-relative ``name`` and ``landed_at`` of files modified at or after ``since``, oldest first.

    Both URIs come from :func:`~eventsluice.task_files.resolve_task_uri`. The manifests in ``notes_uri`` belong to a
    single checkpoint. The byte limit takes precedence over the file limit.
    """
    # Spark rejects a data source name that another session has registered while that session is active.
    source_cls = type(
        f"Arrivals{spark._jsparkSession.hashCode()}", (_FileArrivalSource,), {}
    )
    spark.dataSource.register(source_cls)
    limits = {
        "max_files": max_files_per_trigger or 0,
        "max_bytes": max_bytes_per_trigger or 0,
    }
    reader = spark.readStream.format(source_cls.name()).options(
        root=root_uri, notes=notes_uri, **limits
    )
    files = reader.options(
        suffix=suffix.strip("/"), since=to_epoch_millis(since)
    ).load()
    return files.select(
        "name", from_epoch_micros(F.col("millis") * 1_000).alias("landed_at")
    )


def read_new_files(
    files: DataFrame, root: Folder, suffix: str, schema: str
) -> DataFrame:
    """Read the landed records from one trigger's files, skipping missing files as Spark's file source does."""
    names = [file.name for file in files.select("name").collect()]
    while True:
        try:
            return read_landed_files(
                files.sparkSession, list(map(root.path, names)), suffix, schema
            )
        except AnalysisException:
            if (existing_names := list(filter(root.exists, names))) == names:
                raise
            names = existing_names


class NewFileScanner:
    """Finds files in ``<root>/<date>/<suffix>`` that have not already been discovered or passed to :meth:`remember`."""

    def __init__(self, uri: str, suffix: str):
        (self._fs, self._root), self._suffix = fs.FileSystem.from_uri(uri), suffix
        self._known: dict[str, set[str]] = defaultdict(set)
        # Folder -> (mtime, time that mtime was first observed, time of the last listing).
        self._looks: dict[str, tuple[int | None, float, float]] = {}

    def remember(self, name: str) -> None:
        folder, _, file_name = name.rpartition("/")
        self._known[folder].add(file_name)

    def new_files(self) -> Iterator[tuple[int, str, int]]:
        """Yield the modification time in epoch milliseconds, root-relative path and size of each new file."""
        for day in (
            name for name in self._names(self._root) if fnmatchcase(name, DATE_GLOB)
        ):
            if not self._may_have_changed(
                folder := f"{day}/{self._suffix}".rstrip("/")
            ):
                continue
            path = f"{self._root}/{folder}"
            names = [
                name
                for name in self._names(path) - self._known[folder]
                if not name.startswith(HIDDEN_PREFIXES)
            ]
            for name, file_info in zip(
                names, self._fs.get_file_info([f"{path}/{name}" for name in names])
            ):
                if file_info.is_file and not name.endswith(IN_PROGRESS_SUFFIX):
                    self._known[folder].add(name)
                    yield file_info.mtime_ns // 1_000_000, f"{folder}/{name}", file_info.size

    def _may_have_changed(self, folder: str) -> bool:
        status = self._fs.get_file_info(f"{self._root}/{folder}")
        if status.type != fs.FileType.Directory:
            return False
        mtime = status.mtime_ns if self._fs.type_name in ("local", "hdfs") else None
        now = time.monotonic()
        previous_mtime, first_seen_at, last_listed_at = self._looks.get(
            folder, (None, now, now)
        )
        if mtime is None or mtime != previous_mtime:
            first_seen_at = now
        elif (
            last_listed_at - first_seen_at >= SETTLING_SECONDS
            and now - last_listed_at < _QUIET_PERIOD_SECONDS
        ):
            return False
        self._looks[folder] = mtime, first_seen_at, now
        return True

    def _names(self, path: str) -> set[str]:
        if self._fs.type_name != "local":
            return {
                entry.base_name
                for entry in self._fs.get_file_info(
                    fs.FileSelector(path, allow_not_found=True)
                )
            }
        # Use os.listdir because PyArrow would stat every entry.
        try:
            return set(os.listdir(path))
        except FileNotFoundError:
            return set()


class _FileArrivalSource(DataSource):
    def schema(self) -> str:
        return "name string, millis long"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _FileArrivalStreamReader(self.options)


class _FileArrivalStreamReader(DataSourceStreamReader):
    """Stream reader whose offset is the number of manifests written so far."""

    def __init__(self, options: Mapping[str, str]):
        self._options = dict(options)
        self._since = int(options["since"])
        self._max_files = int(options["max_files"])
        self._max_bytes = int(options["max_bytes"])
        self._n_notes, self._waiting = 0, []

    def initialOffset(self) -> dict:
        return {"notes": 0}

    def latestOffset(self) -> dict:
        for file in self._lookout.new_files():
            if file[0] >= self._since:
                heapq.heappush(self._waiting, file)
        if self._waiting:
            mtimes_ms, names, _ = zip(*self._oldest())
            filesystem, folder = self._notes
            temp_path = f"{folder}/{uuid.uuid4().hex}.draft"
            pq.write_table(
                pa.table({"name": names, "millis": mtimes_ms}),
                temp_path,
                filesystem=filesystem,
            )
            filesystem.move(temp_path, f"{folder}/{self._n_notes}")
            self._n_notes += 1
        return {"notes": self._n_notes}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return list(map(InputPartition, range(start["notes"], end["notes"]))) or [
            InputPartition(None)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is not None:
            yield from self._note(partition.value).to_batches()

    @cached_property
    def _notes(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._options["notes"])

    @cached_property
    def _lookout(self) -> NewFileScanner:
        scanner, (filesystem, folder) = (
            NewFileScanner(self._options["root"], self._options["suffix"]),
            self._notes,
        )
        filesystem.create_dir(folder)
        while filesystem.get_file_info(f"{folder}/{self._n_notes}").is_file:
            for name in self._note(self._n_notes)["name"].to_pylist():
                scanner.remember(name)
            self._n_notes += 1
        return scanner

    def _note(self, number: int) -> pa.Table:
        filesystem, folder = self._notes
        with filesystem.open_input_file(f"{folder}/{number}") as file:
            return pq.ParquetFile(file).read()

    def _oldest(self) -> list[tuple[int, str, int]]:
        """Dequeue the oldest pending files up to the per-trigger limit, always taking at least one."""
        files = []
        batch_size = 0
        limit = self._max_bytes or self._max_files or len(self._waiting)
        while self._waiting:
            batch_size += self._waiting[0][2] if self._max_bytes else 1
            if files and batch_size > limit:
                break
            files.append(heapq.heappop(self._waiting))
        return files
