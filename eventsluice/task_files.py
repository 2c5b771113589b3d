"""File operations that run in Spark tasks, so jobs with many files never collect names or contents on the driver.

Python workers have no Hadoop client, so they use PyArrow file systems. If PyArrow can't access a folder, such as on a
``viewfs`` mount, operations fall back to the driver's client and process a bounded page of files at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import batched, chain, islice
from posixpath import dirname
from urllib.parse import quote, urlsplit
from zlib import crc32

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventsluice.filesystem import Folder, run_in_parallel
from eventsluice.session import new_scratch_path

# Maximum number of file names the driver or a task holds at once. Moving this few is faster than launching a job.
PAGE_FILES = 256

_MAX_MOVE_TASKS = 64
# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
# Whether a task was able to open each file system, keyed by (scheme, host).
_reachability_cache: dict[tuple[str, str], bool] = {}


class TaskFolder:
    """Executor-side counterpart of :class:`~eventsluice.filesystem.Folder`, with the same method semantics."""

    def __init__(self, uri: str):
        self._fs, self._root = fs.FileSystem.from_uri(uri)

    def exists(self, name: str) -> bool:
        return self._fs.get_file_info(self._path(name)).type != fs.FileType.NotFound

    def walk(self, name: str, shard: int = 0, n_shards: int = 1) -> Iterator[str]:
        """Recursively yield one shard of a folder's files. Given enough subfolders, list only those in that shard."""
        entries = self._fs.get_file_info(
            fs.FileSelector(self._path(name), allow_not_found=True)
        )
        folders = {
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        }
        for entry in entries:
            child = f"{name}/{entry.base_name}"
            is_folder = entry.base_name in folders
            if is_folder and len(folders) < n_shards:
                yield from self.walk(child, shard, n_shards)
            elif crc32(child.encode()) % n_shards == shard:
                yield from self.walk(child) if is_folder else [child]

    def files(self, name: str) -> Iterator[fs.FileInfo]:
        """List a folder's files non-recursively, in arbitrary order."""
        entries = self._fs.get_file_info(
            fs.FileSelector(self._path(name), allow_not_found=True)
        )
        return (entry for entry in entries if entry.is_file)

    def move_all(self, moves: Mapping[str, str]) -> None:
        for name in set(map(dirname, moves.values())):
            self._fs.create_dir(self._path(name))
        run_in_parallel(lambda move: self._move(*move), moves.items())

    def open(self, name: str) -> pa.NativeFile:
        return self._fs.open_input_file(self._path(name))

    def copy(self, name: str, other: "TaskFolder", target: str) -> None:
        other._fs.create_dir(other._path(dirname(target)))
        with self.open(name) as source, other._fs.open_output_stream(
            other._path(target), compression=None
        ) as sink:
            while chunk := source.read(1 << 20):
                sink.write(chunk)

    def _move(self, source: str, target: str) -> None:
        try:
            self._fs.move(self._path(source), self._path(target))
        except OSError:
            if not self.exists(target):
                raise

    def _path(self, name: str) -> str:
        return f"{self._root}/{name}"


AnyFolder = Folder | TaskFolder


def resolve_task_uri(spark: SparkSession, folder: Folder) -> str | None:
    """Return a URI that tasks can use to open the folder, or None if they can't. Each file system is probed once."""
    if folder.mounted_path:
        return f"file://{quote(folder.mounted_path)}"
    scheme, host, *_ = urlsplit(folder.root)
    if scheme not in _SCHEMES:
        return None
    uri = f"{_SCHEMES[scheme]}://{host}{quote(folder.root.removeprefix(f'{scheme}://{host}'))}"

    def probe_access(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with suppress(OSError, pa.ArrowException):
            yield pa.record_batch({"exists": [TaskFolder(uri).exists("")]})

    if (scheme, host) not in _reachability_cache:
        _reachability_cache[scheme, host] = bool(
            spark.range(0, 1, 1, 1).mapInArrow(probe_access, "exists boolean").collect()
        )
    return uri if _reachability_cache[scheme, host] else None


def list_files(spark: SparkSession, uri: str, folders: Sequence[str]) -> DataFrame:
    """Return the ``folder``, ``name``, ``size`` and modification time in epoch ``millis`` of each file in ``folders``.

    Folders are relative to a ``uri`` from :func:`resolve_task_uri`. Each task holds one folder's listing at a time.
    """
    schema = StructType.fromDDL("folder string, name string, size long, millis long")
    arrow_schema = to_arrow_schema(schema)

    def list_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = TaskFolder(uri)
        for folder in (
            folders[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            for page in batched(task_folder.files(folder), 16 * PAGE_FILES):
                rows = (
                    (folder, file.base_name, file.size, file.mtime_ns // 1_000_000)
                    for file in page
                )
                yield pa.record_batch(list(map(list, zip(*rows))), arrow_schema)

    n_tasks = max(min(len(folders), spark.sparkContext.defaultParallelism), 1)
    return spark.range(0, len(folders), 1, n_tasks).mapInArrow(list_shard, schema)


def move_tree(
    spark: SparkSession,
    folder: Folder,
    below: str,
    target_of: Callable[[str], str | None],
) -> None:
    """Move each file under ``below`` to the path returned by ``target_of``, skipping files with no target.

    Moved files no longer appear in the listing, so a failed task or the whole call can safely be retried.
    """

    def plan_moves(names: Iterable[str]) -> Iterator[tuple[str, str]]:
        return ((name, target) for name in names if (target := target_of(name)))

    def move_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = TaskFolder(uri)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for page in batched(
                plan_moves(task_folder.walk(below, shard, n_shards)), PAGE_FILES
            ):
                task_folder.move_all(dict(page))
        yield from ()

    moves = plan_moves(folder.walk(below))
    first_page = list(islice(moves, PAGE_FILES))
    if len(first_page) == PAGE_FILES and (uri := resolve_task_uri(spark, folder)):
        n_shards = min(spark.sparkContext.defaultParallelism, _MAX_MOVE_TASKS)
        spark.range(0, n_shards, 1, n_shards).mapInArrow(
            move_shard, "id long"
        ).collect()
    else:
        for page in batched(chain(first_page, moves), PAGE_FILES):
            folder.move_all(dict(page))


def map_files(
    files: DataFrame,
    folders: Sequence[Folder],
    action: Callable[..., dict],
    result_ddl: str,
) -> DataFrame:
    """Add the columns returned by ``action(row, *folders)`` to each row. ``result_ddl`` is their DDL schema."""
    spark = files.sparkSession
    new_fields = StructType.fromDDL(result_ddl)
    schema = StructType([*files.schema, *new_fields])
    uris = [resolve_task_uri(spark, folder) for folder in folders]

    def apply_action(
        rows: pa.RecordBatch | pa.Table, handles: Sequence[AnyFolder]
    ) -> pa.Table:
        results = pa.Table.from_pylist(
            [action(row, *handles) for row in rows.to_pylist()],
            to_arrow_schema(new_fields),
        )
        return pa.table([*rows.columns, *results.columns], schema.names)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        handles = list(map(TaskFolder, uris))
        for batch in batches:
            yield from apply_action(batch, handles).to_batches()

    if all(uris):
        return files.mapInArrow(process_partition, schema)
    scratch = Folder(spark, new_scratch_path(spark, "files"))
    scratch.mark("")
    for page in batched(files.toLocalIterator(), 16 * PAGE_FILES):
        rows = pa.Table.from_pylist(
            [row.asDict() for row in page], to_arrow_schema(files.schema)
        )
        spark.createDataFrame(apply_action(rows, folders), schema).write.parquet(
            scratch.root, mode="append"
        )
    return spark.read.schema(schema).parquet(scratch.root)
