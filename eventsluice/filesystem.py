"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from posixpath import basename, dirname
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_PARALLEL_CALLS = 16


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def run_in_parallel(func: Callable[[T], object], items: Iterable[T]) -> None:
    """Run I/O-bound file system or Spark calls in a thread pool, and raise the first error."""
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        list(pool.map(func, items))


class HadoopFile:
    """An open file with a PyArrow-style interface for random-access reads."""

    def __init__(self, stream, size: int):
        self._stream, self._size = stream, size

    def __enter__(self) -> "HadoopFile":
        return self

    def __exit__(self, *_) -> None:
        self._stream.close()

    def size(self) -> int:
        return self._size

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        self._stream.seek(offset)
        return bytes(self._stream.readNBytes(n_bytes))


class Folder:
    """A directory on a Hadoop file system. Methods take and return paths relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(root))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._fs.makeQualified(path).toString()
        self.mounted_path = (
            self.root.removeprefix("file:") if self.root.startswith("file:") else None
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.getFileStatus(self._hadoop_path(name)).isDirectory()

    def n_bytes(self, name: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._hadoop_path(name)).getLength()

    def last_change(self, name: str) -> int | None:
        """Return a directory's modification time in epoch milliseconds; None on object stores, which don't track it."""
        if not self.exists(name):
            return None
        path = self._hadoop_path(name)
        is_hierarchical_fs = self._fs.resolvePath(path).toUri().getScheme() in (
            "file",
            "hdfs",
        )
        return (
            self._fs.getFileStatus(path).getModificationTime()
            if is_hierarchical_fs
            else None
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths of the files and directories that match a Hadoop glob pattern."""
        statuses = self._fs.globStatus(
            self._new_path(f"{literal_glob(self.root)}/{pattern}")
        )
        if not statuses:
            return []
        # Join the paths in the JVM: fetching them individually would cost several Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path[len(self.root) + 1 :] for path in joined_paths.split("\0"))

    def names(self, name: str) -> list[str]:
        """List a directory's entry names in arbitrary order. Avoids per-entry stat calls on a mounted file system."""
        if self.mounted_path:
            return [entry for entry, _ in self._entries(name)]
        return list(map(basename, self.glob(f"{literal_glob(name)}/*".lstrip("/"))))

    def numbers(self, name: str) -> list[int]:
        """List the directory entries with integer names, parsed as integers."""
        entries = map(basename, self.glob(f"{literal_glob(name)}/*"))
        return [int(entry) for entry in entries if re.fullmatch("-?[0-9]+", entry)]

    def walk(self, name: str) -> Iterator[str]:
        """Recursively yield the files under a directory in arbitrary order. Entries are listed lazily."""
        for entry, is_dir in self._entries(name):
            yield from self.walk(f"{name}/{entry}") if is_dir else [f"{name}/{entry}"]

    def open(self, name: str) -> HadoopFile:
        path = self._hadoop_path(name)
        return HadoopFile(self._fs.open(path), self._fs.getFileStatus(path).getLen())

    def copy(self, name: str, target_dir: "Folder", target: str) -> None:
        """Copy a file to ``target`` in a directory on any file system, overwriting any previous attempt."""
        source_args = (self._fs, self._hadoop_path(name))
        target_args = (target_dir._fs, target_dir._hadoop_path(target))
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            *source_args, *target_args, False, self._fs.getConf()
        )

    def mark(self, name: str) -> None:
        """Create a marker as an empty directory, so concurrent jobs can create the same one without conflict."""
        if self.mounted_path:
            # Without its native library, Hadoop spawns a process for every directory and file it creates.
            os.makedirs(f"{self.mounted_path}/{name}", exist_ok=True)
        elif not self._fs.mkdirs(self._hadoop_path(name)):
            raise OSError(f"Could not create {self.path(name)}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        if self.mounted_path:
            self.mark(dirname(name))
            stream = open(f"{self.mounted_path}/{temp_name}", "xb")
        else:
            stream = self._fs.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._move(temp_name, name)

    def move_all(self, moves: Mapping[str, str]) -> None:
        """Move files to their target paths. Idempotent: a file already at its target counts as moved."""
        target_dirs = set(map(dirname, moves.values()))
        if not self.mounted_path:
            run_in_parallel(self.mark, target_dirs)
            run_in_parallel(lambda move: self._move(*move), moves.items())
            return
        # On a mounted file system, going through the JVM would take 100x as long as the rename itself.
        for name in target_dirs:
            os.makedirs(f"{self.mounted_path}/{name}", exist_ok=True)
        for source, target in moves.items():
            try:
                os.rename(
                    f"{self.mounted_path}/{source}", f"{self.mounted_path}/{target}"
                )
            except FileNotFoundError:
                if not self.exists(target):
                    raise

    def discard_own(self, name: str) -> None:
        """Recursively delete a file or directory. Only for paths that the caller named and created in this run."""
        self._fs.delete(self._hadoop_path(name), True)

    def _entries(self, name: str) -> Iterator[tuple[str, bool]]:
        if self.mounted_path:
            if os.path.isdir(path := f"{self.mounted_path}/{name}"):
                with os.scandir(path) as entries:
                    yield from ((entry.name, entry.is_dir()) for entry in entries)
        elif self.exists(name):
            entries = self._fs.listStatusIterator(self._hadoop_path(name))
            while entries.hasNext():
                entry = entries.next()
                yield entry.getPath().getName(), entry.isDirectory()

    def _move(self, source: str, target: str) -> None:
        if not self._fs.rename(
            self._hadoop_path(source), self._hadoop_path(target)
        ) and not self.exists(target):
            raise OSError(f"Could not move {self.path(source)} to {self.path(target)}")

    def _hadoop_path(self, name: str):
        return self._new_path(self.path(name))
