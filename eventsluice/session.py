"""Spark session configuration and scratch storage shared by all executors."""

import atexit
import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar

from py4j.clientserver import ClientServer
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsluice.filesystem import Folder, run_in_parallel

log = logging.getLogger(__name__)

T = TypeVar("T")
CheckpointFunction = Callable[[DataFrame, str], DataFrame]

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Spark's default file open cost of 4 MB packs only a few small files into each task.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = "256k"

_FAST_READER_PROPERTY = "org.apache.avro.fastread"

# Once a table is materialized, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# (session, config key) -> the original value, followed by the override from each active context.
_config_overrides: dict[tuple[int, str], dict[object, str | None]] = {}
# Shared directory -> the ID that this run embeds in the names of its scratch directories there.
_scratch_ids: dict[str, str] = {}
# Python callback thread -> the calling JVM thread and its connection.
_callback_connections: dict[threading.Thread, tuple[JavaObject, JavaObject]] = {}
_lock = threading.Lock()


def build_session(app_name: str, endless: bool = False) -> SparkSession:
    """Build a Spark session for the jobs. Master, memory and other settings come from ``spark-submit``.

    Set ``endless`` for long-running jobs to also disable Avro's fast reader on executors that start later; see
    :func:`disable_fast_avro_reader`.
    """
    builder = (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
        # Capturing the Python call site of every expression triples the time to build a micro-batch's plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if endless:
        # Use an environment variable to extend the executors' Java options instead of replacing them.
        builder = builder.config(
            "spark.executorEnv.JDK_JAVA_OPTIONS", f"-D{_FAST_READER_PROPERTY}=false"
        )
    return tune_for_small_files(builder.getOrCreate())


def tune_for_small_files(spark: SparkSession) -> SparkSession:
    """Tune the session for reading many small files.

    List files with one task per core instead of one per file, and disable the listing cache since listings are never
    reused. Unless it is already set, lower the file open cost so that each task reads hundreds of small files. Also
    disable Avro's fast reader for the application.
    """
    disable_fast_avro_reader(spark)
    if spark.conf.get(_OPEN_COST_SETTING, None) is None:
        spark.conf.set(_OPEN_COST_SETTING, _OPEN_COST)
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    spark.conf.set("spark.sql.hive.filesourcePartitionFileCacheSize", 0)
    return spark


def disable_fast_avro_reader(spark: SparkSession) -> None:
    """Disable Avro's fast reader for the whole application, because it leaks memory for every file it reads.

    On a cluster, this only affects executors that are running, idle, and have not used Avro yet.
    """
    # In local mode, files are read in the driver JVM.
    getattr(
        spark._jvm, "org.apache.avro.generic.GenericData"
    ).get().setFastReaderEnabled(False)
    if spark.sparkContext.master.partition("[")[0] != "local":
        n_cores = spark.sparkContext.defaultParallelism
        method_args = map(
            F.lit, ("java.lang.System", "setProperty", _FAST_READER_PROPERTY, "false")
        )
        spark.range(0, n_cores, 1, n_cores).select(
            F.java_method(*method_args)
        ).collect()


def close_stale_callback_connections(spark: SparkSession) -> None:
    """Close Py4J callback connections whose JVM threads have terminated. Call this from a Spark callback.

    Each streaming query run calls back from a new thread, whose socket and Python thread would otherwise leak.
    """
    gateway = spark.sparkContext._gateway
    current_thread = threading.current_thread()
    with _lock:
        if current_thread not in _callback_connections and isinstance(
            gateway, ClientServer
        ):
            for stale_thread in [
                thread
                for thread, (jvm_thread, _) in _callback_connections.items()
                if not jvm_thread.isAlive()
            ]:
                _callback_connections.pop(stale_thread)[1].shutdown()
            connection = (
                gateway.java_gateway_server.getCallbackClient().getPerThreadConnection()
            )
            _callback_connections[current_thread] = (
                spark._jvm.Thread.currentThread(),
                connection,
            )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration.

    Contexts in different threads may overlap and exit in any order. The original value is restored when the last exits.
    """
    token = object()
    session_id = spark._jsparkSession.hashCode()
    with _lock:
        for key, value in values.items():
            previous_values = _config_overrides.get((session_id, key)) or {
                None: spark.conf.get(key, None)
            }
            spark.conf.set(key, value)
            _config_overrides[session_id, key] = previous_values | {token: value}
    try:
        yield
    finally:
        with _lock:
            for key in values:
                del _config_overrides[session_id, key][token]
                *older_values, value = _config_overrides[session_id, key].values()
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
                if not older_values:
                    del _config_overrides[session_id, key]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit. Lost partitions are recomputed."""
    # Compressing the cache takes longer than its few reads combined.
    with settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()


def run_jobs_concurrently(
    spark: SparkSession, job: Callable[[T], object], items: Iterable[T]
) -> None:
    """Run one Spark job per item concurrently, inheriting the caller's job group and scheduler pool."""
    run_in_parallel(inheritable_thread_target(spark)(job), items)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="eventsluice-", ignore_cleanup_errors=True
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The path of a new folder below the cluster's shared folder, ``spark.checkpoint.dir``.

    It is removed when the application ends. Only a local session may leave that setting out, and then gets a temporary
    folder.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = f"file:{Path(_get_local_temp_dir().name).resolve()}"
    with _lock:
        if shared_dir not in _scratch_ids:
            _scratch_ids[shared_dir] = uuid.uuid4().hex
            atexit.register(
                _remove_scratch, spark, shared_dir, _scratch_ids[shared_dir]
            )
    return f"{shared_dir.rstrip('/')}/{label}-{_scratch_ids[shared_dir]}-{uuid.uuid4().hex[:12]}"


def _remove_scratch(spark: SparkSession, shared: str, mark: str) -> None:
    try:
        folder = Folder(spark, shared)
        for name in folder.glob(f"*-{mark}-*"):
            folder.discard_own(name)
    except (OSError, Py4JError, PySparkException):
        log.info("Scratch folders are left behind in %s", shared)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics, so it only
    broadcasts the table in a join if it is small.
    """
    return _checkpoint_to_parquet(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[CheckpointFunction]:
    """Yield a checkpoint function like ``materialize`` whose tables and shuffle files are cleaned up on exit.

    Call ``materialize`` inside the context for any results that must outlive it.
    """
    folder = Folder(spark, new_scratch_path(spark, label))
    try:
        with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda rows, name: _checkpoint_to_parquet(
                rows, folder.path(f"{name}-{uuid.uuid4().hex}")
            )
    finally:
        folder.discard_own("")


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
