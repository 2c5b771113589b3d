"""Batch and streaming readers for Avro files in ``<root>/<yyyy-MM-dd>/<suffix>``.

Both return *landed records*: the four file metadata columns ``file_id``, ``folder_date``, ``file_name`` and
``landed_at`` (the file's modification time), followed by the record's own fields. The archived tables have the same
schema, so every operator and report works with either source.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from eventsluice.filesystem import Folder, literal_glob
from eventsluice.functions.clock import from_epoch_micros, to_epoch_millis
from eventsluice.functions.names import is_hidden
from eventsluice.schemas import ENVELOPE_SCHEMA
from eventsluice.sources.avro import (
    AVRO_FORMAT,
    read_avro,
    read_avro_files,
    to_struct_type,
)

STAGING = "staging"
FILE_METADATA_COLUMNS = ("file_id", "folder_date", "file_name", "landed_at")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"

# With the default maxFileAge, Spark skips files modified more than a week before the newest file.
_UNLIMITED_AGE_DAYS = 36_500
_MAX_RETAINED_STREAMS = 32

Dates = Iterable[date] | str | None


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def build_folder_glob(dates: Dates, suffix: str = "") -> str:
    """Build a glob for date partitions. ``dates`` is an iterable, a glob such as ``2024-03-*``, or None for all."""
    if dates is None:
        dates = DATE_GLOB
    elif not isinstance(dates, str):
        dates = (
            "{"
            + ",".join(sorted({day.isoformat() for day in dates}) or ["no-date"])
            + "}"
        )
    return f"{dates}/{suffix.strip('/')}".rstrip("/")


def exclude_hidden_files(landed_df: DataFrame) -> DataFrame:
    """Filter out rows from hidden files. All other files are included, even those ending in ``.tmp``."""
    return landed_df.filter(~is_hidden(F.col("file_name")))


def read_folders(
    spark: SparkSession,
    root: str,
    dates: Dates = None,
    suffix: str = "",
    schema: str | None = ENVELOPE_SCHEMA,
) -> DataFrame:
    """Read the landed records for ``dates``. Only those partitions are listed, and missing ones yield no rows."""
    folder = Folder(spark, root)
    paths = [
        literal_glob(folder.path(name))
        for name in folder.glob(build_folder_glob(dates, suffix))
    ]
    return _with_origin_columns(read_avro(spark, paths, schema), suffix)


def read_landed_files(
    spark: SparkSession,
    paths: list[str],
    suffix: str = "",
    schema: str = ENVELOPE_SCHEMA,
) -> DataFrame:
    """Read the landed records from an explicit list of files in date partitions."""
    return _with_origin_columns(read_avro_files(spark, paths, schema), suffix)


def list_folder_files(
    spark: SparkSession, root: str, dates: Dates = None, suffix: str = ""
) -> DataFrame:
    """Return one row per file for ``dates``, with the file metadata columns and ``path``. No files are opened."""
    folder = Folder(spark, root)
    paths = [
        literal_glob(folder.path(name))
        for name in folder.glob(build_folder_glob(dates, suffix))
    ]
    df = spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(paths)
    return _with_origin_columns(df, suffix).select(*FILE_METADATA_COLUMNS, "path")


def watch_folders(
    spark: SparkSession,
    root: str,
    dates: Dates = None,
    suffix: str = "",
    schema: str = ENVELOPE_SCHEMA,
    since: datetime | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the landed records from files modified at or after ``since``, oldest file first.

    New partitions are picked up as they appear, including after midnight. Every trigger lists all partitions matching
    ``dates``, and Spark tracks the name of every processed file so that it doesn't have to skip files with old
    modification times. See :mod:`eventsluice.streaming.rolling` for how to bound both costs. The byte limit takes
    precedence over the file limit.
    """
    pattern = _build_path_glob(spark, root, dates, suffix)
    df = _read_file_stream(
        spark, pattern, schema, max_files_per_trigger, max_bytes_per_trigger
    )
    return _with_origin_columns(_filter_modified_since(df, since), suffix)


def watch_listing(
    spark: SparkSession,
    root: str,
    dates: Dates = None,
    suffix: str = "",
    since: datetime | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Like :func:`watch_folders`, but emit one :func:`list_folder_files` row per file, even if it has no records."""
    pattern = _build_path_glob(spark, root, dates, suffix)
    df = _read_file_stream(
        spark, pattern, None, max_files_per_trigger, max_bytes_per_trigger
    )
    return _with_origin_columns(_filter_modified_since(df, since), suffix).select(
        *FILE_METADATA_COLUMNS, "path"
    )


def read_listed(
    files: DataFrame, schema: str = ENVELOPE_SCHEMA, **options: str
) -> DataFrame:
    """Read the listed files, with ``file_id`` as the first column. ``options`` are passed to Spark's reader."""
    paths = [file.path for file in files.select("path").collect()]
    return read_avro_files(files.sparkSession, paths, schema, **options).select(
        _file_id().alias("file_id"), "*"
    )


@lru_cache(_MAX_RETAINED_STREAMS)
def _read_file_stream(
    spark: SparkSession,
    pattern: str,
    schema: str | None,
    max_files: int | None,
    max_bytes: int | None,
) -> DataFrame:
    """Stream the records of matching files, or one ``binaryFile`` row per file if ``schema`` is None.

    Spark lists every matching file just to create the streaming DataFrame, even with an explicit schema. The DataFrame
    holds no listing or query state, so it is memoized and reused when a job restarts.
    """
    reader = _create_stream_reader(spark, max_files, max_bytes)
    if schema is None:
        return reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(pattern)
    return (
        reader.format(AVRO_FORMAT).schema(to_struct_type(spark, schema)).load(pattern)
    )


def _create_stream_reader(
    spark: SparkSession, max_files: int | None, max_bytes: int | None
) -> DataStreamReader:
    # Disable the listing cache so that each trigger picks the oldest of all currently visible files.
    reader = spark.readStream.options(
        maxFileAge=f"{_UNLIMITED_AGE_DAYS}d", maxCachedFiles=0
    )
    if max_bytes:
        return reader.option("maxBytesPerTrigger", max_bytes)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _filter_modified_since(df: DataFrame, since: datetime | None) -> DataFrame:
    """Filter on the modification time in ``_metadata``, so that Spark prunes older files without opening them."""
    if not since:
        return df
    return df.filter(
        F.col("_metadata.file_modification_time")
        >= F.timestamp_millis(F.lit(to_epoch_millis(since)))
    )


def _build_path_glob(spark: SparkSession, root: str, dates: Dates, suffix: str) -> str:
    return (
        f"{literal_glob(Folder(spark, root).root)}/{build_folder_glob(dates, suffix)}"
    )


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path")


def _with_origin_columns(df: DataFrame, suffix: str) -> DataFrame:
    path_depth = build_folder_glob("date", suffix).count("/") + 2
    relative_path = F.substring_index("_metadata.file_path", "/", -path_depth)
    metadata_cols = {
        "file_id": _file_id(),
        "folder_date": F.substring_index(relative_path, "/", 1).try_cast("date"),
        "file_name": F.col("_metadata.file_name"),
        "landed_at": from_epoch_micros(
            F.unix_micros(F.col("_metadata.file_modification_time"))
        ),
    }
    # Quarantined or relocated records already carry their original file metadata in these columns, so preserve it.
    missing_cols = [
        column.alias(name)
        for name, column in metadata_cols.items()
        if name not in df.columns
    ]
    return df.filter(~is_hidden(metadata_cols["file_name"])).select(*missing_cols, "*")
