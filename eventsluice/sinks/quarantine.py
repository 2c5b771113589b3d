"""Quarantine sinks that store rejected records and corrupt files unmodified, along with the rejection reason."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventsluice.filesystem import Folder, literal_glob
from eventsluice.functions.clock import as_utc
from eventsluice.operators.promote import REASON_COL
from eventsluice.sinks.dated import DatePartitionedDataset
from eventsluice.sources.folders import BINARY_FILE_SCHEMA, Dates, build_folder_glob
from eventsluice.task_files import AnyFolder, map_files

_QUARANTINED_FILE_SCHEMA = "reason string, batch_time timestamp_ntz, path string, landed_at timestamp_ntz, copy string"


def default_quarantine_path(output_root: str) -> str:
    """Return a job's default quarantine path. Readers of the output skip it, as they only read date partitions."""
    return f"{output_root}/quarantine"


class Quarantine:
    """Stores rejected rows as Avro in ``<root>/<yyyy-MM-dd>/<reason>/``, using their own schema so any row fits."""

    def __init__(self, spark: SparkSession, root: str):
        self.data_set = DatePartitionedDataset(spark, root)
        self.root = self.data_set.root

    def keep(
        self, rejected_df: DataFrame, at: datetime | Column, write_id: str | None = None
    ) -> int:
        """Append rows partitioned by the date of ``at`` (a datetime or date/timestamp column) and return the count."""
        return self.data_set.append(
            rejected_df, folder=self._folder(at), write_id=write_id, gather=True
        )

    def replace(self, dates: Iterable[date], rejected_df: DataFrame, at: Column) -> int:
        """Overwrite all quarantined rows for the given dates with ``rejected_df``."""
        return self.data_set.replace(
            self.data_set.files(dates, "*"),
            rejected_df,
            folder=self._folder(at),
            gather=True,
        )

    def read(self, schema: StructType, dates: Dates = None) -> DataFrame:
        """Read quarantined rows with the given schema, optionally restricted to ``dates``."""
        return self.data_set.read_matching(build_folder_glob(dates, "*"), schema).drop(
            "folder"
        )

    @staticmethod
    def _folder(at: datetime | Column) -> Column:
        partition_date = (
            F.lit(as_utc(at).date()) if isinstance(at, datetime) else at.cast("date")
        )
        return F.concat(partition_date.cast("string"), F.lit("/"), F.col(REASON_COL))


class FileQuarantine:
    """Stores copies of corrupt files in ``<root>/files/``, plus metadata rows with each source path and reason."""

    def __init__(self, spark: SparkSession, root: str):
        self._rows = Quarantine(spark, root)
        self._spark, self._folder, self.root = (
            spark,
            self._rows.data_set.folder,
            self._rows.root,
        )

    def keep(
        self, files_df: DataFrame, source_root: str, write_id: str | None = None
    ) -> int:
        """Copy the listed files into quarantine in chunks and return the file count.

        ``files_df`` must include ``reason`` and ``batch_time``. Each copy's name is derived from the file's path and
        modification time, so quarantining the same file again overwrites the earlier copy.
        """
        if files_df.isEmpty():
            return 0
        source = Folder(self._spark, source_root)
        prefix = f"{source.root}/"

        def copy_file(file: dict, source: AnyFolder, target: AnyFolder) -> dict:
            name = f"files/{file['folder_date']}/{file['mark'] % 2**64:016x}.damaged"
            source.copy(file["path"].removeprefix(prefix), target, name)
            return {"copy": name}

        hashed_df = files_df.withColumn("mark", F.xxhash64("path", "landed_at"))
        copied_df = map_files(
            hashed_df, [source, self._folder], copy_file, "copy string"
        )
        return self._rows.keep(
            copied_df.select(*StructType.fromDDL(_QUARANTINED_FILE_SCHEMA).names),
            F.col("landed_at"),
            write_id,
        )

    def read(self) -> DataFrame:
        """Return each file's ``reason``, ``batch_time``, ``path``, ``landed_at`` and root-relative ``copy`` path."""
        return self._rows.read(StructType.fromDDL(_QUARANTINED_FILE_SCHEMA)).distinct()

    def read_with_content(self) -> DataFrame:
        """Like :meth:`read`, but add each file's ``content``. Files whose content is selected must fit in memory."""
        folders = [
            literal_glob(self._folder.path(name))
            for name in self._folder.glob("files/*")
        ]
        copies_df = (
            self._spark.read.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(folders)
        )
        return self.read().join(
            copies_df.select(
                F.substring_index("path", "/", -3).alias("copy"), "content"
            ),
            "copy",
        )
