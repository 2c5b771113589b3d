"""Bucketed Parquet datasets that can be joined on the bucket column without a shuffle.

Spark only reads bucketing metadata from its catalog, so a path is temporarily registered as an external table for each
read or write.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from eventsluice.filesystem import Folder, literal_glob
from eventsluice.session import settings
from eventsluice.sinks.keyed import KeyedTable, Merge

# Limit the bucket size, since every join sorts each bucket in a single task.
BUCKET_BYTES = 512 << 20


def write_bucketed(rows: DataFrame, path: str, column: str, n_buckets: int) -> None:
    """Write bucketed Parquet to a new path without shuffling. Each task writes one file per bucket it has rows for."""
    with _temp_table_name(rows.sparkSession) as table_name:
        # Without this option, Spark treats the path as a glob when it resolves the written output.
        writer = rows.write.option("__globPaths__", "false")
        writer.bucketBy(n_buckets, column).saveAsTable(table_name, "parquet", path=path)


def read_bucketed(
    spark: SparkSession, pattern: str, columns: str, column: str, n_buckets: int
) -> DataFrame:
    """Read the directories matching a glob. They must share the same bucketing and the DDL schema in ``columns``."""
    location = pattern.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({column}) INTO {n_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


class BucketedTable(KeyedTable):
    """A keyed table bucketed by its first key, so that a join with new rows only shuffles the new rows.

    A new table starts with ``n_buckets`` (default: the number of shuffle partitions), and :meth:`grow` adds more as
    data accumulates. Each part records its own bucket count, so readers never apply the wrong bucketing to its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, Merge],
        n_buckets: int | None = None,
        snapshot_every: int = 100,
    ):
        super().__init__(spark, path, schema, keys, merge, snapshot_every)
        if not self.folder.exists("_buckets"):
            if self._current_parts():
                raise ValueError(f"{path} holds a table without buckets")
            self.folder.write_text(
                "_buckets",
                str(n_buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )

    @property
    def n_buckets(self) -> int:
        return self._buckets_of(self._current_parts())

    def grow(self) -> None:
        """Rebucket the table if the average bucket size exceeds ``BUCKET_BYTES``.

        The bucket count at least doubles, up to Spark's limit. This is the only step that shuffles existing rows, and
        the table must double in size before it happens again.
        """
        parts = self._current_parts()
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        required_buckets = math.ceil(
            sum(map(self.folder.n_bytes, parts)) / BUCKET_BYTES
        )
        if min(required_buckets, max_buckets) > self._buckets_of(parts):
            self.rebuild(min(2 * required_buckets, max_buckets))

    def rebuild(self, n_buckets: int | None = None, keep: Column | None = None) -> None:
        """Write a new snapshot, optionally filtered by ``keep``. An interrupted rebuild leaves the table unchanged."""
        rows = self.scan() if keep is None else self.scan().filter(keep)
        self._write(rows, self.next_version(), "snapshot", n_buckets=n_buckets)

    def aligned(self) -> AbstractContextManager:
        """Return a context that sets the number of shuffle partitions to the bucket count.

        Within it, rows grouped by the first key join to the table without another shuffle.
        """
        shuffle_conf = {"spark.sql.shuffle.partitions": str(self.n_buckets)}
        return settings(
            self.spark,
            shuffle_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
        )

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return super()._read_parts(parts)
        pattern = f"{literal_glob(self.folder.root)}/{{{','.join(parts)}}}"
        return read_bucketed(
            self.spark, pattern, self.schema, self.keys[0], self._buckets_of(parts)
        )

    def _buckets_of(self, parts: list[str]) -> int:
        bucket_counts = self.folder.numbers(f"{parts[0]}/_buckets") if parts else []
        return (
            bucket_counts[0]
            if bucket_counts
            else int(self.folder.read_text("_buckets"))
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.merge.items()
        ]
        return (
            rows.groupBy(*self.keys).agg(*agg_exprs)
            if agg_exprs
            else rows.select(*self.keys).distinct()
        )

    def _save(self, rows: DataFrame, path: str, n_buckets: int | None = None) -> None:
        n_buckets = n_buckets or self.n_buckets
        write_bucketed(
            self._merged(rows.repartition(n_buckets, self.keys[0])),
            path,
            self.keys[0],
            n_buckets,
        )
        Folder(self.spark, path).mark(f"_buckets/{n_buckets}")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    table_name = f"eventsluice_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
