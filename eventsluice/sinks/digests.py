"""Digest index for deduplicating incoming records against a store without rescanning the whole store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsluice.filesystem import literal_glob
from eventsluice.functions.clock import from_epoch_micros
from eventsluice.functions.identity import record_digest
from eventsluice.functions.names import is_hidden
from eventsluice.schemas import RECORD_FIELDS
from eventsluice.session import cached
from eventsluice.sinks.bucketed import BucketedTable
from eventsluice.sinks.dated import DatePartitionedDataset
from eventsluice.sinks.keyed import KeyedTable
from eventsluice.sources.arrivals import IN_PROGRESS_SUFFIX
from eventsluice.sources.folders import DATE_GLOB, list_folder_files, read_listed
from eventsluice.task_files import list_files, resolve_task_uri

_FILE_KEY_COLUMNS = ["folder_date", "file_name", "landed_at"]
# Compacting at this fraction of stale digests rewrites at most three rows per row dropped.
_MAX_STALE_FRACTION = 0.25


class DigestIndex:
    """Index in ``<store>/_digests`` that tracks the digest of every stored record and the files indexed so far.

    The index syncs itself with the store, so other jobs don't need to maintain it. Each date's digests belong to a
    *generation*. New files extend the current generation. If a file is deleted, the date's remaining files are
    reindexed into a new generation and the old one is ignored. The index is compacted once stale generations make up a
    quarter of it, and its bucket count increases as it grows.

    Only one process may use the index at a time. It is safe to delete when not in use and is rebuilt automatically.
    """

    def __init__(self, store: DatePartitionedDataset, n_buckets: int | None = None):
        spark = store.spark
        path = store.folder.path("_digests")
        self._store = store
        schema = "digest binary, generation long"
        self.table = BucketedTable(
            spark, f"{path}/records", schema, ["digest", "generation"], {}, n_buckets
        )
        schema = "folder_date date, file_name string, landed_at timestamp_ntz, generation long"
        self._files = KeyedTable(
            spark, f"{path}/files", schema, _FILE_KEY_COLUMNS, {"generation": F.max}
        )

    def unseen(self, landed_df: DataFrame) -> DataFrame:
        """Return the deduplicated records not yet in the store, with their earliest ``landed_at`` as the first column.

        Evaluate the result inside ``table.aligned()`` to shuffle ``landed_df`` only once and avoid shuffling the index.
        """
        is_current = F.col("generation").isin(self._catch_up())
        incoming = landed_df.groupBy(record_digest(RECORD_FIELDS).alias("digest"))
        incoming = incoming.agg(
            F.min(F.struct("landed_at", *RECORD_FIELDS)).alias("delivery")
        )
        existing_df = self.table.scan().filter(is_current).hint("merge")
        return incoming.join(existing_df, "digest", "left_anti").select("delivery.*")

    def _catch_up(self) -> list[int]:
        """Index the files missing from their date's generation and return the current generation of each date.

        This is idempotent: after a failure between the two upserts, the next call just reindexes the same files.
        """
        self._store.finish_pending()
        version = self.table.next_version()
        indexed_df = self._files.scan()
        latest_df = indexed_df.groupBy("folder_date").agg(
            F.max("generation").alias("generation")
        )
        indexed_df = indexed_df.join(
            latest_df, "generation", "left_semi"
        ).withColumnRenamed("generation", "read_into")
        new_generation = F.lit(version << 32).cast("long") + F.unix_date("folder_date")
        generation = F.coalesce(
            F.when(F.count("path") == F.count("*"), F.max("read_into")), new_generation
        )
        with self._listing() as listing_df, cached(
            listing_df.join(indexed_df, _FILE_KEY_COLUMNS, "full")
        ) as files_df:
            is_renewed = F.count_if(F.isnull("path") & F.isnotnull("file_name")) > 0
            is_deleted = is_renewed & (F.count("path") == 0)
            agg_exprs = (
                generation.alias("generation"),
                is_renewed.alias("is_renewed"),
                is_deleted.alias("is_gone"),
            )
            dates_df = files_df.groupBy("folder_date").agg(*agg_exprs)
            needs_indexing = F.isnotnull("path") & ~F.col("generation").eqNullSafe(
                F.col("read_into")
            )
            date_rows = dates_df.collect()
            with cached(
                files_df.join(dates_df, "folder_date").filter(needs_indexing)
            ) as pending_df:
                if not pending_df.isEmpty():
                    day = (
                        F.element_at(F.split("_metadata.file_path", "/"), -2)
                        .try_cast("date")
                        .alias("folder_date")
                    )
                    digests_df = read_listed(pending_df).select(
                        day, record_digest(RECORD_FIELDS).alias("digest")
                    )
                    digests_df = digests_df.join(
                        F.broadcast(dates_df), "folder_date"
                    ).select("digest", "generation")
                    self.table.upsert(digests_df.distinct(), version)
                    self._files.upsert(pending_df, self._files.next_version())
            if any(row.is_gone for row in date_rows):
                # A tombstone (null file name) ends the date's generation, so that restored files are reindexed.
                tombstones_df = dates_df.filter("is_gone").unionByName(
                    self._files.scan().limit(0), allowMissingColumns=True
                )
                self._files.upsert(tombstones_df, self._files.next_version())
        current_generations = [row.generation for row in date_rows]
        if any(row.is_renewed for row in date_rows):
            self._drop_all_but(current_generations)
        self.table.grow()
        return current_generations

    @contextmanager
    def _listing(self) -> Iterator[DataFrame]:
        """Yield the files Spark would read, with their ``path``. Executors list them if they can access the store."""
        spark = self._store.spark
        folder = self._store.folder
        name_col = F.col("name")
        if not (uri := resolve_task_uri(spark, folder)):
            yield list_folder_files(spark, folder.root).select(
                *_FILE_KEY_COLUMNS, "path"
            )
            return
        files_df = list_files(
            spark, uri, list(filter(folder.is_folder, folder.glob(DATE_GLOB)))
        )
        files_df = files_df.filter(
            (F.col("size") > 0)
            & ~is_hidden(name_col)
            & ~name_col.endswith(IN_PROGRESS_SUFFIX)
        ).select(
            F.col("folder").try_cast("date").alias("folder_date"),
            name_col.alias("file_name"),
            from_epoch_micros(F.col("millis") * 1_000).alias("landed_at"),
            F.concat_ws("/", F.lit(folder.root), "folder", name_col).alias("path"),
        )
        # Materialize the listing; otherwise a retried task could find a newer file and wrongly mark it as indexed.
        snapshot_dir = f"_digests/listing-{uuid.uuid4().hex}"
        try:
            files_df.write.parquet(folder.path(snapshot_dir))
            yield spark.read.schema(files_df.schema).parquet(
                literal_glob(folder.path(snapshot_dir))
            )
        finally:
            folder.discard_own(snapshot_dir)

    def _drop_all_but(self, generations: list[int]) -> None:
        is_current = F.col("generation").isin(generations)
        n_total, n_stale = (
            self.table.scan().agg(F.count("*"), F.count_if(~is_current)).first()
        )
        if n_stale and n_stale >= _MAX_STALE_FRACTION * n_total:
            self.table.rebuild(keep=is_current)
