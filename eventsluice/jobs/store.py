"""Compaction, merge and repartitioning jobs for the deduplicated store."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsluice.functions.clock import as_utc, event_date, utc_now
from eventsluice.functions.identity import record_digest
from eventsluice.functions.names import folder_name
from eventsluice.operators.dedup import drop_duplicates
from eventsluice.schemas import (
    COMMON_TYPES,
    ENVELOPE_SCHEMA,
    EVENT_FIELDS,
    field_names,
    optional_field,
    record_schema,
)
from eventsluice.session import run_jobs_concurrently, settings
from eventsluice.sinks.batches import Journal, Members
from eventsluice.sinks.bucketed import BucketedTable
from eventsluice.sinks.consumers import COMPACTION, Consumers, Writers
from eventsluice.sinks.dated import DataFile, DatePartitionedDataset, new_write_id
from eventsluice.sinks.digests import DigestIndex
from eventsluice.sources.folders import DATE_GLOB, build_folder_glob

UNKNOWN_DATE = "unknown"

# Coalesce shuffle partitions to produce well-sized files, even at the cost of parallelism.
_COMPACTION_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}

REPARTITIONED_SCHEMA = record_schema(
    "RefiledEnvelope",
    [
        *json.loads(ENVELOPE_SCHEMA)["fields"],
        optional_field("folder_date", {"type": "int", "logicalType": "date"}),
    ],
)


def compact(
    spark: SparkSession,
    store_root: str,
    dates: Iterable[date] | None = None,
    schema: str = ENVELOPE_SCHEMA,
) -> list[date]:
    """Compact each date partition into a few large, deduplicated files and return the dates that were compacted.

    Each date runs as a separate job with a single shuffle. Only the files that were read are retired, and only after
    their replacements are in place. A stream can therefore append concurrently, an interruption loses no data, and a
    rerun handles the remaining dates. Files that a stream still needs are skipped until a later run: those a parse job
    has not yet consumed, and those whose writer may replay its trigger. Batch membership is recorded before any file
    is moved, so that a late-arriving file still adds only the records missing from its batch.
    """
    store = DatePartitionedDataset(spark, store_root, schema)
    store.finish_pending()
    consumers = Consumers(spark, store_root)
    compacted_dates = []

    def compact_date(day: date) -> None:
        if _is_compacted(listed_files := store.files([day])):
            return
        # Writers register before writing, so the writer of every listed file is known at this point.
        writers = Writers(spark, store_root)
        if _is_compacted(
            files := consumers.taken_in(
                day, [file for file in listed_files if not writers.is_leased(file)]
            )
        ):
            return
        if Journal(store).covers(day):
            Members(store).keep(day, files)
        records = drop_duplicates(store.read_files(files).select(*field_names(schema)))
        store.replace(files, records, folder=day, write_id=consumers.compaction_id())
        compacted_dates.append(day)

    with settings(spark, _COMPACTION_CONF):
        run_jobs_concurrently(
            spark,
            compact_date,
            map(date.fromisoformat, store.folder.glob(build_folder_glob(dates))),
        )
    return sorted(compacted_dates)


def _is_compacted(files: Sequence[DataFile]) -> bool:
    write_ids = {file.write_id or "" for file in files}
    return len(write_ids) <= 1 and all(
        write_id.startswith(f"{COMPACTION}.") for write_id in write_ids
    )


def merge_new_records(
    landed_df: DataFrame, store_root: str, n_buckets: int | None = None
) -> list[DataFile]:
    """Append records not yet in any partition of the store, under their first landing date, and return the new files.

    The first merge builds a :class:`~eventsluice.sinks.digests.DigestIndex` with ``n_buckets`` buckets. Later merges
    shuffle only the incoming records and the digests of newly added files, unless the index has doubled in size and
    is rebucketed.
    """
    store = DatePartitionedDataset(landed_df.sparkSession, store_root, ENVELOPE_SCHEMA)
    write_id = new_write_id("merged")
    index = DigestIndex(store, n_buckets)
    new_df = index.unseen(landed_df)
    with index.table.aligned():
        store.append(
            new_df,
            folder=F.col("landed_at").cast("date"),
            write_id=write_id,
            gather=True,
        )
    return store.files_of(write_id)


def repartition_by_event_date(landed_df: DataFrame, output_root: str) -> int:
    """Write records partitioned by the UTC date of ``tss`` (or ``unknown``), keeping ``folder_date`` as a field."""
    folder = F.coalesce(event_date(F.col("tss")).cast("string"), F.lit(UNKNOWN_DATE))
    return DatePartitionedDataset(
        landed_df.sparkSession, output_root, REPARTITIONED_SCHEMA
    ).append(landed_df, folder=folder, gather=True)


def read_repartitioned(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of :func:`repartition_by_event_date`, deriving ``event_date`` from the partition folder."""
    records = DatePartitionedDataset(spark, root, REPARTITIONED_SCHEMA).read_matching(
        f"{{{DATE_GLOB},{UNKNOWN_DATE}}}"
    )
    return records.withColumn("event_date", F.col("folder").try_cast("date")).drop(
        "folder"
    )


def route_path(partition_cols: Sequence[str]) -> Column:
    """Build the path of a row's dataset, with one folder level per string column in ``partition_cols``."""
    return F.concat_ws("/", *(folder_name(F.col(name)) for name in partition_cols))


def route_by_columns(
    df: DataFrame,
    partition_cols: Sequence[str],
    output_root: str,
    run_time: datetime | None = None,
) -> int:
    """Write one deduplicated dataset per value of ``partition_cols``, at ``<output_root>/<value>/.../<run date>/``."""
    run_time = as_utc(run_time or utc_now())
    folder = F.concat(route_path(partition_cols), F.lit(f"/{run_time.date()}"))
    return DatePartitionedDataset(df.sparkSession, output_root).append(
        drop_duplicates(df), run_time, folder=folder, gather=True
    )


class EventTable:
    """One row per event, with the ``headers`` and ``tsl`` of its latest delivery (ordered by ``tsl``, then headers).

    Events are keyed and bucketed by digest. A merge reads only the table's digests and deliveries, without shuffling
    them, and writes only the changes: an event's fields on insert, and just the newer delivery on update. An older
    delivery never overwrites a newer one, so merges are idempotent and can run in any order.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        event_ddl = ", ".join(
            f"{name}: {data_type}"
            for name, data_type in (COMMON_TYPES | {"data": "string"}).items()
        )
        latest_ddl = "tsl: long, headers: string, version: long"
        table_ddl = f"digest binary, event struct<{event_ddl}>, inserted_by long, latest struct<{latest_ddl}>"
        merge_aggs = {
            "event": partial(F.first, ignorenulls=True),
            "inserted_by": F.min,
            "latest": F.max,
        }
        self._table = BucketedTable(
            spark, path, table_ddl, ["digest"], merge_aggs, n_buckets
        )

    def merge(self, records: DataFrame) -> int:
        """Upsert deliveries into the table and return the new version number."""
        self._table.grow()
        version = self._table.next_version()
        with self._table.aligned():
            self._table.upsert(self._changes(records, version), version)
        return version

    def _changes(self, records: DataFrame, version: int) -> DataFrame:
        version_col = F.lit(version).cast("long")
        digest = record_digest(EVENT_FIELDS).alias("digest")
        event = F.first(F.struct(*EVENT_FIELDS))
        latest_delivery = F.max(F.struct("tsl", "headers"))
        incoming_df = records.groupBy(digest).agg(
            event.alias("event"), latest_delivery.alias("new")
        )
        existing_df = (
            self._table.scan()
            .groupBy("digest")
            .agg(F.max(F.struct("latest.tsl", "latest.headers")).alias("old"))
        )
        joined_df = incoming_df.join(existing_df.hint("merge"), "digest", "left")
        is_insert = F.isnull("old")
        return joined_df.filter(is_insert | (F.col("new") > F.col("old"))).select(
            "digest",
            F.when(is_insert, F.col("event")).alias("event"),
            F.when(is_insert, version_col).alias("inserted_by"),
            F.struct("new.tsl", "new.headers", version_col.alias("version")).alias(
                "latest"
            ),
        )

    def read(self, since_version: int = 0) -> DataFrame:
        """Return all events with their ``action`` (``inserted``, ``updated`` or ``kept``) after ``since_version``."""
        table_df = self._table.scan()
        is_update = F.isnull("inserted_by")
        updates_df = (
            table_df.filter(is_update)
            .groupBy("digest")
            .agg(F.max("latest").alias("update"))
        )
        events_df = table_df.filter(~is_update).join(updates_df, "digest", "left")
        events_df = events_df.withColumn("latest", F.coalesce("update", "latest"))
        action = (
            F.when(F.col("inserted_by") > since_version, "inserted")
            .when(F.col("latest.version") > since_version, "updated")
            .otherwise("kept")
        )
        return events_df.select(
            "event.*", "latest.headers", "latest.tsl", action.alias("action")
        )
