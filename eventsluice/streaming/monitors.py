"""Monitoring tables updated incrementally from a stream of landed records.

Each monitor converts a trigger's rows into changes that can be merged in any order, and upserts them into a
:class:`~eventsluice.sinks.keyed.KeyedTable`, versioned by trigger ID. There is no watermark, so late records are never
dropped, and replaying a trigger is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsluice.functions import clock
from eventsluice.operators.parse import parse_events
from eventsluice.operators.promote import (
    MEMBERS_COL,
    REASON_COL,
    explode_members,
    with_key_types,
)
from eventsluice.schemas import EVENT_FIELDS, RECORD_FIELDS
from eventsluice.session import cached
from eventsluice.sinks.keyed import KeyedTable, Merge
from eventsluice.streaming.runner import StreamJob, StreamOptions, deduplicate_stream


class Monitor(ABC):
    """Base class for a table at ``path`` and the streaming job that updates it."""

    columns: str
    keys: Sequence[str]
    merge: Mapping[str, Merge]
    stateful = False

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = KeyedTable(spark, path, self.columns, self.keys, self.merge)

    def job(self, options: StreamOptions = StreamOptions()) -> StreamJob:
        """Return the job that :meth:`start` runs. It can use per-date checkpoints unless it is ``stateful``."""
        return StreamJob(self.table.spark, "monitor", self.path, options)

    def start(
        self, landed_df: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start updating the table from a stream of landed records, resuming from the last checkpoint."""
        job = StreamJob(landed_df.sparkSession, "monitor", self.path, options)
        return job.start(self.changes(landed_df), self.apply, self.stateful)

    def is_new(self) -> bool:
        return self.table.next_version() == 0

    def apply(self, changes_df: DataFrame, trigger_id: int) -> None:
        self.table.upsert(changes_df, trigger_id)

    @abstractmethod
    def changes(self, landed_df: DataFrame) -> DataFrame:
        """Return the stream of rows to merge into the table."""

    def read(self) -> DataFrame:
        """Return the current metrics."""
        return self.table.read()


class EventTimeCounts(Monitor):
    """Counts distinct records by event type and 5-minute server-time window: ``on_time`` or over an hour ``late``."""

    columns = "window_start long, evtt string, on_time long, late long"
    keys = ("window_start", "evtt")
    merge = {"on_time": F.sum, "late": F.sum}
    stateful = True
    window_seconds = 300
    grace_seconds = clock.SECONDS_PER_HOUR

    def changes(self, landed_df: DataFrame) -> DataFrame:
        windowed_df = landed_df.filter(
            clock.is_valid_epoch_seconds(F.col("tss"))
        ).withColumn("window_start", clock.floor_to(F.col("tss"), self.window_seconds))
        deadline = (
            F.col("window_start") + self.window_seconds + self.grace_seconds
        ) * clock.MICROS_PER_SECOND
        is_late = clock.epoch_micros(F.col("landed_at")) > deadline
        return deduplicate_stream(
            windowed_df, RECORD_FIELDS, "landed_at", self.keys
        ).select(
            *self.keys,
            (~is_late).cast("long").alias("on_time"),
            is_late.cast("long").alias("late")
        )


class PlayerState(Monitor):
    """Tracks each character's first and last server time, and its latest install, platform, version and session."""

    columns = "chid long, first_tss long, latest struct<tss: long, rid: string, plt: string, ver: string, snid: string>"
    keys = ("chid",)
    merge = {"first_tss": F.min, "latest": F.max}

    def changes(self, landed_df: DataFrame) -> DataFrame:
        return landed_df.filter(
            F.col("chid").isNotNull() & clock.is_valid_epoch_seconds(F.col("tss"))
        ).select(
            "chid",
            F.col("tss").alias("first_tss"),
            F.struct("tss", "rid", "plt", "ver", "snid").alias("latest"),
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .select("chid", "first_tss", "latest.*")
            .withColumnRenamed("tss", "last_tss")
        )


class SessionSummary(Monitor):
    """Tracks each session's distinct event count, event type count and duration. Sessions never expire.

    The table is keyed by session and event type, so types can be counted without storing an unbounded list.
    """

    columns = "chid long, snid string, evtt string, events long, first_tss long, last_tss long"
    keys = ("chid", "snid", "evtt")
    merge = {"events": F.sum, "first_tss": F.min, "last_tss": F.max}
    stateful = True

    def changes(self, landed_df: DataFrame) -> DataFrame:
        valid_df = landed_df.dropna(subset=["chid", "snid"]).filter(
            clock.is_valid_epoch_seconds(F.col("tss"))
        )
        metrics = {
            "events": F.lit(1).cast("long"),
            "first_tss": F.col("tss"),
            "last_tss": F.col("tss"),
        }
        events_df = deduplicate_stream(valid_df, EVENT_FIELDS, "tss", self.keys)
        return events_df.withColumns(metrics).select(*self.keys, *metrics)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("chid", "snid")
            .agg(
                F.sum("events").alias("events"),
                F.count("evtt").alias("event_types"),
                F.min("first_tss").alias("first_tss"),
                F.max("last_tss").alias("last_tss"),
            )
            .withColumn("duration_seconds", F.col("last_tss") - F.col("first_tss"))
        )


class RejectRates(Monitor):
    """Tracks the parser's rejection rate per landing hour and client version, with an ``alert`` flag."""

    columns = "hour_start timestamp_ntz, ver string, records long, rejected long"
    keys = ("hour_start", "ver")
    merge = {"records": F.sum, "rejected": F.sum}
    alert_from_records = 3
    alert_from_percent = 5

    def changes(self, landed_df: DataFrame) -> DataFrame:
        return parse_events(landed_df).select(
            clock.period_start(F.col("landed_at"), clock.SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            "ver",
            F.lit(1).cast("long").alias("records"),
            F.col(REASON_COL).isNotNull().cast("long").alias("rejected"),
        )

    def read(self) -> DataFrame:
        records = F.col("records")
        rejected = F.col("rejected")
        alert = (rejected >= self.alert_from_records) & (
            rejected * 100 >= records * self.alert_from_percent
        )
        return self.table.read().withColumns(
            {"reject_share": rejected / records, "alert": alert}
        )


class NewPayloadKeys(Monitor):
    """Detects schema drift by logging each event type's new payload keys, with their first landing time and version.

    Call :meth:`learn` with the stored records before the first start; this baseline becomes version 0 of the table.
    """

    columns = """
        evtt string, json_key string, known boolean,
        first struct<landed_at: timestamp_ntz, no_ver: boolean, ver: string>"""
    keys = ("evtt", "json_key")
    merge = {"known": F.max, "first": F.min}

    def learn(self, stored_df: DataFrame) -> None:
        """Mark the payload keys in these records as known. Reads nothing if the table is already initialized."""
        if not self.is_new():
            return
        keys_df = explode_members(
            with_key_types(stored_df, "data").select("evtt", MEMBERS_COL).distinct()
        )
        null_first_seen = F.lit(None).cast(self.table.read().schema["first"].dataType)
        self.table.upsert(
            keys_df.withColumns({"known": F.lit(True), "first": null_first_seen}), 0
        )

    def changes(self, landed_df: DataFrame) -> DataFrame:
        return with_key_types(landed_df, "data").select(
            "evtt", "ver", MEMBERS_COL, "landed_at"
        )

    def apply(self, changes_df: DataFrame, trigger_id: int) -> None:
        schemas_df = changes_df.groupBy("evtt", "ver", MEMBERS_COL).agg(
            F.min("landed_at").alias("landed_at")
        )
        first_seen = F.min(
            F.struct("landed_at", F.isnull("ver").alias("no_ver"), "ver")
        )
        keys_df = (
            explode_members(schemas_df)
            .groupBy(*self.keys)
            .agg(first_seen.alias("first"), F.lit(False).alias("known"))
        )
        join_cond = F.col("new.evtt").eqNullSafe(F.col("old.evtt")) & (
            F.col("new.json_key") == F.col("old.json_key")
        )
        # Update a key that was already reported only if a file listed out of order contains an earlier occurrence.
        needs_upsert = F.isnull("old.known") | (F.col("new.first") < F.col("old.first"))
        with cached(keys_df):
            updates_df = (
                keys_df.alias("new")
                .join(self.table.read(keys_df).alias("old"), join_cond, "left")
                .filter(needs_upsert)
            )
            self.table.upsert(updates_df.select("new.*"), trigger_id + 1)

    def read(self) -> DataFrame:
        new_keys_df = (
            self.table.read()
            .filter(~F.col("known"))
            .select(*self.keys, "first.landed_at", "first.ver")
        )
        return new_keys_df.toDF(*self.keys, "first_landed_at", "first_ver")
