"""Delivery completeness and reconciliation reports for collector data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsluice.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    batch_time,
    epoch_micros,
    floor_div,
    floor_to,
    to_epoch_millis,
)
from eventsluice.functions.identity import record_digest
from eventsluice.functions.names import is_hidden
from eventsluice.operators.dedup import COPY_COUNT_COL, count_duplicates
from eventsluice.operators.parse import parse_events
from eventsluice.operators.promote import REASON_COL
from eventsluice.schemas import RECORD_FIELDS
from eventsluice.session import materialize
from eventsluice.sources.folders import exclude_hidden_files


def audit_files(listing_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return each file's record count, its ``status``, and whether it landed in an earlier day's partition.

    The status is the first match among ``unlisted``, ``hidden``, ``empty``, ``unfinished`` and ``ok``.
    """
    file_name = F.col("file_name")
    status = (
        F.when(file_name.isNull(), "unlisted")
        .when(is_hidden(file_name), "hidden")
        .when(F.isnull("count"), "empty")
        .when(file_name.endswith(".tmp"), "unfinished")
        .otherwise("ok")
    )
    return listing_df.join(
        landed_df.groupBy("file_id").count(), "file_id", "full"
    ).select(
        "file_id",
        F.coalesce("count", F.lit(0)).alias("records"),
        status.alias("status"),
        (F.col("landed_at").cast("date") > F.col("folder_date")).alias("in_old_folder"),
    )


def find_collector_gaps(
    listing_df: DataFrame, threshold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a collector's consecutive deliveries.

    No such gap fits inside a time bucket of that length, so each bucket is reduced to its first and last delivery
    before a collector's buckets are sorted.
    """
    time_bucket = floor_to(
        epoch_micros(F.col("landed_at")), threshold_seconds * MICROS_PER_SECOND
    ).alias("period")
    gap_micros = epoch_micros(F.col("gap_end")) - epoch_micros(F.col("gap_start"))
    return (
        exclude_hidden_files(listing_df)
        .filter(F.col("collector").isNotNull())
        .groupBy("collector", time_bucket)
        .agg(F.min("landed_at").alias("gap_end"), F.max("landed_at").alias("last"))
        .withColumn(
            "gap_start",
            F.lag("last").over(Window.partitionBy("collector").orderBy("period")),
        )
        .filter(gap_micros > threshold_seconds * MICROS_PER_SECOND)
        .select(
            "collector",
            "gap_start",
            "gap_end",
            floor_div(gap_micros, MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def reconcile_daily_counts(landed_df: DataFrame) -> DataFrame:
    """Break down each day's ``landed`` count into ``hidden``, ``duplicates``, ``rejected`` and ``parsed``.

    Expects all landed records, including those from hidden files.
    """
    in_hidden_file = F.col("is_hidden")
    copy_count = F.col(COPY_COUNT_COL)
    batched_df = landed_df.select(
        batch_time(F.col("landed_at")).alias("batch_time"),
        is_hidden(F.col("file_name")).alias("is_hidden"),
        *RECORD_FIELDS,
    )
    return (
        parse_events(count_duplicates(batched_df))
        .groupBy(F.col("batch_time").cast("date").alias("dt"))
        .agg(
            F.sum(copy_count).alias("landed"),
            F.sum(F.when(in_hidden_file, copy_count).otherwise(0)).alias("hidden"),
            F.sum(F.when(in_hidden_file, 0).otherwise(copy_count - 1)).alias(
                "duplicates"
            ),
            F.count_if(~in_hidden_file & F.col(REASON_COL).isNotNull()).alias(
                "rejected"
            ),
            F.count_if(~in_hidden_file & F.isnull(REASON_COL)).alias("parsed"),
        )
    )


def find_stranded_records(landed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count the distinct ``records`` in each hidden or unfinished file, and how many of them are ``stranded``.

    A record is stranded if it is in neither a finished, visible file nor the store. A file with no stranded records is
    safe to delete; stranded records in a hidden file will never be delivered. Expects all landed records.
    """
    digest = record_digest(RECORD_FIELDS).alias("digest")
    file_name = F.col("file_name")
    is_hidden_or_tmp = is_hidden(file_name) | file_name.endswith(".tmp")
    candidates = materialize(
        landed_df.filter(is_hidden_or_tmp)
        .select("file_id", "file_name", digest)
        .distinct(),
        "doubtful",
    )
    delivered_digests = (
        landed_df.filter(~is_hidden_or_tmp)
        .select(digest)
        .union(stored_df.select(digest))
        .distinct()
    )
    return (
        candidates.join(
            delivered_digests.withColumn("is_safe", F.lit(True)), "digest", "left"
        )
        .groupBy("file_id", "file_name")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("is_safe")).alias("stranded"),
        )
    )


def summarize_reject_reasons(landed_df: DataFrame) -> DataFrame:
    """Count the ``records`` that fail parsing and the affected ``players`` per landing date, client version and reason.

    Each row includes the lexicographically smallest payload as an ``example`` to help debug the client.
    """
    return (
        parse_events(landed_df)
        .filter(F.col(REASON_COL).isNotNull())
        .groupBy(F.col("landed_at").cast("date").alias("dt"), "ver", REASON_COL)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("chid").alias("players"),
            F.min("data").alias("example"),
        )
    )


def hourly_forecast(
    records: DataFrame,
    start: datetime,
    training_days: int = 5,
    forecast_hours: int = 48,
) -> DataFrame:
    """Return ``expected`` and ``actual`` distinct record counts per event type for each hour after a training period.

    The forecast is the type's mean volume at that hour of the day over the ``training_days`` from ``start``; data
    outside that period does not affect it. Event types with no training data are excluded.
    """
    start_seconds = to_epoch_millis(start) // 1_000
    training_hours = 24 * training_days
    hour, volume = F.col("hour"), F.col("volume")
    in_period = F.col("tss").between(
        start_seconds,
        start_seconds + (training_hours + forecast_hours) * SECONDS_PER_HOUR - 1,
    )
    hourly_volumes = (
        records.filter(F.col("evtt").isNotNull() & in_period)
        .select(*RECORD_FIELDS)
        .distinct()
        .groupBy(
            "evtt",
            floor_div(F.col("tss") - start_seconds, SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(F.count("*").alias("volume"))
    )
    # The map is bounded: each event type has at most one entry per hour of the period.
    volumes_by_type = hourly_volumes.groupBy("evtt").agg(
        F.map_from_entries(F.collect_list(F.struct(hour, volume))).alias("volumes")
    )

    def get_volume(hour_index: Column) -> Column:
        return F.coalesce(
            F.try_element_at("volumes", hour_index.cast("long")), F.lit(0)
        )

    mean_volume = (
        sum(get_volume(hour % 24 + 24 * day) for day in range(training_days))
        / training_days
    )
    return (
        volumes_by_type.filter(F.array_min(F.map_keys("volumes")) < training_hours)
        .withColumn(
            "hour",
            F.explode(
                F.sequence(
                    F.lit(training_hours), F.lit(training_hours + forecast_hours - 1)
                )
            ),
        )
        .select(
            "evtt",
            (hour.cast("long") * SECONDS_PER_HOUR + start_seconds).alias("hour_start"),
            get_volume(hour).alias("actual"),
            mean_volume.alias("expected"),
        )
    )
