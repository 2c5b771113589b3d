"""Reports on the sources of duplicates and the effectiveness of per-batch deduplication.

Every function expects landed records with hidden files excluded. Duplicates are counted by aggregation before any
other processing, and digests replace full records wherever they would be shuffled more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsluice.functions import clock
from eventsluice.functions.clock import BATCH_SECONDS, SECONDS_PER_DAY, SECONDS_PER_HOUR
from eventsluice.functions.identity import record_digest
from eventsluice.operators.dedup import (
    COPY_COUNT_COL,
    count_duplicates,
    group_by_wide_key,
)
from eventsluice.schemas import RECORD_FIELDS
from eventsluice.session import materialize

ACTION_FIELDS = ("rid", "snid", "tsc", "evtt")
DELAY_THRESHOLDS_SECONDS = (
    0,
    60,
    300,
    900,
    SECONDS_PER_HOUR,
    6 * SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
    3 * SECONDS_PER_DAY,
)


def _digest_column() -> Column:
    return record_digest(RECORD_FIELDS).alias("digest")


def _batch_time_column() -> Column:
    return clock.batch_time(F.col("landed_at")).alias("batch_time")


def audit_batches(landed_df: DataFrame) -> DataFrame:
    """Count each batch's ``files``, and its records before and after deduplication."""
    copy_counts = landed_df.groupBy(_batch_time_column(), *RECORD_FIELDS).count()
    record_counts = copy_counts.groupBy("batch_time").agg(
        F.sum("count").alias("records_in"), F.count("*").alias("records_out")
    )
    file_counts = landed_df.groupBy(_batch_time_column()).agg(
        F.count_distinct("file_id").alias("files")
    )
    return file_counts.join(record_counts, "batch_time").withColumn(
        "removed", F.col("records_in") - F.col("records_out")
    )


def count_cross_batch_duplicates(landed_df: DataFrame) -> DataFrame:
    """Break down each day's ``written`` count into new records and duplicates of records from earlier batches."""
    daily_counts = (
        landed_df.select(_digest_column(), _batch_time_column())
        .distinct()
        .withColumn("dt", F.col("batch_time").cast("date"))
        # Each record now has at most one row per batch. Repartition so the count and the window share one shuffle.
        .repartition("digest")
        .groupBy("digest", "dt")
        .agg(F.count("*").alias("batches"))
        .withColumn(
            "is_first", F.col("dt") == F.min("dt").over(Window.partitionBy("digest"))
        )
    )
    is_first_day = F.col("is_first")
    batch_count = F.col("batches")
    return daily_counts.groupBy("dt").agg(
        F.sum(batch_count).alias("written"),
        F.count_if(is_first_day).alias("first_time"),
        F.sum(F.when(is_first_day, batch_count - 1).otherwise(0)).alias(
            "leaked_same_day"
        ),
        F.sum(F.when(is_first_day, 0).otherwise(batch_count)).alias(
            "leaked_earlier_day"
        ),
    )


def summarize_duplicate_delays(
    landed_df: DataFrame, thresholds: Sequence[int] = DELAY_THRESHOLDS_SECONDS
) -> DataFrame:
    """Build a histogram of delays from a record's first batch to its duplicates, to help size a deduplication window.

    Returns one row per threshold in seconds, plus one with a null threshold for all longer delays. ``copies`` counts
    duplicates with a delay above the previous threshold and up to this one; ``share_caught`` is the cumulative share.
    """
    occurrences = landed_df.groupBy(
        _digest_column(), clock.epoch_seconds(_batch_time_column()).alias("second")
    ).count()
    delay = F.col("second") - F.min("second").over(Window.partitionBy("digest"))
    duplicate_count = F.col("count") - (F.col("delay") == 0).cast("int")
    cumulative_counts = [
        F.coalesce(
            F.sum(F.when(F.col("delay") <= threshold, duplicate_count)), F.lit(0)
        )
        for threshold in sorted(thresholds)
    ]
    totals = occurrences.withColumn("delay", delay).agg(
        F.array(F.lit(0), *cumulative_counts, F.sum(duplicate_count)).alias("caught")
    )
    running_total = F.col("caught")[F.col("pos") + 1]
    previous_total = F.col("caught")[F.col("pos")]
    return totals.select(
        "caught", F.posexplode(F.lit([*sorted(thresholds), None]))
    ).select(
        F.col("col").alias("up_to_seconds"),
        F.coalesce(running_total - previous_total, F.lit(0)).alias("copies"),
        F.try_divide(running_total, F.element_at("caught", -1)).alias("share_caught"),
    )


def compute_duplicate_rate_by_client(landed_df: DataFrame) -> DataFrame:
    """Compute duplicate counts and the duplicate rate per platform and client version."""
    return (
        count_duplicates(landed_df.select(*RECORD_FIELDS))
        .groupBy("plt", "ver")
        .agg(
            F.sum(COPY_COUNT_COL).alias("records"),
            F.count("*").alias("distinct_records"),
            F.count_if(F.col(COPY_COUNT_COL) > 1).alias("repeated_records"),
            F.max(COPY_COUNT_COL).alias("max_copies"),
        )
        .withColumn(
            "duplicate_share",
            (F.col("records") - F.col("distinct_records")) / F.col("records"),
        )
    )


def compare_batch_intervals(
    landed_df: DataFrame,
    intervals: Sequence[int] = (BATCH_SECONDS, 300, SECONDS_PER_HOUR, SECONDS_PER_DAY),
) -> DataFrame:
    """Compare deduplicated record counts and batch sizes across batch intervals, given in seconds.

    Every interval must be a multiple of the shortest and divide the longest, so a single pass can evaluate them all:
    an occurrence of a record is retained if its previous occurrence falls into a different batch of that length.
    """
    min_interval = min(intervals)
    max_interval = max(intervals)
    if any(seconds % min_interval or max_interval % seconds for seconds in intervals):
        raise ValueError(
            "Each interval must be a multiple of the shortest and divide the longest"
        )

    def ceil_to_batch(micros: Column, seconds: int) -> Column:
        return clock.ceil_to(micros, seconds * clock.MICROS_PER_SECOND)

    slot = F.col("slot")
    previous_slot = F.col("before")
    landed_micros = clock.epoch_micros(F.col("landed_at"))
    occurrences = landed_df.groupBy(
        _digest_column(), ceil_to_batch(landed_micros, min_interval).alias("slot")
    ).count()
    occurrence_window = Window.partitionBy(
        "digest", ceil_to_batch(slot, max_interval)
    ).orderBy(slot)
    deduplicated_counts = [
        F.count_if(
            ~ceil_to_batch(previous_slot, seconds).eqNullSafe(
                ceil_to_batch(slot, seconds)
            )
        )
        for seconds in intervals
    ]
    slot_counts = (
        occurrences.withColumn("before", F.lag(slot).over(occurrence_window))
        .groupBy("slot")
        .agg(
            F.sum("count").alias("records_in"),
            F.array(*deduplicated_counts).alias("kept"),
        )
    )
    interval_structs = [
        F.struct(
            F.lit(seconds).alias("interval_seconds"),
            ceil_to_batch(slot, seconds).alias("batch"),
            F.col("kept")[index].alias("records_out"),
        )
        for index, seconds in enumerate(intervals)
    ]
    batches = (
        slot_counts.select("records_in", F.inline(F.array(*interval_structs)))
        .groupBy("interval_seconds", "batch")
        .agg(
            F.sum("records_in").alias("records_in"),
            F.sum("records_out").alias("records_out"),
        )
    )
    # Add a placeholder row per interval so it appears with zero counts even if the input is empty.
    placeholder_rows = landed_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(intervals))).alias("interval_seconds")
    )
    return (
        batches.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("interval_seconds")
        .agg(
            F.count("batch").alias("batches"),
            F.sum("records_in").alias("records_in"),
            F.sum("records_out").alias("records_out"),
            F.max("records_in").alias("largest_batch"),
        )
        .fillna(0)
    )


def find_redelivered_files(landed_df: DataFrame) -> DataFrame:
    """Find files that contain the same multiset of records as an earlier file.

    The original is the first file to land, with ties broken by lowest ID. Each file's fingerprint is eight sums of
    20-bit hashes of its records' SHA-256 digests. Sums ignore order but not duplicates, and support partial
    aggregation, so a file's records never need to be shuffled to one task. Using only 20 bits avoids overflow even for
    a file with trillions of records.
    """
    hashes = [
        F.shiftrightunsigned(F.xxhash64(F.lit(salt), "digest"), 64 - 20)
        for salt in range(8)
    ]
    file_fingerprints = materialize(
        landed_df.select("file_id", "landed_at", _digest_column())
        .groupBy("file_id")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("records"),
            F.concat_ws(
                ":", *(F.sum(hash_col).cast("string") for hash_col in hashes)
            ).alias("content"),
        ),
        "files",
    )
    original_files = materialize(
        file_fingerprints.groupBy("content", "records")
        .agg(
            F.min_by("file_id", F.struct("landed_at", "file_id")).alias(
                "original_file_id"
            ),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1),
        "originals",
    )
    return (
        file_fingerprints.join(original_files, ["content", "records"])
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "original_file_id", "records")
    )


def find_most_duplicated_records(landed_df: DataFrame, top: int = 100) -> DataFrame:
    """Return the ``top`` most duplicated records, including ties, with their file count and landing time range.

    Ranks are derived from the ``top`` highest copy counts to avoid sorting the records. A second scan fetches the full
    fields for the top records only.
    """
    copy_counts = materialize(
        landed_df.groupBy(_digest_column())
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1"),
        "repeated",
    )
    top_counts = [
        row.copies
        for row in copy_counts.select("copies")
        .orderBy(F.desc("copies"))
        .limit(top)
        .collect()
    ]
    top_digests = copy_counts.filter(F.col("copies") >= min(top_counts, default=2))
    rank = F.array_position(F.lit(top_counts).cast("array<long>"), F.col("copies"))
    return (
        landed_df.withColumn("digest", _digest_column())
        .join(materialize(top_digests, "winners"), "digest")
        .groupBy("copies", *RECORD_FIELDS)
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select(
            rank.alias("copies_rank"),
            "copies",
            "files",
            "first_landed_at",
            "last_landed_at",
            *RECORD_FIELDS
        )
    )


def count_near_duplicate_differences(landed_df: DataFrame) -> DataFrame:
    """For each field, count the client actions whose records differ in it, and those that differ only in it.

    An action is keyed by install, session, client time and event type. It is *suspect* if it has multiple distinct
    records.
    """
    non_key_fields = [field for field in RECORD_FIELDS if field not in ACTION_FIELDS]

    def has_multiple_values(field: str) -> Column:
        is_partly_null = F.count(field).between(1, F.count("*") - 1)
        return (is_partly_null | ~F.min(field).eqNullSafe(F.max(field))).alias(field)

    action_diffs = (
        group_by_wide_key(landed_df.dropna(subset=list(ACTION_FIELDS)), ACTION_FIELDS)
        .agg(*map(has_multiple_values, non_key_fields))
        .withColumn(
            "differences", sum(F.col(field).cast("int") for field in non_key_fields)
        )
    )
    field_stats = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.count_if(F.col(field)).alias("differing_actions"),
            F.count_if(F.col(field) & (F.col("differences") == 1)).alias(
                "only_difference"
            ),
            F.count_if(F.col("differences") > 0).alias("suspect_actions"),
        )
        for field in non_key_fields
    ]
    return action_diffs.agg(F.array(*field_stats).alias("fields")).select(
        F.inline("fields")
    )
