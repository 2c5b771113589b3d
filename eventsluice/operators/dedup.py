"""Deduplication operators for exact duplicates, retries and equivalent JSON payloads.

All of them are aggregations, so partial aggregation merges duplicates within each task before the shuffle. A record that
makes up a third of the input therefore causes no skew. All comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from eventsluice.functions.identity import record_digest, record_hash
from eventsluice.functions.json_tree import meaning_digest
from eventsluice.functions.names import column
from eventsluice.operators.promote import is_object, with_members
from eventsluice.schemas import COMMON_FIELDS, EVENT_FIELDS, RECORD_FIELDS
from eventsluice.session import materialize

COPY_COUNT_COL = "_copies"

# Each retry gets its own server timestamp, and the client's IP address may change between attempts.
_RETRY_FIELDS = tuple(field for field in EVENT_FIELDS if field not in ("tss", "ip"))


def group_by_wide_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` prefixed with their hash, to speed up aggregations over strings or structs.

    Spark uses sort-based aggregation for these types, and the sort is fast only if the first key distinguishes groups.
    """
    return df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)


def count_duplicates(df: DataFrame, unordered: Sequence[str] = ()) -> DataFrame:
    """Return the distinct rows of any schema, with their occurrence counts appended as :data:`COPY_COUNT_COL`.

    Unlike ``dropDuplicates``, this supports maps at any nesting level and compares them regardless of entry order. The
    array columns named in ``unordered`` are also compared regardless of order, and are returned sorted.
    """
    keys = [
        F.sort_array(column(name)).alias(name) if name in unordered else column(name)
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(F.count("*").alias(COPY_COUNT_COL))


def drop_duplicates(df: DataFrame, unordered: Sequence[str] = ()) -> DataFrame:
    """Remove duplicate rows. See :func:`count_duplicates` for how rows are compared."""
    return count_duplicates(df, unordered).drop(COPY_COUNT_COL)


def find_new_records(
    landed_df: DataFrame, existing_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return the distinct records in ``landed_df`` but not ``existing_df``, prefixed with their earliest ``landed_at``.

    Uses a single shuffle, in which the existing side, usually much larger, contributes only digests.
    """
    digest = record_digest(fields).alias("digest")
    incoming_df = landed_df.select(
        digest, F.struct("landed_at", *fields).alias("delivery")
    )
    existing_digests_df = existing_df.select(digest, F.lit(True).alias("held"))
    return (
        incoming_df.unionByName(existing_digests_df, allowMissingColumns=True)
        .groupBy("digest")
        .agg(F.min("delivery").alias("delivery"), F.max("held").alias("held"))
        .filter(F.isnull("held"))
        .select("delivery.*")
    )


def get_first_deliveries(landed_df: DataFrame) -> DataFrame:
    """Return one row per event, with its first delivery's ``headers``, ``tsl`` and ``landed_at`` and a delivery count.

    Deliveries are ordered by ``landed_at``. Ties are broken by the smallest ``tsl``, then ``headers``, nulls last.
    """
    delivery = F.struct(
        "landed_at", F.isnull("tsl"), "tsl", F.isnull("headers"), "headers"
    )
    return (
        group_by_wide_key(landed_df, EVENT_FIELDS)
        .agg(F.min(delivery).alias("first"), F.count("*").alias("deliveries"))
        .select(
            *EVENT_FIELDS, "first.headers", "first.tsl", "first.landed_at", "deliveries"
        )
    )


def deduplicate_retries(df: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Return one row per retry burst: records differing only in ``tss`` and ``ip``, with no gap over ``gap_seconds``.

    Attempts are pre-aggregated into time buckets of up to 64 seconds, stored as bitmaps with one bit per second. A
    bucket is too short to contain a gap, so the gap-detection window processes one row per bucket regardless of the
    retry rate. Matching records without a server timestamp form a single burst.
    """
    bucket_bits = min(6, (gap_seconds + 1).bit_length() - 1)
    bucket_offset = F.col("tss").bitwiseAND(2**bucket_bits - 1).cast("int")
    buckets_df = df.groupBy(
        *_RETRY_FIELDS, F.shiftright("tss", bucket_bits).alias("span")
    ).agg(
        F.min("tss").alias("first_tss"),
        F.max("tss").alias("last_tss"),
        F.bit_count(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bucket_offset))
        ).alias("tries"),
        F.count("*").alias("deliveries"),
    )
    retry_window = Window.partitionBy("_hash", *_RETRY_FIELDS).orderBy("span")
    gap = F.try_subtract("first_tss", F.lag("last_tss").over(retry_window))
    return (
        buckets_df.withColumn("_hash", F.xxhash64(*_RETRY_FIELDS))
        .withColumn("starts", F.when(gap <= gap_seconds, 0).otherwise(1))
        .withColumn(
            "burst",
            F.sum("starts").over(
                retry_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("_hash", *_RETRY_FIELDS, "burst")
        .agg(
            F.min("first_tss").alias("first_tss"),
            F.max("last_tss").alias("last_tss"),
            F.coalesce(F.sum("tries"), F.lit(0)).alias("tries"),
            F.sum("deliveries").alias("deliveries"),
        )
        .drop("_hash", "burst")
    )


def deduplicate_equivalent_payloads(df: DataFrame) -> DataFrame:
    """Deduplicate events with semantically equal JSON payloads, keeping the lexicographically smallest serialization.

    Exact duplicates are removed first. Few of the remaining events share their common fields with another, and only
    those payloads are parsed. Payloads that are not strict JSON objects are compared as raw text.
    """
    data = F.col("data")
    common_hash = record_hash(COMMON_FIELDS).alias("_common")
    variant_counts_df = df.groupBy(common_hash).agg(
        F.count_distinct(record_digest(["data"])).alias("spellings")
    )
    shared_keys_df = materialize(
        variant_counts_df.filter("spellings > 1").select("_common"), "shared"
    )
    variants_df = count_duplicates(df.select(*EVENT_FIELDS)).select("*", common_hash)
    single_variant_df = variants_df.join(shared_keys_df, "_common", "left_anti")
    merged_df = (
        with_members(variants_df.join(shared_keys_df, "_common", "left_semi"), "data")
        .withColumns(
            {
                "meaning": meaning_digest(F.when(is_object(), data)),
                "broken": F.when(~is_object(), data),
            }
        )
        .groupBy("meaning", "broken", *COMMON_FIELDS)
        .agg(
            F.min("data").alias("data"),
            F.count("*").alias("spellings"),
            F.sum(COPY_COUNT_COL).alias("deliveries"),
        )
        .drop("meaning", "broken")
    )
    return merged_df.union(
        single_variant_df.select(*EVENT_FIELDS, F.lit(1), COPY_COUNT_COL)
    )


def deduplicate_by_key(
    df: DataFrame, key: Column, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Keep one complete record per key, deterministically choosing the smallest by field-wise comparison."""
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*fields)).alias("_record"))
        .select("*", "_record.*")
        .drop("_record")
    )
