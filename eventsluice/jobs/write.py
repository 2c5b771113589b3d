"""Write a batch of any schema to date-partitioned Snappy Avro: as is, deduplicated, transformed or validated.

``run_time`` defaults to now and determines the date partition and the file timestamps. Existing files in that
partition are preserved. Pass a ``write_id`` to make a call idempotent.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from eventsluice.functions.clock import BATCH_SECONDS, batch_time, utc_now
from eventsluice.functions.names import column
from eventsluice.operators.conform import conform_to_schema, check_required_fields
from eventsluice.operators.dedup import COPY_COUNT_COL, count_duplicates
from eventsluice.operators.promote import REASON_COL
from eventsluice.operators.transform import RecordFunction, map_records
from eventsluice.schemas import ENVELOPE_SCHEMA
from eventsluice.sinks.dated import DatePartitionedDataset
from eventsluice.sinks.quarantine import Quarantine

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DedupCounts:
    """Record counts for a batch before and after deduplication, plus one ``sample`` record."""

    records_in: int
    records_out: int
    sample: Row | None

    @property
    def removed(self) -> int:
        return self.records_in - self.records_out

    def __str__(self) -> str:
        return f"{self.records_in} records in, {self.records_out} out, {self.removed} removed; one is {self.sample}"


@dataclass(frozen=True)
class SplitCounts:
    """Counts of the rows written to the output and to the quarantine."""

    accepted: int
    rejected: int


def write_deduplicated(
    records: DataFrame,
    schema: str,
    output_root: str,
    run_time: datetime | None = None,
    write_id: str | None = None,
) -> DedupCounts | None:
    """Write distinct records and log the counts and a sample. Return None if ``write_id`` has already completed.

    The batch is read once and shuffled once; metrics are observed during the write.
    """
    output = DatePartitionedDataset(records.sparkSession, output_root, schema)
    if write_id and output.is_finished(write_id):
        return None
    observation = Observation()
    distinct_df = count_duplicates(records).observe(
        observation,
        F.coalesce(F.sum(COPY_COUNT_COL), F.lit(0)).alias("records_in"),
        F.count("*").alias("records_out"),
        F.first(F.struct(*map(column, records.columns))).alias("sample"),
    )
    output.append(distinct_df.drop(COPY_COUNT_COL), run_time, write_id=write_id)
    counts = DedupCounts(**observation.get)
    log.info("De-duplicated a batch into %s: %s", output.root, counts)
    return counts


def write_transformed(
    records: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    output_root: str,
    run_time: datetime | None = None,
    write_id: str | None = None,
) -> int:
    """Apply a DataFrame transformation, write the result with a new schema, and return the row count."""
    return DatePartitionedDataset(records.sparkSession, output_root, schema).append(
        transform(records), run_time, write_id=write_id
    )


def write_mapped(
    records: DataFrame,
    function: RecordFunction,
    schema: str,
    output_root: str,
    run_time: datetime | None = None,
    write_id: str | None = None,
) -> int:
    """Like :func:`write_transformed`, with a per-record Python function. Any invalid result fails the whole write."""
    transform = partial(map_records, function=function, schema=schema)
    return write_transformed(
        records, transform, schema, output_root, run_time, write_id
    )


def write_validated(
    df: DataFrame,
    schema: str,
    output_root: str,
    quarantine_root: str,
    run_time: datetime | None = None,
    write_id: str | None = None,
) -> SplitCounts:
    """Conform rows to the target schema and write them, quarantining any that are missing a required field.

    Fails before writing anything if a column cannot be widened to its target type.
    """
    spark = df.sparkSession
    run_time = run_time or utc_now()
    rejection_reason = check_required_fields(df, schema)
    valid_df = conform_to_schema(df.filter(rejection_reason.isNull()), schema)
    rejected_df = df.filter(rejection_reason.isNotNull()).select(
        rejection_reason.alias(REASON_COL), "*"
    )
    return SplitCounts(
        DatePartitionedDataset(spark, output_root, schema).append(
            valid_df, run_time, write_id=write_id
        ),
        Quarantine(spark, quarantine_root).keep(rejected_df, run_time, write_id),
    )


def append_batches(
    landed_df: DataFrame,
    output_root: str,
    schema: str = ENVELOPE_SCHEMA,
    interval_seconds: int = BATCH_SECONDS,
) -> int:
    """Append landed records under their batch timestamps and return the number of rows added.

    Rows already written for the same batch are skipped, once per existing occurrence. This makes it safe to load
    overlapping periods or to complete a partially written batch.
    """
    output = DatePartitionedDataset(landed_df.sparkSession, output_root, schema)
    batch_time_col = F.col("batch_time")
    timestamped_df = landed_df.withColumn(
        "batch_time", batch_time(F.col("landed_at"), interval_seconds)
    )
    batches_df = conform_to_schema(timestamped_df, schema, keep=["batch_time"])
    if not output.is_empty():
        dates = [
            day
            for (day,) in batches_df.select(batch_time_col.cast("date"))
            .distinct()
            .collect()
        ]
        existing_df = output.read(dates).join(
            batches_df.select(batch_time_col).distinct(), "batch_time", "left_semi"
        )
        batches_df = _except_all(
            batches_df, existing_df.select(*map(column, batches_df.columns))
        )
    return output.append(batches_df, batch_time_col, gather=True)


def _except_all(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the multiset difference, like ``exceptAll`` but with support for map columns."""
    signed_df = df.withColumn(COPY_COUNT_COL, F.lit(1)).union(
        other_df.withColumn(COPY_COUNT_COL, F.lit(-1))
    )
    counts_df = (
        signed_df.groupBy(*map(column, df.columns))
        .agg(F.sum(COPY_COUNT_COL).alias(COPY_COUNT_COL))
        .filter(F.col(COPY_COUNT_COL) > 0)
    )
    return counts_df.withColumn(
        COPY_COUNT_COL, F.explode(F.sequence(F.lit(1), COPY_COUNT_COL))
    ).drop(COPY_COUNT_COL)
