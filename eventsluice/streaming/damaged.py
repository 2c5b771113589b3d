"""Streaming deduplication that tolerates truncated and corrupt files of any size."""

import logging
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsluice.operators.promote import REASON_COL
from eventsluice.schemas import ENVELOPE_SCHEMA
from eventsluice.session import cached
from eventsluice.sinks.dated import DatePartitionedDataset
from eventsluice.sinks.keyed import KeyedTable
from eventsluice.sinks.quarantine import FileQuarantine
from eventsluice.sources.integrity import read_checked
from eventsluice.streaming.dedup import STAGING, DedupStage, NextStage
from eventsluice.streaming.runner import StreamJob, StreamOptions

log = logging.getLogger(__name__)


def guarded_dedup_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    staging_suffix: str = STAGING,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Return the job that :func:`start_guarded_dedup_job` runs for the same arguments."""
    return StreamJob(
        spark, "guarded-dedup", output_root, options, input_root, staging_suffix
    )


def start_guarded_dedup_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    staging_suffix: str = STAGING,
    options: StreamOptions = StreamOptions(),
    *,
    schema: str = ENVELOPE_SCHEMA,
    catch_up_at: datetime | None = None,
    next_stage: NextStage | None = None,
) -> StreamingQuery:
    """Like :func:`~eventsluice.streaming.dedup.start_dedup_job`, but skip all records from damaged files.

    Each damaged file is quarantined byte for byte, with its path and rejection reason; see :func:`read_damaged_files`.
    The integrity checks are described in :mod:`eventsluice.sources.integrity`.
    """
    job = guarded_dedup_job(spark, input_root, output_root, staging_suffix, options)
    stage = DedupStage(
        job, DatePartitionedDataset(spark, output_root, schema), next_stage
    )
    quarantine = _file_quarantine(spark, output_root)
    intake_log = _intake_log_table(spark, output_root)
    batch_time = F.col("batch_time")

    def process_trigger(listing_df: DataFrame, trigger_id: int) -> None:
        with ExitStack() as stack:
            files_df, records_df = read_checked(
                listing_df,
                input_root,
                schema,
                lambda df: stack.enter_context(cached(df)),
            )
            if count := quarantine.keep(
                files_df.filter(F.isnotnull(REASON_COL)),
                input_root,
                job.write_id(trigger_id),
            ):
                log.warning(
                    "%d damaged files were set aside below %s", count, output_root
                )
            stage.handle(stage.rows_of(records_df, batch_time), trigger_id)
            metrics = F.lit(1).cast("long").alias("files"), F.col("n_records").alias(
                "records_in"
            )
            intake_log.upsert(files_df.select(batch_time, *metrics), trigger_id)

    listing = job.watch_listing(input_root, staging_suffix)
    return job.start(
        listing.withColumn("batch_time", job.batch_time(catch_up_at)), process_trigger
    )


def read_damaged_files(spark: SparkSession, output_root: str) -> DataFrame:
    """Return the quarantined files; see :meth:`~eventsluice.sinks.quarantine.FileQuarantine.read_with_content`."""
    return _file_quarantine(spark, output_root).read_with_content()


def read_intake_log(spark: SparkSession, output_root: str) -> DataFrame:
    """Return ``files``, ``damaged_files``, ``records_in`` (intact files) and ``records_out`` (stored) per batch."""
    stored_df = DatePartitionedDataset(spark, output_root, ENVELOPE_SCHEMA).read()
    log_df = _intake_log_table(spark, output_root).read()
    for col_name, df in (
        ("damaged_files", _file_quarantine(spark, output_root).read()),
        ("records_out", stored_df),
    ):
        log_df = log_df.join(
            df.groupBy("batch_time").agg(F.count("*").alias(col_name)),
            "batch_time",
            "left",
        )
    return log_df.fillna(0).select(
        "batch_time", "files", "damaged_files", "records_in", "records_out"
    )


def _file_quarantine(spark: SparkSession, output_root: str) -> FileQuarantine:
    return FileQuarantine(spark, f"{output_root}/damaged")


def _intake_log_table(spark: SparkSession, output_root: str) -> KeyedTable:
    columns = "batch_time timestamp_ntz, files long, records_in long"
    merge_funcs = {"files": F.sum, "records_in": F.sum}
    return KeyedTable(
        spark, f"{output_root}/_intake_log", columns, ["batch_time"], merge_funcs
    )
