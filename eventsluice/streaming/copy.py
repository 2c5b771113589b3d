"""Streaming jobs that copy records without deduplication, either unchanged or through a custom transformation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsluice.schemas import ENVELOPE_SCHEMA
from eventsluice.session import cached
from eventsluice.sinks.dated import DatePartitionedDataset
from eventsluice.sinks.keyed import KeyedTable
from eventsluice.sources.folders import read_listed, exclude_hidden_files
from eventsluice.streaming.runner import StreamJob, StreamOptions


def start_mirror_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    suffix: str = "",
    options: StreamOptions = StreamOptions(),
    *,
    schema: str = ENVELOPE_SCHEMA,
) -> StreamingQuery:
    """Copy records from new files in ``<input_root>/<date>/<suffix>`` to the same date partition, exactly once."""
    job = StreamJob(spark, "mirror", output_root, options, input_root, suffix)
    output = DatePartitionedDataset(spark, output_root, schema)

    def process_trigger(df: DataFrame, trigger_id: int) -> None:
        output.append(
            df, folder=F.col("folder_date"), write_id=job.write_id(trigger_id)
        )

    return job.start(job.watch(input_root, suffix, schema), process_trigger)


def start_transform_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    transform: Callable[[DataFrame], DataFrame],
    output_schema: str,
    suffix: str = "",
    options: StreamOptions = StreamOptions(),
    *,
    input_schema: str = ENVELOPE_SCHEMA,
) -> StreamingQuery:
    """Stream records from ``<input_root>/<date>/<suffix>``, apply ``transform`` and append the result.

    The transformation must preserve ``landed_at``, which determines each row's batch time. Any other column not in
    ``output_schema`` is dropped. Each trigger writes roughly one file per batch.
    """
    job = StreamJob(spark, "transform", output_root, options, input_root, suffix)
    output = DatePartitionedDataset(spark, output_root, output_schema)

    def process_trigger(df: DataFrame, trigger_id: int) -> None:
        output.append(
            transform(df),
            job.batch_time(),
            write_id=job.write_id(trigger_id),
            gather=True,
        )

    return job.start(job.watch(input_root, suffix, input_schema), process_trigger)


def start_logged_copy_job(
    listing: DataFrame,
    output_root: str,
    options: StreamOptions = StreamOptions(),
    read_records: Callable[[DataFrame], DataFrame] = read_listed,
) -> StreamingQuery:
    """Append the records from a stream of files and log every batch, including those with only empty files.

    Empty files don't appear in a record stream, so this job streams the file listing. ``read_records`` returns the
    listed files' records with their ``file_id``. An empty batch gets a row in :func:`read_interval_log` but no output
    file or folder.
    """
    spark = listing.sparkSession
    job = StreamJob(spark, "logged-copy", output_root, options)
    output = DatePartitionedDataset(spark, output_root, ENVELOPE_SCHEMA)
    interval_log = _interval_log_table(spark, output_root)

    def process_trigger(df: DataFrame, trigger_id: int) -> None:
        # Caching gives the listing size statistics, so Spark broadcasts it unless it is too large.
        with cached(df) as listing_df:
            if not (batch_range := job.span(listing_df)):
                return
            files_df = listing_df.select("file_id", "batch_time")
            records_df = read_records(listing_df)
            joined_df = records_df.join(files_df, "file_id")
            output.append(
                joined_df,
                F.col("batch_time"),
                write_id=job.write_id(trigger_id),
                gather=batch_range.is_backlog,
            )
            counts_df = files_df.join(
                joined_df.groupBy("file_id").count(), "file_id", "left"
            )
            metrics = {
                "files": F.lit(1).cast("long"),
                "empty_files": F.isnull("count").cast("long"),
                "records": F.coalesce("count", F.lit(0)),
            }
            interval_log.upsert(counts_df.withColumns(metrics), trigger_id)

    return job.start(
        exclude_hidden_files(listing).withColumn("batch_time", job.batch_time()),
        process_trigger,
    )


def read_interval_log(spark: SparkSession, output_root: str) -> DataFrame:
    """Return ``files``, ``empty_files`` and ``records`` counts and a ``written`` flag for each batch with files."""
    return (
        _interval_log_table(spark, output_root)
        .read()
        .withColumn("written", F.col("records") > 0)
    )


def _interval_log_table(spark: SparkSession, output_root: str) -> KeyedTable:
    columns = "batch_time timestamp_ntz, files long, empty_files long, records long"
    merge_funcs = {"files": F.sum, "empty_files": F.sum, "records": F.sum}
    return KeyedTable(
        spark, f"{output_root}/_interval_log", columns, ["batch_time"], merge_funcs
    )
