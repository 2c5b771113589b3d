"""DataFrame and Column helpers shared by the operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eventsluice.session import CheckpointFunction, settings, workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@contextmanager
def text_workspace(spark: SparkSession, label: str) -> Iterator[CheckpointFunction]:
    """Open a workspace that caps Arrow batches at a few megabytes to limit buffering in both the JVM and Python."""
    with settings(spark, _SMALL_BATCH_CONF), workspace(spark, label) as checkpoint:
        yield checkpoint


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def text_key() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(text_or_empty())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if it is used inside an array function."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def deduplicate_docs(docs: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``extra_keys``. Avoids shuffling the text if all IDs are already unique."""
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return docs.dropDuplicates(["doc_id", *extra_keys])


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so a table that grows with the corpus is never broadcast and the plan stays stable."""
    return df.hint("merge")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column], how: str
) -> tuple[DataFrame, str]:
    """Join ``lookup_df`` on null-safe equality between its columns and the expressions in ``join_keys``.

    The lookup row is added as a struct column whose name is unused in ``df``. Return the result and that name.
    """
    struct_name = unique_column_name(df, "found")
    conditions = [
        F.col(struct_name)[column].eqNullSafe(value)
        for column, value in join_keys.items()
    ]
    return (
        df.join(lookup_df.select(F.struct("*").alias(struct_name)), conditions, how),
        struct_name,
    )


def save_with_metrics(
    df: DataFrame, checkpoint: CheckpointFunction, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with aggregate metrics computed in the same pass. Null metrics become 0."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        *(F.coalesce(metric, F.lit(0)).alias(name) for name, metric in metrics.items())
    )
    return checkpoint(observed_df, label), observation.get


def with_exclusive_cumsum(
    df: DataFrame,
    order_by: Sequence[Column],
    value: Column,
    name: str,
    checkpoint: CheckpointFunction,
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. The only single-task step processes one row per partition."""
    partition_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "offset")
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        ),
        "ranges",
    )

    def sum_preceding(column: Column, window: Window) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    sums_df = partitioned_df.groupBy(partition_col).agg(F.sum(value).alias(offset_col))
    offsets_df = sums_df.select(
        partition_col,
        sum_preceding(F.col(offset_col), Window.orderBy(partition_col)).alias(
            offset_col
        ),
    )
    running_total = F.col(offset_col) + sum_preceding(
        value, Window.partitionBy(partition_col).orderBy(*order_by)
    )
    return (
        partitioned_df.join(offsets_df, partition_col)
        .withColumn(name, running_total)
        .drop(partition_col, offset_col)
    )
