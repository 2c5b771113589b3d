"""Deterministic record sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsluice.functions.identity import record_hash
from eventsluice.schemas import RECORD_FIELDS


def sample_distinct(
    df: DataFrame,
    group_key: str,
    size: int,
    fields: Sequence[str] = RECORD_FIELDS,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` distinct records per value of ``group_key``, adding the group's distinct count as ``population``.

    The records with the smallest hashes are selected, so each is equally likely regardless of duplicates or row order.
    For sizes up to 1,000, Spark applies the per-group limit within each task before the shuffle. The sample and the
    population counts reuse the same deduplication shuffle.
    """
    distinct_df = df.select(*fields).distinct()
    hash_window = Window.partitionBy(group_key).orderBy(
        record_hash(fields, seed), *fields
    )
    sampled_df = distinct_df.withColumn(
        "_place", F.row_number().over(hash_window)
    ).filter(F.col("_place") <= size)
    populations_df = distinct_df.groupBy(F.col(group_key).alias("_group")).agg(
        F.count("*").alias("population")
    )
    return sampled_df.join(
        populations_df, F.col(group_key).eqNullSafe(F.col("_group"))
    ).select(*fields, "population")
