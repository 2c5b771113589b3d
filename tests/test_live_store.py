"""Tests for compaction concurrent with running jobs: leases and membership of compacted batches."""

from random import Random

import pytest

from eventsluice.functions.identity import row_digest
from eventsluice.jobs.store import compact
from tests.support import DAY, make_timestamp


def test_row_digest_equality_matches_spark_grouping(spark):
    column_values = {
        "time": "TIMESTAMP'2024-01-01 00:00:00.000001', TIMESTAMP'2024-01-01 00:00:00', NULL",
        "numbers": "array(double('NaN')), array(0D), array(-0D), array(NULL), array(), NULL",
        "nested": "named_struct('text', ''), named_struct('text', NULL), NULL",
    }
    df = spark.range(1).selectExpr(
        *(
            f"explode(array({values})) AS {name}"
            for name, values in column_values.items()
        )
    )
    digests_df = df.withColumn("digest", row_digest(df.schema))
    assert (
        digests_df.select("digest").distinct().count()
        == digests_df.distinct().count()
        == df.distinct().count()
        == 45
    )
