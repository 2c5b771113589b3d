"""A persisted Bloom filter over a store's records, for checking incoming records without scanning the store.

The filter is a table of 64-bit words rather than a single array, so it never has to fit on one machine. Each record sets
a few bits of a single word (a blocked Bloom filter; Putze, Sanders and Singler, 2007), so the filter is built with an
aggregation and probed with an equi-join.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsluice.filesystem import Folder
from eventsluice.functions.identity import record_hash
from eventsluice.schemas import RECORD_FIELDS

# Allocating about 21 bits per record and setting six gives a false positive rate of about 0.15%.
_RECORDS_PER_WORD = 3
_BITS_PER_RECORD = 6


@dataclass(frozen=True)
class SeenFilter:
    words: DataFrame
    size: int
    fields: Sequence[str]

    @classmethod
    def build(
        cls, existing_df: DataFrame, path: str, fields: Sequence[str] = RECORD_FIELDS
    ) -> "SeenFilter":
        """Build a filter from ``existing_df`` and write it to a new directory, using about three bytes per record."""
        num_words = existing_df.count() // _RECORDS_PER_WORD + 1
        words_df = (
            _with_bloom_position(existing_df, fields, num_words)
            .groupBy("_word")
            .agg(F.bit_or("_mask").alias("_bits"))
        )
        folder = Folder(existing_df.sparkSession, path)
        words_df.sortWithinPartitions("_word").write.parquet(
            folder.path("words"), compression="zstd"
        )
        folder.write_text(
            "filter.json", json.dumps({"size": num_words, "fields": list(fields)})
        )
        return cls.load(existing_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeenFilter":
        folder = Folder(spark, path)
        words_df = spark.read.schema("_word long, _bits long").parquet(
            folder.path("words")
        )
        return cls(words_df, **json.loads(folder.read_text("filter.json")))

    def screen(self, df: DataFrame) -> DataFrame:
        """Return the distinct records with a ``maybe_seen`` flag that has no false negatives and few false positives."""
        probes_df = _with_bloom_position(
            df.select(*self.fields).distinct(), self.fields, self.size
        )
        all_bits_set = (
            F.col("_bits").bitwiseAND(F.col("_mask")).eqNullSafe(F.col("_mask"))
        )
        return probes_df.join(self.words, "_word", "left").select(
            *self.fields, all_bits_set.alias("maybe_seen")
        )


def _with_bloom_position(
    df: DataFrame, fields: Sequence[str], num_words: int
) -> DataFrame:
    def get_bit_mask(index: int) -> Column:
        position = F.shiftright("_lots", 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), map(get_bit_mask, range(_BITS_PER_RECORD))
    )
    return (
        df.withColumn("_hash", record_hash(fields))
        .withColumn("_lots", F.xxhash64("_hash"))
        .withColumns({"_word": F.pmod("_hash", F.lit(num_words)), "_mask": mask})
    )
