"""Build packed training sequences from raw documents: filter, deduplicate documents and substrings, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage but the last
preserves the input columns, including arbitrary extra columns; the last ignores them. Every stage processes texts of
any length without truncation, returns an empty DataFrame for empty input, and can run independently of earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsluice.llm import mixing, near_dedup, packing, quality, substring_dedup
from eventsluice.llm.columns import WORD_PATTERN
from eventsluice.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    documents,
)
from eventsluice.llm.tokenizer import BroadcastTokenizer
from eventsluice.session import materialize, workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or whose source mostly fails.

    Duplicate rows are kept or dropped together. A null id has no effect, and a row with a null source is evaluated on
    its text alone.
    """
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Rows with a null id or no words are never clustered, so they are kept. Texts that share an id are kept or dropped
    together.
    """
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, recompute ``n_chars``, and drop documents with no words.

    Null and empty texts are also dropped. Null ids sort last, and identical rows are not matched against each other.
    """
    deduped_df = substring_dedup.remove_repeated_words(docs)
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn("n_chars", F.length("text").cast("long"))
    return deduped_df.filter(F.col("text").rlike(WORD_PATTERN))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Upsampled rows keep their ``doc_id``.

    Duplicate rows count once, and null is treated as a regular id or source. A document with no words is included once,
    unless its entire source has no words.
    """
    return mixing.mix(docs, mixing.cyclic_weights(*SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ids and position in a 2048-token sequence.

    Every row is packed, even if its id is duplicated or null. A null or empty text yields only the end token.
    """
    chunks_df = packing.tokenize_and_split(
        docs, BroadcastTokenizer(spark), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return packing.pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage for the next stage."""
    docs = documents(spark, sf_dir)
    *upstream_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "pipeline") as save:
        for name, stage in upstream_stages:
            docs = save(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
