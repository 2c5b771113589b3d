"""Predefined queries that take ``(spark, data_dir)`` and read the documents, pages and embeddings Parquet tables.

Each applies one operator to a whole table. Where the operator returns text or token ids, the query returns a digest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsluice.llm import (
    divergence,
    main_text,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality,
    resampling,
    substring_dedup,
    suffix_dedup,
    token_files,
)
from eventsluice.llm.tokenizer import BroadcastTokenizer
from eventsluice.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
FILE_END_ID, SEQUENCE_END_ID = 1, 0
QUERY_ID_MODULUS = 100


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of 150% of the corpus, with at most two copies each."""
    plan = mixing.plan_mix(
        documents(spark, data_dir), mixing.cyclic_weights(*SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in earlier documents."""
    deduplicated = suffix_dedup.remove_repeated_bytes(documents(spark, data_dir))
    n_spans = F.size("spans").cast("long")
    digest = F.sha2("kept", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = main_text.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and token checksum."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents(spark, data_dir), path, BroadcastTokenizer(spark), FILE_END_ID
    )
    tokenized_docs = token_files.read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the document-level and host-level quality filters."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_docs = quality.evaluate_documents(documents(spark, data_dir))
    return evaluated_docs.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "failed",
        "host_failure_rate",
        "host_blocked",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a 75% similarity threshold on five-word shingles."""
    return near_dedup.find_near_duplicates(documents(spark, data_dir))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word windows that occur earlier in the corpus."""
    deduplicated = substring_dedup.find_repeated_words(documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, splitting long ones, and return each piece's placement."""
    pieces = packing.tokenize_and_split(
        documents(spark, data_dir),
        BroadcastTokenizer(spark),
        SEQUENCE_END_ID,
        SEQUENCE_TOKENS,
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's term divergence from other sources in its language, and its 200 most distinctive terms."""
    return divergence.compute_source_divergence(documents(spark, data_dir))


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts, and rank those selected for the 10% sample."""
    resampled = resampling.resample(
        documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
