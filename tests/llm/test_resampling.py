import math
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random
from zlib import crc32

import pytest

from eventsluice.llm import queries
from eventsluice.llm.resampling import (
    HashedNgramFeatures,
    filter_sampled_docs,
    resample,
)
from eventsluice.llm.selection import select_key_by_rank, iter_pivots, weighted_median
from eventsluice.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows

COLUMNS = "doc_id", "n_features", "weight", "score", "rank"


def expected_sample(
    ids, texts, targets, percent=10, min_words=20, max_words=1, n_buckets=10_000
):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[start : start + n]
            for n in range(1, max_words + 1)
            for start in range(len(words) - n + 1)
        )
        return [crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in hash_ngrams(text))
        for corpus in (texts, targets)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows, eligible = [], []
    for doc_id, text in zip(ids, texts):
        features = hash_ngrams(text)
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        id_hash = int(
            sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append([doc_id, len(features), weight, weight + gumbel_noise, None])
        eligible += [rows[-1]] * (len(tokenize(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return rows


@pytest.mark.parametrize("layout", ["random", "sorted", "lopsided", "ties"])
def test_each_selection_step_discards_at_least_a_quarter_of_rows(spark, layout):
    rng = Random(layout)
    rows = [
        (rng.randrange(3 if layout == "ties" else 50), rng.randrange(-9, 9) << 59)
        for _ in range(400)
    ]
    rows = rows if layout == "random" else sorted(rows)
    partition_bounds = (
        (0, 3, 5, 9, 400) if layout == "lopsided" else (0, 100, 200, 300, 400)
    )
    partitions_rdd = spark.sparkContext.parallelize(
        [rows[start:stop] for start, stop in pairwise(partition_bounds)], 4
    )
    steps = list(
        iter_pivots(
            spark.createDataFrame(partitions_rdd.flatMap(list), "a long, b long"),
            41,
            materialize,
        )
    )
    assert steps[-1][0] == sorted(rows)[40]
    assert all(
        4 * n_after <= 3 * n_before for (_, n_before), (_, n_after) in pairwise(steps)
    )


def test_selection_boundary_cases(spark):
    keys_df = spark.range(0, 9, numPartitions=2)
    assert [select_key_by_rank(keys_df, rank, materialize) for rank in (1, 9)] == [
        (0,),
        (8,),
    ]
    assert weighted_median([((3,), 1), ((1,), 1), ((9,), 5)]) == (9,)
    with pytest.raises(ValueError, match="no rank 10"):
        select_key_by_rank(keys_df, 10, materialize)


@pytest.mark.parametrize("max_words", [1, 3])
def test_edge_case_rows_match_brute_force(spark, max_words):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "A1_b2`Z[@/:{ 9",
        generate_text(rng, 400_000),
        *(generate_text(rng, n, 90) for n in range(40)),
    ]
    ids = [-5, *range(len(texts) - 1)]
    targets = [None, generate_text(rng, 300, 20), "ONE a"]
    ids = [*ids, 30, 30, None, None]
    texts = [*texts, texts[31], texts[31], texts[40], texts[41]]
    docs_df = create_documents_df(spark, texts, ids=ids)
    features = HashedNgramFeatures(max_words, 97)
    sample_df = resample(
        docs_df, create_documents_df(spark, targets), 60, 3, features=features
    )
    assert_same_rows(
        sample_df.select(*COLUMNS),
        expected_sample(ids, texts, targets, 60, 3, max_words, 97),
    )


def test_cutoff_can_fall_between_duplicate_rows(spark):
    docs_df = create_documents_df(spark, ["a b"] * 10, ids=[7] * 10)
    sample_df = resample(
        docs_df, create_documents_df(spark, []), percent=30, min_words=1
    )
    assert_same_rows(sample_df.select("rank"), [(1,), (2,), (3,), *[(None,)] * 7])
    assert_same_rows(filter_sampled_docs(docs_df, sample_df), docs_df.take(3))


def test_weighted_selection_handles_large_and_zero_weights(spark):
    rows = [(1, 0), (2, 3), (3, 0), (4, 1000), (4, 1), (5, 0), (6, 2), (7, 0)]
    keys_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), "key long, n long"
    )
    selected_keys = [
        select_key_by_rank(keys_df, rank, materialize, "n")
        for rank in (1, 3, 4, 1004, 1005)
    ]
    assert selected_keys == [(2,), (2,), (4,), (4,), (6,)]


@pytest.mark.parametrize("budget", [0, 300, 10**9])
def test_selects_longest_ranked_prefix_within_word_budget(spark, budget):
    rng = Random(3)
    texts = [None, *(generate_text(rng, n, 90) for n in range(40))]
    targets = [generate_text(rng, 300, 20)]
    ids = list(range(len(texts)))
    ranked_rows = sorted(
        expected_sample(ids, texts, targets, 100, 0), key=lambda row: row[4]
    )
    running_totals = accumulate(row[1] for row in ranked_rows)
    expected = [
        (*row[:4], row[4] if total <= budget else None)
        for row, total in zip(ranked_rows, running_totals)
    ]
    sample_df = resample(
        create_documents_df(spark, texts, ids=ids),
        create_documents_df(spark, targets),
        min_words=0,
        word_budget=budget,
    )
    assert_same_rows(sample_df.select(*COLUMNS), expected)


def test_prefers_documents_similar_to_target(spark):
    rng = Random(2)
    texts = [generate_text(rng, 30, 20 if i < 20 else 5000) for i in range(200)]
    docs_df = create_documents_df(spark, texts)
    target_df = create_documents_df(spark, [generate_text(rng, 500_000, 20)])
    selected_df = filter_sampled_docs(docs_df, resample(docs_df, target_df))
    assert (
        selected_df.columns == docs_df.columns
        and selected_df.count() == 20
        and selected_df.filter("doc_id < 20").count() >= 17
    )


def test_selects_nothing_from_too_few_documents(spark):
    target_df = create_documents_df(spark, ["a"])
    assert resample(create_documents_df(spark, []), target_df).count() == 0
    assert_same_rows(
        resample(create_documents_df(spark, ["a " * 20] * 9), target_df).select("rank"),
        [(None,)] * 9,
    )


def test_full_table_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *queries.documents(spark, data_dir).select("doc_id", "text").collect()
    )
    targets = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    ]
    assert_same_rows(
        queries.benchmark_like_draw(spark, data_dir),
        expected_sample(ids, texts, targets),
    )
