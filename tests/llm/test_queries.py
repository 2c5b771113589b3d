"""Test the built-in queries against brute-force results on the full document table."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from eventsluice.llm import queries
from tests.llm.corpus import get_token_ids, split_words
from tests.llm.test_mixing import expected_targets
from tests.llm.test_near_dedup import expected_groups
from tests.llm.test_quality import expected_counts, expected_filter_results
from tests.llm.test_repeats import expected_bytes, expected_words
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return queries.documents(spark, data_dir).orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def ids_and_texts(docs):
    return [doc.doc_id for doc in docs], [doc.text for doc in docs]


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


def test_source_mix(spark, data_dir, docs):
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        source_sizes[doc.source] += len(split_words(doc.text))
    rows = queries.source_mix(spark, data_dir).collect()
    targets = expected_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_sizes[row.source] += row.taken
    assert len(rows) == len(docs) and dict(sampled_sizes) == pytest.approx(
        targets, rel=0.02
    )


def test_repeated_bytes(spark, data_dir, ids_and_texts):
    expected = [
        (*row[:4], sha256(row[4]).hexdigest()) for row in expected_bytes(*ids_and_texts)
    ]
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected)


def test_repeated_words(spark, data_dir, ids_and_texts):
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest())
        for row in expected_words(*ids_and_texts)
    ]
    assert_same_rows(queries.repeated_words(spark, data_dir), expected)


def test_near_duplicate_groups(spark, data_dir, ids_and_texts):
    ids, texts = ids_and_texts
    expected = [
        (ids[index], size, ids[first_index], is_kept)
        for index, size, first_index, is_kept in expected_groups(texts)
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_quality_verdicts_match_labels(spark, data_dir, docs):
    quality_df = queries.quality_verdicts(spark, data_dir)
    expected = [(doc.doc_id, *expected_counts(doc.text)) for doc in docs]
    assert_same_rows(quality_df.select(quality_df.columns[:7]), expected)
    _, kept_flags = zip(
        *expected_filter_results(
            [doc.text for doc in docs], [doc.source for doc in docs]
        )
    )
    assert_same_rows(
        quality_df.select("doc_id", "kept"),
        zip((doc.doc_id for doc in docs), kept_flags),
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").dropna(
        subset="quality"
    )
    labelled_df = quality_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert (
        labelled_df.filter("kept = (quality = 1)").count() > 0.97 * labelled_df.count()
    )


def test_token_file_round_trip(spark, data_dir, ids_and_texts):
    ids, texts = ids_and_texts
    encoded = [[*get_token_ids(text), 1] for text in texts]
    expected = zip(
        ids,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(checksum, encoded),
    )
    assert_same_rows(queries.token_file_round_trip(spark, data_dir), expected)


def test_packed_pieces(spark, data_dir, docs):
    rows = queries.packed_pieces(spark, data_dir).collect()
    expected = []
    lengths_by_sequence = defaultdict(list)
    for doc in docs:
        token_ids = [*get_token_ids(doc.text), 0]
        chunks = [
            token_ids[start : start + 2048] for start in range(0, len(token_ids), 2048)
        ]
        expected += [
            (doc.doc_id, i, 2048 * i, len(chunk), checksum(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert_same_rows([row[:5] for row in rows], expected)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset == sum(lengths_by_sequence[row.sequence_id]) <= 2048 - row.length
        )
        lengths_by_sequence[row.sequence_id].append(row.length)
    assert (
        len(lengths_by_sequence) <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )
