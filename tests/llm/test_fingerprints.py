import re
from random import Random

import pytest
from pyspark.sql import functions as F

from eventsluice.llm import fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan


def shingles(text):
    words = split_words((text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


@pytest.mark.parametrize(
    "n_words, error", [(60, 0), (20_000, 0.13)], ids=["exact", "estimated"]
)
def test_sketch_estimates_match_exact_set_metrics(spark, n_words, error):
    words = split_words(generate_text(Random(1), 2 * n_words))
    pairs = [
        (" ".join(words[:n_words]), " ".join(words[n_words * shift // 4 :][:n_words]))
        for shift in range(5)
    ]
    pairs.append((" ".join(words[: n_words // 2]), " ".join(words)))
    left = fingerprints.sketch(F.col("_1"))
    right = fingerprints.sketch(F.col("_2"))
    estimates = spark.createDataFrame(pairs).select(
        fingerprints.estimate_jaccard(left, right),
        fingerprints.estimate_containment(left, right),
        fingerprints.estimate_distinct_shingles(left),
    )
    for (jaccard, containment, count), texts in zip(estimates.collect(), pairs):
        left_set, right_set = map(shingles, texts)
        assert jaccard == pytest.approx(
            len(left_set & right_set) / len(left_set | right_set), abs=error
        )
        assert containment == pytest.approx(
            len(left_set & right_set) / len(left_set), abs=error
        )
        assert count == pytest.approx(len(left_set), rel=2 * error)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = split_words(generate_text(Random(2), 10_000))
    chunks = [
        " ".join(words[start : start + 504]) for start in range(0, len(words), 500)
    ]
    docs = create_documents_df(
        spark, [*chunks, None, None], [None] * (len(chunks) + 1) + ["empty"]
    )
    merged = fingerprints.merge_sketches(
        docs.withColumn("sketch", fingerprints.sketch(F.col("text"))), ["source"]
    )
    assert re.search("WindowGroupLimit .* Partial", get_executed_plan(merged))
    [full_sketch] = (
        spark.range(1).select(fingerprints.sketch(F.lit(" ".join(words)))).first()
    )
    assert dict(merged.collect()) == {None: full_sketch, "empty": []}
    assert len(
        full_sketch
    ) == fingerprints.DEFAULT_SKETCH_SIZE and full_sketch == sorted(set(full_sketch))


def test_handles_edge_case_and_duplicate_texts(spark):
    texts = EDGE_CASE_TEXTS * 2
    fingerprinted = fingerprints.fingerprint_documents(
        create_documents_df(spark, texts, ids=[*range(len(texts) - 1), None])
    )
    assert_no_python_udfs(fingerprinted)
    decoded_sketch = fingerprints.from_hex(F.col("fingerprint"))
    rows = fingerprinted.withColumn(
        "likeness", fingerprints.estimate_jaccard(F.col("sketch"), decoded_sketch)
    ).collect()
    assert [row.n_shingles for row in rows] == [len(shingles(text)) for text in texts]
    assert [row.fingerprint for row in rows[: len(EDGE_CASE_TEXTS)]] == [
        row.fingerprint for row in rows[len(EDGE_CASE_TEXTS) :]
    ]
    assert {row.likeness for row in rows} == {1.0}
    assert (
        fingerprints.fingerprint_documents(create_documents_df(spark, [])).count() == 0
    )


@pytest.mark.parametrize("count", [0, 1, 150])
def test_each_document_is_compared_with_the_next(spark, count):
    rng = Random(3)
    texts = [
        " ".join(split_words(text)[:100]) if text else text
        for text in generate_overlapping_texts(4, 150)
    ][:count]
    ids = [rng.choice([None, 2**63 - 1, -(2**63), *range(-20, 40)]) for _ in texts]
    pairs = fingerprints.sketch_with_next(
        create_documents_df(spark, texts + texts[:9], ids=ids + ids[:9])
    )
    compared = fingerprints.compare_with_edited(
        pairs.withColumn("edited", F.substring("text", 9, 300))
    )
    assert_no_python_udfs(compared)

    def jaccard(left, right):
        return (
            len(shingles(left) & shingles(right)) / len(union)
            if (union := shingles(left) | shingles(right))
            else 1.0
        )

    distinct = {(doc_id, text or "") for doc_id, text in zip(ids, texts)}
    ordered = sorted(
        distinct, key=lambda row: (row[0] is None, row[0] or 0, row[1].encode())
    )
    expected = [
        (*row, next_text)
        for row, (_, next_text) in zip(ordered, ordered[1:] + ordered[:1])
    ]
    assert_same_rows(pairs.select("doc_id", "text", "next_text"), expected)
    exact_scores = [
        (doc_id, jaccard(text, text[8:308]), jaccard(text, next_text))
        for doc_id, text, next_text in expected
    ]
    assert_same_rows(
        compared.select("doc_id", "near_edited", "near_next"), exact_scores
    )
