"""Tests for source divergence and the term index. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventsluice.llm import queries
from eventsluice.llm.divergence import compute_source_divergence, smoothed_frequency
from eventsluice.llm.term_index import (
    IndexMemoryLimits,
    index_terms,
    merge_pages,
    spill_runs,
)
from eventsluice.session import settings
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

TINY_SIZES = IndexMemoryLimits(block_bytes=1, page_terms=3, row_postings=7)
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def table(spark, rows):
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3),
        "lang string, source string, text string",
    )
    return docs.withColumns(
        dict.fromkeys(
            ("name", "language", "part", "item", "value", "rank"), F.lit("extra")
        )
    )


def expected_audit(rows, min_docs=3, top_terms=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    audit = []
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in term_counts.items():
        vocab = [term for term, n_docs in doc_freqs[lang].items() if n_docs >= min_docs]

        def compute_freqs(counts):
            total = sum(counts[term] + 1 for term in vocab)
            return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

        baseline, source_freqs = compute_freqs(sum(sources.values(), Counter())), {
            name: compute_freqs(sources[name]) for name in sources
        }
        for source, p in source_freqs.items():
            others = ((name, q) for name, q in source_freqs.items() if name != source)
            divergences = {
                name: sum((p[term] - q[term]) ** 2 // q[term] for term in vocab)
                for name, q in others
            }
            overrepresented = (
                term
                for term in vocab
                if sources[source][term] and p[term] > baseline[term]
            )
            terms = {
                term: (p[term] - baseline[term]) ** 2 // baseline[term]
                for term in overrepresented
            }
            for part, values, limit in (
                ("pair", divergences, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                audit += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, start=1)
                ]
    return audit


@pytest.mark.parametrize(
    "sizes", [IndexMemoryLimits(), TINY_SIZES], ids=["one block", "many spills"]
)
def test_edge_case_rows_match_brute_force(spark, sizes):
    rng = Random(1)
    words = [
        prefix + suffix for prefix in "aBéÉ😀￿" for suffix in ("", "z", "Z1", "_ü")
    ]
    rows = [
        (
            rng.choice(["en", "EN", "", None]),
            rng.choice(["web"] * 3 + ["é", "", None]),
            " ".join(sample),
        )
        for sample in (
            rng.choices(words, range(len(words)), k=rng.randrange(12))
            for _ in range(120)
        )
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS * 3]
    rows += [("en", "silent", None), ("en", "long", "a Bz " * 500_000)]
    rows += [
        ("rare", "x", "once"),
        ("rare", "y", "twice twice"),
        *[("alone", "x", "same text")] * 3,
    ]
    with settings(spark, SMALL_BATCH_CONF):
        assert_same_rows(
            compute_source_divergence(table(spark, rows), 3, 4, sizes),
            expected_audit(rows, 3, 4),
        )


def test_matches_brute_force_with_auto_broadcast_disabled(spark):
    rows = [("en", f"s{i % 40}", f"a {'bcd'[i % 3]} " * (i % 7)) for i in range(200)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            compute_source_divergence(table(spark, rows)), expected_audit(rows)
        )


def test_empty_input_returns_no_rows(spark):
    audit = compute_source_divergence(table(spark, []))
    assert (
        audit.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
        and audit.count() == 0
    )


def test_block_spills_at_memory_limit():
    batch = pa.record_batch({"language": [0], "source": [0], "text": ["b a b"]})
    n_runs = [
        len(list(spill_runs(1, IndexMemoryLimits(block_bytes=limit), [batch] * 6)))
        for limit in (1, 400, 10_000)
    ]
    assert n_runs == [6, 2, 1]


def test_merge_heap_holds_one_page_per_run():
    runs = [
        [(bytes([key]), 1, b"") for key in range(start, 200, 3)] for start in range(3)
    ]
    pages = sorted(run[i : i + 5] for run in runs for i in range(0, len(run), 5))
    open_pages = set()

    def read_page(page):
        open_pages.add(page[0])
        assert len(open_pages) <= len(runs) + 1
        yield from page
        open_pages.remove(page[0])

    assert list(merge_pages(map(read_page, pages))) == sorted(
        entry for run in runs for entry in run
    )


def test_term_counts_are_aggregated_across_many_runs_and_sources(spark):
    texts = spark.range(0, 30_000, numPartitions=10).selectExpr(
        "0 AS language", "id % 3000 AS source", "'a a' AS text"
    )
    [row] = index_terms(texts, 3).collect()
    assert (row.terms, row.sources, row.counts) == (
        [b"a"],
        list(range(3000)),
        [20] * 3000,
    )


def test_smoothed_frequency_is_exact_for_large_counts():
    counts = [0, 10**12 + 7, 8 * 10**15 - 1]
    total = 8 * 10**15
    assert smoothed_frequency(np.array(counts), total).tolist() == [
        1 + 10**9 * (count + 1) // total for count in counts
    ]


def test_documents_table_matches_brute_force(spark, data_dir):
    rows = queries.documents(spark, data_dir).select("lang", "source", "text").collect()
    assert_same_rows(queries.source_divergence(spark, data_dir), expected_audit(rows))
