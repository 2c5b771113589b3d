"""Test suffix arrays, suffix automata and both substring deduplication operators against brute-force results."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventsluice.llm.induced_sorting import permuted_lcp_array, suffix_array
from eventsluice.llm.repeats import PartitionSizes
from eventsluice.llm.substring_dedup import find_repeated_words, remove_repeated_words
from eventsluice.llm.suffix_automaton import SuffixAutomaton
from eventsluice.llm.suffix_dedup import remove_repeated_bytes
from eventsluice.session import settings as session_settings
from tests.llm.corpus import (
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
    split_words,
)

TINY_SIZES = PartitionSizes(
    block_bytes=20_000, census_anchors=300, shard_bytes=3000, crowded_runs=5
)
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


def flag_duplicate_units(rows, window_size, dedup_within_doc):
    """Yield each (doc_id, sequence) row with a mask of the units covered by a window that also occurs earlier."""
    first_occurrences = {}
    for doc_id, units in rows:
        for start in range(len(units) - window_size + 1):
            window = units[start : start + window_size]
            position = (doc_id, start * dedup_within_doc)
            first_occurrences[window] = min(
                first_occurrences.get(window, position), position
            )
    for doc_id, units in rows:
        duplicate_mask = [False] * len(units)
        for start in range(len(units) - window_size + 1):
            if first_occurrences[units[start : start + window_size]] < (
                doc_id,
                start * dedup_within_doc,
            ):
                duplicate_mask[start : start + window_size] = [True] * window_size
        yield doc_id, units, duplicate_mask


def expected_bytes(ids, texts):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in zip(ids, texts)]
    expected = Counter()
    for doc_id, data, duplicate_mask in flag_duplicate_units(rows, 50, False):
        kept_bytes = bytes(byte for byte, flag in zip(data, duplicate_mask) if not flag)
        expected[
            doc_id,
            len(data),
            sum(duplicate_mask),
            sum(flag for flag, _ in groupby(duplicate_mask)),
            kept_bytes,
        ] += 1
    return expected


def actual_bytes(result_df):
    return Counter(
        (*row[:3], len(row.spans), bytes(row.kept)) for row in result_df.collect()
    )


def expected_words(ids, texts):
    rows = [(doc_id, tuple(split_words(text))) for doc_id, text in zip(ids, texts)]
    return Counter(
        (
            doc_id,
            len(words),
            sum(duplicate_mask),
            " ".join(word for word, flag in zip(words, duplicate_mask) if not flag),
        )
        for doc_id, words, duplicate_mask in flag_duplicate_units(rows, 20, True)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.binary(max_size=60) | st.lists(st.integers(0, 2), max_size=300).map(bytes),
    st.integers(1, 4),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, n_repeats):
    data = pattern * n_repeats
    text = np.frombuffer(data, np.uint8)
    order = sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = suffix_array(text)
    assert suffixes.tolist() == order
    expected_lcp = [
        0,
        *(
            len(commonprefix([data[left:], data[right:]]))
            for left, right in zip(order, order[1:])
        ),
    ]
    assert (
        permuted_lcp_array(text, suffixes)[suffixes].tolist()
        == expected_lcp[: len(data)]
    )


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=60), st.text("abcd", max_size=60), st.integers(1, 5))
def test_automaton_finds_first_occurrence_of_each_window(reference, query, window_size):
    ends = SuffixAutomaton.of(list(reference.encode())).match(
        list(query.encode()), window_size
    )
    starts = [
        (
            reference.find(query[end - window_size + 1 : end + 1])
            if end >= window_size - 1
            else -1
        )
        for end in range(len(query))
    ]
    assert ends == [start + window_size - 1 if start >= 0 else -1 for start in starts]


@pytest.mark.parametrize(
    "sizes", [PartitionSizes(), TINY_SIZES], ids=["usual", "crowded"]
)
def test_repeated_bytes_match_brute_force(spark, sizes):
    texts = generate_overlapping_texts(1, 250)
    ids = [*range(-100, 145), 3, 3, 7, 7, 2**62]
    texts[-5:-3] = [texts[103]] * 2
    with session_settings(spark, SMALL_BATCH_CONF):
        result = actual_bytes(
            remove_repeated_bytes(
                create_documents_df(spark, texts, ids=ids), sizes=sizes
            )
        )
    assert result == expected_bytes(ids, texts)


@pytest.mark.parametrize(
    "sizes, broadcast",
    [(PartitionSizes(), 1000), (TINY_SIZES, 2), (TINY_SIZES, 0)],
    ids=["usual", "crowded", "dealt"],
)
def test_repeated_words_match_brute_force(spark, sizes, broadcast):
    texts = generate_overlapping_texts(2, 250)
    ids = [*range(-100, 148), 3, 3]
    texts[-2:] = [texts[103]] * 2
    with session_settings(spark, SMALL_BATCH_CONF):
        result = find_repeated_words(
            create_documents_df(spark, texts, ids=ids), 20, broadcast, sizes
        ).collect()
    assert Counter(map(tuple, result)) == expected_words(ids, texts)


def test_very_long_texts(spark):
    long_text = generate_text(Random(3), 90_000)
    texts = [
        long_text,
        f"start {long_text[200_000:400_000]} end",
        "y" * 100_000,
        "y " * 70_000,
        "y" * 60,
    ]
    docs_df = create_documents_df(spark, texts)
    assert actual_bytes(remove_repeated_bytes(docs_df)) == expected_bytes(
        range(5), texts
    )
    assert Counter(
        map(tuple, find_repeated_words(docs_df).collect())
    ) == expected_words(range(5), texts)


def test_deduplicates_frequent_passage_repeated_within_each_document(spark):
    passage = generate_text(Random(6), 200)
    texts = [passage[:500], *(f"{i} {f'{passage} ' * 8}" for i in range(1, 12))]
    result_df = remove_repeated_bytes(
        create_documents_df(spark, texts), sizes=TINY_SIZES
    )
    assert actual_bytes(result_df) == expected_bytes(range(12), texts)


def test_null_doc_id_is_ordered_last(spark):
    docs_df = create_documents_df(
        spark, [generate_text(Random(4), 30)] * 2, ids=[None, 5]
    )
    assert {
        row.doc_id: row.n_removed > 0
        for row in remove_repeated_bytes(docs_df).collect()
    } == {None: True, 5: False}
    assert {
        row.doc_id: row.n_removed for row in find_repeated_words(docs_df).collect()
    } == {None: 30, 5: 0}


def test_remove_repeated_words_preserves_whitespace_and_columns(spark):
    passage = generate_text(Random(5), 25)
    texts = [
        f" {passage}\n",
        f"Head\tline\n\n{passage}  tail\nend ",
        None,
        "",
        passage,
        f"é {passage}",
        "next",
    ]
    docs_df = create_documents_df(spark, texts)
    result_df = remove_repeated_words(docs_df)
    assert result_df.columns == docs_df.columns
    rows = result_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        texts[0],
        "Head\tline\n\ntail\nend ",
        None,
        "",
        "",
        "é ",
        "next",
    ]
    assert {row.found for row in rows} == {"extra"}


def test_empty_table(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        remove_repeated_bytes(docs_df).count()
        == find_repeated_words(docs_df).count()
        == 0
    )
