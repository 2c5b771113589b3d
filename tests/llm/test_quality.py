import re
from collections import Counter
from random import Random

import pytest

from eventsluice.llm.quality import drop_low_quality, evaluate_documents
from tests.llm.corpus import (
    assert_no_python_udfs,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
    split_words,
)
from tests.support import get_executed_plan


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def expected_filter_results(texts, hosts):
    """Return each document's host failure rate and kept flag, fitting the prior by analysis of variance."""

    def fails_quality_checks(text):
        n_words, word_chars, n_symbols, n_dup_lines, _, base_failed = expected_counts(
            text
        )
        n_lines = sum(bool(split_words(line)) for line in (text or "").split("\n"))
        return (
            base_failed
            or 10 * n_symbols > n_words
            or 2 * n_dup_lines > n_lines
            or not 2 <= word_chars / n_words <= 20
        )

    failure_flags = list(map(fails_quality_checks, texts))
    doc_counts = Counter(host for host in hosts if host is not None)
    failures = Counter(
        host
        for host, failed in zip(hosts, failure_flags)
        if failed and host is not None
    )
    total = doc_counts.total()
    mean = failures.total() / doc_counts.total()
    chi_square = sum(
        n_docs * (failures[host] / n_docs - mean) ** 2
        for host, n_docs in doc_counts.items()
    ) / (mean * (1 - mean))
    correlation = (chi_square - len(doc_counts) + 1) / sum(
        (n_docs - 1) * (1 - n_docs / total) for n_docs in doc_counts.values()
    )
    prior_strength = max(1 / max(correlation, 1e-9) - 1, 2)
    rates = {
        host: (failures[host] + mean * prior_strength) / (n_docs + prior_strength)
        for host, n_docs in doc_counts.items()
    }
    stddevs = {
        host: (rate * (1 - rate) / (doc_counts[host] + prior_strength + 1)) ** 0.5
        for host, rate in rates.items()
    }
    blocked_hosts = {
        host
        for host, rate in rates.items()
        if rate > 0.5 and rate - 2 * stddevs[host] > mean
    }
    return [
        (rates.get(host), not failed and host not in blocked_hosts)
        for host, failed in zip(hosts, failure_flags)
    ]


def test_host_failure_rates_and_kept_flags_match_brute_force(spark):
    rng = Random(5)
    low_quality_rates = {None: 0.5} | {
        f"site{i}": rng.betavariate(1, 2) for i in range(25)
    }
    hosts = rng.choices(list(low_quality_rates), range(1, 27), k=700)
    low_quality_texts = [
        "few words",
        "a | " * 9 + generate_text(rng, 20),
        "same line\n" * 4 + generate_text(rng, 30),
        " ".join("abcdefghijk"),
    ]
    texts = [
        (
            rng.choice(low_quality_texts)
            if rng.random() < low_quality_rates[host]
            else generate_text(rng, 20)
        )
        for host in hosts
    ]
    docs_df, (rates, kept_flags) = create_documents_df(spark, texts, hosts), zip(
        *expected_filter_results(texts, hosts)
    )
    assert 0 < sum(kept_flags) < sum(text not in low_quality_texts for text in texts)
    rows = sorted(evaluate_documents(docs_df).collect())
    assert [row.host_failure_rate for row in rows] == pytest.approx(rates) and tuple(
        row.kept for row in rows
    ) == kept_flags
    result_df = drop_low_quality(docs_df)
    assert_no_python_udfs(result_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(result_df)
    assert sorted(result_df.collect()) == [
        row for row, is_kept in zip(sorted(docs_df.collect()), kept_flags) if is_kept
    ]


def test_counts_match_brute_force(spark):
    texts = [
        *generate_overlapping_texts(1, 150),
        "a b\n\na b\n \n \na b \n#|<&",
        "x " * 6,
        generate_text(Random(1), 50_000, 4),
    ]
    evaluated_df = evaluate_documents(create_documents_df(spark, texts)).orderBy(
        "doc_id"
    )
    counts_df = evaluated_df.select(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert list(map(tuple, counts_df.collect())) == list(map(expected_counts, texts))
    assert not evaluated_df.filter("base_failed AND kept").count()


def test_host_is_blocked_only_with_sufficient_evidence(spark):
    rng, texts, sources = Random(2), [], []
    host_counts = {"spam": (36, 4), "unlucky": (2, 1), None: (30, 2)}
    host_counts |= {f"site{i}": (i % 4, 40) for i in range(20)}
    for host, (n_bad, n_good) in host_counts.items():
        texts += [generate_text(rng, 30).replace(" ", " | ")] * n_bad + [
            generate_text(rng, 30) for _ in range(n_good)
        ]
        sources += [host] * (n_bad + n_good)
    docs_df = create_documents_df(spark, texts, sources, ids=[1, None] * len(texts))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        host: n_good for host, (_, n_good) in host_counts.items() if host != "spam"
    }
    assert Counter(row.source for row in filtered_df.collect()) == expected
    rates = dict(
        evaluate_documents(docs_df).select("host", "host_failure_rate").collect()
    )
    assert (
        rates[None] is None
        and 0.7 < rates["spam"] < 0.9
        and 0.1 < rates["unlucky"] < 0.5
    )


@pytest.mark.parametrize("sources", [["only"], ["a", "b"]])
def test_hosts_with_equal_failure_rates_are_not_blocked(spark, sources):
    texts = ["short"] * 16 + [generate_text(Random(3), 30)] * 4
    assert (
        drop_low_quality(create_documents_df(spark, texts, sources * 20)).count() == 4
    )


def test_empty_table(spark):
    assert drop_low_quality(create_documents_df(spark, [])).count() == 0
