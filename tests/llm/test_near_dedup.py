from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventsluice.llm import near_dedup
from eventsluice.llm.near_dedup import (
    SimilarityOptions,
    drop_near_duplicates,
    find_near_duplicates,
    group_similar,
)
from eventsluice.llm.superminhash import compute_signatures
from tests.llm.corpus import (
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
    split_words,
)


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_groups(texts):
    return connected_components(list(map(shingles, texts)), 75)


def connected_components(sets, threshold_pct):
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= threshold_pct * len(
            sets[i] | sets[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (index, len(sets[index]), label, index == label)
        for index, label in enumerate(labels)
    ]


def generate_edge_case_texts():
    """Generate chained near duplicates, a passage with varying suffixes, a pair at the threshold and a long text."""
    rng = Random(7)
    chain_words = split_words(generate_text(rng, 500))
    passage = generate_text(rng, 64)
    prefix = generate_text(rng, 34)
    long_text = generate_text(rng, 30_000)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 12)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(90)]
    texts += [
        f"{prefix} a b c d e",
        f"{prefix} f g h i j",
        f"{prefix} k l m n o p",
        long_text,
        f"{long_text} more",
        "ONE",
        "É",
        "é",
    ]
    texts += generate_overlapping_texts(8, 120)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityOptions(), SimilarityOptions(tile_shingles=3000)],
    ids=["usual", "small tiles"],
)
def test_groups_match_brute_force(spark, similarity):
    texts = generate_edge_case_texts()
    groups = find_near_duplicates(create_documents_df(spark, texts), similarity)
    assert sorted(map(tuple, groups.collect())) == expected_groups(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 13), min_size=1), min_size=1, max_size=25),
    st.sampled_from([40, 60, 75, 100]),
)
def test_tile_filters_have_no_false_negatives(sets, threshold_pct):
    roots = group_similar(
        [np.array(sorted(elements), np.uint64) for elements in sets], threshold_pct
    ).tolist()
    assert [roots.index(root) for root in roots] == [
        row[2] for row in connected_components(sets, threshold_pct)
    ]


def test_exact_pass_finds_cross_tile_matches(spark):
    """Pages with the same template match only if their page-specific text also shares a prefix."""
    rng = Random(3)
    template = generate_text(rng, 84)
    prefix_pool = [split_words(generate_text(rng, 30)) for _ in range(40)]
    prefixes = (
        " ".join(rng.choice(prefix_pool)[: rng.randint(3, 12)]) for _ in range(300)
    )
    texts = [
        f"{template} {prefix} {generate_text(rng, rng.randint(11, 19))}"
        for prefix in prefixes
    ]
    expected = expected_groups(texts)
    assert 50 < sum(row[3] for row in expected) < 250
    groups = find_near_duplicates(
        create_documents_df(spark, texts), SimilarityOptions(tile_shingles=6000)
    )
    assert sorted(map(tuple, groups.collect())) == expected


@pytest.mark.parametrize(
    "own_words", [(20, 20), (8, 40)], ids=["none alike", "the shorter ones alike"]
)
def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch, own_words):
    rng = Random(4)
    candidate_counts = []
    original_confirm = near_dedup._confirm
    template = generate_text(rng, 84)
    sizes = [rng.randint(*own_words) for _ in range(3000)]
    docs = create_documents_df(
        spark, [f"{template} {generate_text(rng, size, 10**9)}" for size in sizes]
    )
    monkeypatch.setattr(
        near_dedup,
        "_confirm",
        lambda *args: candidate_counts.append(args[0].count())
        or original_confirm(*args),
    )
    groups = sorted(
        find_near_duplicates(docs, SimilarityOptions(tile_shingles=30_000)).collect()
    )
    # Two pages are near duplicates if they have at most 26 non-template words combined.
    cluster_doc_ids = [
        index for index, size in enumerate(sizes) if size + min(sizes) <= 26
    ]
    assert [row.doc_id for row in groups if not row.kept] == cluster_doc_ids[1:]
    assert candidate_counts[0] < 12 * len(sizes) and sum(candidate_counts[1:]) < len(
        sizes
    )


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    rng = np.random.default_rng(1)
    pools = [rng.integers(0, 2**64, 80, np.uint64) for _ in range(600)]
    left, right = (
        compute_signatures([pool[window] for pool in pools], 128)
        for window in (slice(70), slice(10, 80))
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 128


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(Random(9), 40)
    docs = create_documents_df(
        spark,
        [text, text, text.upper().replace("É", "é"), text, None, ""],
        ids=[4, 4, 9, None, 1, 2],
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted((row.doc_id for row in result.collect()), key=str) == [1, 2, 4, None]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0
