import math
from collections import Counter, defaultdict
from random import Random

import pytest

from eventsluice.llm.mixing import weights_by_name, mix, plan_mix, cyclic_weights
from tests.llm.corpus import create_documents_df, split_words


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name for name in weights if scale * weights[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def expected_rates(sizes, target):
    """Return the sampling rates closest to 1 in relative entropy, finding the Lagrange multiplier by bisection."""

    def compute_rates(tilt):
        return [math.exp(min(tilt * size, math.log(2))) for size in sizes]

    low, high = -50.0, 1.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if math.sumprod(compute_rates(mid), sizes) < target
            else (low, mid)
        )
    return compute_rates(high) if target else [0] * len(sizes)


def test_tilted_sampling_rates_meet_source_targets(spark):
    rng = Random(1)
    sources = rng.choices(
        ["B", "a", "hot", "é", "z", "😀", None], [1, 2, 8, 1, 2, 1, 2], k=1500
    ) + ["", "Z"]
    texts = ["w " * int(rng.lognormvariate(3, 1)) for _ in sources[:-3]] + [
        "w\n" * 3000,
        None,
        "one",
    ]
    docs = create_documents_df(spark, texts, sources)
    rows = sorted(plan_mix(docs, cyclic_weights(5, 2, 1)).collect())
    assert [row.size for row in rows] == [len(split_words(text)) for text in texts]
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=1
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.005)
        # A copy count is the floor or ceiling of the rate, unless it offsets the rounding error of a longer document.
        assert sum(
            row.size for row in source_rows if abs(row.copies - row.rate) >= 1
        ) <= max(row.size for row in source_rows)
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-100 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        expected = expected_rates([row.size for row in source_rows], target)
        assert [row.rate for row in source_rows] == pytest.approx(expected, abs=0.005)
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in rows
    )
    assert (
        sorted(plan_mix(docs.repartition(5), cyclic_weights(5, 2, 1)).collect()) == rows
    )


def test_mix_preserves_columns_and_counts_duplicate_rows_once(spark):
    docs = create_documents_df(
        spark,
        ["a b", "a b", "c d", "e f", None],
        ["up", "up", "up", None, "up"],
        ids=[1, 1, None, 2, 3],
    )
    mixed = mix(docs, weights_by_name({"up": 1}))
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.filter("copy = 'extra'").collect()) == {
        1: 2,
        None: 2,
        3: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert mix(create_documents_df(spark, []), cyclic_weights(1)).count() == 0
