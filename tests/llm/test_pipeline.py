from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_token_ids,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean = [generate_text(rng, 80) for _ in range(30)]
    passage = generate_text(rng, 60)
    low_quality = clean[2].replace(" ", " | ")
    injected = [
        clean[0],
        f"{clean[1]} more",
        low_quality,
        f"{clean[3]}\n{passage}",
        f"{passage}\n{clean[4]}",
    ]
    texts = [
        *clean[:3],
        *injected,
        *clean[5:],
        generate_text(rng, 5000),
        *EDGE_CASE_TEXTS,
        clean[9],
    ]
    ids = [*range(len(texts) - 1), 12]
    sources = ["a", "b", None] * 20
    docs = create_documents_df(spark, texts, [*sources[: len(texts) - 1], "a"], ids)
    outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs.collect()
    valid_ids = set(range(len(texts) - 1 - len(EDGE_CASE_TEXTS))) - {5}
    assert sorted(row.doc_id for row in outputs["quality_rules"]) == sorted(
        [*valid_ids, 12]
    )
    assert sorted(row.doc_id for row in outputs["near_dedup"]) == sorted(
        valid_ids - {3, 4}
    )
    deduplicated = {
        row.doc_id: (row.text, row.n_chars) for row in outputs["substring_dedup"]
    }
    expected = {doc_id: texts[doc_id] for doc_id in valid_ids - {3, 4}} | {7: clean[4]}
    assert deduplicated == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    assert max(Counter(row.doc_id for row in outputs["mix_sources"]).values()) == 2
    mixed = Counter(
        (row.doc_id, token)
        for row in outputs["mix_sources"]
        for token in [*get_token_ids(row.text), 0]
    )
    packed = (
        (row.doc_id, token)
        for row in outputs["pack_sequences"]
        for token in np.frombuffer(row.ids, "<u4")
    )
    assert Counter(packed) == mixed


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Documents with nulls in every column, a duplicate row, int64 boundary IDs, a long text and edge-case extra columns."""
    rng = Random(2)
    first, second, third, long_text = (
        generate_text(rng, size) for size in (60, 60, 60, 30_000)
    )
    rows = [
        (-(2**63), first, "a"),
        (1, None, "a"),
        (2, "", "a"),
        (3, second, None),
        (3, second, None),
        (4, long_text, "a"),
        (5, f"{first} more", ""),
        (None, second, "a"),
        (2**63 - 1, third, None),
    ]
    ids, texts, sources = zip(*rows)
    extra_columns = {
        name: F.lit("extra")
        for name in ("a", "b", "Copies", "component_id", "length", "ids", "x.y")
    }
    extra_columns |= {
        "tags": F.create_map(F.lit("k"), F.lit(1)),
        "n_chars": F.lit(None).cast("long"),
    }
    return create_documents_df(spark, texts, sources, ids).withColumns(extra_columns)


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.filter_by_quality, [-(2**63), 3, 3, 4, 5, None, 2**63 - 1]),
        (corpus_pipeline.drop_near_duplicates, [-(2**63), 1, 2, 3, 4, None, 2**63 - 1]),
        (corpus_pipeline.cut_repeated_passages, [-(2**63), 3, 3, 4, 5, 2**63 - 1]),
    ],
    ids=["quality", "near", "passages"],
)
def test_filtering_stage_handles_edge_case_rows(spark, tmp_path, odd_docs, stage, kept):
    result = stage(spark, odd_docs, str(tmp_path))
    rows = result.collect()
    assert result.dtypes == odd_docs.dtypes
    assert Counter(row.doc_id for row in rows) == Counter(kept)
    assert {(row["Copies"], row["x.y"], row.tags["k"]) for row in rows} == {
        ("extra", "extra", 1)
    }


def test_mixing_stage_handles_edge_case_rows(spark, tmp_path, odd_docs):
    mixed = corpus_pipeline.mix_sources(spark, odd_docs, str(tmp_path))
    copies = Counter(row.doc_id for row in mixed.collect())
    assert mixed.dtypes == odd_docs.dtypes
    # The two small sources are upsampled 2x, and documents with no words are kept once.
    assert [copies[doc_id] for doc_id in (5, 3, 2**63 - 1, 1, 2)] == [2, 2, 2, 1, 1]
    assert max(copies.values()) == 2


def test_packing_stage_handles_edge_case_rows(spark, tmp_path, odd_docs):
    chunks = corpus_pipeline.pack_sequences(spark, odd_docs, str(tmp_path)).collect()
    packed = Counter(
        (row.doc_id, token) for row in chunks for token in np.frombuffer(row.ids, "<u4")
    )
    assert packed == Counter(
        (row.doc_id, token)
        for row in odd_docs.collect()
        for token in [*get_token_ids(row.text), 0]
    )
    assert max(row.offset + row.length for row in chunks) == 2048


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
