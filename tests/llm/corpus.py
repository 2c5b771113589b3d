"""Helpers for building small test corpora. All texts are synthetic."""

import os
import re
from functools import cache
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventsluice.llm.tokenizer import DEFAULT_TOKENIZER_FILE
from tests.support import get_executed_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "found key copy block size count rate target host kept failed text_key n_words start stop route digest bucket "
    "label part offset sequence_id starts stops sketch script n_tokens"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a b   c",
    "É́ İstanbul ΟΔΟΣ 😀 日本語 it's",
    "x\r\ny\x0bz\x0c \x00 \x1f.",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(
        f"{rng.choice('wWé')}{rng.randrange(vocab_size):x}" for _ in range(n_words)
    )


def create_documents_df(spark, texts, sources=None, ids=None) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns that collide with internal column names."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), DOCUMENTS_SCHEMA
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def generate_overlapping_texts(seed: int, count: int) -> list[str | None]:
    """Generate texts with exact and near duplicates, shared passages at any offset, internal repeats and edge cases."""
    rng = Random(seed)
    passages = [generate_text(rng, size) for size in (9, 19, 20, 21, 45, 130)]
    texts = [*EDGE_CASE_TEXTS, "ab " * 70, "z" * 300, "ab " * 25]
    while len(texts) < count:
        draw, base_words = rng.random(), split_words(rng.choice(texts))
        if draw < 0.1:
            texts.append(rng.choice(texts))
        elif draw < 0.3:
            texts.append(
                " ".join(word if rng.random() < 0.97 else "edit" for word in base_words)
            )
        else:
            choices = [*passages, generate_text(rng, 30), generate_text(rng, 25, 2)]
            parts = rng.choices(choices, k=rng.randint(1, 4))
            texts.append(
                "".join(
                    part + rng.choice([" ", "\n", "  ", f" {generate_text(rng, 2)} "])
                    for part in parts
                )
            )
    rng.shuffle(texts)
    return texts


def tokenizer_path(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def get_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER_FILE) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))
