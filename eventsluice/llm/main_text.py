"""Extract the main text of web pages by splitting them into blocks and removing boilerplate with a decision tree."""

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsluice.llm.arrays import split_text_batches
from eventsluice.llm.block_features import BlockFeatures, extract_text_blocks
from eventsluice.llm.decision_tree import Split, fit, predict
from eventsluice.llm.labelled_pages import generate_labelled_pages

_MAX_DEPTH, _MIN_LEAF = 16, 8


def train(labelled_pages: DataFrame, max_pages: int = 2000) -> Split | bool:
    """Train a decision tree on pages with ``html`` and their main ``text``.

    A block is labelled as main text if it matches a line of ``text``. At most ``max_pages`` pages, sampled by hash, are
    collected to the driver. Rows with a null in either column are skipped. If there are no labelled blocks, the tree
    keeps everything.
    """
    pages = labelled_pages.select("html", "text").dropna()
    return _fit_block_classifier(
        pages.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    )


@cache
def starter_tree() -> Split | bool:
    """Return the default tree, trained on the built-in ``labelled_pages`` dataset."""
    return _fit_block_classifier(generate_labelled_pages())


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Map each (``page_id``, ``url``, ``html``) row to (``page_id``, ``url``, ``text``), preserving duplicates.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines. A page that is null or has no main text yields an empty string. Malformed HTML is parsed on a
    best-effort basis. Empty input yields an empty result.
    """
    tree = starter_tree() if tree is None else tree

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "html"):
            html_pages = batch["html"].cast(pa.binary()).fill_null(b"").to_pylist()
            texts = [
                html_to_main_text(html.decode(errors="replace"), tree)
                for html in html_pages
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), "html"
    )
    return input_df.mapInArrow(extract_batches, "page_id long, url string, text string")


def html_to_main_text(html: str, tree: Split | bool) -> str:
    return "\n".join(
        text
        for text, features in zip(*extract_text_blocks(html))
        if predict(tree, features)
    )


def label_blocks(pages: Iterable[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for all blocks. A label is true if the block is a line of its page's main text."""
    feature_rows, labels = [], []
    for html, text in pages:
        blocks, features = extract_text_blocks(html)
        main_text_lines = set(text.split("\n"))
        feature_rows += features
        labels += [block in main_text_lines for block in blocks]
    return np.array(feature_rows, float).reshape(
        -1, len(BlockFeatures._fields)
    ), np.array(labels, bool)


def _fit_block_classifier(pages: Iterable[tuple[str, str]]) -> Split | bool:
    return fit(*label_blocks(pages), _MAX_DEPTH, _MIN_LEAF)
