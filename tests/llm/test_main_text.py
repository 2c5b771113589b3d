"""Tests for main text extraction. All pages are synthetic."""

import re
from html import unescape
from random import Random

import numpy as np
import pytest

from eventsluice.llm.block_features import BlockFeatures
from eventsluice.llm.decision_tree import fit, predict
from eventsluice.llm.labelled_pages import generate_labelled_pages
from eventsluice.llm.main_text import (
    extract_main_text,
    label_blocks,
    html_to_main_text,
    starter_tree,
    train,
)
from eventsluice.llm.queries import page_texts
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string, text int"
LINES = [
    "A short title",
    generate_text(Random(1), 60),
    "Yes.",
    generate_text(Random(2), 25),
    generate_text(Random(3), 90),
]
FIRST, OTHERS = LINES[3].split(" ", 1)
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in LINES[1:])
BODY = f"<h1>{LINES[0]}</h1>{PARAGRAPHS}"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a><li><a href='/about'>About</a></ul>"
BOILERPLATE_TEXT = generate_text(Random(4), 35)
SECTIONS = f"<h1>{LINES[0]}</h1>" + "".join(
    f"<div><p>{line}</p></div>" for line in LINES[1:]
)
BODY_TAIL = f"<h3>{LINES[2]}</h3><p>{LINES[3]}<ul><li>{LINES[4]}</ul>"
COMMENTS = f"<div><h3>Replies</h3>{f'<div><a href=/u>Ann</a><p>{BOILERPLATE_TEXT}</p></div>' * 9}</div>"
LAYOUTS = {
    "elements": f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article><aside><p>{BOILERPLATE_TEXT}</aside></main>",
    "names": f"<div id=topNav>{MENU}</div><div class=entry>{BODY}</div><div id=comments><article><p>{BOILERPLATE_TEXT}</div>",
    "wrappers": f"<form><div class='has-sidebar'><div class=story>{BODY}<div class=ad>{BOILERPLATE_TEXT}</div></div></div></form>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><div>Buy our things today</div></table><div>All rights kept</div>",
    "plain": f"<div>We use cookies here</div><div>{MENU}</div><div class=x3>{BODY}</div><div class=x4>{BOILERPLATE_TEXT}</div>",
    "bare": f"<body>{MENU}{BODY}<div>All rights kept</div>",
    "sections": f"<div>{MENU}</div><div>{SECTIONS}</div><div>{BOILERPLATE_TEXT}</div>",
    "parts": f"<article><header><h1>{LINES[0]}</h1></header><div><p>{LINES[1]}</div><div><div>{BODY_TAIL}</article>{BOILERPLATE_TEXT}",
    "long comments": f"<div>{MENU}</div><div><div>{BODY}</div>{COMMENTS}</div>",
    "long furniture": f"<div class=notice>{BOILERPLATE_TEXT * 5}</div><main>{BODY}</main><footer><p>{BOILERPLATE_TEXT * 9}</footer>",
    "hidden": f"<script>a='<p>{BOILERPLATE_TEXT}'</script><!-- <p>old --><article>{BODY}<p hidden>{BOILERPLATE_TEXT}</article><style>p{{",
    "linked": f"<div>{MENU}</div><article>{BODY.replace(LINES[3], f'{FIRST} <a href=/report>{OTHERS}</a>')}</article>",
    "subtitle": f"<header><h1>Site</h1></header><article><header><h2>{LINES[0]}</h2></header>{PARAGRAPHS}</article>",
    "article in a sidebar": f"<div>{MENU}</div><div class=sidebar>{BODY}</div><div class=content>{MENU}</div>",
}
LAYOUTS |= {
    f"untitled {name}": f"<nav>{MENU}</nav><article class='post {name}'><p>{LINES[0]}{PARAGRAPHS}</article>{BOILERPLATE_TEXT}"
    for name in ("category-legal", "tag-social-media", "comments-open")
}
LAYOUTS |= {
    f"section on {name}": f"<article><h1>{LINES[0]}</h1><p>{LINES[1]}<section id={name}>{BODY_TAIL}</section></article>"
    for name in ("discussion", "related-work")
}
LAYOUTS |= {
    f"{tag} {position}": f"<article>{BODY.replace(before, f'{before}<{tag}>{BOILERPLATE_TEXT}</{tag.split()[0]}>')}</article>"
    for tag in ("span class=ad", "ins class=ad", "x-thread class=comments", "ad-slot")
    for position, before in (
        ("between paragraphs", "Yes.</p>"),
        ("in a sentence", f"{FIRST} "),
    )
}


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_main_text_from_each_layout(page):
    assert html_to_main_text(page, starter_tree()) == "\n".join(LINES)


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a&amp;b&#233;&lt;i&gt;\n\t<b title='>'>c</b>d<br>1 < 2 <a href=/>e</a> and more<p>&nbsp;<p>x"
    assert html_to_main_text(page, starter_tree()) == "a&bé<i> cd 1 < 2 e and more\nx"


def compute_precision_recall(pages, tree):
    """Return the precision and recall of the extracted lines, weighted by word count."""
    n_correct = n_extracted = n_expected = 0
    for html, text in pages:
        actual, expected = set(html_to_main_text(html, tree).split("\n")), set(
            text.split("\n")
        )
        counts = [
            sum(len(line.split()) for line in lines)
            for lines in (actual & expected, actual, expected)
        ]
        n_correct = n_correct + counts[0]
        n_extracted = n_extracted + counts[1]
        n_expected = n_expected + counts[2]
    return n_correct / n_extracted, n_correct / n_expected


def generate_holdout_pages(layout_index, class_names):
    """Yield pages with random class names, using layouts written independently of the starter training data."""
    rng = Random(5)

    def wrap(*children, tag="div"):
        return f"<{tag} class='{rng.choice(class_names)}'>{''.join(children)}</{tag}>"

    def text(min_words, max_words):
        return generate_text(rng, rng.randint(min_words, max_words))

    def link(max_words):
        return f"<a href=/x>{text(1, max_words)}</a>"

    for _ in range(70):
        title, *lines = text(3, 10), *(text(15, 120) for _ in range(rng.randint(3, 9)))
        article = f"<h1>{title}</h1>" + "".join(f"<p>{line}" for line in lines)
        header = wrap(
            wrap(link(2)),
            wrap(" / ".join(link(2) for _ in range(6))),
            wrap(text(10, 30), link(2)),
        )
        teasers = wrap(
            *(
                wrap(f"<h4>{link(9)}</h4><p>{text(8, 25)}")
                for _ in range(rng.randint(2, 6))
            )
        )
        comments = wrap(
            *(
                f"<li><b>{text(1, 3)}</b><p>{text(5, 60)}</p>{link(1)}"
                for _ in range(5)
            ),
            tag="ol",
        )
        replies = "".join(
            f"<tr><td>{link(2)}<br>{text(2, 3)}<td>{text(5, 70)}"
            for _ in range(rng.randint(1, 8))
        )
        footer = wrap(wrap(text(5, 20)), f"<p>{link(2)} {link(2)}")
        layouts = (
            f"<body>{header}{wrap(wrap(article), teasers)}{comments}{footer}",
            f"<table><tr><td>{header}<tr><td>{teasers}{wrap(article, tag='td')}<tr><td>{comments}{footer}</table>",
            wrap(
                header,
                wrap(teasers, wrap(wrap(article, tag="section"), comments)),
                footer,
            ),
            f"<center>{header}</center><dl><dt>{link(3)}<dd>{text(10, 30)}</dl>{wrap(wrap(wrap(article)), footer)}{teasers}",
            wrap(
                wrap(article, f"<hr><div>{link(1)} {link(1)}</div>"),
                f"<table>{replies}</table>",
                header,
                footer,
            ),
            f"{header}<details><summary>{text(1, 3)}</summary>{text(20, 50)}</details>{wrap(article, teasers)}{comments}",
        )
        yield layouts[layout_index], "\n".join([title, *lines])


def test_holdout_accuracy_of_tree_trained_on_dataframe(spark):
    tree = train(
        spark.createDataFrame(
            [*generate_labelled_pages(2000, seed=1), (None, "x")],
            "html string, text string",
        )
    )
    assert (
        min(compute_precision_recall(generate_labelled_pages(1000, seed=2), tree))
        > 0.98
    )


@pytest.mark.parametrize(
    "names",
    [["x"], ["x", "content", "widget", "sidebar", "post"]],
    ids=["none", "wrong"],
)
def test_generalizes_to_unseen_layouts_without_meaningful_class_names(names):
    pages = (
        page
        for layout_index in range(6)
        for page in generate_holdout_pages(layout_index, names)
    )
    assert min(compute_precision_recall(pages, starter_tree())) > 0.95


@pytest.mark.parametrize(
    "left_out",
    ["^(words|link_density|previous_|next_)", "words|link_density|short_lines"],
)
def test_ablating_word_and_link_features_increases_errors(left_out):
    (features, labels), (test_features, test_labels) = (
        label_blocks(generate_labelled_pages(1000, seed)) for seed in (1, 2)
    )
    feature_mask = np.array(
        [not re.search(left_out, name) for name in BlockFeatures._fields]
    )
    trees = fit(features, labels, 16, 8), fit(features * feature_mask, labels, 16, 8)
    baseline_errors, ablated_errors = (
        sum(
            predict(tree, row) != label
            for row, label in zip(test_features, test_labels)
        )
        for tree in trees
    )
    assert ablated_errors > 1.1 * baseline_errors


def test_page_texts_match_article_content(spark, data_dir):
    html_by_page_id = dict(
        spark.read.parquet(f"{data_dir}/pages.parquet")
        .select("page_id", "html")
        .collect()
    )
    rows = page_texts(spark, data_dir).collect()
    assert len(rows) == len(html_by_page_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>",
            html_by_page_id[row.page_id] or "<article></article>",
            re.DOTALL,
        )[1]
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
            for block in re.split("<p>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))


def test_handles_empty_malformed_large_and_duplicate_pages(spark):
    long_text = "word " * 200_000
    malformed = ["<", "<p a='" * 20_000, "<div>" * 20_000 + "deep", "</p>" * 9]
    pages = [None, "", *malformed, f"<article>{long_text}", "<p>same", "<p>same"]
    rows = extract_main_text(
        spark.createDataFrame([(None, None, html, 1) for html in pages], PAGES_SCHEMA)
    ).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "<",
        "",
        "deep",
        "",
        long_text.strip(),
        "same",
        "same",
    ]
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).count() == 0
