"""Tests for HTML main-text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.boosting import fit_trees, predict_log_odds
from skyledger.llm.dom import LABEL_ATTRIBUTE, parse
from skyledger.llm.dom_features import NodeTable
from skyledger.llm.html_extraction import (
    decode,
    load_extractor,
    save_extractor,
    train_extractor,
    with_main_text,
)
from skyledger.llm.page_layouts import Layout
from skyledger.llm.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import make_df

TITLE = "River levels fall after a dry spring"
FIRST_PARAGRAPH = "The river reached its lowest level in forty years on Monday, and ferries were tied up along the whole valley."
SECOND_PARAGRAPH = "Farmers, who depend on it for their fields, have asked the council to open the old reservoir before July."
THIRD_PARAGRAPH = "Forecasters expect no rain for two weeks, although storms in the mountains may bring some relief later on."
ARTICLE_TEXT = f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}"
PARAGRAPHS_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/w">World</a><li><a href="/s">Sport</a></ul>'
READER_COMMENT = "I have lived by this river all my life, and I have never seen anything like it, not even in a drought."
MARKUP_FRAGMENTS = [
    *"<>/&#;!-[]='\" x1",
    "<p>",
    "</p>",
    "<a>",
    "<li>",
    "<svg>",
    "<div hidden>",
    "</div>",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Valley Post</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article><header><h1>{TITLE}</h1></header>
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy two boats, get one free.</div><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>
        <section id="comments"><h3>Comments</h3><article><p>{READER_COMMENT}</p></article></section></article>
        <aside><p>{READER_COMMENT}</p></aside></main>
        <form><label>Email</label><button>Go</button></form><footer>© Post</footer>""",
    "classes": f"""<div id="cookieBanner">We use cookies to improve this site.</div><div class="top-menu">{NAV_LINKS_HTML}</div>
        <div class="wrap has-sidebar"><div class="post"><h1>{TITLE}</h1><div class="post-body">{PARAGRAPHS_HTML}</div></div>
        <div class="comment-list">{f'<div class="comment"><b>Ann</b><p>{READER_COMMENT}</p></div>' * 8}</div>
        <div class="sidebar"><h3>About</h3><p>{READER_COMMENT}</p></div></div>
        <div class="site-footer">All rights reserved.</div>""",
    "bare": f"""<div>{NAV_LINKS_HTML}</div><div><div><h1>{TITLE}</h1>{PARAGRAPHS_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div>© Valley Post</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Valley Post</a><tr><td>{NAV_LINKS_HTML}<td><h1>{TITLE}</h1>{PARAGRAPHS_HTML}
        <tr><td colspan=2>© Valley Post</table>""",
}


@pytest.fixture(scope="module")
def trees(spark, data_dir):
    return train_extractor(read_table(spark, str(data_dir / "sf0.001"), "pages"))


def extract_main_texts(spark, trees, pages) -> list[str]:
    return [
        row.text
        for row in with_main_text(
            make_df(spark, zip(pages), "html string"), trees
        ).collect()
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;f",
            ["ab c d", "<e> &amp; é f"],
        ),
        (
            '<title>t</title><script>var x = "</p>";</script><style>p {}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<p>a<span style="display: none">b<span>c</span>d</span>e<div hidden><p>f</div>',
            ["ae"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d</span></div></div>e", ["a", "b", "c", "d", "e"]),
        ("<![if x]><![what]>1 < 2 <a href=", ["1 < 2"]),
        ("<p>a<!-- never closed", ["a"]),
        ("<p>a<blockquote>b<p>c<p>d</p>e</blockquote><p>f", ["a", "b c d e", "f"]),
        (
            '<div><span class="ad">a</span>b <i class="notice">c</i>.</div>',
            ["a", "b c."],
        ),
        pytest.param(
            f"<p id='&#{'1' * 5000}'>&#{'9' * 5000};&#{'0' * 5000}65;",
            ["\ufffdA"],
            id="endless numbers",
        ),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in parse(page) if node.text] == blocks


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_yields_finite_features(fragments):
    assert np.isfinite(NodeTable([parse("".join(fragments))]).features()).all()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_selects_highest_scoring_rooted_subtree(nodes):
    parents = [parent % max(node, 1) for node, (parent, _) in enumerate(nodes)]
    scores = [score for _, score in nodes]
    masks = product([False, True], repeat=len(nodes))
    valid_masks = [
        mask
        for mask in masks
        if all(mask[parent] >= keep for keep, parent in zip(mask, parents))
    ]
    decoded_mask = tuple(decode(parents, scores))
    assert decoded_mask in valid_masks
    assert np.dot(decoded_mask, scores) == max(
        np.dot(mask, scores) for mask in valid_masks
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4000, 5))
    labels = (features[:, 0] > 0.3) ^ (features[:, 3] > 0.6)
    trees = fit_trees(features[:3000], labels[:3000], count=20, depth=3, step_size=0.5)
    assert (
        np.mean((predict_log_odds(features[3000:], trees) > 0) == labels[3000:]) > 0.97
    )


def test_reloaded_model_gives_identical_scores(spark, trees, tmp_path):
    features = NodeTable([parse(LAYOUTS["semantic"])]).features()
    path = str(tmp_path / "extractor.json")
    save_extractor(spark, trees, path)
    assert np.array_equal(
        predict_log_odds(features, load_extractor(spark, path)),
        predict_log_odds(features, trees),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(spark, trees, layout):
    assert extract_main_texts(spark, trees, [LAYOUTS[layout]]) == [ARTICLE_TEXT]


def test_keeps_blockquotes_and_removes_inline_ads(spark, trees):
    body = f'<p>{FIRST_PARAGRAPH}</p><ins class="ad">{READER_COMMENT}</ins><blockquote><p>{SECOND_PARAGRAPH}</p></blockquote><p>{THIRD_PARAGRAPH}</p>'
    pages = [
        f"<nav>{NAV_LINKS_HTML}</nav><{tag}><h1>{TITLE}</h1>{body}</{tag}>"
        for tag in ("article", "main")
    ]
    assert extract_main_texts(spark, trees, pages) == [ARTICLE_TEXT, ARTICLE_TEXT]


def test_extracts_article_from_unseen_crawl_pages(spark, data_dir, trees):
    for row in with_main_text(
        read_table(spark, str(data_dir / "sf0.01"), "pages"), trees
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_length_weighted_accuracy_on_unseen_random_layouts(trees):
    words = corpus.generate_words(random.Random(17), 500)
    pages = [Layout(words, seed).page() for seed in range(300)]
    table = NodeTable([parse(page.replace(LABEL_ATTRIBUTE, "")) for page in pages])
    predictions = decode(
        table.parents.tolist(), predict_log_odds(table.features(), trees).tolist()
    )
    is_correct = NodeTable(list(map(parse, pages))).labels() == predictions
    assert (
        np.average(is_correct, weights=[len(node.text) for node in table.nodes]) > 0.96
    )


def test_handles_edge_case_rows(spark, trees):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{PARAGRAPHS_HTML * 3000}</article>"
    nested_page = f"{'<div>' * 5000}<article><h1>{TITLE}</h1>{PARAGRAPHS_HTML}"
    pages = [
        None,
        "",
        " ",
        "<script>x</script>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        nested_page,
        nested_page,
        long_page,
    ]
    long_text = (
        TITLE + f" {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}" * 3000
    )
    assert extract_main_texts(spark, trees, pages) == [
        "",
        "",
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        long_text,
    ]
    assert extract_main_texts(
        spark,
        trees,
        [FIRST_PARAGRAPH, f"<p>{FIRST_PARAGRAPH}</p>", "<article>Hi</article>"],
    ) == [FIRST_PARAGRAPH, FIRST_PARAGRAPH, "Hi"]
    clashing_df = corpus.with_clashing_columns(make_df(spark, [("",)], "html string"))
    corpus.assert_clashing_columns_preserved(with_main_text(clashing_df, trees))
