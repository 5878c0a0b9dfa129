"""Test main-text extraction on hand-written and held-out pages. All pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm.dom import HIDDEN, parse_page
from linkrank.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from linkrank.llm.queries import main_texts
from linkrank.llm.starter_pages import generate_starter_pages
from linkrank.llm.tree_crf import TreeBatch
from tests.llm import corpora

LONG_PARAGRAPH = (
    "The river rose slowly through the night, and by morning the lower fields were gone. "
    * 3
)
ARTICLE_HTML = f"<p>{LONG_PARAGRAPH}<p>It fell <a href=/x>again</a> by noon.</p><h2>After</h2><p>{LONG_PARAGRAPH}Done.</p>"
ARTICLE_TEXT = f"The flood\n{LONG_PARAGRAPH.strip()}\nIt fell again by noon.\nAfter\n{LONG_PARAGRAPH}Done."
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
COMMENT_TEXT = (
    "I have lived here for forty years and have never seen anything like it. " * 4
)

LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>The Post</a></h1><nav>{MENU_HTML}</nav></header><main><article>
        <h1>The flood</h1>{ARTICLE_HTML}<footer>{MENU_HTML}</footer></article><section id=comments>
        <h2>Comments</h2><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</aside><footer>All rights reserved</footer>""",
    "named": f"""<div class=cookieBanner><p>We use cookies on this site.</p><button>OK</button>
        </div><div id=menu>{MENU_HTML}</div><div class=post><h1>The flood</h1><div class="ad slot">Buy
        boots today and save</div><div class=entry-content>{ARTICLE_HTML}</div><div class=comments>
        <div><p>{COMMENT_TEXT}</p></div><div><p>{COMMENT_TEXT}</p></div></div></div>
        <div id=footer>Written in the valley</div>""",
    "bare": f"""<div class=x1>{MENU_HTML}</div><div class=x2><div class=x3><h1>The flood</h1>{ARTICLE_HTML}
        </div><div class=x4><h3>Readers</h3><div><a href=/u>ann</a><p>{COMMENT_TEXT}</p></div>
        <div><a href=/v>bo</a><p>{COMMENT_TEXT}</p></div></div></div>
        <div class=x5>The Post, since 1901</div>""",
    "table": f"""<table><tr><td colspan=2>The Post<tr><td>{MENU_HTML}<td><h1>The flood</h1>{ARTICLE_HTML}
        <form>Sign up for our letter <input><button>Go</button></form><tr><td>Since 1901</table>""",
}


@pytest.fixture(scope="module")
def weights():
    return train_content_model()


def extract_texts(spark, pages, weights):
    pages_df = corpora.add_conflicting_columns(
        spark.createDataFrame(enumerate(pages), "id INT, html STRING"), "text"
    )
    return [row.text for row in sorted(extract_main_text(pages_df, weights).collect())]


def test_parses_text_blocks_from_malformed_html():
    page = parse_page(
        "<title>T</title><script>a='</p>'</script><![odd]><p>a&amp;b &#233;&lt;i&gt;<b>c\n d<br>e"
        "<p> f<!-- x -->g<span hidden>h</span></div><li>i<video>old browser</li><li>j</p>k<style>x"
    )
    assert page.blocks == ["a&b é<i>c d e", "fg", "i", "jk"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- & &# p a div li svg / = ' x".split() + [" "]
        )
    )
)
def test_parses_arbitrary_markup_into_tree(fragments):
    page = parse_page("".join(fragments))
    assert TreeBatch([page]).is_text.sum() == len(page.blocks)


def test_message_passing_matches_brute_force_marginals():
    trees = TreeBatch([parse_page("<div>a<p>b</p></div><nav>c</nav>")])
    weights = np.random.default_rng(1).normal(0, 0.4, (trees.features.max() + 1, 3, 3))
    potentials = weights[trees.features].sum(axis=0)
    nodes = np.arange(len(trees.kind))
    expected = np.zeros_like(potentials)
    for states in map(np.array, product(range(3), repeat=len(nodes))):
        indices = nodes, states[trees.parent] * (nodes > 0), states
        expected[indices] += np.exp(potentials[indices].sum())
    assert trees.marginals(weights) == pytest.approx(expected / expected[0].sum())


def test_extracts_article_from_hand_written_layouts(spark, weights):
    actual = dict(zip(LAYOUTS, extract_texts(spark, LAYOUTS.values(), weights)))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


@pytest.mark.parametrize("depth", [300, 5_000])
def test_respects_deeply_nested_markup(spark, weights, depth):
    page = f"""{"<div>" * depth}<nav>{MENU_HTML}</nav><article><h1>The flood</h1>{ARTICLE_HTML}</article>
        <div hidden><p>{COMMENT_TEXT}</p></div><footer><p>{COMMENT_TEXT}</p></footer>"""
    assert extract_texts(spark, [page], weights) == [ARTICLE_TEXT]
    trees = TreeBatch([parse_page(page)])
    article_blocks, hidden_blocks = (
        np.flatnonzero(trees.within(mask)[trees.is_text]).tolist()
        for mask in (trees.is_a("article"), trees.hint == HIDDEN)
    )
    assert (article_blocks, hidden_blocks) == ([3, 4, 5, 6, 7], [8])


def test_word_f1_on_held_out_pages(spark, weights):
    pages, texts = zip(*generate_starter_pages(200, seed=1))
    actual, expected = (
        Counter(" ".join(t).split())
        for t in (extract_texts(spark, pages, weights), texts)
    )
    assert 2 * (actual & expected).total() / (actual.total() + expected.total()) >= 0.97


def test_training_on_custom_labels_changes_extracted_text(spark):
    page = f"<nav>{MENU_HTML}</nav><aside><p>{COMMENT_TEXT}</aside><article><h1>The flood</h1>{ARTICLE_HTML}"
    labelled = spark.createDataFrame(
        [(page, COMMENT_TEXT)] * 9 + [(None, "")], "html STRING, text STRING"
    )
    custom_weights = train_content_model(labelled, n_starter_pages=0)
    assert extract_texts(spark, [page], custom_weights) == [COMMENT_TEXT.strip()]
    pages = spark.createDataFrame(
        [(page,), *((layout,) for layout in LAYOUTS.values())], "html STRING"
    )
    assert label_by_markup(pages).collect() == [(page, ARTICLE_TEXT)]


def test_handles_edge_case_pages_and_empty_input(spark, weights):
    long_page = f"<article><h1>The flood</h1>{f'<p>{LONG_PARAGRAPH}' * 8_000}<p>The end"
    nested_page = "<div>" * 5_000 + "x"
    actual = extract_texts(
        spark,
        [None, "", "<", f"<nav>{MENU_HTML}</nav>", long_page, long_page, nested_page],
        weights,
    )
    assert [actual[0], actual[1], actual[3]] == ["", "", ""]
    assert (
        actual[4:6]
        == ["\n".join(["The flood", *[LONG_PARAGRAPH.strip()] * 8_000, "The end"])] * 2
    )
    assert extract_texts(spark, [], weights) == []


def test_query_returns_each_article(spark):
    expected = set()
    for page in corpora.read_sample_rows("pages", "sf0.1"):
        blocks = re.split(
            "<p>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert (
        set(main_texts(spark, corpora.get_sample_folder("sf0.1")).collect()) == expected
    )
