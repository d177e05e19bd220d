"""Test main-text extraction on synthetic pages held out from training."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipstop.llm.boosting import fit_trees, predict_log_odds
from shipstop.llm.dom import DomForest
from shipstop.llm.layouts import generate_page
from shipstop.llm.main_text import (
    decode,
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from tests.llm.support import PAGES_SCHEMA, generate_text, with_clashing_columns
from tests.support import assert_rows, make_df, rows

ONE = generate_text(1, 60) + "."
TWO = generate_text(2, 45) + "."
OTHER = generate_text(3, 70) + "."
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(4, 6).split()
)
HANDWRITTEN_PAGES = [
    f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article><h1>Title</h1>
    <p>{ONE}<div class="ad-slot">{OTHER}</div><p>{TWO}</article><section id="comments">
    <article><p>{OTHER}</article><article><p>{OTHER}</article></section></main>
    <aside><p>{OTHER}</aside><footer><p>{OTHER}</footer>""",
    f"""<div id="cookieBanner"><p>{OTHER}<button>OK</button></div><div class="topNav"><ul>{LINKS}
    </ul></div><div class="wrap"><div class="post-body"><h2>Title</h2><div>{ONE}</div>
    <div>{TWO}</div><form><p>Write to us<input></form></div><div class="sidebar">{OTHER}</div></div>
    <div class="comment"><p>{OTHER}</div><div id="footer">Imprint</div>""",
    f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2"><h1>Title</h1><p>{ONE}</p>
    <script>var p = "<p>{OTHER}</p>";</script><!-- <p>{OTHER} --><p>{TWO}</p></div>
    <div class="x3"><ul>{LINKS}</ul></div><div class="x4">Imprint</div>""",
    f"""<table><tr><td class="menu"><ul>{LINKS}</ul><td><h1>Title</h1><p>{ONE}<p>{TWO}
    <tr><td class="footer">Imprint</table>""",
]


@pytest.fixture(scope="module")
def trees(spark, sample_dir):
    return train_extractor(spark.read.parquet(f"{sample_dir}/pages.parquet"))


def extract_article(page):
    blocks = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
    texts = (
        " ".join(html.unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def test_extracts_articles_from_unseen_crawled_pages(spark, large_sample_dir, trees):
    extracted_df = extract_main_text(
        spark.read.parquet(f"{large_sample_dir}/pages.parquet"), trees
    )
    actual = rows(extracted_df.select("html", "text"))
    assert [text for page, text in actual if text != extract_article(page)] == []


def test_high_precision_and_recall_on_unseen_layouts(trees):
    pages, expected_texts = zip(
        *(
            generate_page(generate_text(5, 9000).split(), seed)
            for seed in range(10_000, 10_300)
        )
    )
    correct_chars = predicted_chars = expected_chars = 0
    for text, expected in zip(predict_main_texts(trees, pages), expected_texts):
        correct_chars += sum(
            len(block) + 2
            for block in text.split("\n\n")
            if block in expected.split("\n\n")
        )
        predicted_chars = predicted_chars + len(text) + 2
        expected_chars = expected_chars + len(expected) + 2
    assert (
        correct_chars / predicted_chars > 0.98 and correct_chars / expected_chars > 0.98
    )


def test_extracts_main_text_from_handwritten_layouts(trees):
    assert predict_main_texts(trees, HANDWRITTEN_PAGES) == [
        f"Title\n\n{ONE}\n\n{TWO}"
    ] * len(HANDWRITTEN_PAGES)


def test_removes_marked_boilerplate_longer_than_article(trees):
    body = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
    boilerplate = f"<p>{OTHER}</p>" * 20
    pages = [
        f'<article>{body}<div class="ad"><p>{OTHER * 12}</p></div></article>',
        f'<article>{body}<section class="comments">{boilerplate}</section></article>',
        f"<aside><h2>More</h2>{boilerplate}</aside><div>{body}</div>",
        f"<div>{body}</div><footer>{boilerplate}</footer>",
        f'<div id="consent"><div class="modal-body">{boilerplate}</div></div><div id="post">{body}</div>',
    ]
    actual = predict_main_texts(
        trees, [f"<nav><ul>{LINKS}</ul></nav>{page}" for page in pages]
    )
    assert actual == [f"Title\n\n{ONE}\n\n{TWO}"] * len(pages)


def test_ignores_css_utility_classes():
    styled = DomForest(['<p class="margin-bottom text-center ad">x'])
    plain = DomForest(["<p id=ad>x"])
    assert styled.marks.tolist() == plain.marks.tolist()


def test_ad_duplicating_article_is_not_learned_as_main_text(spark):
    texts = [generate_text(seed, 30) for seed in range(30)]
    pages = [
        f'<div class="ad">{text}</div><article><p>{text}</article>' for text in texts
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, [(None, None, page) for page in pages])
    assert predict_main_texts(train_extractor(pages_df, layouts=100), pages) == texts


def test_handles_edge_case_pages(spark, trees):
    paragraphs = [generate_text(seed, 40) for seed in range(5000)]
    cases = [
        *[
            (
                "<article><p> a&amp;b \n<b>c</b>d<br>&#233;&lt;p&gt;<p>1<2",
                "a&b cd é<p>\n\n1<2",
            )
        ]
        * 2,
        (
            f"<nav>{LINKS}</nav><article><p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
        (f"</p></div><![if x]><![odd[<article>{'<span>' * 5000}<p>{ONE}</i></b>", ONE),
        (ONE, ONE),
        *[
            (None, ""),
            ("", ""),
            ("<script>never closed", ""),
            (f"<nav><ul>{LINKS}</ul></nav>", ""),
        ],
    ]
    pages_df = make_df(
        spark,
        f"{PAGES_SCHEMA}, text bigint",
        [(None, None, page, 0) for page, _ in cases],
    )
    extracted_df = extract_main_text(with_clashing_columns(pages_df), trees)
    assert_rows(extracted_df.select("html", "text"), cases)


BROKEN_MARKUP = {
    "unclosed button": ("<div><button>Accept</div><p>story", ["story"]),
    "unclosed drawing": ('<div><svg><path d="x"></div><p>story', ["story"]),
    "block in a button": (
        "<div><button><div>Accept</div> all</button>story</div>",
        ["story"],
    ),
    "nested drawings": ("<p>a <svg><svg></svg><text>label</text></svg>b", ["a b"]),
    "endless reference": (
        f"<p id='&#{'9' * 5000};'>a &#{'9' * 5000}; b",
        ["a \ufffd b"],
    ),
    "padded reference": (f"<p>&#{'0' * 5000}65;", ["A"]),
    "cut inside a tag": ('<p>story <a href="/ne', ["story"]),
    "tags that never end": ("<p>story" + "<a " * 50_000, ["story"]),
    "stray end tags": ("<p>" + "<b>x" * 30_000 + "</i>" * 30_000, ["x" * 30_000]),
}


@pytest.mark.parametrize(
    "page, blocks", BROKEN_MARKUP.values(), ids=list(BROKEN_MARKUP)
)
def test_parses_malformed_html_without_losing_text_or_leaking_markup(page, blocks):
    assert list(filter(None, DomForest([page, "<p>next page"]).texts)) == [
        *blocks,
        "next page",
    ]


def test_trains_on_empty_input(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [])
    assert extract_main_text(pages_df, train_extractor(pages_df, layouts=20)).isEmpty()


@settings(max_examples=100)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_maximizes_score_without_orphan_nodes(nodes):
    parent = np.array(
        [raw_parent % max(node, 1) for node, (raw_parent, _) in enumerate(nodes)]
    )
    log_odds = np.array([value for _, value in nodes], float)
    masks = np.array(list(product([False, True], repeat=len(nodes))))
    selected = decode(parent, log_odds)
    assert (selected <= selected[parent]).all()
    assert log_odds @ selected == max(
        log_odds @ mask for mask in masks if (mask <= mask[parent]).all()
    )


def test_boosted_trees_learn_xor_interaction():
    features = np.random.default_rng(1).random((3, 4000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = fit_trees(
        np.ascontiguousarray(features[:, :3000]), labels[:3000], count=20, depth=3
    )
    assert ((predict_log_odds(trees, features) > 0) == labels)[3000:].mean() > 0.96
