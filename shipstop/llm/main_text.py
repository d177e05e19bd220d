"""Extract the main text of web pages using gradient-boosted trees over DOM nodes.

The model predicts the log odds that each node's subtree contains article text. Decoding then picks
the most likely set of nodes in which every selected node's parent is also selected. Training uses
a bounded sample; extraction is map-only and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from shipstop.llm.boosting import Tree, fit_trees, predict_log_odds
from shipstop.llm.corpus import with_struct_fields
from shipstop.llm.dom import BOILERPLATE_MASK, NODE_FLAGS, DomForest
from shipstop.llm.layouts import generate_page
from shipstop.llm.words import text_udf

BLOCK_SEPARATOR = "\n\n"

_PLACEHOLDER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit. Sed do eiusmod tempor."
)
_PAGE_BATCH_SIZE = 200


def train_extractor(
    pages: DataFrame,
    labelled: Sequence[tuple[str, str]] = (),
    sample_size: int = 100,
    max_page_bytes: int = 2**18,
    layouts: int = 1200,
) -> list[Tree]:
    """Train the extraction model for a crawl. Manual labels are optional.

    Samples the ``sample_size`` pages with the lowest ``html`` hash among those of at most
    ``max_page_bytes``. Pages with exactly one marked-up article are labelled from their markup, and
    words from the whole sample are used to generate ``layouts`` synthetic pages. ``labelled``
    supplies additional (html, main text) pairs.
    """
    eligible_pages = pages.select("html").where(octet_length("html") <= max_page_bytes)
    sample = [
        html for (html,) in eligible_pages.orderBy(xxhash64("html")).take(sample_size)
    ]
    sample_forest = DomForest(sample)
    article_counts = sample_forest.subtree_sums(
        sample_forest.marks & NODE_FLAGS["article"] > 0
    )[sample_forest.roots]
    auto_labelled = [
        (html, text)
        for html, text, count in zip(
            sample,
            _join_text_blocks(sample_forest, _in_article(sample_forest)),
            article_counts,
        )
        if count == 1 and text
    ]
    words = " ".join([_PLACEHOLDER_TEXT, *sample_forest.texts]).split()
    examples = [
        *auto_labelled,
        *labelled,
        *(generate_page(words, seed) for seed in range(layouts)),
    ]

    forest = DomForest(html for html, _ in examples)
    main_blocks = dict(
        zip(forest.roots, (set(text.split(BLOCK_SEPARATOR)) for _, text in examples))
    )
    is_main = [
        text in main_blocks[root] for text, root in zip(forest.texts, forest.root)
    ]
    # An ad or menu may duplicate an article block; only the markup can distinguish the two.
    is_boilerplate = np.isin(
        forest.root, forest.roots[: len(auto_labelled)]
    ) & ~_in_article(forest)
    contains_main = forest.subtree_sums(forest.is_run & is_main & ~is_boilerplate) > 0
    return fit_trees(np.hstack(list(forest.features())), contains_main)


def extract_main_text(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each full ``html`` page.

    Text blocks are in document order and separated by a blank line, with character references
    decoded and whitespace collapsed. Rows are processed independently and all are preserved,
    including duplicates. The text is empty if the html is null or empty, or has no article.
    """
    return with_struct_fields(
        pages, text_udf(partial(_extract_slice, trees), "text string")("html")
    )


def predict_main_texts(trees: list[Tree], pages: Sequence[str]) -> list[str]:
    """Return the predicted main text for each page."""
    forest = DomForest(pages)
    log_odds = np.concatenate(
        [predict_log_odds(trees, block) for block in forest.features()]
    )
    return _join_text_blocks(forest, decode(forest.parent, log_odds))


def decode(parent: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the ancestor-closed node set that maximizes the sum of ``log_odds``.

    Nodes must come after their parents, and a root is its own parent. A bottom-up pass computes
    each node's best subtree score. A top-down pass then selects each node whose score is positive
    and whose parent is selected.
    """
    parents = parent.tolist()
    scores = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    selected = [score > 0 for score in scores]
    for node, parent_node in enumerate(parents):
        selected[node] = selected[node] and selected[parent_node]
    return np.array(selected, bool)


def _in_article(forest: DomForest) -> np.ndarray:
    return (
        forest.inherited & (NODE_FLAGS["article"] | BOILERPLATE_MASK)
        == NODE_FLAGS["article"]
    )


def _extract_slice(trees: list[Tree], pages: list[bytes]):
    texts = []
    for start in range(0, len(pages), _PAGE_BATCH_SIZE):
        batch = pages[start : start + _PAGE_BATCH_SIZE]
        texts += predict_main_texts(
            trees, [html.decode(errors="replace") for html in batch]
        )
    return [texts]


def _join_text_blocks(forest: DomForest, selected: np.ndarray) -> list[str]:
    runs = np.flatnonzero(selected & forest.is_run)
    runs_by_page = np.split(runs, np.searchsorted(runs, forest.roots))[1:]
    return [
        BLOCK_SEPARATOR.join(forest.texts[run] for run in page_runs)
        for page_runs in runs_by_page
    ]
