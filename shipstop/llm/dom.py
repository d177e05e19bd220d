"""Parse HTML pages into trees of block elements and text runs, and extract per-node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

# Structural tags, grouped by their role in the page layout.
_TAG_FLAGS = {
    "article": "article",
    "main": "main",
    "aside": "aside dialog menu nav",
    "header": "header",
    "footer": "footer",
    "form": "form",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "dl ol table ul",
    "item": "dd dt li td th",
    "quote": "blockquote figcaption figure pre",
}
# Keywords in class names, IDs and roles, grouped by the page section they suggest.
_ATTRIBUTE_FLAGS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination search"
    " skip toolbar",
    "top": "banner hdr head header logo masthead top topbar",
    "bottom": "bottom colophon contentinfo copyright foot footer ftr legal",
    "side": "aside complementary more popular rail recommended related share sharing side sidebar"
    " social tags teaser trending widget",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising adverts promo promoted"
    " sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr login modal newsletter notice"
    " notification overlay paywall popup signup subscribe",
    "comment": "comment commentlist comments discussion disqus feedback reactions replies reply"
    " respond responses thread",
}
NODE_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate(
        [*_TAG_FLAGS, *_ATTRIBUTE_FLAGS, "hidden", "link", "run"]
    )
}

ARTICLE_MASK = NODE_FLAGS["article"] | NODE_FLAGS["main"] | NODE_FLAGS["content"]
BOILERPLATE_MASK = sum(
    map(
        NODE_FLAGS.get,
        "aside footer form menu bottom side advert notice comment hidden".split(),
    )
)

_FLAG_BY_TAG = {
    tag: NODE_FLAGS[name] for name, tags in _TAG_FLAGS.items() for tag in tags.split()
}
_FLAG_BY_WORD = {
    word: NODE_FLAGS[name]
    for name, words in _ATTRIBUTE_FLAGS.items()
    for word in words.split()
}
_BLOCK_TAGS = {
    *_FLAG_BY_TAG,
    *"address caption center details div fieldset hgroup legend section summary tr".split(),
}
# Skipped elements contain no body text; void elements are treated as having no content.
_SKIPPED_TAGS = set(
    "button iframe noscript object script select style svg template textarea title".split()
)
_VOID_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Skipped elements that can nest in themselves, and those closed by an enclosing block's end tag.
_NESTABLE_TAGS = {"object", "svg", "template"}
_TAGS_CLOSED_BY_BLOCK = {"button", "object", "select", "svg"}
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# CSS utility classes, where "top", "bottom" and "text" do not refer to page sections.
_STYLE_CLASS = re.compile(
    r"(?<!\S)(?:(?:align|border|margin|padding|rounded)-|text-(?:center|justify|left|right))\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight significant digits are enough to tell that a reference is outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")


class DomForest:
    """DOM nodes for a batch of pages, in document order so that each subtree is an index range.

    A node is a page root, a block element or a text run: the text between two block boundaries,
    with character references decoded and whitespace collapsed. Malformed markup is parsed on a
    best-effort basis.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        builder = _DomForestBuilder()
        for html in pages:
            builder.add_page(html)
        self.texts = builder.texts
        columns = np.array(builder.nodes, np.int64).reshape(-1, 7).T
        self.parent, self.depth, self.marks, self.inherited = columns[:4]
        self._linked, self._stops, self._controls = columns[4:]
        self.end = np.array(builder.ends, np.int64)
        self.roots = np.flatnonzero(self.depth == 0)
        self.root = self.roots[np.cumsum(self.depth == 0) - 1]
        self.is_run = self.marks & NODE_FLAGS["run"] > 0

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def features(self, batch_size: int = 20_000) -> Iterator[np.ndarray]:
        """Yield matrices of shape (features, nodes), with up to ``batch_size`` nodes each.

        Features cover a node's subtree, position, siblings and flags. They also cover the
        subtrees of its parent, its grandparent and the nearest ancestors that look like article
        content, look like boilerplate or contain a title.
        """
        text_lengths = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        subtree_chars = self.subtree_sums(text_lengths) + 1
        title_counts = self.subtree_sums(self._has(NODE_FLAGS["title"]))
        subtree_features = [
            *self._densities(text_lengths, subtree_chars),
            title_counts,
            *self._siblings(subtree_chars),
        ]
        subtree_features += [
            self.subtree_sums(self._has(flags))
            for flags in (ARTICLE_MASK, NODE_FLAGS["run"])
        ]

        masks = [self._has(ARTICLE_MASK), self._has(BOILERPLATE_MASK), title_counts > 0]
        article_idx, boilerplate_idx, titled_idx = nearest_ancestors = [
            self._nearest(mask) for mask in masks
        ]
        ancestors = [self.parent, self.parent[self.parent], *nearest_ancestors]
        node_features = [
            *subtree_features,
            *(feature[self.root] for feature in (title_counts, *subtree_features[-2:])),
            *self._places(text_lengths, subtree_chars),
            *masks,
            *(
                mask[idx] / (1 + self.depth - self.depth[idx])
                for mask, idx in zip(masks, nearest_ancestors)
            ),
            np.sign(article_idx - boilerplate_idx),
            np.sign(titled_idx - boilerplate_idx),
            *(
                flags & flag > 0
                for flags in (self.marks, self.inherited)
                for flag in NODE_FLAGS.values()
            ),
        ]
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(text_lengths), batch_size)
        ):
            ancestor_features = [
                feature[ancestor[batch]]
                for ancestor in ancestors
                for feature in subtree_features
            ]
            yield np.array(
                [*(feature[batch] for feature in node_features), *ancestor_features],
                np.float32,
            )

    def _has(self, flags: int) -> np.ndarray:
        return self.marks & flags > 0

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        nearest = np.where(mask, np.arange(len(mask)), self.parent)
        for _ in range(int(self.depth.max(initial=0)).bit_length()):
            nearest = nearest[nearest]
        return nearest

    def _densities(
        self, text_lengths: np.ndarray, subtree_chars: np.ndarray
    ) -> list[np.ndarray]:
        paragraph_chars = text_lengths * (self.inherited & NODE_FLAGS["paragraph"] > 0)
        numerators = (self._linked, self._stops, self._controls, paragraph_chars)
        return [
            subtree_chars / (self.end - np.arange(len(subtree_chars))),
            subtree_chars / subtree_chars[self.root],
            *(self.subtree_sums(counts) / subtree_chars for counts in numerators),
        ]

    def _siblings(self, subtree_chars: np.ndarray) -> list[np.ndarray]:
        parent = self.parent
        is_child = self.depth > 0
        max_child_chars = np.ones_like(subtree_chars)
        np.maximum.at(max_child_chars, parent, subtree_chars * is_child)
        child_counts = np.bincount(parent, is_child, len(subtree_chars))
        paragraph_counts = np.bincount(
            parent, self._has(NODE_FLAGS["paragraph"]), len(subtree_chars)
        )
        return [child_counts, paragraph_counts, subtree_chars / max_child_chars[parent]]

    def _places(
        self, text_lengths: np.ndarray, subtree_chars: np.ndarray
    ) -> list[np.ndarray]:
        offsets = np.cumsum(text_lengths) - text_lengths
        cumulative_titles = np.cumsum(self._has(NODE_FLAGS["title"]))
        relative_offsets = [
            (offsets - offsets[ancestor]) / subtree_chars[ancestor]
            for ancestor in (self.root, self.parent)
        ]
        return [
            self.depth,
            cumulative_titles - cumulative_titles[self.root],
            *relative_offsets,
        ]


@lru_cache(maxsize=4096)
def _get_attribute_flags(name: str, value: str | None) -> int:
    if name in ("class", "id", "role", "itemprop", "aria-label"):
        words = _ATTRIBUTE_WORD.findall(_STYLE_CLASS.sub("", value or ""))
        return sum({_FLAG_BY_WORD.get(word.lower(), 0) for word in words})
    is_hidden = (
        name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or "")
    )
    return (
        NODE_FLAGS["hidden"]
        if is_hidden
        else NODE_FLAGS["link"] if name == "href" else 0
    )


def _normalize_html(html: str) -> str:
    """Rewrite markup that would crash or stall the parser, following browser behavior.

    Marked sections become comments, overlong numeric references are shortened, and a tag
    truncated by the end of the page is dropped.
    """
    if truncated_tag := _MARKUP_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return _LONG_CHAR_REFERENCE.sub(
        r"&#\1", html.removeprefix("\ufeff").replace("<![", "<!-[")
    )


class _DomForestBuilder(HTMLParser):
    """An HTML parser that appends one row per node.

    Each row holds the parent, depth, flags, inherited flags, and counts of link characters,
    punctuation (periods and commas) and form controls.
    """

    def __init__(self) -> None:
        super().__init__()
        self.nodes, self.ends, self.texts = [], [], []

    def add_page(self, html: str) -> None:
        self.reset()
        root = len(self.nodes)
        self._append([root, 0, 0, 0, 0, 0, 0], "")
        # Stack of open blocks, each with the tags and accumulated flags of its inline elements.
        self._blocks, self._open, self._unread = (
            [("", root, [("", 0)])],
            Counter(),
            None,
        )
        self._pieces, self._linked, self._common = [], 0, -1
        # Counts of open inline elements by (block, tag), and of open tags in a skipped element.
        self._open_inline, self._open_unread = Counter(), Counter()
        self.feed(_normalize_html(html))
        self.close()
        self._end_run()
        while self._blocks:
            self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._blocks[-1][1]][-1] += 1
        if self._unread or tag in _SKIPPED_TAGS:
            self._unread = self._unread or tag
            self._open_unread[tag] += 1
        elif tag == "hr":
            self._end_run()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS:
            flags = _FLAG_BY_TAG.get(tag, 0)
            for attribute in attrs:
                flags |= _get_attribute_flags(*attribute)
            if tag in _BLOCK_TAGS:
                self._start_block(tag, flags)
            else:
                _, block, inline_stack = self._blocks[-1]
                inline_stack.append((tag, flags | inline_stack[-1][1]))
                self._open_inline[block, tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            self._unread in _TAGS_CLOSED_BY_BLOCK
            and self._open[tag]
            and not self._open_unread[tag]
        ):
            self._end_unread()
        if self._unread:
            self._open_unread[tag] = max(self._open_unread[tag] - 1, 0)
            if tag == self._unread and not (
                tag in _NESTABLE_TAGS and self._open_unread[tag]
            ):
                self._end_unread()
        elif tag in _BLOCK_TAGS:
            self._end_run()
            while self._open[tag] and self._end_block() != tag:
                pass
        else:
            (_, block, inline_stack), closed_tag = self._blocks[-1], None
            while closed_tag != tag and self._open_inline[block, tag]:
                closed_tag, _ = inline_stack.pop()
                self._open_inline[block, closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._unread:
            return
        self._pieces.append(data)
        if not data.isspace():
            _, block, inline_stack = self._blocks[-1]
            self._common &= inline_stack[-1][1]
            if (inline_stack[-1][1] | self.nodes[block][3]) & NODE_FLAGS["link"]:
                self._linked += len(data)

    def _start_block(self, tag: str, flags: int) -> None:
        self._end_run()
        while (
            current_tag := self._blocks[-1][0]
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_block()
        self._append_child(flags | self._blocks[-1][2][-1][1], "", 0)
        self._blocks.append((tag, len(self.nodes) - 1, [("", 0)]))
        self._open[tag] += 1

    def _end_block(self) -> str:
        tag, node, _ = self._blocks.pop()
        self._open[tag] -= 1
        self.ends[node] = len(self.nodes)
        return tag

    def _end_unread(self) -> None:
        self._unread = None
        self._open_unread.clear()

    def _end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._append_child(
                    self._common | NODE_FLAGS["run"], text, min(self._linked, len(text))
                )
            self._pieces, self._linked, self._common = [], 0, -1

    def _append_child(self, flags: int, text: str, link_chars: int) -> None:
        parent = self._blocks[-1][1]
        inherited_flags = flags | self.nodes[parent][3]
        punctuation_count = text.count(".") + text.count(",")
        self._append(
            [
                parent,
                len(self._blocks),
                flags,
                inherited_flags,
                link_chars,
                punctuation_count,
                0,
            ],
            text,
        )

    def _append(self, node: list[int], text: str) -> None:
        self.nodes.append(node)
        self.ends.append(len(self.nodes))
        self.texts.append(text)
