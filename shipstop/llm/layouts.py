"""Generate synthetic training pages for the extractor from crawled words and random layouts.

Crawl data is unlabelled, whereas a generated page's article text is known by construction. The same
sections appear with semantic tags, with descriptive class names and with neither, so the model has
to learn all three cases.
"""

from __future__ import annotations

import random
from html import escape

# Semantic tags and common CSS class names for each page section.
_PAGE_SECTIONS = {
    "article": (
        "article article main",
        "content post entry-content story main article-body text",
    ),
    "menu": ("nav", "menu navbar main-nav breadcrumbs top-links pagination"),
    "header": ("header", "header masthead site-header topbar banner main-header"),
    "footer": ("footer", "footer site-footer legal bottom copyright post-footer"),
    "sidebar": (
        "aside",
        "sidebar widget related-posts share-links side rail related-content",
    ),
    "advert": ("aside", "ad ads advert sponsored-content promo ad-banner text-ad"),
    "notice": (
        "dialog",
        "cookie-notice consent modal alert gdpr banner newsletter notice",
    ),
    "form": ("form", "search newsletter login signup subscribe"),
    "comments": (
        "",
        "comments comment-list discussion responses post-comments replies",
    ),
}
_WRAPPER_CLASSES = "container wrapper page row col layout main content has-sidebar with-comments".split()


def generate_page(words: list[str], seed: int) -> tuple[str, str]:
    """Generate a page from random spans of ``words`` and return its HTML and main text."""
    page = _PageGenerator(words, random.Random(seed))
    return page.html(), "\n\n".join(page.blocks)


class _PageGenerator:
    def __init__(self, words: list[str], rng: random.Random) -> None:
        self._words = words
        self._chance = rng
        self.blocks = []
        self._semantic, self._named = rng.choice(
            [(1, 0.3), (0.5, 0.9), (0, 1), (0, 1), (0, 0)]
        )
        self._longest = rng.choice([4, 30, 80, 80, 200, 600])

    def html(self) -> str:
        if self._maybe(0.05):
            return "".join(self._block() for _ in range(self._up_to(5)))
        article = "" if self._maybe(0.03) else self._article()
        main_column = [*self._some(0.15, self._menu, self._advert), article]
        main_column += self._some(
            0.3, self._sidebar, self._comments, self._form, self._advert
        )
        columns = [self._wrap("".join(main_column)), *self._some(0.4, self._sidebar)]
        if self._maybe(0.4):
            columns.reverse()
        top = self._some(0.55, self._notice, self._header, self._menu, self._advert)
        bottom = self._some(0.2, self._comments, self._advert) + self._some(
            0.85, self._footer
        )
        sections = [
            *top,
            self._wrap("".join(columns)),
            *bottom,
            *self._some(0.15, self._notice),
        ]
        return self._wrap("".join(sections))

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _up_to(self, max_value: int) -> int:
        """Return a random integer from 1 to ``max_value``, biased toward small values."""
        return int((max_value + 1) ** self._chance.random())

    def _some(self, probability: float, *builders) -> list[str]:
        return [build() for build in builders if self._maybe(probability)]

    def _text(self, max_words: int) -> str:
        start = self._chance.randrange(len(self._words))
        count = self._chance.randint(1, max_words)
        return " ".join(
            self._words[(start + offset) % len(self._words)] for offset in range(count)
        )

    def _filler(self, max_words: int, tags: str = "p div span") -> str:
        tag = self._chance.choice(tags.split())
        return f"<{tag}>{escape(self._text(max_words))}</{tag}>"

    def _links(self, max_words: int) -> str:
        count = self._chance.randint(2, 8)
        links = [
            f'<a href="/">{escape(self._text(max_words))}</a>' for _ in range(count)
        ]
        if self._maybe(0.3):
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _wrap(self, inner_html: str) -> str:
        if self._maybe(0.55):
            return inner_html
        tag = "main" if self._maybe(0.3 * self._semantic) else "div"
        css_class = (
            self._chance.choice(_WRAPPER_CLASSES) if self._maybe(self._named) else ""
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _part(self, section: str, inner_html: str, require_hint: bool = False) -> str:
        """Wrap ``inner_html`` in the markup for a page section.

        ``require_hint`` forces a semantic tag or descriptive class name, as used for sections
        nested in an article.
        """
        tags, css_classes = (options.split() for options in _PAGE_SECTIONS[section])
        is_semantic = bool(tags) and self._maybe(
            self._semantic * (0.2 if section == "advert" else 1)
        )
        tag = self._chance.choice(tags if is_semantic else ["div", "div", "section"])
        needs_class = not is_semantic and (require_hint or self._semantic == 1)
        css_class = (
            self._chance.choice(css_classes)
            if needs_class or self._maybe(self._named)
            else ""
        )
        if section != "article" and (is_semantic or css_class) and self._maybe(0.06):
            inner_html = inner_html * self._maybe(0.5) + self._bulk()
        if (
            require_hint
            and not is_semantic
            and inner_html.startswith("<span>")
            and inner_html.count("<") == 2
        ):
            tag = self._chance.choice([tag, "p"])
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _bulk(self) -> str:
        """Generate boilerplate that may be longer than the article, so length isn't decisive."""
        tag = self._chance.choice(["p", "p", "span"])
        count = 1 if tag == "span" else self._up_to(12)
        prose = "".join(
            self._filler(self._up_to(1200 // count) + 40, tag) for _ in range(count)
        )
        prose = self._filler(4, "h2 h3") * self._maybe(0.4) + prose
        if self._maybe(0.7):
            return prose
        return self._part("article", prose)

    def _kept(self, max_words: int, tag: str) -> str:
        text = self._text(max_words)
        self.blocks.append(text)
        words = escape(text).split()
        if self._maybe(0.25):
            start = self._chance.randrange(len(words))
            words[start] = '<a href="/">' + words[start]
            words[min(start + self._up_to(8), len(words)) - 1] += "</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>" if tag else f"{' '.join(words)}<hr>"

    def _block(self) -> str:
        tag = self._chance.choices(
            [
                "p",
                "div",
                "",
                "pre",
                "h2",
                "blockquote",
                "ul",
                "table",
                "figure",
                "section",
            ],
            [24, 2, 1, 1, 3, 1, 2, 1, 1, 1],
        )[0]
        child_range = range(self._up_to(5))
        builders = {
            "blockquote": lambda: self._kept(40, "p"),
            "figure": lambda: self._kept(12, "figcaption"),
            "ul": lambda: "".join(self._kept(15, "li") for _ in child_range),
            "table": lambda: "".join(
                f"<tr>{self._kept(4, 'td')}{self._kept(6, 'td')}" for _ in child_range
            ),
            "section": lambda: "".join(self._block() for _ in child_range),
        }
        if tag in builders:
            return f"<{tag}>{builders[tag]()}</{tag}>"
        return self._kept(8 if tag == "h2" else self._longest, tag)

    def _article(self) -> str:
        title = (
            self._kept(12, "h1" if self._maybe(0.85) else "h2")
            if self._maybe(0.85)
            else ""
        )
        if self._maybe(0.15):
            tag = "header" if self._semantic else "div"
            title = f'<{tag} class="{"entry-header" * self._maybe(self._named)}">{title}</{tag}>'
        boilerplate_builders = [
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
            self._menu,
            self._hidden,
        ]
        build_block = (
            self._block
            if self._maybe(0.9)
            else lambda: self._kept(self._longest, "div")
        )
        body = [
            build_block()
            + (
                self._chance.choice(boilerplate_builders)(True)
                if self._maybe(0.08)
                else ""
            )
            for _ in range(
                self._up_to(100 if self._maybe(0.05) else 14) - self._maybe(0.05)
            )
        ]
        body = f"<div>{''.join(body)}</div>" if self._maybe(0.25) else "".join(body)
        ending = "".join(
            build(True) for build in (self._footer, self._comments) if self._maybe(0.12)
        )
        if self._named and self._maybe(0.15):
            return self._chance.choice(["{}", "<div>{}</div>"]).format(
                title + body + ending
            )
        if self._maybe(0.05):
            return f"<div>{title}{self._part('article', body + ending)}</div>"
        return self._part("article", title + body + ending)

    def _hidden(self, require_hint: bool) -> str:
        tag = self._chance.choice(["p", "div"])
        return f"<{tag} hidden>{escape(self._text(40))}</{tag}>"

    def _menu(self, require_hint: bool = False) -> str:
        return self._part("menu", self._links(2), require_hint)

    def _header(self) -> str:
        parts = [
            self._filler(4, "h1 div span p"),
            *self._some(0.4, self._menu, self._form),
        ]
        return self._part(
            "header", "".join(parts) + self._filler(15) * self._maybe(0.3)
        )

    def _footer(self, require_hint: bool = False) -> str:
        inner_html = self._filler(self._up_to(80)) + self._links(3) * self._maybe(0.4)
        return self._part("footer", inner_html, require_hint)

    def _advert(self, require_hint: bool = False) -> str:
        inner_html = self._filler(self._up_to(60), "p span span")
        inner_html = f'<a href="/">{inner_html}</a>' if self._maybe(0.3) else inner_html
        return self._part("advert", inner_html, require_hint)

    def _notice(self, require_hint: bool = False) -> str:
        return self._part(
            "notice", self._filler(50) + "<input>" * self._maybe(0.6), require_hint
        )

    def _form(self, require_hint: bool = False) -> str:
        fields = (
            self._filler(self._up_to(25), "label p h3") for _ in range(self._up_to(3))
        )
        return self._part("form", "<input>".join([*fields, ""]), require_hint)

    def _sidebar(self, require_hint: bool = False) -> str:
        tag = "article" if self._maybe(0.3 * self._semantic) else "div"
        teasers = "".join(
            f'<{tag}><a href="/">{self._filler(8, "h3 span")}</a>{self._filler(40, "p")}</{tag}>'
            for _ in range(self._up_to(4))
        )
        inner_html = self._chance.choice(
            [self._links(9), self._links(4), teasers, self._filler(90)]
        )
        return self._part(
            "sidebar",
            self._filler(3, "h2 h3") * self._maybe(0.6) + inner_html,
            require_hint,
        )

    def _comments(self, require_hint: bool = False) -> str:
        tag = self._chance.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        comment_class, body_class = (
            ("comment", "text") if self._maybe(0.8 * self._named) else ("", "")
        )
        comments_html = "".join(
            f'<{tag} class="{comment_class}">{self._filler(3, "b div h4") * self._maybe(0.8)}'
            f'<p class="{body_class}">{escape(self._text(90))}</p></{tag}>'
            for _ in range(self._up_to(8))
        )
        if comment_class and self._maybe(0.15):
            return comments_html
        return self._part(
            "comments",
            self._filler(3, "h2 h3") * self._maybe(0.7) + comments_html,
            require_hint,
        )
