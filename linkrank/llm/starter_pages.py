"""Synthetic labelled pages in common layouts, to bootstrap a content model without manual labels.

The model's features do not depend on the actual words, so the pages use filler text. Each site marks
up its sections differently: with semantic elements, with descriptive class names, or with neither.
"""

from __future__ import annotations

import random

# Maps each page section to its semantic element and commonly used class names.
_MARKUP_BY_PART = {
    "menu": ("nav", "nav menu navbar breadcrumbs"),
    "header": ("header", "header masthead topbar"),
    "footer": ("footer", "footer site-footer legal"),
    "sidebar": ("aside", "sidebar widget related-content"),
    "notice": ("dialog", "cookie-notice consent alert"),
    "advert": ("aside", "ad advert sponsored promo"),
    "share": ("footer", "share social tags"),
    "comments": ("section", "comments discussion responses"),
    "comment": ("article", "comment comment-body"),
    "teaser": ("article", "teaser card post"),
    "article": ("article", "post entry story content"),
    "title": ("header", "entry-header title"),
    "body": ("section", "entry-content article-body text"),
    "main": ("main", "main content column"),
    "frame": ("div", "page wrapper container has-sidebar"),
}

# Sections that some sites render without a wrapper element.
_LOOSE_PARTS = ("header", "menu", "article", "main", "footer")


def generate_starter_pages(n_pages: int = 300, seed: int = 0) -> list[tuple[str, str]]:
    """Generate synthetic pages as ``(html, main_text)`` pairs."""
    return [
        _SyntheticSite(random.Random(f"{seed}/{index}")).page()
        for index in range(n_pages)
    ]


class _SyntheticSite:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._semantic, self._named = rng.choice(
            [(1, 1), (0.9, 0.5), (0.5, 0.9), (0, 1), (0, 0)]
        )
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        comments = self._maybe(0.5, self._comments())
        nest_comments = self._chance.random() < 0.3
        main_column = self._article(comments if nest_comments else "") + (
            "" if nest_comments else comments
        )
        main_column = (
            self._maybe(0.3, self._advert())
            + main_column
            + self._maybe(0.2, self._teasers())
        )
        columns = [
            (
                self._part("main", main_column)
                if self._chance.random() < 0.5
                else main_column
            )
        ]
        columns.insert(self._chance.randrange(2), self._maybe(0.6, self._sidebar()))
        header = self._maybe(0.6, self._header())
        footer = self._maybe(0.9, self._footer())
        parts = [
            header,
            self._maybe(0.8, self._part("menu", self._links())),
            "".join(columns),
            footer,
        ]
        if self._chance.random() < 0.15:
            parts[2] = "<td>".join(columns)
            parts = [
                f"<table>{''.join(f'<tr><td>{part}' for part in parts if part)}</table>"
            ]
        elif self._chance.random() < 0.4:
            parts[2] = self._part("frame", parts[2])
        parts.insert(self._chance.choice([0, 2, 4]), self._maybe(0.4, self._notice()))
        body = "".join(parts) if self._chance.random() < 0.95 else main_column
        body_variants = [body, self._part("frame", body), f"<form>{body}</form>"]
        (body,) = self._chance.choices(body_variants, [14, 5, 1])
        return f"<html><body>{body}</body></html>", "\n".join(self._main_text)

    def _article(self, comments: str) -> str:
        title = self._kept(self._chance.choices(["h1", "h2"], [6, 1])[0], 2, 12)
        if self._chance.random() < 0.2:
            title = self._part("title", title)
        paragraph_tag = self._chance.choices(["p", "div"], [8, 1])[0]
        body, wrap_body = "", self._chance.random() < 0.4
        for _ in range(self._chance.choice([1, 1, 1, 2, 3])):
            blocks = [self._kept(paragraph_tag, 3, 200)]
            for _ in range(self._chance.choice([0, 1, 2, 4, 8])):
                render_boilerplate = self._chance.choice(
                    [self._advert, self._advert, self._form, self._sidebar]
                )
                blocks += self._maybe(
                    0.1 * self._named, render_boilerplate()
                ), self._block(paragraph_tag)
            body += (
                self._part("body", "".join(blocks)) if wrap_body else "".join(blocks)
            )
        content = (
            title
            + body
            + self._maybe(0.25, self._part("share", self._links()))
            + comments
        )
        return self._part("article", content + self._maybe(0.1, self._form()))

    def _block(self, paragraph_tag: str) -> str:
        tag_weights = {
            paragraph_tag: 14,
            "h2": 2,
            "blockquote": 1,
            "ul": 1.5,
            "tr": 0.6,
            "figure": 0.4,
        }
        (tag,) = self._chance.choices(list(tag_weights), list(tag_weights.values()))
        if tag == "ul":
            return f"<ul>{''.join(self._kept('li', 1, 25) for _ in range(3))}</ul>"
        if tag == "tr":
            rows = (
                f"<tr>{self._kept('td', 1, 6)}{self._kept('td', 1, 6)}"
                for _ in range(2)
            )
            return f"<table>{''.join(rows)}</table>"
        if tag == "figure":
            return f"<figure><img>{self._kept('figcaption', 3, 20)}</figure>"
        return self._kept(tag, 1, 10 if tag == "h2" else 250)

    def _comments(self) -> str:
        entries = []
        for _ in range(self._chance.randint(1, 4)):
            author_template = self._chance.choice(
                ["<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>"]
            )
            text = f"<p>{self._words(4, 150)}</p>" + self._maybe(
                0.5, f"<a>{self._words(1, 1)}</a>"
            )
            entries.append(
                self._maybe(0.8, author_template.format(self._words(1, 4))) + text
            )
        list_html = f"<ol><li>{'<li>'.join(entries)}</ol>"
        wrapped_html = "".join(self._part("comment", entry) for entry in entries)
        content = self._heading() + self._chance.choice(
            [list_html, wrapped_html, wrapped_html]
        )
        return self._part("comments", content + self._maybe(0.4, self._form()))

    def _header(self) -> str:
        name_template = self._chance.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>"]
        )
        tagline = self._maybe(0.5, f"<p>{self._words(3, 15)}</p>")
        return self._part(
            "header",
            name_template.format(self._words(1, 3))
            + tagline
            + self._maybe(0.3, self._links()),
        )

    def _sidebar(self) -> str:
        about = f"<p>{self._words(8, 80)}</p>"
        widgets = self._chance.sample(
            [self._links(), about, self._advert(), self._form()], 2
        )
        return self._part(
            "sidebar", self._heading() + widgets[0] + self._maybe(0.5, widgets[1])
        )

    def _teasers(self) -> str:
        cards = (
            f"<h3><a>{self._words(3, 9)}</a></h3><p>{self._words(8, 40)}</p>"
            for _ in range(2)
        )
        return self._part(
            "sidebar", "".join(self._part("teaser", card) for card in cards)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._maybe(0.4, self._links()) + self._loose_text(3, 60)
        )

    def _notice(self) -> str:
        button = self._maybe(0.7, f"<button>{self._words(1, 2)}</button>")
        return self._part("notice", self._loose_text(8, 60) + button)

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._loose_text(2, 40) + self._maybe(0.5, f"<a>{self._words(1, 8)}</a>"),
        )

    def _form(self) -> str:
        return f"<form>{self._loose_text(1, 25)}<input><button>{self._words(1, 2)}</button></form>"

    def _links(self) -> str:
        links = [
            f"<a>{self._words(1, 5)}</a>" for _ in range(self._chance.randint(2, 5))
        ]
        return self._chance.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def _heading(self) -> str:
        return self._maybe(0.7, f"<h3>{self._words(1, 3)}</h3>")

    def _loose_text(self, min_words: int, max_words: int) -> str:
        return self._chance.choice(["<p>{}</p>", "{} "]).format(
            self._words(min_words, max_words)
        )

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Render a content block, sometimes with link text, and record it as main text."""
        text = self._words(min_words, max_words)
        link_text = self._maybe(0.2 * (len(text) > 20), f" {self._words(1, 4)}")
        self._main_text.append(text + link_text)
        return f"<{tag}>{text}<a>{link_text}</a></{tag}>"

    def _part(self, part: str, content: str) -> str:
        semantic_tag, class_names = _MARKUP_BY_PART[part]
        tag = semantic_tag if self._chance.random() < self._semantic else "div"
        class_name = self._maybe(self._named, self._chance.choice(class_names.split()))
        if (
            (tag, class_name) == ("div", "")
            and part in _LOOSE_PARTS
            and self._chance.random() < 0.3
        ):
            return f"{content}<hr>"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._chance.random())
        return self._chance.randbytes(3 * n_words).hex(" ", 3)

    def _maybe(self, probability: float, content: str) -> str:
        return content if self._chance.random() < probability else ""
