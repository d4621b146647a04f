"""Generate synthetic pages with known main text, for training when no labelled data is available.

Corpus passages are inserted into random layouts that use semantic tags, descriptive class names or neither, with
varied boilerplate around and inside the article. Article elements may be given misleading ids or class names.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

from seqlytics.llm.dom import COMMON_NAME_WORDS, HINT_WORDS

# Semantic HTML tag that each page component may use.
_SEMANTIC_TAGS = {
    "menu": "nav",
    "side": "aside",
    "advert": "aside",
    "comment": "section",
    "action": "form",
}
_WRAPPER_NAMES = "box col container grid has-sidebar inner layout no-ads page row site with-nav wrapper".split()
_SECTION_NAMES = "effects history impact intro lead margin methods note results small spaced summary wide".split()

# Per-page probabilities that a component uses (its semantic tag, a descriptive class name).
_STYLES = ((1, 1), (1, 0.5), (0.5, 0.8), (0, 1), (0, 1), (0.8, 0), (0, 0), (0, 0))

# Paragraph markup variants as (tag, wrapper template), mapped to their sampling weights.
_PARAGRAPH_TEMPLATES = {
    ("p", "{}"): 20,
    ("p", "<div>{}</div>"): 1,
    ("div", "{}"): 3,
    ("span", "{}<hr>"): 1,
}


class _PageGenerator(random.Random):
    """Generates one random page and records its main text blocks in ``blocks``."""

    def __init__(self, seed: int, words: Sequence[str]):
        super().__init__(seed)
        self.words, self.blocks = words, []
        self.semantic, self.named = self.choice(_STYLES)
        self.paragraph_form = self.choices(
            list(_PARAGRAPH_TEMPLATES), _PARAGRAPH_TEMPLATES.values()
        )[0]
        self.paragraph_words, self.misnamed = self.choice((25, 60, 150)), self.choice(
            (0, 0, 0.1, 0.5)
        )

    def maybe(self, probability: float) -> bool:
        return self.random() < probability

    def some(
        self, min_count: int, max_count: int, render: Callable[..., str], *args
    ) -> str:
        return "".join(render(*args) for _ in range(self.randint(min_count, max_count)))

    def any_of(self, *parts: tuple[float, Callable[[], str]]) -> str:
        """Render each part with its given probability and concatenate the results in random order."""
        return "".join(
            render()
            for probability, render in self.sample(parts, len(parts))
            if self.maybe(probability)
        )

    def phrase(self, min_words: int, max_words: int) -> str:
        start = self.randrange(len(self.words))
        words = " ".join(self.words[start : start + self.randint(min_words, max_words)])
        return (
            words.rstrip("., ") + ("." if max_words > 12 and self.maybe(0.85) else "")
            or "."
        )

    def line(self, tag: str, min_words: int, max_words: int) -> str:
        text = escape(self.phrase(min_words, max_words))
        return f"<{tag}>{text}</{tag}>" if tag else text

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.line("", 1, max_words)}</a> '

    def links(self, max_words: int = 3) -> str:
        if self.maybe(0.3):
            return self.some(
                2, 8, lambda: self.link(max_words) + self.choice(("", "| "))
            )
        return (
            "<ul>"
            + self.some(2, 7, lambda: f"<li>{self.link(max_words)}</li>")
            + "</ul>"
        )

    def box(self, hint: str, inner_html: str, element: str | None = None) -> str:
        tag = (
            (element or _SEMANTIC_TAGS.get(hint, "div"))
            if self.maybe(self.semantic)
            else "div"
        )
        class_name = (
            self.choice(HINT_WORDS[hint].split()) if self.maybe(self.named) else "x"
        )
        if hint != "content" and self.maybe(0.15 * self.named):
            class_name = self.choice(("article-", "post-", "main-")) + class_name
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def own_name(self) -> str:
        """Return a topic- or style-based id or class attribute with probability ``misnamed``, else an empty string."""
        name = "-".join(
            self.sample(
                (self.choice(COMMON_NAME_WORDS), self.choice(_SECTION_NAMES)),
                self.randint(1, 2),
            )
        )
        return (
            f' {self.choice(("id", "class"))}="{name}"'
            if self.maybe(self.misnamed)
            else ""
        )

    def wrap(self, inner_html: str) -> str:
        while self.maybe(0.3):
            class_name = self.choice(_WRAPPER_NAMES) if "<h1" in inner_html else "inner"
            inner_html = f'<div class="{class_name}">{inner_html}</div>'
        return inner_html

    def menu(self) -> str:
        return self.box("menu", self.wrap(self.links()))

    def header(self) -> str:
        logo = self.choice(
            (
                self.link(),
                self.line("div", 1, 4),
                f"<h1>{self.link()}</h1>",
                self.line("h2", 1, 3),
            )
        )
        logo = self.line("h1", 1, 3) if self.maybe(0.1) else logo
        extras = self.any_of(
            (0.6, self.menu), (0.3, lambda: self.line("p", 3, 14)), (0.2, self.form)
        )
        return self.box("edge", self.wrap(logo + extras), "header")

    def footer(self) -> str:
        footer_text = self.some(
            1, 2, self.line, self.choice(("", "p", "div")), 4, self.choice((20, 80))
        )
        return self.box(
            "edge",
            self.wrap(self.any_of((0.4, self.links), (1, lambda: footer_text))),
            "footer",
        )

    def message(self, hint: str) -> str:
        text = (
            self.line("", 3, self.choice((15, 40, 80)))
            + " "
            + self.some(0, 1, self.link)
        )
        if self.named == 1 and self.maybe(0.15):
            return f'<p class="{self.choice(HINT_WORDS[hint].split())}">{text}</p>'
        return self.box(
            hint,
            self.choice((text, text, f"<p>{text}</p>", self.link(14))),
            self.choice(("div", None)),
        )

    def advert(self) -> str:
        return self.message("advert")

    def notice(self) -> str:
        return self.message("notice")

    def form(self) -> str:
        return self.box(
            "action",
            self.some(0, 1, self.line, "h3", 1, 5) + self.line("p", 3, 25) + "<input>",
        )

    def share(self) -> str:
        return self.box("action", self.links(1), "div")

    def teaser(self) -> str:
        return self.box(
            "side", f"<h4>{self.link(9)}</h4>" + self.line("p", 8, 40), "article"
        )

    def widget(self) -> str:
        renderers = (
            lambda: self.links(9),
            lambda: self.some(1, 4, self.teaser),
            lambda: self.line("p", 8, 70),
        )
        return self.wrap(
            self.some(0, 1, self.line, "h3", 1, 4) + self.choice(renderers)()
        )

    def sidebar(self) -> str:
        return self.box("side", self.some(1, 3, self.widget))

    def comments(self) -> str:
        author_tag = self.choice(("b", "span", "div", "h4", "p", "a", None))
        text_tag = self.choice(("p", "p", "div"))
        element, max_words = self.choice(
            ("div", "div", "article", "li", "")
        ), self.choice((20, 60, 140))
        # Without a distinct author line or a wrapper element, a comment is indistinguishable from a section paragraph.
        element = element or ("div" if author_tag in (None, "h4", "p") else "")

        def render_comment() -> str:
            author = self.line(author_tag, 1, 4) if author_tag else ""
            inner_html = author + self.some(1, 2, self.line, text_tag, 3, max_words)
            return {"li": f"<li>{inner_html}</li>", "": inner_html}.get(
                element
            ) or self.box("comment", inner_html, element)

        thread = ("<ol>{}</ol>" if element == "li" else "{}").format(
            self.some(1, 7, render_comment)
        )
        title = self.some(0, 1, self.line, self.choice(("h2", "h3")), 1, 3)
        if element == "li" and self.maybe(0.4 * self.named):
            return thread.replace(
                "<ol>", f'<ol class="{self.choice(HINT_WORDS["comment"].split())}">'
            )
        return self.box("comment", title + thread + self.any_of((0.3, self.form)))

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        """Render a main text block, occasionally with an inline link, and record its text in ``blocks``."""
        text = self.phrase(min_words, max_words)
        self.blocks.append(text)
        words = escape(text).split(" ")
        if len(words) > 6 and self.maybe(0.25):
            start = self.randrange(len(words) - 3)
            words[start : start + 3] = [
                '<a href="/">' + " ".join(words[start : start + 3]) + "</a>"
            ]
        return f"<{tag}{self.own_name() if tag in ('p', 'h2', 'h3') else ''}>{' '.join(words)}</{tag}>"

    def paragraph(self) -> str:
        tag, template = self.paragraph_form
        return template.format(
            self.block(
                tag, 1, self.choices((self.paragraph_words, 13, 600), (20, 4, 1))[0]
            )
        )

    def passage(self) -> str:
        renderers = (
            lambda: self.block(self.choice(("h2", "h3")), 1, 10) + self.paragraph(),
            lambda: "<ul>" + self.some(2, 5, self.block, "li", 2, 25) + "</ul>",
            lambda: self.block(self.choice(("blockquote", "pre")), 5, 60),
            lambda: "<blockquote>" + self.block("p", 5, 60) + "</blockquote>",
            lambda: "<table>"
            + self.some(2, 3, lambda: "<tr>" + self.some(2, 3, self.block, "td", 1, 6))
            + "</table>",
            lambda: "<figure><img>" + self.block("figcaption", 3, 16) + "</figure>",
            lambda: f"<section{self.own_name()}>{self.block('h2', 1, 8)}{self.some(1, 3, self.paragraph)}</section>",
            self.paragraph,
        )
        return self.choices(renderers, (5, 3, 2, 1, 1, 1, 3, 40))[0]()

    def body(self) -> str:
        # Only insert boilerplate when a class name or tag distinguishes it from the surrounding paragraphs.
        prob = (
            self.choice((0, 0.02, 0.05))
            if self.named == 1 or self.paragraph_form == ("p", "{}")
            else 0
        )
        inserts = (
            (4 * prob, self.advert),
            (prob, self.sidebar),
            (prob, self.form),
            (prob, self.notice),
        )
        return self.paragraph() + self.some(
            0, self.choice((1, 5, 14)), lambda: self.any_of(*inserts) + self.passage()
        )

    def chapter(self) -> str:
        heading = self.some(0, 1, self.block, "h2", 1, 8)
        return self.box(
            "content", heading + self.some(3, 6, self.passage), "section"
        ) + self.any_of((0.3, self.advert))

    def sections(self) -> str:
        """Render sections that share one template. A section may be as short as a single paragraph."""
        template = (
            self.box("content", "{}", "section")
            if self.maybe(0.5)
            else "<section{name}>{}</section>"
        )
        heading_tag = self.choice(("h2", "h2", "h3", None))
        max_passages = self.choice((0, 2, 5))

        def render_section() -> str:
            opening = (
                self.block(heading_tag, 1, 8) if heading_tag else ""
            ) + self.paragraph()
            section_html = template.format(
                opening + self.some(0, max_passages, self.passage), name=self.own_name()
            )
            return section_html + self.any_of((0.2, self.advert))

        lead = self.some(1, 2, self.paragraph) if self.maybe(0.4) else ""
        return lead + self.some(1 if lead else 2, 2 if lead else 4, render_section)

    def article(self, boxed: float = 0.95) -> str:
        title = (
            self.block(self.choices(("h1", "h2"), (9, 1))[0], 1, 12)
            if self.maybe(0.88)
            else ""
        )
        body = self.choices(
            (self.body, self.sections, lambda: self.some(2, 3, self.chapter)), (7, 2, 1)
        )[0]()
        if title and self.maybe(0.2):
            title = self.box("edge", title, "header")
        if self.maybe(0.35):
            body = self.wrap(self.box("content", body))
        trailer = self.any_of(
            (0.2, self.share),
            (0.12, self.comments),
            (0.1, self.sidebar),
            (0.05, self.footer),
        )
        inner_html = (
            self.any_of((0.1, self.menu))
            + title
            + self.any_of((0.1, self.share))
            + body
            + trailer
        )
        return (
            self.box("content", inner_html, self.choice(("article", "article", "main")))
            if self.maybe(boxed)
            else inner_html
        )

    def table_page(self) -> str:
        """Render a page with a legacy table-based layout."""
        columns = self.sample(
            (
                self.article(boxed=0.4),
                self.choice((self.links, self.widget, self.sidebar))(),
            ),
            2,
        )
        top = self.links()
        bottom = self.line("", 4, 30) + " " + self.some(0, 2, self.link)
        rows = (
            [top] * self.maybe(0.6)
            + ["<td>".join(columns)]
            + [self.comments()] * self.maybe(0.3)
            + [bottom]
        )
        return "<table><tr><td>" + "<tr><td>".join(rows) + "</table>"

    def bare_page(self) -> str:
        """Render a page with a single text block and minimal markup."""
        self.blocks.append(self.phrase(10, self.choice((40, 300))))
        text = self.choice(
            (str, str, self.wrap, lambda inner: self.box("content", inner))
        )(escape(self.blocks[-1]))
        return (
            self.any_of((0.3, self.menu))
            + text
            + self.any_of((0.3 * self.semantic, self.footer))
        )

    def page(self) -> str:
        if self.maybe(0.05):
            return self.bare_page()
        if self.maybe(0.07):
            return self.table_page()
        if self.maybe(0.05):
            return self.article()
        top = self.any_of(
            (0.6, self.header), (0.6, self.menu), (0.3, self.notice), (0.4, self.advert)
        )
        middle = self.wrap(self.article()) if self.maybe(0.96) else ""
        middle += self.any_of(
            (0.4, self.comments),
            (0.2, self.sidebar),
            (0.15, self.form),
            (0.15, self.advert),
        )
        if self.maybe(0.4):
            middle = self.box("content", middle, "main")
        middle = "".join(self.sample((middle, self.any_of((0.5, self.sidebar))), 2))
        body = self.wrap(
            top
            + self.wrap(middle)
            + self.any_of((0.9, self.footer), (0.2, self.notice))
        )
        return f"<form>{body}</form>" if self.maybe(0.02) else body


def generate_synthetic_pages(
    words: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Return ``count`` (HTML, main text) pairs built from runs of ``words``, padding small vocabularies with numbers."""
    words = [*words, *map(str, range(10_000 + len(set(words)), 12_000))]
    generators = (_PageGenerator(seed * count + index, words) for index in range(count))
    return [
        (generator.page(), "\n\n".join(generator.blocks)) for generator in generators
    ]
