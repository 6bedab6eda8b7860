"""Data augmentation for the extractor: render a real page's words in a random layout with labelled main text.

Labels can only be derived from pages with clean semantic markup, and a model trained on those alone would
overfit to ``<article>``. These layouts mark sections with semantic tags, class names or neither, and insert
boilerplate inside the article, so the model also learns from density and position features.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from html import escape

from skyledger.llm.dom import HINTS, LABEL_ATTRIBUTE

_SEMANTIC_TAGS = {
    "article": "article",
    "content": "main",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "related": "aside",
    "form": "form",
}


class Layout:
    """Synthetic HTML page generator, deterministic for a given word list and seed."""

    def __init__(self, words: list[str], seed: int) -> None:
        self._words = words
        self._random = random.Random(seed)
        self._tagged, self._named = self._random.choice(
            [(1, 1), (0.7, 1), (0.5, 0.9), (0, 1), (0, 0.7), (0, 0)]
        )

    def page(self) -> str:
        if self._chance(0.06):
            fragment_builders = [
                self._article,
                self._menu,
                self._footer,
                lambda: self._main_block("p"),
            ]
            return self._random.choice(fragment_builders)()
        sidebar = self._some(0.5, self._sidebar, self._advert)
        content = (
            self._some(0.15, self._menu, self._notice, self._advert) + self._article()
        )
        content += self._some(
            0.35, self._related, self._comments, self._form, self._advert
        )
        if self._chance(0.5):
            content = self._box("content", content)
        columns = [sidebar, content] if self._chance(0.4) else [content, sidebar]
        use_table = not self._tagged and self._chance(0.15)
        content = ("<td>" if use_table else "").join(columns)
        if not use_table and self._chance(0.4):
            wrapper_class = self._random.choice(
                ["wrap", "page", "row", "content", "container", "with-sidebar"]
            )
            content = f'<div class="{wrapper_class}">{content}</div>'
        top = self._some(0.6, self._header, self._menu, self._notice, self._advert)
        bottom = self._some(
            0.2, self._comments, self._related, self._form
        ) + self._some(0.9, self._footer)
        if use_table:
            return f"<table><tr><td>{top}<tr><td>{content}<tr><td>{bottom}</table>"
        return f"{'<html><body>' if self._chance(0.8) else ''}{top}{content}{bottom}{self._some(0.2, self._notice)}"

    def _article(self) -> str:
        if self._chance(0.07):
            title = self._some(0.6, lambda: f"<h1>{self._text(1, 12)}</h1>")
            return self._box("article", title + self._text(1, 300)).replace(
                ">", f" {LABEL_ATTRIBUTE}>", 1
            )
        tag = "div" if self._chance(0.1) else "p"
        blocks = [
            self._main_block(tag)
            for _ in range(self._random.choice([1, 1, 2, 3, 4, 6, 9, 14]))
        ]
        for build_boilerplate in (
            self._advert,
            self._related,
            self._form,
            self._sidebar,
            self._notice,
        ):
            blocks.insert(
                self._random.randint(0, len(blocks)), self._some(0.1, build_boilerplate)
            )
        body = "".join(blocks)
        if self._chance(0.15):
            body = "".join(
                f"<section>{''.join(blocks[i : i + 4])}</section>"
                for i in range(0, len(blocks), 4)
            )
        if self._chance(0.3):
            body = f'<div class="{"entry-content" if self._chance(self._named) else "c7"}">{body}</div>'
        title = (
            self._main(self._random.choice(["h1"] * 6 + ["h2"]), self._text(1, 12))
            if self._chance(0.85)
            else ""
        )
        if self._chance(0.2 * self._tagged):
            title = f"<header>{title}</header>"
        return self._box(
            "article", title + body + self._some(0.12, self._comments, self._footer)
        )

    def _main_block(self, paragraph_tag: str) -> str:
        random_value = self._random.random()
        if random_value < 0.07:
            return self._main(
                self._random.choice(["h2", "h3"]), self._text(1, 8)
            ) + self._main_block(paragraph_tag)
        if random_value < 0.13:
            return self._main(
                "ul",
                "".join(f"<li>{self._text(1, 20)}</li>" for _ in self._times(2, 5)),
            )
        if random_value < 0.16:
            rows = (
                f"<tr><td>{self._text(1, 4)}</td><td>{self._text(1, 8)}</td></tr>"
                for _ in self._times(1, 4)
            )
            return self._main("table", "".join(rows))
        if random_value < 0.22:
            return self._main(
                self._random.choice(["blockquote", "pre", "figcaption"]),
                self._text(4, 50),
            )
        link = f" {self._link(1, 6)} {self._text(1, 30)}" if self._chance(0.25) else ""
        return self._main(
            paragraph_tag, self._text(1, self._random.choice([6, 40, 90, 160])) + link
        )

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "h1", "h2"])
        site_name = self._link(1, 3) if self._chance(0.6) else self._text(1, 4)
        return self._box(
            "header",
            f"<{tag}>{site_name}</{tag}>"
            + self._some(0.4, self._line, self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _sidebar(self) -> str:
        widgets = self._some(0.6, self._prose, lambda: self._links(8), self._advert)
        return self._box("sidebar", self._heading() + widgets)

    def _related(self) -> str:
        tag = "article" if self._chance(0.3 * self._tagged) else "div"
        teasers = "".join(
            f"<{tag}><h4>{self._link(3, 9)}</h4>{self._line()}</{tag}>"
            for _ in self._times(2, 3)
        )
        return self._box(
            "related",
            self._heading() + (teasers if self._chance(0.4) else self._links(9)),
        )

    def _advert(self) -> str:
        return self._box(
            "advert",
            self._random.choice([self._text(1, 25), self._link(2, 12), self._line()]),
        )

    def _notice(self) -> str:
        text = f"{self._text(6, 45)} {self._some(0.6, lambda: self._link(1, 2))}"
        return self._box("notice", f"<p>{text}</p>" if self._chance(0.5) else text)

    def _form(self) -> str:
        fields = (
            f"{self._some(0.5, self._line)}<label>{self._text(1, 4)}</label><input>"
        )
        return self._box("form", f"{self._heading()}<form>{fields}</form>")

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._tagged else "div"]
        )
        has_class_hint = self._chance(self._named)
        has_author = self._chance(0.7)
        has_reply_link = self._chance(0.5)
        comments = ""
        for _ in self._times(1, 6):
            author = (
                f"<div>{self._text(1, 4)}</div>"
                if has_author or not has_class_hint
                else ""
            )
            reply_link = self._link(1, 1) if has_reply_link else ""
            comments += f'<{tag} class="{"comment" if has_class_hint else "c3"}">{author}{self._prose()}{reply_link}</{tag}>'
        return self._box("comments", self._heading() + comments)

    def _footer(self) -> str:
        return self._box(
            "footer",
            self._some(0.4, lambda: self._links(2), self._prose)
            + f"© {self._text(2, 20)}",
        )

    def _box(self, role: str, inner_html: str) -> str:
        if role in _SEMANTIC_TAGS and self._chance(self._tagged):
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        class_name = (
            self._random.choice(HINTS[role].split())
            if self._chance(self._named)
            else "c1"
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def _main(self, tag: str, inner_html: str) -> str:
        return f"<{tag} {LABEL_ATTRIBUTE}>{inner_html}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in self._times(2, 6)]
        return (
            " | ".join(links)
            if self._chance(0.4)
            else f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href=/>{self._text(min_words, max_words)}</a>"

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 3)}</h3>" if self._chance(0.6) else ""

    def _line(self) -> str:
        return f"<p>{self._text(3, 20)}</p>"

    def _prose(self) -> str:
        return f"<p>{self._text(4, self._random.choice([25, 50, 110]))}</p>"

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        return escape(
            " ".join(
                self._words[(start + offset) % len(self._words)]
                for offset in self._times(min_words, max_words)
            )
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
