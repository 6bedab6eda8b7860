"""Parse an HTML page into a flat list of block elements and the text nodes between their tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Training pages may label their main-text elements with this attribute. It is never used as a feature.
LABEL_ATTRIBUTE = "data-main-text"

# Keywords in tag names, classes, ids and roles, grouped by the type of element they indicate.
HINTS = {
    "title": "h1 headline",
    "article": "article story",
    "content": "main content entry post",
    "header": "header masthead banner topbar logo",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side complementary widget rail",
    "related": "related recommended popular trending teaser share sharing social tags",
    "advert": "ad ads advert advertisement advertising adsbygoogle promo sponsor sponsored",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup disclaimer",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments reply replies discussion responses",
}
HINT_BITS = {name: 1 << index for index, name in enumerate(HINTS)}

_ADVERT_OR_NOTICE_MASK = HINT_BITS["advert"] | HINT_BITS["notice"]
_WORD_TO_HINT_BIT = {
    word: HINT_BITS[name] for name, words in HINTS.items() for word in words.split()
}
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")
_INVISIBLE_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Inline elements, void elements, and elements that are skipped because their content is not prose.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements whose attribute-free paragraphs are merged into one block, since they are kept or dropped together.
_ATOMIC_BLOCK_TAGS = frozenset("blockquote dd figcaption".split())

# Open elements that a start tag implicitly closes. Any block tag also closes a paragraph, a heading or the head.
_AUTO_CLOSED_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 head".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(slots=True)
class Node:
    """An element or text node, indexed in document order.

    ``end`` is the exclusive end index of the node's subtree. Text nodes inherit their parent's tag.
    """

    tag: str
    parent: int
    end: int = 0
    hints: int = 0
    labelled: bool = False
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML, tolerating malformed markup. Node 0 is the root; elements without visible text are omitted."""
    builder = _TreeBuilder()
    # Python rejects integers with thousands of digits. Eight digits already exceed Unicode and decode the same way.
    html = _LONG_CHARREF_PATTERN.sub(
        lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html
    )
    # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
    # It would also emit an unterminated tag or comment on a truncated page as text, so append a comment to close it.
    builder.feed(html.replace("<![", "<!") + "<!-- -->")
    builder.close()
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._nodes = [Node("", parent=0)]
        self._open = [0]
        self._open_tags = Counter()
        self._unread_depth = None
        self._link_depth = None
        self._pieces = []
        self._link_chars = 0

    def finish(self) -> list[Node]:
        while len(self._open) > 1:
            self._close_innermost()
        self._end_text()
        self._nodes[0].end = len(self._nodes)
        return self._nodes

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if (
            tag == "p"
            and not attrs
            and self._nodes[self._open[-1]].tag in _ATOMIC_BLOCK_TAGS
        ):
            self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_skipped = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _INVISIBLE_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if (
            tag in _INLINE_TAGS
            and not is_skipped
            and self._unread_depth is None
            and not self._is_insert(tag, attributes)
        ):
            if tag == "a":
                self._link_depth = len(self._open)
            return
        if tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS:
            while (
                open_tag := self._nodes[self._open[-1]].tag
            ) in _AUTO_CLOSED_TAGS or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        if is_skipped and self._unread_depth is None:
            self._unread_depth = len(self._open)
        self._end_text()
        self._nodes.append(
            Node(
                tag,
                self._open[-1],
                0,
                _hints(tag, attributes),
                LABEL_ATTRIBUTE in attributes,
            )
        )
        self._open.append(len(self._nodes) - 1)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "a":
            self._link_depth = None
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._unread_depth is None:
            self._pieces.append(data)
            if self._link_depth is not None:
                self._link_chars += len(data.strip())

    def _is_insert(self, tag: str, attributes: dict[str, str]) -> bool:
        """Check for an advert or notice outside running text, which is a separate block even with an inline tag."""
        return (
            "class" in attributes
            and _hints(tag, attributes) & _ADVERT_OR_NOTICE_MASK > 0
            and not "".join(self._pieces).strip()
        )

    def _end_text(self) -> None:
        if not self._pieces or self._unread_depth is not None:
            return
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                Node(
                    self._nodes[parent].tag,
                    parent,
                    len(self._nodes) + 1,
                    text=text,
                    link_chars=link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        self._end_text()
        index = self._open.pop()
        node = self._nodes[index]
        node.end = len(self._nodes)
        if node.end == index + 1:
            self._nodes.pop()
        self._open_tags[node.tag] -= 1
        if self._unread_depth == len(self._open):
            self._unread_depth = None
        if self._link_depth == len(self._open) + 1:
            self._link_depth = None
        return node.tag


def _hints(tag: str, attributes: dict[str, str]) -> int:
    hints = _WORD_TO_HINT_BIT.get(tag, 0)
    if attributes and tag not in ("html", "body"):
        for word in _WORD_PATTERN.findall(
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
        ):
            hints |= _WORD_TO_HINT_BIT.get(word.lower(), 0)
    return hints
