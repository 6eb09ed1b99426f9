"""Parse an HTML page into blocks of visible text, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML elements, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea"
    " title video".split()
)
# Start tag -> (open tags it implicitly closes, container tags that limit the scope of the rule).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Common tag, role, class and id names for article content and for boilerplate.
_ARTICLE_NAME_PATTERN = re.compile(
    r"article|articlebody|(article|entry|post|story|blog)[-_]*(body|content|text)|post|story|entry"
)
_MAIN_NAME_PATTERN = re.compile(
    r"main|content|(main|page|site)[-_]*(body|content|text|column)|primary"
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = (
    "ad adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = (
    _ADVERT_WORDS
    + (
        "alert alertdialog aside banner breadcrumb comment complementary consent contentinfo cookie"
        " copyright dialog discussion disqus footer gdpr header login masthead menu modal nav"
        " navigation newsletter notice pager pagination popup recommended related replies reply respond"
        " search share sharing sidebar signup social subscribe toolbar topbar trending widget"
    ).split()
)
# A boilerplate word may have a position prefix and a component suffix, as in "topnavbar".
_BOILERPLATE_NAME_PATTERN = re.compile(
    f"(?:bottom|left|main|page|right|site|sub|top|user)?({'|'.join(_BOILERPLATE_WORDS)})s?"
    "(?:area|banner|bar|block|box|container|form|links|list|notice|section|slot|unit|wrap|wrapper)?"
)
# Classes such as "has-sidebar" or "comments-open" describe the page or topic, not the element.
_QUALIFIER_PATTERN = re.compile(
    r"(has|with|without|no|is|tag|category)[-_]|(ads|comments)[-_](open|closed|enabled|disabled)",
    re.IGNORECASE,
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

ARTICLE = "article"
MAIN = "main"
CLUTTER = "clutter"


@dataclass(eq=False)
class Element:
    """An HTML element with its content hint and its block index range ``[first, end)``."""

    tag: str
    parent: Element | None
    classes: str = ""
    hint: str | None = None
    seen: bool = True
    depth: int = 0
    first: int = 0
    end: int = 0
    in_link: bool = False


@dataclass
class Block:
    """Text between block boundaries, with its enclosing ``element`` and block-level ``box``."""

    text: str
    link_share: float
    element: Element
    box: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks in document order, and its elements with parents before children.

    Character references are decoded, and whitespace and line breaks collapse to single spaces.
    Missing and unmatched end tags are handled much as they are in browsers.
    """
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections and on overlong numeric character references.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD;", html).replace("<![", "<!"))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None)]
        self._current = self.elements[0]
        self._boxes = [self._current]
        self._open_depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._holder: Element | None = None
        self._letters = self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and self._current.seen:
            self._flush()
        if tag in _BLOCK_TAGS:
            self._end({"p"}, _IGNORED_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end(*_IMPLICIT_CLOSE_RULES[tag])
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            parent = self._current
            is_visible = (
                parent.seen
                and tag not in _IGNORED_TAGS
                and not _should_skip_element(tag, attributes)
            )
            classes = attributes.get("class", "")
            hint = _infer_content_hint(tag, attributes)
            depth = parent.depth + 1
            first_block = len(self.blocks)
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            self._current = Element(
                tag,
                parent,
                classes,
                hint,
                is_visible,
                depth,
                first_block,
                in_link=in_link,
            )
            self.elements.append(self._current)
            self._open_depths[tag].append(depth)
            if tag in _BLOCK_TAGS and is_visible:
                self._boxes.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag}, ())

    def handle_data(self, data: str) -> None:
        if not self._current.seen:
            return
        self._parts.append(data)
        if num_chars := len(data.strip()):
            self._letters += num_chars
            self._linked += num_chars * self._current.in_link
            if self._holder is None or self._current.depth < self._holder.depth:
                self._holder = self._current

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, closing would emit that markup as text.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        self._flush()
        while self._current.parent:
            self._pop()
        self._current.end = len(self.blocks)

    def _end(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        """Close the innermost open element in ``tags``, unless one of ``scope_tags`` is open inside it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while self._current.depth >= depth:
                self._pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            [0, *(depths[-1] for depths in map(self._open_depths.get, tags) if depths)]
        )

    def _pop(self) -> None:
        if self._current.tag in _BLOCK_TAGS and self._current.seen:
            self._flush()
            self._boxes.pop()
        self._current.end = len(self.blocks)
        self._open_depths[self._current.tag].pop()
        self._current = self._current.parent

    def _flush(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            link_density = self._linked / self._letters
            self.blocks.append(Block(text, link_density, self._holder, self._boxes[-1]))
        self._parts, self._holder, self._letters, self._linked = [], None, 0, 0


def _should_skip_element(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or is an inline ad, which block filtering cannot remove."""
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        or (tag not in _BLOCK_TAGS and _is_advert(_get_markup_names(tag, attributes)))
    )


def _infer_content_hint(tag: str, attributes: dict[str, str]) -> str | None:
    if tag in _BOILERPLATE_TAGS:
        return CLUTTER
    names = _get_markup_names(tag, attributes)
    if not names:
        return None
    if tag != MAIN and _find_boilerplate_words(names):
        return CLUTTER
    for pattern, hint in ((_ARTICLE_NAME_PATTERN, ARTICLE), (_MAIN_NAME_PATTERN, MAIN)):
        if tag in _BLOCK_TAGS and any(
            pattern.fullmatch(name.lower()) for name in names
        ):
            return hint
    return None


def _get_markup_names(tag: str, attributes: dict[str, str]) -> list[str]:
    """Return the descriptive names from an element's tag, class, role, itemprop and id."""
    names = [tag] if tag in (ARTICLE, MAIN) else []
    if attributes:
        # A heading's id is usually a slug of its text, which says nothing about its role.
        keys = ("class", "role", "itemprop") + ("id",) * (tag not in HEADING_TAGS)
        tokens = " ".join(attributes.get(key, "") for key in keys).split()
        names += [name for name in tokens if not _QUALIFIER_PATTERN.match(name)]
    return names


def _find_boilerplate_words(names: list[str]) -> list[str]:
    words = (word.lower() for name in names for word in _WORD_PATTERN.findall(name))
    return [
        match[1] for match in map(_BOILERPLATE_NAME_PATTERN.fullmatch, words) if match
    ]


def _is_advert(names: list[str]) -> bool:
    return any(word in _ADVERT_WORDS for word in _find_boilerplate_words(names))
