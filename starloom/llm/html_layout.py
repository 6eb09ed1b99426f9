"""Classify a page's text blocks into layout regions using markup hints and text density."""

from __future__ import annotations

import re
from collections import Counter
from enum import Enum, auto
from itertools import accumulate

from starloom.llm.html_blocks import (
    ARTICLE,
    CLUTTER,
    HEADING_TAGS,
    MAIN,
    Block,
    Element,
)

_CONTAINER_TAGS = frozenset(
    ("article", "main", "section", "div", "td", "form", "center")
)
# Score multipliers for text in marked content, right after a headline, and for a container's parent.
_IF_MARKED, _IF_OPENING, _FOR_PARENT = 8, 4, 0.6
# Shorter text after a headline is assumed to be a date or byline.
_OPENING_CHARACTERS = 60
# Text longer than this counts as an article body rather than just a headline and lead.
_LEAD_CHARACTERS = 160
# An element with a headline and more than this fraction of the text is a page wrapper, whatever its name.
_WRAPPER_SHARE = 0.8
# Headings that commonly introduce reader comments or related links.
_APPENDIX_HEADING_PATTERN = re.compile(
    r"((\d+|reader|user) )?(comments?|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|\d+ (reply|replies|responses?)|(leave|add|post) a (comment|reply)"
    r"|related (articles|posts|stories)|you (may|might) also like",
    re.IGNORECASE,
)


class BlockRegion(Enum):
    """A block's region: boilerplate, the marked article, or in, beside or outside the densest container."""

    CLUTTER = auto()
    ARTICLE = auto()
    DENSEST = auto()
    BESIDE = auto()
    OUTSIDE = auto()


def places(blocks: list[Block], elements: list[Element]) -> list[BlockRegion]:
    """Return each block's region. If several articles are marked, use the one with the densest text."""
    text_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
    boilerplate = _find_boilerplate_elements(blocks, elements, text_lengths)
    content_ancestors = _map_content_ancestors(elements, boilerplate)
    containers = _map_containers(blocks, elements)
    block_containers = [
        None if in_appendix or block.element in boilerplate else containers[block.box]
        for block, in_appendix in zip(blocks, _flag_appendix_blocks(blocks))
    ]
    densest = _find_densest_container(
        blocks, block_containers, text_lengths, content_ancestors
    )
    if densest is None:
        return [BlockRegion.CLUTTER] * len(blocks)
    article = content_ancestors.get(densest)
    if article and article.hint == ARTICLE:
        body_region, span = BlockRegion.ARTICLE, range(article.first, article.end)
        regions = [
            body_region if i in span else BlockRegion.OUTSIDE
            for i in range(len(blocks))
        ]
    else:
        body_region, regions = BlockRegion.DENSEST, [
            container and _classify_region(container, densest)
            for container in block_containers
        ]
    regions = [
        region if container else BlockRegion.CLUTTER
        for region, container in zip(regions, block_containers)
    ]

    # The headline and lead often appear above the body, or in a header inside the article.
    headline_index = _find_headline(
        blocks, block_containers, content_ancestors, densest
    )
    if headline_index is not None:
        regions[headline_index] = body_region
        for i in range(headline_index + 1, densest.first):
            if (
                regions[i] is BlockRegion.OUTSIDE
                and block_containers[i] is block_containers[headline_index]
            ):
                regions[i] = BlockRegion.BESIDE
    return regions


def _find_headline(
    blocks: list[Block],
    block_containers: list[Element | None],
    content_ancestors: dict,
    body: Element,
) -> int | None:
    """Return the index of the enclosing article's heading, falling back to the nearest main heading."""

    def find_last_heading(tag: str, start: int, end: int) -> int | None:
        headings = (i for i in reversed(range(start, end)) if blocks[i].box.tag == tag)
        return next(
            (
                i
                for i in headings
                if block_containers[i] or blocks[i].box in content_ancestors
            ),
            None,
        )

    content_indices = (i for i in range(body.first, body.end) if block_containers[i])
    text_start = next(
        (i for i in content_indices if blocks[i].box.tag not in HEADING_TAGS), body.end
    )
    article = content_ancestors.get(body)
    candidates = [find_last_heading("h1", 0, body.end)]
    if article and article.tag == ARTICLE:
        candidates[:0] = find_last_heading(
            "h1", article.first, body.end
        ), find_last_heading("h2", article.first, text_start)
    elif text_start:
        candidates.append(find_last_heading("h2", text_start - 1, text_start))
    return next((i for i in candidates if i is not None), None)


def _flag_appendix_blocks(blocks: list[Block]) -> list[bool]:
    """Flag the blocks that fall under an appendix heading such as "3 comments".

    An appendix ends with the heading's section, or at the next heading of the same or a higher level.
    """
    flags, heading_tag, appendix_end = [], "", 0
    for i, block in enumerate(blocks):
        tag = block.box.tag
        if tag in HEADING_TAGS and (i >= appendix_end or tag <= heading_tag):
            heading_tag, appendix_end = tag, 0
            if tag != "h1" and _APPENDIX_HEADING_PATTERN.fullmatch(block.text):
                section = block.box
                while section.parent and section.end - section.first < 2:
                    section = section.parent
                appendix_end = section.end
        flags.append(i < appendix_end)
    return flags


def _find_boilerplate_elements(
    blocks: list[Block], elements: list[Element], text_lengths: list[float]
) -> set[Element]:
    text_offsets = [0, *accumulate(text_lengths)]
    cumulative_headlines = [0, *accumulate(block.box.tag == "h1" for block in blocks)]

    def is_page_wrapper(element: Element) -> bool:
        start, end = element.first, element.end
        has_headline = cumulative_headlines[end] > cumulative_headlines[start]
        has_most_text = (
            text_offsets[end] - text_offsets[start] > _WRAPPER_SHARE * text_offsets[-1]
        )
        return has_headline and (
            element.tag == ARTICLE or (has_most_text and end - start > 2)
        )

    nested_articles = _find_nested_articles(elements, text_offsets)
    boilerplate: set[Element] = set()
    for element in elements:
        inherits_boilerplate = element.parent in boilerplate and element.tag != MAIN
        is_candidate = element.hint == CLUTTER or element in nested_articles
        if inherits_boilerplate or (is_candidate and not is_page_wrapper(element)):
            boilerplate.add(element)
    return boilerplate


def _find_nested_articles(
    elements: list[Element], text_offsets: list[float]
) -> set[Element]:
    """Find articles nested in a section after the outer article's body, the HTML idiom for comments."""
    outermost_articles: dict[Element | None, Element] = {}
    nested_articles = set()
    for element in elements:
        outer = outermost_articles.get(element.parent)
        if outer and element.tag == ARTICLE and element.parent is not outer:
            if (
                text_offsets[element.parent.first] - text_offsets[outer.first]
                > _LEAD_CHARACTERS
            ):
                nested_articles.add(element)
        if outer or element.tag == ARTICLE:
            outermost_articles[element] = outer or element
    return nested_articles


def _map_content_ancestors(
    elements: list[Element], boilerplate: set[Element]
) -> dict[Element, Element]:
    """Map each element to its outermost enclosing ``ARTICLE`` container, or else ``MAIN``, if any."""
    content_ancestors: dict[Element, Element] = {}
    for element in elements:
        ancestor = content_ancestors.get(element.parent)
        if element.hint in (ARTICLE, MAIN) and element.tag in _CONTAINER_TAGS:
            is_more_specific = ancestor is None or (ancestor.hint, element.hint) == (
                MAIN,
                ARTICLE,
            )
            ancestor = (
                element if is_more_specific and element not in boilerplate else ancestor
            )
        if ancestor:
            content_ancestors[element] = ancestor
    return content_ancestors


def _map_containers(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, Element]:
    """Map each element to its enclosing paragraph container, skipping plain wrappers."""
    container_signatures = {
        _element_signature(el) for el in elements if el.end - el.first > 1 or el.hint
    }
    # Unclosed paragraphs nest inside each other and share the same tag, classes and end index.
    box_keys = {
        block.box: (block.box.tag, block.box.classes, block.box.end) for block in blocks
    }
    containers: dict[Element, Element] = {}
    for element in elements:
        is_unclosed = element in box_keys and box_keys[element] == box_keys.get(
            element.parent
        )
        is_container = (
            element.tag in _CONTAINER_TAGS
            and _element_signature(element) in container_signatures
            and not is_unclosed
        )
        containers[element] = (
            element if is_container else containers.get(element.parent, element)
        )
    return containers


def _element_signature(element: Element) -> object:
    """Return a key shared by siblings whose markup shows that they serve the same purpose."""
    is_groupable = element.classes or element.tag == "section"
    return (element.parent, element.tag, element.classes) if is_groupable else element


def _find_densest_container(
    blocks: list[Block],
    block_containers: list[Element | None],
    text_lengths: list[float],
    content_ancestors: dict,
) -> Element | None:
    scores: Counter[Element] = Counter()
    lead_containers, after_headline = set(), False
    for block, container, text_length in zip(blocks, block_containers, text_lengths):
        if block.box.tag == "h1":
            after_headline = True
        elif container and after_headline and text_length >= _OPENING_CHARACTERS:
            lead_containers.add(container)
            after_headline = False
        if container:
            weight = (text_length + 1) * (
                _IF_MARKED if container in content_ancestors else 1
            )
            scores[container] += weight
            scores[container.parent] += weight * _FOR_PARENT
    del scores[None]
    for container in lead_containers:
        scores[container] *= _IF_OPENING if container.parent else 1
    return max(scores, key=scores.get, default=None)


def _classify_region(container: Element, densest: Element) -> BlockRegion:
    """Classify a container relative to ``densest``, whose children and matching siblings are ``BESIDE``."""
    if container is densest:
        return BlockRegion.DENSEST
    is_beside = container.parent is densest or _element_signature(
        container
    ) == _element_signature(densest)
    return BlockRegion.BESIDE if is_beside else BlockRegion.OUTSIDE
