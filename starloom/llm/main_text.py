"""Extract the main text of web pages by minimum-cut labelling of their blocks.

Each block of a page is a graph node. Its log-odds of being content become its capacity from the
source, or to the sink if negative. Smoothness edges connect it to the next block, with more weight
the closer the two are in the DOM tree, and to its next sibling even if they are not adjacent. The
minimum cut therefore keeps a short line between paragraphs and drops a long one between menus.

The log-odds are a sum of terms for the block's page region, link density and text features. The
feature weights are trained on the crawl itself, using pages with semantic markup as weak labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from starloom.llm.arrays import column_to_matrix
from starloom.llm.frames import bounded_sample
from starloom.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from starloom.llm.html_layout import BlockRegion, places
from starloom.llm.logistic import fit_logistic
from starloom.llm.min_cut import find_source_side
from starloom.llm.words import text_bytes

# Prior weights for `_extract_block_features`: long text in full sentences is more likely content.
DEFAULT_WEIGHTS = (-2.5, 0.8, 1.0, 0.3, 1.5, 0.7)

# Log-odds for each page region and for an all-link block, and the limit that clips feature scores.
_REGION_LOG_ODDS = {
    BlockRegion.CLUTTER: -12,
    BlockRegion.OUTSIDE: -5,
    BlockRegion.BESIDE: 1,
    BlockRegion.DENSEST: 4,
    BlockRegion.ARTICLE: 5,
}
_ALL_LINKS, _LOOKS_LIMIT = -6, 3
# Cost of a cut between adjacent siblings. It halves with each extra step of tree distance.
_SMOOTHNESS = 2
_CAPACITY_PER_LOG_ODDS = 100
# Common phrases in legal and cookie notices. At these log-odds a notice is dropped at the edge of
# the content but kept between two paragraphs.
_NOTICE_PATTERN = re.compile(
    r"^(copyright )?©|all rights reserved|(we use|site uses) cookies|^advertisement$",
    re.IGNORECASE,
)
_NOTICE_CHARACTERS = 240
_NOTICE_ODDS = -1.5 * _SMOOTHNESS


def train_block_classifier(
    pages: DataFrame, sample_pages: int = 2000, sample_blocks: int = 50_000
) -> tuple[float, ...]:
    """Train the block feature weights for ``main_text`` on ``pages`` (``page_id``, ``html``).

    Training uses up to ``sample_blocks`` blocks, from up to ``sample_pages`` page ids, that the
    markup identifies as article or boilerplate. Returns ``DEFAULT_WEIGHTS`` if either class is
    missing. Rows with a null id or page are ignored.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"content": pa.bool_(), "looks": pa.list_(pa.float64())})
        for batch in batches:
            labelled = [
                {
                    "content": region is BlockRegion.ARTICLE,
                    "looks": _extract_block_features(block),
                }
                for blocks, elements in map(parse_blocks, _decode_pages(batch["text"]))
                for block, region in zip(blocks, places(blocks, elements))
                if region in (BlockRegion.ARTICLE, BlockRegion.CLUTTER)
            ]
            yield pa.RecordBatch.from_pylist(labelled, schema)

    sampled_ids = broadcast(
        bounded_sample(pages.select("page_id"), "page_id", sample_pages)
    )
    texts = pages.select("page_id", text_bytes("html")).join(
        sampled_ids, "page_id", "left_semi"
    )
    examples = texts.mapInArrow(label_blocks, "content boolean, looks array<double>")
    sample = (
        examples.orderBy(xxhash64("looks"), "content").limit(sample_blocks).toArrow()
    )
    is_content = sample["content"].to_numpy()
    features = column_to_matrix(sample["looks"])
    if is_content.all() or not is_content.any():
        return DEFAULT_WEIGHTS
    return tuple(
        fit_logistic(
            features[is_content], features[~is_content], np.array(DEFAULT_WEIGHTS), 0.1
        ).tolist()
    )


def main_text(
    column: str = "html", weights: tuple[float, ...] = DEFAULT_WEIGHTS
) -> Column:
    """Apply ``extract`` to each full HTML page in a column. Null yields an empty string."""

    @arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract(html, weights) for html in _decode_pages(pages)), pa.string()
        )

    return extract_main_text(text_bytes(column))


def extract(html: str, weights: tuple[float, ...] = DEFAULT_WEIGHTS) -> str:
    """Return a page's content blocks in order, separated by blank lines, or "" if it has none."""
    blocks, elements = parse_blocks(html)
    regions, gains = places(blocks, elements), []
    for block, region in zip(blocks, regions):
        feature_score = sum(
            weight * value
            for weight, value in zip(weights, _extract_block_features(block))
        )
        feature_score = max(-_LOOKS_LIMIT, min(feature_score, _LOOKS_LIMIT))
        log_odds = (
            _REGION_LOG_ODDS[region] + _ALL_LINKS * block.link_share**2 + feature_score
        )
        if (
            region is not BlockRegion.ARTICLE
            and log_odds > _NOTICE_ODDS
            and _is_notice(block.text)
        ):
            log_odds = _NOTICE_ODDS
        gains.append(round(log_odds * _CAPACITY_PER_LOG_ODDS))
    # Cuts are likely at the boundary of marked-up boilerplate, so down-weight edges that cross it.
    is_clutter = [region is BlockRegion.CLUTTER for region in regions]
    edges = (
        (a, b, cost if is_clutter[a] == is_clutter[b] else cost // 4)
        for a, b, cost in _build_smoothness_edges(blocks)
    )
    content_mask = find_source_side(gains, edges)
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _decode_pages(pages: pa.Array) -> Iterator[str]:
    return (page.as_py().decode(errors="replace") for page in pages)


def _is_notice(text: str) -> bool:
    return len(text) <= _NOTICE_CHARACTERS and bool(_NOTICE_PATTERN.search(text))


def _extract_block_features(block: Block) -> tuple[float, ...]:
    text, tag = block.text, block.box.tag
    ends_sentence = text[-1] in '.!?…。！？"”'
    log_punct = log1p(text.count(", ") + text.count(". "))
    log_words = log1p(len(text) / 6)
    return (
        1.0,
        log_words,
        float(ends_sentence),
        log_punct,
        float(tag in HEADING_TAGS),
        float(tag == "p"),
    )


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    max_cost = _SMOOTHNESS * _CAPACITY_PER_LOG_ODDS
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, max_cost >> max(
                _tree_distance(blocks[index - 1].box, block.box) - 2, 0
            )
        sibling = last_child.get(block.box.parent, index - 1)
        if sibling < index - 1:
            yield sibling, index, max_cost // 4
        last_child[block.box.parent] = index


def _tree_distance(a: Element, b: Element) -> int:
    """Return the path length between two elements in the DOM tree."""
    distance = 0
    while a is not b:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
