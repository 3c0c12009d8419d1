"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path from the root, and that path has high text and punctuation counts, both
in total and per node. These four features are fused into a score for each path, scores are smoothed across paths
that share a container, and paths scoring close to the maximum are selected as content.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscore.llm.frames import map_text_batches
from ledgerscore.llm.html_blocks import (
    HEADINGS,
    PROSE_TAGS,
    Block,
    Element,
    parse_blocks,
)

PUNCTUATION = ".,;:!?、。，！？"

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog discussion footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored
    subscribe widget""".split()
)

# Score weights for paths outside the page's marked article or, if it has none, outside the title's container.
OUTSIDE_ARTICLE_WEIGHT = 0.1
OUTSIDE_TITLE_WEIGHT = 0.4

# Weight of the surrounding context in a path's smoothed score.
SMOOTHING = 0.7

_NAME_WORD = re.compile(r"[a-z]+")
# Names such as has-sidebar or tag-cookies do not describe the element's own role.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")


def extract_main_text(pages: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Extract the main text from each page's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks whose path scores at least ``threshold`` times the maximum are kept in page order, separated by blank
    lines. Character references are decoded, and whitespace within a block is collapsed to a single space. Null
    pages and pages without content produce an empty string. Null and duplicate ids and URLs pass through, and other
    columns are ignored. Pages are processed independently, so no shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [
            extract_page_text(html or "", threshold)
            for html in batch["text"].to_pylist()
        ]
        columns = {
            "text": pa.array(texts, pa.string()),
            "n_chars": [len(text) for text in texts],
        }
        return pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **columns}
        )

    rows = pages.selectExpr(
        "CAST(page_id AS BIGINT)", "CAST(url AS STRING)", "CAST(html AS STRING) AS text"
    )
    return map_text_batches(
        rows, extract_batch, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT"
    )


def extract_page_text(html: str, threshold: float = 0.6) -> str:
    """Extract the main text from a single page."""
    elements, blocks = parse_blocks(html)
    articles = _find_content_elements(elements, blocks)
    blocks = [block for block in blocks if block.element in articles]
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)

    containers = {
        path: _text_length_by_container(nodes, articles)
        for path, nodes in blocks_by_path.items()
    }
    scores = {
        path: _fused_score(nodes, containers[path])
        for path, nodes in blocks_by_path.items()
    }
    preferred_paths, weight = _find_preferred_paths(
        [block for block in blocks if scores[block.element.path]], articles
    )
    weighted = {
        path: score if path in preferred_paths else weight * score
        for path, score in scores.items()
    }
    smoothed = _smooth_scores(weighted, blocks_by_path, containers, articles)
    for heading, next_block in reversed(list(zip(blocks, blocks[1:]))):
        if heading.element.tag in HEADINGS:
            smoothed[heading.element.path] = max(
                smoothed[heading.element.path], smoothed[next_block.element.path]
            )

    min_score = threshold * max(smoothed.values(), default=0)
    return "\n\n".join(
        block.text for block in blocks if smoothed[block.element.path] >= min_score > 0
    )


def _text_length_by_container(
    nodes: list[Block], articles: dict[Element, Element | None]
) -> Counter[Element]:
    """Sum a path's text length by container: the enclosing ``<article>``, or else the node's nearest container."""
    lengths = Counter()
    for node in nodes:
        article = articles[node.element]
        element = node.element
        nearest = element.parent if element.tag in PROSE_TAGS else element
        lengths[article if article and article.tag == "article" else nearest] += len(
            node.text
        )
    return lengths


def _fused_score(nodes: list[Block], container_lengths: Counter[Element]) -> float:
    """Return the geometric mean of a path's total and per-node text and punctuation counts, or 0 if mostly links.

    Totals are scaled to the container with the most text, so many comments or teasers do not score like an article.
    """
    link_chars = sum(node.link_chars for node in nodes)
    text = "".join(node.text for node in nodes)
    if 2 * link_chars > len(text):
        return 0.0
    max_container_share = max(container_lengths.values()) / len(text)
    return math.sqrt(
        max_container_share
        * (len(text) - link_chars)
        * (1 + sum(map(text.count, PUNCTUATION)))
        / len(nodes)
    )


def _find_preferred_paths(
    blocks: list[Block], articles: dict[Element, Element | None]
) -> tuple[set[int], float]:
    """Return the preferred paths and the weight to apply to all other paths.

    Prefers paths in a marked article, or else those under the lowest common ancestor of the title and the next block.
    """
    if article_paths := {
        block.element.path for block in blocks if articles[block.element]
    }:
        return article_paths, OUTSIDE_ARTICLE_WEIGHT
    titles = [
        (block, next_block)
        for block, next_block in zip(blocks, blocks[1:])
        if block.element.tag == "h1"
    ]
    if len(titles) != 1:
        return set(), 1
    title_ancestors = set(_ancestors(titles[0][0].element))
    subtree = {
        next(
            element
            for element in _ancestors(titles[0][1].element)
            if element in title_ancestors
        )
    }
    for element in articles:
        if element.parent in subtree:
            subtree.add(element)
    return {element.path for element in subtree}, OUTSIDE_TITLE_WEIGHT


def _ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _smooth_scores(
    scores: dict[int, float],
    blocks_by_path: dict[int, list[Block]],
    containers: dict[int, Counter[Element]],
    elements: Iterable[Element],
) -> dict[int, float]:
    """Propagate each path's score within its containers, so an article's lists and short lines are retained."""
    context = Counter()
    for path, score in scores.items():
        for container in containers[path]:
            context[container] = max(context[container], score)
    for element in elements:
        # The body contains every element, so its score propagates only to prose and lists.
        if element.parent and (
            element.parent.parent
            or element.tag in PROSE_TAGS
            or element.tag in ("ol", "ul")
        ):
            context[element] = max(context[element], context[element.parent])
    return {
        path: score
        and (1 - SMOOTHING) * score
        + SMOOTHING * max(context[node.element] for node in blocks_by_path[path])
        for path, score in scores.items()
    }


def _find_content_elements(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, Element | None]:
    """Map each non-boilerplate element to its enclosing marked article, if any, with parents before children.

    An element that looks like boilerplate is kept as a layout wrapper if it contains ``<main>``, or both the title
    and most of the text.
    """
    char_counts = Counter()
    main_ancestors = set()
    title_ancestors = set()
    for block in blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        if element.tag == "main" or element in main_ancestors:
            main_ancestors.add(element.parent)
        if element.tag == "h1" or element in title_ancestors:
            title_ancestors.add(element.parent)

    articles = {elements[0]: None}
    for element in (element for element in elements[1:] if element.parent in articles):
        article = articles[element.parent]
        words = (
            set(_NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", element.names)))
            if element.names
            else set()
        )
        boilerplate_markers = (
            words & BOILERPLATE_WORDS | {element.tag} & BOILERPLATE_TAGS
        )
        if article:
            boilerplate_markers.discard("header")
        is_wrapper = (
            element in title_ancestors
            and 2 * char_counts[element] > char_counts[elements[0]]
            and "header" not in boilerplate_markers
        )
        if not boilerplate_markers or is_wrapper or element in main_ancestors:
            is_article = element.tag in ("article", "main") or not words.isdisjoint(
                ("article", "articlebody")
            )
            articles[element] = (
                element
                if is_article and not (article and article.tag == "article")
                else article
            )
    return articles
