"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

An article consists of many sibling blocks with a high text-to-tag ratio and few links. Each node
gets a density score, and the sum of its children's densities identifies the article's container.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column

from callsift.llm.dom import TEXT_NODE, Node, parse
from callsift.llm.texts import map_text

# Density sum multiplier for <article> and <main> elements and their descendants.
MARKED_WEIGHT = 5
# An additional region is content if its density sum is at least this fraction of the maximum.
MIN_REGION_RATIO = 1 / 3
# Link count and link text ratio thresholds that classify a block as a menu, regardless of position.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8

# On a page without links, the base of the logarithm would otherwise be 1.
_MIN_PAGE_LINK_RATIO = 0.05
_LINE_LEVEL_TAGS = {TEXT_NODE, "p", "li", "ul", "ol", "pre", "blockquote"}


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, weighted by how low the node's link ratio is against its page."""
    non_link_chars = node.chars - node.link_chars
    tags = max(node.tags, 1)
    if not non_link_chars:
        return 0.0
    expected_link_chars = max(page_link_ratio, _MIN_PAGE_LINK_RATIO) * node.chars
    base = math.log(
        node.chars / non_link_chars * node.link_chars + expected_link_chars + math.e
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    return node.chars / tags * math.log(inverse_link_ratio, base)


def _path_to_body(nodes: list[Node], index: int) -> Iterator[int]:
    while index >= 0:
        yield index
        index = nodes[index].parent


def _density_sums(nodes: list[Node], density: list[float]) -> list[float]:
    sums = [0.0] * len(nodes)
    weights = [1] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        weights[index] = (
            MARKED_WEIGHT if node.tag in ("article", "main") else weights[node.parent]
        )
        sums[node.parent] += density[index] * weights[node.parent]
    return sums


def _find_continuation_blocks(nodes: list[Node], main_index: int) -> Iterator[int]:
    """Yield the main block's sibling headline and the siblings with the same tag and classes.

    Directly inside a ``main`` element, also yield the lead between the headline and the main block.
    """
    main_node, in_lead = nodes[main_index], False
    is_distinctive = main_node.class_names or main_node.tag == "section"
    for index, node in enumerate(nodes):
        if node.parent != main_node.parent:
            continue
        has_same_markup = is_distinctive and (node.tag, node.class_names) == (
            main_node.tag,
            main_node.class_names,
        )
        is_header = node.tag in ("h1", "header") or "-header" in node.class_names
        is_headline = is_header and any(
            inner.tag == "h1" for inner in nodes[index : node.end]
        )
        is_lead = in_lead and node.link_chars <= MENU_LINK_SHARE * node.chars
        if has_same_markup or (index < main_index and (is_headline or is_lead)):
            yield index
        in_lead |= is_headline and nodes[main_node.parent].tag == "main"


def _find_content_roots(nodes: list[Node]) -> set[int]:
    link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    density = [composite_density(node, link_ratio) for node in nodes]
    sums = _density_sums(nodes, density)
    best_in_subtree = list(range(len(nodes)))
    for index in reversed(range(1, len(nodes))):
        parent = nodes[index].parent
        if sums[best_in_subtree[index]] > sums[best_in_subtree[parent]]:
            best_in_subtree[parent] = best_in_subtree[index]

    path = list(_path_to_body(nodes, best_in_subtree[0]))
    # Use the enclosing <article>, if there is one, so that its short blocks are included too.
    for index in path:
        if nodes[index].tag == "article":
            return {index}

    main_index = next(
        index for index in path if nodes[index].tag not in _LINE_LEVEL_TAGS
    )
    threshold = min(density[index] for index in path)
    roots, index = {main_index, *_find_continuation_blocks(nodes, main_index)}, 0
    while index < len(nodes):
        meets_threshold = density[index] >= threshold
        if (
            meets_threshold
            and sums[best_in_subtree[index]] >= MIN_REGION_RATIO * sums[path[0]]
        ):
            roots.add(best_in_subtree[index])
        index = index + 1 if meets_threshold else nodes[index].end
    return roots


def extract(html: str) -> str:
    """Return the blocks of a page's main text in document order, joined by single spaces.

    Select the subtree with the highest density sum. The lowest density on its path to the body is
    the threshold that other branches must meet to be searched for additional content.
    """
    nodes = parse(html)
    roots = _find_content_roots(nodes)
    words = []
    index = 0
    content_end = 0
    while index < len(nodes):
        node = nodes[index]
        is_menu = (
            node.link_tags >= MENU_LINKS
            and node.link_chars > MENU_LINK_SHARE * node.chars
        )
        if node.is_furniture or (is_menu and index < content_end and node.tag != "p"):
            index = node.end
            continue
        if index in roots:
            content_end = max(content_end, node.end)
        if index < content_end:
            words += "".join(node.pieces).split()
        index += 1
    return " ".join(words)


def main_text(html: Column | str = "html") -> Column:
    """Extract the main text of each full page, without a shuffle.

    Character references are decoded. Malformed HTML is repaired much as in a browser, at any
    nesting depth. A null, empty or boilerplate-only page returns an empty string.
    """
    return map_text(html, lambda: extract, "string")
