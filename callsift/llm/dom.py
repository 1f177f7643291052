"""Lenient HTML parser that builds a tree of block and text nodes with text density statistics."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_NODE = "#text"

# HTML elements grouped by behaviour.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
INVISIBLE_TAGS = set(
    """audio canvas datalist iframe noembed noframes noscript object script style svg template title
    video""".split()
)
CONTROL_TAGS = {"button", "select", "textarea"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements implicitly closed by each start tag, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = {
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    "search",
}
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share side sidebar signup social sponsor sponsored subscribe
    toolbar topbar""".split()
)
# Boilerplate keywords that can also be content topics, e.g. a section with id "side-effects".
TOPIC_WORDS = set(
    "consent cookies copyright foot modal navigation share side social".split()
)
# Keywords that identify a header as part of the article, e.g. "entry-header".
ARTICLE_WORDS = {"article", "entry", "post"}

# Class names such as "has-sidebar" describe the element's context, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"\S*\b(?:has|with|no|tag|category)-\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile(r"<!--|<[a-zA-Z/!?][^>]*\Z")
# A block with an <h1> and at least this fraction of the text is a wrapper, regardless of class or id.
_WRAPPER_RATIO = 0.9


@dataclass(slots=True)
class Node:
    """A block element or text node. Its subtree spans from its own index to ``end`` (exclusive)."""

    tag: str
    parent: int
    is_furniture: bool = False
    class_names: str = ""
    pieces: list[str] = field(default_factory=list)
    end: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    is_unseen: bool


def _tokenize_names(names: str) -> set[str]:
    filtered_names = " ".join(
        name for name in names.split() if not _DESCRIPTIVE_NAME.match(name)
    )
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", filtered_names)}


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._stack = [_OpenElement("body", 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._run: Node | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_inline = tag in INLINE_TAGS or ("-" in tag and self._is_inside("p"))
        is_block = not (is_inline or tag in INVISIBLE_TAGS or tag in CONTROL_TAGS)
        while is_block and not self._in_embedded() and self._ends_open_block(tag):
            self.handle_endtag(self.nodes[self._stack[-1].block].tag)
        if tag == "a" == self._stack[-1].tag:
            self.handle_endtag(tag)

        _, block_index, in_link, is_hidden = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        node_tag = (
            "main"
            if tag in ("div", "section") and attributes.get("role") == "main"
            else tag
        )
        is_boilerplate = self._is_furniture(node_tag, attributes)
        is_link = tag == "a" and "href" in attributes
        if is_block and not is_hidden:
            self.nodes.append(
                Node(
                    node_tag,
                    block_index,
                    is_boilerplate,
                    attributes.get("class", ""),
                    tags=1,
                )
            )
            block_index, self._run = len(self.nodes) - 1, None
        elif is_link or tag in CONTROL_TAGS:
            self.nodes[block_index].tags += 1
            self.nodes[block_index].link_tags += 1
        is_hidden |= not is_block and (is_boilerplate or not is_inline)
        self._stack.append(
            _OpenElement(tag, block_index, in_link or is_link, is_hidden)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        block_index = self._stack[-1].block
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
        if block_index != self._stack[-1].block:
            self._run = None

    def handle_data(self, data: str) -> None:
        current_element = self._stack[-1]
        if current_element.is_unseen or (self._run is None and not data.strip()):
            return
        if self._run is None:
            self._run = Node(TEXT_NODE, current_element.block)
            self.nodes.append(self._run)
        self._run.pieces.append(data)
        n_chars = len(data.strip())
        self._run.chars += n_chars
        self._run.link_chars += n_chars * current_element.in_link

    def _is_inside(self, *tags: str) -> bool:
        return any(self._n_open[tag] for tag in tags)

    def _in_embedded(self) -> bool:
        return self._stack[-1].is_unseen and self._is_inside(
            *INVISIBLE_TAGS, *CONTROL_TAGS
        )

    def _ends_open_block(self, tag: str) -> bool:
        current_tag = self.nodes[self._stack[-1].block].tag
        return current_tag == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ())

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if not attributes and tag not in BOILERPLATE_TAGS:
            return False
        if "hidden" in attributes or _HIDING_STYLE.search(attributes.get("style", "")):
            return True
        # In code blocks, classes such as "comment" are only used for syntax highlighting.
        if tag == "main" or (tag in INLINE_TAGS and self._is_inside("pre", "code")):
            return False
        words = _tokenize_names(
            " ".join(attributes.get(key, "") for key in ("class", "role"))
        )
        words |= self._telling_words(tag, _tokenize_names(attributes.get("id", "")))
        markers = (BOILERPLATE_TAGS & {tag, attributes.get("role")}) | (
            BOILERPLATE_WORDS & words
        )
        # A header inside the main content holds the headline or table column names, so keep it.
        if words & ARTICLE_WORDS or self._is_inside("article", "main"):
            markers.discard("header")
        return bool(markers)

    def _telling_words(self, tag: str, id_words: set[str]) -> set[str]:
        """Filter out id words that may just be a heading anchor within the main content."""
        if not self._is_inside("article", "main") or id_words <= BOILERPLATE_WORDS:
            return id_words
        if tag in HEADING_TAGS:
            return set()
        return id_words - TOPIC_WORDS if tag == "section" else id_words


def _unmark_wrappers(nodes: list[Node]) -> None:
    """Clear the boilerplate flag on page wrappers, e.g. a form or a block named after a sidebar."""
    main_ancestors, headline_ancestors = set(), set()
    subtree_chars = [node.chars for node in nodes]
    min_wrapper_chars = _WRAPPER_RATIO * sum(subtree_chars)
    for index in reversed(range(1, len(nodes))):
        node, has_headline = nodes[index], index in headline_ancestors
        subtree_chars[node.parent] += subtree_chars[index]
        is_wrapper = node.tag == "form" or (
            node.tag not in BOILERPLATE_TAGS
            and subtree_chars[index] >= min_wrapper_chars
        )
        if index in main_ancestors or (is_wrapper and has_headline):
            node.is_furniture = False
        if (
            index in main_ancestors
            or node.tag == "main"
            or (node.tag == "article" and has_headline)
        ):
            main_ancestors.add(node.parent)
        if node.tag == "h1" or has_headline:
            headline_ancestors.add(node.parent)


def parse(html: str) -> list[Node]:
    """Return the body and its descendants in document order, with counts aggregated per subtree.

    Formatting tags such as bold are not counted. Boilerplate text is counted as link text.
    """
    builder = _TreeBuilder()
    # Browsers treat "<![" as the start of a comment; Python's parser may raise on it.
    builder.feed(html.replace("<![", "<!_["))
    # If the page is truncated inside a tag or comment, close() would emit that markup as text.
    if not _UNFINISHED_MARKUP.match(builder.rawdata):
        builder.close()
    nodes = builder.nodes
    _unmark_wrappers(nodes)
    for node in nodes[1:]:
        node.is_furniture |= nodes[node.parent].is_furniture
    for index in reversed(range(len(nodes))):
        node = nodes[index]
        node.end = max(node.end, index + 1)
        if node.is_furniture:
            node.link_chars = node.chars
        if index:
            parent = nodes[node.parent]
            parent.end = max(parent.end, node.end)
            parent.chars += node.chars
            parent.tags += node.tags
            parent.link_chars += node.link_chars
            parent.link_tags += node.link_tags
    return nodes
