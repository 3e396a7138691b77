"""Extract the main text of web pages by scoring each page's DOM tree.

Boilerplate identified by the markup is removed first. Each remaining paragraph is scored on its
length and comma count. Scores are propagated to ancestors and discounted by link density. The
highest-scoring container is kept, along with any siblings that also look like content.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from shopsignal.llm.batches import map_texts
from shopsignal.llm.page_tree import CONTAINER_TAGS, PARAGRAPH_TAGS, Element, PageTree

# Tags, ARIA roles and class/id keywords used to distinguish boilerplate from content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent "
    "cookie cookies copyright foot footer masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
COMMAS = ",،、，"

# Fraction of a paragraph's score added to its parent, its grandparent and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT, MOST_LENGTH_POINTS = 100, 3
CONTENT_BONUS = 25
# Minimum points for a sibling, as an absolute value and as a fraction of the best container's.
SIBLING_POINTS, SIBLING_SHARE = 10, 0.2
PROSE_LINK_DENSITY = 1 / 3
MENU_LINK_DENSITY = 2 / 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with the extracted `text`, overwriting any existing `text` column.

    The text contains the article's blocks in document order, one per line, with character
    references decoded and whitespace collapsed. It is empty if the page is null or has no article.
    Each row is processed independently and in full, in linear time regardless of nesting depth.
    """

    def extract_batch(batch: pa.Array) -> dict:
        return {"text": pa.array(map(main_text, batch.to_pylist()), pa.string())}

    return pages.withColumn(
        "text", map_texts("html", extract_batch, "text: string")["text"]
    ).drop("html")


@dataclass(eq=False, slots=True)
class Node:
    """Flags and scoring statistics for an element. Counts and `points` include its descendants."""

    element: Element
    parent: "Node | None"
    names: frozenset[str]
    article: "Node | None" = None
    in_link: bool = False
    in_code: bool = False
    clutter: bool = False
    has_landmark: bool = False
    kept: bool = False
    prose_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    points: float = 0.0
    score: float = 0.0

    @property
    def link_density(self) -> float:
        """The fraction of characters that are inside links."""
        return self.link_chars / max(self.chars, 1)

    @property
    def is_content(self) -> bool:
        """Whether the element's tag, class, id or role marks it as content."""
        return self.element.tag in ("article", "main") or not self.names.isdisjoint(
            CONTENT_WORDS
        )

    @property
    def standing(self) -> float:
        """The container's ranking score, including the content bonus and link density penalty."""
        return (self.score + CONTENT_BONUS * self.is_content) * (1 - self.link_density)


def main_text(page: str) -> str:
    """Extract the main text from a single HTML page."""
    tree = PageTree(page)
    nodes_by_element = _annotate_tree(tree)
    nodes = list(nodes_by_element.values())
    _mark_boilerplate_by_name(nodes)
    paragraphs = _score_paragraphs(tree, nodes_by_element)
    if not paragraphs:
        return ""

    best = max((node for node in nodes if node.score), key=lambda node: node.standing)
    best = container = best.article or best
    while container.parent and container.parent.chars == container.chars:
        container = container.parent
    for node in nodes:
        if node.parent is container.parent:
            node.kept = node is container or _is_content_sibling(
                node, container, best.article is not None
            )
        else:
            node.kept = node.parent is not None and node.parent.kept
        node.kept = node.kept and not _is_menu(node)
    return "\n".join(text for node, text in paragraphs if node.kept)


def _annotate_tree(tree: PageTree) -> dict[Element, Node]:
    """Build a node per element with inherited context, flagging boilerplate tags and attributes."""
    root = tree.elements[0]
    nodes = {root: Node(root, None, frozenset())}
    for element in tree.elements[1:]:
        tag, attrs, parent = element.tag, element.attributes, nodes[element.parent]
        raw_names = (
            " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            if attrs
            else ""
        )
        node = nodes[element] = Node(element, parent, _split_name_words(raw_names))
        node.article = node if tag == "article" else parent.article
        node.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        node.in_code = parent.in_code or tag in ("pre", "code")
        node.clutter = (
            parent.clutter
            or tag in BOILERPLATE_TAGS
            or _has_boilerplate_attributes(attrs)
        )
    for block in tree.blocks:
        for element, text in block.runs:
            if not ((node := nodes[element]).clutter or node.in_link):
                node.prose_chars += len(text.strip())
    return nodes


def _split_name_words(raw_names: str) -> frozenset[str]:
    return frozenset(map(str.lower, NAME_WORD_PATTERN.findall(raw_names)))


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


def _mark_boilerplate_by_name(nodes: list[Node]) -> None:
    """Flag forms, page headers and elements with boilerplate names, unless they wrap the article.

    Layout wrappers are often named after other things they contain, such as `has-sidebar`. An
    article wrapper contains a content landmark and most of the prose, excluding user comments.
    """
    for node in reversed(nodes[1:]):
        if not node.clutter and node.names.isdisjoint(COMMENT_WORDS):
            node.has_landmark |= node.element.tag in ("article", "main", "h1")
            node.parent.has_landmark |= node.has_landmark
            node.parent.prose_chars += node.prose_chars
    for node in nodes[1:]:
        tag = node.element.tag
        is_page_header = (
            tag == "header" or "header" in node.names
        ) and not node.article
        is_likely_boilerplate = (
            tag == "form"
            or is_page_header
            or not node.names.isdisjoint(BOILERPLATE_WORDS)
        )
        wraps_article = (
            node.has_landmark and 2 * node.prose_chars > nodes[0].prose_chars
        )
        is_exempt = node.in_code or (wraps_article and tag != "header")
        node.clutter |= node.parent.clutter or (is_likely_boilerplate and not is_exempt)


def _score_paragraphs(
    tree: PageTree, nodes: dict[Element, Node]
) -> list[tuple[Node, str]]:
    """Propagate scores up the tree and return (node, text) for each non-boilerplate text block."""
    paragraphs = []
    for block in tree.blocks:
        runs = [
            (nodes[element], run)
            for element, run in block.runs
            if not nodes[element].clutter
        ]
        text = " ".join("".join(run for _, run in runs).split())
        if not text:
            continue
        node = nodes[block.element]
        link_lengths = [
            len(run.strip())
            for run_node, run in runs
            if run_node.in_link and not run.isspace()
        ]
        node.chars += len(text)
        node.link_chars += min(sum(link_lengths), len(text))
        node.links += len(link_lengths)
        node.points += (points := _score_text(text))
        ancestor = node.parent if block.element.tag in PARAGRAPH_TAGS else node
        for weight in ANCESTOR_WEIGHTS:
            if ancestor:
                ancestor.score += weight * points
                ancestor = ancestor.parent
        paragraphs.append((node, text))

    for node in reversed(nodes.values()):
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.links += node.links
            parent.points += node.points
    return paragraphs


def _score_text(text: str) -> float:
    length_points = min(len(text) / CHARS_PER_POINT, MOST_LENGTH_POINTS)
    return min(len(text) / FULL_PARAGRAPH_CHARS, 1) * (
        1 + sum(map(text.count, COMMAS)) + length_points
    )


def _is_content_sibling(sibling: Node, best: Node, best_is_article: bool) -> bool:
    """Return whether a sibling is part of the main content.

    A sibling of an `<article>` must be marked as content and also meet the score threshold.
    """
    points = sibling.points * (1 - sibling.link_density)
    if best_is_article:
        return sibling.is_content and points >= max(
            SIBLING_POINTS, SIBLING_SHARE * best.points
        )
    if sibling.link_density > PROSE_LINK_DENSITY:
        return False
    tag = sibling.element.tag
    has_same_markup = tag == best.element.tag and sibling.names == best.names
    return (
        tag in PARAGRAPH_TAGS
        or tag in ("blockquote", "ol", "ul")
        or (has_same_markup and (bool(best.names) or tag == "section"))
        or points >= max(SIBLING_POINTS, SIBLING_SHARE * best.points)
    )


def _is_menu(node: Node) -> bool:
    is_link_container = (
        node.element.tag in CONTAINER_TAGS
        and node.article is not node
        and node.links > 1
    )
    return is_link_container and node.link_density > MENU_LINK_DENSITY
