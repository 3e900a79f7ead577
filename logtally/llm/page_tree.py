"""Block-level DOM trees for web pages, and their alignment by simple tree matching."""

import re
from collections.abc import Iterator, Sequence
from typing import TypedDict

import xxhash

from logtally.llm.markup import (
    BLOCK_TAGS,
    INVISIBLE_TAGS,
    Element,
    collapse_whitespace,
    iter_elements,
    parse_html,
)

TEXT_LABEL = "#text"

# Boilerplate markers: tags, ARIA roles, and keywords in class names and ids.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = frozenset("button label select textarea".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright footer header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# Class and id prefixes that describe an element's state or topic rather than its role.
_QUALIFIERS = frozenset("category has is no tag with without".split())
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_ARTICLE_TAGS = frozenset("article h1 main".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class FlatTree(TypedDict):
    """A tree as lists of labels and parent indices. Parents precede children; 0 is the root."""

    labels: list[str]
    parents: list[int]


class Node:
    """A block element, or a text node between block boundaries."""

    __slots__ = (
        "tag",
        "label",
        "parent",
        "children",
        "text",
        "link_chars",
        "shape",
        "place",
    )

    def __init__(
        self, tag: str, label: str, parent: "Node | None", text="", link_chars=0
    ):
        self.tag = tag
        self.label = label
        self.parent = parent
        self.children = []
        self.text, self.link_chars = text, link_chars

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def blocks(self) -> list["Node"]:
        """Return the text nodes in this subtree in document order."""
        return [node for node in self.walk() if node.text]


class PageTree:
    """A page's block tree and its `outline`, which merges structurally identical siblings.

    Each node's `place` is its index in the outline. An article has the same outline regardless of
    its paragraph count. Elements marked as boilerplate (menus, ads, comments, etc.) are kept for
    alignment, but their text is removed.
    """

    def __init__(self, html: str | None):
        self.root = Node("body", "body", None)
        boilerplate = []
        _populate_node(self.root, parse_html(html or ""), boilerplate, False, False)
        n_chars = _count_non_link_chars(self.root) if boilerplate else 0
        for node in [node for node in boilerplate if not _wraps_article(node, n_chars)]:
            node.children = []
        self.nodes = list(self.root.walk())
        self.blocks = [node for node in self.nodes if node.text]

        shape_ids, outline_ids = {}, {}
        for node in reversed(self.nodes):
            child_shapes = dict.fromkeys(child.shape for child in node.children)
            node.shape = shape_ids.setdefault(
                (node.label, *child_shapes), len(shape_ids)
            )
        for node in self.nodes:
            parent_id = node.parent.place if node.parent else -1
            node.place = outline_ids.setdefault(
                (parent_id, node.label, node.shape), len(outline_ids)
            )
        self.outline = FlatTree(
            labels=[label for _, label, _ in outline_ids],
            parents=[parent_id for parent_id, _, _ in outline_ids],
        )


def align_to_reference(outline: FlatTree, reference: FlatTree) -> list[tuple[int, int]]:
    """Map each outline node to a slot in `reference`, given as ``(reference node, path hash)``.

    A matched node gets its match and 0. An unmatched node gets the match of its nearest matched
    ancestor and a hash of the label path from that ancestor.
    """
    matches = dict(match_trees(outline, reference))
    slots = []
    for node_id, (label, parent_id) in enumerate(
        zip(outline["labels"], outline["parents"])
    ):
        if node_id in matches:
            slots.append((matches[node_id], 0))
        else:
            anchor, path_hash = slots[parent_id]
            slots.append((anchor, xxhash.xxh3_64_intdigest(label.encode(), path_hash)))
    return slots


def match_trees(tree: FlatTree, other_tree: FlatTree) -> list[tuple[int, int]]:
    """Return a maximum matching of same-label nodes that preserves parents and sibling order.

    Implements simple tree matching (Yang, "Identifying Syntactic Differences Between Two Programs",
    1991).
    """
    labels = tree["labels"]
    other_labels = other_tree["labels"]
    if tree == other_tree:
        return [(node, node) for node in range(len(labels))]
    children = _build_child_lists(tree["parents"])
    other_children = _build_child_lists(other_tree["parents"])

    def match_subtrees(node: int, other: int) -> list[tuple[int, int]]:
        # Each DP cell holds the match count and the matched pairs, as a linked list of lists.
        row = [(0, None)] * (len(other_children[other]) + 1)
        for child in children[node]:
            prev_row, row = row, [(0, None)]
            for column, other_child in enumerate(other_children[other]):
                cell = max(
                    prev_row[column + 1], row[column], key=lambda entry: entry[0]
                )
                if labels[child] == other_labels[other_child]:
                    child_pairs, (prev_count, prev_chain) = (
                        match_subtrees(child, other_child),
                        prev_row[column],
                    )
                    if prev_count + len(child_pairs) > cell[0]:
                        cell = (
                            prev_count + len(child_pairs),
                            (child_pairs, prev_chain),
                        )
                row.append(cell)
        pairs, chain = [(node, other)], row[-1][1]
        while chain:
            child_pairs, chain = chain
            pairs += child_pairs
        return pairs

    return match_subtrees(0, 0) if labels[0] == other_labels[0] else []


def _build_child_lists(parents: Sequence[int]) -> list[list[int]]:
    children = [[] for _ in parents]
    for node in range(1, len(parents)):
        children[parents[node]].append(node)
    return children


def _populate_node(
    node: Node, element: Element, boilerplate: list, in_link: bool, in_article: bool
) -> None:
    """Build a node's children from `element`, recording boilerplate that may wrap the article."""
    text_parts, link_parts = [], []

    def flush_text() -> None:
        if text := collapse_whitespace(text_parts):
            link_chars = (
                min(len(collapse_whitespace(link_parts)), len(text))
                if link_parts
                else 0
            )
            node.children.append(Node(TEXT_LABEL, TEXT_LABEL, node, text, link_chars))
        text_parts.clear()
        link_parts.clear()

    def visit(parent: Element, in_link: bool) -> None:
        for child in parent.children:
            if isinstance(child, str):
                text_parts.append(child)
                if in_link:
                    link_parts.append(child)
                continue
            tag, attributes = child.tag, child.attributes()
            if (
                tag in INVISIBLE_TAGS
                or tag in _CONTROL_TAGS
                or (attributes and _is_hidden(attributes))
            ):
                continue
            if tag not in BLOCK_TAGS:
                visit(child, in_link or (tag == "a" and "href" in attributes))
                continue
            if text_parts:
                flush_text()
            if attributes.get("role") in ("article", "main"):
                tag = attributes["role"]
            block = Node(tag, _element_label(tag, attributes), node)
            is_boilerplate = _is_boilerplate(tag, attributes, in_article)
            if not is_boilerplate or any(
                descendant.tag in _ARTICLE_TAGS for descendant in iter_elements(child)
            ):
                _populate_node(
                    block,
                    child,
                    boilerplate,
                    in_link,
                    in_article or tag in ("article", "main"),
                )
                if is_boilerplate:
                    boilerplate.append(block)
            if is_boilerplate or block.children:
                node.children.append(block)

    visit(element, in_link)
    if text_parts:
        flush_text()


def _element_label(tag: str, attributes: dict[str, str]) -> str:
    """Build a label from the tag and its first class or id, stripping page-specific numbers."""
    names = (attributes.get("class") or attributes.get("id") or "").split()
    return f"{tag}.{_SERIAL_NUMBER_PATTERN.sub('', names[0])}" if names else tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if not attributes and tag not in _BOILERPLATE_TAGS:
        return False
    markers = {tag} & _BOILERPLATE_TAGS | {attributes.get("role")} & _BOILERPLATE_ROLES
    # Ignore heading ids, which are usually generated from the heading text.
    element_id = "" if tag[1:].isdigit() else attributes.get("id", "")
    for name in f"{attributes.get('class', '')} {element_id}".split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if words and words[0] not in _QUALIFIERS:
            markers |= _BOILERPLATE_WORDS.intersection(words)
            in_article = in_article or not _ARTICLE_WORDS.isdisjoint(words)
    return bool(markers - {"header"} if in_article else markers)


def _wraps_article(node: Node, page_chars: int) -> bool:
    """Return whether a boilerplate element contains the article, as a wrapper or unclosed tag."""
    tags = {descendant.tag for descendant in node.walk()}
    if "main" in tags or ("article" in tags and ("h1" in tags or node.tag == "form")):
        return True
    has_title_and_body = {"h1", "p"} <= tags and "header" not in node.label
    return has_title_and_body and 2 * _count_non_link_chars(node) > page_chars


def _count_non_link_chars(node: Node) -> int:
    return sum(len(block.text) - block.link_chars for block in node.walk())
