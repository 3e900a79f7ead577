"""A lenient parser for real-world HTML that builds an element tree in linear time on executors."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

# HTML tags grouped by how they are rendered and parsed.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "option p pre section summary table tbody td tfoot th thead tr ul".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNWRAPPED_TAGS = frozenset(
    "b big body em font head html i s small strong sub sup tt u".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_MAX_DEPTH = 150

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    r"([^<]++)"
    rf"|<((?i:script|style|textarea|title))(?=[\s/>])({_ATTRIBUTE_LIST_PATTERN})(?<!/)>"
    r"(.*?)(?:</(?i:\2)\b[^>]*+>?|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|<!(?=--).*?(?:-->|\Z)|<[!?/][^>]*+>?"
    r"|(<)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element whose children are elements and entity-decoded strings."""

    __slots__ = ("tag", "source", "children")

    def __init__(self, tag: str, source: str = ""):
        self.tag = tag
        self.source = source
        self.children = []

    def attributes(self) -> dict[str, str]:
        """Return decoded attributes by lowercase name, keeping the first of any duplicates."""
        matches = (
            reversed(_ATTRIBUTE_PATTERN.findall(self.source)) if self.source else ()
        )
        return {
            name.lower(): _decode_entities("".join(value)) for name, *value in matches
        }


def parse_html(html: str) -> Element:
    """Parse HTML into a tree, tolerating malformed markup. Unclosed elements end with their parent.

    Formatting-only tags are unwrapped. As in browsers, nesting is capped at a fixed depth; deeper
    text is preserved, with empty elements in place of its tags.
    """
    root = Element("body")
    stack, open_counts = [root], defaultdict(int)

    def close_element(tags, scope_tags=()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                if depth > _MAX_DEPTH:
                    stack[_MAX_DEPTH].children.append(Element(stack[depth].tag))
                while len(stack) > depth:
                    open_counts[stack.pop().tag] -= 1
                return
            if scope_tags and (
                stack[depth].tag in scope_tags or len(stack) - depth > _MAX_DEPTH
            ):
                return

    for token in _TOKEN_PATTERN.finditer(html.removeprefix("\ufeff")):
        text, raw_tag, raw_attrs, raw_text, end_slash, tag, attrs, literal_lt = (
            token.groups()
        )
        current = stack[-1]
        if text or literal_lt:
            current.children.append(_decode_entities(text or literal_lt))
        elif raw_tag:
            current.children.append(element := Element(raw_tag.lower(), raw_attrs))
            element.children.append(_decode_entities(raw_text))
        elif not tag or (tag := tag.lower()) in _UNWRAPPED_TAGS:
            continue
        elif end_slash:
            if tag == current.tag and len(stack) <= _MAX_DEPTH:
                open_counts[stack.pop().tag] -= 1
            elif open_counts[tag]:
                close_element((tag,))
            elif tag in _HEADING_TAGS:
                close_element(_HEADING_TAGS, BLOCK_TAGS)
            elif tag in ("br", "p"):
                current.children.append(Element(tag))
        else:
            if open_counts["p"] and tag in BLOCK_TAGS and tag not in ("br", "option"):
                close_element(("p",), INVISIBLE_TAGS)
            if tag in _IMPLIED_END_TAGS:
                close_element(*_IMPLIED_END_TAGS[tag])
            stack[-1].children.append(element := Element(tag, attrs))
            if tag not in _VOID_TAGS and not (attrs.endswith("/") and tag != "a"):
                if len(stack) > _MAX_DEPTH:
                    element = Element(tag)
                    element.children = stack[-1].children
                stack.append(element)
                open_counts[tag] += 1
    return root


def iter_elements(root: Element) -> Iterator[Element]:
    """Yield `root` and its descendant elements in document order."""
    stack = [root]
    while stack:
        yield (element := stack.pop())
        stack += [
            child for child in reversed(element.children) if not isinstance(child, str)
        ]


def extract_visible_text(root: Element) -> str:
    """Return the visible text, one line per block, with whitespace collapsed."""
    lines = [[]]

    def visit(element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                lines[-1].append(child)
            elif child.tag in BLOCK_TAGS:
                lines.append([])
                visit(child)
                lines.append([])
            elif child.tag not in INVISIBLE_TAGS:
                visit(child)

    visit(root)
    return "\n".join(
        filter(None, (collapse_whitespace(parts) for parts in lines if parts))
    )


def collapse_whitespace(parts: list[str]) -> str:
    """Concatenate a block's text fragments, trim, and collapse whitespace to single spaces."""
    text = "".join(parts)
    # Fast path: most blocks need no collapsing, and ASCII space is the only printable whitespace.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _decode_entities(text: str) -> str:
    # Overlong numeric references can exceed Python's int digit limit, and are invalid anyway.
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text)) if "&" in text else text
    )
