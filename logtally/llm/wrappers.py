"""Main-text extraction by wrapper induction over the pages of each host.

A host's most common outline is its reference tree, and every page is aligned to it using simple
tree matching. Spark then counts how often each text occurs in each slot across all pages. Text
that is constant in its slot is classified as template, and variable text as content. The article
is the subtree where content is concentrated; variable menus, ads and comments fall outside it.

Pages are never grouped into a single task. Induction shuffles only outlines, hashes and counts.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import arrow_type, batch_by_size, rows
from logtally.llm.corpus import text_or_empty
from logtally.llm.page_tree import TEXT_LABEL, Node, PageTree, align_to_reference
from logtally.llm.urls import extract_host
from logtally.operators.lookup import lookup_join
from logtally.operators.sizing import materialize
from logtally.sources.files import scratch_folder

_SKELETON_SCHEMA = (
    "host string, outline struct<labels:array<string>,parents:array<int>>, "
    "places array<int>, text_hashes array<bigint>, sizes array<int>"
)
_SLOT_VALUE_SCHEMA = (
    "host string, n_pages bigint, anchor int, filling bigint, chars int"
)
_EXTRACTED_SCHEMA = "page_id bigint, url string, text string, n_template_blocks int"
_BATCH_ROWS = 20_000
_BATCH_CHARS = 4 << 20

# Tags that hold an article's body text, and tags that only lay out other blocks.
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# A container with at least this share of the content is, or contains, the article.
_MIN_DOMINANT_SHARE = 0.6
_LINK_DENSITY_THRESHOLD = 0.7
# Articles can share lines by chance, so body text only counts as template if it appears on
# nearly all pages and on a minimum number of them.
_FIRM_SHARE, _FIRM_PAGES = 0.9, 3


def induce_wrappers(pages: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Learn and materialize a ``wrapper`` for each ``host`` with at least two distinct pages.

    A wrapper holds the host's ``n_pages``, its ``reference`` outline, the ``constants`` (texts
    found in the same slot on at least two pages and at least `min_share` of all pages), and the
    mean size of the ``varying`` text per slot. Its size therefore does not grow with the page
    count. Duplicate pages count once, and pages without a host or without text are ignored.
    """
    with scratch_folder(pages.sparkSession, "wrappers") as scratch:
        skeletons = materialize(
            _extract_skeletons(pages).distinct(), f"{scratch}/skeletons"
        )
        references = materialize(
            _select_reference_outlines(skeletons), f"{scratch}/references"
        )
        joined = lookup_join(
            skeletons, references, ["host"], "inner", identity=["text_hashes"]
        )
        value_counts = (
            _align_to_reference(joined)
            .groupBy("host", "n_pages", "anchor", "filling")
            .agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
        )
        is_constant = (F.col("n") >= 2) & (F.col("n") >= min_share * F.col("n_pages"))
        slot_stats = value_counts.groupBy("host", "n_pages", "anchor").agg(
            F.collect_list(F.when(is_constant, F.struct("filling", "n"))).alias(
                "constants"
            ),
            F.sum(F.when(is_constant, 0).otherwise(F.col("chars"))).alias("chars"),
        )
        mean_size = F.struct("anchor", F.col("chars") / F.col("n_pages"))
        host_stats = slot_stats.groupBy("host").agg(
            F.map_from_entries(F.flatten(F.collect_list("constants"))).alias(
                "constants"
            ),
            F.map_from_entries(F.collect_list(mean_size)).alias("varying"),
        )
        wrapper = F.struct("n_pages", "reference", "constants", "varying").alias(
            "wrapper"
        )
        return materialize(references.join(host_stats, "host").select("host", wrapper))


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_template_blocks`` for each page.

    The text has one line per block, with character references decoded and whitespace collapsed.
    It is empty if the page is null or has no article. For hosts without a wrapper no constants
    are known, so all text on the page is treated as variable.
    """
    row_type = arrow_type(_EXTRACTED_SCHEMA)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extracted = (
            (page_id, url, *_apply_wrapper(PageTree(html), wrapper))
            for page_id, url, html, wrapper in rows(batches)
        )
        for batch in batch_by_size(
            extracted, lambda row: len(row[2]) + 200, _BATCH_CHARS
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    joined = lookup_join(
        _normalize_pages(pages), wrappers, ["host"], identity=["page_id", "url"]
    )
    return joined.select("page_id", "url", "html", "wrapper").mapInArrow(
        extract_batches, _EXTRACTED_SCHEMA
    )


def _normalize_pages(pages: DataFrame) -> DataFrame:
    url = F.make_valid_utf8(F.col("url").cast("string"))
    return pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        extract_host(url).alias("host"),
        F.make_valid_utf8(text_or_empty("html")).alias("html"),
    )


def _extract_skeletons(pages: DataFrame) -> DataFrame:
    """Extract each page's outline, plus the outline position, text hash and size of each block."""
    row_type = arrow_type(_SKELETON_SCHEMA)

    def build_skeleton(host: str, html: str) -> tuple:
        page = PageTree(html)
        positions = [block.place for block in page.blocks]
        sizes = [len(block.text) - block.link_chars for block in page.blocks]
        return host, page.outline, positions, list(map(_text_hash, page.blocks)), sizes

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skeletons = (build_skeleton(*row) for row in rows(batches))
        for batch in batch_by_size(skeletons, lambda row: len(row[2]), _BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    pages_with_host = (
        _normalize_pages(pages).filter(F.col("host") != "").select("host", "html")
    )
    return pages_with_host.mapInArrow(extract_batches, _SKELETON_SCHEMA).filter(
        F.size("places") > 0
    )


def _select_reference_outlines(skeletons: DataFrame) -> DataFrame:
    most_common_outline = F.max_by("outline", F.struct("count", F.xxhash64("outline")))
    return (
        skeletons.groupBy("host", "outline")
        .count()
        .groupBy("host")
        .agg(most_common_outline.alias("reference"), F.sum("count").alias("n_pages"))
        .filter("n_pages > 1")
    )


def _align_to_reference(skeletons: DataFrame) -> DataFrame:
    """Align each page to its reference outline and emit one row per page and slot value.

    ``filling`` hashes the slot and its text; ``anchor`` is the slot's position in the reference.
    """
    row_type = arrow_type(_SLOT_VALUE_SCHEMA)

    def get_slot_values(
        host, n_pages, reference, outline, positions, text_hashes, sizes
    ) -> set[tuple]:
        slots = align_to_reference(outline, reference)
        return {
            (
                host,
                n_pages,
                slots[position][0],
                _slot_value_hash(slots[position], text_hash),
                size,
            )
            for position, text_hash, size in zip(positions, text_hashes, sizes)
        }

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_values = (
            value for row in rows(batches) for value in get_slot_values(*row)
        )
        for batch in batch_by_size(slot_values, lambda _: 1, _BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    columns = (
        "host",
        "n_pages",
        "reference",
        "outline",
        "places",
        "text_hashes",
        "sizes",
    )
    return skeletons.select(*columns).mapInArrow(align_batches, _SLOT_VALUE_SCHEMA)


def _text_hash(block: Node) -> int:
    return xxhash.xxh3_64_intdigest(block.text.encode()) >> 1


def _slot_value_hash(slot: tuple[int, int], text_hash: int) -> int:
    return xxhash.xxh3_64_intdigest(b"%d %d" % slot, text_hash) >> 1


def _apply_wrapper(page: PageTree, wrapper: dict | None) -> tuple[str, int]:
    """Return the page's article text and the number of template blocks removed."""
    wrapper = wrapper or {
        "n_pages": 1,
        "reference": page.outline,
        "constants": [],
        "varying": [],
    }
    slots = align_to_reference(page.outline, wrapper["reference"])
    constants = dict(wrapper["constants"])
    mean_sizes = dict(wrapper["varying"])
    page_counts = {}
    scores = Counter()
    slot_sizes = Counter()
    for block in page.blocks:
        page_counts[block] = constants.get(
            _slot_value_hash(slots[block.place], _text_hash(block)), 0
        )
        if not page_counts[block]:
            scores[block] = len(block.text) - block.link_chars
            slot_sizes[slots[block.place][0]] += scores[block]
    # Score each slot by its size on this page plus its mean size, so short articles are found too.
    for block in +scores:
        anchor = slots[block.place][0]
        scores[block] *= 1 + mean_sizes.get(anchor, 0) / slot_sizes[anchor]
    for node in reversed(page.nodes[1:]):
        scores[node.parent] += scores[node]

    article = _find_article(page, scores)
    blocks = _find_preceding_title(page, article, scores) + list(
        _iter_blocks_outside_link_lists(article)
    )
    retained = _drop_template_blocks(blocks, page_counts, wrapper["n_pages"])
    n_template = sum(map(bool, page_counts.values())) - sum(
        bool(page_counts[block]) for block in retained
    )
    return "\n".join(block.text for block in retained), n_template


def _find_article(page: PageTree, scores: Counter) -> Node:
    """Descend by content score to the article, starting at ``<main>`` or ``<article>`` if any."""
    node = page.root
    for tag in ("main", "article"):
        candidates = [
            element
            for element in node.walk()
            if element.tag == tag
            and (_has_title(element) or 3 * scores[element] >= scores[node])
        ]
        node = max(
            candidates,
            key=lambda element: (_has_title(element), scores[element]),
            default=node,
        )
    while node.tag != "article" and (
        container := _find_article_container(node, scores)
    ):
        node = container
    return node


def _find_article_container(node: Node, scores: Counter) -> Node | None:
    """Return the child that contains the entire article, or None if there is none."""
    content_children = [child for child in node.children if scores[child]]
    containers = [
        child
        for child in content_children
        if child.tag in _CONTAINER_TAGS and len(child.blocks()) > 1
    ]
    has_direct_prose = any(
        child.tag in _PROSE_TAGS - _CONTAINER_TAGS - {"h1"}
        for child in content_children
    )
    titled = [
        container for container in containers if _is_titled_text(container, scores)
    ]
    if len(titled) == 1 and not _is_lead_only(titled[0], containers, scores):
        best = titled[0]
        min_share = _MIN_DOMINANT_SHARE if has_direct_prose else 0
    elif containers and not has_direct_prose:
        best = max(containers, key=scores.get)
        min_share = _MIN_DOMINANT_SHARE
    else:
        return None
    is_complete = scores[best] >= min_share * scores[node] and not _has_similar_sibling(
        best, scores
    )
    return best if is_complete else None


def _is_lead_only(titled: Node, containers: list[Node], scores: Counter) -> bool:
    """Check whether a later container has paragraph text that outscores `titled`.

    User comments are not counted, because each is nested in its own container.
    """
    return any(
        sum(scores[child] for child in container.children if child.tag == "p")
        > scores[titled]
        for container in containers[containers.index(titled) + 1 :]
    )


def _has_title(node: Node) -> bool:
    return any(descendant.tag == "h1" for descendant in node.walk())


def _is_titled_text(node: Node, scores: Counter) -> bool:
    return {"h1", "p"} <= {
        descendant.tag for descendant in node.walk() if scores[descendant]
    }


def _has_similar_sibling(node: Node, scores: Counter) -> bool:
    """Check whether a node is one of several same-label sibling sections that belong together."""
    if node.tag != "section" and (node.label == node.tag or _has_title(node)):
        return False
    similar = [
        sibling for sibling in node.parent.children if sibling.label == node.label
    ]
    return sum(scores[sibling] > 0 for sibling in similar) > 1


def _find_preceding_title(page: PageTree, article: Node, scores: Counter) -> list[Node]:
    """Return the blocks of the last non-template ``<h1>`` before an article that has no title."""
    if _has_title(article):
        return []
    preceding = page.nodes[: page.nodes.index(article)]
    titles = [node for node in preceding if node.tag == "h1" and scores[node]]
    return titles[-1].blocks() if titles else []


def _iter_blocks_outside_link_lists(node: Node) -> Iterator[Node]:
    for child in node.children:
        if child.tag == TEXT_LABEL:
            yield child
        elif child.tag in _PROSE_TAGS or not _is_link_list(child):
            yield from _iter_blocks_outside_link_lists(child)


def _is_link_list(node: Node) -> bool:
    blocks = node.blocks()
    link_density = sum(b.link_chars for b in blocks) / max(
        sum(len(b.text) for b in blocks), 1
    )
    return link_density >= _LINK_DENSITY_THRESHOLD and not _has_title(node)


def _drop_template_blocks(
    blocks: list[Node], page_counts: dict[Node, int], n_pages: int
) -> list[Node]:
    """Drop an article's template blocks, using a higher frequency threshold for body text."""
    variable_positions = {block.place for block in blocks if not page_counts[block]}
    prose_blocks = [
        block
        for block in blocks
        if block.place in variable_positions
        or block.parent.label in _PROSE_TAGS
        or block.parent.tag == "h1"
    ]
    template_threshold = max(_FIRM_PAGES, _FIRM_SHARE * n_pages)
    content_blocks = [
        block for block in prose_blocks if page_counts[block] < template_threshold
    ]
    # If most body text is constant, the pages are near-duplicates of one article, so keep it all.
    return (
        content_blocks if 2 * len(content_blocks) >= len(prose_blocks) else prose_blocks
    )
