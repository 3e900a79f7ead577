import html
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm import queries
from logtally.llm.corpus import read_table
from logtally.llm.markup import parse_html, extract_visible_text
from logtally.llm.page_tree import FlatTree, PageTree, match_trees
from logtally.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.corpora import sort_rows, generate_text, table, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def collect_main_text(spark, rows):
    pages = with_clashing_columns(table(spark, PAGES_SCHEMA, rows))
    return sort_rows(
        extract_main_text(pages, induce_wrappers(pages))["page_id", "text"].collect()
    )


def make_non_semantic_page(rng, title, paragraphs):
    """Build an HTML page without semantic layout tags or descriptive class names."""
    promo_banner = (
        "<div class=k0><p>Today only: half price</p></div>"
        if rng.random() < 0.3
        else ""
    )
    return f"""{promo_banner}<div class=k1><div>Things</div><div>{"We write it all. " * 40}</div></div>
        <div class=k2><div class=k3><h1>{title}</h1><div class=k4>
          {"".join(f"<p>{paragraph}" for paragraph in paragraphs)}
          <p>All rights reserved.</p><div class=k5>Tell your friends</div></div></div>
        <div class=k6><p>{generate_text(rng, 6)}</p><a href=/a>{generate_text(rng, 9)}</a></div></div>"""


def test_constant_nodes_are_template_and_varying_slots_are_content(either_spark):
    rng = random.Random(1)
    articles = [
        [generate_text(rng, 4), *(generate_text(rng, 30) for _ in range(n % 5 + 1))]
        for n in range(60)
    ]
    articles += [["Short", "Two words"], articles[0], ["Shares a line", articles[1][1]]]
    rows = [
        (
            n,
            f"https://things.example/{n}",
            make_non_semantic_page(rng, title, paragraphs),
        )
        for n, (title, *paragraphs) in enumerate(articles)
    ]
    rows.append((99, "https://alone.example/", rows[0][2]))
    text_by_page_id = dict(collect_main_text(either_spark, rows))
    assert "All rights reserved." in text_by_page_id.pop(99)
    assert text_by_page_id == {
        n: "\n".join(article) for n, article in enumerate(articles)
    }


def test_duplicates_and_near_duplicates_are_not_classified_as_template(spark):
    def make_page(*lines):
        return "<article>" + "".join(f"<p>{line}</p>" for line in lines) + "</article>"

    rows = [(n, "http://copies.example/", make_page("one", "two")) for n in range(5)]
    rows += [
        (n, "http://near.example/", make_page("one", "two", f"edit {n}"))
        for n in range(5, 10)
    ]
    assert collect_main_text(spark, rows) == [
        (n, "one\ntwo" + (f"\nedit {n}" if n >= 5 else "")) for n in range(10)
    ]


ARTICLE_HTML = "<h1>Title</h1><p>First  <em>para</em>graph,\n<a href=x>linked</a>.</p><p>Second one.</p>"
ARTICLE_TEXT = "Title\nFirst paragraph, linked.\nSecond one."
COMMENT_TEXT = (
    "A made-up reader has a great deal more to say than the article itself. " * 5
)
SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("plain &lt;text&gt; &#x1F600;&amp 1 < 2", "plain <text> 😀& 1 < 2"),
    ("<nav>Home</nav><footer>Imprint</footer>", ""),
    (
        f"<title>T</title><script>x='</p>'</script><style>p{{}}</style><!-- <p>no -->{ARTICLE_HTML}",
        ARTICLE_TEXT,
    ),
    (
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><aside>{COMMENT_TEXT}</aside>",
        ARTICLE_TEXT,
    ),
    (
        f"<article>{ARTICLE_HTML}<div id=comments><article><p>{COMMENT_TEXT}</article></div></article>",
        ARTICLE_TEXT,
    ),
    (
        f"<div class=cookieBanner>{COMMENT_TEXT}</div><div class='post has-sidebar'>{ARTICLE_HTML}",
        ARTICLE_TEXT,
    ),
    (
        f"<form><div>{ARTICLE_HTML}<form><label>Mail<input></label>Join</form></div></form>",
        ARTICLE_TEXT,
    ),
    (
        f"<nav><a href=/>Home</a><article>{ARTICLE_HTML}<p hidden>no</p></article>",
        ARTICLE_TEXT,
    ),
    (
        f"<article>{ARTICLE_HTML}<ul><li><a href=1>More</a><li><a href=2>Links</a></ul></article>",
        ARTICLE_TEXT,
    ),
    (
        "<article><header><h1>T</h1></header><ul><li>a<li>b</ul>c<br>d</article>",
        "T\na\nb\nc\nd",
    ),
    ("<p title='a>b'>cut <a href=", "cut"),
    ("<div>" * 5000 + "deep" + "<p>down", "deep\ndown"),
    ("<p>many" * 20_000, "\n".join(["many"] * 20_000)),
]


def test_pages_without_wrapper_fall_back_to_markup_heuristics(spark):
    rows = [(n, None, page) for n, (page, _) in enumerate(SINGLE_PAGE_CASES)]
    expected = [(n, text) for n, (_, text) in enumerate(SINGLE_PAGE_CASES)]
    edge_case_rows = [rows[4], (None, "no scheme", ARTICLE_HTML)]
    assert collect_main_text(spark, rows + edge_case_rows) == sort_rows(
        [*expected, expected[4], (None, ARTICLE_TEXT)]
    )
    assert collect_main_text(spark, []) == []


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    left_tree = FlatTree(
        labels=["r", "div", "p", "ul", "b", "a"], parents=[-1, 0, 1, 1, 0, 0]
    )
    right_tree = FlatTree(
        labels=["r", "a", "div", "p", "div", "p", "ul", "b"],
        parents=[-1, 0, 0, 2, 0, 4, 4, 0],
    )
    assert sorted(match_trees(left_tree, right_tree)) == [
        (0, 0),
        (1, 4),
        (2, 5),
        (3, 6),
        (4, 7),
    ]


HTML_FRAGMENTS = "< > </ <p> </p> <li> <div <a <script> </script <!-- --> = ' \" &# &amp; x <h1> </h2> /"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), " "]), max_size=30).map("".join)
)
def test_malformed_html_parses_without_error(page):
    visible_text = extract_visible_text(parse_html(page))
    assert all(block.text in visible_text for block in PageTree(page).blocks)


def test_extracts_exact_article_text_from_sample_pages(spark, usual_archive):
    def extract_article_text(page):
        fragments = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )

    pages = read_table(spark, usual_archive, "pages").collect()
    result = queries.page_main_text(spark, usual_archive)
    assert sort_rows(result["page_id", "text", "n_chars"].collect()) == sort_rows(
        (
            page.page_id,
            extract_article_text(page.html),
            len(extract_article_text(page.html)),
        )
        for page in pages
    )
