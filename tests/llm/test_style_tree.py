"""Test article extraction and boilerplate removal, with and without semantic markup. All pages are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from stallbook.llm import jobs
from stallbook.llm.dom import parse_page
from stallbook.llm.style_tree import extract_main_text, build_site_style_tree
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_documents_df, replace_random_words, prose

SCHEMA = "page_id long, url string, html string"


def text_to_html(text):
    title, *lines = text.split("\n")
    return f"<h1>{title}</h1>" + "".join(f"<p>{line}</p>" for line in lines)


def extract_texts(spark, pages):
    rows = [(page_id, url, page) for page_id, (url, page) in enumerate(pages)]
    return [
        text
        for *_, text in collect_sorted_rows(
            extract_main_text(make_documents_df(spark, rows, SCHEMA))
        )
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>&lt;f&gt; &amp;amp;&nbsp;&#233;</P>",
            ["a bc d e", "<f> &amp; é"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p {}</style><!-- <p>c --><svg/>shown',
            ["shown"],
        ),
        (
            '<div title="a > b">one<div>two</div>three</div></div>1 < 2',
            ["one", "two", "three", "1 < 2"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        ("text<!-- never closed <p>hidden", ["text"]),
        ("<div>" * 5000 + "deep<div>deeper", ["deep", "deeper"]),
        ("text" + '<a x="' * 50_000, ["text"]),
    ],
    ids=range(7),
)
def test_block_parsing_matches_browser_behaviour(page, blocks):
    assert [block.text for block in parse_page(page)[1]] == blocks


def test_entropy_removes_boilerplate_without_semantic_markup(spark, no_broadcasts):
    rng = random.Random(8)
    slogan, sidebar_text, footer = (prose(rng, 30).replace("\n", " ") for _ in range(3))
    articles = [prose(rng, rng.randint(5, 300)) for _ in range(30)]
    articles += [f"{text}\n{slogan}" for text in articles[:5]] + [
        replace_random_words(rng, articles[0], 1) for _ in range(10)
    ]

    def render_page(article):
        sidebar = f'<div class="q"><div>{sidebar_text}</div><div>{prose(rng, 2).replace(chr(10), " ")}</div></div>'
        return f"<div>{slogan}</div><div><div>{text_to_html(article)}</div>{sidebar}</div><p>{footer}"

    pages = [
        (f"https://user@A.test:80/{n}", render_page(article))
        for n, article in enumerate(articles)
    ]
    # The same text counts as content on a site that doesn't repeat it.
    other_site_pages = [
        ("http://b.test/", f"<div>{slogan}</div>"),
        ("http://b.test/2", f"<div>{footer}</div>"),
    ]
    assert extract_texts(spark, [*pages, *[pages[1]] * 100, *other_site_pages]) == [
        *articles,
        *[articles[1]] * 100,
        slogan,
        footer,
    ]


def test_removes_boilerplate_from_small_section_of_large_site(spark, no_broadcasts):
    # A static block must appear on more than 120 of the 14,400 pages for its importance to fall below 0.5.
    blocks = ['<div class="pottery">All about clay</div>'] * 130 + [
        '<div class="weaving">All about wool</div>'
    ] * 110
    blocks += [""] * (14_400 - len(blocks))
    rows = [
        (n, f"http://a.test/{n}", f"<div>Lot {n}</div>{block}")
        for n, block in enumerate(blocks)
    ]
    expected = [
        f"Lot {n}" + "\nAll about wool" * ("wool" in block)
        for n, block in enumerate(blocks)
    ]
    actual = collect_sorted_rows(
        extract_main_text(
            make_documents_df(spark, [(None, *rows[0][1:]), rows[0], *rows], SCHEMA)
        )
    )
    assert [text for *_, text in actual] == [expected[0], expected[0], *expected]


def test_keeps_blocks_that_differ_only_in_numbers(spark):
    pages = [
        ("http://a.test/", f"<div>Welcome</div><table><td>Lot {n}<td>{n * n}</table>")
        for n in range(6)
    ]
    assert extract_texts(spark, pages) == [f"Lot {n}\n{n * n}" for n in range(6)]


def test_importance_is_one_minus_entropy_and_increases_with_style_diversity(spark):
    bodies = ["<p>ab", "<p>ab<p>", "<h2>cd", "<h2>cd"]
    pages = [
        (
            page_id,
            "http://a.test/",
            f"<div>{body}</div><div>same</div><div>{'wxyz'[page_id]}</div>",
        )
        for page_id, body in enumerate(bodies)
    ]
    nodes = collect_sorted_rows(
        build_site_style_tree(make_documents_df(spark, pages, SCHEMA)).select(
            "is_content", "importance"
        )
    )
    assert [importance for is_content, importance in nodes if is_content] == [0, 0.5, 1]
    element_importances = [
        importance for is_content, importance in nodes if not is_content
    ]
    assert element_importances == pytest.approx(
        [0, (2 * 0.5 + 1) / 7, 0.5 + 0.5 * (1 - 0.9**2) * 0.5, 1], abs=1e-6
    )


def test_falls_back_to_markup_without_site_level_signal(spark):
    rng = random.Random(9)
    article = prose(rng, 200)
    long_article = prose(rng, 200_000)

    def render_page(text):
        return (
            '<header>Site</header><nav>Home</nav><div id="cookieNotice">We use cookies</div><form>Search</form>'
            f'<div class="with-sidebar"><article><header>Lead</header>{text_to_html(text)}<p><a href="/">Source</a>'
            '<div class="ad-3">Buy</div><div><a href="/1">More</a> <a href="/2">Next</a></div></article>'
            '<aside>Side</aside></div><section class="comments"><article>First!</article></section><div>Imprint</div>'
        )

    texts = [article, replace_random_words(rng, article, 1), article, long_article]
    urls = ["http://versions.test/1", "http://versions.test/2", None, "no host"]
    pages = [
        *zip(urls, map(render_page, texts), strict=True),
        ("http://a.test/", None),
        ("http://a.test/", ""),
    ]
    assert extract_texts(spark, pages) == [
        *(f"Lead\n{text}\nSource" for text in texts),
        "",
        "",
    ]


def test_deep_nesting_preserves_tags_and_names_and_end_tag_matching():
    page = (
        '<div class="outer">'
        + "<div>" * 100
        + '<nav id="top">Home</nav>'
        + "</div>" * 100
        + "</nav>after"
    )
    tags_and_names = [
        (block.element.tag, block.element.names) for block in parse_page(page)[1]
    ]
    assert tags_and_names == [("nav", ("top",)), ("div", ("outer",))]


def test_markup_and_entropy_filters_apply_at_any_depth(spark):
    semantic_page = (
        "<div>" * 200
        + '<nav>Home</nav><article>Story</article><div class="ad">Buy</div>'
    )
    pages = [
        ("http://a.test/", "<div>" * 200 + f"<div>Welcome</div><div>Lot {n}</div>")
        for n in range(4)
    ]
    pages += [
        ("http://b.test/", semantic_page),
        ("http://c.test/", "<div>step" * 20_000 + "</nav>" * 20_000),
    ]
    assert extract_texts(spark, pages) == [
        *(f"Lot {n}" for n in range(4)),
        "Story",
        "\n".join(["step"] * 20_000),
    ]


def test_deeply_nested_content_contributes_to_importance_of_all_ancestors(spark):
    pages = [
        (n, "http://a.test/", f"<div>{n}</div>" + "<div>" * 200 + "same")
        for n in range(2)
    ]
    elements_df = build_site_style_tree(make_documents_df(spark, pages, SCHEMA)).where(
        "not is_content"
    )
    assert [
        importance
        for (importance,) in collect_sorted_rows(elements_df.select("importance"))
    ] == [*[0] * 200, 0.2, 1]


def test_keeps_near_duplicate_articles_when_ads_vary(spark):
    rng = random.Random(10)
    article = prose(rng, 300)
    versions = [replace_random_words(rng, article, 1) for _ in range(3)]
    pages = [
        f'<div class="ad">{prose(rng, 9)}</div><article>{text_to_html(text)}</article>'
        for text in versions
    ]
    assert (
        extract_texts(spark, [("http://a.test/", page) for page in pages]) == versions
    )


def test_preserves_duplicate_rows_and_null_ids_and_handles_empty_input(spark):
    rows = [
        (None, "http://a.test/", "x"),
        (1, "http://a.test/", "y"),
        (1, "http://a.test/", "y"),
    ]
    assert (
        collect_sorted_rows(extract_main_text(make_documents_df(spark, rows, SCHEMA)))
        == rows
    )
    assert extract_texts(spark, []) == []


def test_job_extracts_each_article(spark, sample_dir):
    expected = []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(jobs.main_texts(spark, sample_dir)) == expected
