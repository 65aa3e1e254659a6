"""All pages in these tests are synthetic."""

import html
import re

import pytest

from gramfold.llm import queries
from gramfold.llm.main_text import extract_article
from gramfold.llm.markup import Page
from gramfold.llm.site_templates import extract_main_text, extract_host
from tests.comparison import assert_same_rows
from tests.llm import helpers
from tests.llm.helpers import make_random_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    "source, text",
    [
        ("<p> a \n b&amp;c&#x21; <i>d</i>e<p>f<br>g", "a b&c! de\nf\ng"),
        ("1 < 2 &lt;p&gt; &amp;amp; &am", "1 < 2 <p> &amp; &am"),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style>a<!-- <p>b -->c",
            "ac",
        ),
        ('<P TITLE="a > b">x</P><p>y<script>never closed', "x\ny"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        ("<b><p>a</b>b</p></div></span>c", "ab\nc"),
        ("<header>h</header><nav>n</nav><p>a</p><aside>s</aside><footer>f", "a"),
        (
            "<p>a<span class='ad-slot'><span>b</span>c</span>d</p><p class=shadow>e",
            "ad\ne",
        ),
        ("<p hidden>a<p style='display: none'>b<p title=hidden>c<form>d</form>", "c"),
        (
            "<article><header><h1>t</h1></header><p>a</article><article>teaser</article>",
            "t\na",
        ),
        (
            "<main><p>a</p><div id=readerComments><article>a remark</article></div></main>x",
            "a",
        ),
        ("<form><div class=has-sidebar><h1>t</h1><p>a</p></div></form>", "t\na"),
        (
            "<div><a>one</a> <a>two</a></div><div>the article itself</div>",
            "the article itself",
        ),
        (
            "<div>brand</div><div><h1>title</h1><p>a <a>long link</a></div>",
            "title\na long link",
        ),
        ("<div><h1>t</h1><p>the story</div><div><p>remark</div>", "t\nthe story"),
        ("<div><h1>t</h1><p>by me</div><div><p>the story</div>", "t\nby me\nthe story"),
        ("<div class=with-sidebar><article>a</article></div>", "a"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(source, text):
    assert extract_article(Page(source))[0] == text


def test_extracts_complete_articles(spark, medium_dir):
    expected = []
    for page_id, url, source in helpers.read_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(b).split()) for b in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result = queries.html_extraction(spark, medium_dir)
    assert_same_rows(result.drop("n_template_subtrees"), expected)


def extracted(spark, pages):
    rows = [
        (n, f"https://{host}/{n}", source) for n, (host, source) in enumerate(pages)
    ]
    return (
        extract_main_text(table(spark, rows, PAGES_SCHEMA)).orderBy("page_id").collect()
    )


def test_removes_unmarked_boilerplate_only_on_host_where_it_repeats(spark, as_if_large):
    def make_page(n):
        boilerplate = f"<div class=c{n}><div>Welcome</div><div>to <b>us</b></div></div>"
        return f"{boilerplate}<div>story {n}</div><div>Offer {n % 4}</div>"

    site_pages = [("big.example", make_page(n)) for n in range(20)]
    rows = extracted(spark, [*site_pages, ("b.example", make_page(0))])
    assert [row.text for row in rows[:20]] == [f"story {n}" for n in range(20)]
    assert {row.n_template_subtrees for row in rows[:20]} == {2}
    assert rows[20].text == "Welcome\nto us\nstory 0\nOffer 0"


def test_removes_small_section_boilerplate_on_large_host(spark):
    sources = (
        f"<div>story {n}</div>" + "<div>Chess club</div>" * (n < 3) for n in range(400)
    )
    rows = extracted(spark, [("big.example", source) for source in sources])
    assert [row.text for row in rows] == [f"story {n}" for n in range(400)]
    assert [row.n_template_subtrees for row in rows] == [1] * 3 + [0] * 397


def test_removes_article_blocks_only_when_shared_by_most_pages(spark):
    articles = [
        [f"story {n}", *["A saying."] * (n < 6), *["Imprint"] * (n == 9)]
        for n in range(20)
    ]
    articles += [["much copied"]] * 40
    sources = (
        f"<article><p>{'<p>'.join(a)}<p>Follow us!</article><p>Imprint"
        for a in articles
    )
    rows = extracted(spark, [("a.example", source) for source in sources])
    assert [row.text for row in rows] == ["\n".join(article) for article in articles]


def test_extracts_host_from_url(spark):
    hosts = {
        "HTTP://u:p@A.Example:80/x": "a.example",
        "//b.example?q": "b.example",
        "c": None,
    }
    urls = table(spark, [(url,) for url in [*hosts, None]], "url string")
    assert_same_rows(
        urls.select("url", extract_host("url")), [*hosts.items(), (None, None)]
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_lines = [make_random_text(n, 20) for n in range(5000)]
    cases = [
        (1, "http://a.example", None, ""),
        (2, None, "<p>a", "a"),
        (None, "no address", "", ""),
        *[(3, "http://a.example", "<div>repeated</div>", "repeated")] * 9,
        (4, "http://a.example", "<p>".join(long_lines), "\n".join(long_lines)),
    ]
    result = extract_main_text(
        helpers.with_conflicting_columns(table(spark, cases, PAGES_SCHEMA))
    )
    assert_same_rows(
        result.select("page_id", "url", "text"), [(*c[:2], c[3]) for c in cases]
    )
    helpers.assert_keeps_columns(result)
