"""Main text of web pages. All pages are made up for the tests."""

import pytest

from accrual.llm.pages import extract_pages, main_text, style_tree

SCHEMA = "page_id long, url string, html string, text string, site string"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("  \n ", ""), ("a < b &lt; c", "a < b < c"),
    ("<article><h1>Head</h1><p>one<br>two &amp; <b>three<p>four\n five</article><footer>x</footer>", "Head\n\none two & three\n\nfour five"),
    ("<header>Site</header><nav><ul><li>Home</ul></nav><p>text</p><aside>x</aside><form>y</form>", "text"),
    ("<script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>no</p> --><p>text", "text"),
    ("<div class='page with-sidebar'><div id=topNav>x</div><div class=story><p>text</div></div>", "text"),
    ("<main><header><h1>Head</h1></header><article>text<div class='post-comments'>me</div></article></main><p>out", "Head\n\ntext"),
    ("<section id=comments><article class=comment>me</article></section><p>text", "text"),
    ("<div class=banner-page><article>text</article></div>", "text"),
    ("<ul><li>one<li>two <a href='x>y'>link</a></ul><table><tr><td>a<td>b<tr><td>c</table>", "one\n\ntwo link\n\na b\n\nc"),
    ("<p>cut off <a href='x", "cut off"), ("<!-- never closed <p>x", ""), ("<p hidden>x</p><p style='display: none'>y</p>z", "z"),
    ("</div></p></ul><p>text</p></p>", "text"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def _site(n: int, host: str, first: int) -> list[tuple]:
    """Pages whose template says nothing about itself: the same greeting, a menu and a closing line."""
    frame = "<div class=a1><p>Welcome to our site</p></div><div class=b2>{}</div><div class=c3><span>All rights</span> reserved</div>"
    return [
        (first + k, f"https://{host}/{k}", frame.format(f"<p>Story {host} {k}</p><p>It begins on day {k}.</p>"), "clash", "clash")
        for k in range(n)
    ]


def test_templates_go_and_copies_stay(spark):
    copies = [(500 + k, f"https://copies.example/{k}", "<div><p>The same</p></div>", None, None) for k in range(30)]
    odd = [(600, None, "<p>no url</p>", None, None), (601, "https://large.example/x", None, None, None), (None, "x", "<p>no id", None, None)]
    rows = _site(40, "large.example", 0) + _site(3, "small.example", 100) + copies + odd + copies[:1]
    got = extract_pages(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    found = got.collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert all(texts[k] == f"Story large.example {k}\n\nIt begins on day {k}." for k in range(40))
    # Three pages say too little about a template.
    assert texts[100].startswith("Welcome to our site\n\nStory small.example 0")
    assert texts[500] == "The same" and texts[600] == "no url" and texts[601] == "" and texts[None] == "no id"


def test_importance_is_the_mean_entropy(spark):
    tree = style_tree(spark.createDataFrame(_site(40, "large.example", 0), SCHEMA)).collect()
    # The greeting and the closing line never change; the story has one layout and 40 contents.
    assert sorted({round(r.importance, 6) for r in tree}) == [0.0, 0.5]
    assert {r.pages for r in tree} == {40}


def test_no_pages(spark):
    assert extract_pages(spark.createDataFrame([], SCHEMA)).collect() == []
