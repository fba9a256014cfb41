"""Main text of pages: the reading of HTML, and the style tree of a site against planted frames."""

import math
from collections import Counter

from cinestat.llm.page_text import PageReader, main_text, site_of, style_tree


def texts(html):
    return [text for _, text, frame in PageReader().read(html).blocks if not frame]


def test_blocks_of_badly_nested_pages():
    assert texts("<p>a <b>b</b>c<br>d\n\t e<p>f &amp; g&lt;h &amp") == ["a bc d e", "f & g<h &"]
    assert texts("<ul><li>a<li>b<ul><li>c</ul>d</ul></div>e") == ["a", "b", "c", "d", "e"]
    assert texts("<head><title>t</title><style>p{}</style><p>no end of head</p><script>'</p>'</script>x") == [
        "no end of head", "x"]
    assert texts("<table><tr><td>a<td>b<tr><td>c</table>") == ["a", "b", "c"]
    assert texts("") == [] and texts("<p") in ([], ["<p"])
    deep = "<div>" * 50000 + "x" + "</section>" * 50000 + "<li>y</li>" * 20000
    assert texts(deep)[:2] == ["x", "y"]


def test_frames_are_known_by_element_and_name():
    page = ("<header><p>site</p></header><nav>menu</nav><main class='site-content'><article><header><h1>title</h1></header>"
            "<p>text</p><form>mail</form><div class='post-comments'><p>reply</p></div><p class='lead'>more</p></article></main>"
            "<aside>side</aside><div id='cookieNotice'>cookies</div><footer>end</footer>")
    assert texts(page) == ["title", "text", "more"]


def pages_of(n, site="http://a.example/"):
    return [(i, f"{site}{i}", f"<div class='x'><p>Read our terms</p></div><div class='y'><p>article {i}</p><p>of page {i}</p></div>"
             f"<div class='z'>hint {i % 3}</div>") for i in range(n)]


def test_importance_equals_its_definition(spark):
    frame = spark.createDataFrame([("s", html) for _, _, html in pages_of(30)] + [("t", None)], "site string, html string")
    found = {(r.site, r.node): (r.pages, r.importance) for r in style_tree(frame).collect()}
    read = [PageReader().read(html) for _, _, html in pages_of(30)]
    for node in {node for page in read for node, _, _ in page.blocks}:
        m = sum(node in page.children for page in read)
        k = Counter(text for page in read for text in {t for n, t, _ in page.blocks if n == node})
        content = sum(1 - math.log(x) / math.log(m) for x in k.values()) / len(k)
        assert found["s", node][0] == found[None, node][0] == m == 30
        assert abs(found["s", node][1] - content) < 1e-9 and abs(found[None, node][1] - content) < 1e-9


def test_repeated_branches_go_and_articles_stay(spark):
    rows = pages_of(200) + [(500, "http://small.example/1", "<p>only page</p>"), (501, None, None), (None, "x", ""), (502, "", "<nav>m")]
    frame = spark.createDataFrame([(*r, "t", 0) for r in rows], "page_id long, url string, html string, site string, node int")
    found = {r.page_id: r.text for r in main_text(frame).collect()}
    assert found == {i: f"article {i} of page {i}" for i in range(200)} | {500: "only page", 501: "", None: "", 502: ""}
    assert main_text(frame.limit(0)).collect() == []
    # too few pages to tell: everything stays
    assert main_text(frame.filter("page_id = 3")).first().text == "Read our terms article 3 of page 3 hint 0"


def test_site_of(spark):
    urls = ["HTTPS://u:p@Www.A.example:80/x?y", "http://b.example#t", "c.example/x", None]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in frame.select(site_of(frame.url)).collect()] == ["www.a.example", "b.example", "", ""]
