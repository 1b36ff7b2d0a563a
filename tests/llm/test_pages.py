"""Main text of pages. All pages are made up for the test."""

from __future__ import annotations

from lodestar.llm.pages import extract_text, main_text


def test_declared_boilerplate_goes():
    html = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <nav><ul><li><a href="/a>b">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="top ad">Buy</div>
      <article><header><h1>Head&shy;line </h1></header><p><b>One  two&nbsp;&lt;x&gt;<br>three<p>fo<i>ur</i></p><div id='comments'><p>Me too</p></div>
      <form>Mail <input></form><p>a &copy; b</p></article><footer>&copy; site<p>x</footer></body>"""
    assert main_text(html, set()) == "Head\xadline One two <x> three four a © b"


def test_odd_pages():
    assert main_text(None, set()) == main_text("", set()) == main_text("<p> </p><!-- open", set()) == ""
    assert main_text("plain & <b>bold", set()) == "plain & bold"
    assert main_text("<nav>menu<article>text", set()) == "text"
    assert main_text("<p>1 < 2 <a title=\"x>y</p>", set()).startswith("1 < 2")
    assert main_text("<div>" * 3000 + "deep", set()) == "deep"


def test_site_template_is_what_recurs_on_different_pages(spark):
    page = lambda body: f"<div><span>Our shop</span> | call us</div><div>{body}</div><div><p>Imprint</p></div>"
    rows = [(i, f"http://a.example/{i}", page(f"<p>Story {i}</p>")) for i in range(8)]
    rows += [(10 + i, "http://A.example/same", page("<p>Copied story</p>")) for i in range(20)]
    rows += [(40, "http://b.example/", page("<p>Alone</p>")), (41, None, page("x")), (42, "no address", None),
             (43, "http://a.example/n", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    out = {r.page_id: r.text for r in extract_text(pages.selectExpr("*", "1 as host", "2 as template")).collect()}
    assert len(out) == len(rows)
    assert [out[i] for i in range(8)] == [f"Story {i}" for i in range(8)]
    assert {out[10 + i] for i in range(20)} == {"Copied story"}
    assert out[40] == "Our shop | call us Alone Imprint" and out[41] == "Our shop | call us x Imprint" and out[42] == out[43] == ""
    assert extract_text(pages.limit(0)).count() == 0


def test_names_alone_delete_no_article_text():
    page = '<main><section id="related-work"><h2 id="search">Search</h2><p>One</p></section><p>Two</p></main>'
    assert main_text(page, set()) == "Search One Two"
    assert main_text('<main><div class="content header-fixed"><h1>Title</h1><p>Text</p></div></main>', set()) == "Title Text"
    assert main_text('<div class="header"><h1>Title</h1><p>Text</p></div><p>More</p>', set()) == "Title Text More"
    assert main_text('<div id="widget"><p>A</p><p>B</p><p>C</p></div><p>D</p>', set()) == "A B C D"
    assert main_text('<h1>T</h1><p>A</p><div class="comments"><p>1</p><p>2</p><p>3</p></div>', set()) == "T A"
    assert main_text('<p>A</p><div class="Ad wide"><p>Buy</p></div><ul role=navigation><li>Home</ul><p>B</p><p id=notice>We use cookies</p>',
                     set()) == "A B"


def test_pages_of_several_kinds_of_site(spark):
    """Pages are put together from parts, so their main text is known. A fifth of a large host's pages share a notice."""
    kinds = {
        "blog.example": ('<div class="menu">Home</div><div><h1>{h}</h1>{body}</div><div class="comments"><p>First!</p></div>', 60),
        "docs.example": ('<nav>Docs</nav><main><section id="header-files"><h2 id="toolbar">{h}</h2>{body}</section></main><footer>v1</footer>', 30),
        "news.example": ('<div><i>News of the day</i></div><div class="wrap"><h1>{h}</h1>{extra}{body}</div><aside>Weather</aside>', 200),
        "old.example": ("<table><tr><td>Frames forever<td><b>{h}</b>{body}</table>", 12),
    }
    rows, wanted = [], {}
    for host, (page, n) in kinds.items():
        for i in range(n):
            body = [f"Paragraph {k} of {host} {i}." for k in range(2 + i % 4)]
            notice = "<div>Our readers pay for this.</div>" if i % 5 == 0 else ""
            html = page.format(h=f"Story {i}", body="".join(f"<p>{b}</p>" for b in body), extra=notice)
            wanted[len(rows)] = " ".join([f"Story {i}", *body])
            rows.append((len(rows), f"https://{host}/{i}", html))
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(5)
    assert {r.page_id: r.text for r in extract_text(df).collect()} == wanted
