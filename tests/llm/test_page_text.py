"""Main text of small made-up pages, well formed and not."""

from reconcile.llm.page_text import extract, main_text

LONG = "The harbour was quiet when the boats came back, and nobody spoke of the storm that had kept them away for so long."


def test_marked_article():
    page = f"""<!DOCTYPE html><html><head><title>Boats &amp; storms</title><style>p{{}}</style><script>var t="<p>no</p>";</script></head>
    <body><header><h1>Daily Harbour</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
    <div class="cookie-notice"><p>{LONG} We use cookies.</p></div>
    <main><article class="post with-sidebar"><header><h1>Boats &amp;   storms&nbsp;&#33;</h1></header><p>Be.<p><b>{LONG}</b><br>Then   rain
    fell.<div class="ad">Buy <b>now</b></div><ul><li>one<li>two</ul><blockquote>x &lt; y</blockquote>
    <section id="comments"><article><p>{LONG} I agree!</p></article></section></article></main>
    <aside>{LONG}</aside><form><p>{LONG}</p><input></form><footer>&copy; harbour</footer></body></html>"""
    assert main_text(page) == "\n".join(["Boats & storms !", "Be.", f"{LONG} Then rain fell.", "one", "two", "x < y"])


def test_density_finds_an_unmarked_article():
    links = "".join(f'<div><a href="/{k}">Read more about harbour number {k}</a></div>' for k in range(30))
    body = "".join(f"<p>{LONG} <a href='/x'>{k}</a></p>" for k in range(5)) + "<p>End.</p>"
    page = f"<body><div>{links}</div><h1>{LONG[:60]}</h1><div><div>{body}</div></div><div><a href='/'>About us</a> | <a href='/i'>Imprint</a></div></body>"
    assert main_text(page).split("\n") == [LONG[:60].strip(), *(f"{LONG} {k}" for k in range(5)), "End."]


def test_broken_pages():
    assert main_text("") == main_text("<nav>Home</nav>") == main_text("<!-- only <p>this</p> -->") == main_text("<script>var x = 1;") == ""
    assert main_text("just text") == "just text"
    assert main_text("<article><p>a &amp b</i></p></div><p>c") == "a & b\nc"
    assert main_text("<table><tr><td>a<td>b<tr><td>c</table>") == "a\nb\nc"
    deep = "<div>" * 20_000 + "down here" + "</div>" * 20_000
    assert main_text(deep) == "down here"
    assert main_text("<article>" + f"<p>{LONG}" * 30_000).count("\n") == 29_999


def test_odd_rows(spark):
    rows = [(1, "u", "<p>a  b</p>", 7), (1, "u", "<p>a  b</p>", 7), (None, None, None, None), (2, "v", "", 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = extract(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "a b", 3), (1, "u", "a b", 3), (2, "v", "", 0), (None, None, "", 0)]
    assert extract(pages.limit(0)).count() == 0
