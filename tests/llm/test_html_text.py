from __future__ import annotations

import time

from adlake.llm.html_text import extract, extract_text, host_of
from tests.llm.texts import with_clashing_columns

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header class="site">Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="post-{n}"><h1>Caf&eacute; &amp; {n}</h1><p>First
 line<br>same &#x41; block</p><p><b>unclosed <i>bold<p>{text}</p><form><p>Your name</p><input></form>
<div class="comments"><p>I was here, says a reader</p></div><aside>More</aside></div>
<div class="box-{n}">{other}</div><footer>&copy; us</footer></body></html>"""


def page(n: int, text: str, other: str = "") -> str:
    return PAGE.format(n=n, text=text, other=other)


def article(n: int, text: str) -> str:
    return f"Café & {n}\nFirst line same A block\nunclosed bold\n{text}"


def test_articles_by_consensus_of_the_host(spark):
    long = "a sentence of the article. " * 40
    rows = [(i, f"https://Blog.example:80/{i}", page(i, long)) for i in range(8)]
    # Alone, the box would win here; the host's other pages know better.
    rows.append((8, "//blog.example/8", page(8, "short", "unrelated words " * 40)))
    rows += [(9, None, None), (10, "no url", ""), (11, "http://x.example", "<nav>only a menu</nav>"), (12, "http://x.example", "just text &lt;b&gt;")]
    rows += [(13, "http://cut.example", page(1, long)[: page(1, long).index("</p><form>")]), (0, rows[0][1], rows[0][2])]
    pages = with_clashing_columns(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = extract_text(pages).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    for i in range(8):
        assert texts[i] == article(i, long.strip())
    assert texts[8] == article(8, "short")
    assert [texts[i] for i in (9, 10, 11, 12)] == ["", "", "", "just text <b>"]
    assert texts[13] == article(1, long.strip())
    assert extract_text(pages.limit(0)).count() == 0


def test_frames_named_like_side_parts_keep_the_article():
    text = "a sentence of the article. " * 20
    text = text.strip()
    side = '<div class="sidebar"><p>Other things to read</p></div>'
    for frame in ('div class="content has-sidebar"', 'div class="no-comments"', 'div class="sidebar-left"', 'form id="page"', 'div id="search-main"'):
        assert extract(f"<body><{frame}><div><p>{text}</p></div>{side}</{frame.split()[0]}></body>", []) == text
    short = '<body><div class="layout-sidebar"><article><p>Short news</p></article></div><div class="box">' + "other words " * 20 + "</div></body>"
    assert "Short news" in extract(short, [])
    assert extract("<body><div class='notice'><a href='/'>All there is</a></div></body>", []) == "All there is"


def test_the_whole_article_is_taken():
    lead, text = "The lead of the article. " * 8, "a sentence of the article. " * 20
    lead, text = lead.strip(), text.strip()
    beside = f'<body><div><h1>Title</h1><p>{lead}</p><div class="text"><p>{text}</p></div></div></body>'
    assert extract(beside, []) == f"Title\n{lead}\n{text}"
    long = " ".join([text] * 20)
    for outer in ("article", "div"):
        assert extract(f'<body><{outer}><h1>Title</h1><div class="text"><p>{long}</p></div></{outer}></body>', []) == f"Title\n{long}"


def test_a_host_path_with_little_of_the_article_is_passed_over():
    text = "a sentence of the article. " * 20
    page = f'<body><div class="post"><p>In short</p></div><article><p>{text}</p></article></body>'
    assert text.strip() in extract(page, ["/body/div.post"])


def test_long_comments_stay_out():
    """Made-up comments."""
    comments = '<div class="comments"><article class="comment"><p>' + "I have read this. " * 90 + "</p></article></div>"
    assert extract(f'<body><div class="post"><p>A short post</p>{comments}</div></body>', []) == "A short post"


def test_hosts(spark):
    urls = {"http://A.b/c": "a.b", "//u:p@h.x:8/": "h.x", "mailto:x@y.z": "", "": "", None: ""}
    rows = spark.createDataFrame([(url,) for url in urls], "url string").select("url", host_of("url").alias("host")).collect()
    assert {r.url: r.host for r in rows} == urls


def test_cells_without_end_tags_and_deep_nesting():
    """Made-up pages: HTML lets cells and rows end where the next one begins, and containers may lie very deep."""
    rows = "".join(f"<tr><td>name {i}<td>value {i}" for i in range(10_000))
    page = f"<body><article><h1>Figures</h1><table><tbody>{rows}</table><p>That is all.</p></article></body>"
    began = time.process_time()
    lines = extract(page, []).split("\n")
    assert time.process_time() - began < 5  # some 0.3 seconds on an idle machine; nested cells took minutes
    assert lines == ["Figures", *(f"{what} {i}" for i in range(10_000) for what in ("name", "value")), "That is all."]
    inner = "<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>"
    assert extract(f"<article>{inner}</article>", []).split() == list("abcde")
    deep = "".join(f"<div>level {i}" for i in range(2_000))
    assert extract(f"<article>{deep}</article>", []).count("\n") == 1_999
