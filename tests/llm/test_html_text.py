"""Minimum cuts against brute force, and pages made up for the test."""

from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from wardflow.llm.html_text import cut_labels, extract_text, main_text

CAPACITY = st.integers(0, 9)


def cost(labels, content, boilerplate, edges):
    terminal = sum(b if x else c for x, c, b in zip(labels, content, boilerplate, strict=True))
    return terminal + sum(w for a, b, w in edges if labels[a] != labels[b])


@given(st.lists(st.tuples(CAPACITY, CAPACITY), min_size=1, max_size=7), st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), CAPACITY), max_size=12))
def test_cut_is_minimal(nodes, edges):
    edges = [(a, b, w) for a, b, w in edges if a != b and max(a, b) < len(nodes)]
    content, boilerplate = [c for c, _ in nodes], [b for _, b in nodes]
    best = min(cost(x, content, boilerplate, edges) for x in product([True, False], repeat=len(nodes)))
    assert cost(cut_labels(content, boilerplate, edges), content, boilerplate, edges) == best


PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header>Site <a href="/">home</a></header><nav><ul><li><a href="/a">A</a></li><li><a>B</a></ul></nav>
<!-- x --><div class="ad">Buy this</div><div id="cookie-notice"><p>We use cookies</p></div>
<article><header><h1>Big &amp; <i>bold</i>er</h1></header><p><b>First&nbsp; line<br>goes on<p>Second
 para&#8217;s end</p><div class="advert">Buy more</div><form><input>Name<button>Send</button></form><ul><li>one<li>two</ul></article>
<section class="comments"><article><p>I disagree with this long and thoughtful text</p></article></section>
<aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_article_page():
    assert main_text(PAGE) == "Big & bolder First line goes on Second para’s end one two"


def test_page_without_marks():
    long = "This sentence has enough words to be a part of the text that people come to the page to read, and it goes on."
    html = f"<div><a href=x>Home</a> <a href=y>News</a></div><div><h2>Head</h2><p>{long}</p><p>Short.</p><p>{long}</p></div><div><a>Top</a></div>"
    assert main_text(html) == f"Head {long} Short. {long}"


def test_containers_named_after_their_parts():
    """Layout containers and a form around the page, made up for the test."""
    long = "This sentence has enough words to be a part of the text that people come to the page to read, and it goes on."
    text = "".join(f"<p>{long}</p>" for _ in range(6))
    side = '<div class="sidebar"><p>Latest posts</p></div>'
    for start, end in [('<div class="content-sidebar-wrap">', "</div>"), ('<div class="page no-sidebar">', "</div>"), ("<form>", "</form>")]:
        for inner in ("article", "main", "div"):
            assert main_text(f"{start}<{inner}>{text}</{inner}>{side}{end}") == " ".join([long] * 6)
        assert main_text(f"<main>{start}{text}{end}{side}</main>") == " ".join([long] * 6)
    assert main_text(f'<article><p>{long}</p><div class="ad">{long}</div><p>{long}</p></article>') == f"{long} {long}"


def test_many_unclosed_inline_tags():
    assert main_text("<nav>" + "<font>" * 30 + "Menu</nav><article>" + "<b>" * 30 + "Text</article>") == "Text"


def test_table(spark):
    rows = [(1, "u", PAGE, 1), (1, "u", PAGE, 1), (None, None, None, 2), (2, "v", "", 3), (3, "w", "<article>" + "<p>a b" * 20000, 4), (4, "x", "<<a <p <!-- </", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = extract_text(pages).collect()
    assert len(got) == 6 and [r.text for r in got[:4]] == [main_text(PAGE)] * 2 + ["", ""]
    assert got[4].n_chars == 4 * 20000 - 1
    assert extract_text(pages.limit(0)).count() == 0
