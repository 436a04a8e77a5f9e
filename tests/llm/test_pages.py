"""Main text of made-up pages, with and without markup that names their parts."""

from __future__ import annotations

from deedflow.llm.pages import extract_text, main_text

PROSE = "The house stood on the hill and it was the oldest of all that they had seen in the valley that year."


def test_marked_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
    <header class="top"><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></ul></nav><!-- x > --><div class="ad">Buy!</div>
    <article><header><h1>Caf&eacute; &amp; bar</h1></header><p><b>Short one.<br><p>{PROSE}
    </p><script>var t = "</p>";</script><div class="share-links">Share</div><p>a&nbsp;&lt;b&gt;
      c</p></article><section id="comments"><article class="comment"><p>{PROSE} I agree.</p></article></section>
    <form><label>Name</label></form><aside>{PROSE}</aside><footer>&copy; 2020</footer>"""
    assert main_text(page) == f"Café & bar\nShort one.\n{PROSE}\na <b> c"


def test_unmarked_page_takes_two_passes():
    links = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(9))
    page = f"<ul>{links}</ul><h2>Title</h2><p>{PROSE}</p><p>Indeed.</p><p>{PROSE}</p><ul>{links}</ul><p>Imprint</p>"
    assert main_text(page) == f"Title\n{PROSE}\nIndeed.\n{PROSE}"


def test_names_on_wrappers_do_not_drop_the_page():
    inner = f'<div class="ad">Buy now!</div><p>{PROSE}</p><p>Indeed.</p><p>{PROSE}</p>'
    for tag, names in (("div", 'class="content with-sidebar"'), ("form", ""), ("div", 'id="discussion"'), ("section", 'class="widget"')):
        page = f'<body class="comments-open"><nav>Home</nav><{tag} {names}><div class="no-banner">{inner}</div></{tag}><footer>2020</footer></body>'
        assert main_text(page) == f"{PROSE}\nIndeed.\n{PROSE}", names


def test_articles_beside_the_main_text_are_left_out():
    for outside in ('<aside class="related">{}</aside>', "<div hidden>{}</div>", '<div class="related-posts">{}</div>', '<section id="comments">{}</section>'):
        other = outside.format(f"<article><h2>Other</h2><p>{PROSE} Elsewhere.</p></article>")
        assert main_text(f"<body>{other}<article><p>{PROSE}</p></article>{other}</body>") == PROSE, outside


def test_one_word_of_a_name_drops_nothing():
    inner = f'<section id="widget-theory"><h2>Widgets</h2></section><p id="ad-hoc">Short.</p><p class="alertness">{PROSE}</p>'
    assert main_text(f'<article>{inner}<div class="ad banner-2">Buy!</div></article>') == f"Widgets\nShort.\n{PROSE}"
    assert main_text(f'<div class="page with-sidebar"><article>{inner}</article></div>') == f"Widgets\nShort.\n{PROSE}"
    assert main_text(f'<div class="sidebar"><article>{inner}</article></div>') == f"Widgets\nShort.\n{PROSE}"  # holds the whole page


def test_odd_pages(spark):
    long_page = f"<p>{PROSE}</p>" * 20_000
    rows = [(1, None, "x"), (2, "", "x"), (3, "<", "x"), (4, "<div " * 3000, "x"), (5, long_page, "x"), (5, long_page, "x"), (6, "<!-- <p>", None)]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    got = extract_text(pages, name="main").collect()
    assert [r["main"] for r in got[:3]] == ["", "", ""] and got[6]["main"] == ""
    assert got[4]["main"] == got[5]["main"] == "\n".join([PROSE] * 20_000)
    assert extract_text(pages.limit(0)).collect() == []
