"""Main text of made-up pages."""

from __future__ import annotations

from tickwise.llm.html_text import extract_text, main_text

PARAGRAPH = "A long sentence of running text, with commas and {} words, tells what the page is about."
AROUND = """<div id="top" class="site-header">Site name</div><ul class="menu"><li><a href="/">Home</a><li><a href="/b">More</a></ul>
<div class="cookie-notice">We use cookies to make this site work better for everybody who reads it, you know.</div>"""
AFTER = """<div class="comments"><p>I read this article twice and liked it very much, thank you for writing it!</p></div>
<form><p>Write to us and we will answer as soon as we can, in the order of arrival.</p></form>
<div class="footer">&copy; somebody</div><script>if (a < b) document.write("<p>script</p>")</script>"""


def test_article_among_its_surroundings():
    first, second = PARAGRAPH.format("many"), PARAGRAPH.format("more")
    for opening, closing in (("<article>", "</article>"), ('<div class="text">', "</div>"), ("<main><div>", "</div></main>")):
        page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{AROUND}{opening}
            <h1>Fish &amp; chips</h1><p>{first}<br>Next&nbsp;line <p>{second} <a href="x">link</a> goes on<!-- <p>no</p> -->.
            <div class="ad">Buy!</div><aside>By the way</aside><ul><li>one<li> two </ul>{closing}{AFTER}</body></html>"""
        assert main_text(page).split("\n") == ["Fish & chips", f"{first} Next line", f"{second} link goes on.", "one", "two"]


def test_heading_and_sections_beside_the_densest_part():
    a, b, c = (PARAGRAPH.format(n) for n in ("a", "b", "c"))
    page = f'<body>{AROUND}<div><h1>Title</h1><div class="s"><p>{a}<p>{b}</div><div class="s"><p>{c}</div></div>{AFTER}'
    assert main_text(page) == "\n".join(["Title", a, b, c])


def test_short_article_beside_long_unmarked_text():
    long = "".join(f"<p>{PARAGRAPH.format(i)}</p>" for i in range(9))
    assert main_text(f"<body><div class='x'>{long}</div><article>Short news.</article></body>") == "Short news."
    page = f'<body><div class="header"><p>{PARAGRAPH}</p></div><div class="has-sidebar"><p>Text <b>itself</b></div></body>'
    assert main_text(page) == "Text itself"


def test_story_among_marked_teasers():
    story = [PARAGRAPH.format(i) for i in range(4)]
    card = '<article><h3><a href="/{0}">Story {0}</a></h3><p>What story {0} tells.</p></article>'
    for cards in (1, 5):
        teasers = "".join(card.format(i) for i in range(cards))
        page = f"<body><div class='story'><p>{'<p>'.join(story)}</div><div class='more'>{teasers}</div></body>"
        assert main_text(page).split("\n") == story


def test_article_in_several_marked_elements():
    parts = [[PARAGRAPH.format(f"{i} {j}") for j in range(n)] for i, n in enumerate((1, 3, 2))]
    for parts in (parts, [part[:1] for part in parts]):
        marked = "".join(f"<article><p>{'<p>'.join(part)}</article>" for part in parts)
        for page in (f"<body>{AROUND}{marked}{AFTER}", f"<body>{AROUND}<div>{marked}</div>{AFTER}"):
            assert main_text(page).split("\n") == sum(parts, [])


def test_names_within_the_article():
    a, b, c, d = (PARAGRAPH.format(n) for n in "abcd")
    links = '<div class="related"><a href="/1">Another story to read</a> <a href="/2">One more story to read</a></div>'
    text = f"""<h1>Title</h1><section id="intro"><p>{a}<p>{a}</section><section id="related-work"><h2 id="search-results">Found</h2>
        <p>{b}</section><div class="notice"><p>{c}</div>{links}<div class="share">Share</div><section id="menu"><p>{d}</section>"""
    kept = ["Title", a, a, "Found", b, c, d]
    assert main_text(f"<body>{AROUND}<article>{text}</article>{AFTER}").split("\n") == kept


def test_everything_dense_beside_the_densest_part():
    a, b, c, d, e, f, g = (PARAGRAPH.format(n) for n in "abcdefg")
    page = f"""<body>{AROUND}<div><h1>Title</h1><div class="lead">{a}</div><div class="body">{f"<p>{b}" * 12}</div>
        <h3>Quoted</h3><blockquote>{c}</blockquote><ul><li>{d}</ul><pre>{e}</pre><h2>Numbers</h2><h3>All</h3>
        <table><tr><td>{f}<td>{g}</table><h3>More stories</h3><div><a href="/1">One</a> <a href="/2">Two</a></div></div>{AFTER}"""
    assert main_text(page).split("\n") == ["Title", a, *[b] * 12, "Quoted", c, d, e, "Numbers", "All", f, g]
    sections = f'<section id="intro"><p>{a}<p>{b}</section><section id="related-work"><p>{c}</section>'
    page = f'<body>{AROUND}<div>{sections}<section id="comments"><p>{d}</section></div>{AFTER}'
    assert main_text(page).split("\n") == [a, b, c]


def test_odd_pages():
    assert [main_text(h) for h in (None, "", " \n ", "<p", "<script>x", "<body><nav>menu</nav></body>")] == [""] * 6
    assert main_text("just text &lt;b&gt;") == "just text <b>"
    assert main_text("<div>" * 5000 + "deep") == "deep"
    assert main_text("<b>" * 5000 + "<p>x" * 3) == "x\nx\nx"
    assert main_text('<p title="a > b">x</p><p title="open>y</p>').startswith("x")


def test_rows_stay_apart(spark):
    rows = [(1, "u", "<p>one two", "clash"), (1, "u", "<p>one two", "clash"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert got == [(1, "u", "one two", 7), (1, "u", "one two", 7), (None, None, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0
