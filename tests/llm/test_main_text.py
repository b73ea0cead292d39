import pytest

from epistle.llm.main_text import between_surge_and_dive, extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
%s<div id="comments"><p>First!</p></div><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; short", "plain & short"),
        (PAGE % "<article><h1>A  title</h1><p><b>One\n two<br>three<p>Caf&eacute; &#8364;</p><p>End.</p></article>", "A title\nOne two three\nCafé €\nEnd."),
        (PAGE % "<div><h2>Hi</h2><p>Short.</p><form><input>Name</form><p>Last</p></div>", "Hi\nShort.\nLast"),
        (PAGE % "", ""),
        ("<p>a < b <p>c</i>", "a < b\nc"),
    ],
)
def test_pages(html, text):
    assert main_text(html) == text


LONG = "A made-up sentence that is long enough to count as the text of an article, and then some more."
POST = f"<h1>Title</h1><p>{LONG}</p><p>End.</p>"
WRAPPERS = [
    '<div class="site has-sidebar">%s</div>',
    '<div class="no-sidebar"><div id="comments-open">%s</div></div>',
    '<div class="elementor-widget elementor-widget-text">%s</div>',
    '<div class="social-page">%s</div>',
    "<form id=f>%s</form>",
]


@pytest.mark.parametrize("wrapper", WRAPPERS)
@pytest.mark.parametrize("inner", ["<article>%s</article>", "<main>%s</main>", "<div>%s</div>"])
def test_marks_around_the_article_do_not_hold(wrapper, inner):
    rest = '<div class="related"><article>Other</article></div><div id="comments"><article><p>%s</p></article></div>' % (LONG * 3)
    assert main_text(PAGE % (wrapper % (inner % POST + rest))) == f"Title\n{LONG}\nEnd."


def test_marked_parts_stay_out_however_long():
    menu = '<div class="menu">' + f"<p><a href=/x>{LONG}</a></p>" * 9 + "</div>"
    comments = f'<div class="comment-list"><p>{LONG}</p><p>{LONG}</p></div>'
    assert main_text(menu + f"<div>{POST}</div>" + comments) == f"Title\n{LONG}\nEnd."


@pytest.mark.parametrize("block", ["p", "div"])
def test_short_text_after_lists_inside_the_article_is_kept(block):
    related = '<ul class="related">' + "<li><a href=/x>Other page</a></li>" * 5 + "</ul>"
    parts = ["Opening line.", LONG, "A closing paragraph of forty characters.", "The end."]
    inner = related.join(f"<{block}>{x}</{block}>" for x in parts)
    page = f'<div>Far away</div>{related}<div id="text">{inner}</div>{related}<div>Imprint</div>'
    assert main_text(PAGE % page) == "\n".join(parts)


@pytest.mark.parametrize(
    "part, text",
    [
        (f'<section class="social-history"><p>{LONG}</p></section>', f"{LONG}\n"),
        ('<div class="menu"><p>Onion soup</p><p>Plum cake</p></div>', "Onion soup\nPlum cake\n"),
        ("<p class=ad>Buy now<div>Kept</div>", "Kept\n"),
        ('<div class="menu"><a href=/a>Home</a></div><ul class=share><li><a href=/s>Share</a></ul>', ""),
    ],
)
def test_names_inside_the_article(part, text):
    page = f"<main><h1>Title</h1><article><p>{LONG}</p>{part}<p>End.</p></article></main><article>Another page</article>"
    assert main_text(PAGE % page) == f"Title\n{LONG}\n{text}End."


def test_short_lines_far_from_the_article_are_left_out():
    assert between_surge_and_dive([5, 0, 0, 0, 9, 90, 3, 0, 0, 0, 7]) == [False] * 4 + [True] * 3 + [False] * 4


def test_table(spark):
    rows = [(1, "u", PAGE % ("<article>" + "<p>word word</p>" * 20_000 + "</article>"), "x"), (2, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert got[1].text == "\n".join(["word word"] * 20_000) and got[1].n_chars == len(got[1].text)
    assert (got[2].url, got[2].text, got[2].n_chars) == (None, "", 0)
    assert extract_main_text(pages.limit(0)).count() == 0
