"""Main text of made-up pages."""

import pytest

from panelcast.llm.pages import main_text, with_main_text

PROSE = "The first trial ran for a year, and most of the plots were kept; the rest, sadly, were lost."
PAGE = """<html><head><title>t</title></head><body><nav><a href="/">Home</a> <a href="/b">More</a></nav>
<article><h1>Trial</h1><p>{0}</p><p>{0}</p>{1}<p>{0}</p></article>
<div class="comments"><p>Nice one, thanks, really. I liked it, too.</p></div><footer>Imprint</footer></body></html>"""


@pytest.mark.parametrize(
    "part",
    [
        '<h2 class="related work">Related work</h2>',
        '<p class="share price">{0}</p>',
        '<section id="comments-on-method"><p>{0}</p></section>',
        '<section class="social"><p>{0}</p></section>',
        "<label>{0}</label>",
    ],
)
def test_article_text_stays_whatever_its_names(part):
    part = part.format(PROSE)
    inner = PROSE if PROSE in part else "Related work"
    assert main_text(PAGE.format(PROSE, part)) == " ".join(["Trial", PROSE, PROSE, inner, PROSE])


@pytest.mark.parametrize("part", ['<div class="share-bar"><a>Post</a> <a>Mail</a></div>', '<div class="related"><a>Next</a></div>', "<aside>By the way</aside>", "<form><label>Name</label></form>", "<script>x()</script>"])
def test_other_parts_go(part):
    assert main_text(PAGE.format(PROSE, part)) == " ".join(["Trial", PROSE, PROSE, PROSE])


def test_odd_pages(spark):
    pages = [None, "", "<", "<p>a &amp; b", "x" * 70_000, "<div>" * 3000 + "deep", "One.", "One."]
    df = spark.createDataFrame([(k, p, 1) for k, p in enumerate(pages)], "page_id int, html string, n_chars int")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in with_main_text(df).collect()}
    assert got == {0: ("", 0), 1: ("", 0), 2: ("<", 1), 3: ("a & b", 5), 4: ("x" * 70_000, 70_000), 5: ("deep", 4), 6: ("One.", 4), 7: ("One.", 4)}
    assert with_main_text(df.limit(0)).count() == 0
