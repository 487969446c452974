"""Main text of pages made up for the test."""

from __future__ import annotations

import time

from skiffle.llm.main_text import ARTICLE, LEFT_OUT, extract_main_text, page_blocks

MARKED = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var a = "</p><article>no";</script></head>
<body><header><h1>Site</h1></header><nav><ul><li>Home<li>About</ul></nav><div class="cookie-notice">We use cookies</div>
<article class="post"><header><h1>Caf&eacute; &lt;1&gt;</h1></header><p>One <b>bold</b>&nbsp;word<br>and
 more<p>Second &#8220;x&#8221;<div class="ad">Buy!</div><!-- <p>gone</p> --><ul><li>a<li>b</ul>
<aside>Aside</aside><form><input>Name</form><section id="comments"><p>First!</p></section><p style="display: none">hid</p>tail</article>
<div class="sidebar"><p>Links</p></div><footer>&copy; x</footer></body></html>"""


def test_marked_article():
    blocks = page_blocks(MARKED)
    assert [text for part, text in blocks if part == ARTICLE] == ["Café <1>", "One bold word and more", "Second “x”", "a", "b", "tail"]
    assert {"Home", "We use cookies", "Buy!", "First!", "Links"} <= {text for part, text in blocks if part == LEFT_OUT}


def test_odd_markup():
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> <br></p>") == []
    assert [x for _, x in page_blocks("a < b <p>c</div></p>d<script>never closed")] == ["a < b", "c", "d"]
    assert [x for _, x in page_blocks("<p" + " x" * 50_000 + ">end<")] == ["end<"]


def test_article_text_under_telling_ids_and_stray_quotes():
    """Headings named after their subject, quotes out of place and formulas belong to the article."""
    subjects = ["related-work", "hidden-costs", "social-impact", "footer"]
    parts = [f'<h2 id="{x}">About {x}</h2>' for x in subjects] + ['<p id="share-prices">Prices</p>', '<table class="widget-sizes"><tr><td>Sizes</table>']
    parts += ["<p title=it's>One</p><p>Two</p><p>It's three</p>", '<p class="lead"">Lead</p>']
    parts += ["<p>Area <math><mi>a</mi><mo>=</mo><msup><mi>r</mi><mn>2</mn></msup><annotation>a=r^2</annotation></math> only</p>"]
    asides = '<div class="site-footer">F</div><div id="ad-slot-2">A</div><ul class="share-buttons"><li>S</ul><div class="related-posts">R</div>'
    found = [text for part, text in page_blocks(f"<article>{''.join(parts)}{asides}</article>") if part == ARTICLE]
    assert found == [f"About {x}" for x in subjects] + ["Prices", "Sizes", "One", "Two", "It's three", "Lead", "Area a=r2 only"]


def test_long_pages_with_stray_signs_take_linear_time():
    started = time.process_time()
    for piece in ("<p a='>", '<p a=">x', "<a <b ", "<p '\"", "</p x"):
        page_blocks(piece * 60_000)
    assert time.process_time() - started < 20


def test_unmarked_pages_lose_what_their_host_repeats(spark):
    """Without marked parts, menus and footers show by their repetition; the same words on another host stay."""
    top, bottom = "Start News Sport Weather Contact Imprint", "All rights reserved by the example publishing house"
    page = lambda k: f"<div>{top}</div><div>Story {k} tells of {k} things that happened on day {k}</div><div>{bottom}</div>"
    rows = [(k, f"http://A.example.com/{k}", page(k), "x") for k in range(6)]
    rows += [(10, "https://b.example.com/", page(10), "x"), (11, None, None, "x"), (12, "c", "", "x"), (13, "http://a.example.com/m", MARKED, "x")]
    rows += [rows[0]]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((r["page_id"], r["text"]) for r in extract_main_text(frame).collect())
    story = lambda k: f"Story {k} tells of {k} things that happened on day {k}"
    assert found == sorted(
        [(0, story(0))]
        + [(k, story(k)) for k in range(6)]
        + [(10, f"{top}\n{story(10)}\n{bottom}"), (11, ""), (12, ""), (13, "Café <1>\nOne bold word and more\nSecond “x”\na\nb\ntail")]
    )
    assert extract_main_text(frame.where("false")).count() == 0


def test_marked_menus_do_not_shift_what_is_repeated(spark):
    """Pages without a marked article keep all of it, and lose their repeated line, behind a menu that is left out."""
    menu = "".join(f"<li>Entry {k}</li>" for k in range(15))
    line = "All rights reserved by the example publishing house"
    story = lambda k: [f"Story {k} begins", f"It tells of {k} things", f"and ends on day {k}"]
    page = lambda k: f"<nav><ul>{menu}</ul></nav>{''.join(f'<div>{x}</div>' for x in story(k))}<div>{line}</div><footer>Imprint {k}</footer>"
    frame = spark.createDataFrame([(k, "http://a.example.com/", page(k)) for k in range(5)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(frame).collect()} == {k: "\n".join(story(k)) for k in range(5)}


def test_print_views_keep_the_article(spark):
    """An unmarked article that also has a print view loses its menu, but no text on either page."""
    menu = "Start News Sport Weather Contact Imprint"
    story = lambda k: [f"Story {k} tells of {k} things that happened", f"on day {k} in the town of {k} and thereafter"]
    made = lambda blocks: "".join(f"<div>{x}</div>" for x in blocks)
    rows = [(k, "http://a.example.com/", made([menu, *story(k)])) for k in range(5)]
    rows += [(9, "http://a.example.com/print", made([*story(3), "Printed from example.com"]))]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: "\n".join(story(k)) for k in range(5)} | {9: "\n".join([*story(3), "Printed from example.com"])}


def test_marked_articles_lose_the_runs_that_their_host_repeats(spark):
    """Links to share an article go from its text; a common heading, a sentence of some articles and small sites keep all."""
    share = ["Share", "Send by mail", "Print this"]
    story = lambda k: ["Summary", f"Story {k} tells of {k} things"] + ["The same sentence stands in half of the articles"] * (k % 2)
    page = lambda k: f"<article>{''.join(f'<p>{x}</p>' for x in [*story(k), *share])}</article>"
    rows = [(k, "http://a.example.com/", page(k)) for k in range(12)] + [(20 + k, "http://b.example.com/", page(k)) for k in range(5)]
    rows += [(30, "http://a.example.com/", f"<article>{''.join(f'<p>{x}</p>' for x in share)}</article>"), rows[0]]
    found = sorted((r["page_id"], r["text"]) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    expected = [(k, "\n".join(story(k))) for k in [0, *range(12)]] + [(20 + k, "\n".join([*story(k), *share])) for k in range(5)]
    assert found == [*expected, (30, "\n".join(share))]
