"""Main text of pages: template lines go, the article stays whole; broken markup and odd rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from sentinela.llm.main_text import common_lines, main_texts, page_lines


def texts(html):
    return [line.text for line in page_lines(html)]


def test_blocks_entities_and_broken_markup():
    html = (
        '<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><nav><ul><li>Menu</li></ul></nav><!-- a > b -->'
        '<div class="ad"><div>Buy</div> now</div><article><h1>Fish &amp; chips</h1><p><b>One\n two<br>three<p>Four <a href="x>y">five</a>'
        '<script>var t="</p>";</script></p><div id="comments"><p>First!</p></div><form>Mail</form></article><footer>&copy;</footer>'
    )
    assert texts(html) == ["Fish & chips", "One two three", "Four five"]
    assert texts("<nav><a>Home</a><article><p>Text after an open menu") == ["Text after an open menu"]
    assert texts("2 < 3 and <b>4</b> > 3") == ["2 < 3 and 4 > 3"]
    assert texts("<script>never closed <p>x</p>") == [] == texts("")


def test_ids_made_from_headings_are_no_page_parts():
    body = (
        '<section id="related-work"><h2>Related work</h2><p>Others did this.</p></section><section id="header-files"><p>Include them.</p></section>'
        '<h2 id="notice-period">Notice period</h2><div class="section" id="comments"><p>Comments begin with a mark.</p></div>'
        '<div class="share-buttons">Tweet</div><div id="ad-7">Buy</div>'
    )
    kept = ["Related work", "Others did this.", "Include them.", "Notice period", "Comments begin with a mark."]
    assert texts(f"<article>{body}<p class='promotion-rules'>Rules.</p></article>") == [*kept, "Rules."]
    assert texts(body + '<div class="ad-top-left-7">Buy</div>') == kept


def test_common_lines_is_a_longest_common_subsequence():
    rng = np.random.default_rng(1)
    for _ in range(40):
        a, b = (["abcdefghij"[k] for k in rng.permutation(10)[: rng.integers(0, 8)]] for _ in range(2))
        in_a, in_b = common_lines(a, b)
        assert [a[i] for i in sorted(in_a)] == [b[i] for i in sorted(in_b)]
        inside = lambda part: (lambda rest: all(x in rest for x in part))(iter(b))
        assert len(in_a) == max(n for n in range(len(a) + 1) for part in combinations(a, n) if inside(part))
    assert common_lines(["x"] * 50_000, ["x"] * 50_000) == (set(range(50_000)),) * 2


def test_template_lines_go_and_articles_stay(spark):
    plain = lambda i: f"<div>Daily News</div><div>Story {i} begins here and is long enough.</div><p>It ends as number {i} does.</p><div>All rights reserved</div>"
    marked = lambda i: f"<div>Top</div><article><p>Quoted by both pages.</p><p>Own text {i}, which is by far the longer part of it.</p><p><a>More stories</a></p></article>"
    rows = [(i, f"https://News.example/{i}", plain(i)) for i in range(4)]
    rows += [(10, "http://b.example/x/1", marked(1)), (11, "http://b.example/x/2?q=1", marked(2))]
    rows += [(20, "http://c.example/a", plain(7)), (21, "http://c.example/a#top", plain(7))]
    rows += [(30, None, plain(8)), (31, None, None), (None, "no url", ""), (32, "http://d.example", "<p>" + "word " * 100_000)]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, text string, host int")
    found = {r.page_id: r.text for r in main_texts(pages.coalesce(1)).collect()}
    assert len(found) == len(rows)
    for i in range(4):
        assert found[i] == f"Story {i} begins here and is long enough.\n\nIt ends as number {i} does."
    assert found[10] == "Quoted by both pages.\n\nOwn text 1, which is by far the longer part of it." and found[11].endswith("part of it.")
    assert found[20] == found[21] and found[20].startswith("Daily News\n\nStory 7")
    assert found[30].startswith("Daily News") and found[31] == found[None] == ""
    assert len(found[32]) == 499_999
    assert main_texts(pages.limit(0)).count() == 0


def test_long_templates_go_however_the_pages_are_dealt(spark):
    top, bottom = "Daily News of the town and its surroundings. " * 4, "All rights reserved, as on every other page. " * 3
    page = lambda i: f"<div>{top}</div><div>{'Even' if i // 2 % 2 else 'Odd'} days</div><p>Story {i} is short.</p><div>{bottom}</div>"
    pages = spark.createDataFrame([(i, f"http://news.example/{i:03}", page(i)) for i in range(40)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_texts(pages).collect()}
    # each heading is shared with one neighbour only, on either side
    assert found == {i: f"Story {i} is short." for i in range(40)}


def test_notices_that_pages_repeat_inside_main_go(spark):
    page = lambda i: f"<p>Top</p><main><div>Our offices are closed on Monday.</div><p>Story {i} is told here.</p><article><p>Quoted by all pages.</p></article></main>"
    pages = spark.createDataFrame([(i, f"http://news.example/{i}", page(i)) for i in range(6)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_texts(pages).collect()} == {i: f"Story {i} is told here.\n\nQuoted by all pages." for i in range(6)}
