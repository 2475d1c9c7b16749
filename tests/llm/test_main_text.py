"""Main texts of made-up pages, and the cut against all labellings."""

import itertools
import random

import pytest

from searchmatch.llm import main_text as m

PAGES = {
    None: "", "": "", "no markup at all, just a line of text.": "no markup at all, just a line of text.", "<p>": "",
    "<nav><a>x</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree.<p>Four\n\n five.</article><footer>&copy; 2020, all rights</footer>":
        "A & B One two three. Four five.",
    "<body><div class='top-menu'><a>Home</a> <a>About</a></div><div class='post-content'><p>It was a long, cold night.</p>"
    "<div class='advert'><p>Buy this now, it is cheap.</p></div><p>Then came day.</p><script>var a='</p>'</script></div>"
    "<section id='comments'><p>Nice text, I liked it a lot!</p></section><aside><p>More long texts for you, dear reader.</p></aside>":
        "It was a long, cold night. Then came day.",
    "<main><header><h1>Title</h1></header><p>Text, and more text.</p><form>Your name: <input></form></main><div class='cookie-notice'>We use cookies, as all do.</div>":
        "Title Text, and more text.",
    # plain pages, without names that tell content from the rest
    "<h1>Moving house</h1><p>Pack early.</p><ul><li>boxes</li><li>tape</li></ul><p>Ask your friends for help, and feed them.</p>":
        "Moving house Pack early. boxes tape Ask your friends for help, and feed them.",
    "<p><a href='/'>Home</a></p><h2>Owls</h2><p>Owls hunt at night.</p><p>They hear well</p><p><a href='/2'>Next page</a></p>":
        "Owls Owls hunt at night. They hear well",
    "<p>Before the picture.</p><svg/><p>After it, the text goes on.</p><iframe src='x'/><p>And on.</p>":
        "Before the picture. After it, the text goes on. And on.",
    "<div><a>One</a> <a>Two</a> <a>Three</a></div><div><div>The lake froze over in the first week of the year.</div><div>Children skated</div></div><div><a>Four</a></div>":
        "The lake froze over in the first week of the year. Children skated",
    "<table><tr><th>Stop</th><th>Time</th></tr><tr><td>Mill</td><td>nine</td></tr></table><p>Buses leave on time.</p>":
        "Stop Time Mill nine Buses leave on time.",
    "<blockquote>Nothing is lost, he said.</blockquote><pre>one  two\nthree</pre><dl><dt>Mill</dt><dd>a place to grind corn</dd></dl>":
        "Nothing is lost, he said. one two three Mill a place to grind corn",
    # pages with such names
    "<div id='header'><h1>The Daily</h1></div><div class='entry'><h2>Storm</h2><p>Trees fell.</p><ul><li>oak</li><li>ash</li></ul></div><div id='footer'>Call us, or write.</div>":
        "Storm Trees fell. oak ash",
    "<div class='sidebar'><p>Read more about rivers, lakes and seas here.</p></div><article><svg class='icon'/><p>The river rose.</p><figure><img><figcaption>The bridge on Monday</figcaption></figure></article>":
        "The river rose. The bridge on Monday",
    "<header><nav><ul><li><a>A</a></li><li><a>B</a></li></ul></nav></header><main><h1>Bread</h1><p>Flour, water, salt.</p><div class='newsletter'>Get our letters, every week.</div><p>Wait a day.</p></main>":
        "Bread Flour, water, salt. Wait a day.",
}


@pytest.mark.parametrize("html", PAGES)
def test_made_up_pages(html):
    assert m.main_text(html, m.trained_weights()) == PAGES[html]


def test_the_cut_is_the_cheapest_labelling():
    draw = random.Random(9)
    for _ in range(200):
        n = draw.randint(1, 7)
        edges = {(a, b): draw.random() for a in range(n + 2) for b in range(n + 2) if a != b and draw.random() < 0.5}
        edges.pop((n, n + 1), None)
        capacities = [{} for _ in range(n + 2)]
        for (a, b), c in edges.items():
            capacities[a][b] = c
            capacities[b].setdefault(a, 0.0)
        price = lambda side: sum(c for (a, b), c in edges.items() if a in side and b not in side)
        best = min(price({n, *inner}) for k in range(n + 1) for inner in itertools.combinations(range(n), k))
        side = m.source_side(capacities, n, n + 1)
        assert n in side and n + 1 not in side and abs(price(side) - best) < 1e-6


def test_many_blocks_and_deep_pages():
    page = "<article>" + "<div><p>Some words, here.</p></div>" * 5_000 + "<div>" * 3_000 + "end." + "</article>"
    assert m.main_text(page, m.trained_weights()).count("Some words, here.") == 5_000


def test_rows_stay(spark):
    frame = spark.createDataFrame([(1, "<p>a b, c.</p>"), (1, "<p>a b, c.</p>"), (None, None)], "page_id long, html string").selectExpr("*", "1 text")
    assert sorted(r.text for r in m.extract_main_text(frame).collect()) == ["", "a b, c.", "a b, c."]
    assert m.extract_main_text(frame.limit(0)).collect() == []
