"""Main text of small made-up pages."""

import random

from fleetlife.llm.html_text import common_lines, extract_main_text, main_text, text_blocks


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0] + [0] * len(b) if not row else row
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_alignment_is_longest():
    rng = random.Random(4)
    for kinds in [25] * 150 + [3] * 150 + [8] * 150:
        a, b = ([rng.randrange(kinds) for _ in range(rng.randint(0, 40))] for _ in range(2))
        found = common_lines(a, b)
        assert found == sorted(found) and len(found) == lcs_length(a, b)
        it = iter(b)
        assert all(a[i] in it for i in found)
    assert common_lines([0, 1, 0, 2], [1, 0, 2]) == [1, 2, 3]


def test_article_text_stays_whatever_its_name():
    def text(html):
        return main_text(text_blocks(html.encode()), set())
    assert text("<main><header>Site name</header><p>Text</p></main>") == "Text"
    assert text("<article><header><h1>Title</h1></header><p>Text</p></article>") == "Title\nText"
    assert text('<article><section id="related-work"><p>Work</p></section><p class="share-price">9</p></article>') == "Work\n9"
    assert text('<article><p>Text</p><div class="share-buttons">Send</div><div id="comments">Nice</div></article>') == "Text"


ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- x --><div class="ad">Buy %d</div>
<header>Site</header><article><header><h1>Title &amp; &eacute;</h1></header><p><b>First
 line<br>of text.<p>Second %s<a href="/x">link</a>.</p><div class="comments"><p>Nice!</p></div>
<p><a href="/next">Read more</a></p></article><aside>Side</aside><form>Mail</form><footer>&copy; us"""
PLAIN = """<body><div>Our site</div><div>Menu</div><p>Text number %d</p><p>Same words</p><div>Imprint</div></body>"""


def test_pages(spark):
    rows = [(1, "http://a.example.org/x/1", ARTICLE % (1, "A ")), (2, "http://a.example.org/x/2?q=1", ARTICLE % (2, "B ")),
            (3, "https://b.example.org/1", PLAIN % 1), (4, "https://B.example.org/2#t", PLAIN % 2),
            (5, "https://c.example.org/1", PLAIN % 5), (6, None, PLAIN % 6), (7, "http://d.example.org", None),
            (8, "no url", ""), (9, "https://e.example.org/1", PLAIN % 9), (10, "https://e.example.org/2", PLAIN % 9),
            (1, "http://a.example.org/x/1", ARTICLE % (1, "A ")), (11, "http://f.example.org", "<div <p>a &lt; b<" + "<b>" * 5000)]
    df = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, text string")
    result = extract_main_text(df)
    assert result.columns == ["page_id", "url", "html", "text"]
    got = {r.page_id: r.text for r in result.collect()}
    assert result.count() == len(rows)
    assert got[1] == "Title & é\nFirst line of text.\nSecond A link."
    assert got[3] == "Text number 1" and got[4] == "Text number 2"
    whole = "Our site\nMenu\nText number %d\nSame words\nImprint"
    assert [got[i] for i in (5, 6, 9, 10)] == [whole % 5, whole % 6, whole % 9, whole % 9]
    assert got[7] == got[8] == ""
    assert "a < b" in got[11]
    assert extract_main_text(df.limit(0)).count() == 0
