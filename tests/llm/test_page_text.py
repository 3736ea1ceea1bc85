"""Main texts of made-up web pages, and tree alignment against a plain recursion."""

import random
from functools import lru_cache

import pytest

from reelscope.llm.page_text import main_texts
from reelscope.llm.page_tree import match, read_page


def blocks(html):
    return [t for t in read_page(html)[2] if t]


@pytest.mark.parametrize("html, wanted", [
    ("", []),
    ("plain &lt;b&gt; text", ["plain <b> text"]),
    ("<p>one<p>two<br>lines &amp;\n more<div>three", ["one", "two lines & more", "three"]),
    ("<p><b>bold <i>both</b> on</i><table><tr><td>a<td>b</table>", ["bold both on", "a", "b"]),
    ("<nav>menu</nav><header>site</header><article><header><h1>Title</h1></header><p>Text</p></article><footer>end</footer>", ["Title", "Text"]),
    ("<body class='has-sidebar'><div id=left-sidebar>x</div><main>Text<div class='ad-slot'>buy</div> more</main>aside", ["Text", "more"]),
    ("<script>var t='</p><p>no</p>';</script><style>p{}</style><p>yes</p><!-- <p>no</p> -->", ["yes"]),
    ("<article>Text<section class=comments><article class=comment>reply</article></section></article>", ["Text"]),
    ("<ul><li><a href=/a>A</a><li><a href=/b>B</a></ul><p>See <a href=/c>C</a>.</p>", ["See C."]),
    ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", ["a", "b", "c", "d"]),
    ("<div>" * 3000 + "deep" + "</div>" * 10, ["deep"]),
    ("<article><p>cut off &am", ["cut off &am"]),
])
def test_blocks_of_a_page(html, wanted):
    assert blocks(html) == wanted


def test_alignment_pairs_the_most_nodes():
    rng = random.Random(3)

    def grown(depth):
        return [rng.choice("ab"), rng.choice([None, 1, 2, 3]), [grown(depth - 1) for _ in range(rng.randrange(4))] if depth else []]

    def best(a, b):
        @lru_cache(None)
        def upto(i, j):
            if not i or not j:
                return 0
            x, y = a[2][i - 1], b[2][j - 1]
            pair = upto(i - 1, j - 1) + best(x, y) if x[0] == y[0] else 0
            return max(upto(i - 1, j), upto(i, j - 1), pair)

        return 1 + (a[1] is not None and a[1] == b[1]) + upto(len(a[2]), len(b[2]))

    for _ in range(200):
        a, b = grown(3), grown(3)
        score, keys = match(a, b)
        assert score == best(a, b)
        assert len(keys) <= score


def page(title, *texts):
    """A made-up page whose template is not named by its markup."""
    said = "".join(f"<div><p>{t}</p></div>" for t in texts)
    return f"<div><p>Example Times, est. 1999</p></div><div><h1>{title}</h1>{said}</div><div><p>All content belongs to us.</p></div>"


def test_text_common_to_a_host_is_left_out(spark):
    rows = [(i, f"https://News.example.org/{i}?q=1", page(f"Title {i}", *(f"Text {i} {k} is about one thing of many." for k in range(i % 4 + 1)))) for i in range(12)]
    rows += [(100 + i, f"http://small.example.org/{i}", page(f"Title {i}", "Text")) for i in range(3)]
    rows += [(200 + i, "http://copies.example.org/", page("Same", "A long text that each copy of this page repeats", f"Copy {i}")) for i in range(9)]
    rows += [(300, None, None), (300, None, None), (None, "no url", ""), (301, "http://[bad", "<p>x")]
    pages = spark.createDataFrame([(*r, 1, "x") for r in rows], "page_id long, url string, html string, host int, texts string")
    found = main_texts(pages.repartition(4)).collect()
    assert len(found) == len(rows)
    got = {r.page_id: r.text for r in found}
    for i in range(12):
        assert got[i].split("\n") == [f"Title {i}", *(f"Text {i} {k} is about one thing of many." for k in range(i % 4 + 1))]
    assert got[101] == "Example Times, est. 1999\nTitle 1\nText\nAll content belongs to us."
    assert got[203].split("\n")[1:4] == ["Same", "A long text that each copy of this page repeats", "Copy 3"]
    assert (got[300], got[None], got[301]) == ("", "", "x")
    assert main_texts(pages.limit(0)).count() == 0
