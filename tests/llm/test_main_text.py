"""Main text of pages: hand-made pages, and the cut against trying every labelling. All page texts are made up."""

import random

import pytest

from vidpulse.llm.main_text import edges, extract_main_text, main_text, minimum_cut, page_articles, read_blocks, surplus

LONG = "Rivers carry sand to the coast, where waves sort it by size, and the wind takes the finest grains far inland to build dunes there."
OTHER = "Fences and grass slow the wind near the ground, so that grains settle and the dune grows towards the sea over many quiet summers."


def test_article_among_everything_else():
    page = f"""<!DOCTYPE html><html><head><title>Dunes</title><style>p > b {{}}</style></head><body class="has-sidebar comments-open">
    <header class="site-header"><a href="/">Home</a></header><div id="cookie-notice"><p>{LONG}</p></div>
    <div class="wrapper"><nav><ul><li><a href="/a">Sand</a><li><a href="/b">Sea</a></ul></nav>
    <article class="post"><header><h1>How  dunes&nbsp;grow</h1></header><script>if (a < b) document.write("<p>no</p>");</script>
    <p>{LONG}<p><b>Short</b> &amp; clear.<br>Next line.<aside>{OTHER}</aside><div class="ad">{OTHER}</div>
    <ul><li>one<li>two</ul><form action="/join"><label>Your address</label> <input name=q></form><p>{OTHER}</article>
    <section id="comments"><article class="comment"><p>{LONG}</p></article></section></div>
    <div class="sidebar"><p>{OTHER}</p></div><footer>&copy; the makers</footer></body></html>"""
    assert main_text(page).split("\n\n") == ["How dunes grow", LONG, "Short & clear. Next line.", "one", "two", OTHER]


def test_page_without_article_element():
    page = f'<div id="menu"><a href="/">Home</a> <a href="/all">All pages</a></div><h2>Dunes</h2><p>{LONG}</p><p>Yes.</p><p>{OTHER}</p><p><a href="/more">More</a></p>'
    assert main_text(page).split("\n\n") == ["Dunes", LONG, "Yes.", OTHER]


def test_form_around_the_page():
    assert main_text(f'<form id="page"><article><p>{LONG}</p><form><p>{OTHER}</p></form></article></form>') == LONG


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), (" \n ", ""), ("<article>1 < 2 and 3 > 2</article>", "1 < 2 and 3 > 2"), ("<article>a<!-- b -->c</article>", "ac"),
    ("<article>a<p title='x > y'>b</article>", "a\n\nb"), (f"<article>&#{'9' * 5000};&#{'0' * 5000}65;&#xD800;</article>", "�A�"),
    ("<article>kept<p class=", "kept"), ("<article>x</b></div></article>", "x"), ("<article>kept<script>never closed", "kept"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", ["<p>" + " " * 3_000_000 + "x", "<b>" * 50_000 + "<div>x</div>" * 50_000, "<p>ab " * 50_000, '<a ="' * 200_000, "<" * 300_000])
def test_time_grows_with_the_page(page):
    assert len(main_text(page)) <= len(page)


def test_cut_costs_least():
    dice = random.Random(5)
    for _ in range(300):
        n = dice.randrange(8)
        capacity = [{} for _ in range(n)]
        for i in range(n):
            for j in range(i):
                if dice.random() < 0.4:
                    capacity[i][j] = capacity[j][i] = dice.randrange(9)
        excess = [dice.randint(-12, 12) for _ in range(n)]

        def cost(kept, excess=excess, capacity=capacity):
            return (sum(max(0, -x if i in kept else x) for i, x in enumerate(excess))
                    + sum(c for i, near in enumerate(capacity) for j, c in near.items() if i < j and (i in kept) != (j in kept)))

        ways = [{i for i in range(n) if way >> i & 1} for way in range(1 << n)]
        assert {i for i, kept in enumerate(minimum_cut(excess, capacity)) if kept} == min(ways, key=lambda kept: (cost(kept), len(kept)))


def test_related_blocks_are_joined_across_an_advert():
    blocks = read_blocks(f"<div><p>{LONG}</p><div class=ad>x</div><p>ok</p></div>")
    near = edges(blocks)
    assert near[2][0] > 0 < near[2][1] and surplus(blocks[0]) > 0 > surplus(blocks[1])


def test_rows_of_a_table(spark, odd):
    pages = spark.createDataFrame([(1, "u", f"<p>{LONG}", "x"), (1, "u", f"<p>{LONG}", "x"), (None, None, None, "y"), (2, "v", "", None)], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == sorted([(1, "u", LONG), (1, "u", LONG), (None, None, ""), (2, "v", "")], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
    found = page_articles(spark, odd)
    assert found.count() == spark.read.parquet(f"{odd}/pages.parquet").count() and found.where("n_chars > 0 and text not like '%track(%'").count() > 200
