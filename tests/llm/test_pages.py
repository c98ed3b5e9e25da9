"""Wrappers of made-up pages whose template shows only by comparison."""

import pytest

from feedlake.llm import pages


def page(i, around=""):
    return f"<html><body{around}><div class=slogan>We write</div><main><h1>Tale {i}</h1><p>It is about {i}</main></body></html>"


def texts(spark, rows, parts):
    table = spark.createDataFrame([(i, "http://a.example.org/x", h) for i, h in enumerate(rows)], "page_id long, url string, html string")
    return [r.text for r in pages.extract(table.repartition(parts)).orderBy("page_id").collect()]


def test_pages_in_many_partitions_and_copies(spark):
    rows = [page(i) for i in range(6)] + [page(0)] * 30
    want = [f"Tale {i}\nIt is about {i}" for i in [*range(6), *[0] * 30]]
    assert texts(spark, rows, 1) == want and texts(spark, rows, 36) == want


def test_classes_that_contain_a_listed_word(spark):
    rows = [page(i, " class='single-post has-sidebar'").replace("<main>", "<div class='content no-sidebar'>").replace("</main>", "</div><div class='big sidebar'>Other {i}</div>") for i in range(5)]
    assert texts(spark, rows, 2) == [f"Tale {i}\nIt is about {i}" for i in range(5)]


def test_inline_elements_stay_in_their_block(spark):
    rows = [page(i).replace("It is", "<span class='share'>It <a class=link href='/x'>is</a></span>") for i in range(4)]
    assert texts(spark, rows, 2) == [f"Tale {i}\nIt is about {i}" for i in range(4)]


def test_site_header_goes_and_article_header_stays(spark):
    rows = [page(i, f"><header>Site {i}</header").replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>") for i in range(4)]
    assert texts(spark, rows, 2) == [f"Tale {i}\nIt is about {i}" for i in range(4)]


def test_long_lists_deep_trees_and_open_tags(spark):
    items = [[f"item {i} {k}" for k in range(10_000 + i)] for i in range(3)]
    rows = [f"<main><ul><li>{'<li>'.join(x)}</ul></main>" for x in items]
    assert texts(spark, rows, 1) == ["\n".join(x) for x in items]
    deep = [f"{'<div>' * 5_000}deep {i}{'</div>' * 5_000}<p>after {i}" for i in range(3)]
    assert texts(spark, deep, 1) == [f"deep {i}\nafter {i}" for i in range(3)]
    assert texts(spark, ["<a" * 200_000 + "><p>end</p>"], 1)[0].endswith("end")


@pytest.mark.parametrize("part", [1000, 50])
def test_wrappers_learn_from_every_page_of_a_host(spark, part):
    """Made-up pages of one host: the motto changes on the hundred or so with the smallest hashes and is the same on twice as many others."""
    page = lambda i, motto: f'<html><body><article><p class="story">Story {i}</p></article><div class="motto">{motto}</div></body></html>'
    made = [(f"http://one.example/{i}", page(i, f"Motto {i}" if i < 200 else "Always the same"), i < 200) for i in range(600)]
    rows = spark.createDataFrame(made, "url string, html string, changes boolean").filter("(xxhash64(html) < 0) = changes")
    motto = next(n.path for n, text in pages.parse(made[0][1])[1] if text == "Motto 0")
    assert [(r.host, r.template) for r in pages.wrappers(rows, part).collect()] == [("one.example", [motto])]
