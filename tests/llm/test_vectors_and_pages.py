"""Vector searches against brute force, and main text of small made-up pages."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import inner_products, main_text, neighbours


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 20))
    rows = centres[rng.integers(0, 12, 900)] + 0.4 * rng.normal(size=(900, 20))
    rows[100:400] = rows[100]  # one vector holds a third of the table
    return {i * 2: x for i, x in enumerate(rows)}


def frame(spark, vectors, extra=()):
    rows = [(int(i), x.tolist(), "x") for i, x in vectors.items()] + list(extra)
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string").repartition(4)


ODD = [(-1, None, "x"), (-20, [], "x"), (-2, [None] * 20, "x"), (-40, [float("nan")] * 20, "x"), (-3, [float("inf")] * 20, "x")]


def test_nearest_finds_most_of_the_true_neighbours(spark, vectors):
    data = frame(spark, vectors, [*ODD, (-60, [0.0] * 20, "x")])
    found = neighbours.nearest(data, F.col("vec_id") % 20 == 0, k=10).toPandas()
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = 0
    for query in ids[ids % 20 == 0]:
        distance = np.sqrt(((matrix - vectors[query]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert own["score"].to_numpy() == pytest.approx([distance[ids == x][0] for x in own["vec_id"]], abs=1e-12)
        assert list(zip(own["score"], own["vec_id"], strict=True)) == sorted(zip(own["score"], own["vec_id"], strict=True))
        hits += len(set(own["vec_id"]) & set(ids[np.lexsort((ids, distance))[:10]]))
    assert hits >= 0.9 * len(found)
    assert found["query_id"].nunique() == 90


def test_few_vectors_are_all_found(spark, vectors):
    few = {i: vectors[i] for i in (0, 2, 4, 6)}
    found = neighbours.nearest(frame(spark, few), F.lit(True), k=10).collect()
    assert {(x["query_id"], x["vec_id"]) for x in found} == {(a, b) for a in few for b in few if a != b}


def test_largest_products_are_exact(spark, vectors, monkeypatch):
    monkeypatch.setattr(inner_products, "FIRST_ROWS", 16)
    monkeypatch.setattr(inner_products, "ROW_BLOCK", 100)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 40)
    monkeypatch.setattr(inner_products, "CHUNK", 32)
    lengths = np.random.default_rng(4).lognormal(size=len(vectors))
    whole = {i: np.floor(20 * x * n).astype(int) for (i, x), n in zip(vectors.items(), lengths, strict=True)}
    whole[0] = np.zeros(20, int)
    rows = [(i, x.tolist()) for i, x in whole.items()] + [(-1, None), (-10, [None] * 20), (-20, [])]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    found = inner_products.largest_products(data, F.col("vec_id") % 10 == 0, k=5).collect()
    expected = set()
    for query in (x for x in whole if x % 10 == 0):
        best = sorted((-int(whole[query] @ x), i) for i, x in whole.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {(x["query_id"], x["rank"], x["vec_id"], x["score"]) for x in found} == expected


def test_short_vectors_meet_few_queries(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 25)
    monkeypatch.setattr(inner_products, "ROW_BLOCK", 50)
    queries = spark.createDataFrame([(i, float(i // 25 * 10)) for i in range(100)], "id long, needed double")
    rows = spark.createDataFrame([(i, float(i % 40)) for i in range(400)], "id long, length double")
    asked, met = inner_products.meeting_blocks(queries, rows)
    place = ["level", "query_block", "block"]
    pairs = asked.select(*place, F.col("id").alias("query"), "needed").join(met.select(*place, "id", "length"), place)
    found = [(x["query"], x["id"]) for x in pairs.filter("length >= needed").collect()]
    assert sorted(found) == [(q, i) for q in range(100) for i in range(400) if i % 40 >= q // 25 * 10]
    assert met.count() < 4 * 400 * 0.8


def test_empty_tables(spark):
    assert neighbours.nearest(frame(spark, {}), F.lit(True)).count() == 0
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert inner_products.largest_products(empty, F.lit(True)).count() == 0


FIRST = "The first paragraph of the story says rather a lot about the matter at hand."
SECOND = "Its second paragraph &amp; the last one is long as well,\n and goes   on for a while."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>var x = "<p>no</p>";</script></head>
<body><header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site, as every site does, for all kinds of reasons.</p></div>
<div id=content><article><h1>A headline</h1><p><b>{FIRST}</b><br><p>{SECOND}</p><form><p>Subscribe now</p></form></article>
<section class="comments"><p>I am a reader, and my comment is long enough to look like a paragraph.</p></section></div>
<aside><p>More stories that are described here at some length, to look like text.</p></aside>
<footer><p>&copy; 2024 Someone. All rights reserved, in every country of the world.</p></footer></body></html>"""


def test_main_text_is_the_article():
    expected = ["A headline", FIRST, "Its second paragraph & the last one is long as well, and goes on for a while."]
    assert main_text.main_text(PAGE) == "\n".join(expected)


LONG = [f"Paragraph {i} " + "of a long story " * 35 + "ends." for i in range(5)]
ITEMS = [f"Short item number {i}" for i in range(10)]


@pytest.mark.parametrize("name", ["article", "main", "div class=entry-content"])
def test_all_sections_of_an_article_are_kept(name):
    first = "".join(f"<p>{x}</p>" for x in LONG)
    second = "<h2>In short</h2><ul>" + "".join(f"<li>{x}</li>" for x in ITEMS) + "</ul>"
    page = f"<nav>Menu</nav><{name}><section>{first}</section><section>{second}</section></{name.split()[0]}>"
    assert main_text.main_text(page).split("\n") == [*LONG, "In short", *ITEMS]


@pytest.mark.parametrize("name", ["article", "div"])
def test_bare_text_beside_paragraphs_is_kept(name):
    quote = "".join(f"<p>{x}</p>" for x in LONG)
    page = f"<{name}>{FIRST * 9} <b>Bold</b> end.<blockquote>{quote}</blockquote>{FIRST * 9}</{name}>"
    assert main_text.main_text(page).split("\n") == [f"{FIRST * 9} Bold end.", *LONG, FIRST * 9]


@pytest.mark.parametrize(
    "tag", ["main class=has-sidebar", "div class='post category-social'", "div class=no-sidebar", "form", "div class=widget"]
)
def test_marks_on_the_whole_page_do_not_lose_it(tag):
    text = "".join(f"<p>{x}</p>" for x in LONG)
    page = f"<{tag}><div class=share-buttons>Share this</div><article>{text}</article></{tag.split()[0]}>"
    assert main_text.main_text(page).split("\n") == LONG


def test_comments_longer_than_the_article_are_left_out():
    comments = "".join(f"<article class=comment><p>{x}</p></article>" for x in LONG)
    assert main_text.main_text(f"<article><p>{FIRST}</p></article><div class=comment-list>{comments}</div>") == FIRST


@pytest.mark.parametrize(
    "tag", ["div class=sidebar", "aside", "div id=cookie-notice", "section class=comments", "header", "form", "div class=related-posts"]
)
@pytest.mark.parametrize("article", ["article", "div class=post", "div"])
def test_longer_asides_never_replace_the_article(tag, article):
    own = "".join(f"<p>{x}</p>" for x in LONG[:2])
    other = "".join(f"<p>{x}</p>" for x in LONG * 3)
    for teasers in (other, f"<article>{other}</article>" * 2):
        aside = f"<{tag}>{teasers}</{tag.split()[0]}>"
        assert main_text.main_text(f"{aside}<{article}>{own}</{article.split()[0]}>{aside}").split("\n") == LONG[:2]


def test_quotes_outside_values_are_plain_characters():
    page = "<p class=it's>The writer's text is here</p><p title='a > b' class=\"x\">and > here</p>"
    assert main_text.main_text(page) == "The writer's text is here\nand > here"
    assert main_text.main_text("<p>if a <b and c") == "if a <b and c"


@pytest.mark.parametrize(
    "part", ["<a ", "<b>", "<a x='>' ", "<p><b>", "</i><b>", "<div><b><p>", "<nav><b></i>", "<a b=\"", "<div class=ad>", "<!--", "&amp", "<td><li>"]
)
def test_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    main_text.main_text("<p><div>text" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 30


@pytest.mark.parametrize("page", [None, "", "   ", "<html><body></body></html>", "<script>x</script>", "<!-- only"])
def test_pages_without_text(page):
    assert main_text.main_text(page) == ""


def test_damaged_and_deep_pages(spark):
    deep = "<div>" * 3_000 + "inside" + "</div>" * 3_000
    rows = [(1, "just text", 1), (2, "<p>open <b>tags <i>everywhere", 1), (3, deep, 1), (4, None, 1)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, html string, text int")).collect()
    assert {x["page_id"]: x["text"] for x in found} == {1: "just text", 2: "open tags everywhere", 3: "inside", 4: ""}
