"""Fingerprints and main texts."""

import random
import time

import pytest
from pyspark.sql import functions as F

from clickwell.llm.fingerprints import anchors, fingerprint, likeness, spliced_anchors, with_next_text
from clickwell.llm.html_text import extract_text, main_text


def test_fingerprints_follow_shared_text(spark):
    draw = random.Random(2)
    words = [f"w{draw.randrange(5000)}" for _ in range(600)]
    half = words[:300] + [f"v{i}" for i in range(300)]
    moved = [f"u{i}" for i in range(37)] + words
    rows = [(" ".join(words), " ".join(other)) for other in (words, half, moved, [f"z{i}" for i in range(600)])]
    rows += [("", ""), ("", "a b"), (None, ""), ("short", "short"), ("a short line of text", "a short line of tex")]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert near[0] == 1 and 0.35 < near[1] < 0.65 and near[2] > 0.85 and near[3] == 0
    assert near[4:8] == [1, 0, 1, 1] and near[8] > 0.7


def test_likeness_is_steady_over_lengths(spark):
    draw = random.Random(5)
    text = " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 9))) for _ in range(200))
    rows = [(text[: size + 2], text[: size - 2]) for size in (38, 40, 42, 590, 600, 610)]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert min(near[:3]) > 0.7 and min(near[3:]) > 0.95


def test_long_texts_keep_every_anchor(spark):
    draw = random.Random(6)
    a, b, passage = ([f"{kind}{draw.randrange(10**6)}" for _ in range(size)] for kind, size in (("a", 20_000), ("b", 20_000), ("c", 60)))
    texts = [" ".join(a[:9000] + passage + a[9000:]), " ".join(b[:200] + passage + b[200:])]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprint(F.col("text"))).collect()]
    places = [dict(zip(f.marks, f.places)) for f in found]
    shift = texts[0].index(passage[0]) - texts[1].index(passage[0])
    assert sum(places[0][m] - places[1][m] == shift for m in places[0].keys() & places[1].keys()) > 50


def test_next_text_across_ranges(spark, monkeypatch, odd_docs, no_docs):
    monkeypatch.setattr("clickwell.llm.fingerprints.ROWS_PER_RANGE", 7)
    draw = random.Random(8)
    ids = sorted({draw.randrange(-(1 << 62), 1 << 62) for _ in range(50)} | set(range(100)))
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(5)
    found = {r.id: r.next_text for r in with_next_text(docs, "doc_id", "text").collect()}
    assert found == {a: f"text {b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    assert with_next_text(odd_docs, "doc_id", "text").where("next_text IS NULL").isEmpty()
    assert with_next_text(no_docs, "doc_id", "text").collect() == []


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar">
<header><h2>Site</h2></header><div id="cookie-notice">We use cookies on this page, and here is a long sentence on that.</div>
<nav><ul><li><a href="/a>b">Home</a></li><li><a href=/b>News</a></li></ul></nav>
<main><article><h1>A &amp; B</h1><p>First <b>bold</b>\n  line<br>goes on.<p>Yes.</p><script>var t = "</p>";</script>
<aside>Read more of the very same kind over there</aside><blockquote>Quoted &lt;tag&gt;&#8230;</blockquote><p><a href="x">Linked</a></p>
<div class="ad">Buy this now, it is a good thing to have in your house</div><p>Last</p></article>
<section class="comments"><p>A reader says that all of this is wrong and that it was better before.</p></section></main>
<form><label>Name</label><input name="n"></form><!-- <p>gone</p> --><footer>&copy; all of us"""


def test_main_text():
    assert main_text(PAGE) == "A & B\nFirst bold line goes on.\nYes.\nQuoted <tag>…\nLinked\nLast"


def test_page_without_article_marks():
    long = "This is one of several long paragraphs that make up the text of an old page without any marks. "
    page = f"<table><tr><td><a href=1>One</a><td><a href=2>Two</a><td><a href=3>Three</a></table><p>{long}<p>{long * 2}<p>{long}<div><a href=4>Top</a></div>"
    assert main_text(page) == "\n".join([long.strip(), (long * 2).strip(), long.strip()])


def test_wrappers_named_like_boilerplate():
    text = "Here is the only paragraph of an article that has some words in it."
    side = "<div class='sidebar'><p>" + "Other things that one could read here as well. " * 5 + "</p></div>"
    comments = "<div class='comments'><article><p>" + "I think that this is not so at all. " * 20 + "</p></article></div>"
    for start, end in (("<div class='content-sidebar-wrap'><main>", "</main>"), ("<div class='page has-sidebar'><article>", "</article>"), ("<form id=f><article>", "</article>")):
        assert main_text(f"<body>{start}<p>{text}</p>{end}{side}{comments}") == text
    assert main_text(f"<body><form id=f><div class='page has-sidebar'><p>{text * 9}</p>{side}</div></form>{comments}") == text * 9
    assert main_text(f"<body><div><p>{text * 2}</p></div>{comments}") == text * 2


def test_odd_pages(spark):
    pages = [None, "", "<p", "<article>x", "<article>" + "<div>" * 3000 + "deep", "<script>never closed", "<article><p>" + "a b " * 200_000]
    rows = [r[0] for r in spark.createDataFrame([(p,) for p in pages], "html string").select(extract_text(F.col("html"))).collect()]
    assert rows[:2] == ["", ""] and rows[3:6] == ["x", "deep", ""] and len(rows[6]) == 799_999


def plain_anchors(spark, text):
    """Closed syncmers found one by one: of each run's pairs of characters, the least hash is first or last."""
    pairs = [r[0] for r in spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(text, text[1:]))], "i long, a string, b string").orderBy("i").select(F.hash("a", "b")).collect()] if len(text) > 1 else []
    runs = [(i, pairs[i : i + 9]) for i in range(len(text) - 9)]
    return [i for i, run in runs if min(run) in (run[0], run[-1])]


def test_anchors_against_plain_syncmers(spark):
    draw = random.Random(11)
    texts = ["", "short", "exactly 10", "".join(draw.choices("ab c", k=400)), "".join(draw.choices("abcdé😀 ,日", k=300))]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string").orderBy("i").select(anchors(F.col("t"))["place"]).collect()
    assert [r[0] for r in found] == [plain_anchors(spark, t) for t in texts]


def test_spliced_anchors_equal_those_of_the_whole_text(spark):
    draw = random.Random(12)
    make = lambda size: "".join(draw.choices("abcdefé😀 ", k=size))
    rows = [(make(a), make(b), c, d) for a, b, c, d in [(0, 5, 0, 3), (5, 5, 4, 1), (12, 40, 9, 3), (40, 3, 30, 10), (40, 60, 30, 10), (40, 60, 31, 9), (400, 500, 300, 100), (9, 60, 9, 50), (30, 30, 0, 30)]]
    text = F.concat(F.substring(F.col("a"), F.lit(1), F.col("start")), F.substring(F.col("b"), F.lit(1), F.col("more")))
    df = spark.createDataFrame(rows, "a string, b string, start int, more int").withColumn("text", text)
    whole, spliced = anchors(F.col("text")), spliced_anchors(F.col("text"), F.col("start"), anchors(F.col("a")), anchors(F.col("b")))
    for row in df.select(whole.alias("whole"), spliced.alias("spliced")).collect():
        assert row.whole == row.spliced


def test_next_text_with_missing_ids(spark):
    docs = spark.createDataFrame([(None, "b"), (None, "a"), (3, "d"), (1, "c")], "doc_id long, text string")
    assert {r.text: r.next_text for r in with_next_text(docs, "doc_id", "text").collect()} == {"a": "b", "b": "c", "c": "d", "d": "a"}
    found = with_next_text(docs.where("doc_id IS NULL"), "doc_id", "text").collect()
    assert {r.text: r.next_text for r in found} == {"a": "b", "b": "a"} and {r.id for r in found} == {None}


PARAGRAPH = "Here is one of the paragraphs, with some words that matter."


def test_names_do_not_outweigh_the_text():
    inside = f"<article><p>{PARAGRAPH}</p><section id='related-work'><p>{PARAGRAPH}</p></section><div class='share-of-search'><p>{PARAGRAPH}</p></div></article>"
    assert main_text(inside) == "\n".join([PARAGRAPH] * 3)
    assert main_text(f"<nav><a href=x>Home</a></nav><div class='recipe cookies'><h1>Cookies</h1><p>{PARAGRAPH * 3}</p></div>") == f"Cookies\n{PARAGRAPH * 3}"
    assert main_text(f"<article><p title=it's>{PARAGRAPH}</p><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></article>") == f"{PARAGRAPH}\nOne\nTwo"
    assert main_text(f"<article><p>{PARAGRAPH}</p></article><div id='cookie-notice'>{PARAGRAPH * 4}</div><div class='comments-area'>{PARAGRAPH * 9}</div>") == PARAGRAPH


@pytest.mark.parametrize("part", ["<a ", "<div class=sidebar>", "</b>", "<!", '<a b="', "<div></p>"])
def test_time_is_in_proportion_to_broken_pages(part):
    start = time.perf_counter()
    main_text(part * 100_000)
    assert time.perf_counter() - start < 30  # at a square growth, hours
