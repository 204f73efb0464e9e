"""Web archives, page texts and vector search."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import vector_search, warc
from faultline.llm.html_text import page_texts, visible_text


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 3)
    long = "".join(random.Random(1).choice("ab<>é\r\n") for _ in range(200_000)) + "WARC/1.1\r\n\r\n"
    rows = [(1, "http://a", "same"), (2, None, "same"), (3, "x", None), (4, "x", ""), (5, "x", long), (6, "x\r\ny", "ü日本"),
            (7, "x", long), (8, "y", long + "!"), (8, "y", long + "!"), (None, "z", "null id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1)).repartition(2)
    path = str(tmp_path / "archive")
    warc.write_pages(pages, path, warc.repeated_payloads(pages))
    found = warc.read_records(spark, path).collect()
    largest = {}
    for key, _, html in rows:
        largest[html or ""] = max(key or 0, largest.get(html or "", 0))
    assert Counter((r.record_id.split(":")[2], r.record_type, r.payload_bytes, r.payload_digest) for r in found) == Counter(
        (str(k), "response" if (k or 0) == largest[h or ""] else "revisit", len((h or "").encode()), warc.digest((h or "").encode()))
        for k, _, h in rows)
    texts = {r.payload_digest: bytes(r.payload) for r in found if r.record_type == "response"}
    assert set(texts.values()) == {(h or "").encode() for _, _, h in rows}


def test_damaged_records_are_refused():
    record = next(warc.page_records(1, "u", b"text", None, "2024-01-01T00:00:00Z")) + b"\r\n\r\n"
    assert len(list(warc.split_records(record * 2))) == 2
    with pytest.raises(ValueError):
        list(warc.split_records(record.replace(b"text", b"longer text")))
    with pytest.raises(ValueError):
        warc.unchunked(b"9\r\nshort\r\n0\r\n\r\n")


@pytest.mark.parametrize("html, text", [
    ("<p>One<p>two<br>three", "One\n\ntwo\nthree"),
    ("a  <b> b</b>c\n\nd", "a bc d"),
    ("<ul><li>x<li>y<ol><li>1st<li>2nd</ol></ul>", "* x\n* y\n  1. 1st\n  2. 2nd"),
    ("<table><tr><th>Name<th>Qty<tr><td>apple pie<td>3<tr><td>fig<td>12</table>", "Name       Qty\napple pie  3\nfig        12"),
    ("<div>a<script>no</script><style>no</style><span hidden>no</span><i style='display: none'>no<b>no</b></i></div><div>b", "a\nb"),
    ("<pre>  x\n    y</pre>z &amp; &lt;", "  x\n    y\n\nz & <"),
    ("<title>no</title></p></li></td>text</table>", "text"),
    ("<td>lone<li>item</ul>", "lone\n* item"),
    ("<html><head><title>T</title><p>Hello", "Hello"),
    ("<head>\n<meta charset=utf-8><title>T</title>\nHello <b>you</b>", "Hello you"),
    ("<head><style>no</style><noscript><p>no</noscript><script>no</script></head>a", "a"),
    ("Note <textarea>\na  &lt; <b>\n c</textarea>end", "Note a  < <b>\n c end"),
    ("<textarea>open <p>box", "open <p>box"),
    ("Size <select><option>S<option selected>M</option><option>L</select>, red", "Size M , red"),
    ("<select><option disabled>Pick<option>First<p>one</select><select><option label=X>Y</select>", "Firstone X"),
    ("<select multiple><optgroup label=G><option>A<option>B</select>c", "G\nA\nB\nc"),
    ("<table><tr><td><select><option>A<td>b</table>", "A  b"),
    ("a<svg><title>no</title><defs><text>no</text></defs><path/>no<text>One <tspan>label</tspan></text><text>Two</text></svg>b",
     "a\nOne label\nTwo\nb"),
    ("<svg/>a<svg><path><p>b", "a\n\nb"), ("<svg><foreignObject><div>in</div></foreignObject></svg>", "in"),
    ("<div hidden><select><option>no</select><svg><text>no</text></svg><textarea>no</textarea></div>yes", "yes"),
    ("", ""), ("<", "<"),
])
def test_visible_text(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<![if IE]>a<![endif]>b<![<x>c<![other[d]]>e", "abce"),
    ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
    (f'<ol start="{"9" * 5000}"><li>a</ol>', "1. a"),
    ("<table><tr><td>" * 1000 + "x", "x"),
])
def test_malformed_pages_are_still_read(html, text):
    assert visible_text(html) == text


def test_deep_and_odd_pages(spark):
    assert visible_text("<div>" * 20_000 + "deep") == "deep"
    rows = [(1, "<p>a"), (1, "<p>a"), (None, None), (2, "")]
    found = page_texts(spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit(0))).collect()
    assert Counter((r.page_id, r.text) for r in found) == Counter([(1, "a"), (1, "a"), (None, ""), (2, "")])


def test_repeated_rows_take_one_place(spark):
    rows = [(0, [1.0, 0.0]), *[(1, [9.0, 0.0])] * 25, *[(k, [float(10 - k), 1.0]) for k in range(2, 9)], (8, [8.5, 0.0])]
    for parts in (1, 3):
        docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(parts)
        found = vector_search.highest_products(docs, F.col("vec_id") == 0, k=4).orderBy("rank").collect()
        assert [(r["rank"], r.vec_id, r.score / 1024**2) for r in found] == [(1, 1, 9.0), (2, 8, 8.5), (3, 2, 8.0), (4, 3, 7.0)]


def test_highest_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(5)
    vectors = {k: [float(x) for x in rng.normal(size=40) * (3 if k % 50 == 0 else 1)] for k in range(600)}
    vectors |= {k: vectors[0] for k in range(600, 640)}  # ties
    rows = [*vectors.items(), (1000, None), (1010, [float("nan")] * 40), (1020, [None] * 40), (1030, [float("inf")] * 40),
            (1040, [1.0, 2.0]), (1041, [3.0, -1.0]), (None, vectors[1])]
    found = vector_search.highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4),
                                           F.col("vec_id") % 10 == 0).collect()
    whole = {k: np.array([math.floor(1024 * x) for x in v]) for k, v in [*vectors.items(), (1040, [1.0, 2.0]), (1041, [3.0, -1.0])]}
    expected = []
    for q in (k for k in whole if k % 10 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q and len(v) == len(whole[q]))[:10]
        expected += [(q, n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(expected)
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.highest_products(nothing, F.lit(True)).count() == 0
