"""Removal of repeated passages against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa

from faultline.llm import frequent_keys
from faultline.llm.repeated_passages import RUN, anchored_runs, phrases, without_repeats
from faultline.llm.words import table, words_of
from tests.llm.conftest import SCHEMA, prose


def plain(rows):
    """Id, words, removed words and what is left of each distinct (id, text), for ids without a second text."""
    seen, out = set(), {}
    for key, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - RUN + 1):
            run = tuple(words[k:k + RUN])
            if run in seen:
                gone.update(range(k, k + RUN))
            seen.add(run)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out[key, text] = (key, len(words), len(gone), kept)
    return Counter(out[r] for r in rows)


def found(docs):
    return Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in without_repeats(docs).collect())


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(frequent_keys, "MOST_FREQUENT", 20)
    r = random.Random(4)
    passages = [prose(100 + k, r.choice([19, 20, 21, 35, 60])) for k in range(12)]
    rows = [(k, " ".join([prose(1000 + k, r.randint(0, 40)), *r.choices(passages, k=r.randint(0, 4)), passages[3][:r.randint(0, 200)],
                          prose(2000 + k, r.randint(0, 30))])) for k in range(80)]
    rows += [(200, "a " * 70), (201, "b a " * 30), (202, None), (203, ""), (204, " \n\t"), (205, "one  two three\x0bfour"),
             (206, passages[0].upper()), (None, passages[5]), (3, rows[3][1]), (3, rows[3][1]), (207, prose(9, 30_000))]
    docs = spark.createDataFrame([(k, t, None, "x", 1, "p", None) for k, t in rows], SCHEMA).repartition(5)
    assert found(docs) == plain(rows)


def test_factors_name_their_source(spark):
    a, b = prose(1, 150).split(), prose(2, 40).split()
    texts = [(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(["new", *a[10:140], *b[:25], "end"])), (4, " ".join(a[9:40]))]
    rows = {r.doc_id: r for r in without_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [tuple(f) for f in rows[3].factors] == [(1, 130, 1, 10), (131, 25, 2, 0)]
    assert [tuple(f) for f in rows[4].factors] == [(0, 31, 1, 9)]
    assert (rows[3].n_removed, rows[3].kept) == (155, "new end")


def test_copies_are_cut_alike():
    passage, tails = prose(5, 300), []
    for before in ("", prose(6, 33) + " "):
        [words] = words_of(pa.array([before + passage]))
        runs, text, start, named = anchored_runs(words)
        first, anchors, cuts = phrases(runs, text, named)
        assert set(anchors) == set(named)
        tails.append([(runs[a], anchors[b]) for a, b in zip(first, cuts)][-4:])
    assert tails[0] == tails[1]


def test_repeated_ids_and_empty_tables(spark, no_docs):
    assert without_repeats(no_docs).count() == 0
    texts = [prose(1, 30), prose(1, 30) + " more"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[0])], "doc_id long, text string")
    removed = Counter((r.n_words, r.n_removed) for r in without_repeats(docs).collect())
    assert removed in (Counter({(30, 0): 2, (31, 30): 1}), Counter({(30, 30): 2, (31, 0): 1}))


def test_generated_documents(spark, data_dir):
    docs = table(spark, os.path.join(data_dir, "sf0.001"), "documents")
    assert found(docs) == plain([(r.doc_id, r.text) for r in docs.collect()])
