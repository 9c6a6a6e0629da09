"""Benchmark passages in documents against a plain search for every run of words."""

from __future__ import annotations

import hashlib
import re

from clientele.llm import decontamination
from clientele.llm.common import table

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def cut(text):
    return WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=13):
    runs = {}
    for item_id, text in items:
        w = cut(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            runs.setdefault(tuple(w[i:i + n]), set()).add(item_id)
    lengths = {len(r) for r in runs}
    out = {}
    for doc_id, text in docs:
        w, hit, ids = cut(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := runs.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    ids |= found
        listed = ",".join(sorted(str(i) for i in ids if i is not None))
        out[doc_id] = (len(w), len(hit), len(ids - {None}), hashlib.sha256(listed.encode()).hexdigest(),
                       bool(hit) and 20 * len(hit) >= len(w))
    return out


def test_given_tables(spark, data_dir):
    docs = [tuple(r) for r in table(spark, data_dir, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in table(spark, data_dir, "benchmark").select("item_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.decontamination_job(spark, data_dir).collect()}
    assert got == expected(docs, items)
    assert any(r[4] for r in got.values())


def test_short_long_and_odd_texts(spark):
    line = " ".join(f"w{i}" for i in range(40))
    items = [(1, line), (2, "short item Here"), (3, ""), (4, None), (5, "w3 w4 w5"), (None, "lone words"),
             (1, "other Text of the same item"), (6, "a a a a a a a a a a a a a a a a"), (7, "É" * 5)]
    docs = [(1, "x " * 50 + line + " y" * 20), (2, "SHORT item, here!"), (3, None), (4, ""),
            (5, "w1 w2 w3 w4 w5 w6"), (6, "the lone-words"), (7, "a " * 300), (8, "é" * 5), (9, "É" * 5),
            (10, "pad " * 500 + "w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16 w17"), (11, "clean words only"),
            (12, " ".join(f"w{i}" for i in range(12, 24)))]
    report = decontamination.contamination_report(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    want = expected(docs, items)
    assert {r.doc_id: (r.n_words, r.n_hit, len(r.item_ids), r.contaminated) for r in report} == {
        k: (v[0], v[1], v[2], v[4]) for k, v in want.items()}


def test_empty_tables_and_kept_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (None, "c", 6)], "doc_id long, text string, n_hit int")
    none = spark.createDataFrame([], "item_id long, text string")
    kept = decontamination.without_benchmark(docs, none)
    assert kept.columns == docs.columns and kept.count() == 2
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [r.text for r in decontamination.without_benchmark(docs, items).collect()] == ["c"]
    assert decontamination.contamination_report(docs.limit(0), items).count() == 0
