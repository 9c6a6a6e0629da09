"""Source mixing against a plain water-filling loop."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from clientele.llm import mixing
from clientele.llm.common import table

SCHEMA = "doc_id long, source string, text string"


def expected_targets(sizes: dict, weights=(5, 2, 1), cap=3.0) -> dict:
    """Share all words by weight; cap, and share the excess again until none is above."""
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > cap * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in free}
        targets |= {s: cap * sizes[s] for s in full}
        left -= sum(cap * sizes[s] for s in full)
        free -= full
    return targets


def check(rows, docs) -> None:
    sizes, longest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for doc_id, source, text in docs:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += n
        longest[source] = max(longest[source], n)
    targets = expected_targets(sizes)
    assert len(rows) == len(docs)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= longest[source]


def test_given_documents(spark, data_dir):
    docs = table(spark, data_dir, "documents")
    rows = mixing.mix_sources_job(spark, data_dir).collect()
    check(rows, [tuple(r) for r in docs.select("doc_id", "source", "text").collect()])
    again = mixing.mix_sources_job(spark, data_dir).collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in again}


def test_odd_rows_and_small_sources(spark):
    docs = [(i, "a", "w " * (i % 7)) for i in range(300)]
    docs += [(1000, "b", "one two"), (1001, None, "x\x0by z\x1fw"), (1002, None, None),
             (1003, "é", ""), (1004, "z", "long " * 5000), (None, "a", None)]
    frame = spark.createDataFrame(docs, SCHEMA)
    check(mixing.mix_report(frame).collect(), docs)


def test_empty_table(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_report(frame).count() == 0
    assert mixing.mixed_documents(frame).count() == 0


def test_mixed_documents_repeat_rows_and_keep_columns(spark):
    docs = [(i, "ab"[i % 10 == 0], "w " * (i % 9 + 1), i, i) for i in range(200)]
    frame = spark.createDataFrame(docs, SCHEMA + ", size int, target int")
    plan = {r.doc_id: r.repeats for r in mixing.mix_report(frame).collect()}
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == [*frame.columns, "copy"]
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in plan.items() if v}
