"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clientele.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, top=10):
    held = [(i, Counter(plain_terms(text))) for i, text in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    found = Counter(t for _, c, _ in held for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for i, counts, n in held:
            m = 100 - 75 + (75 * n * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[t] + 1)))
                        * ((1000000000 * counts[t]) // (1000 * counts[t] + 8 * m))
                        for t in plain_terms(text) if t in counts)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return rows


@pytest.mark.parametrize("shard", [7, 20_000])
def test_random_texts_rank_as_by_hand(spark, monkeypatch, shard):
    draw = random.Random(shard)
    pool = ["a", "b", "B", "Äpfel", "äpfel", "x1", "1", "the", "语", "q-r", "_", "don't"]
    texts = [(i, " ".join(draw.choices(pool, weights=range(12, 0, -1), k=draw.randrange(9)))) for i in range(300)]
    # Odd rows made up for the test: nulls, blanks, copies and one long text.
    texts += [(900, None), (901, "  \n"), (902, texts[5][1]), (903, "the " * 30_000)]
    queries = [(i, " ".join(draw.choices(pool, k=4))) for i in range(20)] + [(50, None), (51, "absent"), (52, "the the a")]
    monkeypatch.setattr(ranking, "SHARD_DOCS", shard)
    monkeypatch.setattr(ranking, "QUERIES_A_PASS", 12)
    docs = spark.createDataFrame([(i, t, -1) for i, t in texts], "doc_id long, text string, score int").repartition(3)
    got = ranking.rank_documents(docs, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranking(texts, queries))


def test_documents_rank_as_by_hand(spark, data_dir):
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(map(tuple, ranking.rank_for_benchmark_job(spark, data_dir).collect())) == sorted(expected)


def test_search_stops_before_the_lists_end():
    """One document leads both lists by far; reading stops soon after the k-th score is safe."""
    n = 5000
    terms = np.tile([0, 1], n)
    docs = np.repeat(np.arange(n), 2)
    impacts = np.where(docs < 3, 1000 - docs, 10)
    rows, scores = ranking.ImpactLists(terms, docs, impacts, n, 2).search(np.array([0, 1]), np.array([2, 3]), 3)
    assert len(rows) < 100 and sorted(scores)[-3:] == [4990, 4995, 5000]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(none, queries).collect() == []
    assert ranking.rank_documents(none, queries.limit(0)).collect() == []
