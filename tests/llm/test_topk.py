"""Exact vector search against a full sort."""

from __future__ import annotations

import math
import random

from clientele.llm import topk
from clientele.llm.common import table


def expected(rows, k, is_query):
    good = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, q in good:
        if is_query(i):
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in good if j != i and len(v) == len(q))
            out |= {(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])}
    return out


def test_given_vectors(spark, data_dir):
    rows = [tuple(r) for r in table(spark, data_dir, "embeddings").select("vec_id", "embedding").collect()]
    got = {tuple(r) for r in topk.exact_top_k_job(spark, data_dir).collect()}
    assert got == expected(rows, 20, lambda i: i % 20 == 0)


def test_ties_odd_rows_and_wide_scores(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.5, 1.0]) for _ in range(3)]) for i in range(150)]
    rows += [(i, [0.5, 0.5, 0.5]) for i in range(150, 260)]
    rows += [(300, None), (301, [1.0, None, 1.0]), (302, [float("nan")] * 3), (303, [float("inf"), 0.0, 0.0]),
             (None, [1.0, 1.0, 1.0]), (304, [1e5, -1e5, 3e5]), (305, [1.0]), (306, [2.0]), (307, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = topk.scaled_vectors(frame)
    got = {tuple(r) for r in topk.exact_top_k(vectors, vectors.where("vec_id % 3 = 0"), k=7, block=40).collect()}
    assert got == expected(rows, 7, lambda i: i % 3 == 0)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    vectors = topk.scaled_vectors(frame)
    assert topk.exact_top_k(vectors, vectors).count() == 0
