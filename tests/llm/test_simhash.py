"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from clientele.llm import simhash
from clientele.llm.common import table
from clientele.llm.components import smallest_reachable


def slow_fingerprint(text: str | None, k: int = 3) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    grams = [" ".join(w[i:i + k]) for i in range(len(w) - k + 1)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(marks: dict[int, int], radius: int = 2) -> dict[int, int]:
    group, ids = {i: i for i in marks}, sorted(marks)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            if (marks[i] ^ marks[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_given_documents(spark, data_dir):
    texts = {r.doc_id: r.text for r in table(spark, data_dir, "documents").select("doc_id", "text").collect()}
    got = {r.doc_id: r for r in simhash.near_duplicates_job(spark, data_dir).collect()}
    marks = {i: slow_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{m:016x}" for i, m in marks.items()}
    assert {i: r.component_id for i, r in got.items()} == slow_groups(marks)


def test_links_across_parts_of_a_large_shard(spark):
    rng = random.Random(5)
    values = {0, 1, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(20) << 44
        values |= {base} | {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(5)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & simhash.ALL_BITS).bit_count() <= 2}
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for size in (3, 50, 20_000):
        assert {tuple(r) for r in simhash.links(frame, tree_size=size).collect()} == want


def test_chains_reach_the_smallest_node(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, 200), (200, 300), (5, 5)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {100: 100, 200: 100, 300: 100}


def test_odd_rows(spark):
    docs = [(4, "A b c d", 1), (2, "a  B\tc d", 2), (9, None, 3), (7, "", 4), (8, " \n", 5), (None, "a b c d", 6),
            (None, "other words here now", 7), (5, "one", 8), (5, "one", 9), (6, "x " * 200_000, 10)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, fingerprint int")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(frame).collect()}
    assert {(4, 2), (2, 2), (9, 7), (7, 7), (8, 7), (None, 2), (None, None), (5, 5), (6, 6)} == got
    kept = simhash.one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert sorted(r.fingerprint for r in kept.collect()) == [2, 4, 6, 7, 8, 9, 10]
    assert simhash.near_duplicates(frame.limit(0)).count() == 0
