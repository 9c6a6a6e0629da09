"""Removal of repeated text against a search of every string."""

from __future__ import annotations

import hashlib
import random

from clientele.llm import substrings
from clientele.llm.common import table


def expected(docs, window=100):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            part = data[i:i + window]
            if part in seen:
                gone[i:i + window] = b"\1" * window
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def result(frame):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in frame.collect()}


def test_given_documents(spark, data_dir, monkeypatch):
    docs = [tuple(r) for r in table(spark, data_dir, "documents").select("doc_id", "text").collect()]
    want = expected(docs)
    assert sum(v[1] > 0 for v in want.values()) > 50
    assert result(substrings.remove_repeats_job(spark, data_dir)) == want
    monkeypatch.setattr(substrings, "SHARD_BYTES", 100_000)
    monkeypatch.setattr(substrings, "RUN_BYTES", 100_000)
    assert result(substrings.remove_repeats_job(spark, data_dir)) == want


def test_odd_texts(spark):
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh é") for _ in range(400))
    docs = [(i, passage[rng.randrange(90):rng.randrange(250, 400)] + str(rng.random()) * 9 + passage[:150])
            for i in range(2, 60)]
    docs += [(60, None), (61, ""), (62, "a" * 5000), (63, "ab" * 3000), (64, passage[:99]), (65, passage[:100]),
             (None, passage[50:170]), (1, "x" * 99 + "y"), (66, "x" * 99 + "y"), (67, "z" * 100), (68, "a" * 3_000_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert result(substrings.remove_repeats(frame)) == expected(docs)
    assert substrings.remove_repeats(frame.limit(0)).count() == 0


def test_documents_keep_their_columns(spark):
    line = "A line that many pages carry, é and ü included, and that is longer than one hundred bytes in all, so it goes. "
    docs = spark.createDataFrame([(1, line + "one", 0, "a"), (2, line + "two", 0, "b"), (3, line, 0, "c"), (4, None, 0, "d"),
                                  (5, "", 0, "e")], "doc_id long, text string, n_chars int, draw string")
    got = substrings.without_repeats(docs)
    assert got.columns == docs.columns
    assert {(r.doc_id, r.text, r.draw) for r in got.collect()} == {
        (1, line + "one", "a"), (2, "two", "b"), (4, None, "d"), (5, "", "e")}
