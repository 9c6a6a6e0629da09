"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from clientele.llm import tokens
from clientele.llm.common import table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL)
ODD = ["", " ", "  ", "a ", " a", "\n", "a\n b", "\t", "▁", "a▁ b", "\x00a", "ﬁ é", "é",
       "　x", "<s> </s>", "<0x0A>", "﻿a", "a  b   c", "x" * 300, "日本語 テスト", "😀 😀"]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_given_documents(spark, data_dir, pieces):
    texts = {r.doc_id: r.text for r in table(spark, data_dir, "documents").select("doc_id", "text").collect()}
    rows = tokens.token_count_job(spark, data_dir).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len(t.encode()), len(pieces.encode(t))) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 4096) for r in rows)


def test_odd_texts_in_chunks_of_any_size(spark, pieces):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice([" ", " ", "▁", "ab", "the", "\n", "é", ".", "x"]) for _ in range(60))
                   for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, None, 1), (1, " ", 2)],
                                 "doc_id long, text string, n_tokens int")
    want = sorted([(i, len(pieces.encode(t))) for i, t in enumerate(texts)] + [(-1, 0), (1, 1)])
    for chunk in (1, 7, 1000):
        got = tokens.count_tokens(docs, MODEL, chunk=chunk).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens) for r in got) == want


def test_state_maps_compose_in_any_grouping(pieces):
    words, rng = tokens.Transducer(MODEL, most=5), random.Random(4)
    for text in ODD[1:]:
        cuts = sorted(rng.choices(range(len(text) + 2), k=3))
        a, b, c, d = (words.read((" " + text)[i:j]) for i, j in zip([0, *cuts], [*cuts, None]))
        one = words.compose(words.compose(words.compose(a, b), c), d)
        other = words.compose(a, words.compose(b, words.compose(c, d)))
        assert words.total(one) == words.total(other) == len(pieces.encode(text)), repr(text)
