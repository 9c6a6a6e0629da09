"""Token alignment against a plain version that compares the byte ranges of all tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clientele.llm import alignment
from clientele.llm.bpe import Vocabulary

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], m) for m in (alignment.BYTE_MODEL, alignment.PIECE_MODEL))


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(A)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=B), Vocabulary(A).bytes


def plain_alignment(text, libraries):
    """(A ids, B ids, groups text, links) by the libraries' own tokens."""
    a, b, vocabulary = libraries
    whole = (" " + text).encode() if text else b""
    ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
    pieces = b.encode(text) if text else []
    a_bytes = [vocabulary[i] for i in ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in pieces for p in [b.id_to_piece(i)]]
    if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return [], [], "", []
    spans = []
    for tokens in (a_bytes, b_bytes):
        ends = np.cumsum([len(t) for t in tokens])
        spans.append([(int(e) - len(t), int(e)) for e, t in zip(ends, tokens)])
    links = [(ids[i], pieces[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
    groups, i, j = [], 0, 0
    for cut in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
        sides = []
        for side, at, tokens in ((0, i, ids), (1, j, pieces)):
            upto = next(k for k, (_, e) in enumerate(spans[side]) if e == cut) + 1
            sides.append((",".join(map(str, tokens[at:upto])), upto))
        groups.append(f"{sides[0][0]}|{sides[1][0]}")
        i, j = sides[0][1], sides[1][1]
    return ids, pieces, ";".join(groups), links


def plain_table(texts, libraries):
    found = {i: plain_alignment(t or "", libraries) for i, t in texts}
    count = Counter(link for *_, links in found.values() for link in links)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(most.get(b, 0), n)
    return {i: (len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(count[x] == most[x[1]] for x in links),
                sum(count[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for i, (a, b, groups, links) in found.items()}


def test_random_texts_align_as_by_hand(spark, libraries, monkeypatch):
    signs = ["the", "ing", " ", "  ", "\n", "é", "語", "🙂", "12", "<|endoftext|>", "<s>", "</s>", "▁", "<0x41>", "\t", ".", "xq", "\x1c", "aaaa"]
    draw = random.Random(3)
    texts = [(i, "".join(draw.choices(signs, weights=[9, 9, 20] + [3] * 16, k=draw.randrange(1, 14)))) for i in range(700)]
    # Odd rows made up for the test: null, empty, blank, copies, and one long repeated word.
    texts += [(800, None), (801, ""), (802, " "), (803, texts[3][1]), (804, "thing " * 300), (805, "ing" * 100)]
    monkeypatch.setattr(alignment, "CHUNK_CHARACTERS", 2000)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, n_a int").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, A, B).collect()}
    assert got == plain_table(texts, libraries)


def test_documents_align_as_by_hand(spark, libraries, small_dir):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect() if len(r.text or "") < 6000]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, A, B).collect()} == plain_table(texts, libraries)


def test_bitmaps_count_documents_and_links():
    draw = np.random.default_rng(1)
    entries = np.unique(draw.integers(0, 40, 900) << 16 | draw.integers(0, 65_536, 900))
    pairs, docs, counts = entries >> 16, entries & 0xFFFF, draw.integers(1, 3000, len(entries))
    maps = alignment.plane_bitmaps(pairs, docs, counts)
    for pair, n_docs, links in zip(maps["pair"], maps["n_docs"], maps["n_links"]):
        assert (n_docs, links) == ((pairs == pair).sum(), counts[pairs == pair].sum())


def test_no_documents(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []
