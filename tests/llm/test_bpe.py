"""Token ids against the tokenizers library, over made-up strings and whole documents."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from clientele.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.MODEL)
SIGNS = ["the", "ing", " ", "  ", "\n", "\t", "é", "ß", "語", "🙂", "1", "²", "'s", "'ll", "_", ".", "a", "e", "x", "\x1c",
         " ", " ", "́", "\U0001e6c0", "<|endoftext|>", "<|endof", "\x00", "ñ", "-", "--", "==", "Th", "aaaa"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def words():
    return bpe.WordTable(bpe.ByteBpe(PATH), most=2000)


def test_random_strings_get_the_librarys_ids(library, words):
    draw = random.Random(5)
    for size in [*range(1, 12)] * 900:
        text = "".join(draw.choices(SIGNS, k=size))
        ids = library.encode(text, add_special_tokens=False).ids
        assert words.encode(text).tolist() == ids, text
        assert words.model.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_every_token_and_long_letter_runs(library, words):
    """Each token's own text, and runs in which the same merge competes with itself."""
    texts = [t for i in range(0, 50256, 7) if "�" not in (t := words.model.decode([i]))]
    texts += [c * n for c in "aeo= -\n" for n in range(2, 70)] + ["ab" * 40, "abcabc" * 9]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert words.encode(text).tolist() == found.ids, text


def test_special_strings_can_be_plain_text(library):
    plain = bpe.WordTable(bpe.ByteBpe(PATH, special=False))
    ids = plain.encode("a <|endoftext|> b").tolist()
    assert 50256 not in ids and plain.model.decode(ids) == "a <|endoftext|> b"


def test_half_a_character_decodes_as_the_library_does(library, words):
    draw = random.Random(6)
    for _ in range(500):
        ids = [draw.randrange(50257) for _ in range(5)]
        assert words.model.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents_round_trip(spark, library, data_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    got = bpe.round_trip_job(spark, data_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), texts[r.doc_id])))


def test_odd_rows(spark):
    rows = [(1, None, 0), (1, "", 0), (2, "same", 1), (2, "same", 1), (None, "word " * 200_000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = bpe.decode_ids(bpe.encode_texts(docs, PATH), PATH).collect()
    assert sorted((r.doc_id or 0, len(r.ids), r.text) for r in got) == [
        (0, 200_001, "word " * 200_000), (1, 0, ""), (1, 0, ""), (2, 1, "same"), (2, 1, "same")]
    assert bpe.encode_texts(docs.limit(0), PATH).collect() == []
