"""Language identification: phrase counts against a plain search, and held-out accuracy."""

from __future__ import annotations

import zlib

from clientele.llm import language
from clientele.llm.common import table


def test_phrases_match_a_plain_greedy_parse():
    samples = {"x": ["abra cadabra alakazam", "bar"], "y": ["zebra zoo buzz"]}
    parser = language.build_parser(samples)
    for text in ["abracadabra", "zoo abra zebra", "q", "buzz bar ünder"]:
        symbols = language.encode(text, parser.codes)
        got = language.phrase_counts([symbols], parser)[0]
        for name, count in zip(parser.languages, got):
            known = bytes([0, *b"".join(language.encode(t, parser.codes).tobytes() for t in samples[name])])
            text_bytes = symbols.tobytes()
            phrase, phrases = b"", 1
            for i in range(len(text_bytes)):
                phrase += text_bytes[i:i + 1]
                if phrase not in known:
                    phrases += 1
                    phrase = text_bytes[i:i + 1] if text_bytes[i:i + 1] in known else b""
            assert count == phrases, (text, name)


def test_short_texts_beside_a_rare_language(spark, data_dir):
    rows = table(spark, data_dir, "documents").where("lang is not null and length(text) > 300").select(
        "doc_id", "lang", "text").orderBy("doc_id").collect()
    samples = {lang: "\n".join(r.text for r in rows if r.lang == lang and r.doc_id % 2) for lang in ("de", "en", "es", "fr")}
    samples = {lang: [text[:6_800 if lang == "es" else 60_000]] for lang, text in samples.items()}
    parser = language.build_parser(samples)
    for letters in (60, 150):
        short = [(r.lang, r.text[:letters]) for r in rows if r.doc_id % 2 == 0]
        names, _ = language.identify([text for _, text in short], parser)
        for lang in samples:
            right = [name == lang for name, (own, _) in zip(names, short) if own == lang]
            assert right and sum(right) >= 0.9 * len(right), (letters, lang, sum(right), len(right))


def test_held_out_accuracy(spark, data_dir):
    labels = {r.doc_id: r.lang for r in table(spark, data_dir, "documents").select("doc_id", "lang").collect()}
    rows = language.language_job(spark, data_dir).collect()
    assert {r.doc_id for r in rows} == set(labels)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r.held_out]
    right = sum(r.lang_pred == labels[r.doc_id] for r in held)
    assert right >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    parser = language.build_parser({"x": ["hello there world " * 20], "y": ["guten tag welt " * 20]})
    docs = spark.createDataFrame(
        [(1, None, 1), (2, "", 2), (3, "123 !?", 3), (4, "日本", 4), (None, "hello world " * 50_000, 5),
         (6, "guten tag", 6)], "doc_id long, text string, score int")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, parser).collect()}
    assert got.pop(4) in parser.languages  # no letter is known to either
    assert got == {1: "und", 2: "und", 3: "und", None: "x", 6: "y"}
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}
