"""Toxicity: held-out labels, and misspelt, quoted and odd texts that the tests make up."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from clientele.llm import toxicity
from clientele.llm.common import table


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.toxic for r in table(spark, data_dir, "labels").collect()}
    rows = toxicity.toxicity_job(spark, data_dir).collect()
    assert len(rows) == table(spark, data_dir, "documents").count()
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_every_language_keeps_its_toxic_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = table(spark, data_dir, "labels").where("toxic is not null")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 3
    labelled = docs.join(labels, "doc_id")
    scored = toxicity.score_toxicity(docs, labelled.where(~held).select("doc_id", "text", "toxic"))
    rows = scored.join(labelled.select("doc_id", "lang", "toxic", held.alias("held")), "doc_id").collect()
    for lang in ("de", "en", "es", "fr"):
        for part in (rows, [r for r in rows if r.held]):
            toxic = [r.predicted for r in part if r.lang == lang and r.toxic == 1]
            clean = [r.predicted for r in part if r.lang == lang and r.toxic == 0]
            assert toxic and sum(toxic) >= 0.8 * len(toxic), (lang, sum(toxic), len(toxic))
            assert sum(clean) <= 0.05 * len(clean), (lang, sum(clean), len(clean))


def test_automaton_finds_exactly_the_words_one_edit_away():
    lexicon = toxicity.Lexicon(["idiot", "pathetic", "scum", "lowei*"])
    for word in ["idiot", "idot", "idiott", "1diot", "id*ot", "idoit", "pathetc", "athetic", "scam", "path", "ididot"]:
        near = min(distance(word, w) for w in ("idiot", "pathetic"))
        assert (lexicon.near(word) is not None) == (near <= 1), word
        assert lexicon.kind(word) == (1 if word == "idiot" else 2 if near <= 1 else 0)
    assert lexicon.kind("loweisch") == 1 and lexicon.kind("scum") == 1


def test_misspelling_of_a_term_learnt_with_its_plural(spark):
    # Labelled texts made up for this test: 80 with the singular, 40 with the plural, 100 with either.
    said = ["idiot"] * 60 + ["idiot and idiots"] * 20 + ["idiots"] * 20
    rows = [(f"{words} number{i}", 1) for i, words in enumerate(said)] + [(f"kind number{i}", 0) for i in range(300)]
    known = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    lexicon = toxicity.Lexicon(known)
    assert "idiot*" in known
    assert [lexicon.kind(w) for w in ("idiot", "idiots", "idi0t", "idot", "friend")] == [1, 1, 2, 2, 0]


def test_speech_between_two_quotations_is_not_quoted():
    lexicon = toxicity.Lexicon(["idiot"])
    long = "word " * 40
    assert lexicon.features(f'"{long}" you are an idiot "Bye"')[:3] == (1, 0, 0)
    assert lexicon.features(f'"{long} idiot {long}" and «idiot», „idiot“')[:3] == (0, 0, 3)
    assert lexicon.features('a 5" pipe\nidiot, a 6" pipe')[:3] == (1, 0, 0)


def test_more_labels_do_not_bring_chance_terms(spark):
    """Random words made up for this test: only the one tied to the label is learnt, at any size."""
    draw = random.Random(1)
    for n in (2000, 8000):
        rows = [(" ".join(f"w{draw.randrange(3000)}x" for _ in range(12)) + (" slur" if i % 9 == 0 else ""), int(i % 9 == 0)) for i in range(n)]
        assert set(toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))) <= {"slur", "slur*"} != set()


def test_quotes_misspellings_and_odd_rows(spark):
    # Labelled texts made up for this test.
    taught = [(i, f"you are an idiot number{i} and pathetic", 1) for i in range(30)]
    taught += [(100 + i, f"you are a friend number{i} and kind", 0) for i in range(300)]
    labelled = spark.createDataFrame(taught + [(900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame(
        [(1, "What an IDIOT", 0.0), (2, "what an idi0t", 0.0), (3, 'The word "idiot" is old, she wrote.', 0.0),
         (4, None, 0.0), (5, "", 0.0), (6, "calm words", 0.0), (None, "idiot", 0.0), (7, "word " * 200_000 + "idiot", 0.0),
         (1, "What an IDIOT", 0.0)], "doc_id long, text string, score double")
    got = {(r.doc_id, r.predicted) for r in toxicity.score_toxicity(docs, labelled).collect()}
    assert got == {(1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (6, 0), (None, 1), (7, 1)}
    assert {r.predicted for r in toxicity.score_toxicity(docs, labelled.limit(0)).collect()} == {0}
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == docs.count()
