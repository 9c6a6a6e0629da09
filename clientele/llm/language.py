"""Language identification by cross-parsing with suffix automata.

Each language is a suffix automaton of a sample of its texts. A new text is cut greedily into the
longest phrases that occur in the sample; the language that needs the fewest phrases per letter,
weighted by the sample's logarithm, is the text's own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.common import stored, table

UNDETERMINED = "und"
SAMPLE_DOCS = 400
SAMPLE_LETTERS = 240_000
LONGEST_SAMPLE_TEXT = 20_000
ALPHABET = 62
SEGMENT = 256
BATCH_LETTERS = 8_000_000
LETTER = re.compile(r"[^\W\d_]")


class Parser(NamedTuple):
    """Automata of all languages in one table.

    ``codes`` maps a character to its symbol (0: no letter). ``steps[state + symbol]`` is twice
    the next state, plus 1 where the phrase ends and the next one starts with that symbol.
    """

    languages: list[str]
    codes: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    weights: np.ndarray


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions (state, symbol) of the automaton of all substrings; -1 where there is none."""
    follow, link, length = [[-1] * width], [-1], [0]
    last = 0
    for c in symbols:
        new = len(follow)
        follow.append([-1] * width)
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and follow[at][c] < 0:
            follow[at][c] = new
            at = link[at]
        if at >= 0:
            there = follow[at][c]
            if length[there] == length[at] + 1:
                link[new] = there
            else:
                copy = len(follow)
                follow.append(follow[there][:])
                length.append(length[at] + 1)
                link.append(link[there])
                link[there] = link[new] = copy
                while at >= 0 and follow[at][c] == there:
                    follow[at][c] = copy
                    at = link[at]
        last = new
    return np.array(follow, np.int32)


def encode(text: str, codes: np.ndarray) -> np.ndarray:
    """The text's symbols, with each run of other characters as one 0, and a 0 at the end."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = np.append(codes[points], np.uint8(0))
    return symbols[(symbols > 0) | np.insert(symbols[:-1] > 0, 0, False)]


def build_parser(samples: dict[str, list[str]], letters: int = SAMPLE_LETTERS) -> Parser:
    """Compile whole sample texts per language, until its share of ``letters`` is reached."""
    languages = sorted(samples)
    share = letters // max(1, len(languages))
    used: dict[str, list[str]] = {}
    for language in languages:
        used[language], total = [], 0
        for text in samples[language]:
            if total < share:
                used[language].append(text)
                total += len(text)
    seen = Counter(c for texts in used.values() for t in texts for c in t.lower() if LETTER.match(c))
    alphabet = [c for c, _ in seen.most_common(ALPHABET)]
    # Letters outside the alphabet share a last symbol that no sample holds.
    codes = np.zeros(0x110000, np.uint8)
    codes[[i for i in range(0x30000) if chr(i).isalpha()]] = len(alphabet) + 1
    for i, c in enumerate(alphabet):
        codes[ord(c)] = i + 1
    width, tables, starts, weights, offset = len(alphabet) + 2, [], [], [], 0
    for language in languages:
        symbols = np.concatenate([np.zeros(1, np.uint8), *(encode(t, codes) for t in used[language])])
        known = symbols[symbols <= len(alphabet)]
        follow = suffix_automaton(known.tolist(), width)
        root = np.maximum(follow[0], 0)
        restart = follow < 0
        step = (np.where(restart, root[None, :], follow).astype(np.int64) * width + offset) * 2 + restart
        tables.append(step.ravel().astype(np.int32))
        starts.append(offset)
        weights.append(np.log2(len(known) + 2))
        offset += follow.size
    return Parser(languages, codes, np.concatenate(tables) if tables else np.zeros(0, np.int32),
                  np.array(starts, np.int32), np.array(weights))


def phrase_counts(texts: list[np.ndarray], parser: Parser) -> np.ndarray:
    """Phrases per text (row) and language (column), all segments of all texts in step.

    The last segment is filled up to its full length; what is counted there is no part of the text.
    """
    pieces = [len(t) // SEGMENT + 1 for t in texts]
    grid = np.zeros((sum(pieces), SEGMENT), np.uint8)
    ends = np.full(len(grid), SEGMENT)
    row = 0
    for text, n in zip(texts, pieces):
        grid[row:row + n].reshape(-1)[:len(text)] = text
        row += n
        ends[row - 1] = len(text) - (n - 1) * SEGMENT
    phrases = np.zeros((len(parser.languages), len(grid)), np.int32)
    state = np.repeat(parser.starts[:, None], len(grid), axis=1)
    for i, symbols in enumerate(np.ascontiguousarray(grid.T)):
        step = parser.steps[state + symbols]
        phrases += step & (i < ends)
        state = step >> 1
    edges = np.concatenate([[0], np.cumsum(pieces)[:-1]])
    return np.add.reduceat(phrases, edges, axis=1).T + 1


def identify(texts: list[str | None], parser: Parser) -> tuple[list[str], list[float]]:
    """The language of each text, and by how much the second best needs more, from 0 to 1."""
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    waiting: list[tuple[int, np.ndarray]] = []

    def settle() -> None:
        counts = phrase_counts([s for _, s in waiting], parser) * parser.weights
        for (i, _), cost in zip(waiting, counts):
            order = np.argsort(cost, kind="stable")
            names[i] = parser.languages[order[0]]
            scores[i] = 1.0 if len(order) == 1 else float(1 - cost[order[0]] / cost[order[1]])
        waiting.clear()

    size = 0
    for i, text in enumerate(texts):
        if text and parser.languages and LETTER.search(text):
            waiting.append((i, encode(text, parser.codes)))
            size += len(waiting[-1][1])
            if size > BATCH_LETTERS:
                settle()
                size = 0
    if waiting:
        settle()
    return names, scores


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, letters: int = SAMPLE_LETTERS) -> Parser:
    """Learn from ``docs`` (text, lang): at most ``sample_docs`` texts of each language.

    The sample takes texts in the order of a hash, none longer than LONGEST_SAMPLE_TEXT; the
    bounds keep the automata small. Rows with a null text or language teach nothing.
    """
    labelled = docs.where("lang is not null and text is not null").select(
        "lang", F.xxhash64("text").alias("draw"), F.char_length("text").alias("n")).where(
        F.col("n").between(1, LONGEST_SAMPLE_TEXT)).distinct()
    labelled = stored(labelled, "language-texts")
    sizes = stored(labelled.groupBy("lang").agg(F.count("*").alias("texts")), "language-sizes")
    # Only texts with a low draw can be among the first of their language: about twice as many as
    # asked for pass, so that no task sorts a whole language.
    place = F.shiftrightunsigned("draw", 1) / F.lit(2.0 ** 63)
    low = labelled.join(sizes, "lang").where(place * F.col("texts") < 2 * sample_docs)
    by_draw = Window.partitionBy("lang").orderBy(F.shiftrightunsigned("draw", 1), "draw")
    chosen = stored(low.withColumn("rank", F.row_number().over(by_draw))
                    .where(F.col("rank") <= sample_docs)
                    .withColumn("upto", F.sum("n").over(by_draw))
                    .where(F.col("upto") - F.col("n") < letters).select("lang", "draw"), "language-sample")
    texts = docs.withColumn("draw", F.xxhash64("text")).join(chosen, ["lang", "draw"], "left_semi")
    samples: dict[str, dict[int, str]] = {}
    for row in texts.select("lang", "draw", "text").distinct().collect():
        samples.setdefault(row["lang"], {})[row["draw"]] = row["text"]
    return build_parser({lang: [found[k] for k in sorted(found)] for lang, found in samples.items()}, letters)


def identify_languages(docs: DataFrame, parser: Parser) -> DataFrame:
    """``docs`` (with text) without that column, plus lang_pred and score.

    A text that is null or has no letter gets the language ``und`` and score 0. Existing columns
    named lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)
    rest = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = identify(batch["text"].tolist(), shared.value)
            yield batch[rest].assign(lang_pred=names, score=scores)

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.select(*rest, "text").mapInPandas(run, f"{schema}, lang_pred string, score double")


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them and told apart by id."""
    docs = table(spark, data_dir, "documents")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    marked = docs.select("doc_id", "text", "lang", F.coalesce(part == 1, F.lit(False)).alias("held_out"))
    parser = train(marked.where("doc_id is not null and not held_out").select("text", "lang"))
    return identify_languages(marked.select("doc_id", "held_out", "text"), parser)
