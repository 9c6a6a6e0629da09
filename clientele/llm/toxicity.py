"""Toxicity from a learnt lexicon, misspellings included.

Words and word beginnings whose link with the toxic label can't be chance form a lexicon, each with
a weight from the labels. No share of all toxic texts is asked for, so that a rare language has its
terms too. The lexicon's trie is walked together with a Levenshtein automaton of each new word,
which finds the words one edit away. A match inside quotation marks counts apart from one in plain
speech. What these weighted counts and the text's length say together is fitted to the labels.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import stored, table

WORD = re.compile(r"\w+(?:[*@$]\w+)*")
#: A quotation, which ends on the line where it begins.
QUOTATION = re.compile('"[^"\\n]*"|“[^”\\n]*”|„[^“”\\n]*[“”]|«[^»\\n]*»|‘[^’\\n]*’')
STEM_LETTERS = range(4, 8)
LONGEST_TERM = 24
LEAST_DOCS = 4
LEAST_ODDS = 10.0
#: The chance that any of the terms tried enters the lexicon without a link to the label.
CHANCE = 0.01
#: Odds at which a term weighs 1.
FULL_ODDS = 200.0
COUNTED_TERMS = 500_000
FUZZY_LETTERS = 5
KNOWN_WORDS = 200_000
#: Labelled documents to learn from, taken by hash.
LABELLED_ROWS = 10_000
FIT_ROWS = 20_000
#: Texts that one task takes terms from.
TEXTS_A_TASK = 250
FEATURES = ["plain", "misspelt", "quoted"]
#: Starting weights (constant first, length last): plain abuse decides, a misspelling nearly so,
#: a quote and the length do not.
PRIOR = np.array([-4.0, 5.0, 4.5, 0.5, 0.0])
PRIOR_STRENGTH = 1.0


def terms(text: str) -> Counter:
    """How often a text has each lower-cased word, and each word beginning, marked with ``*``."""
    words = Counter(w for w in WORD.findall(text.lower()) if len(w) <= LONGEST_TERM)
    found = Counter(words)
    for word, n in words.items():
        for size in STEM_LETTERS:
            if len(word) >= size:
                found[word[:size] + "*"] += n
    return found


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms that mark toxic texts in ``labelled`` (text, toxic; each text once), with their weights.

    A term must be LEAST_ODDS times as frequent in toxic texts as in clean ones, and so many of the
    texts with it must be toxic that chance explains none of the terms (CHANCE, over all terms in
    LEAST_DOCS texts or more). More labels therefore make the lexicon surer, not longer. A text's
    repetitions of a term count by their logarithm. The weight is the logarithm of the odds, 1 at
    FULL_ODDS.
    """
    texts = labelled.where("text is not null and toxic is not null").select(
        "text", (F.col("toxic") == 1).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return {}
    share = n_toxic / (n_toxic + n_clean)
    counted = stored(_term_counts(texts).where(F.col("texts") + F.col("others") >= LEAST_DOCS), "toxic-terms")
    n, part = F.col("texts") + F.col("others"), F.col("texts") / (F.col("texts") + F.col("others"))
    # Chernoff's bound on finding so many toxic texts among n: exp(-surprise).
    clean_part = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0.0)
    surprise = F.when(part > share, n * (part * F.log(part / share) + clean_part)).otherwise(0.0)
    odds = (F.col("toxic") + share) / (F.col("clean") + (1 - share)) * (n_clean / n_toxic)
    found = counted.withColumn("odds", odds).where(
        (surprise >= math.log(max(1, counted.count()) / CHANCE)) & (F.col("odds") >= min(LEAST_ODDS, n_clean + 1))).collect()
    kept = _longest({r["term"]: r["texts"] for r in found})
    return {r["term"]: math.log(max(r["odds"], 2.0)) / math.log(FULL_ODDS) for r in found if r["term"] in kept}


def _term_counts(texts: DataFrame) -> DataFrame:
    """Per term the toxic ``texts`` and the ``others`` that have it, and its damped frequency in both."""
    sums_of = ["texts", "others", "toxic", "clean"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, list[float]] = {}

        def rows() -> pd.DataFrame:
            sums = np.array(list(seen.values()), float).reshape(-1, 4)
            return pd.DataFrame({"term": pd.Series(list(seen), dtype=object), **dict(zip(sums_of, sums.T))})

        for batch in batches:
            for text, is_toxic in zip(batch["text"], batch["toxic"]):
                for term, n in terms(text).items():
                    sums = seen.setdefault(term, [0, 0, 0.0, 0.0])
                    sums[0 if is_toxic else 1] += 1
                    sums[2 if is_toxic else 3] += math.log2(1 + n)
                if len(seen) >= COUNTED_TERMS:
                    yield rows()
                    seen.clear()
        yield rows()

    counted = texts.mapInPandas(count, "term string, " + ", ".join(f"{c} double" for c in sums_of))
    return counted.groupBy("term").agg(*[F.sum(c).alias(c) for c in sums_of])


def _longest(found: dict[str, int]) -> set[str]:
    """Drop a beginning whose longer form covers nearly as many texts, and longer beginnings it makes needless.

    Whole words stay beside a beginning that covers them: misspellings are measured against them.
    """
    longer: dict[str, int] = {}
    for term, n in found.items():
        for stem in _beginnings(term):
            longer[stem] = max(longer.get(stem, 0), n)
    kept = {term for term, n in found.items() if term[-1] != "*" or longer.get(term, 0) < 0.9 * n}
    return {term for term in kept if term[-1] != "*" or not any(stem in kept for stem in _beginnings(term))}


def _beginnings(term: str) -> list[str]:
    """The marked beginnings that cover a term, other than itself."""
    return [stem for n in STEM_LETTERS if n <= len(term.rstrip("*")) and (stem := term[:n] + "*") != term]


class Lexicon:
    """A trie of terms that finds words equal to one, or one edit away from a longer one."""

    def __init__(self, known: dict[str, float] | list[str]):
        """``known`` gives each term's weight; in a list, all weigh 1."""
        self.weights = dict(known) if isinstance(known, dict) else dict.fromkeys(known, 1.0)
        self.words = {t for t in known if t[-1] != "*"}
        stems = {t[:-1] for t in known if t[-1] == "*"}
        self.stem_sizes = sorted({len(s) for s in stems})
        self.trie: dict = {}
        # One edit leaves one half of a term untouched and changes its length by one at most, so a word
        # meets only terms that share a half with it and are about as long.
        self.halves: dict[tuple[str, int], dict] = {}
        for word in self.words:
            if len(word) >= FUZZY_LETTERS:
                for half in ("^" + word[:len(word) // 2], word[len(word) // 2:] + "$"):
                    for size in range(len(word) - 1, len(word) + 2):
                        plant(self.halves.setdefault((half, size), {}), word)
                plant(self.trie, word)
        self.half_sizes = sorted({len(half) - 1 for half, _ in self.halves})
        self.cache = Remembered(self.find)

    def near(self, word: str, edits: int = 1, trie: dict | None = None) -> str | None:
        """A term of ``trie``, by default of all, within ``edits`` of ``word``.

        The automaton's state is the row of edit distances between the trie path and every
        beginning of the word; a branch ends where no entry is within the limit.
        """
        stack = [(self.trie if trie is None else trie, list(range(len(word) + 1)))]
        while stack:
            node, row = stack.pop()
            if "" in node and row[-1] <= edits:
                return node[""]
            for letter, below in node.items():
                if letter:
                    step = [row[0] + 1]
                    for i, own in enumerate(word):
                        step.append(min(step[i] + 1, row[i + 1] + 1, row[i] + (own != letter)))
                    if min(step) <= edits:
                        stack.append((below, step))
        return None

    def kind(self, word: str) -> int:
        """0: harmless, 1: a term, 2: a misspelt one."""
        return self.cache[word][0] if self.cache[word] else 0

    def find(self, word: str) -> tuple[int, float] | None:
        """The word's kind and the weight of the term that it matches, if any."""
        stem = next((s for n in self.stem_sizes if len(word) >= n and (s := word[:n] + "*") in self.weights), None)
        if stem or word in self.words:
            return 1, self.weights[stem or word]
        for n in self.half_sizes:
            for half in (("^" + word[:n], len(word)), (word[-n:] + "$", len(word))):
                if half in self.halves and (near := self.near(word, trie=self.halves[half])):
                    return 2, self.weights[near]
        return None

    def features(self, text: str | None) -> tuple[float, float, float, int]:
        """Weighted matches in plain speech, exact and misspelt, and in quotation marks; and the words."""
        lower = (text or "").lower()
        words = WORD.findall(lower)
        counts = [0.0, 0.0, 0.0]
        if any(map(self.cache.__getitem__, set(words))):
            quotations = [q.span() for q in QUOTATION.finditer(lower)]
            starts = [start for start, _ in quotations]
            for word in WORD.finditer(lower):
                if found := self.cache[word[0]]:
                    before = bisect_right(starts, word.start())
                    quoted = before and word.end() <= quotations[before - 1][1]
                    counts[2 if quoted else found[0] - 1] += found[1]
        return *counts, len(words)


def plant(trie: dict, word: str) -> None:
    """Add a word to a trie; its last node names it."""
    for letter in word:
        trie = trie.setdefault(letter, {})
    trie[""] = word


class Remembered(dict):
    """What ``find`` says about each word, asked once; starts anew when KNOWN_WORDS are held."""

    def __init__(self, find: Callable[[str], tuple[int, float] | None]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> tuple[int, float] | None:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = self.find(word)
        return found


def count_matches(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` (with text) without that column, plus the weighted counts named in FEATURES, and words."""
    rest = [c for c in docs.columns if c not in ("text", *FEATURES, "words")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Lexicon(lexicon)
        for batch in batches:
            found = np.array([known.features(t) for t in batch["text"]], float).reshape(-1, 4)
            yield batch[rest].assign(**dict(zip(FEATURES, found.T)), words=found[:, 3].astype(np.int64))

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.select(*rest, "text").mapInPandas(
        run, f"{schema}, plain double, misspelt double, quoted double, words long")


def fit_weights(rows: np.ndarray) -> np.ndarray:
    """Logistic weights of log2(1 + count), pulled to PRIOR.

    ``rows`` holds FEATURES, the length as it enters the score, and the label.
    """
    weights = PRIOR.copy()
    if len(rows):
        x = np.column_stack([np.ones(len(rows)), np.log2(1 + rows[:, :3]), rows[:, 3]])

        def loss(at: np.ndarray) -> float:
            z = x @ at
            return (np.logaddexp(0, z) - rows[:, 4] * z).sum() + PRIOR_STRENGTH * ((at - PRIOR) ** 2).sum() / 2

        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            gradient = x.T @ (p - rows[:, 4]) + PRIOR_STRENGTH * (weights - PRIOR)
            curvature = (x * (p * (1 - p))[:, None]).T @ x + PRIOR_STRENGTH * np.eye(5)
            step, before = np.linalg.solve(curvature, gradient), loss(weights)
            # A full step can overshoot where the starting weights are far off.
            while loss(weights - step) > before and np.abs(step).max() > 1e-9:
                step = step / 2
            weights = weights - step
    return weights


def score_toxicity(docs: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` (doc_id, text) scored by what ``labelled`` (doc_id, text, toxic) teaches.

    Returns doc_id, FEATURES, score (0 to 1) and predicted (1 from 0.5). Null and empty texts
    have no match. The lexicon is learnt from all labelled rows; the weights of FEATURES and of the
    length are fitted to ``fit_rows`` of them, taken by hash. Without toxic labels every score is that of no match.
    """
    counted = stored(count_matches(docs.select("doc_id", "text"), learn_lexicon(labelled)), "toxicity")
    by_id = labelled.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = (counted.join(by_id, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", *FEATURES)
              .limit(fit_rows).select(*FEATURES, F.log2(F.col("words") + F.lit(1.0)), (F.col("toxic") == 1).cast("int")))
    rows = np.array(sample.collect(), float).reshape(-1, 5)
    usual = float(rows[:, 3].mean()) if len(rows) else 0.0
    rows[:, 3] -= usual
    constant, *weights, by_length = fit_weights(rows).tolist()
    linear = F.lit(constant) + F.lit(by_length) * (F.log2(F.col("words") + F.lit(1.0)) - F.lit(usual))
    for weight, name in zip(weights, FEATURES):
        linear = linear + F.lit(weight) * F.log2(F.col(name) + F.lit(1.0))
    return counted.withColumn("score", 1 / (1 + F.exp(-linear))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")).drop("words")


def with_labels(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """doc_id, text and toxic of up to ``rows`` labelled documents outside the held-out fifth.

    They are chosen by the hash of their ids, and copies of a text are left out. Only their texts
    leave the documents' own partitions.
    """
    taught = labels.where("toxic is not null").where((F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5) != 0)
    chosen = taught.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    # The texts are few, but counting their terms is work for many tasks.
    found = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-documents")
    first = found.groupBy(F.xxhash64("text"), "toxic").agg(F.min("doc_id").alias("doc_id"))
    once = found.join(first.select("doc_id", "toxic"), ["doc_id", "toxic"])
    return once.repartition(max(1, rows // TEXTS_A_TASK), "doc_id")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, that are not predicted to be toxic.

    Rows that share a doc_id go together if one of them is toxic; a null id is an id of its own.
    """
    scored = score_toxicity(docs, with_labels(docs, labels))
    toxic = stored(scored.where("predicted = 1").select(F.col("doc_id").alias("toxic_id")).distinct(),
                   "toxic-documents")
    return docs.join(toxic, docs["doc_id"].eqNullSafe(toxic["toxic_id"]), "left_anti")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside a held-out fifth."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(docs, with_labels(docs, table(spark, data_dir, "labels")))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         "score", "predicted", *FEATURES)
