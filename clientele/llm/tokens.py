"""Exact token counts of a piece tokenizer, for texts of any length.

Pieces never reach from a word into the white space after it, so a text is read word by word.
The reader is a transducer: a word takes it from one word boundary to the next and emits a
number of tokens, compiled from the tokenizer's model when the word is first met. A chunk of a
text, read alone, yields a state map: its open first word, the tokens of the words inside, and
its open last word. Maps of neighbouring chunks compose in any grouping, so long texts are cut
up and counted in parallel.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import stored, table

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
CHUNK = 1_000_000
MOST_WORDS = 500_000
#: The tokenizer writes a space as U+2581, and takes that character itself for one.
WORD = re.compile("[ ▁]+[^ ▁]*")
OPEN_WORD = re.compile("[ ▁]*[^ ▁]*")


class StateMap(NamedTuple):
    """What reading a chunk does: ``last`` is None where the chunk ends inside its first word."""

    first: str
    tokens: int
    last: str | None


class Transducer(dict):
    """Tokens emitted per word, compiled as words appear; starts anew once ``most`` are held."""

    def __init__(self, model: str, most: int = MOST_WORDS):
        super().__init__()
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        # The model puts one space before each text it is given; that is the word's own first.
        emitted = len(self.pieces.encode(word[1:])) if len(word) > 1 else len(word)
        self[word] = emitted
        return emitted

    def read(self, chunk: str) -> StateMap:
        first = OPEN_WORD.match(chunk)[0]
        words = WORD.findall(chunk, len(first))
        if not words:
            return StateMap(first, 0, None)
        return StateMap(first, sum(map(self.__getitem__, words[:-1])), words[-1])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        """The map of two neighbouring chunks, from their maps alone."""
        seam = self.read((a.first if a.last is None else a.last) + b.first)
        if a.last is None:
            first, inside = seam.first, 0
        else:
            # The seam's first word began inside a; it is complete unless it is the last as well.
            first, inside = a.first, a.tokens
            if seam.last is None:
                seam = StateMap("", 0, seam.first)
            else:
                inside += self[seam.first]
        inside += seam.tokens
        if b.last is None:
            return StateMap(first, inside, seam.last)
        return StateMap(first, inside + (self[seam.last] if seam.last else 0) + b.tokens, b.last)

    def total(self, text: StateMap) -> int:
        """Tokens of a whole text, read with a space before it."""
        return text.tokens + sum(self[w] for w in (text.first, text.last) if w)


def count_tokens(docs: DataFrame, model: str, chunk: int = CHUNK) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each row of ``docs`` (doc_id, text).

    ``model`` is the path of a sentencepiece model that every executor can open. No begin, end or
    other special token is added, and their strings inside a text are plain text. A null text
    counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    at = F.sequence(F.lit(0), F.greatest(F.ceil(F.char_length("text") / chunk) - 1, F.lit(0)).cast("int"))
    chunks = rows.select(
        "doc_id", "row", "n_bytes", (F.size(at) == 1).alias("alone"),
        F.explode(F.transform(at, lambda i: F.struct(
            i.alias("part"), F.substring("text", i * chunk + 1, F.lit(chunk)).alias("text")))).alias("at"))
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, n_bytes long"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Transducer(model)
        for batch in batches:
            space = [" " if p == 0 and t else "" for p, t in zip(batch["part"], batch["text"])]
            maps = [words.read(s + t) for s, t in zip(space, batch["text"])]
            out = batch[["doc_id", "row", "n_bytes", "part", "alone"]].copy()
            out["n_tokens"] = [words.total(m) if a else m.tokens for m, a in zip(maps, batch["alone"])]
            for name in ("first", "last"):
                out[name] = [None if a else getattr(m, name) for m, a in zip(maps, batch["alone"])]
            yield out

    read_all = stored(
        chunks.select("doc_id", "row", "n_bytes", "alone", "at.*").mapInPandas(
            read, f"{key}, part int, alone boolean, n_tokens long, first string, last string"),
        "token-maps")

    def join_up(parts: pd.DataFrame) -> pd.DataFrame:
        words = Transducer(model)
        parts = parts.sort_values("part")
        maps = [StateMap(f, n, None if pd.isna(x) else x)
                for f, n, x in zip(parts["first"], parts["n_tokens"], parts["last"])]
        out = parts[["doc_id", "row", "n_bytes"]].head(1).copy()
        out["n_tokens"] = words.total(reduce(words.compose, maps))
        return out

    columns = ["doc_id", "n_bytes", "n_tokens"]
    long = read_all.where("not alone").groupBy("row").applyInPandas(join_up, f"{key}, n_tokens long")
    return read_all.where("alone").select(columns).union(long.select(columns))


def token_count_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096 tokens.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    counted = count_tokens(table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
