"""Byte-level BPE without merging: the last token of every prefix, and the way back.

A text's tokens are unique, and so is the last token of each of its beginnings. Reading a word
from left to right, an automaton over the vocabulary lists the tokens that end at each byte, and
the one that may follow the last token of the beginning before it is that position's last token.
Following these from the end backwards gives the ids. Two tokens may stand side by side if no
merge rule, at any moment while the two are being built, would have joined parts across the seam.
"""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from clientele.llm.common import in_slices, table

MODEL = "byte_bpe_50k.json"
#: Words held by one Python worker before it starts anew.
MOST_WORDS = 400_000
#: How the byte-level tokenizers divide a text: contractions, letters, digits, other signs, space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A piece always begins at a space before something else; between these places words are alike everywhere.
WORD_START = re.compile(r" (?=[^\s\x1c-\x1f])")
SPACE_RUN = re.compile(r" (?:\s|$)")


def byte_letters() -> dict[str, int]:
    """The printable stand-ins by which byte-level vocabularies write the 256 bytes."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.file = json.load(file)
        letters = byte_letters()
        self.ids = self.file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in self.file["added_tokens"]}
        self.bytes = np.array([b""] * (1 + max([*self.ids.values(), *self.special.values()])), dtype=object)
        for token, i in self.ids.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for text, i in self.special.items():
            self.bytes[i] = text.encode()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, special tokens included; broken characters become U+FFFD."""
        return b"".join(self.bytes[np.fromiter(ids, np.int64)]).decode("utf-8", "replace")


class ByteBpe(Vocabulary):
    """A byte-level BPE model, read from its tokenizer file, that encodes and decodes exactly."""

    def __init__(self, path: str, special: bool = True):
        """With ``special``, the strings of special tokens inside a text become those tokens."""
        super().__init__(path)
        ids = self.ids
        raw = {i: self.bytes[i] for i in ids.values()}
        self.added = self.special if special else {}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.ranks: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(self.file["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.ranks[pair] = rank
            parts.setdefault(ids[left + right], pair)
        # Along a token's edge: the parts that once ended there, each with the rank that used it up.
        self.right_edge = {i: [(i, math.inf)] for i in raw}
        self.left_edge = {i: [(i, math.inf)] for i in raw}
        self.automaton = ahocorasick.Automaton()
        self.whole: dict[str, int] = {}
        # Pairs are single numbers: the left token times the vocabulary's size, plus the right one.
        self.size = len(self.bytes)
        self.together: dict[int, bool] = {}
        for i in sorted(raw, key=lambda i: self.ranks.get(parts.get(i), -1)):
            if i in parts:
                left, right = parts[i]
                rank = self.ranks[left, right]
                if left not in self.right_edge or right not in self.right_edge or not self.compatible(left, right, rank):
                    # Its own bytes never end up as this token.
                    del self.right_edge[i], self.left_edge[i]
                    continue
                self.right_edge[i] += [(right, rank), *self.right_edge[right][1:]]
                self.left_edge[i] += [(left, rank), *self.left_edge[left][1:]]
            elif len(raw[i]) != 1:
                continue
            text = raw[i].decode("latin-1")
            self.whole[text] = i
            self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        del self.file, self.ids

    def compatible(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether the two tokens stay apart where they meet, as far as merges ranked under ``before`` go.

        A rule joins two parts across the seam if neither has been used up by an earlier rule. The
        same rule may claim one of them at that moment: the leftmost place goes first.
        """
        for a, a_used in self.right_edge[left]:
            for b, b_used in self.left_edge[right]:
                rank = self.ranks.get((a, b))
                if rank is not None and rank < before and rank < a_used and rank <= b_used:
                    return False
        return True

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as its bytes in latin-1."""
        token = self.whole.get(piece)
        if token is not None:
            return [token]
        size_of_all, together = self.size, self.together
        # The place before the first byte is the list's end, which index -1 reaches.
        last = [-1] * len(piece) + [size_of_all * size_of_all]
        for end, (size, token) in self.automaton.iter(piece):
            if last[end] < 0:
                pair = last[end - size] + token
                fits = together.get(pair)
                if fits is None:
                    left = pair // size_of_all
                    fits = together[pair] = left == size_of_all or self.compatible(left, token)
                if fits:
                    last[end] = token * size_of_all
        found, at = [], len(piece) - 1
        while at >= 0:
            token = last[at] // size_of_all
            found.append(token)
            at -= len(self.bytes[token])
        return found[::-1]

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a text without special tokens."""
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in text):
            # Letters newer than the tokenizer's tables: only it knows what it takes them for.
            pieces = [text[a:b] for _, (a, b) in pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
        elif text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            pieces = [text]
        else:
            pieces = PIECE.findall(text)
        if not text.isascii():
            pieces = [piece.encode().decode("latin-1") for piece in pieces]
        return self.encode_piece(pieces[0]) if len(pieces) == 1 else [i for piece in pieces for i in self.encode_piece(piece)]


def words_of(text: str) -> list[str]:
    """The text cut before every space that something else follows; that space is left out."""
    return WORD_START.split(text) if SPACE_RUN.search(text) else text.split(" ")


class WordTable(dict):
    """Numbers words as they appear, and keeps the ids of each, so that texts are put together from them."""

    def __init__(self, model: ByteBpe, most: int = MOST_WORDS):
        super().__init__()
        self.model, self.most = model, most
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.model.together.clear()
        self.ids, self.starts = array("i"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self.ids.extend(self.model.encode_plain(" " + word))
        self.starts.append(len(self.ids))
        self[word] = number = len(self)
        return number

    def encode_words(self, words: list[str]) -> np.ndarray:
        """Ids of words that each follow a space."""
        if len(self) >= self.most:
            self.restart()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return gather(np.frombuffer(self.ids, np.int32), np.frombuffer(self.starts, np.int64), numbers)[0]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        found: list[np.ndarray] = []
        for part in self.model.split.split(text) if self.model.split else [text]:
            if part in self.model.added:
                found.append(np.array([self.model.added[part]], np.int32))
            elif part:
                first, *others = words_of(part)
                if first:
                    found.append(np.array(self.model.encode_plain(first), np.int32))
                if others:
                    found.append(self.encode_words(others))
        return np.concatenate(found) if found else np.empty(0, np.int32)


def gather(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows, one after the other, and each row's size; row n begins at ``starts[n]``."""
    first = starts[rows]
    sizes = starts[rows + 1] - first
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(first - (ends - sizes), sizes) + np.arange(total)], sizes


def encode_texts(docs: DataFrame, model: str, special: bool = True) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every row of ``docs`` (doc_id, text).

    ``model`` is the path of a byte-level BPE tokenizer file that every executor can open. Nothing
    is added, cut or padded. A null or empty text has no ids; repeated rows stay; other columns of
    ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTable(ByteBpe(model, special))
        for batch in in_slices(batches):
            found = [words.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, found)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.empty(0, np.int32)]), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, the decoded ids; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Vocabulary(model)
        for batch in in_slices(batches):
            rows = batch.column("ids")
            texts = [bpe.decode(row.values.to_numpy()) if row.is_valid else "" for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {key}, ids array<int>, text string")


def round_trip_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    decoded = decode_ids(encode_texts(table(spark, data_dir, "documents"), model), model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
