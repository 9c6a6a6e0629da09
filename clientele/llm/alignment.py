"""How two tokenizers cut the same texts, and which of their tokens belong together.

Two tokens are linked where their bytes overlap. Each pair of linked ids has bitmaps of the
documents with it, kept per chunk of documents as those 64-bit words that are not empty. One bitmap
would only say whether a document has the pair; planes, one for each binary digit, also say how
often. Documents are counted on the planes merged by OR, links by the weight of each plane. With
the counts over all chunks known, the bitmaps lead back to the documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from unicodedata import category

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clientele.llm.bpe import PIECE, SPACE_RUN, Vocabulary, gather
from clientele.llm.common import in_slices, stored, table

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
MOST_WORDS = 120_000
#: Characters and documents of one chunk; 64 times 1024 documents is what a bitmap can name.
CHUNK_CHARACTERS, CHUNK_DOCS = 4_000_000, 65_536
WORDS_A_PLANE = CHUNK_DOCS // 64
#: A pair is one number, with the second id in the low bits; so are a pair and a place in its bitmaps.
ID_BITS = PLACE_BITS = 20
LOW_BITS = (1 << 20) - 1
#: Both tokenizers begin a token at a space between two other characters, whatever surrounds them.
WORD_START = re.compile(r"(?<! ) (?=[^\s\x1c-\x1f])")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Aligner(dict):
    """Numbers words as they appear, and keeps how the two tokenizers cut each of them."""

    def __init__(self, byte_model: str, piece_model: str, most: int = MOST_WORDS):
        super().__init__()
        vocabulary = Vocabulary(byte_model)
        ranks = {vocabulary.bytes[i]: i for i in vocabulary.ids.values()}
        self.a = tiktoken.Encoding("byte-level", pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens={})
        merged = [vocabulary.ids["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in vocabulary.file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{byte_model}: ids don't follow the order of the merges")
        self.byte_model, self.a_bytes = byte_model, vocabulary.bytes
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = (self.b.id_to_piece(i) for i in range(self.b.vocab_size()))
        self.b_bytes = np.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)], dtype=object)
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in (self.a_bytes, self.b_bytes)]
        # Ids as text, with the sign that follows them inside a side, after it, and after a word.
        self.names = [[np.array([f"{i}{sign}" for i in range(len(size))], dtype=object) for sign in signs]
                      for size, signs in zip(self.sizes, (",|", ",;\n"))]
        self.most = most
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.groups: list[str] = []
        self.unspelt: set[int] = set()
        self.counts = array("q")
        self.links, self.starts = array("q"), array("q", [0])

    @cached_property
    def own_a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.byte_model)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode_a(self, text: str) -> list[int]:
        if not text.isascii() and any(category(c) == "Cn" for c in text):
            # Letters newer than some tables: only the tokenizer's own library knows what it takes them for.
            return self.own_a.encode(text, add_special_tokens=False).ids
        return self.a.encode_ordinary(text)

    def learn(self, words: list[str]) -> None:
        """Align new words, each read with a space before it, all at once."""
        ids = [[self.encode_a(" " + word) for word in words], self.b.encode(words, num_threads=1)]
        # A word whose pieces don't spell it out again, such as one with a U+2581, has no tokens.
        for i, word in enumerate(words):
            self[word] = number = len(self)
            if b"".join(self.b_bytes[ids[1][i]]) != b" " + word.encode():
                self.unspelt.add(number)
                ids[0][i] = ids[1][i] = []
        n_tokens = [np.fromiter(map(len, side), np.int64, len(words)) for side in ids]
        flat = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(ids, n_tokens)]
        ends = [np.cumsum(size[tokens]) for size, tokens in zip(self.sizes, flat)]
        edges = np.union1d(*ends)
        # Between two neighbouring edges lies one token of each side: a link.
        token = [np.searchsorted(end, edges) for end in ends]
        is_cut = np.isin(edges, ends[0], assume_unique=True) & np.isin(edges, ends[1], assume_unique=True)
        cuts = [t[is_cut] for t in token]
        word_of_link = np.searchsorted(np.cumsum(n_tokens[0]), token[0], "right")
        n_links = np.bincount(word_of_link, minlength=len(words))
        n_groups = np.bincount(word_of_link[is_cut], minlength=len(words))
        self.links.frombytes((flat[0][token[0]] << ID_BITS | flat[1][token[1]]).tobytes())
        self.starts.frombytes((self.starts[-1] + np.cumsum(n_links)).tobytes())
        self.counts.frombytes(np.column_stack([*n_tokens, n_groups, n_links]).astype(np.int64).tobytes())
        texts = iter(self.group_texts(flat, cuts, np.cumsum(n_groups)[n_groups > 0] - 1))
        self.groups += [next(texts) if n else "" for n in n_groups.tolist()]

    def group_texts(self, flat: list[np.ndarray], cuts: list[np.ndarray], last_groups: np.ndarray) -> list[str]:
        """The groups of each word as text. ``cuts`` has the last token of every group on either side."""
        group = [np.searchsorted(cut, np.arange(len(tokens))) for cut, tokens in zip(cuts, flat)]
        signs = [np.zeros(len(tokens), np.int64) for tokens in flat]
        signs[0][cuts[0]] = signs[1][cuts[1]] = 1
        signs[1][cuts[1][last_groups]] = 2
        # A group's tokens of the first side stand before those of the second.
        before = [np.append(-1, cuts[1])[group[0]] + 1, cuts[0][group[1]] + 1]
        parts = np.empty(sum(map(len, flat)), dtype=object)
        for names, tokens, sign, others in zip(self.names, flat, signs, before):
            for kind, table_of in enumerate(names):
                mine = np.flatnonzero(sign == kind)
                parts[mine + others[mine]] = table_of[tokens[mine]]
        return "".join(parts.tolist()).split("\n")[:-1]

    def numbers(self, texts: list[str]) -> list[list[int]]:
        """The words of each text by number; none for a text that one of the tokenizers can't spell."""
        if len(self) >= self.most:
            self.restart()
        words = [words_of(text) for text in texts]
        new = set().union(*words).difference(self)
        if new:
            self.learn(sorted(new))
        found = [list(map(self.__getitem__, w)) for w in words]
        return [numbers if self.unspelt.isdisjoint(numbers) and "▁" not in text else [] for text, numbers in zip(texts, found)]

    def groups_of(self, text: str) -> str:
        """The text's groups, as ``a1,a2|b1;a3|b2,b3``."""
        return ";".join(map(self.groups.__getitem__, self.numbers([text])[0]))


def words_of(text: str) -> list[str]:
    """The text, with a space put before it, cut into words that begin with a space each; that space is left out."""
    if not text:
        return []
    if not SPACE_RUN.search(" " + text):
        return text.split(" ")
    first, *others = WORD_START.split(" " + text)
    return [first[1:], *others] if first else others


def plane_bitmaps(pairs: np.ndarray, docs: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Bitmaps of pairs, from one entry per pair and document, sorted by both.

    Returns the pairs, where the words of each begin, each word's ``place`` (plane and position) and
    ``bits``, and per pair the documents and links that the bitmaps hold.
    """
    planes = [np.flatnonzero(counts >> p & 1) for p in range(int(counts.max()).bit_length())]
    entry = np.concatenate(planes)
    place = np.repeat(np.arange(len(planes)), [len(p) for p in planes]) * WORDS_A_PLANE + (docs[entry] >> 6)
    key = pairs[entry] << PLACE_BITS | place
    order = np.argsort(key, kind="stable")
    key, bits = key[order], np.uint64(1) << (docs[entry[order]] & 63).astype(np.uint64)
    first = np.flatnonzero(np.diff(key, prepend=-1))
    bits, place, pair = np.bitwise_or.reduceat(bits, first), key[first] & LOW_BITS, key[first] >> PLACE_BITS
    start = np.flatnonzero(np.diff(pair, prepend=-1))
    links = np.add.reduceat(np.bitwise_count(bits).astype(np.int64) << place // WORDS_A_PLANE, start)
    # The same position of all planes, merged by OR, shows the documents.
    position = pair << PLACE_BITS | place % WORDS_A_PLANE
    order = np.argsort(position, kind="stable")
    whole = np.flatnonzero(np.diff(position[order], prepend=-1))
    merged = np.bitwise_count(np.bitwise_or.reduceat(bits[order], whole)).astype(np.int64)
    owner = position[order][whole] >> PLACE_BITS
    docs_with = np.add.reduceat(merged, np.flatnonzero(np.diff(owner, prepend=-1)))
    return {"pair": pair[start], "start": start, "place": place, "bits": bits, "n_docs": docs_with, "n_links": links}


SCHEMA = pa.schema([
    ("chunk", pa.int64()), ("row", pa.int32()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("groups_sha256", pa.string()),
    ("pair", pa.int64()), ("docs", pa.int64()), ("links", pa.int64()), ("places", pa.list_(pa.int32())), ("bits", pa.list_(pa.int64()))])


def align_chunks(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """One row per document with its counts, and one per chunk and pair with its bitmaps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(byte_model, piece_model), TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(chunks(batches), number):
            numbers = aligner.numbers(texts)
            flat = np.fromiter(chain.from_iterable(numbers), np.int64)
            row = np.repeat(np.arange(len(texts)), [len(n) for n in numbers])
            table_of = np.frombuffer(aligner.counts, np.int64).reshape(-1, len(COUNTS))
            totals = np.zeros((len(texts), len(COUNTS)), np.int64)
            filled = np.flatnonzero([len(n) for n in numbers])
            if len(filled):
                totals[filled] = np.add.reduceat(table_of[flat], np.flatnonzero(np.diff(row, prepend=-1)))
            digests = [hashlib.sha256(";".join(map(aligner.groups.__getitem__, n)).encode()).hexdigest() if n else "" for n in numbers]
            yield batch_of(chunk=np.full(len(texts), number), row=np.arange(len(texts), dtype=np.int32), doc_id=ids,
                           **dict(zip(COUNTS, totals.T)), groups_sha256=pa.array(digests, pa.string()))
            if len(filled):
                yield from pair_rows(number, flat, row, np.frombuffer(aligner.links, np.int64), np.frombuffer(aligner.starts, np.int64))
            del table_of

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
        ids, texts, size = [], [], 0
        for batch in in_slices(batches, 200):
            ids.append(batch.column("doc_id"))
            texts += [text or "" for text in batch.column("text").to_pylist()]
            size += sum(map(len, texts[-batch.num_rows:]))
            if size >= CHUNK_CHARACTERS or len(texts) > CHUNK_DOCS - 200:
                yield pa.concat_arrays(ids), texts
                ids, texts, size = [], [], 0
        if texts:
            yield pa.concat_arrays(ids), texts

    def pair_rows(number: int, words: np.ndarray, row: np.ndarray, links: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        word_in_row, repeats = np.unique(words << 16 | row, return_counts=True)
        pairs, sizes = gather(links, starts, word_in_row >> 16)
        key = pairs << 16 | np.repeat(word_in_row & 0xFFFF, sizes)
        order = np.argsort(key, kind="stable")
        key, counts = key[order], np.repeat(repeats, sizes)[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        maps = plane_bitmaps(key[first] >> 16, key[first] & 0xFFFF, np.add.reduceat(counts, first))
        ends = np.append(maps["start"], len(maps["bits"]))
        for at in range(0, len(maps["pair"]), 50_000):
            part, mine = slice(at, at + 50_000), ends[at:at + 50_001]
            offsets, held = pa.array((mine - mine[0]).astype(np.int32)), slice(mine[0], mine[-1])
            yield batch_of(
                chunk=np.full(len(mine) - 1, number), pair=maps["pair"][part], docs=maps["n_docs"][part], links=maps["n_links"][part],
                places=pa.ListArray.from_arrays(offsets, pa.array(maps["place"][held].astype(np.int32))),
                bits=pa.ListArray.from_arrays(offsets, pa.array(maps["bits"][held].view(np.int64))))

    def batch_of(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        n = len(columns["chunk"])
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name]) if f.name in columns else pa.nulls(n, f.type) for f in SCHEMA], schema=SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"chunk long, row int, doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, "
             "pair long, docs long, links long, places array<int>, bits array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per ``pair`` of ids: the documents with it (``n_docs``), its links over all chunks (``count``), and
    ``best``, 1 where no other first id has more links with the same second id, else 0."""
    counted = aligned.where("pair is not null").groupBy("pair").agg(F.sum("docs").alias("n_docs"), F.sum("links").alias("count"))
    same_second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(LOW_BITS)))
    return counted.withColumn("best", (F.col("count") == F.max("count").over(same_second)).cast("int"))


def return_scores(bitmaps: pa.Table) -> pa.Table:
    """From one chunk's bitmaps with their pairs' counts: per document the counts summed over its links."""
    bitmaps = bitmaps.combine_chunks()
    lists = bitmaps.column("places").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    places = lists.flatten().to_numpy()
    bits = bitmaps.column("bits").combine_chunks().flatten().to_numpy()
    count, best = (np.repeat(bitmaps.column(c).to_numpy().astype(np.int64), sizes) for c in ("count", "best"))
    sums = np.zeros((3, CHUNK_DOCS), np.int64)
    for at in range(0, len(bits), 100_000):
        part = slice(at, at + 100_000)
        word, bit = np.nonzero(np.unpackbits(bits[part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        doc = places[part][word] % WORDS_A_PLANE * 64 + bit
        weight = 1 << (places[part][word] // WORDS_A_PLANE).astype(np.int64)
        # Sums of doubles are exact below 2**53, so counts are summed in two halves.
        for i, values in enumerate((count[part][word] >> 20, count[part][word] & 0xFFFFF, best[part][word])):
            sums[i] += np.bincount(doc, weight * values, CHUNK_DOCS).astype(np.int64)
    rows = np.flatnonzero(sums.any(axis=0))
    return pa.table({"chunk": pa.array(np.full(len(rows), bitmaps.column("chunk")[0].as_py())), "row": pa.array(rows.astype(np.int32)),
                     "n_best": pa.array(sums[2][rows]), "count_sum": pa.array((sums[0][rows] << 20) + sums[1][rows])})


def align_tokenizers(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every row of ``docs`` (doc_id, text), and how usual that is.

    ``byte_model`` is a byte-level BPE file and reads each text with a space before it, ``piece_model``
    a sentencepiece model, which puts that space itself. Returns doc_id, the tokens ``n_a`` and ``n_b``,
    ``n_groups`` between places where both cut, ``n_links``, ``n_best`` (links whose pair is the most
    frequent for its second id), ``count_sum`` (each link's count over all documents) and the digest
    of the groups. Null and empty texts, and those that a tokenizer doesn't spell out again, have
    zeros and an empty digest. Repeated rows count each; other columns are ignored.
    """
    aligned = stored(align_chunks(docs, byte_model, piece_model), "alignment")
    bitmaps = aligned.where("pair is not null").select("chunk", "pair", "places", "bits")
    scores = bitmaps.join(link_counts(aligned), "pair").select("chunk", "places", "bits", "count", "best").groupBy(
        "chunk").applyInArrow(return_scores, "chunk long, row int, n_best long, count_sum long")
    return aligned.where("pair is null").join(scores, ["chunk", "row"], "left").select(
        "doc_id", *COUNTS, *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def tokenizer_alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over every document.

    The tokenizers' folder defaults to the environment variable TOKENIZER_DIR.
    """
    models = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], m) for m in (BYTE_MODEL, PIECE_MODEL))
    return align_tokenizers(table(spark, data_dir, "documents"), *models)
