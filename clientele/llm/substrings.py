"""Remove text that repeats earlier text, byte for byte and across the whole corpus.

A byte goes if a string of ``WINDOW`` bytes that covers it also starts earlier. Comparing the
string at every byte would move the corpus many times over, so strings are first met in groups:
of the hashes of the short grams inside a string, the smallest marks its anchor, and neighbouring
strings share one. Equal strings have equal anchors, hence

- an anchor that occurs with the same surroundings everywhere is settled as a whole;
- where surroundings differ, at the edges of a repeated passage, each string is looked up.

The corpus is cut into shards in document order. A shard sends each hash once, in sorted runs
dealt by value, and learns whether an earlier shard has it; no value gathers more entries than
there are shards. Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import stored, table

WINDOW = 100
GRAM = 32
SHARD_BYTES = 4_000_000
SLICE = 1_000_000
RUN_BYTES = 16_000_000
FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
PAIR = np.dtype([("key", "<u8"), ("block", "<u4")])


class Anchors(NamedTuple):
    """Groups of neighbouring strings: first start, number, gram hash and hash of all their bytes."""

    first: np.ndarray
    n: np.ndarray
    key: np.ndarray
    block: np.ndarray


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(FACTOR, n, 1 << 64))


def _rolling(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all substrings of each of the ``sizes``, built from those of half the length."""
    parts, size = {1: BYTE_VALUES[data]}, 1
    while size * 2 <= max(sizes):
        h = parts[size]
        parts[size * 2] = h[:-size] * _power(size) + h[size:]
        size *= 2
    out = []
    for want in sizes:
        at, total, n = 0, None, len(data) - want + 1
        for bit in sorted((b for b in parts if want & b), reverse=True):
            part = parts[bit][at:at + n]
            total = part if total is None else total * _power(bit) + part
            at += bit
        out.append(_mixed(total))
    return out


def _slices(data: np.ndarray, window: int, gram: int) -> Iterator[tuple]:
    """Per slice: its offset, gram hashes, the smallest of them per string, and string hashes."""
    span = window - gram + 1
    for offset in range(0, max(0, len(data) - window + 1), SLICE):
        grams, strings = _rolling(data[offset:offset + SLICE + window - 1], (gram, window))
        least, size = grams, 1
        while size * 2 <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if span > size:
            least = np.minimum(least[:size - span], least[span - size:])
        yield offset, grams, least, strings


def string_hashes(data: np.ndarray, wanted: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> np.ndarray:
    """Hashes of the strings that start where ``wanted`` is true, in order."""
    parts = [s[wanted[o:o + len(s)]] for o, _, _, s in _slices(data, window, gram)]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def find_anchors(data: np.ndarray, ends: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> Anchors:
    """Groups of strings of ``data``, texts joined that end at ``ends``; none reaches across."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    out = [Anchors(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64)))]
    for offset, grams, least, strings in _slices(data, window, gram):
        n = len(strings)
        new = np.zeros(n, bool)
        new[0] = True
        inside = starts[(starts >= offset) & (starts < offset + n)] - offset
        new[inside] = True
        # The next string has another anchor if this one's drops out, or a smaller one comes in.
        new[1:] |= (grams[:n - 1] == least[:n - 1]) | (least[1:n] < least[:n - 1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], n) - 1
        text = np.searchsorted(ends, first + offset, side="right")
        last = np.minimum(last, ends[text] - window - offset)
        real = last >= first
        first, last = first[real], last[real]
        # A group spans less than two strings' length, so its first and last string hold all its bytes.
        block = _mixed(strings[first] * np.uint64(3) + _mixed(strings[last] + (last - first).astype(np.uint64)))
        out.append(Anchors(first + offset, last - first + 1, least[first], block))
    return Anchors(*(np.concatenate(x) for x in zip(*out)))


def _first_here(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, each entry's place among them, and whether it is the first of its value."""
    distinct, index, inverse = np.unique(values, return_index=True, return_inverse=True)
    first = np.zeros(len(values), bool)
    first[index] = True
    return distinct, inverse, first


def _runs(shard: int, kind: str, values: np.ndarray, keys: np.ndarray, bits: int) -> Iterator[dict]:
    """Cut values, sorted by their 64-bit keys, into one run per leading ``bits`` of the key."""
    run = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(run, prepend=-1))
    for a, b in zip(edges, np.append(edges[1:], len(run))):
        yield {"shard": shard, "kind": kind, "run": int(run[a]), "data": values[a:b].tobytes()}


def _answers(found: list | None, kind: str, n: int) -> np.ndarray:
    """The flags returned for a shard's values of one kind, joined in the order of its runs."""
    rows = sorted((r["run"], r["n"], r["flags"]) for r in (found if found is not None else []) if r["kind"] == kind)
    flags = [np.unpackbits(np.frombuffer(f, np.uint8), count=size) for _, size, f in rows]
    return np.concatenate([np.zeros(0, np.uint8), *flags]).astype(bool)[:n]


def _judge(group: pd.DataFrame) -> pd.DataFrame:
    """For one run of all shards: which values an earlier shard has, or which keys have two blocks."""
    group = group.sort_values("shard")
    kind = group["kind"].iloc[0]
    parts = [np.frombuffer(d, PAIR if kind == "pair" else "<u8") for d in group["data"]]
    values = np.concatenate(parts)
    if kind == "pair":
        _, inverse = np.unique(values["key"], return_inverse=True)
        low, high = np.full(len(values), 1 << 32, np.int64), np.full(len(values), -1, np.int64)
        np.minimum.at(low, inverse, values["block"])
        np.maximum.at(high, inverse, values["block"])
        flags = (low != high)[inverse]
    else:
        flags = ~_first_here(values)[2]
    edges = np.cumsum([len(p) for p in parts])[:-1]
    return pd.DataFrame({"shard": group["shard"], "kind": kind, "run": group["run"], "n": [len(p) for p in parts],
                         "flags": [np.packbits(f).tobytes() for f in np.split(flags, edges)]})


class Shard:
    """The texts of one shard with what is known about their strings."""

    def __init__(self, row: dict, window: int):
        self.window = window
        self.raw = zstandard.decompress(row["texts"]) if row["n_bytes"] else b""
        self.data = np.frombuffer(self.raw, np.uint8)
        self.ends = np.cumsum(np.asarray(row["lengths"], np.int64))
        self.anchors = find_anchors(self.data, self.ends, window)
        self.blocks, self.block_of, self.first = _first_here(self.anchors.block)
        # Two different blocks per key are enough to show that they differ.
        pairs = np.zeros(len(self.blocks), PAIR)
        index = np.flatnonzero(self.first)
        pairs["key"], pairs["block"] = self.anchors.key[index], self.anchors.block[index] >> np.uint64(32)
        pairs = np.unique(pairs)
        third = np.zeros(len(pairs), bool)
        third[2:] = pairs["key"][2:] == pairs["key"][:-2]
        self.pairs = pairs[~third]

    def settle(self, found: list | None) -> tuple[np.ndarray, np.ndarray]:
        """Starts of strings known to repeat, and of those that must be looked up one by one."""
        repeated = _answers(found, "block", len(self.blocks))[self.block_of] | ~self.first
        shared = self.pairs["key"][_answers(found, "pair", len(self.pairs))]
        open_ = ~repeated & np.isin(self.anchors.key, shared)
        return self._starts(repeated), self._starts(open_)

    def _starts(self, groups: np.ndarray) -> np.ndarray:
        step = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(step, self.anchors.first[groups], 1)
        np.add.at(step, (self.anchors.first + self.anchors.n)[groups], -1)
        return np.cumsum(step)[:-1] > 0

    def removed(self, starts: np.ndarray) -> np.ndarray:
        """Bytes covered by the strings that start where ``starts`` is true."""
        step = np.zeros(len(self.data) + self.window + 1, np.int32)
        at = np.flatnonzero(starts)
        step[at] += 1
        step[at + self.window] -= 1
        return np.cumsum(step)[:len(self.data)] > 0


def _shards(docs: DataFrame) -> tuple[DataFrame, int]:
    """Compressed shards of the distinct rows in the order of doc_id, and the corpus size in bytes."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("draw"))
               .repartitionByRange(int(total // (4 * SHARD_BYTES)) + 6, "doc_id")
               .sortWithinPartitions("doc_id", "draw").withColumn("part", F.spark_partition_id()))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, draws, texts, size, n, last = [], [], [], 0, 0, None

        def packed() -> pd.DataFrame:
            return pd.DataFrame({
                "shard": [(part << 24) + n], "ids": [ids], "draws": [draws], "lengths": [[len(t) for t in texts]],
                "n_bytes": [size], "texts": [zstandard.compress(b"".join(texts), 3)]})

        for batch in batches:
            for doc_id, text, draw, part in batch.itertuples(index=False):
                doc_id = None if pd.isna(doc_id) else doc_id
                if (doc_id, draw) == last:
                    continue
                last = doc_id, draw
                ids.append(doc_id)
                draws.append(draw)
                texts.append(text.encode())
                size += len(texts[-1])
                if size >= SHARD_BYTES:
                    yield packed()
                    ids, draws, texts, size, n = [], [], [], 0, n + 1
        if ids:
            yield packed()

    return stored(ordered.select("doc_id", "text", "draw", "part").mapInPandas(
        pack, f"shard long, ids array<{kind}>, draws array<long>, lengths array<long>, n_bytes long, texts binary"),
        "text-shards"), total


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut from ``docs`` (doc_id, text) every byte that lies in an earlier-seen string.

    Earlier means a smaller doc_id (null first), or an earlier start in the same text. Returns
    doc_id, draw (xxhash64 of the text), n_bytes, n_removed, n_spans (runs removed), kept_sha256 and
    kept (the bytes left, which may end inside a character). Rows that repeat both id and text count as
    one; a null text is empty. ``window`` must be GRAM or more.
    """
    shards, total = _shards(docs)
    bits = max(1, int(total // RUN_BYTES).bit_length())

    def exchange(rows: DataFrame, work: Callable) -> DataFrame:
        sent = rows.mapInPandas(work, "shard long, kind string, run long, data binary")
        flags = sent.groupBy("kind", "run").applyInPandas(
            _judge, "shard long, kind string, run long, n long, flags binary")
        return stored(flags.groupBy("shard").agg(F.collect_list(F.struct("kind", "run", "n", "flags")).alias("found")),
                      "text-answers")

    def shards_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[dict, Shard]]:
        for batch in batches:
            for row in batch.to_dict("records"):
                yield row, Shard(row, window)

    def send_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, shard in shards_of(batches):
            yield pd.DataFrame([*_runs(row["shard"], "pair", shard.pairs, shard.pairs["key"], bits),
                                *_runs(row["shard"], "block", shard.blocks, shard.blocks, bits)], columns=SENT)

    def send_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, shard in shards_of(batches):
            strings = np.unique(string_hashes(shard.data, shard.settle(row["found"])[1], window))
            yield pd.DataFrame([*_runs(row["shard"], "string", strings, strings, bits)], columns=SENT)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, shard in shards_of(batches):
            starts, looked_up = shard.settle(row["found"])
            distinct, place, first = _first_here(string_hashes(shard.data, looked_up, window))
            starts[np.flatnonzero(looked_up)] = _answers(row["more"], "string", len(distinct))[place] | ~first
            gone = shard.removed(starts)
            out, begin = [], 0
            for doc_id, draw, end in zip(row["ids"], row["draws"], shard.ends.tolist()):
                cut = gone[begin:end]
                kept = shard.data[begin:end][~cut].tobytes() if cut.any() else shard.raw[begin:end]
                out.append((doc_id, draw, end - begin, end - begin - len(kept),
                            int(np.count_nonzero(np.diff(cut.astype(np.int8), prepend=0) == 1)),
                            hashlib.sha256(kept).hexdigest(), kept))
                begin = end
            yield pd.DataFrame(out, columns=RESULT)

    groups = exchange(shards, send_groups)
    known = shards.join(groups, "shard", "left")
    strings = exchange(known, send_strings).withColumnRenamed("found", "more")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return known.join(strings, "shard", "left").mapInPandas(
        finish, f"doc_id {kind}, draw long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


SENT = ["shard", "kind", "run", "data"]
RESULT = ["doc_id", "draw", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated text cut out; rows of which nothing is left are dropped.

    A character of which a part was cut goes whole. Where there is a column n_chars, it is
    counted anew. Texts without repeats, null and empty ones included, stay as they are.
    """
    changed = remove_repeats(docs.select("doc_id", "text")).where("n_removed > 0").select(
        F.struct("doc_id", "draw", F.try_validate_utf8(F.col("kept").cast("string")).alias("whole"),
                 F.make_valid_utf8(F.col("kept").cast("string")).alias("mended")).alias("cut"))
    changed = stored(changed, "text-kept")
    joined = docs.join(changed, docs["doc_id"].eqNullSafe(F.col("cut.doc_id"))
                       & (F.xxhash64(docs["text"]) == F.col("cut.draw")), "left")
    left = F.coalesce("cut.whole", F.replace("cut.mended", F.lit("�"), F.lit("")))
    text = F.when(F.col("cut").isNull(), docs["text"]).otherwise(left)
    columns = {"text": text} | ({"n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}
                                if "n_chars" in docs.columns else {})
    return joined.where(F.col("cut").isNull() | (F.length(left) > 0)).select(
        *[columns.get(c, docs[c]).alias(c) for c in docs.columns])


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 100-byte strings of earlier text, and a hash of the rest."""
    return remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text")).drop("draw", "kept")
