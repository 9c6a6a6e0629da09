"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are merged first. The rest is dealt into shards such that two fingerprints
within the radius meet in at least one of them. Each shard's BK-tree hangs a fingerprint below
its parent under their Hamming distance; a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import stored, table
from clientele.llm.components import smallest_reachable

SHINGLE = 3
RADIUS = 2
SEED = 42
TREE_SIZE = 20_000
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is 1 if set in over half of them.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle \
        else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of each row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, fingerprint long")


class BKTree:
    """Fingerprints hung below one another by their Hamming distance."""

    def __init__(self, values: list[int]):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        for node in range(1, len(values)):
            at = 0
            while True:
                distance = (values[node] ^ values[at]).bit_count()
                below = self.children[at].get(distance)
                if below is None:
                    self.children[at][distance] = node
                    break
                at = below

    def within(self, value: int, radius: int) -> Iterator[int]:
        """The stored fingerprints that differ from ``value`` in ``radius`` bits or fewer."""
        stack = [0] if self.values else []
        while stack:
            at = stack.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius:
                yield self.values[at]
            edges = self.children[at]
            for d in range(max(0, distance - radius), distance + radius + 1):
                if d in edges:
                    stack.append(edges[d])


def _blocks(radius: int) -> list[int]:
    """Bit masks, each of two of radius + 2 blocks: ``radius`` differences leave one untouched."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    block = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(block, 2)]


def links(distinct: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Pairs a < b of the given distinct ``fingerprint`` values within ``radius`` bits.

    A shard with more than ``tree_size`` fingerprints is cut into parts; every part's tree is
    searched with every part, each pair in a group of its own, so no task holds a whole shard.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in _blocks(radius)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m))
                              .alias("bits")) for i, m in enumerate(masks)])
    dealt = distinct.select("fingerprint", F.explode(keys).alias("shard"))
    sizes = (dealt.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("parts", F.ceil(F.col("n") / tree_size).cast("int")))
    sizes = stored(sizes, "simhash-shards")
    load = sizes.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0
    rows = (
        dealt.join(sizes.select("shard", "parts"), "shard")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("shard.mask", "shard.bits", F.least("own", "other").alias("tree"),
                F.greatest("own", "other").alias("probe"), "own", "fingerprint"))
    packed = F.pmod(F.xxhash64("mask", "bits", "tree", "probe"), F.lit(load // tree_size + 1))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        columns = ["mask", "bits", "tree", "probe", "own", "fingerprint"]
        near = []
        rows = sorted(zip(*(group[c].tolist() for c in columns)))
        for (*_, tree, probe), members in groupby(rows, key=itemgetter(0, 1, 2, 3)):
            members = [(own, value) for *_, own, value in members]
            inside = BKTree([value & ALL_BITS for own, value in members if own == tree])
            near += [(value & ALL_BITS, x) for own, value in members if own == probe
                     for x in inside.within(value & ALL_BITS, radius)]
        pairs = np.array(near, np.uint64).reshape(-1, 2).view(np.int64)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pd.DataFrame({"a": pairs.min(axis=1), "b": pairs.max(axis=1)}).drop_duplicates()

    return (rows.withColumn("pack", packed).groupBy("pack")
            .applyInPandas(search, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose fingerprints are linked.

    Returns doc_id, fingerprint (signed 64-bit) and component_id, the smallest doc_id that
    can be reached over links. Null and blank texts have fingerprint 0 and are linked like any
    other. A row without an id gets the component of its fingerprint, null if no row there has one.
    """
    marked = stored(fingerprints(docs, shingle), "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      "simhash-distinct")
    named = distinct.where("first_id is not null")
    a, b = (named.select(F.col("fingerprint").alias(side), F.col("first_id").alias(f"{side}_id"))
            for side in "ab")
    edges = links(named, radius).join(a, "a").join(b, "b").select(
        F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    roots = stored(smallest_reachable(edges), "simhash-components")
    groups = stored(distinct.join(roots, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "first_id").alias("component_id")), "simhash-groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs``, all columns kept, less those whose group has a smaller doc_id.

    Rows that share a doc_id stay or go together; rows without an id stay.
    """
    report = near_duplicates(docs.select("doc_id", "text"), shingle, radius)
    spare = stored(report.where("doc_id <> component_id").select(F.col("doc_id").alias("spare_id")),
                   "simhash-spare")
    return docs.join(spare, docs["doc_id"] == spare["spare_id"], "left_anti")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    report = near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))
    return report.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
