"""Ranked lexical search that reads only the tops of its impact lists.

For every term of the queries, each shard of documents has an impact list: the documents with the
term, strongest first. A query reads its lists from the top in step. Each document it meets is
looked up in the other lists at once (direct access), which gives its whole score and its position
in every list. The best position of a list is the last one up to which all positions are seen,
by reading or by a lookup. No unseen document can score more than the impacts at the best positions
together, so a query stops once its k-th score is strictly above that sum.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.common import in_slices, stored, table

TOP = 10
#: Queries answered in one pass over the documents; their terms and texts are held by every task.
QUERIES_A_PASS = 2000
#: Documents, and their entries, in one set of impact lists.
SHARD_DOCS, SHARD_ENTRIES = 20_000, 2_000_000
FIRST_READ = 8

#: Letters, digits and everything beyond ASCII make terms; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return (text or "").encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, ``n`` (all terms) and, for the terms of ``vocabulary``, their numbers and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(vocabulary)}
        for batch in in_slices(batches):
            sizes, numbers, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                held = Counter(terms)
                known = held.keys() & number.keys()
                numbers += map(number.__getitem__, known)
                counts += map(held.__getitem__, known)
                sizes.append(len(terms))
                ends.append(len(numbers))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(numbers, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["doc_id", "n", "terms", "counts"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n long, terms array<int>, counts array<int>")


class ImpactLists:
    """The impact lists of one shard: per term, its documents by falling impact."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        """One entry per document and term, in the order of the documents."""
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # Direct access: where each document's entries lie, and their places in the lists.
        self.entry_terms, self.entry_impacts = terms, impacts
        self.entry_places = np.empty(len(order), np.int64)
        self.entry_places[order] = np.arange(len(order))
        self.first_entry = np.searchsorted(docs, np.arange(n_docs + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are the ``top`` best that score at least ``floor``, ties included.

        ``terms`` are distinct, and each has its weight; documents without a term don't score.
        """
        weight = np.zeros(len(self.starts), np.int64)
        weight[terms] = weights
        best, ends = self.starts[terms].copy(), self.starts[terms + 1]
        read, seen = best.copy(), np.zeros(len(self.docs), bool)
        met = np.zeros(len(self.first_entry) - 1, bool)
        found, scores, step = [np.empty(0, np.int64)], [np.empty(0, np.int64)], FIRST_READ
        kth = floor
        while True:
            upto = np.minimum(read + step, ends)
            new = np.unique(np.concatenate([self.docs[a:b] for a, b in zip(read, upto)]))
            new = new[~met[new]]
            met[new] = True
            if len(new):
                # Direct access: all entries of the new documents, whichever list they are in.
                first = self.first_entry[new]
                sizes = self.first_entry[new + 1] - first
                begins = np.cumsum(sizes) - sizes
                entries = np.repeat(first - begins, sizes) + np.arange(sizes.sum())
                gains = weight[self.entry_terms[entries]]
                seen[self.entry_places[entries[gains > 0]]] = True
                found.append(new)
                scores.append(np.add.reduceat(gains * self.entry_impacts[entries], begins))
                held = np.concatenate(scores)
                if len(held) >= top:
                    kth = max(floor, int(np.partition(held, len(held) - top)[len(held) - top]))
            read = upto
            bound = 0
            for i, (at, end) in enumerate(zip(best, ends)):
                if at < end:
                    ahead = seen[at:min(at + 4 * step, end)]
                    best[i] = at = at + (len(ahead) if ahead.all() else int(ahead.argmin()))
                if at < end:
                    bound += int(weights[i]) * int(self.impacts[at])
            if (best >= ends).all() or kth > bound:
                return np.concatenate(found), np.concatenate(scores)
            step *= 2


def term_weight(n_docs: int, n_with: int) -> int:
    """What a term counts, by the documents that have it: rare terms more."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_with + 1)))


def search_shards(counted: DataFrame, queries: list[Counter], n_docs: int, n_terms: int, held_by: np.ndarray,
                  top: int = TOP) -> DataFrame:
    """For each query the best documents of every task: ``query`` (its place), doc_id and score.

    ``counted`` comes from :func:`term_counts`, a query counts its terms by number, and ``held_by``
    has the documents per term. A task passes the k-th score of one shard on to the next, whose
    lists it need not read below that.
    """
    weights = np.array([term_weight(n_docs, int(n)) for n in held_by], np.int64)
    asked = []
    for query in queries:
        terms = np.array(sorted(t for t in query if weights[t] > 0), np.int64)
        asked.append((terms, weights[terms] * np.array([query[t] for t in terms.tolist()], np.int64)))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, docs, entries = [], 0, 0
        for part in in_slices(batches):
            held.append(part)
            docs, entries = docs + part.num_rows, entries + len(part.column("terms").flatten())
            if docs >= SHARD_DOCS or entries >= SHARD_ENTRIES:
                yield pa.Table.from_batches(held)
                held, docs, entries = [], 0, 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked]
        for shard in shards(batches):
            shard = shard.combine_chunks()
            ids, n = (shard.column(c).to_numpy() for c in ("doc_id", "n"))
            lists = shard.column("terms").combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            docs = np.repeat(np.arange(len(ids)), sizes)
            tf = shard.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            length = (100 - 75 + 75 * n * n_docs // n_terms)[docs]
            index = ImpactLists(lists.flatten().to_numpy().astype(np.int64), docs,
                                1_000_000_000 * tf // (1000 * tf + 8 * length), len(ids), len(weights))
            for q, (terms, weight) in enumerate(asked):
                terms, weight = (x[index.starts[terms + 1] > index.starts[terms]] for x in (terms, weight))
                if len(terms):
                    known, scores = best[q]
                    rows, found = index.search(terms, weight, top, int(scores[-1]) if len(scores) == top else 0)
                    known, scores = np.concatenate([known, ids[rows]]), np.concatenate([scores, found])
                    first = np.lexsort((known, -scores))[:top]
                    best[q] = known[first], scores[first]
        places = np.repeat(np.arange(len(best)), [len(known) for known, _ in best])
        columns = [places.astype(np.int32), *(np.concatenate([b[i] for b in best]) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

    return counted.where("n > 0").select("doc_id", "n", "terms", "counts").mapInArrow(run, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each query by lexical score: item_id, rank, doc_id and score.

    ``docs`` has doc_id (long, not null) and text, ``queries`` item_id and text; other columns are
    ignored. Equal scores rank by doc_id. Queries are taken QUERIES_A_PASS at a time. Null or empty
    texts have no terms: as documents they are never found, as queries they have no rows. Repeated
    documents rank one after the other; a repeated query counts once, and an item_id with several
    texts is ranked for all of them together.
    """
    spark = docs.sparkSession
    result = spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    rows = queries.groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text")).toLocalIterator()
    while block := [row for _, row in zip(range(QUERIES_A_PASS), rows)]:
        texts = [Counter(terms_of(row["text"])) for row in block]
        vocabulary = sorted(set().union(*texts))
        number = {term: i for i, term in enumerate(vocabulary)}
        counted = stored(term_counts(docs, vocabulary), "term-counts")
        size = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        held_by = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held_by[term] = n
        asked = [Counter({number[t]: n for t, n in terms.items()}) for terms in texts]
        found = search_shards(counted, asked, size[0], size[1] or 1, held_by, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)],
                                      f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        result = result.union(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return result


def rank_for_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
