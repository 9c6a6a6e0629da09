"""Find benchmark passages inside documents by winnowed fingerprints.

Both sides are cut into words. Of every run of ``WINDOW`` words, the smallest of its k-gram
hashes is kept, so two texts that share such a run share a kept hash. Documents that share one
are compared word by word around the places found.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import ascii_lower, let, stored, table

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
GRAM = 6
LEAST_SHARE = 0.05


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and everything beyond ASCII; none for null."""
    parts = F.split(ascii_lower(text), NOT_WORD)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def _gram_hashes(tokens: Column, size: int) -> Column:
    """The hash of the words i to i + size - 1, at every i; near the end, of what is left."""
    return F.transform(tokens, lambda word, i: F.xxhash64(
        word, *[F.get(tokens, i + j) for j in range(1, size)]))


def _least_of(hashes: Column, width: int) -> Column:
    return F.transform(hashes, lambda first, i: F.least(
        first, *[F.get(hashes, i + j) for j in range(1, width)]))


def fingerprints(tokens: Column, window: int = WINDOW, gram: int = GRAM) -> Column:
    """Distinct smallest gram hashes over all runs of ``window`` words."""
    return F.array_distinct(let(_gram_hashes(tokens, gram),
                                lambda h: _least_of(h, window - gram + 1)))


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every run of ``window`` words of each item; an item with fewer words is one run.

    Returns item_id, passage (the words, space-joined) and n (its words).
    """
    tokens = words(F.col("text"))
    n = F.least(F.size("tokens"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("tokens") - n + 1)
    return (items.select("item_id", tokens.alias("tokens")).where(F.size("tokens") > 0)
            .select("item_id", n.alias("n"), F.explode(F.array_distinct(F.transform(
                starts, lambda i: F.array_join(F.slice("tokens", i, n), " ")))).alias("passage")))


def _covered(spans: Column) -> Column:
    """Words inside any of the sorted (start, end) spans, ends excluded."""
    zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("upto"))
    return F.aggregate(spans, zero, lambda acc, s: F.struct(
        (acc["total"] + F.greatest(s["end"] - F.greatest(s["start"], acc["upto"]), F.lit(0)))
        .alias("total"), F.greatest(acc["upto"], s["end"]).alias("upto")))["total"]


def contaminated_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                       gram: int = GRAM) -> DataFrame:
    """Where benchmark passages occur in ``docs`` (doc_id, text).

    Returns one row per document with a hit: doc_id, n_hit (words inside any occurrence),
    spans (start and end word of each occurrence, from 0, end excluded) and item_ids.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must lie between 1 and window")
    passages = stored(
        benchmark_windows(items, window).groupBy("passage", "n")
        .agg(F.collect_set("item_id").alias("items")), "benchmark-passages")
    tokens = words(F.col("text"))

    def sharing(passage_marks: DataFrame, text_marks: Column) -> DataFrame:
        """Ids of the documents that have one of the marks."""
        marks = stored(passage_marks.distinct(), "benchmark-marks")
        return (docs.select("doc_id", F.explode(text_marks).alias("mark"))
                .join(marks, "mark", "left_semi").select("doc_id"))

    def first(hashes: Column) -> Column:
        return F.get(hashes, F.lit(0)).alias("mark")

    own = F.split("passage", " ")
    found = sharing(
        passages.where(F.col("n") == window).select(
            first(let(_gram_hashes(own, gram), lambda h: _least_of(h, window - gram + 1)))),
        let(tokens, lambda t: fingerprints(t, window, gram)))
    # Items of fewer words are too short for that; their few lengths are looked up one by one.
    lengths = sorted(r["n"] for r in passages.select("n").distinct().collect())
    for n in lengths:
        if n < window:
            whole = partial(_gram_hashes, size=n)
            found = found.union(sharing(
                passages.where(F.col("n") == n).select(first(whole(own))),
                F.array_distinct(let(tokens, lambda t: whole(t)))))
    suspects = stored(found.distinct(), "benchmark-suspects").withColumnRenamed("doc_id", "suspect")

    def runs(t: Column, n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(t) - n, F.lit(0)))
        return F.transform(starts, lambda i: F.struct(
            i.alias("start"), (i + n).alias("end"),
            F.array_join(F.slice(t, i + 1, n), " ").alias("passage")))

    near = docs.join(suspects, docs["doc_id"].eqNullSafe(suspects["suspect"]), "left_semi")
    all_runs = let(tokens, lambda t: F.concat(
        F.array().cast("array<struct<start:int,end:int,passage:string>>"),
        *[runs(t, n) for n in lengths]))
    places = near.select("doc_id", F.explode(all_runs).alias("at")).select("doc_id", "at.*")
    hits = places.join(passages, (places["passage"] == passages["passage"])
                       & (places["end"] - places["start"] == passages["n"]))
    return hits.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids")
    ).select("doc_id", _covered(F.col("spans")).cast("long").alias("n_hit"), "spans", "item_ids")


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                         gram: int = GRAM, least_share: float = LEAST_SHARE) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): how much of it comes from benchmark ``items``.

    Returns doc_id, n_words, n_hit, spans, item_ids and contaminated, which holds where
    ``least_share`` of the words or more are hit. Null texts have no words. An item without an
    id marks words but is not listed. Rows that share a doc_id are judged on all their hits.
    """
    hits = contaminated_spans(docs, items, window, gram).withColumnRenamed("doc_id", "hit_id")
    counted = docs.select("doc_id", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(hits, counted["doc_id"].eqNullSafe(hits["hit_id"]), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "spans",
        F.coalesce("item_ids", F.array().cast(hits.schema["item_ids"].dataType)).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(least_share))).alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text is not contaminated."""
    report = contamination_report(docs.select("doc_id", "text"), items)
    bad = stored(report.where("contaminated").select(F.col("doc_id").alias("bad_id")).distinct(),
                 "contaminated")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]), "left_anti")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every document that repeats 13-word runs of the benchmark, with its items."""
    report = contamination_report(table(spark, data_dir, "documents").select("doc_id", "text"),
                                  table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), "contaminated")
