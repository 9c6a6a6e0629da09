"""Mix the sources of a corpus to target weights without sorting it.

Every document gets a fixed pseudo-random number. Per source, word counts are summed into a
histogram over that number; the bucket in which the source's budget runs out is refined until
it holds a single document. What lies below the threshold found is taken once more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.common import stored, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
HASH_BITS = 63
LEVEL_BITS = 10


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(key: Column, text: Column) -> Column:
    """The document's place in [0, 2^63), the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(key, text), 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code-point order,
    null last, get the weights in turn and split ``share`` of all words by them. No target
    exceeds ``max_repeats`` times its source; the excess goes to the others by weight.
    All windows here run over one row per source.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    level = ((F.col("budget") - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (
        sizes
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("room", cap / F.col("weight"))
        .withColumn("level", level)
        # The first source with room for its part sets the level for all that follow it.
        .withColumn("level", F.min(F.when(F.col("room") >= F.col("level"),
                                          F.struct("room", "level"))).over(everything)["level"])
        .withColumn("target", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)))
        .select("source", "source_size", "target"))


def _same_source(a: DataFrame, b: DataFrame, extra: Column | None = None) -> Column:
    same = a["source"].eqNullSafe(b["source"])
    return same if extra is None else same & extra


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source: size, target, whole copies to take, and the threshold for one copy more.

    ``sized`` has a row per document with ``source``, ``size`` and ``draw``. A source's taken
    words differ from its target by half of one document at most; documents with equal draws
    (equal id and text) are taken or left together.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (
        source_targets(sizes, weights, share, max_repeats)
        .withColumn("copies", F.when(F.col("source_size") > 0,
                                     F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(F.lit(0)).cast("long"))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")))
    targets = stored(targets, "mix-targets")
    boundary = targets.where("rest > 0").select("source", "rest", F.lit(0).cast("long").alias("prefix"))
    found, shift = [], HASH_BITS
    while shift > 0 and (not found or not boundary.isEmpty()):
        narrower = max(0, shift - LEVEL_BITS)
        edge = boundary.withColumnRenamed("prefix", "edge_prefix")
        inside = sized.join(edge, _same_source(
            sized, edge, F.shiftright(sized["draw"], shift) == edge["edge_prefix"]))
        histogram = inside.groupBy(sized["source"], F.shiftright("draw", narrower).alias("prefix")).agg(
            F.sum("size").alias("words"), F.min("draw").alias("low"), F.max("draw").alias("high"),
            F.first("rest").alias("rest"))
        rising = Window.partitionBy("source").orderBy("prefix")
        crossing = (
            histogram.withColumn("upto", F.sum("words").over(rising))
            .where("upto >= rest and upto - words < rest")
            .withColumn("rest", F.col("rest") - F.col("upto") + F.col("words")))
        crossing = stored(crossing.select("source", "prefix", "words", "low", "high", "rest"),
                          "mix-boundary")
        found.append(crossing.where("low = high").select(
            "source", F.when(F.col("rest") * 2 >= F.col("words"), F.col("low") + 1)
            .otherwise(F.col("low")).alias("threshold")))
        boundary = crossing.where("low < high").select("source", "rest", "prefix")
        shift = narrower
    thresholds = reduce(DataFrame.unionByName, found)
    plan = targets.join(thresholds, _same_source(targets, thresholds), "left").select(
        targets["source"], "source_size", "target", "copies",
        F.coalesce("threshold", F.lit(0)).cast("long").alias("threshold"))
    return stored(plan, "mix-plan")


def _repeats(sized: DataFrame, plan: DataFrame) -> Column:
    return plan["copies"] + (sized["draw"] < plan["threshold"]).cast("long")


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
               max_repeats: float = MAX_REPEATS) -> DataFrame:
    """What a mix takes from each document of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size (words), source_size, target, repeats, and taken (words,
    repeats counted). A null or blank text has size 0. A null source is a source of its own.
    """
    sized = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        draw(F.col("doc_id"), F.col("text")).alias("draw")), "mix-sizes")
    plan = mixing_plan(sized, weights, share, max_repeats)
    return sized.join(plan, _same_source(sized, plan)).select(
        "doc_id", sized["source"], "size", "source_size", "target",
        _repeats(sized, plan).alias("repeats"), (sized["size"] * _repeats(sized, plan)).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                    max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, all columns kept.

    A column ``copy`` (from 1) numbers the repeats and replaces one of that name.
    """
    sized = stored(docs.select("source", word_count(F.col("text")).alias("size"),
                               draw(F.col("doc_id"), F.col("text")).alias("draw")), "mix-sizes")
    plan = mixing_plan(sized, weights, share, max_repeats).select(
        F.struct("source", "copies", "threshold").alias("__plan"))
    times = (F.col("__plan.copies")
             + (draw(docs["doc_id"], docs["text"]) < F.col("__plan.threshold")).cast("long"))
    kept = [docs[c] for c in docs.columns if c != "copy"]
    return (docs.join(plan, docs["source"].eqNullSafe(F.col("__plan.source")))
            .select(*kept, times.cast("int").alias("__times")).where("__times > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).drop("__times"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: weights 5, 2, 1 in turn, all words shared, three repeats at most."""
    return mix_report(table(spark, data_dir, "documents"))
