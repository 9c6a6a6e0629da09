"""Exact nearest vectors by histogram selection.

Queries meet all candidates block by block. Blocks return only how many scores fall into each
bin; the global histogram of a query shows the bin that holds its k-th best score. That bin is
split again until it is one score wide. A last pass keeps what reaches the score found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.common import stored, table

K = 20
SCALE = 64.0
BLOCK = 4096
BINS = 1 << 16
EXACT_IN_DOUBLE = 1 << 53


def scaled_vectors(rows: DataFrame, scale: float = SCALE) -> DataFrame:
    """vec_id and v (floor of ``scale`` times each component) of the usable rows.

    Rows without an id, and vectors that are null or hold a null, infinite or undefined
    component, are left out.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    doubles = F.col("embedding").cast("array<double>")
    return (rows.select("vec_id", doubles.alias("x"))
            .where(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & F.forall("x", usable))
            .select("vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("v")))


def _scores(queries: pd.DataFrame, candidates: pd.DataFrame, exact: bool) -> np.ndarray:
    """Inner products, a row per query; a query's own row gets the lowest possible score."""
    kind = np.float64 if exact else np.int64
    q, c = (np.array(x.tolist(), kind).reshape(len(x), -1) for x in (queries["q"], candidates["v"]))
    scores = q @ c.T
    own = queries["query_id"].to_numpy()[:, None] == candidates["vec_id"].to_numpy()[None, :]
    scores[own] = -np.inf if exact else np.iinfo(np.int64).min
    return scores


def _rows(queries: pd.DataFrame, candidates: pd.DataFrame, exact: bool) -> Iterator[tuple]:
    """Scores of each query with its id and what is known of its k-th score."""
    if len(queries) and len(candidates):
        yield from zip(_scores(queries, candidates, exact), queries["query_id"], queries["low"], queries["above"])


def _histogram(k: int, width: int, bin_width: int, exact: bool) -> Callable:
    """Counts the scores of a block in bins of ``bin_width`` over [low, low + width)."""
    def count(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "bin": [], "n": []}
        for row, query_id, low, above in _rows(queries, candidates, exact):
            inside = row[(row >= low) & (row < low + width)]
            need = k - above
            # A block's scores below its own need-th best cannot hold the global one.
            if len(inside) > need:
                inside = inside[inside >= np.partition(inside, len(inside) - need)[len(inside) - need]]
            bins, counts = np.unique((inside.astype(np.int64) - low) // bin_width, return_counts=True)
            out["query_id"] += [query_id] * len(bins)
            out["bin"] += bins.tolist()
            out["n"] += counts.tolist()
        return pd.DataFrame(out)
    return count


def _reaching(k: int, exact: bool) -> Callable:
    """Keeps the scores of a block above each query's k-th, and as many equal ones as may count."""
    def keep(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        ids = candidates["vec_id"].to_numpy()
        for row, query_id, low, above in _rows(queries, candidates, exact):
            ties = np.flatnonzero(row == low)
            ties = ties[np.argsort(ids[ties], kind="stable")[:k - above]]
            best = np.concatenate([np.flatnonzero(row > low), ties])
            out["query_id"] += [query_id] * len(best)
            out["vec_id"] += ids[best].tolist()
            out["score"] += row[best].astype(np.int64).tolist()
        return pd.DataFrame(out)
    return keep


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = K, block: int = BLOCK) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both have vec_id and v (whole numbers). Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller vec_id, and rows with the query's own id are no candidates. Vectors of
    different lengths are never compared. Scores must fit a 64-bit integer.
    """
    n, norm = vectors.agg(F.count("*"), F.max(F.aggregate(
        "v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).first()
    n_queries = queries.count()
    exact = (norm or 0) < EXACT_IN_DOUBLE
    lowest = -int(min((norm or 0) + 1, 2.0 ** 62))
    blocks, query_blocks = n // block + 1, n_queries // block + 1

    def dealt(rows: DataFrame, vector: str, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (rows.withColumn("length", F.size(vector))
                .withColumn(own, F.pmod(F.xxhash64(rows.columns[0]), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))
                .groupBy("length", "candidate_block", "query_block"))

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))

    def meet(state: DataFrame, work: Callable, schema: str) -> DataFrame:
        left = dealt(state, "q", "query_block", query_blocks, "candidate_block", blocks)
        right = dealt(vectors, "v", "candidate_block", blocks, "query_block", query_blocks)
        return left.cogroup(right).applyInPandas(work, schema)

    # low: where the bin that holds the k-th score starts; above: scores beyond that bin.
    width = 2 * -lowest + 1
    state = asked.withColumns({"low": F.lit(lowest).cast("long"), "above": F.lit(0).cast("long")})
    while width > 1:
        bin_width = -(-width // BINS)
        counts = meet(state, _histogram(k, width, bin_width, exact), "query_id long, bin long, n long").groupBy("query_id", "bin").agg(
            F.sum("n").alias("n"))
        falling = Window.partitionBy("query_id").orderBy(F.col("bin").desc())
        found = counts.join(state.select("query_id", "low", "above"), "query_id").withColumn(
            "upto", F.col("above") + F.sum("n").over(falling)).where(
            (F.col("upto") >= k) & (F.col("upto") - F.col("n") < k)).select(
            "query_id", (F.col("low") + F.col("bin") * bin_width).alias("low"),
            (F.col("upto") - F.col("n")).alias("above"))
        # Queries with fewer than k candidates have no such bin and take all.
        state = asked.join(stored(found, "top-k-bins"), "query_id", "left").select(
            "query_id", "q", F.coalesce("low", F.lit(lowest)).cast("long").alias("low"),
            F.coalesce("above", F.lit(0)).cast("long").alias("above"))
        width = bin_width

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (meet(state, _reaching(k, exact), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def exact_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = stored(scaled_vectors(table(spark, data_dir, "embeddings")), "top-k-vectors")
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"))
