"""Customer clusters found from the data: alike in recency, frequency and monetary value."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators.ordering import rank_rows
from clientele.plans.lines import prepared_lines
from clientele.plans.rfm import rfm_metrics
from clientele.session import output_dir
from clientele.sources.export import export_table

MEASURES = ["recency", "frequency", "monetary"]
#: Sums of coordinates in this type do not depend on the order of the rows, so reruns end alike.
EXACT_COORDINATE = "decimal(24,15)"


def standard_scores(metrics: DataFrame) -> DataFrame:
    """``metrics`` with a ``point``: each measure's logarithm, centred and divided by its standard deviation.

    A measure with one value for all customers gives 0.
    """
    logs = metrics.select("*", *[F.log(F.col(m)).cast(EXACT_COORDINATE).alias(f"log_{m}") for m in MEASURES])
    mean = logs.agg(*[(F.sum(f"log_{m}").cast("double") / F.count("*")).alias(m) for m in MEASURES]).first()
    if mean[0] is None:
        return metrics.withColumn("point", F.array().cast("array<double>"))
    centred = {m: F.col(f"log_{m}").cast("double") - F.lit(mean[m]) for m in MEASURES}
    spread = logs.agg(*[F.when(F.min(f"log_{m}") < F.max(f"log_{m}"), F.sqrt(
        F.sum((centred[m] * centred[m]).cast(EXACT_COORDINATE)).cast("double") / F.count("*"))).alias(m)
        for m in MEASURES]).first()
    return logs.select(*metrics.columns, F.array(*[
        centred[m] / F.lit(spread[m]) if spread[m] else F.lit(0.0) for m in MEASURES]).alias("point"))


def nearest_centre(point: Column, centres: list[list[float]]) -> Column:
    """Number, from 1, of the centre nearest to ``point``; the lower number where two are equally near."""
    distances = F.array(*[sum((F.get(point, F.lit(i)) - F.lit(x)) * (F.get(point, F.lit(i)) - F.lit(x))
                              for i, x in enumerate(centre)) for centre in centres])
    return F.array_position(distances, F.array_min(distances)).cast("int")


def customer_clusters(metrics: DataFrame, k: int = 4) -> DataFrame:
    """``metrics`` (one row per customer, see ``rfm.rfm_metrics``) with ``cluster``, 1 to ``k``.

    Clusters start at customers evenly spaced by monetary value. In turns, customers join the nearest
    centre and centres move to the mean of their customers, until nobody changes. A turn is one
    aggregate with ``k`` rows; it also counts who changed, so no assignment is ever stored. Without
    customers the result is empty.
    """
    points = standard_scores(metrics).persist(StorageLevel.MEMORY_AND_DISK)
    n = points.count()
    if n == 0:
        return points.drop("point").withColumn("cluster", F.lit(1))
    starts = [(n - 1) * (2 * j - 1) // (2 * k) + 1 for j in range(1, k + 1)]
    ranked = rank_rows(points, ["monetary", "customer_id"], n_rows=n).where(F.col("rank").isin(starts))
    at = {r["rank"]: r["point"] for r in ranked.select("rank", "point").collect()}
    centres, before = [list(at[s]) for s in starts], None
    while True:
        cluster = nearest_centre(F.col("point"), centres)
        changed = F.lit(1) if before is None else (cluster != nearest_centre(F.col("point"), before)).cast("int")
        turn = points.select("point", cluster.alias("cluster"), changed.alias("changed")).groupBy("cluster").agg(
            F.sum("changed").alias("changed"), F.count("*").alias("n"),
            *[F.sum(F.get("point", F.lit(i)).cast(EXACT_COORDINATE)).cast("double").alias(m)
              for i, m in enumerate(MEASURES)]).collect()
        if not any(r["changed"] for r in turn):
            return points.select(*metrics.columns, cluster.alias("cluster"))
        before, centres = centres, list(centres)
        for r in turn:
            centres[r["cluster"] - 1] = [r[m] / r["n"] for m in MEASURES]


def cluster_summary(clusters: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency and monetary value per cluster."""
    return clusters.groupBy("cluster").agg(
        F.count("*").alias("n_customers"), *[F.avg(m).alias(f"mean_{m}") for m in MEASURES])


def customer_clusters_job(spark: SparkSession, data_dir: str, sheet: str = "2010-2011", k: int = 4,
                          out_dir: str | None = None) -> DataFrame:
    """Each customer's cluster; a summary per cluster is written as a report under ``out_dir``."""
    clusters = customer_clusters(rfm_metrics(prepared_lines(spark, data_dir, sheet)), k)
    export_table(cluster_summary(clusters), f"{out_dir or output_dir(spark, 'customer_clusters')}/summary", "csv")
    return clusters
