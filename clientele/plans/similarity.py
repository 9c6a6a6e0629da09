"""Products that typically share a basket, rare ones included."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.operators.cleaning import filter_lines
from clientele.plans.baskets import baskets, item_basket_counts
from clientele.plans.timing import product_lines
from clientele.sources.tables import read_sheet_lines

#: Long division in steps of nine digits keeps every remainder within 64 bits.
STEP = 10 ** 9


def exact_ratio(dividend: Column, divisor: Column) -> Column:
    """A sort key for the fraction of two whole numbers: its whole part, then 27 decimals.

    Two different fractions with divisors up to nine billion differ within these digits, so the
    key orders them exactly, where floating point could take them for equal or swap them.
    """
    digits = []
    for _ in range(4):
        digits.append(F.call_function("div", dividend, divisor))
        dividend = (dividend % divisor) * F.lit(STEP)
    return F.array(*digits)


def similar_products(b: DataFrame, top: int = 10) -> DataFrame:
    """For each product the ``top`` others most similar to it by shared baskets.

    Similarity is the cosine: shared baskets over the geometric mean of both products' baskets. Every
    basket lists its pairs once, in order, and pairs are added up before they are exchanged; the
    mirrored half follows from the sums. Equal similarities go by product code.
    """
    b = b.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = item_basket_counts(b)
    pairs = (b.select("items", F.posexplode("items").alias("at", "one"))
             .select("one", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("other"))
             .groupBy("one", "other").agg(F.count(F.lit(1)).alias("n_baskets")))
    both = pairs.select("n_baskets", F.explode(F.array(
        F.struct(F.col("one").alias("stock_code"), F.col("other").alias("similar_code")),
        F.struct(F.col("other").alias("stock_code"), F.col("one").alias("similar_code")))).alias("pair")).select(
        "pair.*", "n_baskets")
    sized = both.join(sizes.withColumnRenamed("n_invoices", "n_own"), "stock_code").join(
        sizes.select(F.col("stock_code").alias("similar_code"), F.col("n_invoices").alias("n_other")), "similar_code")
    # Among the neighbours of one product, its own number of baskets changes nothing in the order.
    nearest = Window.partitionBy("stock_code").orderBy(F.desc("closeness"), "similar_code")
    shared = F.col("n_baskets")
    return (sized.withColumn("closeness", exact_ratio(shared * shared, F.col("n_other")))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= top)
            .select("stock_code", "rank", "similar_code", "n_baskets",
                    (shared / F.sqrt(F.col("n_own").cast("double") * F.col("n_other"))).alias("similarity")))


def similar_products_job(spark: SparkSession, data_dir: str, sheet: str = "2010-2011", top: int = 10) -> DataFrame:
    """The ten products most similar to each product of one sheet's baskets."""
    lines = product_lines(filter_lines(read_sheet_lines(spark, data_dir, sheet)))
    return similar_products(baskets(lines), top)
