"""Cancellations that reverse an earlier purchase, and what customers spent after them.

The standard cleaning drops cancellations but keeps the purchases they reversed, so its
revenue is too high for customers who send goods back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.operators.cleaning import EXACT_MONEY, drop_nulls
from clientele.sources.tables import read_sheet_lines

#: A cancellation reverses a purchase that agrees with it in all of these.
SAME_PURCHASE = ["customer_id", "stock_code", "price", "units"]
#: Tasks that share the lines of one group when they meet the cancelled groups.
SPREAD = 8
#: One line's amount; times a count of up to ten digits it still fits a decimal exactly.
LINE_AMOUNT = "decimal(27,10)"


def purchases_and_cancellations(lines: DataFrame) -> DataFrame:
    """Complete lines that buy or cancel, with ``units`` (never negative) and ``cancels`` (1 or 0).

    A purchase has a positive quantity and no upper-case 'C' in its invoice, a cancellation a
    negative quantity and a 'C'. All other lines are left out.
    """
    marked = F.col("invoice").contains("C")
    return drop_nulls(lines).where(
        ((F.col("quantity") > 0) & ~marked) | ((F.col("quantity") < 0) & marked)).select(
        "customer_id", "stock_code", "price", F.abs("quantity").alias("units"), "invoice_date",
        marked.cast("int").alias("cancels"))


def reversed_purchases(moves: DataFrame) -> DataFrame:
    """Per group of equal purchases (SAME_PURCHASE) with a cancellation: ``n_reversed``.

    ``moves`` comes from :func:`purchases_and_cancellations`. Each cancellation reverses at most one purchase
    made no later than itself, each purchase is reversed at most once, and as many are reversed
    as possible. No pairs are formed for that: at any moment, the cancellations so far that exceed
    the purchases so far cannot all find one, and the largest such excess is the number that never
    do. It is a running total, taken within each day first and then over the days, so a group of
    any size is sorted by the day and not in one piece.
    """
    piece = F.pmod(F.xxhash64("invoice_date"), F.lit(SPREAD))
    cancelled = (moves.where("cancels = 1").select(*SAME_PURCHASE).distinct()
                 .withColumn("piece", F.explode(F.array(*[F.lit(n).cast("bigint") for n in range(SPREAD)]))))
    concerned = moves.withColumn("piece", piece).join(cancelled, [*SAME_PURCHASE, "piece"], "left_semi")
    moments = concerned.groupBy(*SAME_PURCHASE, F.to_date("invoice_date").alias("day"), "invoice_date").agg(
        F.sum(2 * F.col("cancels") - 1).alias("excess"), F.sum("cancels").alias("cancels"))
    in_day = Window.partitionBy(*SAME_PURCHASE, "day").orderBy("invoice_date")
    days = moments.withColumn("so_far", F.sum("excess").over(in_day)).groupBy(*SAME_PURCHASE, "day").agg(
        F.sum("excess").alias("excess"), F.max("so_far").alias("peak"), F.sum("cancels").alias("cancels"))
    earlier = Window.partitionBy(*SAME_PURCHASE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.col("peak") + F.coalesce(F.sum("excess").over(earlier), F.lit(0))
    return days.withColumn("peak", peak).groupBy(*SAME_PURCHASE).agg(
        (F.sum("cancels") - F.greatest(F.max("peak"), F.lit(0))).alias("n_reversed"))


def net_customer_revenue(lines: DataFrame) -> DataFrame:
    """Per customer with a purchase: revenue before and after reversals, and how many there were.

    ``n_cancellations`` counts the customer's cancellation lines, ``n_reversed`` those that reverse
    a purchase. Amounts are summed as decimals, so a customer with nothing left has exactly 0.
    """
    moves = purchases_and_cancellations(lines)
    amount = (F.col("units") * F.col("price")).cast(LINE_AMOUNT)
    bought = moves.groupBy("customer_id").agg(
        F.sum(F.when(F.col("cancels") == 0, amount)).cast(EXACT_MONEY).alias("gross"),
        F.sum("cancels").alias("n_cancellations")).where("gross is not null")
    taken_back = reversed_purchases(moves).groupBy("customer_id").agg(
        F.sum(amount * F.col("n_reversed").cast("decimal(10,0)")).cast(EXACT_MONEY).alias("back"),
        F.sum("n_reversed").alias("n_reversed"))
    none = F.lit(0)
    return bought.join(taken_back, "customer_id", "left").select(
        "customer_id", F.col("gross").cast("double").alias("gross_revenue"),
        (F.col("gross") - F.coalesce("back", none.cast(EXACT_MONEY))).cast("double").alias("net_revenue"),
        "n_cancellations", F.coalesce("n_reversed", none).cast("bigint").alias("n_reversed"))


def net_customer_revenue_job(spark: SparkSession, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Revenue per customer without the purchases that a later cancellation reversed."""
    return net_customer_revenue(read_sheet_lines(spark, data_dir, sheet))
