"""Product offers for single customers, from basket rules that fit what they already bought,
and how well such offers foretell what customers go on to buy.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.functions.dates import ntz_literal
from clientele.operators.ordering import rank_rows
from clientele.operators.sales import first_descriptions
from clientele.plans.baskets import DEFAULT_MIN_SUPPORT, baskets, frequent_itemsets, item_basket_counts
from clientele.plans.lines import prepared_lines
from clientele.session import output_dir
from clientele.sources.export import export_table
from clientele.sources.tables import read_sheet_lines

OFFERS = 5


def is_product(code: Column) -> Column:
    """Whether a stock code names goods; service codes such as POSTAGE begin with a letter."""
    return code.rlike("^[0-9]")


def exact_ratio(part: Column, whole: Column) -> Column:
    """A key that sorts like ``part / whole`` in exact arithmetic, for counts below 2**31.

    It holds the first 62 binary places of the fraction; two different ratios of such counts are
    further apart than that.
    """
    places = F.lit(1 << 31)
    high = part.cast("bigint") * places
    return F.struct(F.floor(high / whole).alias("high"), F.floor((high % whole) * places / whole).alias("low"))


def single_offers(itemsets: DataFrame) -> DataFrame:
    """Per set of antecedents, the products that rules offer beside it.

    Columns: antecedents, ``rarest`` (the one of them that fewest baskets hold), ``n_baskets`` with
    the antecedents, and ``offers``, an array of (stock_code, n_both). The rules are those of every
    itemset of two and more with one product as its consequent.
    """
    whole = itemsets.where("itemset_size > 1").select(
        "itemset", F.col("n_baskets").alias("n_both"), F.explode("itemset").alias("stock_code"))
    offers = whole.where(is_product(F.col("stock_code"))).groupBy(
        F.array_remove("itemset", F.col("stock_code")).alias("antecedents")).agg(
        F.collect_list(F.struct("stock_code", "n_both")).alias("offers"))
    singles = itemsets.where("itemset_size = 1").select(
        F.col("itemset")[0].alias("item"), F.col("n_baskets").alias("n_item"))
    rarest = itemsets.select("itemset", "n_baskets", F.explode("itemset").alias("item")).join(
        singles, "item").groupBy("itemset", "n_baskets").agg(F.min(F.struct("n_item", "item"))["item"].alias("rarest"))
    return offers.join(rarest.withColumnRenamed("itemset", "antecedents"), "antecedents")


def owned_products(lines: DataFrame) -> DataFrame:
    """Each customer's distinct stock codes, one row each."""
    return lines.where("customer_id is not null").select("customer_id", "stock_code").distinct()


def offers_for(owned: DataFrame, rules: DataFrame, n_offers: int = OFFERS) -> DataFrame:
    """The ``n_offers`` products that ``rules`` tie most strongly to what each customer has.

    ``owned`` has one row per customer and stock code, ``rules`` comes from :func:`single_offers`.
    A customer with all antecedents of a rule has the rarest of them, so they meet only the rules
    indexed by a code of their own, and the other antecedents are looked up among their codes.
    Codes outside all rules are dropped first, which bounds a customer's codes by the number of
    frequent products. Returns customer_id, rank, stock_code and confidence.
    """
    rules = rules.persist(StorageLevel.MEMORY_AND_DISK)
    in_rules = rules.select(F.explode(F.concat("antecedents", "offers.stock_code")).alias("stock_code")).distinct()
    customers = owned.join(in_rules, "stock_code", "left_semi").groupBy("customer_id").agg(
        F.collect_list("stock_code").alias("codes"))
    applicable = customers.select("customer_id", "codes", F.explode("codes").alias("rarest")).join(
        rules, "rarest").where(F.size(F.array_except("antecedents", "codes")) == 0)
    lacking = F.filter("offers", lambda offer: ~F.array_contains("codes", offer["stock_code"]))
    offered = applicable.select("customer_id", "n_baskets", F.explode(lacking).alias("offer")).select(
        "customer_id", "offer.stock_code", exact_ratio(F.col("offer.n_both"), F.col("n_baskets")).alias("strength"),
        (F.col("offer.n_both") / F.col("n_baskets")).alias("confidence"))
    best = offered.groupBy("customer_id", "stock_code").agg(F.max(F.struct("strength", "confidence")).alias("best"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("best.strength"), "stock_code")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_offers).select(
        "customer_id", "rank", "stock_code", "best.confidence")


def customer_offers_job(spark: SparkSession, data_dir: str, sheet: str = "2010-2011",
                        min_support: float = DEFAULT_MIN_SUPPORT, n_offers: int = OFFERS) -> DataFrame:
    """For each customer the products that basket rules tie most strongly to their purchases."""
    # Capping changes no code and no sign of a quantity, so the fences are not needed here.
    lines = prepared_lines(spark, data_dir, sheet, cap=False)
    rules = single_offers(frequent_itemsets(baskets(lines), min_support)[0])
    names = first_descriptions(read_sheet_lines(spark, data_dir, sheet))
    return offers_for(owned_products(lines), rules, n_offers).join(names, "stock_code", "left").select(
        "customer_id", "rank", "stock_code", "description", "confidence")


def popular_for(owned: DataFrame, popular: DataFrame, wanted: DataFrame) -> DataFrame:
    """As many of the most popular products as each customer in ``wanted`` has offers, among those they lack.

    ``popular`` has stock_code and ``place`` (1, 2, ...), ``wanted`` customer_id and n_offered. Of the
    first n + k places at most k are taken by a customer's k codes, so no longer list is needed.
    """
    taken = owned.join(popular, "stock_code").groupBy("customer_id").agg(F.collect_list("place").alias("places"))
    places = F.coalesce("places", F.array().cast("array<bigint>"))
    first = F.sequence(F.lit(1).cast("bigint"), F.size(places) + F.col("n_offered").cast("bigint"))
    return wanted.join(taken, "customer_id", "left").select(
        "customer_id", F.explode(F.slice(F.array_except(first, places), F.lit(1), F.col("n_offered"))).alias("place")
    ).join(popular, "place").select("customer_id", "stock_code")


def offer_backtest(lines: DataFrame, cutoff: dt.datetime, min_support: float = DEFAULT_MIN_SUPPORT,
                   n_offers: int = OFFERS) -> DataFrame:
    """Offers made from the lines before ``cutoff``, against what customers then bought.

    Only rules with one antecedent are used. Per customer with an offer: how many there were, how
    many of them the customer has from the cutoff on, the same for equally many popular products
    that they lacked, and whether they came back at all.
    """
    before = F.col("invoice_date") < ntz_literal(cutoff)
    past = lines.where(before).persist(StorageLevel.MEMORY_AND_DISK)
    later = owned_products(lines.where(~before)).withColumn("bought", F.lit(1)).persist(StorageLevel.MEMORY_AND_DISK)
    past_baskets = baskets(past).persist(StorageLevel.MEMORY_AND_DISK)
    rules = single_offers(frequent_itemsets(past_baskets, min_support, max_size=2)[0])
    owned = owned_products(past).persist(StorageLevel.MEMORY_AND_DISK)
    offers = offers_for(owned, rules, n_offers).select("customer_id", "stock_code").persist(StorageLevel.MEMORY_AND_DISK)
    counts = item_basket_counts(past_baskets).where(is_product(F.col("stock_code")))
    popular = rank_rows(counts, [("n_invoices", False), "stock_code"], out="place").select("stock_code", "place")
    wanted = offers.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("n_offered"))

    def hits(codes: DataFrame, name: str) -> DataFrame:
        return codes.join(later, ["customer_id", "stock_code"]).groupBy("customer_id").agg(
            F.count(F.lit(1)).cast("int").alias(name))

    returned = later.select("customer_id", F.lit(True).alias("returned")).distinct()
    joined = wanted.join(hits(offers, "n_hits"), "customer_id", "left").join(
        hits(popular_for(owned, popular, wanted), "n_popular_hits"), "customer_id", "left").join(
        returned, "customer_id", "left")
    return joined.na.fill(0, ["n_hits", "n_popular_hits"]).na.fill(False, ["returned"])


def offer_backtest_job(spark: SparkSession, data_dir: str, sheet: str = "2010-2011",
                       cutoff: dt.datetime = dt.datetime(2011, 9, 1), out_dir: str | None = None) -> DataFrame:
    """Hits of past offers per customer; the totals are written under ``out_dir``."""
    result = offer_backtest(prepared_lines(spark, data_dir, sheet, cap=False), cutoff).persist(
        StorageLevel.MEMORY_AND_DISK)
    totals = result.agg(*[F.sum(c).alias(c) for c in ("n_offered", "n_hits", "n_popular_hits")])
    export_table(totals, out_dir or output_dir(spark, "offer_backtest_totals"), "csv")
    return result
