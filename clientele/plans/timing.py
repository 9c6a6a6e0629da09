"""When customers buy: who comes back each month, what they buy next, and when a product is due again."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.functions.dates import month_offset, month_start
from clientele.operators.cleaning import filter_lines
from clientele.operators.ordering import exact_min_count
from clientele.sources.tables import read_sheet_lines

#: Product codes begin with a digit; the others are services such as postage.
PRODUCT_CODE = r"^[0-9]"
#: Tasks that share the product pairs of one customer.
SPREAD = 8
#: Product pairs that one task forms, roughly; this bounds the table in which it counts them.
PAIRS_A_TASK = 4_000_000


def product_lines(lines: DataFrame) -> DataFrame:
    """Lines of products, without postage, fees and other services."""
    return lines.where(F.col("stock_code").rlike(PRODUCT_CODE))


def customer_base_flow(lines: DataFrame) -> DataFrame:
    """Per month from the first to the last with a purchase: active, new, retained, returned and lapsed customers.

    ``lines`` are kept purchases (see ``cleaning.filter_lines``). They shrink to one row per customer
    and month first. Each such row looks at the customer's months before and after, and counts
    once in its own month and, if the customer stays away in the next, once as lapsed there.
    """
    active = lines.select("customer_id", month_start(F.col("invoice_date")).alias("month_start")).distinct()
    of_customer = Window.partitionBy("customer_id").orderBy("month_start")
    month, before, after = F.col("month_start"), F.col("before"), F.col("after")
    seen = active.withColumns({"before": F.lag("month_start").over(of_customer),
                               "after": F.lead("month_start").over(of_customer)})
    next_month = F.add_months(month, 1)
    kind = F.when(before.isNull(), "new").when(month_offset(before, month) == 1, "retained").otherwise("returned")
    lapses = after.isNull() | (after > next_month)
    events = seen.select(F.explode(F.array(
        F.struct(month.alias("month_start"), kind.alias("kind")),
        F.struct(F.when(lapses, next_month).alias("month_start"), F.lit("lapsed").alias("kind")))).alias("event"))
    counts = events.select("event.*").where("month_start is not null").groupBy("month_start").agg(
        F.count_if(F.col("kind") != "lapsed").alias("n_active"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("new", "retained", "returned", "lapsed")])
    # One row per month from here on.
    span = counts.where("n_active > 0").agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    months = span.where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month_start"))
    return months.join(counts, "month_start", "left").na.fill(0)


def _median(ordered: Column) -> Column:
    """Median of a sorted, non-empty array: the mean of the middle two for an even count."""
    n = F.size(ordered)
    low = F.get(ordered, F.floor((n - 1) / 2).cast("int"))
    return (low + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def reorder_reminders(lines: DataFrame, min_days: int = 3) -> DataFrame:
    """Per customer and product bought on at least ``min_days`` days: the usual interval, and whether it has passed.

    The interval is the median of the days between purchase days; it is held against the days from
    the last purchase to the latest date of any line. A group keeps its distinct days only, so it never
    outgrows the calendar, however many lines a customer has.
    """
    bought = product_lines(lines).select("customer_id", "stock_code", F.to_date("invoice_date").alias("day"))
    latest = bought.agg(F.max("day")).first()[0]
    regular = bought.groupBy("customer_id", "stock_code").agg(
        F.array_sort(F.collect_set("day")).alias("days")).where(F.size("days") >= min_days)
    n = F.size("days")
    gaps = F.array_sort(F.zip_with(F.slice("days", F.lit(2), n - 1), F.slice("days", F.lit(1), n - 1), F.date_diff))
    return (regular.select(
        "customer_id", "stock_code", n.cast("bigint").alias("n_days"), F.element_at("days", -1).alias("last_date"),
        gaps.alias("gaps"))
        .withColumn("gap_median", _median(F.col("gaps"))).drop("gaps")
        .withColumn("days_since", F.date_diff(F.lit(latest).cast("date"), "last_date"))
        .withColumn("is_due", F.col("days_since") >= F.col("gap_median")))


def follow_up_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ordered product pairs where at least ``min_share`` of all customers first bought one and later the other.

    A customer starts with a product on the date of their first line with it; of two products started
    on the same date neither follows the other. A pair can't have more customers than either
    product, so products below the share leave before pairs are formed. The pairs of one customer
    are dealt to several tasks, and the number of tasks grows with the pairs. They are counted per number of days between the two dates, which
    gives the median without a list of all customers.
    """
    starts = product_lines(lines).groupBy("customer_id", "stock_code").agg(
        F.min(F.to_date("invoice_date")).alias("start")).persist(StorageLevel.MEMORY_AND_DISK)
    customers = starts.select("customer_id").distinct().count()
    least = max(1, exact_min_count(min_share, customers))
    buyers = starts.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= least)
    common = starts.join(buyers.select("stock_code"), "stock_code", "left_semi")
    squares = common.groupBy("customer_id").agg(F.pow(F.count(F.lit(1)), F.lit(2)).alias("n")).agg(F.sum("n")).first()[0]
    n_tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), int((squares or 0) / 2 / PAIRS_A_TASK))
    first = common.select("customer_id", F.col("stock_code").alias("first_code"), F.col("start").alias("first_start"),
                          F.pmod(F.xxhash64("stock_code"), F.lit(SPREAD)).alias("piece"))
    later = common.select("customer_id", F.col("stock_code").alias("next_code"), F.col("start").alias("next_start"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))).alias("piece"))
    dealt = [side.repartition(n_tasks, "customer_id", "piece") for side in (first, later)]
    waits = dealt[0].join(dealt[1], ["customer_id", "piece"]).where("first_start < next_start").groupBy(
        "first_code", "next_code", F.date_diff("next_start", "first_start").alias("days")).agg(
        F.count(F.lit(1)).alias("n"))
    pairs = waits.groupBy("first_code", "next_code").agg(
        F.sum("n").alias("n_customers"), F.percentile("days", F.lit(0.5), F.col("n")).alias("days_median")).where(
        F.col("n_customers") >= least)
    of_first = buyers.select(F.col("stock_code").alias("first_code"), F.col("buyers").alias("first_buyers"))
    of_next = buyers.select(F.col("stock_code").alias("next_code"), F.col("buyers").alias("next_buyers"))
    confidence = F.col("n_customers") / F.col("first_buyers")
    return pairs.join(of_first, "first_code").join(of_next, "next_code").select(
        "first_code", "next_code", "n_customers", confidence.alias("confidence"),
        (confidence / (F.col("next_buyers") / F.lit(max(1, customers)))).alias("lift"), "days_median")


def customer_base_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, staying, returning and lapsed customers of every month, over all yearly sheets."""
    return customer_base_flow(filter_lines(read_sheet_lines(spark, data_dir, sheet=None)))


def reorder_reminders_job(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Which products each customer buys regularly, and which are due again, over all yearly sheets."""
    return reorder_reminders(filter_lines(read_sheet_lines(spark, data_dir, sheet=None)), min_days)


def follow_up_products_job(spark: SparkSession, data_dir: str, sheet: str = "2010-2011",
                           min_share: float = 0.01) -> DataFrame:
    """Products that customers go on to buy after another, with the usual wait."""
    # Capped quantities and prices play no part here, so the fences are not measured.
    return follow_up_products(filter_lines(read_sheet_lines(spark, data_dir, sheet)), min_share)
