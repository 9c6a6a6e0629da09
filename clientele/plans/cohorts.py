"""Monthly acquisition cohorts and retention.

A customer's cohort is the month of their first line. Activity is any line, so
cancellations count. The plan never widens lines: lines collapse first to
distinct (customer, month) pairs, which is at most customers × months rows; the
cohort is the minimum month per customer, joined back to those pairs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.dates import month_offset, month_start


def with_customers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull())


def assign_cohorts(lines: DataFrame) -> DataFrame:
    """Each line with ``order_month`` and the customer's ``cohort`` month."""
    base = with_customers(lines).withColumn("order_month", month_start(F.col("invoice_date")))
    firsts = base.groupBy("customer_id").agg(
        month_start(F.min("invoice_date")).alias("cohort"))
    return base.join(firsts, "customer_id", "inner")


def customer_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs with the customer's cohort."""
    pairs = (with_customers(lines)
             .select("customer_id", month_start(F.col("invoice_date")).alias("order_month"))
             .distinct())
    firsts = pairs.groupBy("customer_id").agg(F.min("order_month").alias("cohort"))
    return pairs.join(firsts, "customer_id", "inner")


def cohort_sizes(lines: DataFrame) -> DataFrame:
    """New customers per cohort month."""
    firsts = with_customers(lines).groupBy("customer_id").agg(
        month_start(F.min("invoice_date")).alias("cohort"))
    return firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_customers"))


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort, order month), with the month offset."""
    return (customer_months(lines).groupBy("cohort", "order_month")
            .agg(F.count(F.lit(1)).alias("n_customers"))
            .withColumn("period_number", month_offset(F.col("cohort"), F.col("order_month")))
            .select("cohort", "order_month", "period_number", "n_customers"))


def retention_from_activity(activity: DataFrame) -> DataFrame:
    """Retention = active customers / cohort size (the period-0 count of the cohort).

    The window is partitioned by cohort over the aggregated cells (at most
    months² rows in all), so no task holds more than one cohort's cells.
    """
    size = F.max(F.when(F.col("period_number") == 0, F.col("n_customers"))) \
        .over(Window.partitionBy("cohort"))
    return (activity.withColumn("cohort_size", size)
            .withColumn("retention", F.col("n_customers") / F.col("cohort_size"))
            .select("cohort", "order_month", "period_number", F.col("n_customers").cast("bigint"),
                    F.col("cohort_size").cast("bigint"), "retention"))


def retention(lines: DataFrame) -> DataFrame:
    """Long retention table: one row per (cohort, order month) with activity."""
    return retention_from_activity(cohort_activity(lines))


def retention_wide(long: DataFrame, max_period: int = 12) -> DataFrame:
    """Cohort × period matrix with columns p0..p<max_period>; absent cells are null.

    The pivot values are given explicitly, so Spark needs no extra pass to find them.
    """
    periods = list(range(max_period + 1))
    wide = (long.groupBy("cohort", "cohort_size").pivot("period_number", periods)
            .agg(F.first("retention")))
    return wide.select("cohort", "cohort_size",
                       *[F.col(str(p)).cast("double").alias(f"p{p}") for p in periods])


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------

def _raw(spark, data_dir, sheet):
    from clientele.sources.tables import read_sheet_lines
    return read_sheet_lines(spark, data_dir, sheet)


def assign_cohorts_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Raw lines with a customer, tagged with order month and cohort."""
    return assign_cohorts(_raw(spark, data_dir, sheet)).select(
        "invoice", "stock_code", "invoice_date", "customer_id", "order_month", "cohort")


def cohort_sizes_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """New customers per month."""
    return cohort_sizes(_raw(spark, data_dir, sheet))


def cohort_activity_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Active customers per cohort and month."""
    return cohort_activity(_raw(spark, data_dir, sheet))


def cohort_retention_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Monthly cohort retention over raw lines."""
    return retention(_raw(spark, data_dir, sheet))


def cohort_retention_wide_job(spark, data_dir: str, sheet: str = "2010-2011",
                              max_period: int = 12) -> DataFrame:
    """Cohort retention as a cohort × month-offset matrix."""
    return retention_wide(retention(_raw(spark, data_dir, sheet)), max_period)


def cohort_retention_report_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cohort retention of the legacy export (conformed, nothing else cleaned).

    Writes the wide cohort × period table under ``out_dir``.
    """
    from clientele.session import output_dir
    from clientele.sources.export import export_table
    from clientele.sources.legacy import conform_legacy
    from clientele.sources.tables import read_table
    conformed, _ = conform_legacy(read_table(spark, data_dir, "legacy_lines"))
    long = retention(conformed).persist(StorageLevel.MEMORY_AND_DISK)
    max_period = long.agg(F.max("period_number")).collect()[0][0] or 0
    base = out_dir or output_dir(spark, "cohort_retention_report")
    export_table(retention_wide(long, max_period), f"{base}/retention_wide", "csv")
    return long


def revenue_retention(lines: DataFrame) -> DataFrame:
    """Per (cohort, order month): active customers, the cohort's revenue in that month
    and its ratio to the cohort's revenue in its first month.

    Lines collapse first to (customer, month) revenue, so the cohort join works on at
    most customers × months rows; the period-0 revenue comes from a window over the
    cohort's cells.
    """
    per_month = (with_customers(lines)
                 .groupBy("customer_id", month_start(F.col("invoice_date")).alias("order_month"))
                 .agg(F.sum("total_price").alias("_rev")))
    firsts = per_month.groupBy("customer_id").agg(F.min("order_month").alias("cohort"))
    cells = (per_month.join(firsts, "customer_id", "inner")
             .groupBy("cohort", "order_month")
             .agg(F.count(F.lit(1)).alias("n_customers"), F.sum("_rev").alias("revenue"))
             .withColumn("period_number", month_offset(F.col("cohort"), F.col("order_month"))))
    first_revenue = F.max(F.when(F.col("period_number") == 0, F.col("revenue"))) \
        .over(Window.partitionBy("cohort"))
    return cells.select("cohort", "order_month", "period_number",
                        F.col("n_customers").cast("bigint"), "revenue",
                        F.try_divide(F.col("revenue"), first_revenue).alias("revenue_ratio"))


def cohort_revenue_retention_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Revenue retention of monthly acquisition cohorts over the prepared lines."""
    from clientele.plans.lines import prepared_lines
    return revenue_retention(prepared_lines(spark, data_dir, sheet))
