"""Sales aggregates over prepared lines: per customer, product, country and period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.dates import month_start


def customer_activity(lines: DataFrame) -> DataFrame:
    """Per customer: distinct invoices and products, units and lines."""
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("n_invoices"),
        F.count_distinct("stock_code").alias("n_products"),
        F.sum("quantity").alias("n_units"),
        F.count(F.lit(1)).alias("n_lines")))


def product_sales(lines: DataFrame) -> DataFrame:
    """Per stock code: line count, units and revenue."""
    return lines.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("revenue"))


def country_summary(lines: DataFrame) -> DataFrame:
    """Per country: distinct customers, invoices and products, lines, revenue and mean
    line revenue."""
    return lines.groupBy("country").agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("invoice").alias("n_invoices"),
        F.count_distinct("stock_code").alias("n_products"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_price").alias("revenue"),
    ).withColumn("mean_line_revenue", F.col("revenue") / F.col("line_count"))


def _period_aggs():
    return [F.count_distinct("invoice").alias("n_invoices"),
            F.count_distinct("stock_code").alias("n_products"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue")]


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per calendar day with lines: distinct invoices and products, units, revenue."""
    return lines.groupBy(F.to_date("invoice_date").alias("sale_date")).agg(*_period_aggs())


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Per calendar month with lines, as month start and 'YYYY-MM' label."""
    return (lines.groupBy(month_start(F.col("invoice_date")).alias("month_start"))
            .agg(*_period_aggs())
            .select("month_start", F.date_format("month_start", "yyyy-MM").alias("month_label"),
                    "n_invoices", "n_products", "units", "revenue"))


def entity_counts(lines: DataFrame) -> DataFrame:
    """Distinct customers, invoices, products and trading days, and the line count."""
    return lines.agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("invoice").alias("n_invoices"),
        F.count_distinct("stock_code").alias("n_products"),
        F.count_distinct(F.to_date("invoice_date")).alias("n_days"),
        F.count(F.lit(1)).alias("n_lines"))


def line_groups(lines: DataFrame) -> DataFrame:
    """Per (invoice, product, line total): rows, largest quantity and summed price.
    Groups with more than one row are repeated entries of the same line."""
    return (lines.withColumn("line_total", F.col("quantity") * F.col("price"))
            .groupBy("invoice", "stock_code", "line_total").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.max("quantity").alias("max_quantity"),
                F.sum("price").alias("sum_price")))


def first_descriptions(lines: DataFrame) -> DataFrame:
    """Description of each stock code's earliest line, ties by smallest description."""
    return (lines.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
            .groupBy("stock_code")
            .agg(F.min(F.struct("invoice_date", "description")).alias("_first"))
            .select("stock_code", F.col("_first.description").alias("description")))


def country_customers(lines: DataFrame, country: str) -> DataFrame:
    """Distinct customers with at least one line in ``country`` (exact text)."""
    return (lines.where((F.col("country") == F.lit(country)) & F.col("customer_id").isNotNull())
            .select("customer_id").distinct())
