"""Sales reports over the prepared lines of one sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import profiling, sales
from clientele.plans.lines import DEFAULT_SHEET, prepared_lines


def entity_counts_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Distinct customers, invoices, products and trading days, and lines."""
    return sales.entity_counts(prepared_lines(spark, data_dir, sheet))


def describe_measures_job(spark: SparkSession, data_dir: str,
                          sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Summary statistics of quantity, price and line total."""
    return profiling.describe(prepared_lines(spark, data_dir, sheet),
                              ["quantity", "price", "total_price"])


def customer_activity_job(spark: SparkSession, data_dir: str,
                          sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Per customer: distinct invoices and products, units and lines."""
    return sales.customer_activity(prepared_lines(spark, data_dir, sheet))


def product_sales_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Per stock code: lines, units and revenue."""
    return sales.product_sales(prepared_lines(spark, data_dir, sheet))


def country_summary_job(spark: SparkSession, data_dir: str,
                        sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Per country: distinct customers, invoices, products; lines; revenue."""
    return sales.country_summary(prepared_lines(spark, data_dir, sheet))


def daily_sales_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Per trading day: distinct invoices and products, units, revenue."""
    return sales.daily_sales(prepared_lines(spark, data_dir, sheet))


def monthly_sales_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Per calendar month: distinct invoices and products, units, revenue."""
    return sales.monthly_sales(prepared_lines(spark, data_dir, sheet))


def country_customers_job(spark: SparkSession, data_dir: str, country: str = "Germany",
                          sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Distinct customers with a prepared line in ``country``."""
    return sales.country_customers(prepared_lines(spark, data_dir, sheet), country)


def approx_country_customers_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                                 rsd: float = 0.01) -> DataFrame:
    """Per country: exact line count and HyperLogLog++ estimates of distinct customers
    and invoices (relative standard deviation ``rsd``; small counts are exact)."""
    return prepared_lines(spark, data_dir, sheet).groupBy("country").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("n_customers_approx"),
        F.approx_count_distinct("invoice", rsd).cast("bigint").alias("n_invoices_approx"))
