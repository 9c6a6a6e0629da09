"""The per-customer CRM table: RFM segment, historical value tier and predicted
value tier, built from one shared customer aggregate and published.

Plan: one pass over the lines for the outlier fences, one pass for the customer
aggregate (persisted); everything after that works on customers. Predictions
are left-joined, so one-time buyers keep their RFM and historical columns and
get nulls for the model columns.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators.profiling import profile
from clientele.plans import cltv, lifetime, rfm
from clientele.plans.lines import DEFAULT_SHEET, prepared_lines
from clientele.sources.export import export_table
from clientele.sources.jdbc import write_jdbc
from clientele.sources.tables import read_sheet_lines

CUSTOMER_TABLE_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "rfm_segment", "cltv_c",
    "cltv_c_segment", "recency_cltv_p", "T", "monetary_avg", "recency_weekly_cltv_p",
    "T_weekly", "exp_sales_1_month", "exp_sales_3_month", "expected_average_profit", "cltv_p",
    "cltv_p_segment",
]


def customer_table(lines: DataFrame, penalizer: float = lifetime.DEFAULT_PENALIZER) -> DataFrame:
    """Build the customer table from prepared lines (see module docstring)."""
    summary = rfm.persisted_summary(lines)
    as_of = rfm.analysis_date(summary)
    metrics = rfm.rfm_metrics(lines, as_of=as_of, summary=summary)
    segments = rfm.rfm_segments(rfm.rfm_scores(metrics)).persist(StorageLevel.MEMORY_AND_DISK)
    valued = cltv.value_tiers(cltv.historical_cltv(segments), "scaled_cltv", cltv.TERTILE_LABELS)
    life = lifetime.lifetime_summary(lines, as_of=as_of, summary=summary) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    bg = lifetime.fit_bgnbd(life, penalizer)
    gg = lifetime.fit_gamma_gamma(life, penalizer)
    pred = lifetime.predicted_value_tiers(life, bg, gg).select(
        "customer_id", F.col("t_x_days").alias("recency_cltv_p"), F.col("T_days").alias("T"),
        F.col("m").alias("monetary_avg"), F.col("t_x").alias("recency_weekly_cltv_p"),
        F.col("T").alias("T_weekly"), "exp_sales_1_month", "exp_sales_3_month",
        "expected_average_profit", "cltv_p", "cltv_p_segment")
    table = valued.select("customer_id", "recency", "frequency", "monetary", "rfm_segment",
                          F.col("scaled_cltv").alias("cltv_c"), F.col("tier").alias("cltv_c_segment"))
    return table.join(pred, "customer_id", "left").select(*CUSTOMER_TABLE_COLUMNS)


def publish_customer_table(table: DataFrame, url: str | None = None,
                           table_name: str = "customers", properties: dict | None = None,
                           path: str | None = None, key_name: str = "CustomerID") -> None:
    """Replace the published customer table, key column renamed to ``key_name``.

    With a JDBC ``url`` the table is replaced in that database (executors write
    over their own connections); otherwise it replaces the Parquet table at ``path``.
    """
    if url is not None:
        write_jdbc(table, url, table_name, properties, key_column="customer_id",
                   key_name=key_name)
        return
    if path is None:
        raise ValueError("give a JDBC url or an output path")
    export_table(table.withColumnRenamed("customer_id", key_name), path)


def crm_customer_table_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                           out_dir: str | None = None, jdbc_url: str | None = None,
                           jdbc_properties: dict | None = None) -> DataFrame:
    """Profile the raw lines, clean, build the customer table and publish it.

    The profile and the published table go under ``out_dir`` (the table to the
    database instead when ``jdbc_url`` is given).
    """
    from clientele.session import output_dir
    base = out_dir or output_dir(spark, "crm")
    export_table(profile(read_sheet_lines(spark, data_dir, sheet)), f"{base}/profile", "csv")
    table = customer_table(prepared_lines(spark, data_dir, sheet)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    publish_customer_table(table, jdbc_url, "customers", jdbc_properties, f"{base}/customers")
    return table


def publish_customer_table_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                               jdbc_url: str | None = None, jdbc_properties: dict | None = None,
                               table_name: str = "customers", path: str | None = None
                               ) -> DataFrame:
    """Build the customer table and replace the published copy, key named CustomerID.

    With ``jdbc_url`` the copy lives in that database; otherwise it is the Parquet
    table at ``path`` (default: a fresh folder under the shared folder). Returns
    the published rows as read back from where they were written.
    """
    from clientele.session import output_dir
    from clientele.sources.jdbc import read_jdbc
    table = customer_table(prepared_lines(spark, data_dir, sheet))
    target = path or output_dir(spark, "published_customers")
    publish_customer_table(table, jdbc_url, table_name, jdbc_properties, target)
    if jdbc_url is not None:
        return read_jdbc(spark, jdbc_url, table=table_name, properties=jdbc_properties)
    return spark.read.parquet(target)
