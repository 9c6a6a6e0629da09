"""Historical customer lifetime value: margin over churn, scaled to 1..100, tiered.

With N customers, frequency f and revenue M:

    avg_order_value = M / f          purchase_frequency = f / N
    profit_margin   = margin · M     customer_value     = avg_order_value · purchase_frequency
    cltv            = customer_value / churn · profit_margin

which reduces to margin·M² / (N·churn): for non-negative revenue the tiers are
revenue tiers. It is kept as written. With zero churn the value is undefined
(null). N and churn are one scalar aggregate over the customer table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.ordering import bin_by_edges, quantile_edges_sized

DEFAULT_MARGIN = 0.05
TERTILE_LABELS = ("C", "B", "A")
QUARTILE_LABELS = ("D", "C", "B", "A")


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer: lines (not invoices), units and revenue."""
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transaction"),
        F.sum("quantity").alias("total_unit"),
        F.sum("total_price").alias("total_price")))


def repeat_stats(customers: DataFrame, frequency: str) -> tuple[int, int]:
    row = customers.agg(F.count(F.lit(1)), F.count_if(F.col(frequency) > 1)).collect()[0]
    return int(row[0]), int(row[1])


def repeat_rate(customers: DataFrame, frequency: str = "frequency") -> DataFrame:
    """One row: customers, repeat customers, repeat rate and churn rate."""
    return customers.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col(frequency) > 1).alias("n_repeat"),
    ).select("n_customers", "n_repeat",
             F.try_divide(F.col("n_repeat").cast("double"), F.col("n_customers")).alias("repeat_rate")
             ).withColumn("churn_rate", F.lit(1.0) - F.col("repeat_rate"))


def historical_cltv(customers: DataFrame, frequency: str = "frequency",
                    monetary: str = "monetary", margin: float = DEFAULT_MARGIN,
                    lo: float = 1.0, hi: float = 100.0) -> DataFrame:
    """Add the formula chain and ``scaled_cltv`` (min-max onto lo..hi, null with cltv)."""
    customers = customers.persist(StorageLevel.MEMORY_AND_DISK)
    n, n_repeat = repeat_stats(customers, frequency)
    churn = (1.0 - n_repeat / n) if n else None
    f, m = F.col(frequency).cast("double"), F.col(monetary)
    out = (customers
           .withColumn("avg_order_value", m / f)
           .withColumn("purchase_frequency", f / F.lit(float(n)))
           .withColumn("profit_margin", F.lit(margin) * m)
           .withColumn("customer_value", F.col("avg_order_value") * F.col("purchase_frequency")))
    if churn is None or churn == 0:
        cltv = F.lit(None).cast("double")
    else:
        cltv = F.col("customer_value") / F.lit(churn) * F.col("profit_margin")
    out = out.withColumn("cltv", cltv).persist(StorageLevel.MEMORY_AND_DISK)
    from clientele.plans.rfm import minmax_scale
    return minmax_scale(out, "cltv", "scaled_cltv", lo, hi)


def value_tiers(df: DataFrame, value: str, labels: Sequence[str], out: str = "tier") -> DataFrame:
    """Equal-frequency tiers of ``value`` labelled from lowest to highest; rows with a
    null value get a null tier. Ties share a tier and a tier may be empty."""
    k = len(labels)
    sized = quantile_edges_sized(df, value, k)
    edges = sized.get((), (0, []))[1]
    b = bin_by_edges(F.col(value), edges)
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), b)
    return df.withColumn(out, F.when(F.col(value).isNotNull(), label))


def fixed_tiers(value: F.Column, edges: Sequence[float], labels: Sequence[str]) -> F.Column:
    """Right-closed bins with open ends: labels[0] for v <= edges[0], ...,
    labels[-1] for v > edges[-1]."""
    expr = None
    for e, lab in zip(edges, labels):
        expr = F.when(value <= F.lit(e), F.lit(lab)) if expr is None \
            else expr.when(value <= F.lit(e), F.lit(lab))
    return expr.when(value.isNotNull(), F.lit(labels[len(edges)]))


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------

def customer_totals_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Per customer lines, units and revenue of the prepared lines."""
    from clientele.plans.lines import prepared_lines
    return customer_totals(prepared_lines(spark, data_dir, sheet))


def _metrics(spark, data_dir, sheet):
    from clientele.plans.rfm import metrics_of
    return metrics_of(spark, data_dir, sheet)[1]


def repeat_rate_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Share of customers with more than one invoice, and the churn rate."""
    return repeat_rate(_metrics(spark, data_dir, sheet), "frequency")


def historical_cltv_job(spark, data_dir: str, sheet: str = "2010-2011",
                        margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Historical lifetime value per customer from invoices and revenue."""
    h = historical_cltv(_metrics(spark, data_dir, sheet), margin=margin)
    return h.select("customer_id", "frequency", "monetary", "avg_order_value",
                    "purchase_frequency", "profit_margin", "customer_value", "cltv", "scaled_cltv")


def historical_cltv_tiers(h: DataFrame, labels: Sequence[str] = TERTILE_LABELS) -> DataFrame:
    scored = h.where(F.col("scaled_cltv").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    return value_tiers(scored, "scaled_cltv", labels)


def historical_cltv_tiers_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Tertile tiers C, B, A of scaled historical value."""
    h = historical_cltv(_metrics(spark, data_dir, sheet))
    return historical_cltv_tiers(h).select("customer_id", "scaled_cltv", "tier")


def cltv_report(spark, data_dir: str, sheet: str = "2010-2011") -> tuple[DataFrame, DataFrame]:
    """(uncapped cleaned lines, per-customer report with quartile segment)."""
    from clientele.plans.lines import prepared_lines
    lines = prepared_lines(spark, data_dir, sheet, cap=False)
    totals = customer_totals(lines)
    h = historical_cltv(totals, frequency="total_transaction", monetary="total_price")
    report = value_tiers(h, "scaled_cltv", QUARTILE_LABELS, out="segment")
    return lines, report.select(
        "customer_id", "total_transaction", "total_unit", "total_price", "avg_order_value",
        "purchase_frequency", "profit_margin", "customer_value", "cltv", "scaled_cltv", "segment")


FIXED_EDGES = (0.99, 1.0009, 1.05, 100.0)


def historical_cltv_fixed_tiers_job(spark, data_dir: str, sheet: str = "2009-2010",
                                    edges: Sequence[float] = FIXED_EDGES,
                                    out_dir: str | None = None) -> DataFrame:
    """Tiers C, B, A of scaled historical value between fixed edges.

    Intervals include their upper edge. The outer edges bound the scale itself, so only the
    inner ones decide. The number of customers per tier is written under ``out_dir``.
    """
    from clientele.session import output_dir
    from clientele.sources.export import export_table
    report = cltv_report(spark, data_dir, sheet)[1].select(
        "customer_id", "scaled_cltv",
        fixed_tiers(F.col("scaled_cltv"), edges[1:-1], TERTILE_LABELS).alias("tier"))
    report = report.persist(StorageLevel.MEMORY_AND_DISK)
    counts = report.groupBy("tier").agg(F.count(F.lit(1)).alias("n_customers"))
    export_table(counts, out_dir or output_dir(spark, "historical_cltv_fixed_tiers"), "csv")
    return report


def cltv_segment_summary(report: DataFrame) -> DataFrame:
    """Per tier: customers, and mean and sum of lines, units, revenue and value."""
    aggs = [F.count(F.lit(1)).alias("n_customers")]
    for c in ("total_transaction", "total_unit", "total_price", "cltv"):
        aggs += [F.avg(c).alias(f"{c}_mean"), F.sum(c).alias(f"{c}_sum")]
    return report.where(F.col("segment").isNotNull()).groupBy("segment").agg(*aggs)


def historical_cltv_report_job(spark, data_dir: str, sheet: str = "2010-2011",
                               out_dir: str | None = None) -> DataFrame:
    """Historical value from line counts and revenue (no capping), quartile tiers D..A.

    Writes the per-tier summary and the per-tier product revenue ranking.
    """
    from clientele.plans.pareto import product_pareto
    from clientele.session import output_dir
    from clientele.sources.export import export_table
    lines, report = cltv_report(spark, data_dir, sheet)
    report = report.persist(StorageLevel.MEMORY_AND_DISK)
    base = out_dir or output_dir(spark, "historical_cltv_report")
    export_table(cltv_segment_summary(report), f"{base}/segment_summary", "csv")
    tiers = report.select("customer_id", F.col("segment").alias("rfm_segment"))
    export_table(product_pareto(lines, tiers, overall=False), f"{base}/segment_products", "csv")
    return report


def cltv_segment_summary_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Per historical-value tier: customers and mean and sum of the measures."""
    return cltv_segment_summary(cltv_report(spark, data_dir, sheet)[1])
