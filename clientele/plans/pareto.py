"""Product Pareto analysis: which products make up the first 80% of a segment's revenue.

Lines are summed per customer and product before they meet the customers'
segments; the overall group is the sum of the segments' products. All groups are
ranked in one pass, with the running revenue from the distributed weighted ordering. Revenue
is summed as a decimal so the 80% cutoff is an exact comparison, independent of
summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.operators.cleaning import EXACT_MONEY
from clientele.operators.ordering import with_positions

OVERALL = "all"


def _totals(rows: DataFrame, group: str) -> DataFrame:
    """Lines, units and revenue per ``group`` and product."""
    return rows.groupBy(group, "stock_code").agg(
        *[F.sum(c).alias(c) for c in ("line_count", "quantity", "_rev")])


def product_pareto(lines: DataFrame, segments: DataFrame | None = None,
                   cutoff_pct: int = 80, overall: bool = True) -> DataFrame:
    """Per (segment, stock_code): lines, units, revenue, revenue share, cumulative
    share in revenue-descending order (ties by stock code), and ``in_cutoff``.

    ``in_cutoff`` is true while the cumulative revenue including the product is at
    most ``cutoff_pct`` percent of the group total, so the crossing product is out.
    """
    per_customer = lines.groupBy("customer_id", "stock_code").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("quantity"),
        F.sum(F.col("total_price").cast(EXACT_MONEY)).alias("_rev"))
    if segments is None:
        own = per_customer.withColumn("rfm_segment", F.lit(None).cast("string"))
    else:
        own = per_customer.join(segments.select("customer_id", "rfm_segment"), "customer_id", "left")
    groups = F.array("rfm_segment", F.lit(OVERALL)) if overall or segments is None else F.array("rfm_segment")
    per_product = _totals(
        _totals(own, "rfm_segment").withColumn("segment", F.explode(groups)).where("segment is not null"),
        "segment").persist(StorageLevel.MEMORY_AND_DISK)
    ranked = with_positions(per_product, [("_rev", False), ("stock_code", True)], by=["segment"],
                            weight="_rev", out="_before")
    total = F.sum("_rev").over(Window.partitionBy("segment"))
    cum = F.col("_before") + F.col("_rev")
    return ranked.withColumn("_total", total).select(
        "segment", "stock_code", F.col("line_count").cast("bigint"), "quantity",
        F.col("_rev").cast("double").alias("revenue"),
        (F.lit(100.0) * F.col("_rev").cast("double") / F.col("_total").cast("double"))
        .alias("revenue_pct"),
        (F.lit(100.0) * cum.cast("double") / F.col("_total").cast("double")).alias("cumulative_pct"),
        (cum * F.lit(100) <= F.col("_total") * F.lit(cutoff_pct)).alias("in_cutoff"),
    )


def core_products(pareto: DataFrame, names: Sequence[str]) -> DataFrame:
    """Products inside the cutoff of every named segment and of the overall group,
    with their overall revenue and share of overall revenue."""
    groups = list(names) + [OVERALL]
    inside = (pareto.where(F.col("segment").isin(groups) & F.col("in_cutoff"))
              .groupBy("stock_code").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") == len(groups)).select("stock_code"))
    overall = pareto.where(F.col("segment") == OVERALL).select("stock_code", "revenue", "revenue_pct")
    return overall.join(inside, "stock_code", "left_semi")


def segment_product_pareto_job(spark, data_dir: str, sheet: str = "2010-2011",
                               cutoff_pct: int = 80) -> DataFrame:
    """Products ranked by revenue per RFM segment and overall, with the cutoff flag."""
    from clientele.plans.rfm import segments_of
    lines, segs = segments_of(spark, data_dir, sheet)
    return product_pareto(lines, segs, cutoff_pct)


CORE_SEGMENTS = ("loyal_customers", "need_attention", "at_risk")


def rfm_core_products_job(spark, data_dir: str, sheet: str = "2010-2011",
                          names: Sequence[str] = CORE_SEGMENTS, cutoff_pct: int = 80,
                          members_segment: str = "new_customers",
                          out_dir: str | None = None) -> DataFrame:
    """Products inside the top 80% of revenue for the named segments and overall.

    Writes, under ``out_dir``: the member list of ``members_segment``, the
    per-segment summary and the core product list.
    """
    from clientele.plans.rfm import rfm_segment_profile, segment_members, segments_of
    from clientele.session import output_dir
    from clientele.sources.export import export_table
    lines, segs = segments_of(spark, data_dir, sheet)
    pareto = product_pareto(lines, segs.where(F.col("rfm_segment").isin(list(names))), cutoff_pct)
    core = core_products(pareto, names).persist(StorageLevel.MEMORY_AND_DISK)
    base = out_dir or output_dir(spark, "rfm_core_products")
    export_table(segment_members(segs, segment=members_segment).select("customer_id"),
                 f"{base}/members_{members_segment}", "csv")
    export_table(rfm_segment_profile(segs), f"{base}/segment_summary", "csv")
    export_table(core, f"{base}/core_products", "csv")
    return core
