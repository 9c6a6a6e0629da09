"""RFM segmentation: recency, frequency and monetary value, quintile scores and
named segments, with profiles and member lists.

The expensive step is one aggregate of lines per customer; it is persisted,
and everything after it (analysis date, cut points, ranks) works on the
customer table, never on the lines again.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.dates import ntz_literal, whole_days
from clientele.functions.segments import rfm_segment
from clientele.operators.cleaning import EXACT_MONEY
from clientele.operators.ordering import bin_by_edges, column_edges, rank_rows

ANALYSIS_OFFSET_DAYS = 2


def customer_summary(lines: DataFrame) -> DataFrame:
    """Per customer: first and last purchase, distinct invoices, lines, units, revenue.

    Lines without a customer are ignored. The hot customer problem is handled by
    the two-phase plan Spark uses for distinct counts: (customer, invoice) pairs
    are shuffled on both columns before the per-customer merge. Revenue is summed as
    a decimal, so it does not depend on the order of the lines.
    """
    return (lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("invoice_date").alias("first_purchase"),
                 F.max("invoice_date").alias("last_purchase"),
                 F.count_distinct("invoice").alias("n_invoices"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.sum("quantity").alias("units"),
                 F.sum(F.col("total_price").cast(EXACT_MONEY)).cast("double").alias("revenue")))


def analysis_date(summary: DataFrame, offset_days: int = ANALYSIS_OFFSET_DAYS) -> dt.datetime:
    """Latest purchase in ``summary`` plus ``offset_days``, time of day kept."""
    latest = summary.agg(F.max("last_purchase")).collect()[0][0]
    if latest is None:
        return None
    return latest + dt.timedelta(days=offset_days)


def persisted_summary(lines: DataFrame) -> DataFrame:
    return customer_summary(lines).persist(StorageLevel.MEMORY_AND_DISK)


def rfm_metrics(lines: DataFrame, as_of: dt.datetime | None = None, frequency: str = "invoices",
                positive_only: bool = True, summary: DataFrame | None = None) -> DataFrame:
    """Per customer ``recency`` (whole days since the last purchase), ``frequency``
    (distinct invoices, or lines with ``frequency="lines"``) and ``monetary`` (revenue).

    ``as_of`` defaults to the latest purchase plus two days. Customers with
    non-positive revenue are dropped unless ``positive_only`` is false.
    """
    if summary is None:
        summary = persisted_summary(lines)
    if as_of is None:
        as_of = analysis_date(summary)
    if as_of is None:
        as_of = dt.datetime(1970, 1, 1)
    freq = F.col("n_invoices") if frequency == "invoices" else F.col("n_lines")
    out = summary.select(
        "customer_id",
        whole_days(F.col("last_purchase"), ntz_literal(as_of)).alias("recency"),
        freq.cast("bigint").alias("frequency"),
        F.col("revenue").cast("double").alias("monetary"),
    )
    if positive_only:
        out = out.where(F.col("monetary") > 0)
    return out


def rfm_scores(rfm: DataFrame, rank_frequency: bool = True, k: int = 5) -> DataFrame:
    """Quintile scores 1..k and the three-digit ``rfm_score``.

    Recency and monetary are value quintiles (ties share a bin, a bin may be
    empty), recency reversed so the most recent customers score k. Frequency is
    the quintile of a unique rank (ties broken by customer id) unless
    ``rank_frequency`` is false.
    """
    rfm = rfm.persist(StorageLevel.MEMORY_AND_DISK)
    value_cols = ["recency", "monetary"] + ([] if rank_frequency else ["frequency"])
    n, edges = column_edges(rfm, value_cols, k)
    rec_edges, mon_edges = edges["recency"], edges["monetary"]
    scored = rfm.withColumn("recency_score", (F.lit(k + 1) - bin_by_edges(F.col("recency"), rec_edges)).cast("int")) \
        .withColumn("monetary_score", bin_by_edges(F.col("monetary"), mon_edges))
    if rank_frequency:
        ranked = rank_rows(scored, ["frequency", "customer_id"], out="_frank", n_rows=n)
        scored = ranked.withColumn(
            "frequency_score", _rank_score(F.col("_frank"), n, k)).drop("_frank")
    else:
        scored = scored.withColumn("frequency_score",
                                   bin_by_edges(F.col("frequency"), edges["frequency"]))
    return scored.select(
        "customer_id", "recency", "frequency", "monetary",
        "recency_score", "frequency_score", "monetary_score",
        F.concat(F.col("recency_score").cast("string"), F.col("frequency_score").cast("string"),
                 F.col("monetary_score").cast("string")).alias("rfm_score"))


def _rank_score(rank: F.Column, n: int, k: int) -> F.Column:
    """``max(1, ceil((rank − 1)·k / (n − 1)))``, 1 when n = 1, in integer arithmetic."""
    if n <= 1:
        return F.lit(1).cast("int")
    numer = (rank - F.lit(1)) * F.lit(k) + F.lit(n - 2)
    return F.greatest(F.lit(1).cast("bigint"), F.floor(numer / F.lit(n - 1)).cast("bigint")).cast("int")


def rfm_segments(scores: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Add ``rfm_segment``, one of ten names from the recency and frequency scores."""
    return scores.withColumn("rfm_segment",
                             rfm_segment(F.col("recency_score"), F.col("frequency_score"), mapping))


def rfm_segment_profile(segments: DataFrame) -> DataFrame:
    """Per segment: customers, mean R, F and M, and mean scores rounded half to even."""
    return segments.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("recency").alias("recency_mean"),
        F.avg("frequency").alias("frequency_mean"),
        F.avg("monetary").alias("monetary_mean"),
        F.bround(F.avg("recency_score"), 0).cast("bigint").alias("recency_score_mean"),
        F.bround(F.avg("frequency_score"), 0).cast("bigint").alias("frequency_score_mean"),
        F.bround(F.avg("monetary_score"), 0).cast("bigint").alias("monetary_score_mean"),
    )


def segment_members(segments: DataFrame, segment: str | None = None,
                    code: str | None = None) -> DataFrame:
    """Customers of a named segment, or with a three-digit code such as '555'."""
    out = segments
    if segment is not None:
        out = out.where(F.col("rfm_segment") == F.lit(segment))
    if code is not None:
        out = out.where(F.col("rfm_score") == F.lit(code))
    return out


def mean_interval(df: DataFrame, value: str, by: list[str], n_name: str = "n",
                  mean_name: str = "mean", z: float = 1.96) -> DataFrame:
    """Mean of ``value`` per group with a normal interval ``mean ∓ z·s/√n``; null bounds
    when n = 1."""
    g = df.groupBy(*by).agg(F.count(F.col(value)).alias(n_name),
                             F.avg(value).alias(mean_name),
                             F.stddev_samp(value).alias("_s"))
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col(n_name).cast("double"))
    ok = F.col(n_name) > 1
    return g.select(*by, n_name, mean_name,
                    F.when(ok, F.col(mean_name) - half).alias("ci_low"),
                    F.when(ok, F.col(mean_name) + half).alias("ci_high"))


def rfm_grid(scores: DataFrame, row: str = "recency_score", col: str = "frequency_score",
             value: str = "monetary") -> DataFrame:
    """Mean ``value`` with a 95% interval per ``row`` × ``col`` score cell (R×F by
    default; R×M and F×M by naming other score columns). Empty cells are absent."""
    return mean_interval(scores, value, [row, col], n_name="n", mean_name=f"{value}_mean")


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------

def metrics_of(spark, data_dir: str, sheet: str = "2010-2011",
               frequency: str = "invoices") -> tuple[DataFrame, DataFrame]:
    """(prepared lines, RFM metrics) of one sheet."""
    from clientele.plans.lines import prepared_lines
    lines = prepared_lines(spark, data_dir, sheet)
    metrics = rfm_metrics(lines, frequency=frequency)
    return lines, metrics


def rfm_metrics_job(spark, data_dir: str, sheet: str = "2010-2011",
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Recency, frequency (distinct invoices) and monetary value per customer."""
    from clientele.plans.lines import prepared_lines
    return rfm_metrics(prepared_lines(spark, data_dir, sheet), as_of=as_of)


def rfm_scores_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Quintile scores and the three-digit RFM code per customer."""
    return rfm_scores(metrics_of(spark, data_dir, sheet)[1])


def segments_of(spark, data_dir: str, sheet: str = "2010-2011") -> tuple[DataFrame, DataFrame]:
    """(prepared lines, customer segments) of one sheet; the segments are persisted."""
    lines, metrics = metrics_of(spark, data_dir, sheet)
    segs = rfm_segments(rfm_scores(metrics)).persist(StorageLevel.MEMORY_AND_DISK)
    return lines, segs


def rfm_segments_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Customer segments: scores and one of ten segment names per customer."""
    return segments_of(spark, data_dir, sheet)[1]


def rfm_segment_profile_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Per segment: customers, mean R, F, M and rounded mean scores."""
    return rfm_segment_profile(segments_of(spark, data_dir, sheet)[1])


def rfm_grid_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Mean monetary value with a 95% interval per R×F score cell."""
    return rfm_grid(rfm_scores(metrics_of(spark, data_dir, sheet)[1]))


def rfm_monetary_grids(scores: DataFrame) -> DataFrame:
    """Mean monetary value by recency score and by frequency score, each split by
    monetary score; ``grid`` tells the two apart."""
    names = ("recency", "frequency")
    both = scores.select("monetary", "monetary_score", F.explode(F.array(*[
        F.struct(F.lit(n).alias("grid"), F.col(f"{n}_score").alias("score")) for n in names])).alias("_g"))
    return mean_interval(both.select("monetary", "monetary_score", "_g.*"), "monetary",
                         ["grid", "score", "monetary_score"], n_name="n", mean_name="monetary_mean")


def rfm_monetary_grids_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Monetary value by recency and by frequency score, each against the monetary score."""
    return rfm_monetary_grids(rfm_scores(metrics_of(spark, data_dir, sheet)[1]))


def rfm_code_members_job(spark, data_dir: str, code: str = "555",
                         sheet: str = "2010-2011") -> DataFrame:
    """Customers whose RFM code equals ``code``."""
    scores = rfm_scores(metrics_of(spark, data_dir, sheet)[1])
    return segment_members(scores, code=code).select("customer_id", "recency", "frequency",
                                                     "monetary")


def export_segment_members_job(spark, data_dir: str, segment: str = "new_customers",
                               sheet: str = "2010-2011", out_dir: str | None = None,
                               fmt: str = "csv") -> DataFrame:
    """Member list of one segment, written to ``out_dir`` (replacing its contents)."""
    from clientele.session import output_dir
    from clientele.sources.export import export_table
    members = segment_members(segments_of(spark, data_dir, sheet)[1], segment=segment) \
        .select("customer_id")
    path = out_dir or output_dir(spark, f"members_{segment}")
    export_table(members, path, fmt)
    return members


def segment_lines(lines: DataFrame, segments: DataFrame, segment: str) -> DataFrame:
    """All lines of the customers in ``segment`` (a semi join: lines are neither
    repeated nor widened)."""
    members = segments.where(F.col("rfm_segment") == F.lit(segment)).select("customer_id")
    return lines.join(members, on="customer_id", how="left_semi")


def segment_lines_job(spark, data_dir: str, segment: str = "at_risk",
                      sheet: str = "2010-2011") -> DataFrame:
    """Prepared lines of the customers in one segment."""
    lines, segs = segments_of(spark, data_dir, sheet)
    return segment_lines(lines, segs, segment).select(*lines.columns)


def monetary_histogram_job(spark, data_dir: str, bins: int = 10,
                           sheet: str = "2010-2011") -> DataFrame:
    """Equal-width histogram of customer monetary value."""
    from clientele.operators.profiling import histogram
    return histogram(metrics_of(spark, data_dir, sheet)[1], "monetary", bins)


def segment_box_stats_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Box-plot statistics of monetary value per segment."""
    from clientele.operators.profiling import box_stats
    return box_stats(segments_of(spark, data_dir, sheet)[1], "monetary", ["rfm_segment"])


def segment_mean_intervals_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Mean monetary value per segment with a 95% normal interval."""
    return mean_interval(segments_of(spark, data_dir, sheet)[1], "monetary", ["rfm_segment"])


def approx_segment_monetary_quantiles_job(spark, data_dir: str, sheet: str = "2010-2011",
                                          accuracy: int = 10000) -> DataFrame:
    """Approximate monetary quartiles per segment (sketch-based), exact sizes."""
    from clientele.operators.profiling import approx_quantiles
    q = approx_quantiles(segments_of(spark, data_dir, sheet)[1], "monetary",
                         [0.25, 0.5, 0.75], by=["rfm_segment"], accuracy=accuracy)
    return q.select("rfm_segment", F.col("n_rows").cast("bigint").alias("n_customers"),
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))


def top_customers(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest monetary value, ties by customer id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each task keeps its
    own k best rows and only those reach the final merge.
    """
    from pyspark.sql import Window
    top = metrics.orderBy(F.col("monetary").desc(), F.col("customer_id").asc()).limit(k) \
        .select("customer_id", "monetary")
    w = Window.orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "monetary")


def top_customers_job(spark, data_dir: str, k: int = 10, sheet: str = "2010-2011") -> DataFrame:
    """The k customers with the highest monetary value."""
    return top_customers(metrics_of(spark, data_dir, sheet)[1], k)


def flag_top_fraction(df: DataFrame, value: str, key: str, p: float = 0.2,
                      out: str = "top_flag", n_rows: int | None = None) -> tuple[DataFrame, int, int]:
    """``out`` = 1 for the floor(n·p) rows with the largest ``value`` (ties by ``key``
    ascending), else 0. Returns (frame, n, n_top). The order is a distributed rank."""
    from clientele.operators.ordering import with_positions
    if n_rows is None:
        n_rows = df.count()
    n_top = int(n_rows * p)
    pos = with_positions(df, [(value, False), (key, True)], out="_tpos", n_rows=n_rows)
    flagged = pos.withColumn(out, F.when(F.col("_tpos") < n_top, 1).otherwise(0).cast("int")) \
        .drop("_tpos")
    return flagged, n_rows, n_top


def value_concentration(df: DataFrame, value: str, key: str, p: float = 0.2) -> DataFrame:
    """Share of the total ``value`` held by the top floor(n·p) rows."""
    flagged, n, n_top = flag_top_fraction(df, value, key, p)
    return flagged.agg(
        F.lit(n).cast("bigint").alias("n_customers"),
        F.lit(n_top).cast("bigint").alias("n_top"),
        (F.lit(100.0) * F.sum(F.when(F.col("top_flag") == 1, F.col(value)).otherwise(0.0))
         / F.sum(value)).alias("top_share_pct"))


def value_concentration_job(spark, data_dir: str, p: float = 0.2,
                            sheet: str = "2010-2011") -> DataFrame:
    """Share of total monetary value held by the top p of customers."""
    metrics = metrics_of(spark, data_dir, sheet)[1].persist(StorageLevel.MEMORY_AND_DISK)
    return value_concentration(metrics, "monetary", "customer_id", p)


def minmax_scale(df: DataFrame, column: str, out: str, lo: float = 1.0, hi: float = 100.0
                 ) -> DataFrame:
    """``lo + (hi − lo)·(v − min)/(max − min)`` over the whole column; ``lo`` when the
    column is constant, null where the value is null. min and max are one aggregate."""
    mn, mx = df.agg(F.min(column), F.max(column)).collect()[0]
    v = F.col(column)
    if mn is None:
        scaled = F.lit(None).cast("double")
    elif mx == mn:
        scaled = F.when(v.isNotNull(), F.lit(lo))
    else:
        scaled = F.lit(lo) + F.lit(hi - lo) * (v - F.lit(mn)) / F.lit(mx - mn)
    return df.withColumn(out, scaled.cast("double"))


def scaled_monetary_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Monetary value rescaled onto 1..100."""
    metrics = metrics_of(spark, data_dir, sheet)[1].persist(StorageLevel.MEMORY_AND_DISK)
    return minmax_scale(metrics, "monetary", "scaled").select("customer_id", "monetary", "scaled")


def exploration_lines(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Lines of one sheet with a customer and no cancellation marker; nothing else
    is filtered or capped; with ``total_price``."""
    from clientele.operators.cleaning import filter_lines, with_line_total
    from clientele.sources.tables import read_sheet_lines
    raw = read_sheet_lines(spark, data_dir, sheet)
    return with_line_total(filter_lines(raw, subset=["customer_id"], positive_quantity=False))


def rfm_exploration_report_job(spark, data_dir: str, sheet: str = "2010-2011",
                               out_dir: str | None = None) -> DataFrame:
    """Exploratory RFM profile: line-count frequency and value quintiles for all three
    scores. Entity counts, the country summary and daily and monthly sales of the
    same lines are written under ``out_dir``."""
    from clientele.operators import sales
    from clientele.session import output_dir
    from clientele.sources.export import export_table
    lines = exploration_lines(spark, data_dir, sheet)
    base = out_dir or output_dir(spark, "rfm_exploration")
    export_table(sales.entity_counts(lines), f"{base}/entity_counts", "csv")
    export_table(sales.country_summary(lines), f"{base}/country_summary", "csv")
    export_table(sales.daily_sales(lines), f"{base}/daily_sales", "csv")
    export_table(sales.monthly_sales(lines), f"{base}/monthly_sales", "csv")
    metrics = rfm_metrics(lines, frequency="lines")
    return rfm_segment_profile(rfm_segments(rfm_scores(metrics, rank_frequency=False)))


def segment_transitions(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Customers counted by (segment at ``cutoff``, segment at the end of the lines).

    Each snapshot is segmented on its own (its own analysis date and cut points);
    the earlier one sees only lines before ``cutoff``. A customer absent from a
    snapshot (no lines yet, or non-positive revenue) has a null segment there.
    """
    early = rfm_segments(rfm_scores(rfm_metrics(
        lines.where(F.col("invoice_date") < ntz_literal(cutoff))))).select(
        "customer_id", F.col("rfm_segment").alias("from_segment"))
    late = rfm_segments(rfm_scores(rfm_metrics(lines))).select(
        "customer_id", F.col("rfm_segment").alias("to_segment"))
    return (early.join(late, "customer_id", "full_outer")
            .groupBy("from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("n_customers")))


def rfm_segment_transitions_job(spark, data_dir: str, sheet: str = "2010-2011",
                                cutoff: dt.datetime = dt.datetime(2011, 7, 1)) -> DataFrame:
    """Movement of customers between RFM segments from ``cutoff`` to the sheet's end."""
    from clientele.plans.lines import prepared_lines
    return segment_transitions(prepared_lines(spark, data_dir, sheet), cutoff)
