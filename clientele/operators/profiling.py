"""Profiles and summary statistics: null counts, quantiles, histograms, box plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.ordering import quantiles, stack_columns

PROFILE_PROBS = (0.0, 0.05, 0.5, 0.95, 0.99, 1.0)
PROFILE_NAMES = ("q00", "q05", "q50", "q95", "q99", "q100")


def profile(df: DataFrame, numeric: Sequence[str] | None = None,
            probs: Sequence[float] = PROFILE_PROBS,
            names: Sequence[str] = PROFILE_NAMES) -> DataFrame:
    """One row per column: type, row count, null count, and quantiles of ``numeric``.

    Row and null counts of every column come from one aggregate; the quantiles of
    all numeric columns from one stacked pass (exact, linear interpolation).
    """
    spark = df.sparkSession
    fields = df.schema.fields
    if numeric is None:
        numeric = [f.name for f in fields
                   if f.dataType.typeName() in ("double", "float", "long", "integer", "short")]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}")
                      for i, f in enumerate(fields)]).collect()[0]
    qs = quantiles(stack_columns(df, numeric), "value", list(probs), by=["column_name"]) \
        if numeric else {}
    rows = []
    for i, f in enumerate(fields):
        q = qs.get((f.name,)) if f.name in numeric else None
        rows.append((f.name, f.dataType.simpleString(), int(counts["_rows"]), int(counts[f"_n{i}"]),
                     *[(q[p] if q else None) for p in probs]))
    schema = ("column_name string, data_type string, n_rows bigint, n_nulls bigint, "
              + ", ".join(f"{n} double" for n in names))
    return spark.createDataFrame(rows, schema)


def describe(df: DataFrame, columns: Sequence[str],
             probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per column: count, mean, sample deviation, min, interpolated quartiles, max."""
    spark = df.sparkSession
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    base = df.agg(*aggs).collect()[0]
    qs = quantiles(stack_columns(df, columns), "value", list(probs), by=["column_name"])
    rows = []
    for c in columns:
        q = qs.get((c,), {})
        cnt = int(base[f"{c}__count"])
        std = base[f"{c}__std"] if cnt > 1 else None
        rows.append((c, cnt, base[f"{c}__mean"], std,
                     None if base[f"{c}__min"] is None else float(base[f"{c}__min"]),
                     *[q.get(p) for p in probs],
                     None if base[f"{c}__max"] is None else float(base[f"{c}__max"])))
    return spark.createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Frequency of each non-null value of ``column``."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram: bin b holds ``lo + (b−1)·w <= v < lo + b·w``, the maximum
    in the last bin, empty bins with n = 0; one bin when all values are equal."""
    spark = df.sparkSession
    vals = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    lo, hi = vals.agg(F.min("v"), F.max("v")).collect()[0]
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_low double, bin_high double, n bigint")
    if lo == hi:
        n = vals.count()
        return spark.createDataFrame([(1, lo, hi, n)],
                                     "bin int, bin_low double, bin_high double, n bigint")
    width = (hi - lo) / bins
    edges = [lo + j * width for j in range(1, bins)]
    b = F.lit(1)
    for e in edges:
        b = b + F.when(F.col("v") >= F.lit(e), 1).otherwise(0)
    counts = vals.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.createDataFrame(
        [(i, lo + (i - 1) * width, lo + i * width) for i in range(1, bins + 1)],
        "bin int, bin_low double, bin_high double")
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin", "bin_low", "bin_high", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def box_stats(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within k·IQR, and the outlier count
    per group (groups must be few; rows need not be)."""
    spark = df.sparkSession
    by = list(by)
    qs = quantiles(df, value, [0.25, 0.5, 0.75], by=by)
    fence_rows = []
    for g, q in qs.items():
        iqr = q[0.75] - q[0.25]
        fence_rows.append((*g, q[0.25], q[0.5], q[0.75], iqr, q[0.25] - k * iqr, q[0.75] + k * iqr))
    types = dict(df.dtypes)
    schema = ", ".join([f"{c} {types[c]}" for c in by]
                       + ["q1 double", "median double", "q3 double", "iqr double",
                          "_lo double", "_hi double"])
    fences = spark.createDataFrame(fence_rows, schema)
    v = F.col(value)
    joined = df.where(v.isNotNull()).join(fences, on=by, how="inner")
    stats = joined.groupBy(*by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"))
    return fences.join(stats, on=by, how="inner").select(
        *by, "q1", "median", "q3", "iqr",
        F.col("lower_whisker").cast("double"), F.col("upper_whisker").cast("double"),
        F.col("n_outliers").cast("bigint"))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles from mergeable sketches (rank error about n / accuracy),
    with exact group sizes. The sketch size is bounded by ``accuracy``, not by n."""
    v = F.col(value)
    return df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(v.cast("double"), list(probs), accuracy).alias("_q"))


def segment_summary(df: DataFrame, segment: str, measures: Sequence[str],
                    aggs: Sequence[str] = ("mean", "sum")) -> DataFrame:
    """Per segment: row count and, for each measure, the requested aggregates
    (any of mean, sum, count, min, max, median), named ``<measure>_<aggregate>``."""
    funcs = {"mean": F.avg, "sum": F.sum, "count": F.count, "min": F.min, "max": F.max,
             "median": F.median}
    cols = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        for a in aggs:
            cols.append(funcs[a](m).alias(f"{m}_{a}"))
    return df.groupBy(segment).agg(*cols)


def preview(df: DataFrame, order: Sequence[str], n: int = 5, tail: bool = False) -> DataFrame:
    """First (or last) ``n`` rows in ``order``, as a distributed top-k."""
    cols = [F.col(c).desc() if tail else F.col(c).asc() for c in order]
    return df.orderBy(*cols).limit(n)
