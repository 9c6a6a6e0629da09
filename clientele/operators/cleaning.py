"""Cleaning of invoice lines: incomplete, cancelled and non-positive lines, outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.ordering import quantiles, stack_columns
from clientele.sources.tables import CANONICAL_COLUMNS

#: Sums of money in this type do not depend on the order of the rows.
EXACT_MONEY = "decimal(38,10)"


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``subset`` (all canonical columns when empty).

    Empty or blank strings are not null. NaN in a double column counts as missing.
    """
    cols = list(subset) if subset else [c for c in CANONICAL_COLUMNS if c in df.columns]
    cond = F.lit(True)
    dtypes = dict(df.dtypes)
    for c in cols:
        present = F.col(c).isNotNull()
        if dtypes.get(c) in ("double", "float"):
            present = present & ~F.isnan(F.col(c))
        cond = cond & present
    return df.where(cond)


def drop_cancelled(df: DataFrame, marker: str = "C", column: str = "invoice") -> DataFrame:
    """Drop lines whose invoice contains ``marker`` anywhere (case-sensitive); keep null ids."""
    return df.where(~F.coalesce(F.col(column).contains(marker), F.lit(False)))


def keep_positive(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Keep rows where ``column`` > 0."""
    return df.where(F.col(column) > 0)


def with_line_total(df: DataFrame, out: str = "total_price") -> DataFrame:
    """``total_price = quantity * price``."""
    return df.withColumn(out, F.col("quantity") * F.col("price"))


@dataclass(frozen=True)
class Fence:
    """Outlier fences of one column from its inter-quantile range."""

    column_name: str
    q_lo: float
    q_hi: float
    low_limit: float
    up_limit: float


def outlier_bounds(df: DataFrame, columns: Sequence[str] = ("quantity", "price"),
                   lo: float = 0.01, hi: float = 0.99, k: float = 1.5) -> list[Fence]:
    """Fences ``q_lo − k·R`` and ``q_hi + k·R`` with ``R = q_hi − q_lo``.

    Quantiles interpolate linearly at (n − 1)·p. All columns are measured in one
    pass: the lines are stacked into (column, value) pairs and the distinct values
    counted per column, so the work after the scan is proportional to the number
    of distinct values, not of lines.
    """
    qs = quantiles(stack_columns(df, columns), "value", [lo, hi], by=["column_name"])
    fences = []
    for c in columns:
        q = qs.get((c,))
        if q is None:
            fences.append(Fence(c, None, None, None, None))
            continue
        q_lo, q_hi = q[lo], q[hi]
        spread = q_hi - q_lo
        fences.append(Fence(c, q_lo, q_hi, q_lo - k * spread, q_hi + k * spread))
    return fences


def fences_frame(spark, fences: Sequence[Fence]) -> DataFrame:
    """The fences as a small table."""
    return spark.createDataFrame(
        [(f.column_name, f.q_lo, f.q_hi, f.low_limit, f.up_limit) for f in fences],
        "column_name string, q_lo double, q_hi double, low_limit double, up_limit double")


def cap_outliers(df: DataFrame, fences: Sequence[Fence], lower: bool = False) -> DataFrame:
    """Clip each fenced column to its upper fence (and lower fence with ``lower``).

    Nulls stay null. The fences are literals, so this is a map-only projection.
    """
    out = df
    for f in fences:
        if f.up_limit is None:
            continue
        c = F.col(f.column_name)
        capped = F.when(c > F.lit(f.up_limit), F.lit(f.up_limit)).otherwise(c)
        if lower:
            capped = F.when(c < F.lit(f.low_limit), F.lit(f.low_limit)).otherwise(capped)
        out = out.withColumn(f.column_name, capped)
    return out


def filter_lines(lines: DataFrame, subset: Sequence[str] | None = None,
                 positive_quantity: bool = True) -> DataFrame:
    """Null drop, cancellation drop and (optionally) the positive-quantity filter."""
    out = drop_cancelled(drop_nulls(lines, subset))
    return keep_positive(out) if positive_quantity else out


def prepare_transactions(lines: DataFrame, subset: Sequence[str] | None = None,
                         positive_quantity: bool = True, cap: bool = True,
                         cap_columns: Sequence[str] = ("quantity", "price"),
                         fences: Sequence[Fence] | None = None) -> DataFrame:
    """Standard cleaning: drop incomplete, cancelled and non-positive lines, cap
    quantity and price at their upper fences, and add ``total_price``.

    Fences are measured on the filtered lines of the whole input, so any later
    country filter must come after this call.
    """
    kept = filter_lines(lines, subset, positive_quantity)
    if cap:
        if fences is None:
            fences = outlier_bounds(kept, cap_columns)
        kept = cap_outliers(kept, fences)
    return with_line_total(kept)
