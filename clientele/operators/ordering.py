"""Exact global order on Spark without funnelling rows through one task.

A window with no partition key (``row_number().over(Window.orderBy(...))``)
moves every row into a single task. The operators here instead cut the sort
key into contiguous blocks, as a sample sort does:

1. Sample the key, pick block boundaries on the driver (a few tuples for each
   block), and turn them into a literal binary-search expression, so a row's
   block is a pure function of the row: stable under task retries and lost
   executors, with no checkpoint needed.
2. Total each block (one small aggregate), prefix-sum those totals within each
   group (a window over at most ``blocks + groups`` rows) and join the offsets
   back.
3. Finish with a window partitioned by block, so every task sorts only its own
   block (about ``rows_per_block`` rows).

Boundaries are taken on the full key, including its tiebreak columns, so a
value shared by a third of all rows is still spread over many blocks.

On top of that sit ranks, weighted running totals, order statistics and
interpolated quantiles. Quantiles first collapse repeated values with a
grouped count, so a column with few distinct values costs almost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 250_000
OVERSAMPLE = 32
SAMPLE_SEED = 20111209

OrderSpec = Sequence[str | tuple[str, bool]]


def _norm_order(order: OrderSpec) -> list[tuple[str, bool]]:
    out = []
    for item in order:
        if isinstance(item, str):
            out.append((item, True))
        else:
            out.append((item[0], bool(item[1])))
    return out


def _key_fields(by: Sequence[str], order: list[tuple[str, bool]]) -> list[Column]:
    """Key columns in ascending lexicographic order (descending numbers negated)."""
    fields = [F.col(c) for c in by]
    for name, asc in order:
        fields.append(F.col(name) if asc else -F.col(name))
    return fields


def _block_of(key: Column, bounds: list[Column]) -> Column:
    """Number of the sorted ``bounds`` that are <= ``key``: a binary search in one array literal."""
    known = F.array(*bounds)
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get(known, n + step - 1) <= key, n + step).otherwise(n))


def block_column(df: DataFrame, key_fields: list[Column], n_rows: int,
                 rows_per_block: int = ROWS_PER_BLOCK) -> Column | None:
    """A block id per row such that blocks are contiguous ranges of the key order;
    None when a single block holds everything."""
    n_blocks = max(1, math.ceil(n_rows / max(1, rows_per_block)))
    if n_blocks == 1:
        return None
    names = [f"k{i}" for i in range(len(key_fields))]
    keyed = df.select(*[c.alias(n) for c, n in zip(key_fields, names)])
    types = [f.dataType for f in keyed.schema.fields]
    fraction = min(1.0, OVERSAMPLE * n_blocks / max(1, n_rows))
    sample = keyed.sample(withReplacement=False, fraction=fraction, seed=SAMPLE_SEED).collect()
    tuples = sorted(tuple(r) for r in sample if all(v is not None for v in r))
    bounds: list[tuple] = []
    for i in range(1, n_blocks):
        if not tuples:
            break
        candidate = tuples[min(len(tuples) - 1, (i * len(tuples)) // n_blocks)]
        if not bounds or candidate > bounds[-1]:
            bounds.append(candidate)
    if not bounds:
        return None
    key = F.struct(*[c.alias(n) for c, n in zip(key_fields, names)])
    lits = [F.struct(*[F.lit(v).cast(t).alias(n) for v, t, n in zip(b, types, names)])
            for b in bounds]
    return _block_of(key, lits)


def with_positions(df: DataFrame, order: OrderSpec, by: Sequence[str] = (),
                   weight: str | None = None, out: str = "_pos", n_rows: int | None = None,
                   rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``out``: total weight of the rows before this one within its ``by`` group.

    With no ``weight`` each row weighs 1, so ``out + 1`` is the row number. Rows
    are ordered by ``order`` (names, or ``(name, ascending)`` pairs; descending
    needs a numeric column). Give a unique tiebreak in ``order`` for a strict
    order. Order columns must be non-null; a null group is a group of its own.
    """
    order_n = _norm_order(order)
    by = list(by)
    w = F.col(weight) if weight is not None else F.lit(1).cast("bigint")
    if n_rows is None:
        n_rows = df.count()
    block = block_column(df, _key_fields(by, order_n), n_rows, rows_per_block)
    blocked = df.withColumn("_blk", F.lit(0) if block is None else block)
    zero = F.lit(0).cast(df.select(F.sum(w)).schema[0].dataType)
    before = Window.unboundedPreceding, -1
    within = Window.partitionBy("_blk", *by).orderBy(
        *[F.col(n).asc() if a else F.col(n).desc() for n, a in order_n])
    local = (F.row_number().over(within) - 1).cast("bigint") if weight is None \
        else F.coalesce(F.sum(w).over(within.rowsBetween(*before)), zero)
    if block is None:
        # A single block has nothing before it.
        return blocked.withColumn(out, local).drop("_blk")
    earlier = Window.partitionBy(*by).orderBy("_blk").rowsBetween(*before)
    offsets = blocked.groupBy("_blk", *by).agg(F.sum(w).alias("_bw")).select(F.struct(
        "_blk", *by, F.coalesce(F.sum("_bw").over(earlier), zero).alias("_before")).alias("_offset"))
    same = F.col("_blk") == F.col("_offset._blk")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_offset.{c}"))
    return (blocked.join(offsets, same)
            .withColumn(out, F.col("_offset._before") + local).drop("_blk", "_offset"))


def rank_rows(df: DataFrame, order: OrderSpec, by: Sequence[str] = (), out: str = "rank",
              **kw) -> DataFrame:
    """Unique rank 1..n in ``order`` within each ``by`` group (``row_number`` semantics)."""
    return with_positions(df, order, by=by, out="_pos0", **kw) \
        .withColumn(out, (F.col("_pos0") + 1).cast("bigint")).drop("_pos0")


def _value_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_w")))


def stack_columns(df: DataFrame, columns: Sequence[str], name: str = "column_name",
                  value: str = "value") -> DataFrame:
    """Long form (column name, value as double) of several numeric columns, so one
    grouped pass can measure all of them."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
        for c in columns])).alias("_kv")).select(f"_kv.{name}", f"_kv.{value}")


def values_at_positions(df: DataFrame, value: str, positions_for, by: Sequence[str] = (),
                        **kw) -> dict:
    """Order statistics of ``value`` (nulls ignored), per ``by`` group.

    ``positions_for(n)`` gives the 0-based positions wanted in a group of ``n``
    values. Returns ``{group_tuple: (n, {position: value})}``; groups must be few
    (their positions are resolved on the driver), rows need not be. Repeated
    values are collapsed by a grouped count first, so the ordering work scales
    with the number of distinct values. Two jobs: group sizes, then the lookup.
    """
    by = list(by)
    counts = _value_counts(df, value, by).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        size_rows = counts.groupBy(*by).agg(F.sum("_w").alias("_n"),
                                            F.count(F.lit(1)).alias("_d")).collect()
        size_rows = [r for r in size_rows if r["_n"]]
        sizes = {tuple(r[c] for c in by): int(r["_n"]) for r in size_rows}
        if not sizes:
            return {}
        n_distinct = sum(int(r["_d"]) for r in size_rows)
        wanted = {g: sorted(set(positions_for(n))) for g, n in sizes.items()}
        positioned = with_positions(counts, [value], by=by, weight="_w", out="_p",
                                    n_rows=n_distinct, **kw)
        if by:
            spark = df.sparkSession
            target_rows = [(*g, [int(p) for p in ps]) for g, ps in wanted.items()]
            targets = spark.createDataFrame(
                target_rows, [*[f"_g{i}" for i in range(len(by))], "_t"])
            cond = [positioned[c].eqNullSafe(targets[f"_g{i}"]) for i, c in enumerate(by)]
            matched = positioned.join(targets, on=cond, how="inner")
        else:
            lits = F.array(*[F.lit(int(p)).cast("bigint") for p in wanted[()]])
            matched = positioned.withColumn("_t", lits)
        hit = F.filter(F.col("_t"), lambda t: (F.col("_p") <= t) & (t < F.col("_p") + F.col("_w")))
        rows = (matched.select(*[positioned[c] for c in by], positioned[value], "_p", "_w",
                               hit.alias("_hit"))
                .where(F.size("_hit") > 0).collect())
    finally:
        counts.unpersist()
    result = {g: (n, {}) for g, n in sizes.items()}
    for r in rows:
        g = tuple(r[c] for c in by)
        for p in r["_hit"]:
            result[g][1][int(p)] = r[value]
    return result


def quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
              **kw) -> dict:
    """Quantiles by linear interpolation at 0-based position (n - 1)·p (nulls ignored).

    The same definition as SQL ``percentile_cont``. Returns
    ``{group_tuple: {p: quantile}}``.
    """
    def plan(n):
        out = []
        for p in probs:
            h = (n - 1) * p
            lo = math.floor(h)
            out += [lo, min(lo + 1, n - 1)]
        return out

    stats = values_at_positions(df, value, plan, by=by, **kw)
    result = {}
    for g, (n, vals) in stats.items():
        qs = {}
        for p in probs:
            h = (n - 1) * p
            lo = math.floor(h)
            hi = min(lo + 1, n - 1)
            v_lo, v_hi = vals[lo], vals[hi]
            qs[p] = float(v_lo) + (h - lo) * (float(v_hi) - float(v_lo))
        result[g] = qs
    return result


def edge_positions(n: int, k: int) -> list[int]:
    """0-based positions floor((n - 1)·j / k), j = 1..k-1, in exact integer arithmetic."""
    return [((n - 1) * j) // k for j in range(1, k)]


def quantile_edges(df: DataFrame, value: str, k: int, by: Sequence[str] = (), **kw) -> dict:
    """Equal-frequency cut points: the order statistics at :func:`edge_positions`.

    Returns ``{group_tuple: [e_1, ..., e_(k-1)]}``.
    """
    return {g: e for g, (n, e) in quantile_edges_sized(df, value, k, by, **kw).items()}


def quantile_edges_sized(df: DataFrame, value: str, k: int, by: Sequence[str] = (),
                         **kw) -> dict:
    """As :func:`quantile_edges`, also giving each group's size: ``{g: (n, edges)}``."""
    stats = values_at_positions(df, value, lambda n: edge_positions(n, k), by=by, **kw)
    return {g: (n, [vals[p] for p in edge_positions(n, k)]) for g, (n, vals) in stats.items()}


def column_edges(df: DataFrame, columns: Sequence[str], k: int, **kw) -> tuple[int, dict]:
    """Equal-frequency cut points of several numeric columns in one pass.

    Returns ``(n, {column: edges})`` with ``n`` the row count of the first column's
    non-null values.
    """
    sized = quantile_edges_sized(stack_columns(df, columns), "value", k, by=["column_name"], **kw)
    edges = {c: sized[(c,)][1] if (c,) in sized else [] for c in columns}
    n = sized[(columns[0],)][0] if (columns[0],) in sized else 0
    return n, edges


def bin_by_edges(value: Column, edges: Sequence) -> Column:
    """1 + number of edges that ``value`` exceeds: right-closed bins, ties share a bin."""
    expr = F.lit(1)
    for e in edges:
        expr = expr + F.when(value > F.lit(e), 1).otherwise(0)
    return expr.cast("int")


def exact_min_count(min_support: float, n: int) -> int:
    """Smallest integer count c with c / n >= min_support, in exact arithmetic."""
    return math.ceil(Fraction(str(min_support)) * n)
