"""Loading and cleaning invoice lines, and the line-level reports built on them.

Functions named ``*_job`` read the tables of a data folder (one Parquet file per
table) and return the result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import cleaning, profiling, sales
from clientele.session import output_dir
from clientele.sources.export import export_table
from clientele.sources.legacy import conform_legacy
from clientele.sources.tables import (CANONICAL_COLUMNS, canonical, read_sheet_lines, read_table,
                                      write_lines_by_sheet)

DEFAULT_SHEET = "2010-2011"
#: Copies of one line that a task writes at a time.
COPIES_A_TASK = 10_000


def prepared_lines(spark: SparkSession, data_dir: str, sheet: str | None = DEFAULT_SHEET,
                   subset: Sequence[str] | None = None, cap: bool = True) -> DataFrame:
    """The prepared lines of one sheet: complete, not cancelled, positive quantity,
    quantity and price capped at their upper fences, with ``total_price``."""
    return cleaning.prepare_transactions(read_sheet_lines(spark, data_dir, sheet),
                                         subset=subset, cap=cap)


def prepared_lines_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Standard cleaning of one sheet (see :func:`prepared_lines`)."""
    return prepared_lines(spark, data_dir, sheet)


def load_sheet_lines_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                         table_path: str | None = None) -> DataFrame:
    """Store all invoice lines as a table partitioned by sheet, then load one sheet.

    The read filters on the partition column, so only that sheet's files are opened.
    """
    path = table_path or output_dir(spark, "lines_by_sheet")
    raw = read_table(spark, data_dir, "invoice_lines")
    write_lines_by_sheet(raw.select(*CANONICAL_COLUMNS, "sheet"), path)
    stored = spark.read.parquet(path)
    return canonical(stored.where(F.col("sheet") == F.lit(sheet)))


def drop_null_lines_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                        subset: Sequence[str] | None = None) -> DataFrame:
    """Lines of one sheet with no null in ``subset`` (all canonical columns when empty)."""
    return cleaning.drop_nulls(read_sheet_lines(spark, data_dir, sheet), subset)


def drop_cancelled_lines_job(spark: SparkSession, data_dir: str,
                             sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Lines of one sheet whose invoice has no upper-case 'C'."""
    return cleaning.drop_cancelled(read_sheet_lines(spark, data_dir, sheet))


def outlier_fences_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                       lo: float = 0.01, hi: float = 0.99, k: float = 1.5) -> DataFrame:
    """Fences of quantity and price over the filtered (uncapped) lines."""
    kept = cleaning.filter_lines(read_sheet_lines(spark, data_dir, sheet))
    return cleaning.fences_frame(spark, cleaning.outlier_bounds(kept, lo=lo, hi=hi, k=k))


def approx_outlier_fences_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                              lo: float = 0.01, hi: float = 0.99, k: float = 1.5,
                              accuracy: int = 10000) -> DataFrame:
    """Fences from approximate quantiles (rank error below n / accuracy), in one
    sketch-merging aggregate; for line tables too large for exact order statistics."""
    kept = cleaning.filter_lines(read_sheet_lines(spark, data_dir, sheet))
    stacked = profiling.stack_columns(kept, ["quantity", "price"])
    q = profiling.approx_quantiles(stacked, "value", [lo, hi], by=["column_name"],
                                   accuracy=accuracy)
    q_lo, q_hi = F.col("_q")[0], F.col("_q")[1]
    return q.select("column_name", F.col("n_rows").cast("bigint"), q_lo.alias("q_lo"),
                    q_hi.alias("q_hi"), (q_lo - F.lit(k) * (q_hi - q_lo)).alias("low_limit"),
                    (q_hi + F.lit(k) * (q_hi - q_lo)).alias("up_limit"))


def repeated_line_groups_job(spark: SparkSession, data_dir: str,
                             sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Lines grouped by (invoice, product, line total) over complete lines."""
    return sales.line_groups(cleaning.drop_nulls(read_sheet_lines(spark, data_dir, sheet)))


def sheet_overlap_lines_job(spark: SparkSession, data_dir: str, first: str = "2009-2010",
                            second: str = "2010-2011") -> DataFrame:
    """Distinct canonical rows present in both sheets, with their count in each.

    Grouping treats nulls as equal keys, which is the matching rule wanted here.
    """
    raw = read_table(spark, data_dir, "invoice_lines").where(F.col("sheet").isin(first, second))
    typed = raw.select(*[F.col(f).cast(t).alias(f) for f, t in canonical(raw).dtypes], "sheet")
    return (typed.groupBy(*CANONICAL_COLUMNS).agg(
        F.count_if(F.col("sheet") == first).alias("n_first"),
        F.count_if(F.col("sheet") == second).alias("n_second"))
        .where((F.col("n_first") > 0) & (F.col("n_second") > 0)))


def combine_sheets(lines: DataFrame, sheet: str = "sheet") -> DataFrame:
    """One history from overlapping exports: each line as often as the export with most copies has it.

    Lines are copies of each other when all canonical columns are equal, nulls counting as equal.
    Repeats within one sheet stay, and a line that several sheets hold is not counted again for
    each. Every sheet has its own count beside the others', so copies are added up before the
    one shuffle. Lines with very many copies are written out by several tasks.
    """
    names = [row[0] for row in lines.select(sheet).distinct().collect()]
    if not names:
        return canonical(lines)
    per_sheet = F.array(*[F.count_if(F.col(sheet).eqNullSafe(F.lit(name))) for name in names])
    typed = lines.select(*[F.col(c).cast(t).alias(c) for c, t in canonical(lines).dtypes], sheet)
    counted = typed.groupBy(*CANONICAL_COLUMNS).agg(F.array_max(per_sheet).alias("copies"))
    few = F.col("copies") <= COPIES_A_TASK
    pieces = counted.where(~few).withColumn("start", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("copies") - 1, F.lit(COPIES_A_TASK).cast("bigint"))))
    pieces = pieces.repartition(*CANONICAL_COLUMNS, "start").withColumn(
        "copies", F.least(F.col("copies") - F.col("start"), F.lit(COPIES_A_TASK))).drop("start")
    return counted.where(few).unionByName(pieces).select(
        *CANONICAL_COLUMNS, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).drop("col")


def combined_line_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lines of all yearly sheets as one history, written as a table and read back."""
    path = out_dir or output_dir(spark, "combined_lines")
    export_table(combine_sheets(read_table(spark, data_dir, "invoice_lines")), path)
    return spark.read.parquet(path)


def conform_legacy_lines_job(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Legacy lines in the canonical schema; rows that do not parse are quarantined.

    Both outputs are written under ``out_dir`` (``lines`` and ``quarantine``); the
    conformed lines are returned.
    """
    base = out_dir or output_dir(spark, "legacy")
    conformed, quarantine = conform_legacy(read_table(spark, data_dir, "legacy_lines"))
    export_table(conformed, f"{base}/lines")
    export_table(quarantine, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/lines")


def product_names_job(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """The first known description of each stock code (no other cleaning)."""
    return sales.first_descriptions(read_sheet_lines(spark, data_dir, sheet))


def country_line_counts_job(spark: SparkSession, data_dir: str,
                            sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Frequency of countries over raw lines, ranked most frequent first.

    The ranking window runs over the per-country table, whose size is the number
    of countries, not of lines.
    """
    from pyspark.sql import Window
    counts = profiling.value_counts(read_sheet_lines(spark, data_dir, sheet), "country", "n_lines")
    w = Window.orderBy(F.col("n_lines").desc(), F.col("country").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def profile_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of all invoice lines (both sheets)."""
    raw = read_table(spark, data_dir, "invoice_lines")
    return profiling.profile(raw, numeric=["quantity", "price", "customer_id"])
