"""Parquet table access and the canonical invoice-line schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight canonical columns of an invoice line, in order.
CANONICAL_COLUMNS = [
    "invoice", "stock_code", "description", "quantity",
    "invoice_date", "price", "customer_id", "country",
]

LINE_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def canonical(df: DataFrame) -> DataFrame:
    """Project onto the canonical eight columns with their canonical types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LINE_SCHEMA.fields])


def read_sheet_lines(spark: SparkSession, data_dir: str, sheet: str | None = "2010-2011",
                     table: str = "invoice_lines") -> DataFrame:
    """Raw invoice lines of one yearly sheet, unchanged, in the canonical schema.

    The sheet test is an equality on the ``sheet`` column, so it is pushed into the
    Parquet scan (and prunes partitions when the table is partitioned by sheet).
    ``sheet=None`` reads both sheets, which double-counts their overlap.
    """
    lines = read_table(spark, data_dir, table)
    if sheet is not None:
        lines = lines.where(F.col("sheet") == F.lit(sheet))
    return canonical(lines)


def write_lines_by_sheet(lines: DataFrame, path: str, mode: str = "overwrite",
                         max_records_per_file: int = 5_000_000) -> None:
    """Write lines (with a ``sheet`` column) as a Parquet table partitioned by sheet.

    Every task writes its own rows into the sheet folders, so the write stays as
    parallel as the input; a sheet is never funnelled into a single task.
    """
    (lines.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("sheet").parquet(path))


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet",
                      period: str | None = None, period_column: str = "sheet",
                      schema: T.StructType | str | None = None) -> DataFrame:
    """Transactions stored as Parquet or CSV (with a header), optionally one period.

    The period test is an equality on ``period_column``; on a table partitioned by
    that column it prunes whole folders.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
        if schema is None:
            reader = reader.option("inferSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if period is not None:
        df = df.where(F.col(period_column) == F.lit(period))
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A CSV file or folder with a header row; pass a schema to skip inference."""
    return read_transactions(spark, path, "csv", schema=schema)


def conform(df: DataFrame, column_map: dict[str, str],
            schema: T.StructType = LINE_SCHEMA) -> DataFrame:
    """Rename columns by ``column_map`` (source name -> canonical name) and cast them to
    ``schema``; canonical columns missing from the input come out as nulls. NaN in a
    double column becomes null, so later null tests see it."""
    renamed = df.select([F.col(src).alias(dst) for src, dst in column_map.items()
                         if src in df.columns])
    out = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in renamed.columns \
            else F.lit(None).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        out.append(c.alias(f.name))
    return renamed.select(out)
