"""Incremental jobs over invoice lines arriving as a stream.

Each job is a Structured Streaming query whose micro-batches are handled with
``foreachBatch``. A batch writes its results under its own batch id (overwriting
only that batch's partition), so a batch replayed after a failure or restart
rewrites exactly what it wrote before: together with the stream checkpoint
(source offsets and state) nothing is lost or counted twice. Distinct counts
that span batches use Spark's stateful streaming de-duplication, which flags
the first occurrence of a key in the stream; lines are accepted however late
they arrive, because no state is ever finalised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.dates import month_start
from clientele.operators.cleaning import filter_lines, with_line_total
from clientele.plans.cohorts import retention_from_activity
from clientele.session import state_dir
from clientele.sources.tables import canonical

BATCH = "batch_id"


def read_lines_stream(spark: SparkSession, source: str, sheet: str | None = "2010-2011",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice-line files under ``source`` (a folder or glob) as a stream, one sheet.

    A micro-batch takes all files that have arrived since the last one. Every batch costs a
    round of state commits and a new version of the result, so a long backlog read in
    batches of ``max_files_per_trigger`` files takes time by its number of files.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    if sheet is not None and "sheet" in schema.fieldNames():
        stream = stream.where(F.col("sheet") == F.lit(sheet))
    return canonical(stream)


def kept_lines(lines: DataFrame) -> DataFrame:
    """Complete, not cancelled, positive-quantity lines with ``total_price`` (no cap)."""
    return with_line_total(filter_lines(lines))


def _write_batch(df: DataFrame, path: str, batch_id: int, extra: list[str] | None = None) -> None:
    """Replace this batch's partition of the state table at ``path``."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(extra or []), BATCH).parquet(path))


#: What Spark reports for a table that no batch has written a row to yet.
NO_TABLE_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _read_state(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The state table at ``path``, or None before its first row. Any other failure to
    read is raised: taking it for an empty table would lose all earlier batches."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NO_TABLE_YET:
            raise
        return None
    if before is not None:
        df = df.where(F.col(BATCH) < F.lit(before))
    return df


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None):
    """Start ``handle`` per micro-batch with a checkpoint; with ``available_now``
    process what is there and stop (blocking)."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Daily sales.
# ---------------------------------------------------------------------------

DAY_COLUMNS = ["sale_date", "n_invoices", "n_products", "units", "revenue"]


#: Rows that a task gathers before it drops the repeated ones among them.
ROWS_HELD = 1_000_000


def without_repeats_in_task(rows: DataFrame) -> DataFrame:
    """``rows`` with most repeats removed where they are read, so that fewer are shuffled.

    Streaming de-duplication, unlike an aggregate, combines nothing before its shuffle. A task
    holds about ``ROWS_HELD`` rows and as many different ones at most; a row may come out again later.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_rows = [], 0
        for batch in batches:
            held.append(batch)
            n_rows += batch.num_rows
            if n_rows >= ROWS_HELD:
                seen = distinct(held)
                if seen.num_rows * 2 > ROWS_HELD:
                    yield from seen.to_batches()
                    held, n_rows = [], 0
                else:
                    held, n_rows = seen.to_batches(), seen.num_rows
        if held:
            yield from distinct(held).to_batches()

    names = rows.columns

    def distinct(held: list[pa.RecordBatch]) -> pa.Table:
        # In order, neighbours are alike and compress well.
        return pa.Table.from_batches(held).group_by(names).aggregate([]).select(names).sort_by(
            [(name, "ascending") for name in names])

    return rows.mapInArrow(run, rows.schema)


def flag_new_day_pairs(kept: DataFrame) -> DataFrame:
    """Every line tagged ``_kind`` 'line', plus one row tagged 'invoice' for each
    (day, invoice) pair and one tagged 'product' for each (day, product) pair the
    stream has not seen before (stateful streaming de-duplication).

    Lines stay where they are; only the pairs themselves are shuffled to their state.
    """
    dated = kept.withColumn("sale_date", F.to_date("invoice_date"))
    rows = dated.select("sale_date", "quantity", "total_price", F.lit("line").alias("_kind"))
    for key, kind in (("invoice", "invoice"), ("stock_code", "product")):
        pairs = without_repeats_in_task(dated.select("sale_date", key)).dropDuplicates(["sale_date", key])
        rows = rows.unionByName(pairs.select("sale_date", F.lit(kind).alias("_kind")), allowMissingColumns=True)
    return rows


def daily_sales_handler(spark: SparkSession, state: str) -> Callable[[DataFrame, int], None]:
    """Batch handler: add the batch's per-day delta to the latest day table.

    New distinct invoices and products per day come flagged from the stream, so a
    batch never re-reads earlier batches. Version ``batch_id`` is built from the
    latest earlier version, so a replayed batch rebuilds the same version.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        line = F.col("_kind") == "line"
        delta = batch.groupBy("sale_date").agg(
            F.count_if(F.col("_kind") == "invoice").alias("_inv"),
            F.count_if(F.col("_kind") == "product").alias("_prod"),
            F.sum(F.when(line, F.col("quantity"))).alias("_units"),
            F.sum(F.when(line, F.col("total_price"))).alias("_rev"))
        old = _latest_version(spark, f"{state}/days", batch_id, DAY_COLUMNS)
        if old is None:
            current = delta.select("sale_date", F.col("_inv").alias("n_invoices"),
                                   F.col("_prod").alias("n_products"),
                                   F.col("_units").alias("units"), F.col("_rev").alias("revenue"))
        else:
            j = old.join(delta, "sale_date", "full_outer")

            def plus(a, b, zero):
                return F.coalesce(a, F.lit(zero)) + F.coalesce(b, F.lit(zero))

            current = j.select(
                "sale_date",
                plus(F.col("n_invoices"), F.col("_inv"), 0).cast("bigint").alias("n_invoices"),
                plus(F.col("n_products"), F.col("_prod"), 0).cast("bigint").alias("n_products"),
                plus(F.col("units"), F.col("_units"), 0.0).alias("units"),
                plus(F.col("revenue"), F.col("_rev"), 0.0).alias("revenue"))
        _write_batch(current.select(
            "sale_date", F.col("n_invoices").cast("bigint"), F.col("n_products").cast("bigint"),
            "units", "revenue"), f"{state}/days", batch_id)

    return handle


def stream_daily_sales(spark: SparkSession, source: str, state: str,
                       sheet: str | None = "2010-2011") -> DataFrame:
    """Run the daily-sales stream over what has arrived; return the day table."""
    kept = kept_lines(read_lines_stream(spark, source, sheet))
    run_stream(flag_new_day_pairs(kept), daily_sales_handler(spark, state),
               f"{state}/_checkpoint")
    current = _latest_version(spark, f"{state}/days", 1 << 62, DAY_COLUMNS)
    if current is None:
        return spark.createDataFrame([], "sale_date date, n_invoices bigint, n_products bigint, "
                                         "units double, revenue double")
    return current


# ---------------------------------------------------------------------------
# Customer table upsert.
# ---------------------------------------------------------------------------

CUSTOMER_COLUMNS = ["customer_id", "first_purchase", "last_purchase", "n_invoices", "n_lines",
                    "revenue"]


def _latest_version(spark: SparkSession, path: str, before: int,
                    columns: list[str]) -> DataFrame | None:
    """The newest version (largest batch id below ``before``) of a versioned table.
    Finding it reads only the partition listing."""
    target = _read_state(spark, path, before)
    if target is None:
        return None
    latest = target.agg(F.max(BATCH)).collect()[0][0]
    if latest is None:
        return None
    return target.where(F.col(BATCH) == F.lit(latest)).select(*columns)


def flag_new_pairs(kept: DataFrame) -> DataFrame:
    """Every line flagged ``_new_pair`` false, plus one extra row flagged true for each
    (customer, invoice) pair the stream has not seen before.

    The second branch is Spark's stateful streaming de-duplication: seen pairs live
    in the checkpointed state store, so checking a batch costs lookups for that
    batch's keys only, and keys are shuffled on both columns, so a hot customer is
    spread over many tasks.
    """
    lines = kept.withColumn("_new_pair", F.lit(False))
    firsts = kept.dropDuplicates(["customer_id", "invoice"]).withColumn("_new_pair", F.lit(True))
    return lines.unionByName(firsts)


def customer_upsert_handler(spark: SparkSession, state: str) -> Callable[[DataFrame, int], None]:
    """Batch handler: merge the batch into the customer table by customer_id.

    The batch carries its lines and its first-seen (customer, invoice) pairs (see
    :func:`flag_new_pairs`). Version ``batch_id`` of the table is built from the
    latest earlier version and this batch, so a replayed batch rebuilds the same
    version.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        line = ~F.col("_new_pair")
        delta = batch.groupBy("customer_id").agg(
            F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last"),
            F.count_if(F.col("_new_pair")).alias("_new_inv"), F.count_if(line).alias("_lines"),
            F.sum(F.when(line, F.col("total_price"))).alias("_rev"))
        old = _latest_version(spark, f"{state}/customers", batch_id, CUSTOMER_COLUMNS)
        if old is None:
            merged = delta.select(
                "customer_id", F.col("_first").alias("first_purchase"),
                F.col("_last").alias("last_purchase"),
                F.col("_new_inv").cast("bigint").alias("n_invoices"),
                F.col("_lines").cast("bigint").alias("n_lines"), F.col("_rev").alias("revenue"))
        else:
            j = old.join(delta, "customer_id", "full_outer")
            merged = j.select(
                "customer_id",
                F.least("first_purchase", "_first").alias("first_purchase"),
                F.greatest("last_purchase", "_last").alias("last_purchase"),
                (F.coalesce("n_invoices", F.lit(0)) + F.coalesce("_new_inv", F.lit(0)))
                .cast("bigint").alias("n_invoices"),
                (F.coalesce("n_lines", F.lit(0)) + F.coalesce("_lines", F.lit(0)))
                .cast("bigint").alias("n_lines"),
                (F.coalesce("revenue", F.lit(0.0)) + F.coalesce("_rev", F.lit(0.0))).alias("revenue"))
        _write_batch(merged, f"{state}/customers", batch_id)

    return handle


def stream_customer_upsert(spark: SparkSession, source: str, state: str,
                           sheet: str | None = "2010-2011") -> DataFrame:
    """Run the upsert stream over what has arrived; return the current customer table."""
    kept = kept_lines(read_lines_stream(spark, source, sheet)).where(
        F.col("customer_id").isNotNull()).select("customer_id", "invoice", "invoice_date", "total_price")
    run_stream(flag_new_pairs(kept), customer_upsert_handler(spark, state),
               f"{state}/_checkpoint")
    current = _latest_version(spark, f"{state}/customers", 1 << 62, CUSTOMER_COLUMNS)
    if current is None:
        return spark.createDataFrame([], "customer_id bigint, first_purchase timestamp_ntz, "
                                         "last_purchase timestamp_ntz, n_invoices bigint, "
                                         "n_lines bigint, revenue double")
    return current


# ---------------------------------------------------------------------------
# Cohort activity.
# ---------------------------------------------------------------------------

def first_customer_months(lines: DataFrame) -> DataFrame:
    """(customer, order month) pairs the stream has not seen before (stateful streaming
    de-duplication), so each pair is stored once however many lines repeat it."""
    return (lines.where(F.col("customer_id").isNotNull())
            .select("customer_id", month_start(F.col("invoice_date")).alias("order_month"))
            .dropDuplicates(["customer_id", "order_month"]))


def cohort_handler(spark: SparkSession, state: str) -> Callable[[DataFrame, int], None]:
    """Batch handler: store the batch's new (customer, month) pairs and refresh the
    retention table from all pairs, so an early late line can move a cohort."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select("customer_id", "order_month"), f"{state}/months", batch_id)
        cohort_table(spark, state).write.mode("overwrite").parquet(f"{state}/retention")

    return handle


def cohort_table(spark: SparkSession, state: str) -> DataFrame:
    """Retention from the stored (customer, month) pairs."""
    from clientele.functions.dates import month_offset
    stored = _read_state(spark, f"{state}/months")
    pairs = (spark.createDataFrame([], "customer_id bigint, order_month date") if stored is None
             else stored.select("customer_id", "order_month"))
    firsts = pairs.groupBy("customer_id").agg(F.min("order_month").alias("cohort"))
    activity = (pairs.join(firsts, "customer_id").groupBy("cohort", "order_month")
                .agg(F.count(F.lit(1)).alias("n_customers"))
                .withColumn("period_number", month_offset(F.col("cohort"), F.col("order_month"))))
    return retention_from_activity(activity)


def stream_cohort_activity(spark: SparkSession, source: str, state: str,
                           sheet: str | None = "2010-2011") -> DataFrame:
    """Run the cohort stream over what has arrived; return the retention table."""
    run_stream(first_customer_months(read_lines_stream(spark, source, sheet)),
               cohort_handler(spark, state), f"{state}/_checkpoint")
    return spark.read.parquet(f"{state}/retention")


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------

def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/invoice_lines*.parquet"


def stream_daily_sales_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Daily sales maintained over the streamed invoice lines. A later run with the same
    ``state`` folder (by default one per source) reads only new files."""
    return stream_daily_sales(spark, _source(data_dir), state or state_dir(spark, "days", data_dir))


def stream_customer_upsert_job(spark: SparkSession, data_dir: str,
                               state: str | None = None) -> DataFrame:
    """Per-customer activity upserted by customer id over the streamed lines."""
    return stream_customer_upsert(spark, _source(data_dir),
                                  state or state_dir(spark, "customers", data_dir))


def stream_cohort_activity_job(spark: SparkSession, data_dir: str,
                               state: str | None = None) -> DataFrame:
    """Cohort retention maintained over the streamed lines."""
    return stream_cohort_activity(spark, _source(data_dir),
                                  state or state_dir(spark, "cohorts", data_dir))
