"""Streamed jobs survive a restart without loss or double counting; the legacy
source quarantines what it cannot parse; plans stay in the JVM."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clientele.operators.cleaning import filter_lines, with_line_total
from clientele.plans import cohorts, lines as line_jobs, rfm
from clientele.sources.legacy import conform_legacy
from clientele.sources.tables import read_sheet_lines
from clientele.streaming import incremental
from support import rows_of_spark, sf_dir


def _split_into_files(spark, folder, n_parts):
    """Write the sheet's lines as several shuffled files, so the stream sees many
    batches in an order unrelated to time."""
    raw = spark.read.parquet(os.path.join(folder, "invoice_lines.parquet"))
    pdf = raw.toPandas().sample(frac=1.0, random_state=4)
    parts = [pdf.iloc[i::n_parts] for i in range(n_parts)]
    out = tempfile.mkdtemp(prefix="stream-src-")
    return out, parts


def _write_part(out, i, part):
    pq.write_table(pa.Table.from_pandas(part, preserve_index=False),
                   os.path.join(out, f"invoice_lines_{i:03d}.parquet"),
                   coerce_timestamps="us", allow_truncated_timestamps=True)


def _sorted(df):
    return sorted(rows_of_spark(df), key=lambda r: tuple(str(x) for x in r))


@pytest.fixture(scope="module")
def source(spark):
    out, parts = _split_into_files(spark, sf_dir("sf0.01"), 6)
    return out, parts


def test_stream_restart_matches_batch(spark, source):
    out, parts = source
    state_days = tempfile.mkdtemp(prefix="st-days-")
    state_cust = tempfile.mkdtemp(prefix="st-cust-")
    state_coh = tempfile.mkdtemp(prefix="st-coh-")
    glob = os.path.join(out, "invoice_lines_*.parquet")
    for i, part in enumerate(parts[:3]):
        _write_part(out, i, part)
    incremental.stream_daily_sales(spark, glob, state_days)
    incremental.stream_customer_upsert(spark, glob, state_cust)
    incremental.stream_cohort_activity(spark, glob, state_coh)
    # a second run after a stop: only the new files are read
    for i, part in enumerate(parts[3:], start=3):
        _write_part(out, i, part)
    days = incremental.stream_daily_sales(spark, glob, state_days)
    customers = incremental.stream_customer_upsert(spark, glob, state_cust)
    cohort_cells = incremental.stream_cohort_activity(spark, glob, state_coh)

    batch = read_sheet_lines(spark, sf_dir("sf0.01"))
    kept = with_line_total(filter_lines(batch))
    from clientele.operators.sales import daily_sales
    assert _sorted(days) == _sorted(daily_sales(kept))
    want_cust = kept.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice").alias("n_invoices"), F.count(F.lit(1)).alias("n_lines"),
        F.sum("total_price").alias("revenue"))
    assert _sorted(customers.select(*want_cust.columns)) == _sorted(want_cust)
    assert _sorted(cohort_cells) == _sorted(cohorts.retention(batch))


def test_replayed_batch_is_idempotent(spark, source):
    out, parts = source
    state = tempfile.mkdtemp(prefix="st-replay-")
    lines = spark.createDataFrame(parts[0]).select(*read_sheet_lines(
        spark, sf_dir("sf0.01")).columns, "sheet").where(F.col("sheet") == "2010-2011").drop("sheet")
    kept = with_line_total(filter_lines(lines))
    batch = (kept.withColumn("_new_pair", F.lit(False))
             .unionByName(kept.dropDuplicates(["customer_id", "invoice"])
                          .withColumn("_new_pair", F.lit(True))))
    handle = incremental.customer_upsert_handler(spark, state)
    handle(batch, 0)
    first = _sorted(incremental._latest_version(spark, f"{state}/customers", 1 << 62,
                                                incremental.CUSTOMER_COLUMNS))
    handle(batch, 0)  # the same batch delivered again after a failure
    again = _sorted(incremental._latest_version(spark, f"{state}/customers", 1 << 62,
                                                incremental.CUSTOMER_COLUMNS))
    assert first == again


def test_legacy_rows_that_do_not_parse_are_quarantined(spark):
    # Made-up legacy rows for the test: one bad date text and one bad customer id.
    rows = [("536365", "85123A", "LANTERN", 6, "12/1/2010 8:26", 2.55, "17850", "United Kingdom"),
            ("536366", "22633", "WARMER", 6, "2010-12-01 08:28", 1.85, "17850", "United Kingdom"),
            ("536367", "84879", "BIRD", 32, "12/1/2010 8:34", 1.69, "13O47", "United Kingdom"),
            ("536368", "22960", "JAM", 6, "12/1/2010 8:34", 4.25, None, "United Kingdom")]
    legacy = spark.createDataFrame(rows, "invoiceno string, stockcode string, description string, "
                                         "quantity bigint, invoicedate string, unitprice double, "
                                         "customerid string, country string")
    good, bad = conform_legacy(legacy)
    got = {r["invoice"]: (r["invoice_date"], r["customer_id"]) for r in good.collect()}
    assert got == {"536365": (dt.datetime(2010, 12, 1, 8, 26), 17850),
                   "536368": (dt.datetime(2010, 12, 1, 8, 34), None)}
    assert sorted(r["invoiceno"] for r in bad.collect()) == ["536366", "536367"]
    assert bad.columns == legacy.columns


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udfs_and_prune_columns(spark):
    data = sf_dir("sf0.01")
    lines = line_jobs.prepared_lines(spark, data)
    plan = _plan(rfm.rfm_segment_profile(rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(lines)))))
    assert "Python" not in plan
    scan = _plan(read_sheet_lines(spark, data).select("invoice"))
    assert "PushedFilters: [IsNotNull(sheet), EqualTo(sheet,2010-2011)]" in scan
    assert "ReadSchema: struct<invoice:string,sheet:string>" in scan  # 2 of 9 columns


def test_legacy_dates_do_not_depend_on_the_session_time_zone(spark):
    # Made-up legacy row for the test: a wall-clock time inside a daylight-saving gap.
    legacy = spark.createDataFrame(
        [("1", "A", "x", 1, "3/27/2011 1:30", 1.0, "5", "United Kingdom")],
        "invoiceno string, stockcode string, description string, quantity bigint, "
        "invoicedate string, unitprice double, customerid string, country string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        got = conform_legacy(legacy)[0].collect()[0]["invoice_date"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2011, 3, 27, 1, 30)


def test_cohort_stream_accepts_a_first_file_of_the_other_sheet(spark):
    raw = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "invoice_lines.parquet")).toPandas()
    out = tempfile.mkdtemp(prefix="stream-src-")
    _write_part(out, 0, raw[raw["sheet"] == "2009-2010"])
    source, state = f"{out}/invoice_lines*.parquet", tempfile.mkdtemp(prefix="stream-state-")
    assert incremental.stream_cohort_activity(spark, source, state).count() == 0
    _write_part(out, 1, raw[raw["sheet"] == "2010-2011"])
    assert incremental.stream_cohort_activity(spark, source, state).count() > 0


def test_unreadable_state_is_an_error_not_an_empty_table(spark, tmp_path):
    assert incremental._read_state(spark, str(tmp_path / "missing")) is None
    # A file that is deliberately no Parquet.
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        incremental._read_state(spark, str(tmp_path / "broken"))


def test_registered_streams_resume(spark, monkeypatch):
    first = _sorted(incremental.stream_daily_sales_job(spark, sf_dir("sf0.001")))
    # A second run finds no new file, so no batch may be handled.
    monkeypatch.setattr(incremental, "_write_batch", lambda *a, **k: pytest.fail("a file was read again"))
    assert _sorted(incremental.stream_daily_sales_job(spark, sf_dir("sf0.001"))) == first


def test_a_backlog_of_files_is_one_batch(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "invoice_lines.parquet")).toPandas()
    for i in range(5):
        _write_part(str(tmp_path), i, raw.iloc[i::5])
    source = f"{tmp_path}/invoice_lines*.parquet"
    for name, run in (("days", incremental.stream_daily_sales), ("customers", incremental.stream_customer_upsert),
                      ("months", incremental.stream_cohort_activity)):
        assert run(spark, source, str(tmp_path / "state" / name)).count() > 0
        assert os.listdir(tmp_path / "state" / name / name).count("batch_id=0") == 1
        assert not os.path.exists(tmp_path / "state" / name / name / "batch_id=1")


def test_repeated_pairs_are_dropped_before_the_shuffle(spark, monkeypatch):
    rows = [(i % 7, None if i % 5 == 0 else f"p{i % 5}") for i in range(1000)]
    pairs = spark.createDataFrame(rows, "day int, stock_code string").coalesce(1)
    assert sorted(map(str, incremental.without_repeats_in_task(pairs).collect())) == sorted(map(str, pairs.distinct().collect()))
    # Holding fewer rows than there are different ones repeats some, but loses none.
    monkeypatch.setattr(incremental, "ROWS_HELD", 10)
    kept = incremental.without_repeats_in_task(pairs.repartition(1))
    assert set(map(tuple, kept.collect())) == set(rows)
