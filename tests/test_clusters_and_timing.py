"""Customer clusters against a plain version, and small cases of purchase timing and similar products."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clientele.plans import clusters, similarity, timing
from clientele.plans.rfm import rfm_metrics_job
from clientele.sources.tables import LINE_SCHEMA
from support import sf_dir

METRICS = "customer_id bigint, recency bigint, frequency bigint, monetary double"


def plain_clusters(rows, k):
    """Cluster numbers by the same rule, one customer at a time."""
    columns = []
    for i in (1, 2, 3):
        logs = [math.log(r[i]) for r in rows]
        mean = sum(logs) / len(logs)
        spread = math.sqrt(sum((x - mean) ** 2 for x in logs) / len(logs))
        columns.append([(x - mean) / spread if len(set(logs)) > 1 else 0.0 for x in logs])
    points = list(zip(*columns))
    order = sorted(range(len(rows)), key=lambda i: (rows[i][3], rows[i][0]))
    centres = [points[order[(len(rows) - 1) * (2 * j - 1) // (2 * k)]] for j in range(1, k + 1)]
    of = None
    while True:
        new = [min(range(k), key=lambda j: sum((a - b) ** 2 for a, b in zip(p, centres[j]))) for p in points]
        if new == of:
            return {r[0]: j + 1 for r, j in zip(rows, of)}
        of = new
        for j in range(k):
            own = [p for p, c in zip(points, of) if c == j]
            if own:
                centres[j] = tuple(sum(x) / len(own) for x in zip(*own))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_a_plain_version(spark, folder):
    metrics = rfm_metrics_job(spark, sf_dir(folder))
    got = clusters.customer_clusters(metrics).collect()
    rows = [tuple(r) for r in metrics.collect()]
    assert sorted(tuple(r)[:4] for r in got) == sorted(rows)
    assert {r.customer_id: r.cluster for r in got} == plain_clusters(sorted(rows), 4)


def test_clusters_of_few_equal_and_no_customers(spark):
    draw = random.Random(8)
    rows = [(i, 5, draw.randrange(1, 4), float(draw.randrange(1, 9))) for i in range(30)]
    for case in (rows, rows[:2], [(i, 5, 1, 2.0) for i in range(6)]):
        got = clusters.customer_clusters(spark.createDataFrame(case, METRICS), 3)
        assert {r.customer_id: r.cluster for r in got.collect()} == plain_clusters(case, 3)
    none = clusters.customer_clusters(spark.createDataFrame([], METRICS))
    assert none.columns[-1] == "cluster" and none.collect() == []


def lines(spark, rows):
    """Lines from (customer, code, day of 2011, invoice)."""
    return spark.createDataFrame([
        (invoice, code, "MUG", 1.0, dt.datetime(2011, 1, 1, 9) + dt.timedelta(days=day), 2.5, customer, "France")
        for customer, code, day, invoice in rows], LINE_SCHEMA)


def test_months_without_customers_are_listed(spark):
    flow = timing.customer_base_flow(lines(spark, [(1, "1", 0, "a"), (2, "1", 3, "b"), (1, "1", 35, "c"), (2, "1", 125, "d")]))
    assert [tuple(r)[1:] for r in flow.orderBy("month_start").collect()] == [
        (2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (0, 0, 0, 0, 1), (0, 0, 0, 0, 0), (1, 0, 0, 1, 0)]
    assert timing.customer_base_flow(lines(spark, [])).collect() == []


def test_reminder_uses_days_not_invoices(spark):
    rows = [(1, "1", d, i) for d, i in [(0, "a"), (0, "b"), (10, "c"), (13, "d"), (13, "d")]]
    rows += [(2, "1", 19, "e"), (2, "1", 18, "f"), (1, "POSTAGE", 90, "g")]
    (r,) = timing.reorder_reminders(lines(spark, rows)).collect()
    assert (r.n_days, r.gap_median, r.days_since, r.is_due) == (3, 6.5, 6, False)
    assert timing.reorder_reminders(lines(spark, [])).collect() == []


def test_products_started_on_one_day_do_not_follow(spark):
    rows = [(1, "1", 0, "a"), (1, "2", 0, "b"), (1, "3", 4, "c"), (1, "1", 9, "d"), (2, "3", 0, "e"), (2, "1", 7, "f")]
    got = {tuple(r)[:3]: r.days_median for r in timing.follow_up_products(lines(spark, rows)).collect()}
    assert got == {("1", "3", 1): 4.0, ("2", "3", 1): 4.0, ("3", "1", 1): 7.0}
    assert timing.follow_up_products(lines(spark, [])).collect() == []


def test_fractions_are_ordered_exactly(spark):
    big = 3_000_000_000
    pairs = [(big * (big - 1), big), (big * (big - 1) + 1, big), (1, 3), (333333333, 999999999), (333333333, big)]
    keyed = spark.createDataFrame(pairs, "a bigint, b bigint").select(
        "a", "b", similarity.exact_ratio(F.col("a"), F.col("b")).alias("key")).collect()
    for x in keyed:
        for y in keyed:
            assert (x.key < y.key) == (Fraction(x.a, x.b) < Fraction(y.a, y.b))


def test_follow_up_pairs_are_spread_by_their_number(spark, monkeypatch):
    day = "2011-01-{:02d} 10:00"
    rows = [(customer, f"{code}", day.format(code)) for customer in (1, 2) for code in range(1, 21)]
    bought = spark.createDataFrame(rows, "customer_id long, stock_code string, day string").select(
        "customer_id", "stock_code", F.to_timestamp_ntz("day", F.lit("yyyy-MM-dd HH:mm")).alias("invoice_date"))
    monkeypatch.setattr(timing, "PAIRS_A_TASK", 4)
    got = timing.follow_up_products(bought)
    assert "REPARTITION_BY_NUM" in (plan := got._jdf.queryExecution().toString()) and ", 100)" in plan
    assert got.count() == 190 and {r.n_customers for r in got.collect()} == {2}
