"""Customer outlook and forecast back-test: published values, and what later lines may not change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clientele.plans import outlook
from clientele.plans.lifetime import PUBLISHED_BG, PUBLISHED_GG, GammaGammaParams, spend_objective
from clientele.plans.lines import prepared_lines
from support import sf_dir

CUTOFF = dt.date(2011, 9, 1)


def test_published_parameters_give_the_worked_values(spark):
    summary = spark.createDataFrame(
        [(1, 0, 0.0, 38.86, 1, 10.0), (2, 2, 30.43, 38.86, 3, 0.0), (3, 2, 30.43, 38.86, 3, 20.0)],
        "customer_id bigint, x bigint, t_x double, T double, n bigint, m double")
    once, unpaid, thrice = outlook.value_outlook(summary, PUBLISHED_BG, PUBLISHED_GG).orderBy("customer_id").collect()
    assert once.p_alive == 1.0 and once.exp_4w == pytest.approx(0.022153, abs=1e-6)
    assert thrice.exp_4w == pytest.approx(0.147334, abs=1e-6)
    assert thrice.day_value == pytest.approx(6.25 * (15.44 + 60) / (6.25 * 3 + 2.74))
    assert unpaid.day_value is None and unpaid.clv_6m is None and unpaid.exp_4w == thrice.exp_4w
    # A month is 4.345 weeks; six of them bring less than their undiscounted purchases.
    assert 0 < thrice.clv_6m < thrice.day_value * thrice.exp_12w * 6 * 4.345 / 12


def test_outlook_covers_every_customer(spark):
    rows = outlook.customer_value_outlook_job(spark, sf_dir()).collect()
    assert len(rows) == prepared_lines(spark, sf_dir()).select("customer_id").distinct().count()
    assert any(r.x == 0 for r in rows)
    for r in rows:
        assert 0 < r.p_alive <= 1 and (r.x > 0 or r.p_alive == 1) and 0 <= r.exp_4w <= r.exp_12w
        assert (r.day_value is None) == (r.m <= 0)


def test_spend_fit_is_at_its_minimum(spark):
    data = outlook.purchase_day_values(prepared_lines(spark, sf_dir())).where("m > 0").select(
        F.col("n").alias("x"), "m").persist()
    fit = outlook.fit_gamma_gamma(data)

    def objective(params):
        return spend_objective(data, params.v, 0.01)(params.p, params.q, params.v)

    least = objective(fit)
    for name in ("p", "q", "v"):
        for factor in (0.98, 1.02):
            moved = {k: getattr(fit, k) for k in ("p", "q", "v")}
            assert objective(GammaGammaParams(**(moved | {name: moved[name] * factor}))) > least


def test_later_lines_change_only_the_horizon(spark):
    lines = prepared_lines(spark, sf_dir(), cap=False).persist()
    until = F.lit("2011-10-01").cast("timestamp_ntz")
    whole, short = (outlook.forecast_backtest(part, CUTOFF).orderBy("customer_id").collect()
                    for part in (lines, lines.union(lines).where(F.col("invoice_date") < until)))
    assert [r[:4] for r in whole] == [r[:4] for r in short]
    assert all(a.predicted > b.predicted and a.actual >= b.actual for a, b in zip(whole, short))
    counted = lines.where(F.col("invoice_date") >= F.lit("2011-09-01").cast("timestamp_ntz")).groupBy(
        "customer_id").agg(F.count_distinct(F.to_date("invoice_date"))).collect()
    counted = {r[0]: r[1] for r in counted}
    assert all(r.actual == counted.get(r.customer_id, 0) for r in whole)


def test_nothing_after_the_cutoff_is_nothing_to_predict(spark):
    early = prepared_lines(spark, sf_dir(), cap=False).where(F.col("invoice_date") < F.lit("2011-09-01").cast("timestamp_ntz"))
    rows = outlook.forecast_backtest(early, CUTOFF).collect()
    assert rows and all(r.predicted == 0 and r.actual == 0 for r in rows)


def test_totals_are_reported(spark, tmp_path):
    out = str(tmp_path / "totals")
    rows = outlook.forecast_backtest_job(spark, sf_dir(), out_dir=out).collect()
    total = spark.read.option("header", True).csv(out).first()
    assert float(total.predicted) == pytest.approx(sum(r.predicted for r in rows))
    assert int(total.actual) == sum(r.actual for r in rows)
