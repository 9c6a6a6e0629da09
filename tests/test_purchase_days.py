"""Fits of the purchase model that no search bound decides, and outputs built on them."""

from __future__ import annotations

import math

import pytest

from clientele.operators import fitting
from clientele.plans import cltv, lifetime
from support import sf_dir


@pytest.mark.parametrize("job", [lifetime.fit_repeat_purchases_job, lifetime.fit_bgnbd_job])
def test_fit_does_not_depend_on_the_search_bound(spark, monkeypatch, job):
    found = []
    for bound in (10.0, 40.0):
        monkeypatch.setattr(fitting, "LOG_BOUND", bound)
        found.append(job(spark, sf_dir()).first())
    assert found[0]["objective"] == pytest.approx(found[1]["objective"], rel=1e-6)
    assert all(abs(math.log(found[0][k])) < 9 for k in ("r", "alpha", "a", "b"))


def test_repeat_days_count_dates_not_invoices(spark):
    # Lines made up for this test.
    lines = spark.createDataFrame(
        [(1, "2011-01-01 10:00:00"), (1, "2011-01-01 12:00:00"), (1, "2011-01-15 09:00:00"),
         (2, "2011-01-08 23:00:00"), (None, "2011-02-01 00:00:00")], "customer_id bigint, at string").selectExpr(
        "customer_id", "cast(at AS timestamp_ntz) AS invoice_date")
    got = {r["customer_id"]: (r["x"], r["t_x"], r["T"]) for r in lifetime.repeat_day_summary(lines).collect()}
    assert got == {1: (1, 2.0, 16 / 7), 2: (0, 0.0, 9 / 7)}


def test_value_grows_with_the_horizon(spark):
    rows = lifetime.predicted_clv_horizons_job(spark, sf_dir()).collect()
    assert rows and all(0 <= r["clv_1m"] <= r["clv_6m"] <= r["clv_12m"] for r in rows)


def test_fixed_value_tiers(spark, tmp_path):
    out = str(tmp_path / "counts")
    rows = cltv.historical_cltv_fixed_tiers_job(spark, sf_dir(), out_dir=out).collect()
    for r in rows:
        v = r["scaled_cltv"]
        assert r["tier"] == (None if v is None else "C" if v <= 1.0009 else "B" if v <= 1.05 else "A")
    counts = {r["tier"]: int(r["n_customers"]) for r in spark.read.csv(out, header=True).collect()}
    assert sum(counts.values()) == len(rows)
