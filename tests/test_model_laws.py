"""Laws that the fitted-model queries promise, checked on the regular tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.plans import baskets, cltv, crm, lifetime, rfm
from support import sf_dir


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.01")


def test_calibration_counts_add_up(spark, data):
    rows = lifetime.purchase_count_calibration_job(spark, data).collect()
    n = lifetime.lifetime_summary_job(spark, data).count()
    assert [r["k"] for r in rows] == list(range(8))
    assert sum(r["observed"] for r in rows) == n
    assert sum(r["expected"] for r in rows) == pytest.approx(n, rel=1e-9)
    assert all(r["expected"] >= 0 for r in rows)


def test_forecast_is_non_negative_and_non_decreasing(spark, data):
    cols = ["exp_1w", "exp_4w", "exp_12w", "exp_24w", "exp_48w"]
    for r in lifetime.purchase_forecast_job(spark, data).collect():
        vals = [r[c] for c in cols]
        assert all(v >= -1e-12 for v in vals)
        assert all(b >= a - 1e-9 for a, b in zip(vals, vals[1:]))


def test_predicted_tiers_follow_value(spark, data):
    rows = lifetime.predicted_clv_tiers_job(spark, data).collect()
    scaled = [r["scaled_cltv_p"] for r in rows]
    assert min(scaled) == pytest.approx(1.0) and max(scaled) == pytest.approx(100.0)
    rank = {"C": 0, "B": 1, "A": 2}
    ordered = sorted(rows, key=lambda r: r["cltv_p"])
    tiers = [rank[r["cltv_p_segment"]] for r in ordered]
    assert tiers == sorted(tiers)


def test_quartile_tiers_flag_and_cap(spark, data):
    rows = lifetime.customer_value_tiers_quartile_job(spark, data).collect()
    n = len(rows)
    assert sum(r["top_flag"] for r in rows) == math.floor(0.2 * n)
    flagged = min(r["clv_capped"] for r in rows if r["top_flag"] == 1)
    unflagged = max(r["clv_capped"] for r in rows if r["top_flag"] == 0)
    assert flagged >= unflagged
    predicted = {r["customer_id"]: r["cltv_p"]
                 for r in lifetime.predicted_clv_tiers_job(spark, data).collect()}
    q01, q99 = np.quantile(list(predicted.values()), [0.01, 0.99])
    fence = q99 + 1.5 * (q99 - q01)
    for r in rows:
        assert r["clv_capped"] == pytest.approx(min(predicted[r["customer_id"]], fence), rel=1e-9)


def test_customer_table_agrees_with_its_parts(spark, data):
    table = {r["customer_id"]: r for r in crm.crm_customer_table_job(spark, data).collect()}
    segs = {r["customer_id"]: r for r in rfm.rfm_segments_job(spark, data).collect()}
    assert table.keys() == segs.keys()
    assert all(table[c]["rfm_segment"] == segs[c]["rfm_segment"] for c in segs)
    tiers = {r["customer_id"]: r for r in cltv.historical_cltv_tiers_job(spark, data).collect()}
    for c, t in tiers.items():
        assert table[c]["cltv_c_segment"] == t["tier"]
        assert table[c]["cltv_c"] == pytest.approx(t["scaled_cltv"])
    for c, r in table.items():
        one_time = segs[c]["frequency"] == 1
        assert (r["cltv_p"] is None) == one_time
        assert (r["T"] is None) == one_time


def test_tier_products_come_from_the_best_rule(spark, data):
    rules = baskets.tier_rules_job(spark, data).collect()
    products = {r["tier"]: r for r in baskets.tier_products_job(spark, data).collect()}
    for tier, p in products.items():
        tier_rules = [r for r in rules if r["tier"] == tier]
        best = min(tier_rules, key=lambda r: (-r["lift"], -r["support"],
                                              ",".join(r["antecedents"]),
                                              ",".join(r["consequents"])))
        assert p["product"] == min(best["consequents"])
        assert p["lift"] == pytest.approx(best["lift"])


def test_recommendations_follow_tiers_and_products(spark, data):
    from clientele.plans.lines import prepared_lines
    recs = {r["customer_id"]: r for r in baskets.segment_recommendations_job(spark, data).collect()}
    buyers = {r[0] for r in prepared_lines(spark, data).where(F.col("country") == "Germany")
              .select("customer_id").distinct().collect()}
    assert recs.keys() == buyers
    tiers = {r["customer_id"]: r["cltv_p_segment"]
             for r in lifetime.predicted_clv_tiers_job(spark, data).collect()}
    products = {r["tier"]: r["product"] for r in baskets.tier_products_job(spark, data).collect()}
    for c, r in recs.items():
        assert r["cltv_p_segment"] == tiers.get(c)
        assert r["recommended_product"] == products.get(r["cltv_p_segment"])


def test_published_table_is_the_customer_table_keyed_by_customer_id(spark, data):
    import tempfile
    target = tempfile.mkdtemp(prefix="published-")
    published = crm.publish_customer_table_job(spark, data, path=f"{target}/customers")
    assert published.columns[0] == "CustomerID"
    assert "customer_id" not in published.columns
    table = crm.crm_customer_table_job(spark, data)
    got = {r["CustomerID"]: (r["rfm_segment"], r["cltv_c_segment"]) for r in published.collect()}
    want = {r["customer_id"]: (r["rfm_segment"], r["cltv_c_segment"]) for r in table.collect()}
    assert got == want
