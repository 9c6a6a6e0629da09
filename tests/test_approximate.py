"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clientele.plans import lines, rfm, sales
from support import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_distinct_counts_per_country(spark, folder):
    data = sf_dir(folder)
    approx = {r["country"]: r for r in sales.approx_country_customers_job(spark, data).collect()}
    exact = {r["country"]: r for r in lines.prepared_lines(spark, data).groupBy("country").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("customer_id").alias("c"), F.count_distinct("invoice").alias("i"))
        .collect()}
    assert approx.keys() == exact.keys()
    within = 0
    for country, e in exact.items():
        a = approx[country]
        assert a["line_count"] == e["line_count"]
        for est, true in ((a["n_customers_approx"], e["c"]), (a["n_invoices_approx"], e["i"])):
            if true == 1:
                assert est == 1
            assert abs(est - true) <= 0.15 * true
            within += abs(est - true) <= 0.05 * true
    assert within >= 0.95 * 2 * len(exact)


def _rank_error_ok(values, q, p, tolerance):
    """Some position of q in the sorted values lies within tolerance·n of p·n."""
    n = len(values)
    below = sum(v < q for v in values)
    at_most = sum(v <= q for v in values)
    return below - tolerance * n <= p * n <= at_most + tolerance * n


def test_approx_fences_rank_error(spark):
    data = sf_dir("sf0.1")
    from clientele.operators.cleaning import filter_lines
    from clientele.sources.tables import read_sheet_lines
    kept = filter_lines(read_sheet_lines(spark, data))
    got = {r["column_name"]: r for r in lines.approx_outlier_fences_job(spark, data).collect()}
    for col in ("quantity", "price"):
        values = [r[0] for r in kept.select(col).collect()]
        row = got[col]
        assert row["n_rows"] == len(values)
        assert _rank_error_ok(values, row["q_lo"], 0.01, 0.001)
        assert _rank_error_ok(values, row["q_hi"], 0.99, 0.001)
        spread = row["q_hi"] - row["q_lo"]
        assert row["up_limit"] == pytest.approx(row["q_hi"] + 1.5 * spread)


def test_approx_segment_quartiles_rank_error(spark):
    data = sf_dir("sf0.1")
    approx = {r["rfm_segment"]: r for r in
              rfm.approx_segment_monetary_quantiles_job(spark, data).collect()}
    segs = rfm.rfm_segments_job(spark, data).select("rfm_segment", "monetary").collect()
    for seg, row in approx.items():
        values = [r["monetary"] for r in segs if r["rfm_segment"] == seg]
        assert row["n_customers"] == len(values)
        assert row["q25"] <= row["q50"] <= row["q75"]
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_error_ok(values, row[name], p, 0.01)
