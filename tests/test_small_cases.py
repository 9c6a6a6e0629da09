"""Small hand-built inputs with answers worked out from the definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clientele.operators.cleaning import prepare_transactions
from clientele.plans import cltv, cohorts, lifetime, personas, rfm
from clientele.sources.tables import LINE_SCHEMA

AS_OF = dt.datetime(2011, 12, 11)


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


# Made-up invoice lines for the test: cancellations, a null description, a null
# customer, a zero price and a negative quantity.
LINES = [
    ("1001", "A", "mug", 2.0, ts("2011-01-31 10:00"), 5.0, 1, "Germany"),
    ("1001", "B", "pen", 1.0, ts("2011-01-31 10:00"), 3.0, 1, "Germany"),
    ("1002", "A", "mug", 4.0, ts("2011-02-01 09:00"), 5.0, 1, "Germany"),
    ("C1003", "A", "mug", -1.0, ts("2011-02-02 09:00"), 5.0, 1, "Germany"),
    ("1004", "85123C", "lamp", 1.0, ts("2011-12-09 12:50"), 20.0, 2, "France"),
    ("1005", "B", None, 2.0, ts("2011-03-15 08:00"), 3.0, 2, "France"),
    ("1006", "B", "pen", 3.0, ts("2011-03-16 08:00"), 3.0, None, "France"),
    ("1007", "A", "mug", 1.0, ts("2011-01-05 08:00"), 0.0, 3, "France"),
    ("1008", "B", "pen", -2.0, ts("2011-04-01 08:00"), 3.0, 3, "France"),
    ("1009", "A", "mug", 1.0, ts("2011-03-20 08:00"), 5.0, 4, "Germany"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


def test_cleaning_keeps_expected_rows(lines):
    kept = prepare_transactions(lines)
    assert sorted(r["invoice"] for r in kept.collect()) == [
        "1001", "1001", "1002", "1004", "1007", "1009"]
    only_customer = prepare_transactions(lines, subset=["customer_id"])
    assert "1005" in {r["invoice"] for r in only_customer.collect()}
    any_quantity = prepare_transactions(lines, positive_quantity=False)
    assert "1008" in {r["invoice"] for r in any_quantity.collect()}


def test_rfm_metrics(lines):
    m = rfm.rfm_metrics(prepare_transactions(lines), as_of=AS_OF)
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in m.collect()}
    assert got == {1: (312, 2, 33.0), 2: (1, 1, 20.0), 4: (265, 1, 5.0)}
    by_line = rfm.rfm_metrics(prepare_transactions(lines), as_of=AS_OF, frequency="lines")
    assert {r["customer_id"]: r["frequency"] for r in by_line.collect()}[1] == 3


def test_default_analysis_date_is_latest_plus_two_days(lines):
    summary = rfm.persisted_summary(prepare_transactions(lines))
    assert rfm.analysis_date(summary) == dt.datetime(2011, 12, 11, 12, 50)


def test_historical_value(lines):
    m = rfm.rfm_metrics(prepare_transactions(lines), as_of=AS_OF)
    h = {r["customer_id"]: r for r in cltv.historical_cltv(m).collect()}
    assert h[1]["cltv"] == pytest.approx(27.225)
    assert h[2]["cltv"] == pytest.approx(10.0)
    assert h[4]["cltv"] == pytest.approx(0.625)
    assert h[1]["scaled_cltv"] == pytest.approx(100.0)
    assert h[2]["scaled_cltv"] == pytest.approx(35.8919, abs=1e-4)
    assert h[4]["scaled_cltv"] == pytest.approx(1.0)


def test_zero_churn_gives_null_value(spark):
    m = spark.createDataFrame([(1, 0, 2, 10.0), (2, 0, 3, 20.0)],
                              "customer_id long, recency long, frequency long, monetary double")
    assert all(r["cltv"] is None for r in cltv.historical_cltv(m).collect())


def test_lifetime_summary(lines):
    s = lifetime.lifetime_summary(prepare_transactions(lines), as_of=AS_OF).collect()
    assert len(s) == 1
    r = s[0]
    assert (r["customer_id"], r["x"], r["t_x_days"], r["T_days"]) == (1, 2, 0, 313)
    assert r["m"] == pytest.approx(16.5)


def test_cohort_retention_of_raw_lines(lines):
    got = {(str(r["cohort"]), r["period_number"]): (r["cohort_size"], r["retention"])
           for r in cohorts.retention(lines).collect()}
    assert got == {
        ("2011-01-01", 0): (2, 1.0), ("2011-01-01", 1): (2, 0.5), ("2011-01-01", 3): (2, 0.5),
        ("2011-03-01", 0): (2, 1.0), ("2011-03-01", 9): (2, 0.5)}
    sizes = {str(r["cohort"]): r["n_customers"] for r in cohorts.cohort_sizes(lines).collect()}
    assert sizes == {"2011-01-01": 2, "2011-03-01": 2}


def test_retention_wide_has_nulls_for_absent_cells(lines):
    wide = {str(r["cohort"]): r for r in cohorts.retention_wide(cohorts.retention(lines), 9)
            .collect()}
    assert wide["2011-01-01"]["p2"] is None
    assert wide["2011-03-01"]["p9"] == 0.5


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in (0, 18, 19, 51, 52, None)], "age int")
    got = [r[0] for r in df.select(personas.age_band(F.col("age"))).collect()]
    assert got == [None, "0_18", "19_24", "31_50", "51+", None]


def test_persona_values(spark):
    # Made-up app users and purchases for the test.
    users = spark.createDataFrame(
        [(1, "TUR", "and", "F", 27), (2, "TUR", "and", "F", 28), (3, "USA", "iOS", "M", 51),
         (4, "BRA", "iOS", "F", 60)], "uid long, country string, device string, gender string, age int")
    purchases = spark.createDataFrame(
        [(dt.date(2019, 1, 1), 1, 100.0), (dt.date(2019, 1, 2), 1, 300.0),
         (dt.date(2019, 1, 3), 2, 200.0), (dt.date(2019, 1, 4), 3, 499.0),
         (dt.date(2019, 1, 5), 9, 99.0)], "date date, uid long, price double")
    joined = personas.persona_input_join(purchases, users)
    assert sorted(r["uid"] for r in joined.collect()) == [1, 1, 2, 3]
    mean = {r["persona"]: r["price"] for r in personas.persona_values(joined).collect()}
    assert mean == {"TUR_AND_F_25_30": 200.0, "USA_IOS_M_31_50": 499.0}
    total = {r["persona"]: r["price"] for r in
             personas.persona_values(joined, "age_total_mean").collect()}
    assert total == {"TUR_AND_F_25_30": 300.0, "USA_IOS_M_31_50": 499.0}
    fixed = {r["persona"]: r["segment"] for r in
             personas.persona_tiers(personas.persona_values(joined), [350, 400, 450]).collect()}
    assert fixed == {"TUR_AND_F_25_30": "D", "USA_IOS_M_31_50": "A"}


def test_classify_users_matches_exact_keys(spark):
    table = spark.createDataFrame([("TUR_AND_F_25_30", 200.0, "B")],
                                  "persona string, price double, segment string")
    # Made-up new users for the test, with a lower-case country and a missing age.
    new = spark.createDataFrame(
        [(1, "and", "F", "TUR", 27), (2, "AND", "F", "tur", 27), (3, "and", "F", "TUR", None)],
        "uid long, device string, gender string, country string, age int")
    got = {r["uid"]: (r["persona"], r["price"]) for r in
           personas.classify_users(new, table).collect()}
    assert got == {1: ("TUR_AND_F_25_30", 200.0), 2: ("tur_AND_F_25_30", None), 3: (None, None)}


def test_drill_down_levels(spark):
    rows = spark.createDataFrame(
        [("TUR", "and", "F", "25_30", 100.0), ("TUR", "ios", "F", "25_30", 300.0)],
        "country string, device string, gender string, age_band string, price double")
    got = {(r["level"], r["device"]): (r["price_mean"], r["n"])
           for r in personas.drill_down(rows).collect()}
    assert got[(1, None)] == (200.0, 2)
    assert got[(2, "and")] == (100.0, 1)
    assert len(got) == 7  # one country row, then two rows at each deeper level; no grand total


def test_conform_renames_casts_and_nulls_nan(spark):
    from clientele.sources.tables import conform
    # Made-up rows in another spelling for the test.
    raw = spark.createDataFrame([("1", "A", "3", float("nan"), 7)],
                                "InvoiceNo string, StockCode string, Quantity string, "
                                "UnitPrice double, CustomerID int")
    out = conform(raw, {"InvoiceNo": "invoice", "StockCode": "stock_code", "Quantity": "quantity",
                        "UnitPrice": "price", "CustomerID": "customer_id"}).collect()[0]
    assert (out["invoice"], out["quantity"], out["price"], out["customer_id"],
            out["country"]) == ("1", 3.0, None, 7, None)


def test_segment_summary_and_preview(spark):
    from clientele.operators.profiling import preview, segment_summary
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "seg string, v double")
    got = {r["seg"]: (r["n"], r["v_mean"], r["v_sum"]) for r in
           segment_summary(df, "seg", ["v"]).collect()}
    assert got == {"a": (2, 2.0, 4.0), "b": (1, 5.0, 5.0)}
    assert [r["v"] for r in preview(df, ["v"], 2, tail=True).collect()] == [5.0, 3.0]
