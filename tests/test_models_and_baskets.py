"""Lifetime model scoring and fitting; basket rules against brute force."""

from __future__ import annotations

import collections
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from clientele.functions.special import lanczos_lgamma, log_gamma
from clientele.plans import baskets, lifetime


def test_log_gamma_matches_math(spark):
    zs = [1e-8, 0.3, 0.5, 1.0, 1.7, 5.0, 33.3, 250.0, 1e4]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(log_gamma(F.col("z"))).collect()]
    for z, g in zip(zs, got):
        assert g == pytest.approx(math.lgamma(z), rel=1e-12, abs=1e-12)
        assert lanczos_lgamma(z) == pytest.approx(math.lgamma(z), rel=1e-12, abs=1e-12)


SCORING = [  # x, t_x, T, m, E(4), E(39), order value, 6-month value
    (2, 30.43, 38.86, 22.35, 0.147334, 1.226028, 24.663714, 20.600636),
    (7, 29.43, 38.86, 73.74, 0.417503, 3.337053, 71.469671, 164.541866),
    (200, 52.0, 53.0, 400.0, 11.991715, 96.894020, 399.202149, 26604.131370),
]


def test_scoring_with_fixed_parameters(spark):
    df = spark.createDataFrame([r[:4] for r in SCORING], "x long, t_x double, T double, m double")
    x, t_x, T, m = F.col("x"), F.col("t_x"), F.col("T"), F.col("m")
    bg, gg = lifetime.PUBLISHED_BG, lifetime.PUBLISHED_GG
    out = df.select(lifetime.expected_purchases(x, t_x, T, 4, bg),
                    lifetime.expected_purchases(x, t_x, T, 39, bg),
                    lifetime.expected_order_value(x, m, gg),
                    lifetime.predicted_clv(x, t_x, T, m, bg, gg)).collect()
    for got, want in zip(out, SCORING):
        for g, w in zip(got, want[4:]):
            assert g == pytest.approx(w, rel=1e-6, abs=5e-7)  # values are given to 6 decimals


def test_forecast_series_is_summed_once_for_customers_alike(spark):
    rows = [(i, 2 + i % 3, 1.0 + i % 5, 20.0 + i % 4, 7, 140, 10.0 + i) for i in range(60)] + [(60, 2, 1.0, None, 7, None, 5.0)]
    summary = spark.createDataFrame(
        rows, "customer_id long, x long, t_x double, T double, t_x_days int, T_days int, m double")
    x, t_x, T, m = F.col("x"), F.col("t_x"), F.col("T"), F.col("m")
    bg, gg = lifetime.PUBLISHED_BG, lifetime.PUBLISHED_GG
    scored = lifetime.predicted_value(summary, bg, gg)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [x" in plan
    got = {r[0]: r[1:] for r in scored.select(
        "customer_id", "exp_sales_1_month", "exp_sales_3_month", "cltv_p").collect()}
    want = {r[0]: r[1:] for r in summary.select(
        "customer_id", lifetime.expected_purchases(x, t_x, T, 4, bg), lifetime.expected_purchases(x, t_x, T, 12, bg),
        lifetime.predicted_clv(x, t_x, T, m, bg, gg)).collect()}
    assert got == want and got[60] == (None, None, None)


def test_purchase_count_probabilities(spark):
    probs = lifetime.purchase_count_probabilities(F.lit(38.86), lifetime.PUBLISHED_BG, 7)
    got = spark.range(1).select(*probs).collect()[0]
    assert got[0] == pytest.approx(0.574237, abs=1e-6)
    assert got[1] == pytest.approx(0.199324, abs=1e-6)
    assert got[2] == pytest.approx(0.085361, abs=1e-6)
    assert sum(got) == pytest.approx(1.0, abs=1e-12)
    assert all(p >= 0 for p in got)


def _bg_objective(rows, theta, pen):
    r, alpha, a, b = theta
    total = 0.0
    for x, t_x, T in rows:
        ll = (math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
              + math.lgamma(a) + math.lgamma(b + x) - math.lgamma(a + b + x)
              - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)))
        a3 = -(r + x) * math.log(alpha + T)
        a4 = math.log(a) - math.log(b + x - 1) - (r + x) * math.log(alpha + t_x)
        hi = max(a3, a4)
        ll += hi + math.log1p(math.exp(min(a3, a4) - hi))
        total += ll
    return -total / len(rows) + pen * sum(t * t for t in theta)


def test_bgnbd_fit_reaches_a_minimum(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(120):
        T = rng.uniform(10, 52)
        t_x = rng.uniform(0.5, T)
        rows.append((rng.randint(2, 9), t_x, T))
    summary = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                    "customer_id long, x long, t_x double, T double")
    fit = lifetime.fit_bgnbd(summary, penalizer=0.01)
    s = max(r[2] for r in rows)
    scaled = [(x, t / s, T / s) for x, t, T in rows]
    best = _bg_objective(scaled, (fit.r, fit.alpha / s, fit.a, fit.b), 0.01)
    assert fit.objective == pytest.approx(best, rel=1e-9)
    for scale in (0.97, 1.03):
        for i in range(4):
            theta = [fit.r, fit.alpha / s, fit.a, fit.b]
            theta[i] *= scale
            assert _bg_objective(scaled, theta, 0.01) >= best - 1e-9


def test_gamma_gamma_fit_reaches_a_minimum(spark):
    rng = random.Random(9)
    rows = [(rng.randint(2, 12), rng.lognormvariate(3, 0.5)) for _ in range(200)]
    summary = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                    "customer_id long, x long, m double")
    fit = lifetime.fit_gamma_gamma(summary, penalizer=0.01)

    def objective(p, q, v):
        tot = 0.0
        for x, m in rows:
            tot += (math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(v)
                    + (p * x - 1) * math.log(m) + p * x * math.log(x)
                    - (p * x + q) * math.log(x * m + v))
        return -tot / len(rows) + 0.01 * (p * p + q * q + v * v)

    best = objective(fit.p, fit.q, fit.v)
    assert fit.objective == pytest.approx(best, rel=1e-9)
    for dp in (0.98, 1.02):
        assert objective(fit.p * dp, fit.q, fit.v) >= best - 1e-9
        assert objective(fit.p, fit.q * dp, fit.v) >= best - 1e-9
        assert objective(fit.p, fit.q, fit.v * dp) >= best - 1e-9


def _brute_rules(basket_list, min_support):
    n = len(basket_list)
    counts = {}
    for b in basket_list:
        items = sorted(set(b))
        for k in range(1, len(items) + 1):
            for c in itertools.combinations(items, k):
                counts[c] = counts.get(c, 0) + 1
    frequent = {s: c for s, c in counts.items() if c >= min_support * n - 1e-12}
    rules = {}
    for s, c in frequent.items():
        if len(s) < 2:
            continue
        for k in range(1, len(s)):
            for ante in itertools.combinations(s, k):
                cons = tuple(x for x in s if x not in ante)
                conf = c / frequent[ante]
                rules[(ante, cons)] = (c / n, conf, conf / (frequent[cons] / n))
    return frequent, rules


def _basket_frame(spark, basket_list):
    return spark.createDataFrame([(str(i), sorted(set(b))) for i, b in enumerate(basket_list)],
                                 "invoice string, items array<string>")


def test_small_basket_rules(spark):
    basket_list = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "d"]]
    sets, n = baskets.frequent_itemsets(_basket_frame(spark, basket_list), 0.4)
    assert n == 5 and sets.count() == 7
    rules = {(tuple(r["antecedents"]), tuple(r["consequents"])): r
             for r in baskets.association_rules(sets).collect()}
    assert len(rules) == 12
    r = rules[(("c",), ("a", "b"))]
    assert r["support"] == pytest.approx(0.4)
    assert r["confidence"] == pytest.approx(2 / 3)
    assert r["lift"] == pytest.approx(10 / 9)
    assert r["leverage"] == pytest.approx(0.04)
    assert r["conviction"] == pytest.approx(1.2)
    assert rules[(("c",), ("a",))]["conviction"] == math.inf


def test_rules_match_brute_force(spark):
    rng = random.Random(2)
    pool = list("abcdefgh")
    basket_list = [rng.sample(pool, rng.randint(0, 5)) for _ in range(60)]
    sets, _ = baskets.frequent_itemsets(_basket_frame(spark, basket_list), 0.07)
    frequent, rules = _brute_rules(basket_list, 0.07)
    assert {tuple(r["itemset"]): r["n_baskets"] for r in sets.collect()} == frequent
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])): (r["support"], r["confidence"],
                                                                r["lift"])
           for r in baskets.association_rules(sets).collect()}
    assert got.keys() == rules.keys()
    for k, v in rules.items():
        assert got[k] == pytest.approx(v)


def test_mirror_rules_tie_and_rank_by_text(spark):
    rng = random.Random(6)
    basket_list = [rng.sample(list("abcdefg"), rng.randint(1, 5)) for _ in range(49)]
    sets, n = baskets.frequent_itemsets(_basket_frame(spark, basket_list), 0.02)
    rules = baskets.ranked_rules(sets, n).collect()
    lift = {(tuple(r["antecedents"]), tuple(r["consequents"])): r["lift"] for r in rules}
    assert len(lift) == len(rules) and all(lift[c, a] == v for (a, c), v in lift.items())
    order = sorted(rules, key=lambda r: (-r["lift"], -r["support"], ",".join(r["antecedents"]),
                                         ",".join(r["consequents"])))
    assert [r["rank"] for r in order] == list(range(1, len(rules) + 1))
    plain = {tuple(map(str, r[:2])): r for r in baskets.association_rules(sets).collect()}
    assert len(plain) == len(rules)
    for r in rules:
        assert r[2:-1] == pytest.approx(plain[tuple(map(str, r[:2]))][2:])


def test_baskets_use_summed_quantity_and_keep_empty_invoices(spark):
    # Made-up lines for the test: item x nets to zero on invoice 1; invoice 2 has none left.
    lines = spark.createDataFrame(
        [("1", "x", 2.0), ("1", "x", -2.0), ("1", "y", 1.0), ("1", "y", 1.0), ("2", "z", -1.0)],
        "invoice string, stock_code string, quantity double")
    got = {r["invoice"]: r["items"] for r in baskets.baskets(lines).collect()}
    assert got == {"1": ["y"], "2": []}


def test_baskets_shuffle_the_lines_once(spark):
    lines = spark.createDataFrame([("1", "x", 2.0)], "invoice string, stock_code string, quantity double")
    assert baskets.baskets(lines)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_tier_baskets_put_shared_invoices_together(spark):
    # Made-up lines for the test: customers 1 and 2 are in one tier and share invoices, also one without a number.
    lines = spark.createDataFrame(
        [(1, "i", "x", 2.0), (2, "i", "x", -2.0), (2, "i", "y", 1.0), (3, "i", "x", 1.0), (1, "j", "z", 1.0),
         (1, None, "x", 1.0), (2, None, "y", 1.0), (4, "k", "x", 1.0), (None, "k", "x", 1.0)],
        "customer_id long, invoice string, stock_code string, quantity double")
    members = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "customer_id long, tier string")

    def made(some):
        return sorted((r.tier, str(r.invoice), r["items"]) for r in baskets.tier_baskets(some, members).collect())

    assert made(lines) == [("A", "None", ["x", "y"]), ("A", "i", ["y"]), ("A", "j", ["z"]), ("B", "i", ["x"])]
    assert made(lines.where("customer_id != 2")) == [
        ("A", "None", ["x"]), ("A", "i", ["x"]), ("A", "j", ["z"]), ("B", "i", ["x"])]


def test_tier_baskets_are_made_by_all_tasks(spark):
    lines = spark.createDataFrame([(i % 7, str(i), "x", 1.0) for i in range(200)],
                                  "customer_id long, invoice string, stock_code string, quantity double")
    members = spark.range(7).select(F.col("id").alias("customer_id"), F.lit("A").alias("tier"))
    made = baskets.tier_baskets(lines, F.broadcast(members))
    assert made.count() == 200
    assert made.select(F.input_file_name()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rule_explosion_is_refused(spark):
    sets = spark.createDataFrame([(list("abcdefghijklmnopqrst"), 20, 5, 0.5)],
                                 "itemset array<string>, itemset_size int, n_baskets bigint, "
                                 "support double")
    with pytest.raises(ValueError, match="max_rules"):
        baskets.association_rules(sets, max_rules=1000)


def test_top_rule_product_per_tier(spark):
    rules = spark.createDataFrame(
        [("A", ["1"], ["20", "3"], 0.1, 2.0), ("A", ["2"], ["9"], 0.2, 2.0),
         ("B", ["5"], ["7A"], 0.1, 1.5)],
        "tier string, antecedents array<string>, consequents array<string>, support double, "
        "lift double")
    got = {r["tier"]: r["product"] for r in baskets.top_rule_products(rules).collect()}
    assert got == {"A": "9", "B": "7A"}


def test_itemset_explosion_is_refused_before_mining(spark):
    # one basket of 30 items and a threshold of one basket: 2^30 − 1 frequent itemsets
    big = [[f"i{k:02d}" for k in range(30)]] + [["a"]] * 20
    with pytest.raises(ValueError, match="max_itemsets"):
        baskets.frequent_itemsets(_basket_frame(spark, big), 0.01, max_itemsets=1_000_000)


def test_all_null_values_give_no_edges(spark):
    from clientele.operators.ordering import quantile_edges
    df = spark.createDataFrame([(1, None), (2, None)], "k long, v double")
    assert quantile_edges(df, "v", 4) == {}


def _apriori(basket_sets, min_count):
    """Level-wise frequent itemsets, for checking on real baskets."""
    counts = {}
    for b in basket_sets:
        for i in b:
            counts[(i,)] = counts.get((i,), 0) + 1
    level = {k: v for k, v in counts.items() if v >= min_count}
    frequent = dict(level)
    k = 1
    while level:
        k += 1
        items = sorted({i for s in level for i in s})
        cands = set()
        for s in level:
            for i in items:
                if i > s[-1]:
                    c = s + (i,)
                    if all(c[:j] + c[j + 1:] in level for j in range(k)):
                        cands.add(c)
        cand_counts = dict.fromkeys(cands, 0)
        for b in basket_sets:
            for c in cands:
                if b.issuperset(c):
                    cand_counts[c] += 1
        level = {c: v for c, v in cand_counts.items() if v >= min_count}
        frequent.update(level)
    return frequent


def test_country_rules_match_apriori(spark):
    import os
    from clientele.operators.ordering import exact_min_count
    from clientele.plans.lines import prepared_lines
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lines = prepared_lines(spark, data).where(F.col("country") == "Germany")
    basket_sets = [frozenset(r["items"]) for r in baskets.baskets(lines).collect()]
    n = len(basket_sets)
    frequent = _apriori(basket_sets, exact_min_count(0.01, n))
    want = {}
    for s, c in frequent.items():
        for k in range(1, len(s)):
            for ante in itertools.combinations(s, k):
                cons = tuple(x for x in s if x not in ante)
                conf = c / frequent[ante]
                want[(ante, cons)] = (c / n, conf / (frequent[cons] / n))
    got = baskets.country_basket_rules_job(spark, data).collect()
    assert {(tuple(r["antecedents"]), tuple(r["consequents"])) for r in got} == set(want)
    for r in got:
        support, lift = want[(tuple(r["antecedents"]), tuple(r["consequents"]))]
        assert r["support"] == pytest.approx(support) and r["lift"] == pytest.approx(lift)
    ordered = sorted(got, key=lambda r: (-r["lift"], -r["support"], ",".join(r["antecedents"]),
                                         ",".join(r["consequents"])))
    assert [r["rank"] for r in ordered] == list(range(1, len(got) + 1))


def test_itemsets_are_mined_from_baskets_cut_to_frequent_pairs(spark):
    rows = [["a", "b", "c", f"rare{i}"] for i in range(6)] + [["a", "d"], ["c", "d"], [], ["e"]]
    frame = spark.createDataFrame([(row,) for row in rows], "items array<string>")
    sets, n = baskets.frequent_itemsets(frame, 0.6)
    # Every use reads the stored sets; none mines the baskets again.
    assert "ExistingRDD" not in sets._jdf.queryExecution().toString()
    got = {tuple(r["itemset"]): r["n_baskets"] for r in sets.collect()}
    assert n == 10 and got == {("a",): 7, ("b",): 6, ("c",): 7, ("a", "b"): 6, ("a", "c"): 6, ("b", "c"): 6,
                               ("a", "b", "c"): 6}


def test_items_are_counted_as_numbers_and_baskets_cut_only_for_larger_sets(spark, monkeypatch):
    written, stored = {}, baskets.stored

    def noted(df, name):
        written[name] = dict(df.dtypes)
        return stored(df, name)

    monkeypatch.setattr(baskets, "stored", noted)
    three, four = ([(list(items),)] * 5 for items in ("abc", "abcd"))
    baskets.frequent_itemsets(spark.createDataFrame(three, "items array<string>"), 0.5)
    assert written["common_items"]["items"] == "array<int>" and written["item_triples"]["z"] == "int"
    assert "cut_baskets" not in written
    sets, _ = baskets.frequent_itemsets(spark.createDataFrame(four, "items array<string>"), 0.5)
    assert "cut_baskets" in written and sets.count() == 15


def test_larger_itemsets_are_counted_directly_and_by_fp_growth(spark, monkeypatch):
    draw = random.Random(3)
    held = [sorted(draw.sample("abcdefgh", draw.randint(0, 7))) for _ in range(120)] + [list("abcde")] * 30
    table = spark.createDataFrame([(str(i), items) for i, items in enumerate(held)], "invoice string, items array<string>")
    counts = collections.Counter(c for items in held for k in range(1, len(items) + 1) for c in itertools.combinations(items, k))
    want = {c: n for c, n in counts.items() if n >= 45}
    assert {len(c) for c in want} >= {1, 2, 3, 4}

    def mined(**limits):
        rows = baskets.frequent_itemsets(table, 0.3, **limits)[0].collect()
        assert len(rows) == len({tuple(r.itemset) for r in rows})
        return {tuple(r.itemset): r.n_baskets for r in rows}

    assert mined() == want
    for size in (2, 3):
        assert mined(max_size=size) == {c: n for c, n in want.items() if len(c) <= size}
    monkeypatch.setattr(baskets, "COUNTED_TRIPLES", 0)
    assert mined() == want
