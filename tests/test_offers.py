"""Product offers and their back-test against plain versions over small random baskets."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clientele.plans import offers
from clientele.plans.baskets import baskets, frequent_itemsets
from clientele.plans.lines import prepared_lines
from clientele.sources.tables import LINE_SCHEMA
from support import sf_dir

START = dt.datetime(2011, 1, 1)
CUTOFF = dt.datetime(2011, 2, 1)
CODES = ["10001", "10002", "10002a", "10002A", "20001", "20002", "POSTAGE"]


def random_lines(seed, n_invoices=40):
    draw, rows = random.Random(seed), []
    for invoice in range(n_invoices):
        when = START + dt.timedelta(days=draw.randrange(60))
        customer = draw.randrange(9)
        for code in draw.sample(CODES, draw.randrange(1, 5)):
            rows += [(str(invoice), code, None, 1.0, when, 1.0, customer, "France")] * draw.choice([1, 1, 2])
    return rows


def plain_rules(rows, min_support):
    """(antecedents, code) -> exact confidence, from every subset of every basket."""
    sets = {}
    for r in rows:
        sets.setdefault(r[0], set()).add(r[1])
    held = {}
    for basket in sets.values():
        for size in range(1, len(basket) + 1):
            for items in itertools.combinations(sorted(basket), size):
                held[items] = held.get(items, 0) + 1
    frequent = {i: n for i, n in held.items() if Fraction(n, len(sets)) >= Fraction(str(min_support))}
    rules = {}
    for items, n in frequent.items():
        for code in items if len(items) > 1 else ():
            antecedents = tuple(i for i in items if i != code)
            if code[0].isdigit():
                rules[antecedents, code] = Fraction(n, frequent[antecedents])
    return rules, {i[0]: n for i, n in held.items() if len(i) == 1}


def owned_of(rows):
    owned = {}
    for r in rows:
        owned.setdefault(r[6], set()).add(r[1])
    return owned


def plain_offers(owned, rules, n):
    best = {}
    for customer, codes in owned.items():
        for (antecedents, code), confidence in rules.items():
            if codes.issuperset(antecedents) and code not in codes:
                mine = best.setdefault(customer, {})
                mine[code] = max(mine.get(code, 0), confidence)
    return {c: sorted(found, key=lambda code: (-found[code], code))[:n] for c, found in best.items()}, best


@pytest.mark.parametrize("seed", range(3))
def test_offers_equal_trying_every_rule_on_every_customer(spark, seed):
    rows = random_lines(seed)
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    rules = offers.single_offers(frequent_itemsets(baskets(lines), 0.05)[0])
    got = {}
    for r in offers.offers_for(offers.owned_products(lines), rules, 3).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append((r.stock_code, r.confidence))
    chosen, best = plain_offers(owned_of(rows), plain_rules(rows, 0.05)[0], 3)
    assert got == {c: [(code, float(best[c][code])) for code in codes] for c, codes in chosen.items()}


def test_ratios_sort_exactly_where_doubles_tie(spark):
    n = 2**31 - 1
    pairs = [(n - 1, n), (n - 2, n - 1), (1, 3), (2, 6), (n // 2, n), (1, 2), (1, 1)]
    keys = [r[0] for r in spark.createDataFrame(pairs, "part bigint, whole bigint").select(
        offers.exact_ratio(F.col("part"), F.col("whole"))).collect()]
    for (a, x), (b, y) in itertools.product(zip(pairs, keys), repeat=2):
        assert (Fraction(*a) > Fraction(*b), a == b or Fraction(*a) == Fraction(*b)) == (x > y, x == y)


@pytest.mark.parametrize("seed", range(2))
def test_backtest_equals_counting_by_hand(spark, seed):
    rows = random_lines(seed + 10, 60)
    past, later = ([r for r in rows if (r[4] < CUTOFF) == before] for before in (True, False))
    rules, held = plain_rules(past, 0.05)
    owned, bought = owned_of(past), owned_of(later)
    ranking = sorted((c for c in held if c[0].isdigit()), key=lambda c: (-held[c], c))
    expected = set()
    for customer, codes in plain_offers(owned, {r: c for r, c in rules.items() if len(r[0]) == 1}, 2)[0].items():
        popular = [c for c in ranking if c not in owned[customer]][:len(codes)]
        after = bought.get(customer, set())
        expected.add((customer, len(codes), len(after.intersection(codes)), len(after.intersection(popular)), bool(after)))
    got = offers.offer_backtest(spark.createDataFrame(rows, LINE_SCHEMA), CUTOFF, 0.05, 2)
    assert {tuple(r) for r in got.select("customer_id", "n_offered", "n_hits", "n_popular_hits", "returned").collect()} == expected


def test_no_offer_is_on_the_customers_own_lines(spark):
    for name in ("sf0.01", "odd"):
        made = offers.customer_offers_job(spark, sf_dir(name)).persist()
        own = prepared_lines(spark, sf_dir(name)).select("customer_id", "stock_code")
        assert made.count() > 0
        assert made.join(own, ["customer_id", "stock_code"]).count() == 0
        assert made.groupBy("customer_id", "rank").count().where("count > 1 or rank > 5").count() == 0
        made.unpersist()


def test_backtest_counts_hits_only_for_returning_customers(spark, tmp_path):
    hits = offers.offer_backtest_job(spark, sf_dir(), out_dir=str(tmp_path / "totals")).toPandas()
    assert len(hits) and (hits.n_offered.between(1, 5)).all()
    assert not hits[~hits.returned][["n_hits", "n_popular_hits"]].any(axis=None)
    total = spark.read.option("header", True).csv(str(tmp_path / "totals")).first()
    assert int(total.n_hits) == hits.n_hits.sum()
