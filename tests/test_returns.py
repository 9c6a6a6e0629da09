"""Reversed purchases against a plain matching, and the combined line history's laws."""

from __future__ import annotations

import datetime as dt
import random

from clientele.plans import lines as line_plans
from clientele.plans.returns import net_customer_revenue
from clientele.sources.tables import CANONICAL_COLUMNS, LINE_SCHEMA, read_table
from support import sf_dir

MINUTE = dt.datetime(2011, 5, 1, 9, 0)


def line(invoice, quantity, minute, customer=1, code="10001", price=2.5, description="MUG"):
    return (invoice, code, description, float(quantity), MINUTE + dt.timedelta(minutes=minute), price, customer, "France")


def most_pairs(purchases, cancellations):
    """The size of a largest matching of cancellations to purchases no later, by augmenting paths."""
    partner = {}

    def place(c, seen):
        for p, bought in enumerate(purchases):
            if bought <= cancellations[c] and p not in seen:
                seen.add(p)
                if p not in partner or place(partner[p], seen):
                    partner[p] = c
                    return True
        return False

    return sum(place(c, set()) for c in range(len(cancellations)))


def test_as_many_reversals_as_any_matching_finds(spark):
    draw = random.Random(4)
    rows, expected = [], {}
    for customer in range(60):
        # Minutes a day and more apart, so that groups cross days; ties are frequent.
        times = [[draw.choice([0, 1, 2, 1500, 1501, 4000]) for _ in range(draw.randrange(7))] for _ in "pc"]
        rows += [line("5", 3, t, customer) for t in times[0]] + [line("C5", -3, t, customer) for t in times[1]]
        if times[0]:
            expected[customer] = (len(times[1]), most_pairs(*times))
    got = net_customer_revenue(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert {r.customer_id: (r.n_cancellations, r.n_reversed) for r in got} == expected
    for r in got:
        assert abs(r.gross_revenue - r.net_revenue - 7.5 * r.n_reversed) < 1e-9


def test_only_equal_later_whole_cancellations_reverse(spark):
    rows = [
        line("1", 2, 0), line("C2", -1, 5),                                  # a partial return
        line("3", 4, 10, code="7a"), line("C4", -4, 20, code="7A"),          # another product
        line("C5", -6, 30), line("6", 6, 31),                                # cancelled before it was bought
        line("7", 8, 40), line("C8", -8, 40),                                # in the same minute
        line("9", 1, 50, price=0.1), line("C9", -1, 60, price=0.2),          # another price
        line("10", 5, 0, customer=2), line("C11", -5, 1, customer=2),        # nothing is left
        line("C12", -5, 0, customer=3),                                      # never bought
        line("13", 5, 0, customer=None), line("14", -5, 3, customer=2),      # a guest; a stock note
        line("15", 5, 0, customer=2, description=None),
    ]
    got = {r.customer_id: tuple(r)[1:] for r in net_customer_revenue(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got == {1: (50.1, 30.1, 5, 1), 2: (12.5, 0.0, 1, 1)}


def test_one_large_group_is_cut_by_day(spark):
    """A customer who buys and cancels the same line again and again."""
    days, rows = 200, []
    for day in range(days):
        rows += [line("1", 1, 1440 * day)] * 3 + [line("C1", -1, 1440 * day + 1)] * 4
    (r,) = net_customer_revenue(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert (r.n_cancellations, r.n_reversed, r.net_revenue) == (4 * days, 3 * days, 0.0)


def test_history_keeps_repeats_and_drops_the_second_sheets_copies(spark):
    a, b, c = line("1", 2, 0), line("2", 2, 0, customer=None, description=None), line("C3", -1, 9)
    rows = [(*a, "x")] * 2 + [(*a, "y")] * 3 + [(*b, "x"), (*b, "y"), (*c, "y"), (*c, "y")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LINE_SCHEMA) + ", sheet string"
    got = line_plans.combine_sheets(spark.createDataFrame(rows, schema))
    assert got.columns == CANONICAL_COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == sorted([a] * 3 + [b] + [c] * 2, key=str)
    assert line_plans.combine_sheets(spark.createDataFrame([], schema)).collect() == []


def test_history_writes_many_copies_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(line_plans, "COPIES_A_TASK", 7)
    rows = [(*line("1", 2, 0), "x")] * 30 + [(*line("2", 2, 0), "x")] * 7 + [(*line("2", 2, 0), "y")] * 8
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LINE_SCHEMA) + ", sheet string"
    got = line_plans.combine_sheets(spark.createDataFrame(rows, schema)).groupBy("invoice").count().collect()
    assert {r[0]: r[1] for r in got} == {"1": 30, "2": 8}


def test_history_loses_as_many_rows_as_the_sheets_share(spark):
    for name in ("sf0.01", "odd"):
        overlap = line_plans.sheet_overlap_lines_job(spark, sf_dir(name)).selectExpr("sum(least(n_first, n_second))").first()[0]
        rows = read_table(spark, sf_dir(name), "invoice_lines").count()
        assert line_plans.combined_line_history_job(spark, sf_dir(name)).count() == rows - overlap
