"""Exact distributed ordering: ranks, running totals, order statistics, bins."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientele.operators.cleaning import outlier_bounds
from clientele.operators.ordering import (bin_by_edges, quantile_edges, quantiles, rank_rows,
                                          with_positions)


def _frame(spark, values, with_key=True):
    rows = [(i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key long, v double")


@pytest.mark.parametrize("rows_per_block", [3, 50, 10_000_000])
def test_rank_matches_sort_with_heavy_ties(spark, rows_per_block):
    rng = random.Random(7)
    # a third of the rows share one value
    values = [5.0] * 100 + [rng.randint(0, 20) for _ in range(200)]
    df = _frame(spark, values)
    got = {r["key"]: r["rank"] for r in
           rank_rows(df, ["v", "key"], rows_per_block=rows_per_block).collect()}
    want = pd.DataFrame({"key": range(len(values)), "v": values}).sort_values(["v", "key"])
    want["rank"] = range(1, len(values) + 1)
    assert got == dict(zip(want["key"], want["rank"]))


def test_descending_weighted_positions_within_groups(spark):
    rows = [("g1", "a", 5.0), ("g1", "b", 7.0), ("g1", "c", 7.0), ("g2", "a", 1.0),
            ("g2", "d", 3.0)]
    df = spark.createDataFrame(rows, "g string, item string, w double")
    out = with_positions(df, [("w", False), ("item", True)], by=["g"], weight="w",
                         rows_per_block=1)
    got = {(r["g"], r["item"]): r["_pos"] for r in out.collect()}
    assert got == {("g1", "b"): 0.0, ("g1", "c"): 7.0, ("g1", "a"): 14.0,
                   ("g2", "d"): 0.0, ("g2", "a"): 3.0}


@pytest.mark.parametrize("rows_per_block", [2, 10_000_000])
def test_quantiles_match_linear_interpolation(spark, rows_per_block):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 50, 300), rng.normal(100, 30, 200)])
    df = _frame(spark, values)
    probs = [0.0, 0.01, 0.25, 0.5, 0.95, 0.99, 1.0]
    got = quantiles(df, "v", probs, rows_per_block=rows_per_block)[()]
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(values, p)), rel=1e-12)


def test_grouped_quantiles(spark):
    rows = [("a", float(v)) for v in range(11)] + [("b", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = quantiles(df, "v", [0.25, 0.5], by=["g"])
    assert got[("a",)] == {0.25: 2.5, 0.5: 5.0}
    assert got[("b",)] == {0.25: 4.0, 0.5: 4.0}


def test_quantile_bins_keep_ties_and_may_leave_a_bin_empty(spark):
    df = _frame(spark, [1, 2, 2, 2, 3, 4, 5, 9])
    edges = quantile_edges(df, "v", 4)[()]
    got = [r[0] for r in df.orderBy("key").select(bin_by_edges(F.col("v"), edges)).collect()]
    assert got == [1, 1, 1, 1, 3, 3, 4, 4]


def test_quintiles_of_seven_values(spark):
    df = _frame(spark, range(1, 8))
    edges = quantile_edges(df, "v", 5)[()]
    got = [r[0] for r in df.orderBy("key").select(bin_by_edges(F.col("v"), edges)).collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_bins_partition_the_input(spark):
    rng = random.Random(11)
    values = [rng.choice([1, 1, 1, 2, 3, 10, 50]) for _ in range(500)]
    df = _frame(spark, values)
    edges = quantile_edges(df, "v", 5)[()]
    counts = df.groupBy(bin_by_edges(F.col("v"), edges).alias("b")).count().collect()
    assert sum(r["count"] for r in counts) == len(values)


def test_outlier_fences(spark):
    df = spark.createDataFrame([(float(v), 1.0) for v in list(range(1, 201)) + [10_000]],
                               "quantity double, price double")
    fence = outlier_bounds(df, ["quantity"])[0]
    assert fence.low_limit == pytest.approx(-291.0)
    assert fence.up_limit == pytest.approx(493.0)


def test_results_do_not_depend_on_partitioning(spark):
    values = [float(v % 17) for v in range(400)]
    df = _frame(spark, values)
    a = quantile_edges(df.repartition(1), "v", 5)
    b = quantile_edges(df.repartition(13), "v", 5)
    assert a == b


@pytest.mark.parametrize("rows_per_block", [1, 7, 10_000_000])
def test_null_groups_are_ranked_like_any_other(spark, rows_per_block):
    rows = [(None if i % 4 == 0 else f"g{i % 3}", i, float(i % 5)) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, key long, v double")
    got = {r["key"]: r["rank"] for r in
           rank_rows(df, ["v", "key"], by=["g"], rows_per_block=rows_per_block).collect()}
    want = {}
    for group in {g for g, _, _ in rows}:
        members = sorted((v, key) for g, key, v in rows if g == group)
        want |= {key: i for i, (_, key) in enumerate(members, 1)}
    assert got == want


def test_hot_value_spreads_over_many_blocks(spark):
    from clientele.operators.ordering import block_column
    # a third of the rows share one value; the key breaks the tie
    rows = [(i, 1.0 if i % 3 == 0 else float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key long, v double")
    blk = block_column(df, [F.col("v"), F.col("key")], 3000, rows_per_block=100)
    sizes = [r["count"] for r in df.groupBy(blk.alias("b")).count().collect()]
    assert len(sizes) >= 20
    assert max(sizes) <= 400
    hot_blocks = df.where(F.col("v") == 1.0).select(blk.alias("b")).distinct().count()
    assert hot_blocks >= 5


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-5, 5), min_size=1, max_size=60),
       groups=st.integers(1, 3), rows_per_block=st.sampled_from([1, 4, 10_000_000]))
def test_grouped_quantiles_match_numpy(spark, values, groups, rows_per_block):
    rows = [(f"g{i % groups}", float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = quantiles(df, "v", probs, by=["g"], rows_per_block=rows_per_block)
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g]
        for p in probs:
            assert got[(g,)][p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(0, 9), min_size=1, max_size=80), k=st.sampled_from([3, 4, 5]))
def test_bins_follow_the_order_statistic_rule(spark, values, k):
    df = _frame(spark, values)
    edges = quantile_edges(df, "v", k)[()]
    ordered = sorted(values)
    n = len(values)
    assert edges == [float(ordered[((n - 1) * j) // k]) for j in range(1, k)]
    got = [r[0] for r in df.orderBy("key").select(bin_by_edges(F.col("v"), edges)).collect()]
    assert got == [1 + sum(v > e for e in edges) for v in values]
