"""What each customer, one-time buyers included, is likely to buy and spend next, and how well
such forecasts fare against purchases that were held back.

Both rest on purchase days: several invoices on one date are one purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.dates import ntz_literal
from clientele.operators.cleaning import EXACT_MONEY
from clientele.plans.lifetime import (DAYS_PER_WEEK, DEFAULT_PENALIZER, BetaGeoParams, GammaGammaParams,
                                      alive_probability, discounted_purchases, expected_order_value,
                                      expected_purchases, fit_bgnbd, fit_gamma_gamma, repeat_day_summary)
from clientele.plans.lines import prepared_lines
from clientele.session import output_dir
from clientele.sources.export import export_table


def purchase_day_values(lines: DataFrame) -> DataFrame:
    """:func:`~clientele.plans.lifetime.repeat_day_summary` with ``n`` purchase days and ``m``, the mean spent on one."""
    spent = lines.where("customer_id is not null").groupBy("customer_id").agg(
        F.sum(F.col("total_price").cast(EXACT_MONEY)).alias("spent"))
    n = F.col("x") + 1
    return repeat_day_summary(lines).join(spent, "customer_id").select(
        "customer_id", "x", "t_x", "T", n.alias("n"), (F.col("spent").cast("double") / n).alias("m"))


def value_outlook(summary: DataFrame, purchases: BetaGeoParams, spend: GammaGammaParams, months: int = 6) -> DataFrame:
    """Per customer of :func:`purchase_day_values`: the probability of still being a customer, expected
    purchase days in 4 and 12 weeks, expected spend on such a day and discounted value.

    The spend model knows positive amounts only; without one, spend and value are null.
    """
    x, t_x, T, n, m = (F.col(c) for c in ("x", "t_x", "T", "n", "m"))
    # The spend model counts every purchase day, the purchase model only repeats.
    day_value = F.when(m > 0, expected_order_value(n, m, spend))
    return summary.select(
        "customer_id", "x", "t_x", "T", "m", alive_probability(x, t_x, T, purchases).alias("p_alive"),
        expected_purchases(x, t_x, T, 4, purchases).alias("exp_4w"),
        expected_purchases(x, t_x, T, 12, purchases).alias("exp_12w"),
        day_value.alias("day_value"),
        (day_value * discounted_purchases(x, t_x, T, purchases, months)).alias(f"clv_{months}m"))


def customer_value_outlook_job(spark: SparkSession, data_dir: str, sheet: str = "2010-2011",
                               penalizer: float = DEFAULT_PENALIZER) -> DataFrame:
    """Forecast purchases and six-month value of every customer, from models fitted on purchase days."""
    summary = purchase_day_values(prepared_lines(spark, data_dir, sheet)).persist(StorageLevel.MEMORY_AND_DISK)
    purchases = fit_bgnbd(summary, penalizer)
    spend = fit_gamma_gamma(summary.where("m > 0").select(F.col("n").alias("x"), "m"), penalizer)
    return value_outlook(summary, purchases, spend)


def forecast_backtest(lines: DataFrame, cutoff: dt.date, penalizer: float = DEFAULT_PENALIZER) -> DataFrame:
    """Purchase days forecast from the lines before ``cutoff``, beside those that followed.

    The forecast runs from ``cutoff`` to the latest line, both days counted. One row per customer
    with an earlier line; those who came later can't be forecast and are absent.
    """
    midnight = ntz_literal(dt.datetime.combine(cutoff, dt.time()))
    days = lines.where("customer_id is not null").select("customer_id", "invoice_date")
    known = repeat_day_summary(days.where(F.col("invoice_date") < midnight), as_of=cutoff).persist(
        StorageLevel.MEMORY_AND_DISK)
    later = days.where(F.col("invoice_date") >= midnight).select(
        "customer_id", F.to_date("invoice_date").alias("day")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    latest = later.agg(F.max("day")).first()[0]
    weeks = 0.0 if latest is None else ((latest - cutoff).days + 1) / DAYS_PER_WEEK
    predicted = expected_purchases(F.col("x"), F.col("t_x"), F.col("T"), weeks, fit_bgnbd(known, penalizer))
    actual = later.groupBy("customer_id").agg(F.count(F.lit(1)).alias("actual"))
    return known.join(actual, "customer_id", "left").select(
        "customer_id", "x", "t_x", "T", predicted.alias("predicted"),
        F.coalesce("actual", F.lit(0).cast("bigint")).alias("actual"))


def forecast_backtest_job(spark: SparkSession, data_dir: str, sheet: str = "2010-2011",
                          cutoff: dt.date = dt.date(2011, 9, 1), out_dir: str | None = None) -> DataFrame:
    """Predicted against actual purchase days per customer; the totals are written under ``out_dir``."""
    # Capping quantities and prices moves no purchase day, so the fences are not needed here.
    result = forecast_backtest(prepared_lines(spark, data_dir, sheet, cap=False), cutoff).persist(
        StorageLevel.MEMORY_AND_DISK)
    totals = result.agg(F.sum("predicted").alias("predicted"), F.sum("actual").alias("actual"))
    export_table(totals, out_dir or output_dir(spark, "forecast_backtest_totals"), "csv")
    return result
