"""Predicted customer lifetime value: the BG/NBD purchase model and the
Gamma-Gamma spend model (Fader, Hardie and Lee 2005; Fader and Hardie 2013).

Fitting runs as Spark jobs over a persisted summary (see
:mod:`clientele.operators.fitting`); scoring is a projection of native column
expressions, including the Gauss hypergeometric series, so customers are
scored where they live.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.dates import ntz_literal, whole_days
from clientele.functions.special import hyp2f1_series, log_beta, log_gamma, series_terms
from clientele.operators.fitting import batch_objective, minimize, minimize_profile

DAYS_PER_WEEK = 7.0
# Weeks per month used when discounting predicted value month by month.
WEEKS_PER_MONTH = 4.345
DEFAULT_PENALIZER = 0.01


@dataclass(frozen=True)
class BetaGeoParams:
    r: float
    alpha: float
    a: float
    b: float
    objective: float | None = None


@dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    v: float
    objective: float | None = None


def lifetime_summary(lines: DataFrame, as_of: dt.datetime | None = None,
                     recency: str = "span", summary: DataFrame | None = None) -> DataFrame:
    """Per repeat customer: ``x`` distinct invoices, ``t_x_days``/``t_x`` recency,
    ``T_days``/``T`` age since the first purchase (weeks = whole days / 7), ``m``
    revenue per invoice. Keeps x > 1 and m > 0.

    ``recency="span"`` measures first to last purchase (the model's definition);
    ``"since_last"`` measures last purchase to ``as_of``.
    """
    from clientele.plans.rfm import analysis_date, persisted_summary
    if summary is None:
        summary = persisted_summary(lines)
    if as_of is None:
        as_of = analysis_date(summary)
    end = ntz_literal(as_of)
    if recency == "span":
        t_x_days = whole_days(F.col("first_purchase"), F.col("last_purchase"))
    elif recency == "since_last":
        t_x_days = whole_days(F.col("last_purchase"), end)
    else:
        raise ValueError(f"unknown recency definition: {recency}")
    x = F.col("n_invoices").cast("bigint")
    m = F.col("revenue") / x
    out = summary.select(
        "customer_id", x.alias("x"), t_x_days.alias("t_x_days"),
        whole_days(F.col("first_purchase"), end).alias("T_days"), m.alias("m"))
    return (out.where((F.col("x") > 1) & (F.col("m") > 0))
            .select("customer_id", "x", "t_x_days", "T_days",
                    (F.col("t_x_days") / DAYS_PER_WEEK).alias("t_x"),
                    (F.col("T_days") / DAYS_PER_WEEK).alias("T"), "m"))


# ---------------------------------------------------------------------------
# BG/NBD
# ---------------------------------------------------------------------------

def _logaddexp(a: Column, b: Column) -> Column:
    hi = F.greatest(a, b)
    return hi + F.log1p(F.exp(F.least(a, b) - hi))


def bgnbd_loglik(x: Column, t_x: Column, T: Column, p: dict[str, Column],
                 with_count_terms: bool = True) -> Column:
    """Per-customer BG/NBD log-likelihood.

    With ``with_count_terms=False`` the terms that depend only on x (log-gamma and
    log-beta) are left out; :func:`bgnbd_count_terms` adds them per distinct x.
    """
    r, alpha, a, b = p["r"], p["alpha"], p["a"], p["b"]
    xd = x.cast("double")
    a3 = -(r + xd) * F.log(alpha + T)
    a4 = F.log(a) - F.log(b + xd - F.lit(1.0)) - (r + xd) * F.log(alpha + t_x)
    tail = F.when(x > 0, _logaddexp(a3, a4)).otherwise(a3) + r * F.log(alpha)
    if not with_count_terms:
        return tail
    return (log_gamma(r + xd) - log_gamma(r) + log_beta(a, b + xd) - log_beta(a, b)) + tail


def bgnbd_count_terms(x_counts: dict[int, int], theta: Sequence[float]) -> float:
    """Σ over customers of the BG/NBD terms that depend only on x."""
    r, _alpha, a, b = theta
    lg = math.lgamma
    total = 0.0
    for x, n in x_counts.items():
        total += n * (lg(r + x) - lg(r) + lg(b + x) - lg(a + b + x) - lg(b) + lg(a + b))
    return total


def count_histogram(summary: DataFrame) -> dict[int, int]:
    """Customers per purchase count x. Its size is the number of distinct counts
    (at most about the square root of twice the number of invoices), not of customers."""
    return {int(r[0]): int(r[1]) for r in summary.groupBy("x").count().collect()}


def purchase_histogram(summary: DataFrame) -> tuple[DataFrame, float]:
    """Customers counted per (x, t_x, T): the sufficient statistic of the purchase
    model, whose size is bounded by the time span, not by the customer count.
    Returns the persisted histogram with times divided by max(T), and that scale."""
    scale = summary.agg(F.max("T")).collect()[0][0] or 1.0
    hist = (summary.groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).alias("n"))
            .select("x", (F.col("t_x") / scale).alias("t_x"), (F.col("T") / scale).alias("T"), "n")
            .persist(StorageLevel.MEMORY_AND_DISK))
    return hist, float(scale)


def fit_bgnbd(summary: DataFrame, penalizer: float = DEFAULT_PENALIZER,
              start: tuple[float, ...] = (1.0, 1.0, 1.0, 1.0)) -> BetaGeoParams:
    """Penalised maximum likelihood for r, α, a, b (times rescaled by max T while
    fitting; α is returned in weeks).

    Repeat purchases within one day count as a day apart here: with t_x = 0 the
    likelihood grows without bound as α goes to 0, and no minimum exists.
    """
    apart = F.when((F.col("x") > 0) & (F.col("t_x") == 0), 1 / DAYS_PER_WEEK).otherwise(F.col("t_x"))
    hist, scale = purchase_histogram(summary.withColumn("t_x", apart))
    names = ["r", "alpha", "a", "b"]
    x_counts = count_histogram(summary)
    f = batch_objective(hist, "n",
                        lambda p: bgnbd_loglik(F.col("x"), F.col("t_x"), F.col("T"), p, False),
                        names, penalizer,
                        driver_part=lambda th: bgnbd_count_terms(x_counts, th),
                        n_total=float(sum(x_counts.values())))
    u, obj, _ = minimize(f, [math.log(s) for s in start])
    hist.unpersist()
    r, alpha, a, b = (math.exp(v) for v in u)
    return BetaGeoParams(r, alpha * scale, a, b, obj)


def alive_probability(x: Column, t_x: Column, T: Column, params: BetaGeoParams) -> Column:
    """Probability that a customer has not dropped out by now; 1 before the first repeat purchase."""
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    xd = x.cast("double")
    odds = F.lit(a) / (F.lit(b - 1.0) + xd) * F.pow((F.lit(alpha) + T) / (F.lit(alpha) + t_x), F.lit(r) + xd)
    return F.when(x > 0, F.lit(1.0) / (F.lit(1.0) + odds)).otherwise(F.lit(1.0))


def purchases_if_alive(x: Column, T: Column, t: Column, params: BetaGeoParams) -> Column:
    """Expected purchases in the next ``t`` weeks of a customer who has not dropped out by now."""
    r, alpha, b = params.r, params.alpha, params.b
    # The formula has a removable gap at a = 1.
    a = params.a if abs(params.a - 1.0) > 1e-9 else 1.0 + 1e-9
    z = t / (F.lit(alpha) + T + t)
    c = F.lit(a + b - 1.0) + x.cast("double")
    series = hyp2f1_series(F.lit(a + b - 1.0 - r), F.lit(a - 1.0), c, z, series_terms(z))
    h = F.pow(F.lit(1.0) - z, F.lit(a - 1.0)) * series
    return c / F.lit(a - 1.0) * (F.lit(1.0) - h)


def expected_purchases(x: Column, t_x: Column, T: Column, t: Column | float,
                       params: BetaGeoParams) -> Column:
    """Expected purchases in the next ``t`` weeks (conditional on x, t_x, T)."""
    t = F.lit(float(t)) if not isinstance(t, Column) else t
    e = purchases_if_alive(x, T, t, params) * alive_probability(x, t_x, T, params)
    return F.when(t <= 0, F.lit(0.0)).otherwise(e)


def with_expected_purchases(summary: DataFrame, weeks: Sequence[float], params: BetaGeoParams) -> DataFrame:
    """``summary`` with the array ``expected``: :func:`expected_purchases` for each of ``weeks``, all above 0.

    The costly series depends on x and T alone. Both are whole numbers (of purchases and days), so it is
    summed for the pairs that occur, of which there are far fewer than customers.
    """
    x, t_x, T, _ = _cols()
    n_tasks = int(summary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A small table would end up in one task.
    pairs = summary.select("x", "T").repartition(n_tasks, "x", "T").distinct()
    series = pairs.select("x", "T", *[
        purchases_if_alive(x, T, F.lit(float(t)), params).alias(f"_alive_{i}") for i, t in enumerate(weeks)])
    alive = alive_probability(x, t_x, T, params)
    return summary.join(series, ["x", "T"], "left").select(
        *summary.columns, F.array(*[F.col(f"_alive_{i}") * alive for i in range(len(weeks))]).alias("expected"))


def purchase_count_probabilities(T: Column, params: BetaGeoParams, max_k: int) -> list[Column]:
    """P(X(T) = k) for k = 0..max_k−1, then the open bucket k >= max_k."""
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    lb_ab = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    base = F.log(F.lit(alpha) / (F.lit(alpha) + T))
    share = F.log(T / (F.lit(alpha) + T))
    nb = []
    for j in range(max_k):
        const = math.lgamma(r + j) - math.lgamma(r) - math.lgamma(j + 1)
        term = F.lit(const) + F.lit(r) * base
        if j > 0:
            term = term + F.lit(float(j)) * share
        nb.append(F.exp(term))
    probs = []
    cum = F.lit(0.0)
    for k in range(max_k):
        w1 = math.exp(math.lgamma(a) + math.lgamma(b + k) - math.lgamma(a + b + k) - lb_ab)
        p = F.lit(w1) * nb[k]
        if k > 0:
            w2 = math.exp(math.lgamma(a + 1) + math.lgamma(b + k - 1) - math.lgamma(a + b + k)
                          - lb_ab)
            p = p + F.lit(w2) * (F.lit(1.0) - cum)
        cum = cum + nb[k]
        probs.append(p)
    rest = F.lit(1.0)
    for p in probs:
        rest = rest - p
    return probs + [rest]


def frequency_calibration(summary: DataFrame, params: BetaGeoParams,
                          max_frequency: int = 7) -> DataFrame:
    """Observed against expected customers per purchase count 0..max_frequency (the
    last bucket open-ended). Expected counts are summed per distinct age T, so the
    probability expressions run once per age, not once per customer."""
    spark = summary.sparkSession
    ages = summary.groupBy("T").agg(F.count(F.lit(1)).alias("_n"))
    probs = purchase_count_probabilities(F.col("T"), params, max_frequency)
    expected = ages.agg(*[F.sum(F.col("_n") * p).alias(f"e{k}") for k, p in enumerate(probs)]
                        ).collect()[0]
    bucket = F.least(F.col("x"), F.lit(max_frequency)).cast("int")
    observed = {r[0]: r[1] for r in summary.groupBy(bucket.alias("k")).count().collect()}
    rows = [(k, int(observed.get(k, 0)), float(expected[f"e{k}"] or 0.0))
            for k in range(max_frequency + 1)]
    return spark.createDataFrame(rows, "k int, observed bigint, expected double")


# ---------------------------------------------------------------------------
# Gamma-Gamma
# ---------------------------------------------------------------------------

def spend_objective(data: DataFrame, v: float, penalizer: float) -> Callable[[float, float, float], float]:
    """The Gamma-Gamma objective as a function of (p, q, v), exact to second order around ``v``.

    Only ln(x·m + v) ties the parameters to single customers. One grouped aggregate sums it and
    its first two derivatives per purchase count x; p and q need no further pass over the data.
    """
    spent = F.col("x") * F.col("m") + F.lit(v)
    rows = data.groupBy("x").agg(
        F.count(F.lit(1)), F.sum(F.log("m")), F.sum(F.log(spent)), F.sum(1 / spent),
        F.sum(1 / (spent * spent))).collect()
    x, n, log_m, log_spent, slope, bend = np.array(rows, float).reshape(-1, 6).T
    log_gamma_of = np.vectorize(math.lgamma, otypes=[float])

    def objective(p: float, q: float, at: float) -> float:
        logs = log_spent + slope * (at - v) - bend * (at - v) ** 2 / 2
        loglik = (n * (log_gamma_of(p * x + q) - log_gamma_of(p * x) - math.lgamma(q)
                       + q * math.log(at) + p * x * np.log(x))
                  + (p * x - 1) * log_m - (p * x + q) * logs)
        return float(-loglik.sum() / n.sum() + penalizer * (p * p + q * q + at * at))

    return objective


def fit_gamma_gamma(summary: DataFrame, penalizer: float = DEFAULT_PENALIZER,
                    start: tuple[float, ...] = (1.0, 1.0, 1.0)) -> GammaGammaParams:
    """Penalised maximum likelihood for p, q, v over the summarised customers.

    Every step costs one aggregate at a new v. Without customers the start is returned.
    """
    data = summary.select("x", "m").persist(StorageLevel.MEMORY_AND_DISK)
    if data.isEmpty():
        return GammaGammaParams(*start)
    u, obj, _ = minimize_profile(lambda v: spend_objective(data, v, penalizer),
                                 [math.log(s) for s in start])
    data.unpersist()
    return GammaGammaParams(*(math.exp(x) for x in u), obj)


def expected_order_value(x: Column, m: Column, params: GammaGammaParams) -> Column:
    """Expected spend per purchase: p·(v + x·m) / (p·x + q − 1)."""
    xd = x.cast("double")
    return (F.lit(params.p) * (F.lit(params.v) + xd * m)
            / (F.lit(params.p) * xd + F.lit(params.q - 1.0)))


def discounted(expected: Sequence[Column], discount: float) -> Column:
    """Purchases expected up to the end of each month, E(i), with each month's discounted: Σ_i [E(i) − E(i−1)]/(1+d)^i."""
    total = F.lit(0.0)
    prev = F.lit(0.0)
    for i, cur in enumerate(expected, start=1):
        total = total + (cur - prev) / F.lit((1.0 + discount) ** i)
        prev = cur
    return total


def discounted_purchases(x: Column, t_x: Column, T: Column, bg: BetaGeoParams, months: int = 6,
                         discount: float = 0.01) -> Column:
    """Expected purchases over ``months`` of 4.345 weeks, :func:`discounted`."""
    return discounted([expected_purchases(x, t_x, T, WEEKS_PER_MONTH * i, bg) for i in range(1, months + 1)], discount)


def predicted_clv(x: Column, t_x: Column, T: Column, m: Column, bg: BetaGeoParams,
                  gg: GammaGammaParams, months: int = 6, discount: float = 0.01) -> Column:
    """Discounted value over ``months``: expected order value times :func:`discounted_purchases`."""
    return expected_order_value(x, m, gg) * discounted_purchases(x, t_x, T, bg, months, discount)


# Parameter estimates published with the two model papers (CDNOW data, weeks),
# used for scoring with fixed models.
PUBLISHED_BG = BetaGeoParams(r=0.243, alpha=4.414, a=0.793, b=2.426)
PUBLISHED_GG = GammaGammaParams(p=6.25, q=3.74, v=15.44)


def params_frame(spark, params) -> DataFrame:
    fields = [f for f in params.__dataclass_fields__]
    return spark.createDataFrame([tuple(float(getattr(params, f)) for f in fields)],
                                 ", ".join(f"{f} double" for f in fields))


# ---------------------------------------------------------------------------
# Tiers and jobs over a data folder.
# ---------------------------------------------------------------------------

FORECAST_WEEKS = (1, 4, 12, 24, 48)


def summary_of(spark, data_dir: str, sheet: str = "2010-2011",
               country: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(prepared lines, persisted lifetime summary). Fences are measured on all
    countries before the optional country filter."""
    from clientele.plans.lines import prepared_lines
    lines = prepared_lines(spark, data_dir, sheet)
    if country is not None:
        lines = lines.where(F.col("country") == F.lit(country))
    summary = lifetime_summary(lines).persist(StorageLevel.MEMORY_AND_DISK)
    return lines, summary


def _cols():
    return F.col("x"), F.col("t_x"), F.col("T"), F.col("m")


def lifetime_summary_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Inputs of the lifetime models per repeat customer."""
    return summary_of(spark, data_dir, sheet)[1]


def fit_bgnbd_job(spark, data_dir: str, sheet: str = "2010-2011",
                  penalizer: float = DEFAULT_PENALIZER) -> DataFrame:
    """Fitted purchase-model parameters and the objective at them."""
    return params_frame(spark, fit_bgnbd(summary_of(spark, data_dir, sheet)[1], penalizer))


def fit_gamma_gamma_job(spark, data_dir: str, sheet: str = "2010-2011",
                        penalizer: float = DEFAULT_PENALIZER) -> DataFrame:
    """Fitted spend-model parameters and the objective at them."""
    return params_frame(spark, fit_gamma_gamma(summary_of(spark, data_dir, sheet)[1], penalizer))


def repeat_day_summary(lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per customer, one-time buyers included: ``x`` purchase days after the first,
    ``t_x`` weeks from the first to the last of them, ``T`` weeks since the first.

    A purchase day is a calendar date with a line, however many invoices it has. ``T`` runs to
    ``as_of``, by default two days after the latest line.
    """
    from clientele.plans.rfm import ANALYSIS_OFFSET_DAYS
    days = (lines.where(F.col("customer_id").isNotNull())
            .select("customer_id", F.to_date("invoice_date").alias("day")).distinct())
    per_customer = days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("x"), F.min("day").alias("first"),
        F.max("day").alias("last")).persist(StorageLevel.MEMORY_AND_DISK)
    if as_of is None:
        latest = per_customer.agg(F.max("last")).collect()[0][0]
        end = F.date_add(F.lit(latest).cast("date"), ANALYSIS_OFFSET_DAYS)
    else:
        end = F.lit(as_of)
    return per_customer.select(
        "customer_id", "x", (F.date_diff("last", "first") / DAYS_PER_WEEK).alias("t_x"),
        (F.date_diff(end, "first") / DAYS_PER_WEEK).alias("T"))


def fit_repeat_purchases_job(spark, data_dir: str, sheet: str = "2010-2011",
                             penalizer: float = DEFAULT_PENALIZER) -> DataFrame:
    """Purchase-model parameters fitted to repeat purchase days of all customers."""
    from clientele.plans.lines import prepared_lines
    summary = repeat_day_summary(prepared_lines(spark, data_dir, sheet))
    return params_frame(spark, fit_bgnbd(summary, penalizer))


def predicted_clv_horizons_job(spark, data_dir: str, sheet: str = "2010-2011",
                               country: str = "United Kingdom", bg_penalizer: float = 0.001,
                               gg_penalizer: float = DEFAULT_PENALIZER,
                               horizons: Sequence[int] = (1, 6, 12)) -> DataFrame:
    """Predicted value of one country's customers over several months, side by side."""
    _, summary = summary_of(spark, data_dir, sheet, country)
    bg, gg = fit_bgnbd(summary, bg_penalizer), fit_gamma_gamma(summary, gg_penalizer)
    return summary.select("customer_id", *[
        predicted_clv(*_cols(), bg, gg, months).alias(f"clv_{months}m") for months in horizons])


def expected_purchases_fixed_job(spark, data_dir: str, sheet: str = "2010-2011",
                                 params: BetaGeoParams = PUBLISHED_BG) -> DataFrame:
    """Expected purchases in 4 and 12 weeks under given purchase parameters."""
    x, t_x, T, _ = _cols()
    return summary_of(spark, data_dir, sheet)[1].select(
        "customer_id", expected_purchases(x, t_x, T, 4, params).alias("exp_4"),
        expected_purchases(x, t_x, T, 12, params).alias("exp_12"))


def purchase_count_calibration_job(spark, data_dir: str, sheet: str = "2010-2011",
                                   params: BetaGeoParams = PUBLISHED_BG) -> DataFrame:
    """Observed against expected customers per purchase count."""
    return frequency_calibration(summary_of(spark, data_dir, sheet)[1], params)


def expected_order_value_fixed_job(spark, data_dir: str, sheet: str = "2010-2011",
                                   params: GammaGammaParams = PUBLISHED_GG) -> DataFrame:
    """Expected spend per order under given spend parameters, beside the mean."""
    x, _, _, m = _cols()
    return summary_of(spark, data_dir, sheet)[1].select(
        "customer_id", "m", expected_order_value(x, m, params).alias("expected_average_profit"))


def predicted_clv_fixed_job(spark, data_dir: str, sheet: str = "2010-2011",
                            months: int = 6, discount: float = 0.01) -> DataFrame:
    """Six-month discounted value under given parameters."""
    return summary_of(spark, data_dir, sheet)[1].select(
        "customer_id", predicted_clv(*_cols(), PUBLISHED_BG, PUBLISHED_GG, months, discount)
        .alias("clv"))


def forecast(summary: DataFrame, params: BetaGeoParams,
             weeks=FORECAST_WEEKS) -> DataFrame:
    return with_expected_purchases(summary, weeks, params).select("customer_id", *[
        F.col("expected")[i].alias(f"exp_{w}w") for i, w in enumerate(weeks)])


def purchase_forecast_job(spark, data_dir: str, sheet: str = "2010-2011",
                          out_dir: str | None = None) -> DataFrame:
    """Expected purchases over 1..48 weeks from the fitted purchase model; the
    company totals per horizon are written under ``out_dir``."""
    from clientele.session import output_dir
    from clientele.sources.export import export_table
    summary = summary_of(spark, data_dir, sheet)[1]
    fc = forecast(summary, fit_bgnbd(summary)).persist(StorageLevel.MEMORY_AND_DISK)
    totals = fc.agg(*[F.sum(f"exp_{w}w").alias(f"total_{w}w") for w in FORECAST_WEEKS])
    export_table(totals, out_dir or output_dir(spark, "purchase_forecast_totals"), "csv")
    return fc


def predicted_value(summary: DataFrame, bg: BetaGeoParams, gg: GammaGammaParams,
                    months: int = 6, discount: float = 0.01) -> DataFrame:
    """Per customer: expected purchases in 4 and 12 weeks, expected order value and
    the discounted ``months``-month value ``cltv_p``."""
    x, _, _, m = _cols()
    weeks = [4.0, 12.0, *[WEEKS_PER_MONTH * i for i in range(1, months + 1)]]
    expected = [F.col("expected")[i] for i in range(len(weeks))]
    return with_expected_purchases(summary, weeks, bg).select(
        "customer_id", "x", "t_x", "T", "t_x_days", "T_days", "m",
        expected[0].alias("exp_sales_1_month"), expected[1].alias("exp_sales_3_month"),
        expected_order_value(x, m, gg).alias("expected_average_profit"),
        (expected_order_value(x, m, gg) * discounted(expected[2:], discount)).alias("cltv_p"))


def predicted_value_tiers(summary: DataFrame, bg: BetaGeoParams,
                          gg: GammaGammaParams) -> DataFrame:
    """:func:`predicted_value` with ``scaled_cltv_p`` (1..100) and tertiles C, B, A."""
    from clientele.plans.cltv import TERTILE_LABELS, value_tiers
    from clientele.plans.rfm import minmax_scale
    scored = predicted_value(summary, bg, gg).persist(StorageLevel.MEMORY_AND_DISK)
    scaled = minmax_scale(scored, "cltv_p", "scaled_cltv_p")
    return value_tiers(scaled, "scaled_cltv_p", TERTILE_LABELS, out="cltv_p_segment")


def fitted_tiers(spark, data_dir: str, sheet: str = "2010-2011",
                 penalizer: float = DEFAULT_PENALIZER) -> tuple[DataFrame, DataFrame]:
    """(prepared lines, predicted value tiers of all repeat customers)."""
    lines, summary = summary_of(spark, data_dir, sheet)
    bg = fit_bgnbd(summary, penalizer)
    gg = fit_gamma_gamma(summary, penalizer)
    return lines, predicted_value_tiers(summary, bg, gg).persist(StorageLevel.MEMORY_AND_DISK)


def predicted_clv_tiers_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Predicted six-month value from both fitted models, scaled and tertiled."""
    return fitted_tiers(spark, data_dir, sheet)[1].select(
        "customer_id", "exp_sales_1_month", "exp_sales_3_month", "expected_average_profit",
        "cltv_p", "scaled_cltv_p", "cltv_p_segment")


def capped_quartiles(df: DataFrame, value: str, key: str = "customer_id",
                     p_top: float = 0.2) -> DataFrame:
    """``<value>_capped`` clipped at q99 + 1.5·(q99 − q01), quartile ``segment`` D..A
    of it and ``top_flag`` for the floor(n·p_top) largest (ties by key)."""
    from clientele.operators.cleaning import cap_outliers, outlier_bounds
    from clientele.plans.cltv import QUARTILE_LABELS, value_tiers
    from clientele.plans.rfm import flag_top_fraction
    capped_name = "clv_capped"
    base = df.withColumn(capped_name, F.col(value)).persist(StorageLevel.MEMORY_AND_DISK)
    fences = outlier_bounds(base, [capped_name])
    capped = cap_outliers(base, fences).persist(StorageLevel.MEMORY_AND_DISK)
    tiered = value_tiers(capped, capped_name, QUARTILE_LABELS, out="segment")
    flagged, _, _ = flag_top_fraction(tiered, capped_name, key, p_top)
    return flagged


def customer_value_tiers_quartile_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Predicted value capped at its fence, quartiles D..A and a top-20% flag."""
    tiers = fitted_tiers(spark, data_dir, sheet)[1]
    return capped_quartiles(tiers, "cltv_p").select("customer_id", "clv_capped", "segment",
                                                    "top_flag")


def cltv_prediction_report_job(spark, data_dir: str, sheet: str = "2010-2011",
                               country: str = "United Kingdom", bg_penalizer: float = 0.001,
                               gg_penalizer: float = DEFAULT_PENALIZER,
                               out_dir: str | None = None) -> DataFrame:
    """Six-month value for one country's customers, capped, quartiled and flagged.

    Writes the company-wide expected purchases per horizon and the value share of
    the top 20% under ``out_dir``.
    """
    from clientele.plans.rfm import value_concentration
    from clientele.session import output_dir
    from clientele.sources.export import export_table
    _, summary = summary_of(spark, data_dir, sheet, country)
    bg = fit_bgnbd(summary, bg_penalizer)
    gg = fit_gamma_gamma(summary, gg_penalizer)
    scored = predicted_value(summary, bg, gg).withColumnRenamed("cltv_p", "clv") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    report = capped_quartiles(scored, "clv").persist(StorageLevel.MEMORY_AND_DISK)
    base = out_dir or output_dir(spark, "cltv_prediction_report")
    totals = forecast(summary, bg).agg(*[F.sum(f"exp_{w}w").alias(f"total_{w}w")
                                         for w in FORECAST_WEEKS])
    export_table(totals, f"{base}/expected_purchases", "csv")
    export_table(value_concentration(report, "clv_capped", "customer_id"), f"{base}/top_share",
                 "csv")
    return report.select("customer_id", "x", "t_x", "T", "m", "exp_sales_1_month",
                         "exp_sales_3_month", "expected_average_profit", "clv", "clv_capped",
                         "segment", "top_flag")
