"""Special functions as native column expressions (Spark SQL has no log-gamma).

Everything here compiles to JVM expressions, so model likelihoods and forecasts
are evaluated by executors inside ordinary aggregates and projections.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos approximation of the gamma function, g = 7, nine coefficients
# (the widely published double-precision set).
LANCZOS_G = 7.0
LANCZOS_COEFFS = [
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
]
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def _lgamma_ge1(z: Column) -> Column:
    """ln Γ(z) for z >= 1 by the Lanczos series."""
    zm = z - F.lit(1.0)
    series = F.lit(LANCZOS_COEFFS[0])
    for i, c in enumerate(LANCZOS_COEFFS[1:], start=1):
        series = series + F.lit(c) / (zm + F.lit(float(i)))
    t = zm + F.lit(LANCZOS_G + 0.5)
    return F.lit(_HALF_LOG_2PI) + (zm + F.lit(0.5)) * F.log(t) - t + F.log(series)


def log_gamma(z: Column) -> Column:
    """ln Γ(z) for z > 0, relative accuracy about 1e-15.

    Arguments below 1 use Γ(z) = Γ(z + 1) / z so that the series always sees z >= 1.
    """
    return F.when(z < F.lit(1.0), _lgamma_ge1(z + F.lit(1.0)) - F.log(z)).otherwise(_lgamma_ge1(z))


def log_beta(a: Column, b: Column) -> Column:
    """ln B(a, b)."""
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def lanczos_lgamma(z: float) -> float:
    """Python twin of :func:`log_gamma`, for checks."""
    if z < 1.0:
        return lanczos_lgamma(z + 1.0) - math.log(z)
    zm = z - 1.0
    series = LANCZOS_COEFFS[0] + sum(c / (zm + i) for i, c in enumerate(LANCZOS_COEFFS[1:], 1))
    t = zm + LANCZOS_G + 0.5
    return _HALF_LOG_2PI + (zm + 0.5) * math.log(t) - t + math.log(series)


def hyp2f1_series(a: Column, b: Column, c: Column, z: Column, n_terms: Column) -> Column:
    """Gauss hypergeometric 2F1(a, b; c; z) summed over ``n_terms`` terms, for 0 <= z < 1.

    u_0 = 1, u_(j+1) = u_j (a + j)(b + j) z / ((c + j)(j + 1)); the sum runs as a
    higher-order ``aggregate`` over ``sequence(0, n_terms - 1)`` inside the JVM.
    """
    init = F.struct(F.lit(1.0).alias("u"), F.lit(1.0).alias("s"))

    def step(acc, j):
        jd = j.cast("double")
        u = acc["u"] * (a + jd) * (b + jd) * z / ((c + jd) * (jd + F.lit(1.0)))
        return F.struct(u.alias("u"), (acc["s"] + u).alias("s"))

    return F.aggregate(F.sequence(F.lit(0), n_terms - F.lit(1)), init, step, lambda acc: acc["s"])


def series_terms(z: Column, eps: float = 1e-17, floor: int = 12) -> Column:
    """Terms needed for a geometric-rate series in ``z`` to fall below ``eps``."""
    needed = F.ceil(F.lit(math.log(eps)) / F.log(F.greatest(z, F.lit(1e-300)))) + F.lit(floor)
    return F.greatest(needed, F.lit(floor)).cast("int")
