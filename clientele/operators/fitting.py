"""Penalised maximum likelihood where each objective evaluation is a Spark aggregate.

The driver holds only the parameter vector. Every job evaluates a batch of
candidate parameter vectors at once: the candidates travel as one array literal,
are exploded next to each data row and summed per candidate, so one pass over
the (persisted) customer table gives the objective at all of them. The array is
a single constant, so the generated code is the same in every iteration and
compiles once.

The search is a damped Newton method in log-parameters (parameters stay
positive): one job evaluates the finite-difference stencil for gradient and
Hessian, a second evaluates a fan of damped steps, and the best improving
candidate is taken.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_BOUND = 25.0
STENCIL_STEP = 1e-4
DAMPINGS = (0.0, 1e-6, 1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0, 100.0, 1e4)
STEP_SCALES = (1.0, 0.5, 0.25)


def batch_objective(data: DataFrame, weight: str | None,
                    loglik: Callable[[dict[str, Column]], Column],
                    names: Sequence[str], penalizer: float,
                    driver_part: Callable[[Sequence[float]], float] | None = None,
                    n_total: float | None = None
                    ) -> Callable[[list[np.ndarray]], list[float]]:
    """Build ``f(points) -> objectives`` with objective(θ) = −mean(loglik) + pen·Σθ².

    ``points`` are log-parameter vectors. ``loglik`` maps a dict of parameter
    columns to the per-row log-likelihood column (the part that needs row data);
    ``driver_part(θ)`` adds the summed terms that depend only on a small
    histogram already on the driver, with ``n_total`` the number of customers.
    """
    w = F.col(weight).cast("double") if weight is not None else F.lit(1.0)

    def evaluate(points: list[np.ndarray]) -> list[float]:
        thetas = [[float(math.exp(v)) for v in p] for p in points]
        exploded = data.select(w.alias("_w"), "*",
                               F.posexplode(F.expr(_array_literal(thetas))).alias("_k", "_th"))
        params = {n: F.col("_th")[i] for i, n in enumerate(names)}
        ll = loglik(params)
        rows = (exploded.groupBy("_k")
                .agg(F.sum(F.col("_w") * ll).alias("_s"), F.sum("_w").alias("_n"))
                .collect())
        by_k = {r["_k"]: (r["_s"], r["_n"]) for r in rows}
        out = []
        for k, th in enumerate(thetas):
            s, n = by_k.get(k, (None, None))
            if s is None or n is None or n == 0 or not math.isfinite(s):
                out.append(math.inf)
                continue
            if driver_part is not None:
                try:
                    s += driver_part(th)
                except (ValueError, OverflowError):
                    out.append(math.inf)
                    continue
                n = n_total if n_total is not None else n
            out.append(-s / n + penalizer * sum(t * t for t in th))
        return out

    return evaluate


def _array_literal(thetas: list[list[float]]) -> str:
    """The candidate vectors as one SQL array-of-arrays literal of doubles (one
    expression to parse, instead of one API call per number)."""
    return "array(" + ",".join(
        "array(" + ",".join(f"{t!r}D" for t in th) + ")" for th in thetas) + ")"


def _stencil(u: np.ndarray, h: float) -> list[np.ndarray]:
    d = len(u)
    pts = [u.copy()]
    for i in range(d):
        for s in (1, -1):
            p = u.copy()
            p[i] += s * h
            pts.append(p)
    for i, j in itertools.combinations(range(d), 2):
        for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
            p = u.copy()
            p[i] += si * h
            p[j] += sj * h
            pts.append(p)
    return pts


def _derivatives(vals: list[float], d: int, h: float) -> tuple[float, np.ndarray, np.ndarray]:
    f0 = vals[0]
    g = np.zeros(d)
    H = np.zeros((d, d))
    for i in range(d):
        fp, fm = vals[1 + 2 * i], vals[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h)
        H[i, i] = (fp - 2 * f0 + fm) / (h * h)
    base = 1 + 2 * d
    for n, (i, j) in enumerate(itertools.combinations(range(d), 2)):
        fpp, fpm, fmp, fmm = vals[base + 4 * n: base + 4 * n + 4]
        H[i, j] = H[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
    return f0, g, H


def minimize(evaluate: Callable[[list[np.ndarray]], list[float]], u0: Sequence[float],
             max_iter: int = 100, tol: float = 1e-12) -> tuple[np.ndarray, float, int]:
    """Damped Newton search in log-parameters. Returns (u, objective, iterations).

    The job that tries the candidate steps also evaluates the stencil around the
    undamped Newton step; when that step wins (the usual case near the optimum)
    the next iteration needs no stencil job of its own.
    """
    u = np.clip(np.array(u0, dtype=float), -LOG_BOUND, LOG_BOUND)
    d = len(u)
    h = STENCIL_STEP
    quiet = 0
    it = 0
    vals = None
    f_u = None
    for it in range(1, max_iter + 1):
        if vals is None:
            vals = evaluate(_stencil(u, h))
        if not all(math.isfinite(v) for v in vals):
            h /= 10
            vals = None
            if h < 1e-9:
                break
            continue
        f0, g, H = _derivatives(vals, d, h)
        f_u = f0
        pinned = ((u <= -LOG_BOUND + 1e-12) & (g > 0)) | ((u >= LOG_BOUND - 1e-12) & (g < 0))
        if pinned.any():
            g = np.where(pinned, 0.0, g)
            H = H.copy()
            H[pinned, :] = 0.0
            H[:, pinned] = 0.0
            H[pinned, pinned] = 1.0
        scale = max(1.0, float(np.max(np.abs(np.diag(H)))))
        cands = []
        for lam in DAMPINGS:
            try:
                step = np.linalg.solve(H + lam * scale * np.eye(d), -g)
            except np.linalg.LinAlgError:
                continue
            for s in STEP_SCALES:
                cands.append(np.clip(u + s * step, -LOG_BOUND, LOG_BOUND))
        gnorm = float(np.linalg.norm(g))
        if gnorm > 0:
            for s in (1.0, 0.1, 0.01, 0.001):
                cands.append(np.clip(u - s * g / gnorm, -LOG_BOUND, LOG_BOUND))
        if not cands:
            break
        lead = _stencil(cands[0], h)
        both = evaluate(cands + lead[1:])
        cvals, lead_vals = both[:len(cands)], [both[0]] + both[len(cands):]
        k = int(np.argmin(cvals))
        if cvals[k] < f0:
            improvement = f0 - cvals[k]
            u = cands[k]
            f_u = cvals[k]
            vals = lead_vals if k == 0 else None
            if improvement <= tol * max(1.0, abs(f0)):
                break
        else:
            quiet += 1
            if quiet >= 2:
                break
            h /= 10
            vals = None
    if f_u is None:
        f_u = evaluate([u])[0]
    return u, f_u, it


def minimize_profile(measure: Callable[[float], Callable[..., float]], u0: Sequence[float],
                     max_iter: int = 60, tol: float = 1e-9) -> tuple[np.ndarray, float, int]:
    """Newton search where only the last parameter needs the data.

    ``measure(v)`` returns the objective as a function of all parameters, exact to second order
    around the last one's value ``v``. The others are minimised on it at fixed ``v``, then ``v``
    takes a Newton step along that valley. Sign changes of the slope bracket the minimum, and a
    step that leaves the bracket is replaced by its middle. Returns (u, objective, steps) in
    log-parameters.
    """
    u = np.array(u0, dtype=float)
    low, high = -LOG_BOUND, LOG_BOUND
    value, step = math.inf, 0
    for step in range(1, max_iter + 1):
        local = measure(math.exp(u[-1]))

        def evaluate(points: list[np.ndarray], last: Sequence[float] = (u[-1],)) -> list[float]:
            return [local(*np.exp([*p, *last]).tolist()) for p in points]

        others, value, _ = minimize(evaluate, u[:-1])
        u[:-1] = others
        _, g, H = _derivatives(evaluate(_stencil(u, STENCIL_STEP), ()), len(u), STENCIL_STEP)
        bend = H[-1, -1] - H[-1, :-1] @ np.linalg.lstsq(H[:-1, :-1], H[:-1, -1], rcond=None)[0]
        low, high = (u[-1], high) if g[-1] < 0 else (low, u[-1])
        move = -g[-1] / bend if bend > 0 else -math.copysign(2.0, g[-1])
        target = u[-1] + float(np.clip(move, -2.0, 2.0))
        if not low <= target <= high:
            target = (low + high) / 2
        if abs(target - u[-1]) <= tol or abs(g[-1]) <= tol:
            break
        u[-1] = target
    return u, value, step
