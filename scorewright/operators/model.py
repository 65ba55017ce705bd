"""The scorecard's logistic regression and scoring.

The fit is Newton-Raphson on the binomial likelihood (no penalty), each
iteration one distributed pass, with Wald standard errors, z values and
p-values at the optimum. Each pass adds up its sums per task, so rows are never
shuffled. A step that would lower the likelihood is halved until it doesn't.

Scoring is a single projection: bin, look up the WoE, add up the logit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.moments import logistic_kernel, partial_sums
from scorewright.operators.binning import bin_expression
from scorewright.operators.woe import woe_expression
from scorewright.params import DEFAULT_PARAMS, ScorecardParams

CONST = "const"
COEF_COLUMNS = ["term", "coef", "std_err", "z", "p_value"]


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _gram_checks(h: np.ndarray, features: list[str]) -> None:
    """Fail, naming the columns, when a feature is constant or the features are
    collinear with each other and the intercept.

    ``h`` is ``X'WX`` for a constant weight, i.e. a scaled Gram matrix of
    ``[1, x_1, ..., x_k]``.
    """
    n = h[0, 0]
    mean = h[0, 1:] / n
    cov = h[1:, 1:] / n - np.outer(mean, mean)
    var = np.maximum(np.diag(cov), 0.0)
    constant = [f for f, v, m in zip(features, var, mean) if v <= 1e-12 * max(1.0, m * m)]
    if constant:
        raise ValueError(f"cannot fit the scorecard: constant columns {constant}")
    d = np.sqrt(var)
    vals, vecs = np.linalg.eigh(cov / np.outer(d, d))
    if vals[0] < 1e-10:
        v = vecs[:, 0]
        involved = [features[i] for i in range(len(features)) if abs(v[i]) > 1e-6]
        raise ValueError(f"cannot fit the scorecard: collinear columns {involved}")


def normal_two_sided_p(z: float) -> float:
    """2 * (1 - Phi(|z|)) computed without cancellation."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _newton_sums(rows: DataFrame, features: list[str], beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One pass at ``beta``: Hessian ``X'WX``, score ``X'(y - p)`` and deviance,
    folded per task with NumPy and summed across tasks."""
    k = len(features)
    size = (k + 1) * (k + 1) + (k + 1) + 1
    sums = partial_sums(rows, [*features, "_y", "_w"], logistic_kernel(beta), size)
    h = sums[: (k + 1) * (k + 1)].reshape(k + 1, k + 1)
    g = sums[(k + 1) * (k + 1): -1]
    return h, g, float(sums[-1])


def fit_logistic(woe: DataFrame, features: list[str], label: str, params: ScorecardParams = DEFAULT_PARAMS) -> pd.DataFrame:
    """Unpenalised maximum-likelihood logistic fit with an intercept.

    Newton-Raphson (iteratively reweighted least squares) from zero: every
    iteration is one pass over the rows giving ``X'WX``, the score vector and the
    deviance; the small ``(k+1) x (k+1)`` system is solved on the driver. The
    first pass, at constant weights, also checks the design for constant and
    collinear columns. Standard errors are ``sqrt(diag((X'WX)^-1))`` at the
    optimum, ``z = coef / se`` and ``p = 2 (1 - Phi(|z|))``.

    Data are separated when, on the way up, the rows stop telling anything about
    some direction: all their fitted probabilities along it reach 0 or 1. The size
    of a coefficient plays no part.

    Returns ``term, coef, std_err, z, p_value`` with ``const`` first. Raises,
    naming the columns, when a column is constant or collinear, or when the
    likelihood has no finite maximum (separated data: coefficients diverge).
    """
    if not features:
        raise ValueError("cannot fit the scorecard without features")
    rows = woe.select(*[_q(f) for f in features], _q(label).alias("_y"), F.lit(1.0).alias("_w")).persist()
    try:
        beta = np.zeros(len(features) + 1)
        h, g, deviance = _newton_sums(rows, features, beta)
        _gram_checks(h, features)
        n, events = h[0, 0] * 4.0, g[0] + h[0, 0] * 2.0  # at beta = 0: weight 1/4, residual y - 1/2
        if events <= 0.5 or events >= n - 0.5:
            raise ValueError("cannot fit the scorecard: the label has a single class")
        scale = np.sqrt(np.diag(h))
        informed = np.linalg.eigvalsh(h / np.outer(scale, scale))[0]
        while True:
            values, directions = np.linalg.eigh(h / np.outer(scale, scale))
            if values[0] < 1e-9 * informed:
                along = np.abs(directions[1:, 0])
                apart = [f for f, a in zip(features, along) if a > 0.01 * max(along.max(), 1e-12)]
                raise ValueError(f"the likelihood has no finite maximum (separated data) for columns {apart}")
            step = np.linalg.solve(h, g)
            if np.max(np.abs(step)) <= params.tol * (1.0 + np.max(np.abs(beta))):
                break
            ahead = _newton_sums(rows, features, beta + step)
            while not ahead[2] <= deviance * (1 + 1e-12) and np.max(np.abs(step)) > params.tol:
                step = step / 2
                ahead = _newton_sums(rows, features, beta + step)
            beta = beta + step
            h, g, deviance = ahead
        cov = np.linalg.inv(h)
        se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    finally:
        rows.unpersist()
    table = []
    for term, c, s in zip([CONST, *features], beta, se):
        z = c / s if s > 0 else float("nan")
        table.append((term, float(c), float(s), float(z), normal_two_sided_p(z)))
    return pd.DataFrame(table, columns=COEF_COLUMNS)


def fit_penalised(woe: DataFrame, feature_sets: list[list[str]], label: str, penalty: float = 1.0,
                  params: ScorecardParams = DEFAULT_PARAMS) -> list[pd.DataFrame]:
    """One logistic fit per feature set, with a squared penalty on every
    coefficient but the intercept: minimises ``deviance / 2 + penalty / 2 * sum(coef^2)``.

    The penalty gives separated, constant and collinear columns a finite, single
    optimum. All sets are fitted together: a Newton step of all of them is one
    pass over the rows. An empty set gives the intercept alone. Each table has the
    columns of :func:`fit_logistic`; standard errors come from the information
    ``X'WX`` at the optimum, without the penalty. Fails when the label has a single class.
    """
    columns = list(dict.fromkeys(f for features in feature_sets for f in features))
    places = [[0, *[columns.index(f) + 1 for f in features]] for features in feature_sets]
    ridges = [np.diag([0.0, *[penalty] * len(features)]) for features in feature_sets]
    rows = woe.select(*[_q(f) for f in columns], _q(label).alias("_y"), F.lit(1.0).alias("_w")).persist()

    def sums(betas: list[np.ndarray], some: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
        """Hessian, gradient and twice the loss of the fits in ``some``, penalty included."""
        kernels = [(np.array(places[m][1:], dtype=int) - 1, logistic_kernel(betas[m])) for m in some]
        kernel = lambda a: np.concatenate([k(np.hstack([a[:, own], a[:, -2:]])) for own, k in kernels])
        sizes = [len(places[m]) ** 2 + len(places[m]) + 1 for m in some]
        parts = np.split(partial_sums(rows, [*columns, "_y", "_w"], kernel, sum(sizes)), np.cumsum(sizes)[:-1])
        out = {}
        for m, part in zip(some, parts):
            k, b = len(places[m]), betas[m]
            h, g = part[: k * k].reshape(k, k), part[k * k: -1]
            out[m] = h, g - ridges[m] @ b, float(part[-1] + b @ ridges[m] @ b)
        return out

    try:
        betas = [np.zeros(len(p)) for p in places]
        at = sums(betas, list(range(len(places))))
        for h, g, _ in at.values():
            if not 0.5 < g[0] + 2 * h[0, 0] < 4 * h[0, 0] - 0.5:  # at zero: weight 1/4, residual y - 1/2
                raise ValueError("cannot fit the scorecard: the label has a single class")
        steps = {m: np.linalg.solve(at[m][0] + ridges[m], at[m][1]) for m in at}
        while moving := [m for m, s in steps.items() if np.max(np.abs(s)) > params.tol * (1 + np.max(np.abs(betas[m])))]:
            ahead = sums([b + steps[m] for m, b in enumerate(betas)], moving)
            for m in moving:
                if ahead[m][2] <= at[m][2] * (1 + 1e-12):
                    betas[m], at[m] = betas[m] + steps[m], ahead[m]
                    steps[m] = np.linalg.solve(at[m][0] + ridges[m], at[m][1])
                else:
                    steps[m] = steps[m] / 2
    finally:
        rows.unpersist()
    tables = []
    for m, features in enumerate(feature_sets):
        errors = np.sqrt(np.maximum(np.diag(np.linalg.pinv(at[m][0], hermitian=True)), 0.0))
        z = [float(b / e) if e > 0 else float("nan") for b, e in zip(betas[m], errors)]
        table = zip([CONST, *features], betas[m].tolist(), errors.tolist(), z, map(normal_two_sided_p, z))
        tables.append(pd.DataFrame(list(table), columns=COEF_COLUMNS))
    return tables


def logit_expression(coefs: pd.DataFrame, bins: pd.DataFrame, woe: pd.DataFrame, digits: int,
                     from_bins: bool = False) -> Column:
    """const + sum of coef * WoE over the model's features, from raw values
    (or from bin columns when ``from_bins``)."""
    const = float(coefs.loc[coefs["term"] == CONST, "coef"].iloc[0])
    expr = F.lit(const)
    for r in coefs[coefs["term"] != CONST].itertuples():
        f = r.term
        enc = woe[woe["feature"] == f]
        if from_bins:
            w = woe_expression(f, enc)
        else:
            fb = bins[bins["feature"] == f]
            kind = fb["kind"].iloc[0]
            b = bin_expression(f, kind, fb, digits)
            pairs = []
            for e in enc.itertuples():
                pairs += [F.lit(int(e.bin)), F.lit(float(e.woe))]
            w = F.coalesce(F.try_element_at(F.create_map(*pairs), b), F.lit(0.0)) if pairs else F.lit(0.0)
        expr = expr + F.lit(float(r.coef)) * w
    return expr


def linear_expression(coefs: pd.DataFrame) -> Column:
    """The logit of a row that already holds the WoE of the model's features."""
    terms = [F.lit(float(r.coef)) * (F.lit(1.0) if r.term == CONST else _q(r.term)) for r in coefs.itertuples()]
    return sum(terms[1:], terms[0])


def probability(logit: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def score(df: DataFrame, key: str, coefs: pd.DataFrame, bins: pd.DataFrame, woe: pd.DataFrame,
          params: ScorecardParams = DEFAULT_PARAMS, extra: list[str] = ()) -> DataFrame:
    """``key, *extra, logit, probability, prediction`` for every row of raw features."""
    lg = logit_expression(coefs, bins, woe, params.round_digits)
    out = df.select(_q(key), *[_q(c) for c in extra], lg.alias("logit"))
    p = probability(F.col("logit"))
    return out.select(
        key, *extra, "logit", p.alias("probability"), (p > F.lit(0.5)).cast("int").alias("prediction")
    )
