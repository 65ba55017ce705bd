"""Feature selection: information value, correlation pruning and p-values.

The data-heavy step is the correlation matrix, computed from one pass of
count, sums and cross sums over the WoE table (a constant column yields null
rather than a division by zero). The greedy walk over the small matrix runs on
the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from scorewright.functions.moments import cross_products


def select_by_iv(summary: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Features with IV strictly above ``threshold``, in position order."""
    kept = summary[summary["iv"] > threshold].sort_values("position")
    return kept[["position", "feature", "iv"]].reset_index(drop=True)


def correlation_matrix(woe: DataFrame, features: list[str]) -> pd.DataFrame:
    """``(feature_a, feature_b, corr)`` for every pair, a before b in ``features``
    order: the sample Pearson correlation, null when either column is constant.

    One pass computes the count, sums and cross sums of all columns; the
    correlations follow on the driver from the ``k x k`` moments.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    if not pairs:
        return pd.DataFrame(columns=["feature_a", "feature_b", "corr"])
    n, s1, s2 = cross_products(woe, features)
    mean = s1 / n
    cov = s2 / n - np.outer(mean, mean)
    var = np.diag(cov).copy()
    idx = {f: i for i, f in enumerate(features)}
    out = []
    for a, b in pairs:
        i, j = idx[a], idx[b]
        # A column is constant when its variance is zero up to rounding of its scale.
        tiny_i = var[i] <= 1e-12 * max(1.0, mean[i] ** 2)
        tiny_j = var[j] <= 1e-12 * max(1.0, mean[j] ** 2)
        if n < 2 or tiny_i or tiny_j:
            r = None
        else:
            r = float(max(-1.0, min(1.0, cov[i, j] / math.sqrt(var[i] * var[j]))))
        out.append((a, b, r))
    return pd.DataFrame(out, columns=["feature_a", "feature_b", "corr"])


def drop_correlated(features: list[str], corr: pd.DataFrame, limit: float,
                    positions: dict[str, int] | None = None) -> pd.DataFrame:
    """Walk ``features`` in order; a surviving feature removes every later
    feature whose absolute correlation with it is above ``limit``.

    Equal to the limit removes nothing, null removes nothing, a removed
    feature removes nothing, and the earlier feature always wins.
    """
    lookup = {}
    for r in corr.itertuples():
        if r.corr is not None and not pd.isna(r.corr):
            lookup[(r.feature_a, r.feature_b)] = float(r.corr)
            lookup[(r.feature_b, r.feature_a)] = float(r.corr)
    removed_by: dict[str, str] = {}
    for i, f in enumerate(features):
        if f in removed_by:
            continue
        for g in features[i + 1:]:
            if g in removed_by:
                continue
            c = lookup.get((f, g))
            if c is not None and abs(c) > limit:
                removed_by[g] = f
    pos = positions or {f: i for i, f in enumerate(features)}
    rows = [(pos[f], f, f not in removed_by, removed_by.get(f)) for f in features]
    return pd.DataFrame(rows, columns=["position", "feature", "kept", "removed_by"])


def select_by_p_value(stats: pd.DataFrame, order: list[str], threshold: float,
                      positions: dict[str, int] | None = None, need_one: bool = True) -> pd.DataFrame:
    """One round: drop every feature with p-value above ``threshold`` at once.

    A p-value equal to the threshold or NaN keeps the feature; the intercept
    is never a candidate. With ``need_one``, it is an error if none is kept.
    """
    p = {r.term: r.p_value for r in stats.itertuples()}
    pos = positions or {f: i for i, f in enumerate(order)}
    rows = []
    for f in order:
        pv = p.get(f)
        drop = pv is not None and not pd.isna(pv) and pv > threshold
        rows.append((pos[f], f, None if pv is None else float(pv), not drop))
    out = pd.DataFrame(rows, columns=["position", "feature", "p_value", "kept"])
    if need_one and not out["kept"].any():
        raise ValueError(f"no feature has a p-value at or below the threshold {threshold}")
    return out
