"""Sums of products (moment matrices) in one distributed pass.

The correlation matrix and each Newton step of the logistic fit need
``O(k^2)`` sums such as ``sum(w * x_i * x_j)``. Written as ``k^2`` SQL
aggregate expressions, planning and code generation grow with ``k^2`` and
dominate the run time. Instead each task folds its rows into one partial
vector with NumPy (``mapInPandas`` over Arrow batches, the same tree of
partial sums MLlib uses), emits that one row, and a ``groupBy`` over the
exploded entries adds the partials. The shuffle holds ``tasks x entries``
numbers whatever the row count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Kernel = Callable[[np.ndarray], np.ndarray]


def partial_sums(df: DataFrame, cols: list[str], kernel: Kernel, size: int) -> np.ndarray:
    """Sum of ``kernel(batch)`` over all row batches of ``df[cols]``.

    ``kernel`` maps an ``(rows, len(cols))`` float array to a vector of length
    ``size``; it must be additive over rows.
    """

    def fold(batches):
        acc = np.zeros(size)
        seen = False
        for pdf in batches:
            if len(pdf):
                acc += kernel(pdf.to_numpy(dtype=float))
                seen = True
        if seen:
            yield pd.DataFrame({"_p": [acc.tolist()]})

    parts = df.select(*[F.col(f"`{c}`").cast("double").alias(f"_c{i}") for i, c in enumerate(cols)]).mapInPandas(
        fold, "_p array<double>"
    )
    summed = parts.select(F.posexplode("_p").alias("_e", "_v")).groupBy("_e").agg(F.sum("_v").alias("_s"))
    out = np.zeros(size)
    for r in summed.collect():
        out[int(r["_e"])] = float(r["_s"])
    return out


def cross_products(df: DataFrame, cols: list[str]) -> tuple[float, np.ndarray, np.ndarray]:
    """Row count, column sums and the matrix of cross sums ``sum x_i x_j``."""
    k = len(cols)

    def kernel(x: np.ndarray) -> np.ndarray:
        return np.concatenate([[x.shape[0]], x.sum(axis=0), (x.T @ x).ravel()])

    sums = partial_sums(df, cols, kernel, 1 + k + k * k)
    return float(sums[0]), sums[1:k + 1], sums[k + 1:].reshape(k, k)


def logistic_kernel(beta: np.ndarray) -> Kernel:
    """Kernel over rows ``[x_1..x_k, y, w]``: ``X'WX`` (with intercept),
    score ``X'(w (y - p))`` and deviance, at coefficients ``beta``."""
    b = np.asarray(beta, dtype=float)

    def kernel(a: np.ndarray) -> np.ndarray:
        x = np.hstack([np.ones((a.shape[0], 1)), a[:, :-2]])
        y = a[:, -2]
        w = a[:, -1]
        eta = x @ b
        mu = 1.0 / (1.0 + np.exp(-eta))
        h = x.T @ (x * (w * mu * (1.0 - mu))[:, None])
        g = x.T @ (w * (y - mu))
        # log-likelihood through eta: finite for any eta
        loglik = y * eta - np.maximum(eta, 0.0) - np.log1p(np.exp(-np.abs(eta)))
        return np.concatenate([h.ravel(), g, [-2.0 * float((w * loglik).sum())]])

    return kernel
