"""Per-feature binning searches on small, already aggregated histograms.

These run inside ``applyInPandas`` on one feature at a time. Their input is
bounded by construction: at most ``max_tree_cells`` ordered units for the
tree, and at most ``max_prebins`` (or the kept categories plus one pooled
group) pre-bins for the optimal search.

* :func:`grow_tree` is a best-first one-variable classification tree with
  Gini impurity ``rows * (1 - p0^2 - p1^2)``.
* :func:`optimal_partition` enumerates every split of the ordered pre-bins
  into at most ``max_bins`` contiguous bins (40 pre-bins and 5 bins give
  92,171 candidates) and keeps the feasible one of highest IV.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

_CUT_SETS: dict[tuple[int, int], np.ndarray] = {}


def _cut_sets(p: int, k: int) -> np.ndarray:
    """All sorted choices of ``k - 1`` cut positions among ``1 .. p - 1``
    (kept per worker process, as every feature asks for the same sets)."""
    key = (p, k)
    if key not in _CUT_SETS:
        if k == 1:
            _CUT_SETS[key] = np.zeros((1, 0), dtype=np.int64)
        else:
            _CUT_SETS[key] = np.array(list(combinations(range(1, p), k - 1)), dtype=np.int64)
    return _CUT_SETS[key]


def _impurity(n: np.ndarray, e: np.ndarray) -> np.ndarray:
    n = np.asarray(n, dtype=float)
    e = np.asarray(e, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        out = 2.0 * e * (n - e) / n
    return np.where(n > 0, out, 0.0)


def _best_cut(cn: np.ndarray, ce: np.ndarray, start: int, end: int, min_rows: int, rel: float):
    """Best cut of the leaf holding units [start, end): (decrease, j) or None.

    A cut at j puts units [start, j) left. Ties within ``rel`` go to the lower j.
    """
    if end - start < 2:
        return None
    j = np.arange(start + 1, end)
    n_tot = cn[end] - cn[start]
    e_tot = ce[end] - ce[start]
    nl = cn[j] - cn[start]
    el = ce[j] - ce[start]
    nr = n_tot - nl
    er = e_tot - el
    ok = (nl >= min_rows) & (nr >= min_rows)
    if not ok.any():
        return None
    parent = float(_impurity(np.array([n_tot]), np.array([e_tot]))[0])
    dec = parent - _impurity(nl, el) - _impurity(nr, er)
    dec = np.where(ok, dec, -np.inf)
    best = float(dec.max())
    if not np.isfinite(best) or best <= rel * parent or best <= 0.0:
        return None
    tied = np.nonzero(dec >= best - rel * abs(best))[0]
    k = int(tied[0])
    return float(dec[k]), int(j[k])


def grow_tree(n: np.ndarray, e: np.ndarray, max_leaves: int, min_rows: int, rel: float = 1e-9) -> list[int]:
    """Cut positions (sorted unit indices where a new leaf starts).

    Repeatedly splits the leaf whose best cut lowers total impurity most,
    until ``max_leaves`` leaves or no cut lowers it. Ties go to the lower leaf.
    """
    n = np.asarray(n, dtype=np.int64)
    e = np.asarray(e, dtype=np.int64)
    cn = np.concatenate([[0], np.cumsum(n)])
    ce = np.concatenate([[0], np.cumsum(e)])
    leaves: list[tuple[int, int]] = [(0, len(n))]
    best = {leaves[0]: _best_cut(cn, ce, 0, len(n), min_rows, rel)}
    cuts: list[int] = []
    while len(leaves) < max_leaves:
        cands = [(lf, best[lf]) for lf in sorted(leaves) if best[lf] is not None]
        if not cands:
            break
        top = max(c[1][0] for c in cands)
        leaf, (_, j) = next(c for c in cands if c[1][0] >= top - rel * abs(top))
        leaves.remove(leaf)
        left, right = (leaf[0], j), (j, leaf[1])
        leaves += [left, right]
        best[left] = _best_cut(cn, ce, left[0], left[1], min_rows, rel)
        best[right] = _best_cut(cn, ce, right[0], right[1], min_rows, rel)
        cuts.append(j)
    return sorted(cuts)


def _iv_terms(g: np.ndarray, b: np.ndarray, g_tot: float, b_tot: float) -> np.ndarray:
    g = np.asarray(g, dtype=float)
    b = np.asarray(b, dtype=float)
    zero = (g == 0) | (b == 0)
    g = np.where(zero, g + 0.5, g)
    b = np.where(zero, b + 0.5, b)
    pg = g / g_tot
    pb = b / b_tot
    return (pg - pb) * np.log(pg / pb)


def optimal_partition(
    n: np.ndarray,
    e: np.ndarray,
    n_missing: int,
    e_missing: int,
    max_bins: int,
    min_rows: int,
    monotonic: str = "none",
    rel: float = 1e-9,
) -> list[int]:
    """Cut positions splitting ordered pre-bins into at most ``max_bins`` bins.

    Feasible: every bin holds ``min_rows`` rows and both classes, and under
    ``monotonic`` the bin event rates are non-decreasing (ascending),
    non-increasing (descending) or either (auto). The objective is the IV of
    the bins plus the missing bin, with totals over all rows. Ties within
    ``rel`` go to fewer bins, then to the lexicographically lower cut list.
    With no feasible split the result is one bin (no cuts).
    """
    n = np.asarray(n, dtype=np.int64)
    e = np.asarray(e, dtype=np.int64)
    p = len(n)
    if p <= 1:
        return []
    b_tot = float(e.sum() + e_missing)
    g_tot = float(n.sum() + n_missing) - b_tot
    if b_tot <= 0 or g_tot <= 0:
        return []
    iv_missing = float(_iv_terms([n_missing - e_missing], [e_missing], g_tot, b_tot)[0]) if n_missing > 0 else 0.0
    cn = np.concatenate([[0], np.cumsum(n)])
    ce = np.concatenate([[0], np.cumsum(e)])

    found: list[tuple[int, np.ndarray, np.ndarray]] = []  # (k, cuts, iv) per bin count
    for k in range(1, min(max_bins, p) + 1):
        cuts = _cut_sets(p, k)
        m = cuts.shape[0]
        edges = np.hstack([np.zeros((m, 1), dtype=np.int64), cuts, np.full((m, 1), p, dtype=np.int64)])
        nb = cn[edges[:, 1:]] - cn[edges[:, :-1]]
        eb = ce[edges[:, 1:]] - ce[edges[:, :-1]]
        gb = nb - eb
        ok = (nb >= min_rows).all(axis=1) & (eb > 0).all(axis=1) & (gb > 0).all(axis=1)
        if k > 1 and monotonic != "none":
            rate = eb / np.where(nb > 0, nb, 1)
            d = np.diff(rate, axis=1)
            up = (d >= 0).all(axis=1)
            down = (d <= 0).all(axis=1)
            ok &= {"ascending": up, "descending": down, "auto": up | down}[monotonic]
        if not ok.any():
            continue
        cuts, nb, eb, gb = cuts[ok], nb[ok], eb[ok], gb[ok]
        with np.errstate(divide="ignore", invalid="ignore"):
            iv = ((gb / g_tot - eb / b_tot) * np.log((gb / g_tot) / (eb / b_tot))).sum(axis=1) + iv_missing
        found.append((k, cuts, iv))
    if not found:
        return []
    best = max(float(iv.max()) for _, _, iv in found)
    for _, cuts, iv in found:
        tied = np.nonzero(iv >= best - rel * abs(best))[0]
        if len(tied):
            return [int(c) for c in cuts[int(tied[0])]]
    return []
