"""The per-feature searches against golden cases and brute force."""

from itertools import combinations

import numpy as np
import pytest

from scorewright.functions.bin_search import _iv_terms, grow_tree, optimal_partition

# 50 rows per value; events per value.
CASE_A = [2, 6, 4, 15, 20, 33]
CASE_B = [5, 30, 5]


def _iv(n, e, cuts):
    edges = [0, *cuts, len(n)]
    nb = np.array([sum(n[a:b]) for a, b in zip(edges[:-1], edges[1:])])
    eb = np.array([sum(e[a:b]) for a, b in zip(edges[:-1], edges[1:])])
    b_tot = sum(e)
    g_tot = sum(n) - b_tot
    return float(_iv_terms(nb - eb, eb, g_tot, b_tot).sum())


@pytest.mark.parametrize(
    "events,max_bins,mono,cuts,iv",
    [
        (CASE_A, 2, "auto", [3], 1.076315),
        (CASE_A, 3, "auto", [3, 5], 1.300088),
        (CASE_A, 5, "auto", [1, 3, 4, 5], 1.390362),
        (CASE_B, 3, "none", [1, 2], 1.478801),
        (CASE_B, 3, "auto", [1], 0.448348),
    ],
)
def test_optimal_golden(events, max_bins, mono, cuts, iv):
    n = np.full(len(events), 50)
    got = optimal_partition(n, np.array(events), 0, 0, max_bins, 15, mono)
    assert got == cuts
    assert _iv(n, events, got) == pytest.approx(iv, abs=1e-6)


def test_tree_first_cut():
    n = np.full(6, 50)
    assert grow_tree(n, np.array(CASE_A), 2, 1) == [3]


def _brute(n, e, max_bins, min_rows, mono):
    p = len(n)
    best = None
    for k in range(1, max_bins + 1):
        for cuts in combinations(range(1, p), k - 1):
            edges = [0, *cuts, p]
            nb = [sum(n[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            eb = [sum(e[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            if min(nb) < min_rows or any(x == 0 or x == m for x, m in zip(eb, nb)):
                continue
            rates = [x / m for x, m in zip(eb, nb)]
            up = all(a <= b for a, b in zip(rates, rates[1:]))
            down = all(a >= b for a, b in zip(rates, rates[1:]))
            if mono == "auto" and not (up or down):
                continue
            iv = _iv(n, e, list(cuts))
            if best is None or iv > best[0] * (1 + 1e-9):
                best = (iv, list(cuts))
    return best[1] if best else []


@pytest.mark.parametrize("seed", range(12))
def test_optimal_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    p = int(rng.integers(2, 9))
    n = rng.integers(5, 60, size=p)
    e = np.array([int(rng.integers(0, m + 1)) for m in n])
    for mono in ("none", "auto"):
        got = optimal_partition(n, e, 0, 0, 4, int(0.05 * n.sum()) + 1, mono)
        assert got == _brute(list(n), list(e), 4, int(0.05 * n.sum()) + 1, mono)
