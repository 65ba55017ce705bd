"""Selection boundaries: IV threshold, p-value threshold and greedy correlation pruning."""

import math

import pandas as pd
import pytest

from scorewright.functions.exact import largest_remainder, round_half_even_share
from scorewright.operators import selection as sel


def test_iv_threshold_is_strict():
    summary = pd.DataFrame({"feature": ["a", "b", "c"], "position": [0, 1, 2], "iv": [0.049, 0.05, 0.051]})
    assert list(sel.select_by_iv(summary, 0.05)["feature"]) == ["c"]


def test_p_value_threshold():
    stats = pd.DataFrame({"term": ["const", "a", "b", "c", "d"],
                          "p_value": [0.9, 0.049, 0.05, 0.051, math.nan]})
    out = sel.select_by_p_value(stats, ["a", "b", "c", "d"], 0.05)
    assert list(out.loc[~out["kept"], "feature"]) == ["c"]
    with pytest.raises(ValueError, match="0.05"):
        sel.select_by_p_value(stats.assign(p_value=0.9), ["a"], 0.05)


def _matrix(order):
    pairs = {("a", "b"): -0.7, ("b", "c"): 0.7, ("a", "d"): 0.6, ("a", "c"): -0.49,
             ("b", "d"): -0.42, ("c", "d"): -0.294}
    rows = []
    for i, x in enumerate(order):
        for y in order[i + 1:]:
            c = pairs.get((x, y), pairs.get((y, x)))
            rows.append((x, y, c))
    return pd.DataFrame(rows, columns=["feature_a", "feature_b", "corr"])


@pytest.mark.parametrize("order,kept", [(list("abcde"), list("acde")), (list("bacde"), list("bde"))])
def test_drop_correlated(order, kept):
    out = sel.drop_correlated(order, _matrix(order), 0.6)
    assert list(out.loc[out["kept"], "feature"]) == kept


def test_exact_quotas():
    assert [round_half_even_share(0.5, n) for n in (5, 7, 9, 11)] == [2, 4, 4, 6]
    assert sum(largest_remainder(0.2, {0: 13, 1: 2}).values()) == 3
    assert largest_remainder(0.2, {0: 5, 1: 5}) == {0: 1, 1: 1}
    assert largest_remainder(0.2, {0: 3, 1: 3}) == {0: 1, 1: 1}
    assert largest_remainder(0.2, {0: 2, 1: 2}) == {0: 1, 1: 0}
