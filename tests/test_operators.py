"""Operators checked against brute force, plain windows or exact round trips,
on small tables built here (with nulls, repeats and a hot key)."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewright.functions.bin_search import grow_tree
from scorewright.functions.ranks import running_totals
from scorewright.operators import binning as bn
from scorewright.operators import rollups as ru
from scorewright.operators import sampling as sm
from scorewright.params import DEFAULT_PARAMS


def test_mean_of_last_n_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    pid = 0
    for key, n in [(1, 400), (2, 5), (3, 2), (4, 1)]:
        for _ in range(n):
            pid += 1
            pay = None if rng.random() < 0.2 else float(rng.integers(1, 100))
            entry = None if rng.random() < 0.1 else int(rng.integers(-50, 0))
            rows.append((key, pay, int(rng.integers(-30, 0)), entry, pid))
    rows += rows[:7]  # repeated rows count each time
    rows.append((None, 5.0, -1, -1, 10_000))  # a null key is dropped
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, AMT_PAYMENT double, DAYS_INSTALMENT bigint, "
                                     "DAYS_ENTRY_PAYMENT bigint, SK_ID_PAYMENT bigint").repartition(5)
    spec = ru.INSTALLMENTS_SPEC.last_n
    found = {r[0]: r[1] for r in ru.mean_of_last_n(df, "SK_ID_CURR", spec).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "p", "d", "e", "i"]).dropna(subset=["k"])
    pdf["e_key"] = pdf["e"].fillna(-(10**12))
    brute = {}
    for k, g in pdf.groupby("k"):
        last = g.sort_values(["d", "e_key", "i"]).tail(3)["p"].dropna()
        brute[int(k)] = float(last.mean()) if len(last) else None
    assert found.keys() == brute.keys()
    for k in brute:
        assert found[k] == pytest.approx(brute[k]) if brute[k] is not None else found[k] is None


@pytest.mark.parametrize("rows_per_bucket", [1000, 5])
def test_running_totals_match_cumsum(spark, rows_per_bucket):
    rng = np.random.default_rng(5)
    rows = [(g, float(v), int(rng.integers(1, 9))) for g in ("a", "b") for v in rng.permutation(500)]
    df = spark.createDataFrame(rows, "feature string, value double, n bigint").repartition(7)
    got = running_totals(df, "value", ["n"], ["feature"], n_buckets=8, rows_per_bucket=rows_per_bucket).toPandas()
    for g, part in got.groupby("feature"):
        part = part.sort_values("value")
        want = part["n"].cumsum() - part["n"]
        assert list(part["n_below"]) == list(want)


def test_sample_size_and_partition_independence(spark):
    for n, want in [(5, 2), (7, 4), (9, 4), (11, 6)]:
        df = spark.createDataFrame([(i, i % 2) for i in range(n)], "k bigint, y bigint")
        assert sm.sample_exact(df, "k", 0.5, 42).count() == want
    df = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(3000)], "k bigint, y bigint")
    a = {r[0] for r in sm.sample_exact(df, "k", 0.5, 42).collect()}
    b = {r[0] for r in sm.sample_exact(df.repartition(13), "k", 0.5, 42).collect()}
    assert a == b and len(a) == 1500
    split = sm.split_stratified(df.filter(F.col("k").isin(list(a))), "k", "y", 0.2, 42).toPandas()
    test = split[split["split"] == "test"]
    assert len(test) == 300  # ceil(0.2 * 1500)
    for label, group in split.groupby("y"):
        got = int((group["split"] == "test").sum())
        assert len(group) // 5 <= got <= len(group) // 5 + 1


def _brute_tree(n, e, max_leaves, min_rows):
    """Best-first growth written directly from the definition."""
    def imp(a, b):
        return 0.0 if a == 0 else 2.0 * b * (a - b) / a

    leaves = [(0, len(n))]
    cuts = []
    while len(leaves) < max_leaves:
        best = None
        for lo, hi in sorted(leaves):
            tot_n, tot_e = sum(n[lo:hi]), sum(e[lo:hi])
            for j in range(lo + 1, hi):
                ln, le = sum(n[lo:j]), sum(e[lo:j])
                if ln < min_rows or tot_n - ln < min_rows:
                    continue
                d = imp(tot_n, tot_e) - imp(ln, le) - imp(tot_n - ln, tot_e - le)
                if d > 1e-9 * imp(tot_n, tot_e) and (best is None or d > best[0] * (1 + 1e-9)):
                    best = (d, (lo, hi), j)
        if best is None:
            break
        _, (lo, hi), j = best
        leaves.remove((lo, hi))
        leaves += [(lo, j), (j, hi)]
        cuts.append(j)
    return sorted(cuts)


@pytest.mark.parametrize("seed", range(6))
def test_tree_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = rng.integers(1, 30, size=int(rng.integers(3, 25)))
    e = np.array([int(rng.integers(0, m + 1)) for m in n])
    for leaves, min_rows in [(4, 1), (40, 3), (6, int(n.sum() * 0.1) + 1)]:
        assert grow_tree(n, e, leaves, min_rows) == _brute_tree(list(n), list(e), leaves, min_rows)


def test_categorical_prebins_and_apply(spark):
    # 100 rows: A 40, B 40, " a" 10, c 8, d 1, e 1, and 5 nulls on top.
    cats = ["A"] * 40 + ["B"] * 40 + [" a"] * 10 + ["c"] * 8 + ["d"] + ["e"]
    rows = [(i, c, int(i % 3 == 0)) for i, c in enumerate(cats)] + [(100 + i, None, 0) for i in range(5)]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, cat string, TARGET bigint")
    hist = bn.categorical_histogram(df, ["cat"], "TARGET")
    pre = {r["category"]: (r["prebin"], r["is_other"]) for r in bn.prebin_categorical(hist, 0.02).collect()}
    assert pre == {"A": (0, False), "B": (1, False), " a": (2, False), "c": (3, False), "d": (4, True), "e": (4, True)}
    fit = bn.fit_binning(df)
    applied = {r["SK_ID_CURR"]: r["cat"] for r in bn.apply_bins(df, fit.bins, ["SK_ID_CURR"]).collect()}
    assert all(applied[100 + i] == -1 for i in range(5))
    unseen = spark.createDataFrame([(1, "zz", 0)], "SK_ID_CURR bigint, cat string, TARGET bigint")
    bins = fit.bins
    other = bins[(bins["feature"] == "cat") & bins["is_other"]]
    want = int(other["bin"].iloc[0]) if len(other) else -2
    assert bn.apply_bins(unseen, bins, ["SK_ID_CURR"]).collect()[0]["cat"] == want


def test_binning_reads_its_rows_once_per_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [(i, int(i % 7 == 0), float(i * i), "abc"[i % 3]) for i in range(400)]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET bigint, AMOUNT double, KIND string")
    fit = bn.fit_binning(df.mapInPandas(counted, df.schema), replace(DEFAULT_PARAMS, max_tree_cells=50))
    assert set(fit.bins["feature"]) == {"AMOUNT", "KIND"}
    assert fit.category_lists.count() > 0
    assert rows_read.value == 3 * len(rows)  # missing values, numbers, categories


def test_population_stability_by_hand(spark):
    # Expected group: bins 0/1 with 50/50 rows; actual group: 80/20.
    rows = [("e", 0)] * 50 + [("e", 1)] * 50 + [("a", 0)] * 80 + [("a", 1)] * 20
    df = spark.createDataFrame(rows, "g string, x int")
    from scorewright.operators.woe import population_stability

    got = population_stability(df, ["x"], "g", "e", "a").collect()[0]
    want = (0.8 - 0.5) * np.log(0.8 / 0.5) + (0.2 - 0.5) * np.log(0.2 / 0.5)
    assert got["psi"] == pytest.approx(want)
    assert got["n_bins"] == 2
