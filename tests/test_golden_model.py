"""Golden cases for WoE, the logistic fit, metrics and points on a 150-row table."""

import math

import pandas as pd
import pytest

from scorewright.operators import metrics as mt
from scorewright.operators import model as md
from scorewright.operators import points as pt
from scorewright.operators import woe as we

# Three bins with (non-events, events): (45, 5), (35, 15), (20, 30).
COUNTS = [(0, 45, 5), (1, 35, 15), (2, 20, 30)]


@pytest.fixture(scope="module")
def binned(spark):
    rows, i = [], 0
    for b, good, bad in COUNTS:
        for lab, k in ((0, good), (1, bad)):
            for _ in range(k):
                rows.append((i, b, lab))
                i += 1
    return spark.createDataFrame(rows, "id bigint, x int, TARGET int")


def test_woe_and_iv(binned):
    woe = we.fit_woe(binned, ["x"], "TARGET")
    got = dict(zip(woe["bin"], woe["woe"]))
    assert got[0] == pytest.approx(1.504077, abs=1e-6)
    assert got[1] == pytest.approx(0.154151, abs=1e-6)
    assert got[2] == pytest.approx(-1.098612, abs=1e-6)
    assert woe["iv_part"].sum() == pytest.approx(0.973580, abs=1e-6)


def test_fit_metrics_points(spark, binned):
    woe = we.fit_woe(binned, ["x"], "TARGET")
    encoded = we.apply_woe(binned, woe, ["x"], ["id", "TARGET"])
    coefs = md.fit_logistic(encoded, ["x"], "TARGET")
    c = coefs.set_index("term")
    assert c.loc["const", "coef"] == pytest.approx(-0.693147, abs=1e-6)
    assert c.loc["const", "std_err"] == pytest.approx(0.195828, abs=1e-6)
    assert c.loc["const", "z"] == pytest.approx(-3.539571, abs=1e-5)
    assert c.loc["const", "p_value"] == pytest.approx(0.000401, abs=1e-6)
    assert c.loc["x", "coef"] == pytest.approx(-1.0, abs=1e-7)
    assert c.loc["x", "std_err"] == pytest.approx(0.203865, abs=1e-6)
    assert c.loc["x", "p_value"] == pytest.approx(9.33e-7, rel=1e-2)

    bins = pd.DataFrame({"feature": "x", "position": 0, "kind": "numeric", "bin": [0, 1, 2],
                         "lower": [None, 0.5, 1.5], "upper": [0.5, 1.5, None], "categories": None,
                         "is_other": False})
    scored = md.score(binned, "id", coefs, bins, woe, extra=["TARGET"])
    probs = {r["x"]: r["probability"] for r in scored.join(binned.select("id", "x"), "id").collect()}
    assert probs[0] == pytest.approx(0.1, abs=1e-6)
    assert probs[1] == pytest.approx(0.3, abs=1e-6)
    assert probs[2] == pytest.approx(0.6, abs=1e-6)

    auc = mt.roc_auc(scored, "probability", "TARGET").collect()[0]
    assert auc["auc"] == pytest.approx(0.75, abs=1e-9)
    assert auc["gini"] == pytest.approx(0.5, abs=1e-9)

    report = mt.classification_report(scored, "TARGET")[()].set_index("label")
    assert report.loc["0", "precision"] == pytest.approx(0.8)
    assert report.loc["1", "recall"] == pytest.approx(0.6)
    assert report.loc["accuracy", "f1"] == pytest.approx(0.733333, abs=1e-6)

    points = pt.scorecard_points(coefs, woe, bins).set_index("bin")
    assert points.loc[0, "points"] == pytest.approx(163.3985, abs=1e-4)
    assert points.loc[1, "points"] == pytest.approx(124.4478, abs=1e-4)
    assert points.loc[2, "points"] == pytest.approx(88.3007, abs=1e-4)
    # A row's points add up to offset - factor * logit.
    factor = 20 / math.log(2)
    for b, p in ((0, 0.1), (1, 0.3), (2, 0.6)):
        assert points.loc[b, "points"] == pytest.approx(100 - factor * math.log(p / (1 - p)), abs=1e-6)


def test_single_class_and_separation_fail(spark):
    sep = spark.createDataFrame([(i, float(i % 2), i % 2) for i in range(40)], "id bigint, x double, TARGET int")
    with pytest.raises(ValueError, match="no finite maximum"):
        md.fit_logistic(sep, ["x"], "TARGET")
    const = spark.createDataFrame([(i, 1.0, i % 2) for i in range(40)], "id bigint, x double, TARGET int")
    with pytest.raises(ValueError, match="constant columns"):
        md.fit_logistic(const, ["x"], "TARGET")
    coll = spark.createDataFrame([(i, float(i % 3), float(2 * (i % 3)), i % 2) for i in range(40)],
                                 "id bigint, a double, b double, TARGET int")
    with pytest.raises(ValueError, match="collinear columns"):
        md.fit_logistic(coll, ["a", "b"], "TARGET")
