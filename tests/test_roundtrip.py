"""A stored scorecard scores identically after reloading, and points add up."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from scorewright.operators import model as md
from scorewright.operators import points as pt
from scorewright.params import DEFAULT_PARAMS as P
from scorewright.plans.preparation import build_feature_matrix
from scorewright.plans.scorecard import fit_scorecard
from scorewright.sources.state import load_state, save_state, state_from_fit


def test_roundtrip_and_points_law(spark, data_dir):
    fm = build_feature_matrix(spark, f"{data_dir}/sf0.01").persist()
    fit = fit_scorecard(fm)
    before = {r[0]: r[1] for r in md.score(fm, P.key, fit.final_fit, fit.bins, fit.woe).select(P.key, "probability").collect()}
    out = tempfile.mkdtemp(prefix="state-")
    save_state(spark, state_from_fit(fit), out)
    state = load_state(spark, out)
    scored = md.score(fm, P.key, state.coefficients, state.bins, state.woe)
    after = {r[0]: r[1] for r in scored.select(P.key, "probability").collect()}
    assert before == after  # bit for bit

    factor, offset = pt.scaling(P)
    pts = fm.select(P.key, pt.points_expression(fit.points, fit.final_fit, fit.bins, P).alias("points"))
    joined = pts.join(scored.select(P.key, "logit"), P.key).collect()
    for r in joined:
        assert r["points"] == pytest.approx(offset - factor * r["logit"], abs=1e-9)
    assert all(0.0 < p < 1.0 for p in after.values())
    assert math.isclose(fit.points["points"].notna().mean(), 1.0)
