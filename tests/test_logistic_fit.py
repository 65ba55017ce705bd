"""The logistic fit finds every finite maximum and refuses only data without one."""

import numpy as np
import pandas as pd
import pytest

from scorewright.operators.model import fit_logistic


def test_steep_but_finite_maximum(spark):
    # Made up: full Newton steps overshoot here, the best slope is large but finite.
    rows = [(-1.0, 0)] * 3000 + [(0.0, 0)] * 2990 + [(0.0, 1)] * 10 + [(1.0, 1)] * 69 + [(1.0, 0)]
    fitted = fit_logistic(spark.createDataFrame(rows, "x double, y int"), ["x"], "y")
    b0, b1 = fitted["coef"]
    x, y = np.array(rows).T
    p = 1 / (1 + np.exp(-(b0 + b1 * x)))
    assert abs((y - p).sum()) < 1e-5 and abs(((y - p) * x).sum()) < 1e-5
    assert b1 > 5


def test_separated_data_names_its_columns(spark):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=400)
    x = rng.choice([-1.0, 1.0], size=400)
    table = pd.DataFrame({"noise": noise, "x": x, "y": (x > 0).astype(int)})
    with pytest.raises(ValueError, match="separated data.*x"):
        fit_logistic(spark.createDataFrame(table), ["noise", "x"], "y")
