import numpy as np
import pandas as pd
import pytest

from scorewright.operators.model import fit_penalised, fit_logistic


def plain_fit(x, y, penalty):
    """Slow but sure: gradient descent on the penalised loss."""
    x = np.hstack([np.ones((len(x), 1)), x])
    free = np.array([0.0, *[penalty] * (x.shape[1] - 1)])
    b = np.zeros(x.shape[1])
    rate = 1 / (np.linalg.norm(x, 2) ** 2 / 4 + penalty)
    momentum, old = b, b
    for k in range(60_000):
        gradient = x.T @ (1 / (1 + np.exp(-x @ momentum)) - y) + free * momentum
        old, b = b, momentum - rate * gradient
        momentum = b + k / (k + 3) * (b - old)
    return b


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=(300, 3)), 2)
    y = (rng.random(300) < 1 / (1 + np.exp(1.5 - x[:, 0] + 0.5 * x[:, 1]))).astype(int)
    table = pd.DataFrame(x, columns=["a", "b", "c"]).assign(TARGET=y)
    # "apart" separates the classes, "same" is constant, "twin" repeats a column.
    return table.assign(apart=np.where(y == 1, 1.0, -1.0), same=0.5, twin=table["a"])


def test_fits_match_another_solver_also_for_separated_data(spark, rows):
    sets = [["a", "b", "c"], ["apart", "b"], ["a", "twin", "same"], []]
    fits = fit_penalised(spark.createDataFrame(rows), sets, "TARGET", 1.0)
    for features, fit in zip(sets, fits):
        assert list(fit["term"]) == ["const", *features]
        expected = plain_fit(rows[features].to_numpy(), rows["TARGET"].to_numpy(), 1.0)
        np.testing.assert_allclose(fit["coef"], expected, rtol=1e-5, atol=1e-7)
    rate = rows["TARGET"].mean()
    assert fits[3]["coef"][0] == pytest.approx(np.log(rate / (1 - rate)))


def test_no_penalty_gives_the_plain_fit_and_one_class_fails(spark, rows):
    table = spark.createDataFrame(rows)
    free = fit_penalised(table, [["a", "b"]], "TARGET", 0.0)[0]
    pd.testing.assert_frame_equal(free, fit_logistic(table, ["a", "b"], "TARGET"), rtol=1e-7)
    with pytest.raises(ValueError, match="single class"):
        fit_penalised(table.where("TARGET = 0"), [["a"]], "TARGET")
