"""Physical-plan checks: pruned scans, shuffle-free scoring, partial aggregation."""

import pandas as pd

from scorewright.operators import model as md
from scorewright.plans import history_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projected_scan_reads_only_rollup_columns(spark, data_dir):
    plan = _plan(history_jobs.scan_projected(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<SK_ID_CURR:bigint,DAYS_CREDIT:bigint,CREDIT_DAY_OVERDUE:bigint,AMT_CREDIT_SUM_DEBT:double>" in plan


def test_rollups_aggregate_before_the_shuffle(spark, data_dir):
    plan = _plan(history_jobs.rollup_pos_cash(spark, f"{data_dir}/sf0.01"))
    assert "partial_max" in plan and "partial_avg" in plan
    assert "PushedFilters: [IsNotNull(SK_ID_CURR)]" in plan


def test_installments_rollup_scans_twice_and_limits_rows_before_the_shuffle(spark, data_dir):
    plan = _plan(history_jobs.rollup_installments(spark, f"{data_dir}/sf0.01"))
    assert plan.count("FileScan parquet") == 2
    assert plan.count("Exchange hashpartitioning") == 2
    limit = plan.index("WindowGroupLimit", plan.index("Window ["))
    assert "Partial" in plan[limit:]


def test_scoring_is_one_projection(spark):
    df = spark.createDataFrame([(1, 0.5, "a"), (2, None, "b")], "SK_ID_CURR bigint, x double, c string")
    bins = pd.DataFrame({
        "feature": ["x", "x", "x", "c", "c"], "position": [0, 0, 0, 1, 1],
        "kind": ["numeric"] * 3 + ["categorical"] * 2, "bin": [-1, 0, 1, -1, 0],
        "lower": [None, None, 1.0, None, None], "upper": [None, 1.0, None, None, None],
        "categories": [None, None, None, None, ["a"]], "is_other": [False] * 5,
    })
    woe = pd.DataFrame({"feature": ["x", "x", "x", "c"], "bin": [-1, 0, 1, 0], "woe": [0.1, 0.2, -0.3, 0.4]})
    coefs = pd.DataFrame({"term": ["const", "x", "c"], "coef": [-1.0, -0.5, -0.7]})
    plan = _plan(md.score(df, "SK_ID_CURR", coefs, bins, woe))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
