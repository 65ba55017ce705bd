"""Modelling jobs: fit, significance filter, scoring, evaluation and points,
plus the staged runs that chain data processing, feature engineering and
modelling through stored tables.

Single-step jobs fit on every applicant of the feature matrix. The runs fit
on the train split (fraction 0.5, test share 0.2, seed 42) and evaluate on
both splits; the modelling stage reads only what earlier stages stored, so it
can restart on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.operators import binning as bn
from scorewright.operators import metrics as mt
from scorewright.operators import model as md
from scorewright.operators import points as pt
from scorewright.operators import selection as sel
from scorewright.operators.woe import WOE_SCHEMA
from scorewright.params import DEFAULT_PARAMS, ScorecardParams
from scorewright.plans.feature_jobs import bin_test_rows, feature_engineering
from scorewright.plans.preparation import build_feature_matrix
from scorewright.plans.preparation import data_processing_run as run_data_processing
from scorewright.plans.scorecard import fit_scorecard, frame, materialize
from scorewright.session import latest_version, new_version, run_dir
from scorewright.sources import sinks
from scorewright.sources.state import (
    COEF_SCHEMA,
    STATE_TABLES,
    ScorecardState,
    load_state,
    save_state,
    state_from_fit,
)

P = DEFAULT_PARAMS

TERM_SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType())])
PSEL_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
])
METRICS_SCHEMA = T.StructType([
    T.StructField("train_auc", T.DoubleType()),
    T.StructField("test_auc", T.DoubleType()),
    T.StructField("train_gini", T.DoubleType()),
    T.StructField("test_gini", T.DoubleType()),
])


def _matrix(spark: SparkSession, base: str) -> DataFrame:
    return materialize(build_feature_matrix(spark, base, P))


def _save_coefs(spark: SparkSession, coefs: pd.DataFrame, path: str) -> None:
    frame(spark, coefs, COEF_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


# --------------------------------------------------------------------------- single steps


def scorecard_fit(spark: SparkSession, base: str) -> DataFrame:
    """First logistic fit on the WoE features kept by correlation pruning;
    stores the model as a table."""
    fit = fit_scorecard(_matrix(spark, base), P, until="first_fit")
    out = run_dir(spark, "scorecard_fit")
    _save_coefs(spark, fit.first_fit, f"{out}/model")
    return spark.read.schema(COEF_SCHEMA).parquet(f"{out}/model").select("term", "coef")


def coefficient_stats(spark: SparkSession, base: str) -> DataFrame:
    """Coefficient, standard error, z and p-value of every term of the first fit."""
    fit = fit_scorecard(_matrix(spark, base), P, until="first_fit")
    return frame(spark, fit.first_fit, COEF_SCHEMA)


def select_by_p_value(spark: SparkSession, base: str) -> DataFrame:
    """One round of p-value selection, then a single refit; stores both."""
    fit = fit_scorecard(_matrix(spark, base), P, until="final_fit")
    out = run_dir(spark, "select_by_p_value")
    kept = fit.p_selection[fit.p_selection["kept"]]
    spark.createDataFrame([(int(r.position), r.feature) for r in kept.itertuples()], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/kept_features")
    _save_coefs(spark, fit.final_fit, f"{out}/model_final")
    return frame(spark, fit.p_selection, PSEL_SCHEMA)


def _final(spark: SparkSession, base: str, matrix: DataFrame | None = None):
    fm = _matrix(spark, base) if matrix is None else matrix
    return fm, fit_scorecard(fm, P, until="points")


def _scored(spark: SparkSession, base: str) -> DataFrame:
    fm, fit = _final(spark, base)
    return md.score(fm, P.key, fit.final_fit, fit.bins, fit.woe, P, extra=[P.label])


def predict_probability(spark: SparkSession, base: str) -> DataFrame:
    """Default probability of every applicant under the final scorecard."""
    return _scored(spark, base).select(P.key, "probability")


def predict_class(spark: SparkSession, base: str) -> DataFrame:
    """Predicted label of every applicant at the 0.5 threshold."""
    return _scored(spark, base).select(P.key, "prediction")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC and Gini of the final scorecard over all applicants."""
    histogram = materialize(mt.score_histogram(_scored(spark, base), "probability", P.label))
    return mt.auc_from_histogram(histogram, []).withColumn("gini", 2 * F.col("auc") - 1)


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC and Gini from a bounded histogram of scores."""
    return mt.approx_roc_auc(_scored(spark, base), "probability", P.label).select("auc", "gini")


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support per class of the final scorecard."""
    reports = mt.classification_report(_scored(spark, base), P.label)
    return frame(spark, reports[()], mt.REPORT_SCHEMA)


def scorecard_points(spark: SparkSession, base: str, matrix: DataFrame | None = None) -> DataFrame:
    """Points per final feature and bin (pdo 20, score 100 at odds 1); ``matrix``
    is the stored feature matrix of all applicants, if there is one."""
    _, fit = _final(spark, base, matrix)
    return pt.points_frame(spark, fit.points)


def applicant_points(spark: SparkSession, base: str) -> DataFrame:
    """Total points of every applicant."""
    fm, fit = _final(spark, base)
    expr = pt.points_expression(fit.points, fit.final_fit, fit.bins, P)
    return fm.select(P.key, expr.alias("points"))


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Store the fitted state as tables, reload it and score every applicant
    from the reloaded tables alone."""
    fm, fit = _final(spark, base)
    out = run_dir(spark, "model_roundtrip")
    save_state(spark, state_from_fit(fit), out)
    state = load_state(spark, out)
    return score_with_state(fm, state, P).select(P.key, "probability")


def score_with_state(df: DataFrame, state: ScorecardState, params: ScorecardParams = P) -> DataFrame:
    """Probability, prediction and points of raw rows from stored state."""
    scored = md.score(df, params.key, state.coefficients, state.bins, state.woe, params)
    factor, offset = pt.scaling(params)
    return scored.select(
        params.key, "probability", "prediction",
        (F.lit(offset) - F.lit(factor) * F.col("logit")).alias("points"),
    )


# --------------------------------------------------------------------------- staged runs


@dataclass
class ModellingResult:
    metrics: DataFrame
    points: pd.DataFrame
    final_fit: pd.DataFrame
    state_dir: str
    reports: dict


def modelling(spark: SparkSession, data_paths: dict[str, str], fe_dir: str, out_dir: str,
              params: ScorecardParams = P) -> ModellingResult:
    """The modelling stage from stored tables only."""
    key, label = params.key, params.label
    bins = bn.read_bins(spark, f"{fe_dir}/bins")
    woe = spark.read.schema(WOE_SCHEMA).parquet(f"{fe_dir}/woe_encoder").toPandas()
    kept_rows = spark.read.parquet(f"{fe_dir}/kept_features").orderBy("position").collect()
    kept = [r.feature for r in kept_rows]
    positions = {r.feature: int(r.position) for r in kept_rows}
    woe_train = spark.read.parquet(f"{fe_dir}/woe_kept")

    first = md.fit_logistic(woe_train, kept, label, params)
    _save_coefs(spark, first, f"{out_dir}/model_initial")
    psel = sel.select_by_p_value(first, kept, params.p_value_threshold, positions)
    spark.createDataFrame([(int(r.position), r.feature, bool(r.kept)) for r in psel.itertuples()],
                          "position int, feature string, kept boolean") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/p_value_features")
    final_feats = list(psel.loc[psel["kept"], "feature"])
    final = md.fit_logistic(woe_train, final_feats, label, params)
    _save_coefs(spark, final, f"{out_dir}/model_final")

    rows = []
    for which in ("train", "test"):
        x = spark.read.parquet(data_paths[f"x_{which}"])
        y = spark.read.parquet(data_paths[f"y_{which}"])
        rows.append(x.join(y, key, "inner").withColumn("split", F.lit(which)))
    both = rows[0].unionByName(rows[1])
    scored = md.score(both, key, final, bins, woe, params, extra=[label, "split"]).persist()
    auc = {r["split"]: r["auc"] for r in mt.roc_auc(scored, "probability", label, ["split"]).collect()}
    tr, te = auc.get("train"), auc.get("test")
    metrics = spark.createDataFrame(
        [(tr, te, None if tr is None else 2 * tr - 1, None if te is None else 2 * te - 1)], METRICS_SCHEMA
    )
    reports = mt.classification_report(scored, label, group_cols=["split"])
    for (which,), rep in reports.items():
        sinks.write_csv_report(frame(spark, rep, mt.REPORT_SCHEMA), f"{out_dir}/classification_report_{which}")
    scored.unpersist()
    points = pt.scorecard_points(final, woe[woe["feature"].isin(final_feats)], bins, params)
    sinks.write_csv_report(metrics, f"{out_dir}/metrics_csv")
    sinks.write_csv_report(pt.points_frame(spark, points), f"{out_dir}/points_csv")

    summary = spark.read.parquet(f"{fe_dir}/summary").toPandas()
    selection = pd.DataFrame({
        "stage": "p_value", "position": psel["position"], "feature": psel["feature"],
        "kept": psel["kept"], "statistic": psel["p_value"].astype(float),
    })
    state = ScorecardState(bins=bins, woe=woe[woe["feature"].isin(final_feats)].reset_index(drop=True),
                           summary=summary, selection=selection, coefficients=final, points=points,
                           category_lists=spark.read.parquet(f"{fe_dir}/bins").select("feature", "bin", "categories"))
    save_state(spark, state, f"{out_dir}/state")
    return ModellingResult(metrics, points, final, f"{out_dir}/state", reports)


def _full_run(spark: SparkSession, base: str, job: str, root: str | None = None,
              matrix: DataFrame | None = None) -> tuple[str, ModellingResult]:
    root = root or run_dir(spark, job)
    prepared = run_data_processing(spark, base, f"{root}/data", P, matrix)
    train = spark.read.parquet(prepared.paths["x_train"]).join(
        spark.read.parquet(prepared.paths["y_train"]), P.key, "inner")
    feature_engineering(spark, train, f"{root}/features", P)
    return root, modelling(spark, prepared.paths, f"{root}/features", f"{root}/model", P)


def modelling_run(spark: SparkSession, base: str) -> DataFrame:
    """Entry point of modelling (after data processing and feature engineering
    stored their tables): the train and test AUC and Gini row."""
    _, res = _full_run(spark, base, "modelling_run")
    return res.metrics


def evaluation_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Train and test AUC and Gini of a scorecard fitted on the train split."""
    _, res = _full_run(spark, base, "evaluation_metrics")
    return res.metrics


def scorecard_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """From the six raw tables to the points table of the final model (the
    metrics and points CSVs and the stored state are written on the way)."""
    _, res = _full_run(spark, base, "scorecard_end_to_end", new_version(spark, "scorecard_end_to_end", base))
    return pt.points_frame(spark, res.points)


def stored_scorecard(spark: SparkSession, base: str) -> ScorecardState:
    """The state that the last :func:`scorecard_end_to_end` over ``base`` stored; runs it if there is none."""
    stored = lambda: latest_version(spark, "scorecard_end_to_end", base, f"model/state/{list(STATE_TABLES)[-1]}")
    if stored() is None:
        scorecard_end_to_end(spark, base)
    return load_state(spark, f"{stored()}/model/state")


SCORES_SCHEMA = "SK_ID_CURR bigint, probability double, prediction int, points double"


def score_applicants(spark: SparkSession, base: str) -> DataFrame:
    """Score every applicant with the stored scorecard, without refitting;
    writes the scores table."""
    scores = score_with_state(build_feature_matrix(spark, base, P), stored_scorecard(spark, base), P)
    return materialize(scores, f"{run_dir(spark, 'score_applicants')}/scores")


def sink_csv_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the metrics row of the train and test splits and the points table
    of the scorecard over all applicants as CSV; return the points file read
    back with its types. Both scorecards take their rows from one feature matrix."""
    matrix = _matrix(spark, base)
    root, res = _full_run(spark, base, "sink_csv_report", matrix=matrix)
    sinks.write_csv_report(res.metrics, f"{root}/metrics")
    sinks.write_csv_report(scorecard_points(spark, base, matrix), f"{root}/scorecard_points")
    return sinks.read_csv_report(spark, f"{root}/scorecard_points", pt.POINTS_SCHEMA)


def sink_parquet(spark: SparkSession, base: str) -> DataFrame:
    """Write the stage tables of data processing (splits, features, labels) and
    feature engineering (bins, binned train and test rows, WoE tables) and the
    feature matrix of all applicants; return the matrix read back. The tables
    replace those of the last run over ``base`` (see :func:`latest_version`)."""
    root = new_version(spark, "sink_parquet", base)
    prepared = run_data_processing(spark, base, f"{root}/data", P)
    train = spark.read.parquet(prepared.paths["x_train"]).join(spark.read.parquet(prepared.paths["y_train"]), P.key, "inner")
    fit = feature_engineering(spark, train, f"{root}/features", P)
    test = spark.read.parquet(prepared.paths["x_test"]).join(spark.read.parquet(prepared.paths["y_test"]), P.key, "inner")
    bin_test_rows(fit, test, f"{root}/features", P)
    return sinks.write_parquet(build_feature_matrix(spark, base, P), f"{root}/feature_matrix")
