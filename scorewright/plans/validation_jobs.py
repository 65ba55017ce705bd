"""Fits with a penalty and their validation: on the newest applicants, and by
cross-validation of the selection limits.

The penalty is that of common regression libraries by default: half the sum of
squared coefficients is added to the summed log loss (inverse strength 1), and
the intercept is free.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.dates import utc_month
from scorewright.functions.ranks import nth_largest
from scorewright.operators import binning as bn
from scorewright.operators import metrics as mt
from scorewright.operators import model as md
from scorewright.operators import points as pt
from scorewright.operators import selection as sel
from scorewright.operators import woe as we
from scorewright.params import DEFAULT_PARAMS, ScorecardParams
from scorewright.plans.preparation import build_feature_matrix
from scorewright.plans.scorecard import FittedScorecard, fit_scorecard, frame, materialize
from scorewright.session import run_dir
from scorewright.sources import sinks
from scorewright.sources.state import COEF_SCHEMA, save_state, state_from_fit

P = DEFAULT_PARAMS
PENALTY = 1.0


def penalised_scorecard(rows: DataFrame, params: ScorecardParams = P) -> FittedScorecard:
    """A whole scorecard fitted with the penalty: bins, selection by information
    value and correlation, first fit, one p-value step, refit and points. Without
    a kept feature the model is its intercept."""
    fit = fit_scorecard(rows, params, until="correlation")
    kept = fit.kept_after_correlation()
    fit.first_fit = md.fit_penalised(fit.woe_table, [kept], params.label, PENALTY, params)[0]
    positions = {f: p for p, f, _ in fit.binning.kinds}
    fit.p_selection = sel.select_by_p_value(fit.first_fit, kept, params.p_value_threshold, positions, need_one=False)
    final = list(fit.p_selection.loc[fit.p_selection["kept"], "feature"])
    fit.final_fit = md.fit_penalised(fit.woe_table, [final], params.label, PENALTY, params)[0]
    fit.points = pt.scorecard_points(fit.final_fit, fit.woe, fit.bins, params)
    return fit


def penalised_fit(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients, standard errors and p-values of the penalised fit on all
    features that correlation pruning keeps."""
    fit = fit_scorecard(materialize(build_feature_matrix(spark, base, P)), P, until="correlation")
    return frame(spark, md.fit_penalised(fit.woe_table, [fit.kept_after_correlation()], P.label, PENALTY, P)[0], COEF_SCHEMA)


def newest(rows: DataFrame, share: float, params: ScorecardParams = P) -> Column:
    """Whether a row is among the ``ceil(share * n)`` latest by ``application_ts`` (equal times: by key)."""
    times = rows.select(F.unix_micros("application_ts").alias("at"), F.col(params.key).alias("id"))
    wanted = math.ceil(round(share * times.count(), 6))
    at, later = nth_largest(times, "at", wanted)
    first, _ = nth_largest(times.where(F.col("at") == at), "id", wanted - later)
    own = F.unix_micros("application_ts")
    return (own > at) | ((own == at) & (F.col(params.key) >= first))


def monthly_results(scored: DataFrame, label: str = P.label) -> DataFrame:
    """Per split and month, and per split over all months: applicants, events,
    mean probability, AUC and Gini. ``scored`` has split, month, probability and the label."""
    counts = scored.groupBy("split", "month", F.col("probability").alias("score")).agg(
        F.sum(F.col(label).cast("long")).alias("events"), F.sum(F.lit(1) - F.col(label)).cast("long").alias("non_events")
    )
    counts = materialize(counts)
    overall = counts.groupBy("split", F.lit("all").alias("month"), "score").agg(F.sum("events").alias("events"), F.sum("non_events").alias("non_events"))
    histogram = materialize(counts.unionByName(overall))
    n = F.col("events") + F.col("non_events")
    sums = histogram.groupBy("split", "month").agg(
        F.sum(n).alias("applicants"), F.sum("events").alias("events"), (F.sum(F.col("score") * n) / F.sum(n)).alias("mean_probability")
    )
    auc = mt.auc_from_histogram(histogram, ["split", "month"]).withColumn("gini", 2 * F.col("auc") - 1)
    rate = (F.col("events") / F.col("applicants")).alias("event_rate")
    return sums.join(auc, ["split", "month"]).select("split", "month", "applicants", "events", rate, "mean_probability", "auc", "gini")


def out_of_time_validation(spark: SparkSession, base: str) -> DataFrame:
    """A scorecard fitted on the earlier applicants, judged month by month on the
    newest fifth. Stores the model and writes the result as a CSV report."""
    matrix = build_feature_matrix(spark, base, P)
    matrix = materialize(matrix.withColumn("split", F.when(newest(matrix, 0.2), "test").otherwise("train")))
    fit = penalised_scorecard(matrix.where("split = 'train'").drop("split"))
    out = run_dir(spark, "out_of_time_validation")
    save_state(spark, state_from_fit(fit), f"{out}/state")
    scored = md.score(matrix, P.key, fit.final_fit, fit.bins, fit.woe, P, extra=[P.label, "split", "application_ts"])
    report = materialize(monthly_results(scored.withColumn("month", utc_month(F.col("application_ts")))), f"{out}/months")
    sinks.write_csv_report(report.orderBy("split", "month"), f"{out}/months_csv")
    return report


IV_THRESHOLDS = (0.02, 0.05, 0.1)
CORR_LIMITS = (0.4, 0.6, 0.8)


def compare_limits(rows: DataFrame, folds: int = 5, params: ScorecardParams = P) -> pd.DataFrame:
    """``iv_threshold, corr_limit, mean_features, mean_auc, best`` by cross-validation.

    Bins, WoE and correlations don't depend on the limits, so each fold learns
    them once; the different feature sets that the limits leave are fitted in the
    same passes, and one pass scores the fold with all of them.
    """
    fold = F.pmod(F.col(params.key), F.lit(folds))
    pairs = [(iv, corr) for iv in IV_THRESHOLDS for corr in CORR_LIMITS]
    features, histograms = {p: [] for p in pairs}, []
    models: dict[tuple, tuple[int, int]] = {}
    for k in range(folds):
        fit = fit_scorecard(rows.where(fold != k), params.with_(iv_threshold=min(IV_THRESHOLDS)), until="correlation")
        positions = {f: p for p, f, _ in fit.binning.kinds}
        sets: list[list[str]] = []
        for iv, corr in pairs:
            strong = list(sel.select_by_iv(fit.summary, iv)["feature"])
            left = sel.drop_correlated(strong, fit.corr, corr, positions)
            kept = list(left.loc[left["kept"], "feature"])
            if kept not in sets:
                sets.append(kept)
            features[iv, corr].append(len(kept))
            models[k, iv, corr] = (k, sets.index(kept))
        fits = md.fit_penalised(fit.woe_table, sets, params.label, PENALTY, params)
        used = list(dict.fromkeys(f for s in sets for f in s))
        held = bn.apply_bins(rows.where(fold == k), fit.bins, [params.label], params.round_digits, used)
        held = we.apply_woe(held, fit.woe, used, [params.label])
        scores = [F.struct(F.lit(m).alias("model"), md.linear_expression(c).alias("score")) for m, c in enumerate(fits)]
        each = held.select(F.explode(F.array(*scores)).alias("s"), params.label).select("s.*", params.label)
        histograms.append(mt.score_histogram(each, "score", params.label, ["model"]).withColumn("fold", F.lit(k)))
    counts = materialize(reduce(DataFrame.unionByName, histograms))
    auc = {(r.fold, r.model): r.auc for r in mt.auc_from_histogram(counts, ["fold", "model"]).collect()}
    table = []
    for iv, corr in pairs:
        own = [a for k in range(folds) if (a := auc.get(models[k, iv, corr])) is not None]
        table.append((iv, corr, sum(features[iv, corr]) / folds, sum(own) / len(own) if own else None))
    top = max((a for *_, a in table if a is not None), default=None)
    tied = [(-iv, corr) for iv, corr, _, a in table if top is None or (a is not None and a >= top - 1e-9)]
    best = min(tied)
    return pd.DataFrame([(*row, (-row[0], row[1]) == best) for row in table], columns=["iv_threshold", "corr_limit", "mean_features", "mean_auc", "best"])


def selection_limit_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated AUC for each information-value threshold and correlation limit."""
    table = compare_limits(materialize(build_feature_matrix(spark, base, P)))
    rows = [(float(r.iv_threshold), float(r.corr_limit), float(r.mean_features), None if pd.isna(r.mean_auc) else float(r.mean_auc), bool(r.best)) for r in table.itertuples()]
    return spark.createDataFrame(rows, "iv_threshold double, corr_limit double, mean_features double, mean_auc double, best boolean")
