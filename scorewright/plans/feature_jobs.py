"""Feature-engineering jobs: binning, WoE encoding and feature selection.

The single-step jobs fit on every applicant of the feature matrix; the
feature-engineering run fits on the train rows of a data-processing run and
stores its state.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.operators import binning as bn
from scorewright.operators import quality as qa
from scorewright.operators.woe import fit_woe
from scorewright.params import DEFAULT_PARAMS, ScorecardParams
from scorewright.plans.preparation import build_feature_matrix
from scorewright.plans.preparation import data_processing_run as run_data_processing
from scorewright.plans.scorecard import FittedScorecard, fit_scorecard, frame, materialize
from scorewright.session import run_dir
from scorewright.sources import sinks
from scorewright.sources.state import SUMMARY_SCHEMA

P = DEFAULT_PARAMS


def _matrix(spark: SparkSession, base: str) -> DataFrame:
    return materialize(build_feature_matrix(spark, base, P))


def _fit(spark: SparkSession, base: str, until: str) -> tuple[DataFrame, FittedScorecard]:
    fm = _matrix(spark, base)
    return fm, fit_scorecard(fm, P, until=until)


KINDS_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()),
])


def select_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Numeric and categorical features of the modelling table, from its schema."""
    schema = build_feature_matrix(spark, base, P).schema
    return spark.createDataFrame(bn.select_by_type(schema, P), KINDS_SCHEMA)


PREBIN_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("prebin", T.IntegerType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("events", T.LongType()),
])

OPTIMAL_NUMERIC_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("events", T.LongType()),
])


def _fit_bins(spark: SparkSession, base: str) -> bn.BinningFit:
    return bn.fit_binning(_matrix(spark, base), P)


def prebin_tree(spark: SparkSession, base: str) -> DataFrame:
    """Tree pre-bins (at most 40) of every numeric feature."""
    lv = _fit_bins(spark, base).numeric_levels
    pre = lv[lv["level"] == "pre"].rename(columns={"idx": "prebin"})
    return frame(spark, pre, PREBIN_SCHEMA)


def prebin_categorical(spark: SparkSession, base: str) -> DataFrame:
    """Ordinal pre-bin code of every category, rare categories pooled."""
    fit = _fit_bins(spark, base)
    if fit.categorical_prebins is None:
        return spark.createDataFrame([], "feature string, category string, prebin int, is_other boolean, n bigint, events bigint")
    return fit.categorical_prebins.select(
        "feature", "category", F.col("prebin").cast("int"), "is_other",
        F.col("n").cast("bigint"), F.col("events").cast("bigint"),
    )


def bin_optimal_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Final numeric bins (at most five, trend-constrained) with counts, plus the missing bin."""
    lv = _fit_bins(spark, base).numeric_levels
    fin = lv[lv["level"] == "final"].rename(columns={"idx": "bin"})
    return frame(spark, fin, OPTIMAL_NUMERIC_SCHEMA)


def bin_optimal_categorical(spark: SparkSession, base: str) -> DataFrame:
    """Final bin of every category seen."""
    fit = _fit_bins(spark, base)
    if fit.categorical_bins is None:
        return spark.createDataFrame([], "feature string, category string, is_other boolean, bin int")
    return fit.categorical_bins.select("feature", "category", "is_other", F.col("bin").cast("int"))


def binning_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fitted final bins of every feature; stores them as a reloadable table."""
    fit = _fit_bins(spark, base)
    out = run_dir(spark, "binning_fit")
    bn.bins_frame(spark, fit.bins, fit.category_lists).coalesce(1).write.mode("overwrite").parquet(f"{out}/bins")
    return spark.read.schema(bn.BINS_SCHEMA).parquet(f"{out}/bins")


def binning_apply(spark: SparkSession, base: str) -> DataFrame:
    """(applicant, feature, bin) for every applicant and feature."""
    fm = _matrix(spark, base)
    fit = bn.fit_binning(fm, P)
    wide = bn.apply_bins(fm, fit.bins, [P.key], P.round_digits)
    return bn.to_long(wide, [P.key], fit.features(), "feature", "bin")


def binning_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pre-bins, final bins and IV per feature."""
    _, fit = _fit(spark, base, "binning")
    return frame(spark, fit.summary, SUMMARY_SCHEMA)


IV_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("iv", T.DoubleType()),
])


def select_by_iv(spark: SparkSession, base: str) -> DataFrame:
    """Features with IV above 0.05; writes the binned table narrowed to them."""
    _, fit = _fit(spark, base, "binning")
    out = run_dir(spark, "select_by_iv")
    fit.binned.select(P.key, P.label, *fit.kept_after_iv()).write.mode("overwrite").parquet(f"{out}/binned_iv")
    return frame(spark, fit.iv_selected, IV_SCHEMA)


def woe_fit(spark: SparkSession, base: str) -> DataFrame:
    """WoE per kept feature and bin; stores the encoder as a table."""
    from scorewright.operators.woe import WOE_SCHEMA

    _, fit = _fit(spark, base, "binning")
    out = run_dir(spark, "woe_fit")
    enc = frame(spark, fit.woe, WOE_SCHEMA)
    enc.coalesce(1).write.mode("overwrite").parquet(f"{out}/woe")
    return spark.read.schema(WOE_SCHEMA).parquet(f"{out}/woe")


def woe_apply(spark: SparkSession, base: str) -> DataFrame:
    """(applicant, feature, woe) for the features kept by IV."""
    _, fit = _fit(spark, base, "woe")
    return fit.woe_table.unpivot([P.key], fit.kept_after_iv(), "feature", "woe").select(
        P.key, "feature", F.col("woe").cast("double")
    )


CORR_SCHEMA = T.StructType([
    T.StructField("feature_a", T.StringType()),
    T.StructField("feature_b", T.StringType()),
    T.StructField("corr", T.DoubleType()),
])


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every pair of WoE-encoded kept features."""
    _, fit = _fit(spark, base, "correlation")
    return frame(spark, fit.corr, CORR_SCHEMA)


DROP_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("removed_by", T.StringType()),
])


def drop_correlated(spark: SparkSession, base: str) -> DataFrame:
    """Greedy correlation pruning; stores the kept list and the narrowed WoE table."""
    _, fit = _fit(spark, base, "correlation")
    out = run_dir(spark, "drop_correlated")
    kept = fit.kept_after_correlation()
    pos = {f: p for p, f, _ in fit.binning.kinds}
    spark.createDataFrame([(pos[f], f) for f in kept], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/kept_features")
    fit.woe_table.select(P.key, P.label, *kept).write.mode("overwrite").parquet(f"{out}/woe_kept")
    return frame(spark, fit.correlation_selection, DROP_SCHEMA)


QUANTILE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("q", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of every numeric feature (rank error at most 0.01%)."""
    fm = build_feature_matrix(spark, base, P)
    numeric = [f for _, f, k in bn.select_by_type(fm.schema, P) if k == bn.NUMERIC]
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    got = qa.approx_quantiles(fm, numeric, probs)
    grid = spark.createDataFrame([(f, q) for f in numeric for q in probs], "feature string, q double")
    return grid.join(F.broadcast(got), ["feature", "q"], "left").select("feature", "q", F.col("value").cast("double"))


# --------------------------------------------------------------------------- runs

FE_SCHEMA = IV_SCHEMA


def feature_engineering(spark: SparkSession, train: DataFrame, stage_dir: str,
                        params: ScorecardParams = P) -> FittedScorecard:
    """Fit bins, IV filter, WoE and correlation pruning on ``train``; write and
    store every stage table under ``stage_dir``."""
    fit = fit_scorecard(train, params, stage_dir=stage_dir, until="correlation")
    from scorewright.operators.woe import WOE_SCHEMA

    kept_iv = fit.kept_after_iv()
    kept = fit.kept_after_correlation()
    bn.bins_frame(spark, fit.bins, fit.binning.category_lists).coalesce(1).write.mode("overwrite").parquet(f"{stage_dir}/bins")
    fit.binned.select(params.key, params.label, *kept_iv).write.mode("overwrite").parquet(f"{stage_dir}/binned_iv")
    frame(spark, fit.summary, SUMMARY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{stage_dir}/summary")
    frame(spark, fit.woe, WOE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{stage_dir}/woe_encoder")
    pos = {f: p for p, f, _ in fit.binning.kinds}
    spark.createDataFrame([(pos[f], f) for f in kept], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{stage_dir}/kept_features")
    fit.woe_table.select(params.key, params.label, *kept).write.mode("overwrite").parquet(f"{stage_dir}/woe_kept")
    return fit


def bin_test_rows(fit: FittedScorecard, test: DataFrame, stage_dir: str, params: ScorecardParams = P) -> DataFrame:
    """Bin the test applicants with the fitted bins; write them with all features
    and narrowed to those kept by IV. Returns the first table."""
    keep = [params.key, params.label]
    binned = materialize(bn.apply_bins(test, fit.bins, keep, params.round_digits), f"{stage_dir}/binned_test")
    materialize(binned.select(*keep, *fit.kept_after_iv()), f"{stage_dir}/binned_iv_test")
    return binned


HOLDOUT_SCHEMA = (
    "feature string, bin int, train_n bigint, train_events bigint, train_woe double, "
    "test_n bigint, test_events bigint, test_woe double, reversed boolean"
)


def holdout_bin_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows, events and WoE of each kept feature's bins among train and test
    applicants; ``reversed`` marks bins that turn from safer to riskier than
    average or back. Fitted on train rows only; stores the binned test rows."""
    root = run_dir(spark, "holdout_bin_check")
    paths = run_data_processing(spark, base, f"{root}/data", P).paths
    rows = {w: spark.read.parquet(paths[f"x_{w}"]).join(spark.read.parquet(paths[f"y_{w}"]), P.key) for w in ("train", "test")}
    fit = fit_scorecard(rows["train"], P, stage_dir=f"{root}/features", until="binning")
    binned = bin_test_rows(fit, rows["test"], f"{root}/features")
    held = fit_woe(binned, fit.kept_after_iv(), P.label)
    both = fit.woe.merge(held, on=["feature", "bin"], how="outer", suffixes=("_train", "_test"))
    events, n = (held.groupby("feature")[c].sum() for c in ("events", "n"))
    out = []
    for r in both.sort_values(["feature", "bin"]).itertuples():
        train_woe = 0.0 if pd.isna(r.woe_train) else float(r.woe_train)
        one_class = events.get(r.feature, 0) in (0, n.get(r.feature, 0))
        test_woe = None if pd.isna(r.woe_test) or one_class else float(r.woe_test)
        counts = [0 if pd.isna(c) else int(c) for c in (r.n_train, r.events_train, r.n_test, r.events_test)]
        out.append((r.feature, int(r.bin), *counts[:2], train_woe, *counts[2:], test_woe, test_woe is not None and train_woe * test_woe < 0))
    return spark.createDataFrame(out, HOLDOUT_SCHEMA)


def _kept_rows(fit: FittedScorecard) -> pd.DataFrame:
    iv = fit.iv_selected.set_index("feature")["iv"]
    kept = fit.kept_after_correlation()
    pos = {f: p for p, f, _ in fit.binning.kinds}
    return pd.DataFrame({"position": [pos[f] for f in kept], "feature": kept, "iv": [float(iv[f]) for f in kept]})


def feature_engineering_run(spark: SparkSession, base: str) -> DataFrame:
    """Entry point of feature engineering on a data-processing run's train rows:
    the features kept by correlation pruning with their train IV."""
    root = run_dir(spark, "feature_engineering_run")
    prepared = run_data_processing(spark, base, f"{root}/data", P)
    train = spark.read.parquet(prepared.paths["x_train"]).join(
        spark.read.parquet(prepared.paths["y_train"]), P.key, "inner")
    fit = feature_engineering(spark, train, f"{root}/features", P)
    return frame(spark, _kept_rows(fit), FE_SCHEMA)


def default_run(spark: SparkSession, base: str) -> DataFrame:
    """Data processing then feature engineering, without training a model."""
    return feature_engineering_run(spark, base)


PSI_SCHEMA = "position int, feature string, psi double, n_bins int"


def feature_stability(spark: SparkSession, base: str) -> DataFrame:
    """Characteristic stability: the population stability index of every
    feature between the train and test applicants of the standard split, on
    bins fitted to the train rows (above 0.25 usually means the test
    population has shifted)."""
    from scorewright.operators.woe import population_stability
    from scorewright.plans.preparation import draw_split, load_applications

    apps = load_applications(spark, base)
    split = draw_split(apps, P).select(P.key, "split")
    fm = materialize(build_feature_matrix(spark, base, P).join(split, P.key, "inner"))
    fit = bn.fit_binning(fm.filter(F.col("split") == "train").drop("split"), P)
    binned = bn.apply_bins(fm, fit.bins, [P.key, "split"], P.round_digits)
    psi = population_stability(binned, fit.features(), "split", "train", "test")
    positions = spark.createDataFrame([(p, f) for p, f, _ in fit.kinds], "position int, feature string")
    return positions.join(psi, "feature", "left").select("position", "feature", "psi", "n_bins").orderBy("position")
