"""Fitting a complete scorecard from a feature table.

:func:`fit_scorecard` chains the operators in scorecard order, each fit step being a Spark job that returns a small table:

    binning -> binned table -> WoE counts -> summary -> IV filter -> WoE table
    -> correlation matrix -> greedy pruning -> first fit -> p-value filter
    -> refit -> points

Stage tables that several steps scan (the binned and WoE tables) are written
to the run's stage folder and read back, which cuts their lineage: a lost
executor then recomputes from those files rather than from the raw tables.
Without a stage folder they go to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorewright.operators import binning as bn
from scorewright.operators import model as md
from scorewright.operators import points as pt
from scorewright.operators import selection as sel
from scorewright.operators import woe as we
from scorewright.params import DEFAULT_PARAMS, ScorecardParams
from scorewright.sources.sinks import materialize


@dataclass
class FittedScorecard:
    params: ScorecardParams
    binning: bn.BinningFit
    woe_all: pd.DataFrame
    summary: pd.DataFrame
    iv_selected: pd.DataFrame
    woe: pd.DataFrame = field(default_factory=pd.DataFrame)
    corr: pd.DataFrame | None = None
    correlation_selection: pd.DataFrame | None = None
    first_fit: pd.DataFrame | None = None
    p_selection: pd.DataFrame | None = None
    final_fit: pd.DataFrame | None = None
    points: pd.DataFrame | None = None
    binned: DataFrame | None = None
    woe_table: DataFrame | None = None

    @property
    def bins(self) -> pd.DataFrame:
        return self.binning.bins

    def kept_after_iv(self) -> list[str]:
        return list(self.iv_selected["feature"])

    def kept_after_correlation(self) -> list[str]:
        cs = self.correlation_selection
        return list(cs.loc[cs["kept"], "feature"]) if cs is not None else []

    def final_features(self) -> list[str]:
        return [t for t in self.final_fit["term"] if t != md.CONST] if self.final_fit is not None else []

    def selection_table(self) -> pd.DataFrame:
        """One long table of every selection step: stage, position, feature, kept, statistic."""
        parts = []
        s = self.summary.sort_values("position")
        parts.append(pd.DataFrame({"stage": "iv", "position": s["position"], "feature": s["feature"],
                                   "kept": s["iv"] > self.params.iv_threshold, "statistic": s["iv"]}))
        if self.correlation_selection is not None:
            cs = self.correlation_selection
            parts.append(pd.DataFrame({"stage": "correlation", "position": cs["position"], "feature": cs["feature"],
                                       "kept": cs["kept"], "statistic": None}))
        if self.p_selection is not None:
            ps = self.p_selection
            parts.append(pd.DataFrame({"stage": "p_value", "position": ps["position"], "feature": ps["feature"],
                                       "kept": ps["kept"], "statistic": ps["p_value"]}))
        out = pd.concat(parts, ignore_index=True)
        out["statistic"] = out["statistic"].astype(float)
        return out


STAGES = ("binning", "woe", "correlation", "first_fit", "final_fit", "points")


def fit_scorecard(
    features: DataFrame,
    params: ScorecardParams = DEFAULT_PARAMS,
    stage_dir: str | None = None,
    until: str = "points",
) -> FittedScorecard:
    """Fit every stage up to and including ``until`` (one of :data:`STAGES`)."""
    if until not in STAGES:
        raise ValueError(f"unknown stage {until!r}; choose one of {STAGES}")
    stop = STAGES.index(until)
    key, label = params.key, params.label
    fit_bins = bn.fit_binning(features, params)
    all_feats = fit_bins.features()
    binned = materialize(
        bn.apply_bins(features, fit_bins.bins, [key, label], params.round_digits),
        f"{stage_dir}/binned" if stage_dir else None,
    )
    woe_all = we.fit_woe(binned, all_feats, label)
    summary = we.binning_summary(fit_bins.kinds, woe_all, fit_bins.n_prebins)
    iv_sel = sel.select_by_iv(summary, params.iv_threshold)
    fitted = FittedScorecard(params, fit_bins, woe_all, summary, iv_sel, binned=binned)
    kept = fitted.kept_after_iv()
    fitted.woe = woe_all[woe_all["feature"].isin(kept)].reset_index(drop=True)
    if stop < 1:
        return fitted
    woe_df = materialize(
        we.apply_woe(binned, fitted.woe, kept, [key, label]),
        f"{stage_dir}/woe" if stage_dir else None,
    )
    fitted.woe_table = woe_df
    if stop < 2:
        return fitted
    fitted.corr = sel.correlation_matrix(woe_df, kept)
    positions = {f: p for p, f, _ in fit_bins.kinds}
    fitted.correlation_selection = sel.drop_correlated(kept, fitted.corr, params.corr_limit, positions)
    if stop < 3:
        return fitted
    candidates = fitted.kept_after_correlation()
    fitted.first_fit = md.fit_logistic(woe_df, candidates, label, params)
    if stop < 4:
        return fitted
    fitted.p_selection = sel.select_by_p_value(fitted.first_fit, candidates, params.p_value_threshold, positions)
    final_feats = list(fitted.p_selection.loc[fitted.p_selection["kept"], "feature"])
    fitted.final_fit = md.fit_logistic(woe_df, final_feats, label, params)
    if stop < 5:
        return fitted
    fitted.points = pt.scorecard_points(fitted.final_fit, fitted.woe, fitted.bins, params)
    return fitted


def _py(v, dtype):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_py(x, None) for x in v]
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(dtype, T.DoubleType) and isinstance(v, int):
        return float(v)
    return v


def frame(spark: SparkSession, pdf: pd.DataFrame, schema: T.StructType) -> DataFrame:
    """A Spark DataFrame from a small fitted pandas table with an explicit schema."""
    cols = [f.name for f in schema.fields]
    types = [f.dataType for f in schema.fields]
    rows = [tuple(_py(v, t) for v, t in zip(r, types)) for r in pdf[cols].itertuples(index=False, name=None)]
    return spark.createDataFrame(rows, schema)
