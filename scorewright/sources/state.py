"""Fitted scorecard state stored as tables.

A fit is saved as six small Parquet tables under one folder:

=============  ====================================================================
bins           feature, position, kind, bin, lower, upper, categories, is_other
woe            feature, bin, n, events, non_events, event_rate, woe, iv_part
summary        feature, position, kind, n_prebins, n_bins, iv
selection      stage, position, feature, kept, statistic
coefficients   term, coef, std_err, z, p_value
points         feature, bin, bin_label, woe, coef, points, points_rounded
=============  ====================================================================

Loading them back gives everything needed to score new applicants without
refitting; doubles round-trip through Parquet bit for bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorewright.operators.binning import BINS_SCHEMA, bins_frame, read_bins
from scorewright.operators.points import POINTS_SCHEMA
from scorewright.operators.woe import WOE_SCHEMA

SUMMARY_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n_prebins", T.IntegerType()),
    T.StructField("n_bins", T.IntegerType()),
    T.StructField("iv", T.DoubleType()),
])
SELECTION_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("statistic", T.DoubleType()),
])
COEF_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coef", T.DoubleType()),
    T.StructField("std_err", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])

STATE_TABLES = {
    "bins": BINS_SCHEMA,
    "woe": WOE_SCHEMA,
    "summary": SUMMARY_SCHEMA,
    "selection": SELECTION_SCHEMA,
    "coefficients": COEF_SCHEMA,
    "points": POINTS_SCHEMA,
}


@dataclass
class ScorecardState:
    """The small tables a stored scorecard consists of (pandas, on the driver)."""

    bins: pd.DataFrame
    woe: pd.DataFrame
    summary: pd.DataFrame
    selection: pd.DataFrame
    coefficients: pd.DataFrame
    points: pd.DataFrame
    # Full category lists of categorical bins (a Spark frame), written with the bins.
    category_lists: DataFrame | None = None

    def tables(self) -> dict[str, pd.DataFrame]:
        return {name: getattr(self, name) for name in STATE_TABLES}


def state_from_fit(fitted) -> ScorecardState:
    """Collect the stored form of a :class:`FittedScorecard`."""
    return ScorecardState(
        bins=fitted.bins,
        woe=fitted.woe,
        summary=fitted.summary,
        selection=fitted.selection_table(),
        coefficients=fitted.final_fit,
        points=fitted.points,
        category_lists=fitted.binning.category_lists,
    )


def save_state(spark: SparkSession, state: ScorecardState, path: str) -> dict[str, str]:
    from scorewright.plans.scorecard import frame

    out = {}
    for name, schema in STATE_TABLES.items():
        target = f"{path}/{name}"
        if name == "bins":
            df = bins_frame(spark, state.bins, state.category_lists)
        else:
            df = frame(spark, state.tables()[name], schema)
        df.coalesce(1).write.mode("overwrite").parquet(target)
        out[name] = target
    return out


def load_state_frames(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {name: spark.read.schema(schema).parquet(f"{path}/{name}") for name, schema in STATE_TABLES.items()}


def load_state(spark: SparkSession, path: str) -> ScorecardState:
    frames = load_state_frames(spark, path)
    pdfs = {"bins": read_bins(spark, f"{path}/bins")}
    for name, df in frames.items():
        if name != "bins":
            pdfs[name] = df.toPandas()
    return ScorecardState(**pdfs)
