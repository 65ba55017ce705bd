"""Rescaling the model into a points table.

With ``factor = pdo / ln 2``, ``offset = ref_score - factor * ln(ref_odds)``
(odds of non-events to events) and ``k`` model features, a bin is worth

    points = offset / k - factor * (const / k + coef * woe)

so an applicant's points add up to ``offset - factor * logit``: higher is safer.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.operators.binning import MISSING_BIN, UNSEEN_BIN, bin_expression
from scorewright.operators.model import CONST
from scorewright.params import DEFAULT_PARAMS, ScorecardParams

POINTS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("bin_label", T.StringType()),
    T.StructField("woe", T.DoubleType()),
    T.StructField("coef", T.DoubleType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("points_rounded", T.LongType()),
])


def scaling(params: ScorecardParams) -> tuple[float, float]:
    factor = params.pdo / math.log(2.0)
    offset = params.ref_score - factor * math.log(params.ref_odds)
    return factor, offset


def _fmt(x) -> str:
    return f"{x:.6g}"


def bin_label(row: pd.Series | None, bin_id: int) -> str:
    if bin_id == MISSING_BIN:
        return "missing"
    if bin_id == UNSEEN_BIN or row is None:
        return "unseen"
    if row["kind"] == "numeric":
        lo = "-inf" if row["lower"] is None or pd.isna(row["lower"]) else _fmt(row["lower"])
        hi = "inf" if row["upper"] is None or pd.isna(row["upper"]) else _fmt(row["upper"])
        return f"({lo}, {hi}]"
    cats = row["categories"]
    cats = [] if cats is None or (isinstance(cats, float) and np.isnan(cats)) else list(cats)
    if bool(row["is_other"]):  # too many categories may share it to name them all
        return "other: all categories without a bin of their own"
    return "{" + ", ".join(cats) + "}"


def scorecard_points(coefs: pd.DataFrame, woe: pd.DataFrame, bins: pd.DataFrame,
                     params: ScorecardParams = DEFAULT_PARAMS) -> pd.DataFrame:
    """One row per model feature and WoE bin."""
    factor, offset = scaling(params)
    const = float(coefs.loc[coefs["term"] == CONST, "coef"].iloc[0])
    feats = coefs[coefs["term"] != CONST]
    k = len(feats)
    rows = []
    for r in feats.itertuples():
        enc = woe[woe["feature"] == r.term].sort_values("bin")
        fb = bins[bins["feature"] == r.term].set_index("bin")
        for e in enc.itertuples():
            pts = offset / k - factor * (const / k + float(r.coef) * float(e.woe))
            row = fb.loc[int(e.bin)] if int(e.bin) in fb.index else None
            rows.append((r.term, int(e.bin), bin_label(row, int(e.bin)), float(e.woe), float(r.coef), pts,
                         int(math.floor(pts + 0.5))))
    return pd.DataFrame(rows, columns=[f.name for f in POINTS_SCHEMA.fields])


def points_expression(points: pd.DataFrame, coefs: pd.DataFrame, bins: pd.DataFrame,
                      params: ScorecardParams = DEFAULT_PARAMS) -> Column:
    """Total points of a row of raw features; a bin missing from the points
    table has WoE 0 and is worth ``offset / k - factor * const / k``."""
    factor, offset = scaling(params)
    const = float(coefs.loc[coefs["term"] == CONST, "coef"].iloc[0])
    feats = [t for t in coefs["term"] if t != CONST]
    k = len(feats)
    default = offset / k - factor * const / k
    total = F.lit(0.0)
    for f in feats:
        fb = bins[bins["feature"] == f]
        b = bin_expression(f, fb["kind"].iloc[0], fb, params.round_digits)
        pairs = []
        for r in points[points["feature"] == f].itertuples():
            pairs += [F.lit(int(r.bin)), F.lit(float(r.points))]
        looked = F.try_element_at(F.create_map(*pairs), b) if pairs else F.lit(None).cast("double")
        total = total + F.coalesce(looked, F.lit(default))
    return total


def points_frame(spark, points: pd.DataFrame) -> DataFrame:
    rows = [(r.feature, int(r.bin), r.bin_label, float(r.woe), float(r.coef), float(r.points), int(r.points_rounded))
            for r in points.itertuples()]
    return spark.createDataFrame(rows, POINTS_SCHEMA)
