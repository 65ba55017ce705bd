"""Weight-of-evidence encoding and the binning summary.

Fitting counts labels per ``(feature, bin)`` in one aggregate over the wide
binned table; the result has at most ``features x (max_bins + 2)`` rows, so
it is collected as the encoder. Applying it is one projection of literal
lookups (a bin the encoder never saw gets WoE 0).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.woe import iv_part_value, woe_value
from scorewright.operators.binning import bin_label_counts

WOE_COLUMNS = ["feature", "bin", "n", "events", "non_events", "event_rate", "woe", "iv_part"]

WOE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("non_events", T.LongType()),
    T.StructField("event_rate", T.DoubleType()),
    T.StructField("woe", T.DoubleType()),
    T.StructField("iv_part", T.DoubleType()),
])


def woe_table(counts: pd.DataFrame) -> pd.DataFrame:
    """WoE and IV parts from ``(feature, bin, n, events)`` label counts.

    Totals are per feature over all its bins (missing included).
    """
    rows = []
    for f, grp in counts.groupby("feature", sort=False):
        b_tot = float(grp["events"].sum())
        g_tot = float(grp["n"].sum()) - b_tot
        for r in grp.sort_values("bin").itertuples():
            n, b = int(r.n), int(r.events)
            g = n - b
            if g_tot > 0 and b_tot > 0:
                w = woe_value(g, b, g_tot, b_tot)
                iv = iv_part_value(g, b, g_tot, b_tot)
            else:
                w, iv = 0.0, 0.0
            rows.append((f, int(r.bin), n, b, g, b / n if n else None, w, iv))
    return pd.DataFrame(rows, columns=WOE_COLUMNS)


def fit_woe(binned: DataFrame, features: list[str], label: str) -> pd.DataFrame:
    """The encoder: one row per feature and bin that occurs."""
    if not features:
        return pd.DataFrame(columns=WOE_COLUMNS)
    counts = bin_label_counts(binned, features, label).toPandas()
    return woe_table(counts)


def woe_frame(spark, woe: pd.DataFrame) -> DataFrame:
    rows = [
        (r.feature, int(r.bin), int(r.n), int(r.events), int(r.non_events),
         None if r.event_rate is None or pd.isna(r.event_rate) else float(r.event_rate),
         float(r.woe), float(r.iv_part))
        for r in woe.itertuples()
    ]
    return spark.createDataFrame(rows, WOE_SCHEMA)


def woe_expression(feature: str, enc: pd.DataFrame) -> Column:
    """WoE of the bin column ``feature``; unknown bins map to 0."""
    pairs = []
    for r in enc.itertuples():
        pairs += [F.lit(int(r.bin)), F.lit(float(r.woe))]
    b = F.col(f"`{feature}`")
    if not pairs:
        return F.lit(0.0)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), b), F.lit(0.0))


def apply_woe(binned: DataFrame, woe: pd.DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Wide table of ``keep`` columns and one WoE column per feature."""
    exprs = [woe_expression(f, woe[woe["feature"] == f]).alias(f) for f in features]
    return binned.select(*[F.col(f"`{c}`") for c in keep], *exprs)


def binning_summary(
    kinds: list[tuple[int, str, str]], woe_all: pd.DataFrame, n_prebins: dict[str, int]
) -> pd.DataFrame:
    """Per feature: position, kind, n_prebins, n_bins (regular bins) and IV."""
    rows = []
    for pos, f, kind in kinds:
        w = woe_all[woe_all["feature"] == f]
        iv = float(w["iv_part"].sum()) if len(w) else 0.0
        n_bins = int((w["bin"] >= 0).sum()) if len(w) else 0
        rows.append((f, pos, kind, int(n_prebins.get(f, 0)), n_bins, iv))
    return pd.DataFrame(rows, columns=["feature", "position", "kind", "n_prebins", "n_bins", "iv"])


def population_stability(binned: DataFrame, features: list[str], group_col: str, expected: str, actual: str) -> DataFrame:
    """Population stability index per feature between two groups of rows.

    ``psi = sum over bins of (a - e) * ln(a / e)``, with ``e`` and ``a`` the
    shares of the ``expected`` and ``actual`` group's rows in the bin. A bin
    empty in either group gets 0.5 added to both of its counts (totals
    unchanged), as for WoE. One aggregate of ``(feature, bin, group)`` counts.
    """
    long = binned.select(F.col(group_col).alias("_g"), *[F.col(f"`{f}`") for f in features]).unpivot(
        "_g", features, "feature", "bin"
    )
    counts = long.groupBy("feature", "bin").agg(
        F.count(F.when(F.col("_g") == expected, 1)).alias("e"),
        F.count(F.when(F.col("_g") == actual, 1)).alias("a"),
    )
    per_feature = Window.partitionBy("feature")
    totals = counts.withColumn("e_tot", F.sum("e").over(per_feature)).withColumn("a_tot", F.sum("a").over(per_feature))
    zero = (F.col("e") == 0) | (F.col("a") == 0)
    e_adj = F.when(zero, F.col("e") + F.lit(0.5)).otherwise(F.col("e").cast("double")) / F.col("e_tot")
    a_adj = F.when(zero, F.col("a") + F.lit(0.5)).otherwise(F.col("a").cast("double")) / F.col("a_tot")
    return totals.groupBy("feature").agg(
        F.sum((a_adj - e_adj) * F.ln(a_adj / e_adj)).alias("psi"),
        F.count(F.lit(1)).cast("int").alias("n_bins"),
    )
