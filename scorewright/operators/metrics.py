"""Evaluation: exact and approximate ROC AUC, Gini and the class report.

Exact AUC counts labels per distinct score, then needs, for each score, the
non-events scoring strictly lower. That running total is computed with the
bucketed helper in :mod:`scorewright.functions.ranks`, so distinct scores are
never ordered inside one task:

    auc = sum_s b_s * (g_below_s + g_s / 2) / (G * B)

Ties count half, which matters because a binned scorecard repeats scores.
The approximate variant first rounds scores onto a fixed grid of
``grid`` cells, so its histogram is bounded whatever the row count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.ranks import running_totals

AUC_SCHEMA = T.StructType([T.StructField("auc", T.DoubleType()), T.StructField("gini", T.DoubleType())])


def auc_from_histogram(hist: DataFrame, group_cols: list[str]) -> DataFrame:
    """``group_cols, auc`` from (group..., score, events, non_events)."""
    ranked = running_totals(hist, "score", ["non_events"], group_cols)
    return (
        ranked.groupBy(*group_cols)
        .agg(
            F.sum(F.col("events").cast("double") * (F.col("non_events_below") + F.col("non_events") / F.lit(2.0))).alias("_num"),
            F.sum("events").alias("_b"),
            F.sum("non_events").alias("_g"),
        )
        .select(
            *group_cols,
            F.when((F.col("_b") > 0) & (F.col("_g") > 0), F.col("_num") / (F.col("_b").cast("double") * F.col("_g")))
            .otherwise(F.lit(None).cast("double"))
            .alias("auc"),
        )
    )


def score_histogram(scored: DataFrame, score_col: str, label: str, group_cols: list[str] = ()) -> DataFrame:
    return scored.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.sum(F.col(label)).cast("long").alias("events"),
        F.sum(F.lit(1) - F.col(label)).cast("long").alias("non_events"),
    )


def roc_auc(scored: DataFrame, score_col: str, label: str, group_cols: list[str] = ()) -> DataFrame:
    """Exact AUC and Gini (per group): ``group_cols, auc, gini``."""
    hist = score_histogram(scored, score_col, label, list(group_cols))
    auc = auc_from_histogram(hist, list(group_cols))
    return auc.withColumn("gini", F.lit(2.0) * F.col("auc") - F.lit(1.0))


def approx_roc_auc(scored: DataFrame, score_col: str, label: str, grid: int = 100_000) -> DataFrame:
    """AUC from a histogram of scores in [0, 1] rounded onto ``grid`` cells."""
    cell = F.least(F.floor(F.col(score_col) * F.lit(grid)), F.lit(grid - 1)).cast("long")
    hist = scored.groupBy(cell.alias("score")).agg(
        F.sum(F.col(label)).cast("long").alias("events"),
        F.sum(F.lit(1) - F.col(label)).cast("long").alias("non_events"),
    )
    auc = auc_from_histogram(hist, [])
    return auc.withColumn("gini", F.lit(2.0) * F.col("auc") - F.lit(1.0))


REPORT_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("support", T.LongType()),
])


def _ratio(a: float, b: float) -> float:
    return a / b if b else 0.0


def report_from_counts(cm: dict[tuple[int, int], int]) -> pd.DataFrame:
    """Class report from confusion counts ``{(label, prediction): rows}``."""
    total = sum(cm.values())
    rows = []
    stats = {}
    for c in (0, 1):
        tp = cm.get((c, c), 0)
        pred = sum(v for (lab, p), v in cm.items() if p == c)
        sup = sum(v for (lab, p), v in cm.items() if lab == c)
        prec, rec = _ratio(tp, pred), _ratio(tp, sup)
        f1 = _ratio(2 * prec * rec, prec + rec)
        stats[c] = (prec, rec, f1, sup)
        rows.append((str(c), prec, rec, f1, sup))
    acc = _ratio(cm.get((0, 0), 0) + cm.get((1, 1), 0), total)
    rows.append(("accuracy", acc, acc, acc, total))
    rows.append(("macro avg", *[(stats[0][i] + stats[1][i]) / 2 for i in range(3)], total))
    rows.append(("weighted avg", *[_ratio(stats[0][i] * stats[0][3] + stats[1][i] * stats[1][3], total)
                                   for i in range(3)], total))
    return pd.DataFrame(rows, columns=[f.name for f in REPORT_SCHEMA.fields])


def classification_report(scored: DataFrame, label: str, prediction: str = "prediction",
                          group_cols: list[str] = ()) -> dict:
    """Report per group (key () when ungrouped) from one confusion-count aggregate."""
    counts = scored.groupBy(*group_cols, F.col(label).alias("_l"), F.col(prediction).alias("_p")).count().collect()
    groups: dict = {}
    for r in counts:
        g = tuple(r[c] for c in group_cols)
        groups.setdefault(g, {})[(int(r["_l"]), int(r["_p"]))] = int(r["count"])
    return {g: report_from_counts(cm) for g, cm in groups.items()}
