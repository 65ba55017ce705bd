"""From points to decisions: what each cutoff would do, and why points were lost."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.operators.binning import bin_expression
from scorewright.operators.model import CONST
from scorewright.operators.points import scaling
from scorewright.params import DEFAULT_PARAMS, ScorecardParams


def rounded_points(points: Column) -> Column:
    return F.floor(points + F.lit(0.5)).cast("long")


def score_cutoffs(scored: DataFrame, points: str = "points", label: str = "TARGET") -> DataFrame:
    """One row per rounded score that occurs, taken as the lowest score to approve.

    Running totals go over the histogram of scores, which has a few hundred rows
    whatever the number of applicants. A rate over nothing is null.
    """
    histogram = scored.groupBy(rounded_points(F.col(points)).alias("cutoff")).agg(
        F.count(F.lit(1)).alias("applicants"), F.sum(F.col(label).cast("long")).alias("events")
    )
    below = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    n, bad = F.sum("applicants").over(every), F.sum("events").over(every)
    rejected, caught = (F.coalesce(F.sum(c).over(below), F.lit(0)) for c in ("applicants", "events"))
    counted = histogram.select("cutoff", "applicants", "events", n.alias("n"), bad.alias("bad"), rejected.alias("rejected"), caught.alias("caught"))
    share = lambda part, whole: F.expr(f"try_divide(cast({part} as double), {whole})")
    return counted.select(
        "cutoff", "applicants", "events",
        share("n - rejected", "n").alias("approval_rate"),
        share("bad - caught", "(n - rejected)").alias("approved_event_rate"),
        share("caught", "bad").alias("true_positive_rate"),
        share("rejected - caught", "(n - bad)").alias("false_positive_rate"),
    ).withColumn("separation", F.col("true_positive_rate") - F.col("false_positive_rate"))


def best_cutoff(cutoffs: DataFrame) -> int | None:
    """The cutoff of greatest separation, the lowest within 1e-9 of it; without both classes, the lowest cutoff of all.

    The table has one row per rounded score, a few hundred at most.
    """
    rows = cutoffs.select("cutoff", "separation").collect()
    known = [r.separation for r in rows if r.separation is not None]
    return min((r.cutoff for r in rows if not known or (r.separation is not None and r.separation >= max(known) - 1e-9)), default=None)


def age_decade(days_birth: Column) -> Column:
    """``30`` for ages of 30 to 39 whole years, from days of birth counted back from the application."""
    return F.floor(F.floor(-days_birth / 365.25) / 10) * 10


def group_outcomes(scored: DataFrame, groups: dict[str, Column], cutoff: int, points: str = "points",
                   probability: str = "probability", label: str = "TARGET") -> DataFrame:
    """Approvals, defaults and predicted risk per attribute and group, to detect unequal treatment.

    ``impact_ratio`` sets a group's approval rate against that of the attribute's
    largest group (of several, the one with the highest rate); it is null if that
    rate is 0. Null is a group of its own, and small groups are listed too.
    """
    of = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), v.cast("string").alias("group_value")) for a, v in groups.items()]))
    approved = (rounded_points(F.col(points)) >= F.lit(cutoff)).cast("long")
    counted = (
        scored.select(of.alias("of"), approved.alias("approved"), F.col(label).alias("event"), F.col(probability).alias("probability"))
        .groupBy("of.attribute", "of.group_value")
        .agg(
            F.count(F.lit(1)).alias("applicants"), F.sum("approved").alias("approved"),
            F.avg("approved").alias("approval_rate"), F.avg("event").alias("event_rate"), F.avg("probability").alias("mean_probability"),
        )
    )
    largest = F.max(F.struct("applicants", "approval_rate")).over(Window.partitionBy("attribute"))["approval_rate"]
    return counted.withColumn("largest", largest).select(
        "attribute", "group_value", "applicants", "approved", "approval_rate",
        F.try_divide("approval_rate", "largest").alias("impact_ratio"), "event_rate", "mean_probability",
    )


def decline_reasons(features: DataFrame, points: pd.DataFrame, coefs: pd.DataFrame, bins: pd.DataFrame, most: int = 4,
                    params: ScorecardParams = DEFAULT_PARAMS) -> DataFrame:
    """``key, rank, feature, bin, points_lost``: the features that cost each
    applicant most points against the feature's best bin.

    One projection over the raw features: no shuffle and no Python. Applicants
    that lose nothing have no row.
    """
    factor, offset = scaling(params)
    names = [t for t in coefs["term"] if t != CONST]
    const = float(coefs.loc[coefs["term"] == CONST, "coef"].iloc[0])
    lost = []
    for f in names:
        own = bins[bins["feature"] == f]
        worth = {int(r.bin): float(r.points) for r in points[points["feature"] == f].itertuples()}
        best, unknown = max(worth.values()), (offset - factor * const) / len(names)
        table = F.create_map(*[F.lit(x) for b, p in worth.items() for x in (b, best - p)])
        b = bin_expression(f, own["kind"].iloc[0], own, params.round_digits)
        cost = F.coalesce(F.try_element_at(table, b), F.lit(best - unknown))
        # Structs sort by their first field, then by the order of the features.
        lost.append(F.struct(cost.alias("points_lost"), F.lit(-len(lost)).alias("place"), F.lit(f).alias("feature"), b.alias("bin")))
    if not lost:
        return features.select(params.key, F.lit(1).alias("rank"), F.lit("").alias("feature"), F.lit(0).alias("bin"), F.lit(0.0).alias("points_lost")).limit(0)
    worst = F.slice(F.sort_array(F.filter(F.array(*lost), lambda x: x["points_lost"] > 1e-9), asc=False), 1, most)
    ranked = features.select(params.key, F.posexplode(worst).alias("rank", "why"))
    return ranked.select(params.key, (F.col("rank") + 1).alias("rank"), "why.feature", "why.bin", "why.points_lost")
