"""Jobs that support lending decisions: histories as known at the time, vintage
curves, cutoffs and reasons for declining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import decisions, loan_history
from scorewright.operators import model as md
from scorewright.operators import points as pt
from scorewright.params import DEFAULT_PARAMS
from scorewright.plans.preparation import build_feature_matrix, load_applications
from scorewright.plans.scorecard import fit_scorecard, materialize
from scorewright.sources import tables as tb

P = DEFAULT_PARAMS


def bureau_at_application(spark: SparkSession, base: str) -> DataFrame:
    """Six bureau features per applicant, from what had arrived when they applied."""
    columns = [P.key, "SK_ID_BUREAU", "loaded_at", "DAYS_CREDIT", "AMT_CREDIT_SUM_DEBT", "CREDIT_DAY_OVERDUE"]
    return loan_history.credits_at_application(load_applications(spark, base), tb.read_table(spark, base, tb.BUREAU, columns), P.key)


def vintage_delinquency(spark: SparkSession, base: str) -> DataFrame:
    """Share of each year's loans ever 30 days past due, by months on book."""
    previous = tb.read_table(spark, base, tb.PREVIOUS, ["SK_ID_PREV", P.key, "NAME_CONTRACT_STATUS", "DAYS_DECISION"])
    snapshots = tb.read_table(spark, base, tb.POS_CASH, ["SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD"])
    curves = loan_history.vintage_curves(load_applications(spark, base), previous, snapshots, 30, P.key)
    return curves.withColumnRenamed("ever_late", "ever_30")


def loan_arrears(spark: SparkSession, base: str) -> DataFrame:
    """What each earlier loan owed, paid, paid late and still owes."""
    return loan_history.loan_arrears(tb.read_table(spark, base, tb.INSTALLMENTS))


def delinquency_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Roll rates between past-due buckets, for cash loans and for cards."""
    columns = ["SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD"]
    cash, cards = (
        loan_history.delinquency_transitions(tb.read_table(spark, base, name, columns)).select(F.lit(name).alias("table_name"), "*")
        for name in (tb.POS_CASH, tb.CREDIT_CARD)
    )
    return cash.unionByName(cards)


def _matrix_and_fit(spark: SparkSession, base: str):
    matrix = materialize(build_feature_matrix(spark, base, P))
    return matrix, fit_scorecard(matrix, P)


def score_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    """Approvals, defaults let in and the ROC point of every possible points cutoff."""
    matrix, fit = _matrix_and_fit(spark, base)
    points = pt.points_expression(fit.points, fit.final_fit, fit.bins, P)
    return decisions.score_cutoffs(matrix.select(points.alias("points"), P.label), "points", P.label)


def decline_reasons(spark: SparkSession, base: str) -> DataFrame:
    """The up to four features that cost each applicant most points."""
    matrix, fit = _matrix_and_fit(spark, base)
    return decisions.decline_reasons(matrix, fit.points, fit.final_fit, fit.bins, params=P)


def group_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Approvals at the best cutoff, defaults and predicted risk by gender, family status and age."""
    matrix, fit = _matrix_and_fit(spark, base)
    own = ["CODE_GENDER", "NAME_FAMILY_STATUS", "DAYS_BIRTH"]
    points = pt.points_expression(fit.points, fit.final_fit, fit.bins, P)
    scored = md.score(matrix.withColumn("points", points), P.key, fit.final_fit, fit.bins, fit.woe, P, extra=[P.label, "points", *own])
    cutoff = decisions.best_cutoff(decisions.score_cutoffs(scored, "points", P.label))
    groups = {c: F.col(c) for c in own[:2]} | {"age": decisions.age_decade(F.col("DAYS_BIRTH"))}
    return decisions.group_outcomes(scored, groups, cutoff, label=P.label)
