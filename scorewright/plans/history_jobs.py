"""Jobs over the raw tables and their per-applicant rollups.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.woe import iv_part_col
from scorewright.operators import rollups as ru
from scorewright.plans.preparation import build_feature_matrix, load_applications
from scorewright.plans.scorecard import materialize
from scorewright.session import run_dir
from scorewright.sources import tables as tb

log = logging.getLogger(__name__)

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def scan_parquet(spark: SparkSession, base: str) -> DataFrame:
    """The applicant table exactly as stored (floating NaN read as null)."""
    return load_applications(spark, base)


def scan_projected(spark: SparkSession, base: str) -> DataFrame:
    """Bureau rows projected to the columns its rollup reads; the Parquet scan
    reads only those columns (see ``ReadSchema`` in the plan)."""
    return tb.read_projected(spark, base, tb.BUREAU)


def semi_join_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Bureau rows whose applicant is in the applicant table."""
    bureau = tb.read_table(spark, base, tb.BUREAU)
    return ru.semi_join_cohort(bureau, load_applications(spark, base).select(KEY), KEY)


def _rollup(spark: SparkSession, base: str, spec: ru.RollupSpec) -> DataFrame:
    child = tb.read_projected(spark, base, spec.table)
    cohort = load_applications(spark, base).select(KEY) if spec.cohort_only else None
    return ru.rollup(child, spec, KEY, cohort)


def rollup_bureau(spark: SparkSession, base: str) -> DataFrame:
    """Six debt and overdue features per applicant from bureau credits."""
    return _rollup(spark, base, ru.BUREAU_SPEC)


def rollup_credit_card(spark: SparkSession, base: str) -> DataFrame:
    """Four balance, limit and cash-withdrawal features per applicant."""
    return _rollup(spark, base, ru.CREDIT_CARD_SPEC)


def rollup_installments(spark: SparkSession, base: str) -> DataFrame:
    """Mean payment and mean of the last three payments per applicant."""
    return _rollup(spark, base, ru.INSTALLMENTS_SPEC)


def rollup_pos_cash(spark: SparkSession, base: str) -> DataFrame:
    """Remaining instalments and days-past-due features per applicant."""
    return _rollup(spark, base, ru.POS_CASH_SPEC)


def rollup_previous_applications(spark: SparkSession, base: str) -> DataFrame:
    """Count, asked amount and granted credit features per applicant."""
    return _rollup(spark, base, ru.PREVIOUS_SPEC)


def mean_of_last_n(spark: SparkSession, base: str) -> DataFrame:
    """Mean payment over each applicant's last three instalment rows."""
    child = tb.read_projected(spark, base, tb.INSTALLMENTS)
    return ru.mean_of_last_n(child, KEY, ru.INSTALLMENTS_SPEC.last_n)


def left_join_features(spark: SparkSession, base: str) -> DataFrame:
    """Every applicant with its cash-loan rollup (nulls without history)."""
    apps = load_applications(spark, base).select(KEY, LABEL)
    return ru.left_join_features(apps, rollup_pos_cash(spark, base), KEY)


def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The modelling table: applicant columns plus the 19 rolled-up features. Logs its size."""
    matrix = build_feature_matrix(spark, base)
    # One row per applicant: the row count comes from the applicants' file footers.
    log.info("feature matrix: %d rows, %d columns", load_applications(spark, base).count(), len(matrix.columns))
    return matrix


def features_and_label(spark: SparkSession, base: str) -> DataFrame:
    """Writes the feature table (without the label) and the label table of the
    modelling table; returns the label table."""
    out = run_dir(spark, "features_and_label")
    fm = materialize(build_feature_matrix(spark, base), f"{out}/matrix")
    fm.drop(LABEL).write.mode("overwrite").parquet(f"{out}/features")
    fm.select(KEY, LABEL).write.mode("overwrite").parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


def dpd_feature_iv(spark: SparkSession, base: str) -> DataFrame:
    """IV of the days-past-due features on fixed bins (null, <= 0, > 0), ranked."""
    joined = left_join_features(spark, base)
    feats = ["MAX_DPD", "AVG_DPD"]
    binned = joined.select(
        F.col(LABEL).alias("_y"),
        *[F.when(F.col(f).isNull(), -1).when(F.col(f) <= 0, 0).otherwise(1).alias(f) for f in feats],
    )
    long = binned.unpivot("_y", feats, "feature", "bin")
    counts = long.groupBy("feature", "bin").agg(F.sum("_y").alias("b"), F.count(F.lit(1)).alias("n"))
    # Totals per feature over its (at most three) bins: every applicant is in one bin.
    per_feature = Window.partitionBy("feature")
    parts = counts.withColumn("b_tot", F.sum("b").over(per_feature)).withColumn("n_tot", F.sum("n").over(per_feature))
    iv = parts.groupBy("feature").agg(
        F.sum(iv_part_col(F.col("n") - F.col("b"), F.col("b"), F.col("n_tot") - F.col("b_tot"), F.col("b_tot"))).alias("iv")
    )
    order = F.when(F.col("feature") == "MAX_DPD", 0).otherwise(1)
    # Equal IVs differ only by summation order in their last bits; rank them as ties.
    w = Window.orderBy(F.round("iv", 12).desc(), order)
    return iv.select("feature", "iv", F.row_number().over(w).cast("int").alias("rank"))
