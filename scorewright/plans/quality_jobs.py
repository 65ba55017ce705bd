"""Data-quality jobs over the raw tables: validation, repeats, key audit,
latest record versions and approximate distinct counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators import quality as qa
from scorewright.params import DEFAULT_PARAMS
from scorewright.plans.preparation import load_applications
from scorewright.session import run_dir
from scorewright.sources import tables as tb

P = DEFAULT_PARAMS


def validate_applications(spark: SparkSession, base: str) -> DataFrame:
    """Failing applicant rows with their reason; writes them to a quarantine
    table and stops when the valid rows lack a class."""
    apps = load_applications(spark, base)
    out = run_dir(spark, "validate_applications")
    qa.validate_applications(apps, P.key, P.label, quarantine_path=f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def dedupe_child_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stored, distinct and repeated rows per history table; writes each table
    without exact repeats."""
    out = run_dir(spark, "dedupe_child_rows")
    parts = []
    for name in tb.HISTORY_TABLES:
        df = tb.read_table(spark, base, name)
        df.distinct().write.mode("overwrite").parquet(f"{out}/{name}")
        parts.append(qa.dedupe_counts(df, name))
    return reduce(DataFrame.unionByName, parts)


def child_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """How each history table refers to applicants; writes rows with null or
    unknown applicants to a quarantine table."""
    apps = load_applications(spark, base).select(P.key)
    out = run_dir(spark, "child_key_audit")
    parts = []
    for name in tb.HISTORY_TABLES:
        child = tb.read_table(spark, base, name)
        qa.unmatched_rows(child, apps, P.key).write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        parts.append(qa.child_key_audit(child.select(P.key), apps, name, P.key))
    return reduce(DataFrame.unionByName, parts)


def latest_bureau_records(spark: SparkSession, base: str) -> DataFrame:
    """The latest loaded version of every bureau credit."""
    return qa.latest_versions(tb.read_table(spark, base, tb.BUREAU), "SK_ID_BUREAU", "loaded_at")


def approx_distinct_applicants(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct applicants referred to by each history table."""
    parts = [qa.approx_distinct_keys(tb.read_table(spark, base, name, [P.key]), P.key, name)
             for name in tb.HISTORY_TABLES]
    return reduce(DataFrame.unionByName, parts)
