"""Checks and clean-ups of the raw tables before modelling.

All of them are aggregates that Spark pre-aggregates on the map side, so a
key owning a third of a table costs one row per task:

* :func:`validate_applications` flags null keys, repeated keys and bad labels
  and quarantines those rows.
* :func:`dedupe_counts` counts exact repeated rows.
* :func:`child_key_audit` checks how a history table refers to applicants.
* :func:`latest_versions` keeps the newest version of every record with
  ``max_by``, which merges partial results and never sorts a key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validation_failures(apps: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET") -> DataFrame:
    """``key, label, reason`` for every failing row; the first reason in the
    order null_key, duplicate_key, bad_label is reported."""
    dup = apps.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1).select(
        key, F.lit(True).alias("_dup")
    )
    flagged = apps.join(dup, key, "left")
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.col("_dup"), F.lit("duplicate_key"))
        .when(F.col(label).isNull() | ~F.col(label).isin(0, 1), F.lit("bad_label"))
    )
    return flagged.select(F.col(key).cast("bigint").alias(key), F.col(label).cast("bigint").alias(label),
                          reason.alias("reason")).filter(F.col("reason").isNotNull())


def validate_applications(apps: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET",
                          quarantine_path: str | None = None) -> DataFrame:
    """The passing rows. Failing rows go to ``quarantine_path``; raises when the
    passing rows lack events or non-events."""
    dup = apps.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1).select(
        key, F.lit(True).alias("_dup")
    )
    flagged = apps.join(dup, key, "left")
    ok = F.col(key).isNotNull() & F.col("_dup").isNull() & F.col(label).isNotNull() & F.col(label).isin(0, 1)
    if quarantine_path is not None:
        validation_failures(apps, key, label).write.mode("overwrite").parquet(quarantine_path)
    passing = flagged.filter(ok).drop("_dup")
    classes = {int(r[label]) for r in passing.select(label).distinct().collect()}
    if classes != {0, 1}:
        raise ValueError(f"the valid applicant rows hold labels {sorted(classes)}; both 0 and 1 are needed")
    return passing


def dedupe_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, n_rows, n_distinct, n_repeated`` (nulls equal nulls)."""
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()
    return grouped.agg(
        F.sum("count").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_distinct"),
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("n_repeated"),
    )


def child_key_audit(child: DataFrame, applicant_keys: DataFrame, table_name: str, key: str = "SK_ID_CURR") -> DataFrame:
    """How one history table refers to applicants (see module docstring)."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    known = applicant_keys.select(key).distinct().withColumn("_known", F.lit(True))
    tagged = per_key.join(known, key, "left")
    matched = F.col(key).isNotNull() & F.col("_known").isNotNull()
    top = F.max(F.when(matched, F.struct(F.col("_rows"), (-F.col(key)).alias("_neg"))))
    return tagged.agg(
        F.sum("_rows").alias("n_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_rows")).otherwise(0)).alias("null_key_rows"),
        F.sum(F.when(F.col(key).isNotNull() & F.col("_known").isNull(), F.col("_rows")).otherwise(0)).alias("orphan_rows"),
        F.sum(F.when(matched, F.col("_rows")).otherwise(0)).alias("matched_rows"),
        F.count(F.when(matched, F.lit(1))).alias("n_applicants"),
        top.alias("_top"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_rows", "null_key_rows", "orphan_rows", "matched_rows", "n_applicants")],
        (-F.col("_top._neg")).cast("bigint").alias("top_applicant"),
        F.col("_top._rows").cast("bigint").alias("top_rows"),
    )


def unmatched_rows(child: DataFrame, applicant_keys: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """History rows whose key is null or no applicant (for quarantine)."""
    return child.join(applicant_keys.select(key).distinct(), key, "left_anti")


def latest_versions(df: DataFrame, id_col: str, version_col: str) -> DataFrame:
    """One row per ``id_col``: the row with the greatest ``version_col``."""
    cols = [c for c in df.columns]
    latest = df.groupBy(id_col).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col(version_col)).alias("_row")
    )
    return latest.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def approx_distinct_keys(df: DataFrame, key: str, table_name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null keys (relative error ``rsd``)."""
    return df.agg(F.approx_count_distinct(F.col(key), rsd).cast("bigint").alias("approx_applicants")).select(
        F.lit(table_name).alias("table_name"), "approx_applicants"
    )


def approx_quantiles(df: DataFrame, features: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``feature, q, value``: approximate quantiles of each numeric feature.

    ``percentile_approx`` keeps a bounded sketch per feature; rank error is at
    most ``1 / accuracy`` of the feature's non-null rows.
    """
    long = df.select(*[F.col(f"`{f}`").cast("double").alias(f) for f in features]).unpivot(
        [], features, "feature", "value"
    )
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("feature")
        .agg(F.percentile_approx("value", probs, accuracy).alias("_qs"))
        .select("feature", F.posexplode("_qs").alias("_i", "value"))
        .select("feature", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("q"), "value")
    )
