"""Exact-size seeded sampling and a stratified train/test split.

``DataFrame.sample`` draws each row independently, so its size varies. Here
every applicant gets a seeded MD5 rank; the sample is the ``round(f * N)``
lowest ranks and the test set takes the lowest split ranks within each label.
Membership depends only on the seed and the key, never on partitioning, and
both results are plain filters of the input (no join). The two draws use
different salts so that the split is independent of the sample.

Quotas: the sample has ``round(f * N)`` rows,
halves to even; the test set has ``ceil(t * n)`` rows, ``floor(t * n_l)`` per
label plus the remainder by largest fractional part, ties to label 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.exact import largest_remainder, round_half_even_share
from scorewright.functions.ranks import hash_cutoffs, seeded_hash

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"


def sample_exact(df: DataFrame, key: str, fraction: float | None, seed: int) -> DataFrame:
    """Exactly ``round(fraction * N)`` rows (halves to even); all rows when ``fraction`` is None.

    ``key`` must be unique and non-null.
    """
    if fraction is None:
        return df
    n = df.count()
    quota = round_half_even_share(fraction, n)
    ranked = df.withColumn("_h", seeded_hash(SAMPLE_SALT, seed, F.col(key)))
    pred = hash_cutoffs(ranked, "_h", key, {0: quota})
    return ranked.filter(pred).drop("_h")


def label_counts(df: DataFrame, label: str) -> dict[int, int]:
    return {int(r[label]): int(r["count"]) for r in df.groupBy(label).count().collect()}


def split_stratified(
    sample: DataFrame, key: str, label: str, test_size: float, seed: int, counts: dict[int, int] | None = None
) -> DataFrame:
    """Add ``split`` = 'train' or 'test' keeping the label proportions."""
    counts = counts if counts is not None else label_counts(sample, label)
    quotas = largest_remainder(test_size, counts)
    ranked = sample.withColumn("_h", seeded_hash(SPLIT_SALT, seed, F.col(key)))
    pred = hash_cutoffs(ranked, "_h", key, quotas, group_col=label)
    return ranked.withColumn("split", F.when(pred, F.lit("test")).otherwise(F.lit("train"))).drop("_h")


def split_label_counts(split: DataFrame, label: str) -> DataFrame:
    """Applicants per split and label (all four cells, zeros included)."""
    spark = split.sparkSession
    grid = spark.createDataFrame(
        [(s, lab) for s in ("train", "test") for lab in (0, 1)], f"split string, {label} bigint"
    )
    counts = split.groupBy("split", label).agg(F.count(F.lit(1)).alias("n"))
    return (
        grid.join(counts, ["split", label], "left")
        .select("split", F.col(label).cast("bigint"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )
