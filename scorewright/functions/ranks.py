"""Exact ranks and running totals without funnelling a table through one task.

Two helpers share one idea: split the ordered domain into coarse buckets,
total each bucket with a small aggregate, and add those offsets to a window
that only runs inside one bucket.

* :func:`seeded_hash` / :func:`hash_cutoffs` pick the ``k`` rows with the
  lowest seeded hash per group. Bucket counts come from the first four hex
  digits of an MD5 digest (at most 65,536 buckets per group); only the one
  boundary bucket of each group is ranked with a window.
* :func:`running_totals` adds, for every row, the sum of some columns over the
  rows with a strictly smaller order value in the same partition. Buckets are
  approximate quantiles of the order column, so each window holds about
  ``1 / n_buckets`` of its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

HASH_PREFIX_HEX = 4


def seeded_hash(salt: str, seed: int, key: Column) -> Column:
    """A reproducible pseudo-random order: hex MD5 of ``'<salt>:<seed>:<key>'``.

    Hex digests of equal length compare like the numbers they spell, so the
    string order is uniform and identical in any SQL engine that has ``md5``.
    """
    return F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))


def hash_cutoffs(
    df: DataFrame,
    hash_col: str,
    key_col: str,
    quotas: dict,
    group_col: str | None = None,
) -> Column:
    """A predicate keeping the ``quotas[g]`` rows of each group with the lowest
    ``(hash_col, key_col)``; ``key_col`` must be unique within a group.

    Runs two small jobs: bucket counts per group (bounded by 65,536 rows per
    group) and the boundary row of each group.
    """
    bucket = F.substring(F.col(hash_col), 1, HASH_PREFIX_HEX)
    gcol = F.col(group_col) if group_col else F.lit(0)
    counts = (
        df.groupBy(gcol.alias("_g"), bucket.alias("_bucket")).count().collect()
    )
    per_group: dict = {}
    for r in counts:
        per_group.setdefault(r["_g"], []).append((r["_bucket"], r["count"]))

    boundary: dict = {}  # group -> (bucket, rank within bucket)
    keep_all_below: dict = {}
    for g, quota in quotas.items():
        buckets = sorted(per_group.get(g, []))
        total = sum(c for _, c in buckets)
        if quota <= 0:
            keep_all_below[g] = None  # nothing
            continue
        if quota >= total:
            keep_all_below[g] = "all"
            continue
        seen = 0
        for b, c in buckets:
            if seen + c >= quota:
                boundary[g] = (b, quota - seen)
                break
            seen += c

    thresholds: dict = {}
    if boundary:
        cond = None
        for g, (b, _) in boundary.items():
            c = (gcol == F.lit(g)) & (bucket == F.lit(b))
            cond = c if cond is None else (cond | c)
        w = Window.partitionBy("_g").orderBy(F.col(hash_col), F.col(key_col))
        ranked = (
            df.filter(cond)
            .select(gcol.alias("_g"), F.col(hash_col), F.col(key_col))
            .withColumn("_rn", F.row_number().over(w))
        )
        want = None
        for g, (_, r) in boundary.items():
            c = (F.col("_g") == F.lit(g)) & (F.col("_rn") == F.lit(r))
            want = c if want is None else (want | c)
        for row in ranked.filter(want).collect():
            thresholds[row["_g"]] = (row[hash_col], row[key_col])

    pred = F.lit(False)
    for g in quotas:
        in_group = gcol == F.lit(g)
        if keep_all_below.get(g) == "all":
            pred = pred | in_group
        elif g in thresholds:
            h, k = thresholds[g]
            below = (F.col(hash_col) < F.lit(h)) | ((F.col(hash_col) == F.lit(h)) & (F.col(key_col) <= F.lit(k)))
            pred = pred | (in_group & below)
    return pred


def nth_largest(df: DataFrame, col: str, n: int, buckets: int = 2**16) -> tuple[int, int]:
    """The ``n``-th largest value of the whole-number column ``col`` (nulls left
    out), and how many rows hold a larger one.

    Every pass counts rows in ``buckets`` equal ranges and goes on in the range
    that holds the answer, so four passes at most find any value (their range must fit 63
    bits); nothing is sorted, and equal values cost no more than others.
    """
    low, high = df.agg(F.min(col), F.max(col)).first()
    if low is None or n < 1:
        raise ValueError(f"{col} has no value of rank {n}")
    above = 0
    while low < high:
        width = -(-(high - low + 1) // buckets)
        bucket = F.expr(f"(`{col}` - ({low})) div {width}")
        counts = df.where(F.col(col).between(low, high)).groupBy(bucket.alias("_b")).count().orderBy(F.desc("_b")).collect()
        for b, rows in counts:
            if above + rows >= n:
                low, high = low + b * width, min(high, low + (b + 1) * width - 1)
                break
            above += rows
        else:
            raise ValueError(f"{col} has no value of rank {n}")
    return low, above


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    n_buckets: int = 64,
    accuracy: int = 10_000,
    rows_per_bucket: int = 2_000_000,
) -> DataFrame:
    """Add ``<v>_below`` = sum of ``v`` over rows of the same partition whose
    ``order_col`` is strictly smaller. ``order_col`` must be distinct within a
    partition (aggregate first) and non-null.

    Each partition is cut at quantiles into ``n_buckets``, or into more where that
    leaves over ``rows_per_bucket`` in one, so that no task sorts a fixed share of
    the table. The bounds travel as a literal and the offsets per bucket as a
    broadcast (one number per partition and bucket each), so the only large-table
    work is one shuffle into ``(partition, bucket)`` windows.
    """
    parts = list(partition_cols)

    def cut(buckets: int) -> list[Row]:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = F.percentile_approx(F.col(order_col).cast("double"), probs, max(accuracy, 10 * buckets))
        return df.groupBy(*parts).agg(F.count(F.lit(1)).alias("_rows"), bounds.alias("_bounds")).collect()

    bounds_rows = cut(n_buckets)
    needed = -(-max((r["_rows"] for r in bounds_rows), default=0) // rows_per_bucket)
    if needed > n_buckets:
        bounds_rows = cut(needed)
    if parts:
        keys = []
        vals = []
        for r in bounds_rows:
            keys.append(F.struct(*[F.lit(r[p]).alias(p) for p in parts]))
            vals.append(F.array(*[F.lit(float(x)) for x in sorted(set(r["_bounds"]))]))
        if not keys:
            return df.select("*", *[F.lit(None).cast("double").alias(f"{v}_below") for v in value_cols])
        bound_map = F.map_from_arrays(F.array(*keys), F.array(*vals))
        bounds = F.element_at(bound_map, F.struct(*[F.col(p) for p in parts]))
    else:
        b = sorted(set(bounds_rows[0]["_bounds"])) if bounds_rows and bounds_rows[0]["_bounds"] else []
        bounds = F.array(*[F.lit(float(x)) for x in b]) if b else F.array().cast("array<double>")
    x = F.col(order_col).cast("double")
    bucketed = df.withColumn("_bucket", F.size(F.filter(bounds, lambda bd: bd < x)))

    totals = bucketed.groupBy(*parts, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    wt = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(wt), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    joined = bucketed.join(F.broadcast(offsets), [*parts, "_bucket"], "inner")
    wb = Window.partitionBy(*parts, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out_cols = [
        (F.coalesce(F.sum(v).over(wb), F.lit(0)) + F.col(f"_o_{v}")).alias(f"{v}_below") for v in value_cols
    ]
    return joined.select(*[F.col(c) for c in df.columns], *out_cols)
