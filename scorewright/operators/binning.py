"""Supervised binning: tree pre-bins, categorical pre-bins, optimal bins.

Fitting works on histograms, never on raw rows in Python:

1. Numeric features are unpivoted (values rounded to ``round_digits``) and
   counted per ``(feature, value)``. A feature with more than
   ``max_tree_cells`` distinct values is collapsed into equal-frequency cells
   ``floor(rows_below * cells / n)``; ``rows_below`` comes from the bucketed
   running totals of :mod:`scorewright.functions.ranks`, so no feature's
   distinct values ever sit in one task.
2. ``groupBy(feature).applyInPandas`` grows the tree and then searches the
   optimal merge of its pre-bins, one feature per group, on at most
   ``max_tree_cells`` rows.
3. Categorical features are counted per ``(feature, category)``. Rare
   categories (share below ``rare_share``) pool into one group; only the kept
   ones, at most ``1 / rare_share`` per feature, are ranked with a window.
   A second grouped search merges the pre-bins ordered by event rate.

Applying bins is one projection of ``CASE WHEN`` chains and literal maps: no
shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.bin_search import grow_tree, optimal_partition
from scorewright.functions.exact import ceil_share
from scorewright.functions.ranks import running_totals
from scorewright.params import DEFAULT_PARAMS, ScorecardParams
from scorewright.sources.sinks import materialize

NUMERIC = "numeric"
CATEGORICAL = "categorical"
MISSING_BIN = -1
UNSEEN_BIN = -2


# --------------------------------------------------------------------------- types


def feature_kind(dtype: T.DataType) -> str | None:
    """'numeric' for integer, floating and decimal types, 'categorical' for
    strings and booleans, None for anything else (never a feature)."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return NUMERIC
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return CATEGORICAL
    return None


def select_by_type(schema: T.StructType, params: ScorecardParams = DEFAULT_PARAMS) -> list[tuple[int, str, str]]:
    """``(position, feature, kind)`` for every feature column, in column order.

    Key, label and the declared non-feature columns are never features.
    """
    skip = {params.key, params.label, *params.non_features}
    out = []
    for f in schema.fields:
        if f.name in skip:
            continue
        kind = feature_kind(f.dataType)
        if kind is not None:
            out.append((len(out), f.name, kind))
    return out


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def rounded(name: str, digits: int) -> Column:
    return F.round(_q(name).cast("double"), digits)


# --------------------------------------------------------------------------- histograms


def numeric_histogram(df: DataFrame, features: list[str], label: str, digits: int) -> DataFrame:
    """(feature, value, n, events) over non-null rounded values."""
    wide = df.select(_q(label).alias("_y"), *[rounded(f, digits).alias(f) for f in features])
    long = wide.unpivot("_y", features, "feature", "value").filter(F.col("value").isNotNull())
    return long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").cast("long").alias("events")
    )


def missing_counts(df: DataFrame, features: list[str], label: str) -> pd.DataFrame:
    """Per feature: null rows and their events, plus the table's rows and events (one pass)."""
    exprs = [F.count(F.lit(1)).alias("_n"), F.sum(_q(label)).cast("long").alias("_e")]
    for i, f in enumerate(features):
        exprs.append(F.count(F.when(_q(f).isNull(), 1)).alias(f"m{i}"))
        exprs.append(F.sum(F.when(_q(f).isNull(), _q(label))).cast("long").alias(f"me{i}"))
    row = df.agg(*exprs).collect()[0]
    recs = [
        {"feature": f, "n_missing": int(row[f"m{i}"] or 0), "e_missing": int(row[f"me{i}"] or 0),
         "n_all": int(row["_n"]), "e_all": int(row["_e"] or 0)}
        for i, f in enumerate(features)
    ]
    return pd.DataFrame(recs, columns=["feature", "n_missing", "e_missing", "n_all", "e_all"])


def tree_units(hist: DataFrame, max_cells: int) -> DataFrame:
    """(feature, lo, hi, n, events): the ordered units a tree may cut between.

    Units are distinct values, or equal-frequency cells when a feature has
    more than ``max_cells`` distinct values.
    """
    stats = {r["feature"]: (int(r["d"]), int(r["rows"])) for r in
             hist.groupBy("feature").agg(F.count(F.lit(1)).alias("d"), F.sum("n").alias("rows")).collect()}
    big = sorted(f for f, (d, _) in stats.items() if d > max_cells)
    small_units = hist.filter(~F.col("feature").isin(big)) if big else hist
    small_units = small_units.select("feature", F.col("value").alias("lo"), F.col("value").alias("hi"), "n", "events")
    if not big:
        return small_units
    ranked = running_totals(hist.filter(F.col("feature").isin(big)), "value", ["n"], ["feature"])
    rows_map = F.create_map(*[x for f in big for x in (F.lit(f), F.lit(stats[f][1]))])
    cell = F.floor(F.col("n_below") * F.lit(max_cells) / F.element_at(rows_map, F.col("feature")))
    big_units = (
        ranked.withColumn("_cell", cell)
        .groupBy("feature", "_cell")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("n").alias("n"), F.sum("events").alias("events"))
        .drop("_cell")
    )
    return small_units.unionByName(big_units)


def categorical_histogram(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """(feature, category, n, events); booleans read 'true'/'false', null is no category."""
    wide = df.select(_q(label).alias("_y"), *[_q(f).cast("string").alias(f) for f in features])
    long = wide.unpivot("_y", features, "feature", "category").filter(F.col("category").isNotNull())
    return long.groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").cast("long").alias("events")
    )


def prebin_categorical(cat_hist: DataFrame, rare_share: float) -> DataFrame:
    """(feature, category, prebin, is_other, n, events).

    Kept categories are coded 0, 1, ... by descending rows, then code-point
    order; rare ones share the next code. Only kept categories are ranked,
    at most ``1 / rare_share`` per feature.
    """
    share = Fraction(str(rare_share))
    totals = cat_hist.groupBy("feature").agg(F.sum("n").alias("_tot"))
    flagged = cat_hist.join(F.broadcast(totals), "feature").withColumn(
        "is_other", F.col("n") * F.lit(share.denominator) < F.col("_tot") * F.lit(share.numerator)
    )
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("category").asc())
    kept = flagged.filter(~F.col("is_other")).withColumn("prebin", (F.row_number().over(w) - 1).cast("int"))
    n_kept = kept.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("_k"))
    other = (
        flagged.filter(F.col("is_other"))
        .join(F.broadcast(n_kept), "feature", "left")
        .withColumn("prebin", F.coalesce(F.col("_k"), F.lit(0)).cast("int"))
    )
    cols = ["feature", "category", "prebin", "is_other", "n", "events"]
    return kept.select(*cols).unionByName(other.select(*cols))


# --------------------------------------------------------------------------- grouped searches

_NUMERIC_OUT = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("first_prebin", T.IntegerType()),
    T.StructField("last_prebin", T.IntegerType()),
])


def _numeric_search_fn(params: ScorecardParams):
    max_prebins = params.max_prebins
    prebin_share = params.min_prebin_share
    max_bins = params.max_bins
    bin_share = params.min_bin_share
    monotonic = params.monotonic
    rel = params.iv_tie_rel

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lo", kind="mergesort")
        feature = pdf["feature"].iloc[0]
        n = pdf["n"].to_numpy(dtype=np.int64)
        e = pdf["events"].to_numpy(dtype=np.int64)
        lo = pdf["lo"].to_numpy(dtype=float)
        hi = pdf["hi"].to_numpy(dtype=float)
        rows = int(n.sum())
        n_miss = int(pdf["n_missing"].iloc[0])
        e_miss = int(pdf["e_missing"].iloc[0])
        cuts = grow_tree(n, e, max_prebins, ceil_share(prebin_share, rows), rel)
        edges = [0, *cuts, len(n)]
        cut_vals = [(hi[j - 1] + lo[j]) / 2.0 for j in cuts]
        bounds = [None, *cut_vals, None]
        pn = np.array([n[a:b].sum() for a, b in zip(edges[:-1], edges[1:])], dtype=np.int64)
        pe = np.array([e[a:b].sum() for a, b in zip(edges[:-1], edges[1:])], dtype=np.int64)
        out = []
        for i in range(len(pn)):
            out.append((feature, "pre", i, bounds[i], bounds[i + 1], int(pn[i]), int(pe[i]), i, i))
        fcuts = optimal_partition(pn, pe, n_miss, e_miss, max_bins, ceil_share(bin_share, rows), monotonic, rel)
        fedges = [0, *fcuts, len(pn)]
        for b, (a, z) in enumerate(zip(fedges[:-1], fedges[1:])):
            out.append((feature, "final", b, bounds[a], bounds[z], int(pn[a:z].sum()), int(pe[a:z].sum()), a, z - 1))
        if n_miss > 0:
            out.append((feature, "final", MISSING_BIN, None, None, n_miss, e_miss, None, None))
        return pd.DataFrame(out, columns=[f.name for f in _NUMERIC_OUT.fields])

    return search


_CATEGORICAL_OUT = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("prebin", T.IntegerType()),
    T.StructField("bin", T.IntegerType()),
])


def _categorical_search_fn(params: ScorecardParams):
    max_bins = params.max_bins
    bin_share = params.min_bin_share
    rel = params.iv_tie_rel

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        feature = pdf["feature"].iloc[0]
        pdf = pdf.assign(rate=pdf["events"] / pdf["n"]).sort_values(["rate", "prebin"], kind="mergesort")
        n = pdf["n"].to_numpy(dtype=np.int64)
        e = pdf["events"].to_numpy(dtype=np.int64)
        rows = int(n.sum())
        cuts = optimal_partition(
            n, e, int(pdf["n_missing"].iloc[0]), int(pdf["e_missing"].iloc[0]),
            max_bins, ceil_share(bin_share, rows), "none", rel,
        )
        bins = np.zeros(len(n), dtype=np.int64)
        for c in cuts:
            bins[c:] += 1
        return pd.DataFrame({"feature": feature, "prebin": pdf["prebin"].to_numpy(dtype=np.int64), "bin": bins})

    return search


# --------------------------------------------------------------------------- fit


@dataclass
class BinningFit:
    """Fitted binning. ``bins`` is the small state table used to apply it;
    the Spark frames hold the per-category detail and the pre-bin counts."""

    kinds: list[tuple[int, str, str]]
    bins: pd.DataFrame                 # feature, position, kind, bin, lower, upper, categories, is_other
    numeric_levels: pd.DataFrame       # search output: pre-bins and final bins of numeric features
    categorical_prebins: DataFrame | None   # feature, category, prebin, is_other, n, events
    categorical_bins: DataFrame | None      # feature, category, is_other, bin
    missing: pd.DataFrame
    n_prebins: dict[str, int]
    category_lists: DataFrame | None = None  # feature, bin, every category of the bin

    def features(self, kind: str | None = None) -> list[str]:
        return [f for _, f, k in self.kinds if kind is None or k == kind]


BINS_COLUMNS = ["feature", "position", "kind", "bin", "lower", "upper", "categories", "is_other"]


def fit_binning(df: DataFrame, params: ScorecardParams = DEFAULT_PARAMS) -> BinningFit:
    """Fit pre-bins and optimal bins for every feature of ``df`` at once."""
    kinds = select_by_type(df.schema, params)
    numeric = [f for _, f, k in kinds if k == NUMERIC]
    categorical = [f for _, f, k in kinds if k == CATEGORICAL]
    missing = missing_counts(df, [f for _, f, _ in kinds], params.label)
    miss_sdf = df.sparkSession.createDataFrame(missing[["feature", "n_missing", "e_missing"]])
    position = {f: p for p, f, _ in kinds}

    records: list[dict] = []
    n_prebins: dict[str, int] = {}
    levels = pd.DataFrame(columns=[f.name for f in _NUMERIC_OUT.fields])
    if numeric:
        # Stored, not cached: the plans below read the counts several times, and Spark
        # finds a cached unpivot for the first of them only and counts again for the others.
        hist = materialize(numeric_histogram(df, numeric, params.label, params.round_digits))
        units = tree_units(hist, params.max_tree_cells).join(F.broadcast(miss_sdf), "feature", "left")
        # One task per feature: the groups are small but their searches are not,
        # and an explicit count keeps adaptive execution from merging them.
        units = units.repartition(len(numeric), "feature")
        levels = units.groupBy("feature").applyInPandas(_numeric_search_fn(params), _NUMERIC_OUT).toPandas()
        for f in numeric:
            lv = levels[levels["feature"] == f]
            n_prebins[f] = int((lv["level"] == "pre").sum())
            for r in lv[lv["level"] == "final"].sort_values("idx").itertuples():
                records.append({
                    "feature": f, "position": position[f], "kind": NUMERIC, "bin": int(r.idx),
                    "lower": None if pd.isna(r.lower) else float(r.lower),
                    "upper": None if pd.isna(r.upper) else float(r.upper),
                    "categories": None, "is_other": False,
                })
            if not (lv["idx"] == MISSING_BIN).any():
                records.append({"feature": f, "position": position[f], "kind": NUMERIC, "bin": MISSING_BIN,
                                "lower": None, "upper": None, "categories": None, "is_other": False})
            if lv.empty:  # only nulls: one empty regular bin keeps the feature well-formed
                n_prebins[f] = 0

    cat_pre = cat_bins = category_lists = None
    if categorical:
        cat_hist = materialize(categorical_histogram(df, categorical, params.label))
        cat_pre = prebin_categorical(cat_hist, params.rare_share).persist()
        grouped = (
            cat_pre.groupBy("feature", "prebin")
            .agg(F.sum("n").alias("n"), F.sum("events").alias("events"))
            .join(F.broadcast(miss_sdf), "feature", "left")
            .repartition(len(categorical), "feature")
        )
        pre_to_bin = grouped.groupBy("feature").applyInPandas(_categorical_search_fn(params), _CATEGORICAL_OUT)
        cat_bins = (
            cat_pre.join(F.broadcast(pre_to_bin), ["feature", "prebin"], "inner")
            .select("feature", "category", "is_other", F.col("bin").cast("int").alias("bin"))
            .persist()
        )
        # Only kept categories (at most 1 / rare_share per feature) reach the
        # driver; the rare ones fall to the pooled bin by default when applied.
        # Full per-bin lists stay a Spark frame for writing the bins table.
        per_bin = (
            cat_bins.groupBy("feature", "bin")
            .agg(F.array_sort(F.collect_list(F.when(~F.col("is_other"), F.col("category")))).alias("categories"),
                 F.max(F.col("is_other").cast("int")).alias("has_other"))
            .toPandas()
        )
        category_lists = cat_bins.groupBy("feature", "bin").agg(
            F.array_sort(F.collect_list("category")).alias("categories")
        )
        n_pre = cat_pre.groupBy("feature").agg(F.countDistinct("prebin").alias("k")).toPandas()
        n_prebins.update({r.feature: int(r.k) for r in n_pre.itertuples()})
        for f in categorical:
            n_prebins.setdefault(f, 0)
            pb = per_bin[per_bin["feature"] == f].sort_values("bin")
            for r in pb.itertuples():
                records.append({"feature": f, "position": position[f], "kind": CATEGORICAL, "bin": int(r.bin),
                                "lower": None, "upper": None, "categories": list(r.categories),
                                "is_other": bool(r.has_other)})
            records.append({"feature": f, "position": position[f], "kind": CATEGORICAL, "bin": MISSING_BIN,
                            "lower": None, "upper": None, "categories": None, "is_other": False})

    bins = pd.DataFrame(records, columns=BINS_COLUMNS).sort_values(["position", "bin"], kind="mergesort")
    return BinningFit(kinds, bins.reset_index(drop=True), levels, cat_pre, cat_bins, missing, n_prebins,
                      category_lists)


BINS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("is_other", T.BooleanType()),
])


def bins_frame(spark, bins: pd.DataFrame, category_lists: DataFrame | None = None) -> DataFrame:
    """The bins table as a Spark frame; ``category_lists`` (feature, bin,
    categories) replaces the driver-side lists, which omit rare categories."""
    rows = [
        (r.feature, int(r.position), r.kind, int(r.bin),
         None if r.lower is None or pd.isna(r.lower) else float(r.lower),
         None if r.upper is None or pd.isna(r.upper) else float(r.upper),
         None if r.categories is None or (not isinstance(r.categories, (list, np.ndarray))) else [str(c) for c in r.categories],
         bool(r.is_other))
        for r in bins.itertuples()
    ]
    out = spark.createDataFrame(rows, BINS_SCHEMA)
    if category_lists is None:
        return out
    full = category_lists.select("feature", "bin", F.col("categories").alias("_full"))
    return out.join(full, ["feature", "bin"], "left").select(
        "feature", "position", "kind", "bin", "lower", "upper",
        F.when(F.col("kind") == CATEGORICAL, F.coalesce("_full", "categories")).otherwise(F.col("categories"))
        .alias("categories"),
        "is_other",
    ).orderBy("position", "bin")


def read_bins(spark, path: str) -> pd.DataFrame:
    """Load a stored bins table for applying it: the pooled bin's category
    list is dropped (unlisted categories fall to that bin anyway), so the
    driver holds at most the kept categories."""
    df = spark.read.schema(BINS_SCHEMA).parquet(path).withColumn(
        "categories", F.when(F.col("is_other"), F.lit(None).cast("array<string>")).otherwise(F.col("categories"))
    )
    pdf = df.toPandas()
    pdf["categories"] = [None if c is None else list(c) for c in pdf["categories"]]
    return pdf.sort_values(["position", "bin"], kind="mergesort").reset_index(drop=True)


# --------------------------------------------------------------------------- apply


def bin_expression(feature: str, kind: str, fb: pd.DataFrame, digits: int) -> Column:
    """The bin id of ``feature`` for one fitted feature's rows of ``bins``."""
    regular = fb[fb["bin"] >= 0].sort_values("bin")
    if kind == NUMERIC:
        x = rounded(feature, digits)
        expr = F.when(x.isNull(), F.lit(MISSING_BIN))
        last = UNSEEN_BIN
        for r in regular.itertuples():
            if r.upper is None or pd.isna(r.upper):
                last = int(r.bin)
                break
            expr = expr.when(x <= F.lit(float(r.upper)), F.lit(int(r.bin)))
        return expr.otherwise(F.lit(last)).cast("int")
    v = _q(feature).cast("string")
    other = regular[regular["is_other"].astype(bool)]
    default = int(other["bin"].iloc[0]) if len(other) else UNSEEN_BIN
    pairs = []
    for r in regular.itertuples():
        if bool(r.is_other) or r.categories is None:
            continue
        for c in r.categories:
            pairs += [F.lit(str(c)), F.lit(int(r.bin))]
    looked = F.try_element_at(F.create_map(*pairs), v) if pairs else F.lit(None).cast("int")
    return F.when(v.isNull(), F.lit(MISSING_BIN)).otherwise(F.coalesce(looked, F.lit(default))).cast("int")


def apply_bins(df: DataFrame, bins: pd.DataFrame, keep: list[str], digits: int = DEFAULT_PARAMS.round_digits,
               features: list[str] | None = None) -> DataFrame:
    """Wide table: ``keep`` columns, then one int bin column per fitted feature."""
    order = bins.drop_duplicates("feature").sort_values("position")
    exprs = []
    for r in order.itertuples():
        if features is not None and r.feature not in features:
            continue
        fb = bins[bins["feature"] == r.feature]
        exprs.append(bin_expression(r.feature, r.kind, fb, digits).alias(r.feature))
    return df.select(*[_q(c) for c in keep], *exprs)


def to_long(wide: DataFrame, ids: list[str], features: list[str], name: str, value: str) -> DataFrame:
    """Unpivot feature columns into ``(ids..., name, value)`` rows."""
    return wide.unpivot(ids, features, name, value)


def bin_label_counts(binned: DataFrame, features: list[str], label: str) -> DataFrame:
    """(feature, bin, n, events) over a wide binned table, one pass."""
    long = binned.select(_q(label).alias("_y"), *[_q(f) for f in features]).unpivot("_y", features, "feature", "bin")
    return long.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").cast("long").alias("events")
    )
