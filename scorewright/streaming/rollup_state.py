"""Rollup features that grow with each micro-batch, from totals that can be added up.

A row per applicant holds the features of some history tables and the totals
they follow from: how many rows each table gave, count, sum and maximum per
measured column, and the last rows in order where a feature needs them. A batch
is folded into totals of its own and added to the stored ones of the applicants
that it touches, so no history row is read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.rollups import LastN, RollupSpec, last_n_rows
from scorewright.streaming.keyed_table import KeyedTable

COMPACT_EVERY = 20  # versions between compacted snapshots
#: The totals that each kind of aggregate follows from, and how two of them are combined.
NEEDS = {"count": ("n",), "mean": ("n", "sum"), "sum0": ("sum",), "max": ("max",)}
TOTALS = {"n": (F.count, F.sum), "sum": (F.sum, F.sum), "max": (F.max, F.max)}


def _totals(specs: Sequence[RollupSpec]) -> dict[str, tuple[str, str]]:
    """Name of each stored total, with its column and kind."""
    return {f"{a.column}_{kind}": (a.column, kind) for s in specs for a in s.aggs for kind in NEEDS[a.fn]}


def _last_rows(rows: DataFrame, stored: DataFrame, key: str, name: str, last: LastN) -> DataFrame:
    """The last rows of each key among new ``rows`` and ``stored`` ones, as an array ``name``."""
    fields = [*last.order, last.column]
    earlier = stored.select(key, F.explode(name).alias("r")).select(key, *[F.col("r")[c].alias(c) for c in fields])
    both = last_n_rows(rows, key, last).unionByName(earlier)
    return last_n_rows(both, key, last).groupBy(key).agg(F.collect_list(F.struct(*fields)).alias(name))


def _feature_columns(specs: Sequence[RollupSpec]) -> list[Column]:
    out = []
    for s in specs:
        seen = F.col(f"{s.table}_rows") > 0
        for a in s.aggs:
            n, total, most = (F.col(f"{a.column}_{kind}") for kind in TOTALS)
            if a.fn == "mean":
                value = F.when(n > 0, total / n)
            elif a.fn == "sum0":
                value = F.when(seen, F.coalesce(total, F.lit(0)))
            else:
                value = most if a.fn == "max" else F.when(seen, n)
            out.append(value.alias(a.name))
        if s.last_n:
            paid = F.filter(F.col(f"{s.table}_last")[s.last_n.column], lambda x: x.isNotNull())
            mean = F.aggregate(paid, F.lit(0.0), lambda total, x: total + x) / F.size(paid)
            out.append(F.when(F.size(paid) > 0, mean).alias(s.last_n.name))
    return out


def fold(stored: DataFrame | None, batch: DataFrame, specs: Sequence[RollupSpec], key: str) -> DataFrame:
    """New rows of the keys in ``batch``: features and totals, added to those in ``stored``.

    ``batch`` holds history rows of all tables of ``specs``; its column ``table`` says
    which one a row is from, and columns of other tables are null. Rows without a key
    are left out. Repeated rows count each time.
    """
    rows = batch.where(F.col(key).isNotNull())
    totals = _totals(specs)
    counts = [f"{s.table}_rows" for s in specs]
    merged = rows.groupBy(key).agg(
        *[F.count_if(F.col("table") == s.table).alias(c) for s, c in zip(specs, counts)],
        *[TOTALS[kind][0](column).alias(name) for name, (column, kind) in totals.items()],
    )
    if stored is not None:
        stored = stored.join(rows.select(key).distinct(), key, "left_semi")
        merged = merged.unionByName(stored.select(merged.columns)).groupBy(key).agg(
            *[F.sum(c).alias(c) for c in counts], *[TOTALS[kind][1](name).alias(name) for name, (_, kind) in totals.items()]
        )
    for s in specs:
        if s.last_n:
            name = f"{s.table}_last"
            own = rows.where(F.col("table") == s.table)
            fields = F.struct(*s.last_n.order, s.last_n.column)
            before = stored if stored is not None else own.limit(0).select(key, F.array(fields).alias(name))
            merged = merged.join(_last_rows(own, before, key, name, s.last_n), key, "left")
    return merged.select(key, *_feature_columns(specs), *merged.columns[1:])


def keep_current(spark: SparkSession, arrivals: DataFrame, specs: Sequence[RollupSpec], key: str, path: str):
    """The keyed table at ``path`` and the function that folds a micro-batch of ``arrivals`` into it."""
    like = spark.createDataFrame([], arrivals.schema)
    table = KeyedTable(spark, path, [key], fold(None, like, specs, key).schema)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # totals and last rows both read it
        table.write(fold(table.read(before=batch_id), batch, specs, key), batch_id)
        batch.unpersist()
        table.maybe_compact(batch_id, COMPACT_EVERY)

    return table, step
