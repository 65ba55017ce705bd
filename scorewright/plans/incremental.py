"""Refreshing a stored modelling table with history rows loaded after a cutoff.

The stored table is a keyed table (see :mod:`scorewright.streaming.keyed_table`):
version 0 is the feature matrix built from rows loaded before the cutoff.
A refresh finds the applicants with rows loaded at or after the cutoff,
recomputes their rollups from all of their rows (history restricted to those
applicants by a semi join), and writes only those rows as the next version;
every other applicant keeps its stored row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import rollups as ru
from scorewright.params import DEFAULT_PARAMS, ScorecardParams
from scorewright.plans.preparation import load_applications
from scorewright.session import run_dir
from scorewright.sources import tables as tb
from scorewright.streaming.keyed_table import KeyedTable

CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _history(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {n: tb.read_table(spark, base, n, (*tb.ROLLUP_COLUMNS[n], "loaded_at")) for n in tb.HISTORY_TABLES}


def refresh_features(spark: SparkSession, applications: DataFrame, history: dict[str, DataFrame],
                     table: KeyedTable, cutoff: dt.datetime, version: int,
                     params: ScorecardParams = DEFAULT_PARAMS) -> int:
    """Merge rows loaded at or after ``cutoff`` into ``table``; returns the
    number of applicants rewritten."""
    key = params.key
    late = F.col("loaded_at") >= F.lit(cutoff)
    touched = reduce(
        DataFrame.unionByName,
        [h.filter(late & F.col(key).isNotNull()).select(key) for h in history.values()],
    ).distinct()
    touched = touched.join(applications.select(key), key, "left_semi").persist()
    n = touched.count()
    if n:
        apps = applications.join(touched, key, "left_semi")
        hist = {name: ru.semi_join_cohort(h.drop("loaded_at"), touched, key) for name, h in history.items()}
        table.write(ru.feature_matrix(apps, hist, key), version)
    touched.unpersist()
    return n


def incremental_feature_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Feature matrix kept by a refresh with rows loaded after 2025-01-01 UTC;
    equals the feature matrix over all rows."""
    apps = load_applications(spark, base)
    history = _history(spark, base)
    before = {n: h.filter(F.col("loaded_at") < F.lit(CUTOFF)).drop("loaded_at") for n, h in history.items()}
    start = ru.feature_matrix(apps, before, DEFAULT_PARAMS.key)
    table = KeyedTable(spark, f"{run_dir(spark, 'incremental_feature_refresh')}/features", [DEFAULT_PARAMS.key],
                       start.schema)
    table.write(start, 0)
    refresh_features(spark, apps, history, table, CUTOFF, 1)
    return table.read().select(*start.columns)
