"""Keep the modelling table current, by applicant, as history rows stream in.

The history streams are one stream of rows with the columns of all tables, so one
sequence of micro-batches orders all arrivals. Each batch adds its rows to the
totals of the applicants it touches (see :mod:`scorewright.streaming.rollup_state`)
and upserts their features; earlier history isn't read again. After every row has
arrived, the table equals the batch feature matrix. Late, repeated and versioned
rows count as they do there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import rollups as ru
from scorewright.sources import tables as tb
from scorewright.streaming.rollup_state import keep_current
from scorewright.streaming.sources import run_available, table_stream

KEY = "SK_ID_CURR"


def maintain_rollups(spark: SparkSession, folder: str, out_dir: str, specs: Sequence[ru.RollupSpec],
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Rolled-up features of every key that has history in ``folder``, kept in ``<out_dir>/rollups``."""
    streams = [
        table_stream(spark, folder, s.table, max_files_per_trigger).select(F.lit(s.table).alias("table"), *tb.ROLLUP_COLUMNS[s.table])
        for s in specs
    ]
    arrivals = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
    table, step = keep_current(spark, arrivals, specs, KEY, f"{out_dir}/rollups")
    run_available(arrivals.writeStream.foreachBatch(step), f"{out_dir}/rollups_checkpoint")
    return table.read()


def maintain_feature_matrix(spark: SparkSession, folder: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Every applicant with the features of all history that has arrived; without any, they are null."""
    rolled = maintain_rollups(spark, folder, out_dir, ru.FEATURE_SPECS, max_files_per_trigger)
    apps = tb.read_table(spark, folder, tb.APPLICATIONS)
    return ru.left_join_features(apps, rolled.select(KEY, *ru.feature_names()), KEY)
