"""Streams fed in several files and restarted must equal the batch jobs."""

import os
import tempfile

import pytest

from scorewright.operators.quality import latest_versions
from scorewright.operators.rollups import INSTALLMENTS_SPEC, feature_matrix, rollup
from scorewright.sources import tables as tb
from scorewright.streaming.feature_upsert import maintain_feature_matrix
from scorewright.streaming.installments import maintain_installment_rollup
from scorewright.streaming.latest_bureau import maintain_latest_bureau
from scorewright.streaming.rollup_state import keep_current


def _split_into_files(df, folder, name, parts):
    """Write ``df`` as ``parts`` files named like the table, in hash order."""
    from pyspark.sql import functions as F

    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/_tmp{p}")
    return [f"{folder}/_tmp{p}" for p in range(parts)]


def _stage(spark, src_dirs, folder, name, upto):
    import glob
    import shutil

    for i, d in enumerate(src_dirs[:upto]):
        for f in glob.glob(f"{d}/*.parquet"):
            shutil.copy(f, f"{folder}/{name}-{i:03d}.parquet")


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-9)
    return a == b


@pytest.mark.parametrize("which", ["bureau", "installments_payments"])
def test_stream_equals_batch_after_restart(spark, data_dir, which):
    src = tb.read_table(spark, f"{data_dir}/sf0.01", which)
    work = tempfile.mkdtemp(prefix="stream-src-")
    folder = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    parts = _split_into_files(src, work, which, 4)
    run = maintain_latest_bureau if which == "bureau" else maintain_installment_rollup
    # First two files, then a restart that sees all four.
    _stage(spark, parts, folder, which, 2)
    run(spark, folder, out, max_files_per_trigger=1)
    _stage(spark, parts, folder, which, 4)
    got = run(spark, folder, out, max_files_per_trigger=1)
    if which == "bureau":
        want = latest_versions(src, "SK_ID_BUREAU", "loaded_at")
    else:
        want = rollup(src.select(*tb.ROLLUP_COLUMNS[which]), INSTALLMENTS_SPEC)
    cols = want.columns
    got_rows, want_rows = _rows(got.select(*cols), cols), _rows(want, cols)
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


def test_streamed_modelling_table_equals_batch_without_rereading_history(spark, data_dir):
    """Two files of each table, then a restart that sees four; only totals are kept, no history rows."""
    source = f"{data_dir}/sf0.01"
    folder, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    apps = tb.read_table(spark, source, tb.APPLICATIONS)
    apps.write.parquet(f"{folder}/{tb.APPLICATIONS}.parquet")
    history = tb.read_history(spark, source)
    parts = {n: _split_into_files(h, tempfile.mkdtemp(prefix="stream-src-"), n, 4) for n, h in history.items()}
    for upto in (2, 4):
        for n, dirs in parts.items():
            _stage(spark, dirs, folder, n, upto)
        got = maintain_feature_matrix(spark, folder, out, max_files_per_trigger=1)
    want = feature_matrix(apps, history)
    assert got.dtypes == want.dtypes
    for g, w in zip(got.orderBy("SK_ID_CURR").collect(), want.orderBy("SK_ID_CURR").collect(), strict=True):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
    assert sorted(os.listdir(out)) == ["rollups", "rollups_checkpoint"]


def test_a_replayed_batch_counts_once(spark):
    """The same batch again, as after a lost executor, leaves the totals as they were."""
    fields = "table string, SK_ID_CURR long, AMT_PAYMENT double, DAYS_INSTALMENT long, DAYS_ENTRY_PAYMENT long, SK_ID_PAYMENT long"
    name = INSTALLMENTS_SPEC.table
    first = spark.createDataFrame([(name, 1, 10.0, -9, -9, 1), (name, 1, None, -8, None, 2), (name, None, 5.0, -8, -8, 3)], fields)
    second = spark.createDataFrame([(name, 1, 20.0, -7, -7, 4), (name, 1, 60.0, -6, -6, 5), (name, 2, None, -6, -6, 6)], fields)
    table, step = keep_current(spark, first, [INSTALLMENTS_SPEC], "SK_ID_CURR", f"{tempfile.mkdtemp(prefix='rollups-')}/t")
    for rows, batch in ((first, 0), (second, 1), (second, 1)):
        step(rows, batch)
    got = table.read().select("SK_ID_CURR", *INSTALLMENTS_SPEC.feature_names).orderBy("SK_ID_CURR").collect()
    assert [tuple(r) for r in got] == [(1, 30.0, 40.0), (2, None, None)]


def test_keyed_table_compaction_keeps_latest(spark):
    from pyspark.sql import types as T

    from scorewright.streaming.keyed_table import KeyedTable

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), ["k"], schema)
    table.write(spark.createDataFrame([(1, "a"), (2, "a")], schema), 0)
    table.write(spark.createDataFrame([(2, "b")], schema), 1)
    table.compact(1)
    table.write(spark.createDataFrame([(1, "c"), (3, "c")], schema), 2)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "c"), (2, "b"), (3, "c")]
    assert sorted(tuple(r) for r in table.read(before=2).collect()) == [(1, "a"), (2, "b")]
    assert sorted(tuple(r) for r in table.read(before=1).collect()) == [(1, "a"), (2, "a")]
