"""Jobs compared with the DuckDB SQL that states their result, on the sf0.01 tables."""

import datetime as dt
import math

import duckdb
import pytest

from scorewright.plans import (
    history_jobs,
    history_sql,
    incremental,
    quality_jobs,
    quality_sql,
    split_jobs,
    split_sql,
    stream_jobs,
)

TABLES = ["applications", "bureau", "credit_card_balance", "installments_payments",
          "pos_cash_balance", "previous_applications"]

CASES = [
    ("scan_parquet", history_jobs.scan_parquet, history_sql.APPLICANT_TABLE),
    ("scan_projected", history_jobs.scan_projected, history_sql.BUREAU_ROLLUP_COLUMNS),
    ("semi_join_cohort", history_jobs.semi_join_cohort, history_sql.BUREAU_OF_COHORT),
    ("rollup_bureau", history_jobs.rollup_bureau, history_sql.BUREAU_ROLLUP),
    ("rollup_credit_card", history_jobs.rollup_credit_card, history_sql.CREDIT_CARD_ROLLUP),
    ("rollup_installments", history_jobs.rollup_installments, history_sql.INSTALLMENTS_ROLLUP),
    ("rollup_pos_cash", history_jobs.rollup_pos_cash, history_sql.POS_CASH_ROLLUP),
    ("rollup_previous_applications", history_jobs.rollup_previous_applications, history_sql.PREVIOUS_ROLLUP),
    ("mean_of_last_n", history_jobs.mean_of_last_n, history_sql.LAST_3_PAYMENTS),
    ("left_join_features", history_jobs.left_join_features, history_sql.APPLICANTS_WITH_POS_CASH),
    ("feature_matrix", history_jobs.feature_matrix, history_sql.MODELLING_TABLE),
    ("incremental_feature_refresh", incremental.incremental_feature_refresh, history_sql.MODELLING_TABLE),
    ("stream_feature_upsert", stream_jobs.stream_feature_upsert, history_sql.MODELLING_TABLE),
    ("stream_latest_bureau", stream_jobs.stream_latest_bureau, quality_sql.LATEST_BUREAU),
    ("features_and_label", history_jobs.features_and_label, history_sql.LABEL_TABLE),
    ("dpd_feature_iv", history_jobs.dpd_feature_iv, history_sql.DPD_FEATURE_IV),
    ("sample_exact", split_jobs.sample_exact, split_sql.SAMPLE),
    ("split_stratified", split_jobs.split_stratified, split_sql.SPLIT),
    ("split_label_counts", split_jobs.split_label_counts, split_sql.SPLIT_LABEL_COUNTS),
    ("latest_bureau_records", quality_jobs.latest_bureau_records, quality_sql.LATEST_BUREAU),
    ("dedupe_child_rows", quality_jobs.dedupe_child_rows, quality_sql.REPEATED_ROWS),
    ("child_key_audit", quality_jobs.child_key_audit, quality_sql.KEY_AUDIT),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-6)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, duck, name, job, sql):
    df = job(spark, f"{data_dir}/sf0.01")
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    res = duck.execute(sql)
    want_cols = [d[0] for d in res.description]
    assert want_cols == cols
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)
