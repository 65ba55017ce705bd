"""Stage tables and reports that the jobs leave behind."""

from scorewright.plans import model_jobs
from scorewright.plans.preparation import build_feature_matrix, data_processing_run
from scorewright.session import latest_version
from scorewright.sources import tables as tb


def test_parquet_sink_writes_every_stage_table(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    matrix = model_jobs.sink_parquet(spark, base)
    applicants = spark.read.parquet(f"{base}/applications.parquet")
    assert matrix.count() == applicants.count()

    root = matrix.inputFiles()[0].split("/feature_matrix/")[0]
    rows = {name: spark.read.parquet(f"{root}/{name}").count() for name in (
        "data/applications_train", "data/applications_test", "data/x_train", "data/x_test", "data/y_train", "data/y_test",
        "features/binned", "features/binned_iv", "features/woe", "features/bins",
    )}
    assert all(rows.values())
    for table in ("data/applications_train", "data/y_train", "features/binned", "features/binned_iv", "features/woe"):
        assert rows[table] == rows["data/x_train"]
    for table in ("features/binned_test", "features/binned_iv_test"):
        assert spark.read.parquet(f"{root}/{table}").count() == rows["data/x_test"]
    assert root.endswith(latest_version(spark, "sink_parquet", base, "feature_matrix"))
    assert set(spark.read.parquet(f"{root}/data/applications_test").columns) == set(applicants.columns)


def test_scores_come_from_the_stored_scorecard(spark, data_dir, monkeypatch):
    base = f"{data_dir}/sf0.1"
    points = model_jobs.scorecard_end_to_end(spark, base)
    assert points.where("bin_label = '' or bin_label like '%{}%'").count() == 0
    monkeypatch.setattr(model_jobs, "_full_run", None)  # no second fit
    scores = model_jobs.score_applicants(spark, base)
    assert scores.count() == spark.read.parquet(f"{base}/applications.parquet").count()
    assert scores.where("probability > 0 and probability < 1").count() == scores.count()


def test_splits_from_a_stored_matrix_equal_those_from_the_history(spark, tmp_path):
    base = str(tmp_path)
    applicants = [(i, i % 3 % 2, f"kind {i % 4}") for i in range(60)]
    applicants += [(7, 0, "repeated key"), (None, 1, "no key"), (90, 5, "bad label")]
    spark.createDataFrame(applicants, "SK_ID_CURR bigint, TARGET bigint, KIND string").write.parquet(tb.table_path(base, tb.APPLICATIONS))
    for name, columns in tb.ROLLUP_COLUMNS.items():
        rows = [(i % 45, *[i * 10 + k for k in range(len(columns) - 1)]) for i in range(200)]
        spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in columns)).write.parquet(tb.table_path(base, name))
    plain = data_processing_run(spark, base, f"{base}/plain")
    matrix = build_feature_matrix(spark, base)
    stored = data_processing_run(spark, base, f"{base}/stored", all_features=matrix)
    assert stored.shapes == plain.shapes
    for name, path in plain.paths.items():
        old, new = spark.read.parquet(path), spark.read.parquet(stored.paths[name])
        assert new.schema == old.schema
        assert old.count() > 0
        assert sorted(map(str, new.collect())) == sorted(map(str, old.collect()))
