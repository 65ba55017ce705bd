"""Loading bureau extracts, on lines made up for the test."""

from pyspark.sql import functions as F

from scorewright.operators.rollups import BUREAU_SPEC, rollup, semi_join_cohort
from scorewright.plans.ingest_jobs import load_bureau_uploads
from scorewright.session import latest_version
from scorewright.sources.bureau_uploads import COLUMNS, merge_credits, read_credits, upload_lines

LINES = {
    "in/a.csv": ["SK_ID_BUREAU,CREDIT_TYPE,AMT_CREDIT_SUM,COMMENT", '1,"Car, new",NA,x', "2,Card,12.5,", "2,Card,1e3", "7,Card,much,", ",Card,1,", ""],
    "in/b.csv": ["DAYS_CREDIT,SK_ID_BUREAU,sk_id_curr", " -7 ,1,55", "-1.5,3,", "None,9,1", "5,99999999999999999999,1"],
    "in/c.csv": ["CREDIT_TYPE", "Card"],
    "in/d.csv": ["SK_ID_BUREAU", "3,4"],
    "in/e.txt": ["SK_ID_BUREAU", "3"],
}


def test_last_loadable_line_of_a_credit_counts(spark):
    rows = [(f, n, line) for f, lines in LINES.items() for n, line in enumerate(lines, 1)]
    lines = upload_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    good = spark.createDataFrame([("in/a.csv",), ("in/b.csv",), ("in/c.csv",)], "file_name string")
    credits = read_credits(lines, good)
    rejected = {(r.file_name, r.line_no): r.reason for r in credits.where("reason is not null").collect()}
    assert rejected == {
        ("in/a.csv", 5): "AMT_CREDIT_SUM is not a number", ("in/a.csv", 6): "no SK_ID_BUREAU", ("in/a.csv", 7): "no SK_ID_BUREAU",
        ("in/b.csv", 3): "DAYS_CREDIT is not an integer", ("in/b.csv", 5): "SK_ID_BUREAU is not an integer", ("in/c.csv", 2): "no SK_ID_BUREAU",
    }
    stored = spark.createDataFrame(
        [(k, 10 + k, "Active", "EUR", "Loan", -100, 0, None, 5.0, 4.0, 0.0) for k in (1, 2, 3)], ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
    )
    merged = merge_credits(stored, credits)
    found = {r.SK_ID_BUREAU: (r.SK_ID_CURR, r.CREDIT_TYPE, r.DAYS_CREDIT, r.AMT_CREDIT_SUM, r.uploaded) for r in merged.collect()}
    assert found == {
        1: (11, "Loan", -7, 5.0, True),  # only the line of the last file counts
        2: (12, "Card", -100, 1000.0, True),
        3: (13, "Loan", -100, 5.0, False),
        9: (None, None, None, None, True),
    }
    again = merge_credits(merged, credits)
    assert again.drop("uploaded").exceptAll(merged.drop("uploaded")).count() == 0 and again.count() == merged.count()


def test_loaded_table_serves_the_rollup(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    merged = load_bureau_uploads(spark, base)
    root = latest_version(spark, "load_bureau_uploads", base, "bureau")
    assert merged.count() == merged.select("SK_ID_BUREAU").distinct().count()
    assert merged.where("uploaded").count() > 0 and spark.read.parquet(f"{root}/failed_files").count() > 0
    assert spark.read.parquet(f"{root}/quarantine").where(F.col("reason").isNull()).count() == 0
    
    applicants = spark.read.parquet(f"{base}/applications.parquet").select("SK_ID_CURR")
    assert rollup(semi_join_cohort(spark.read.parquet(f"{root}/bureau"), applicants), BUREAU_SPEC, cohort_keys=applicants).count() > 0
