"""CSV conversion on lines built here (made up for the test)."""

import tempfile

from scorewright.sources.csv_ingest import convert_uploads


def test_convert_uploads(spark):
    lines = [
        ("in/good.csv", 1, "id,name,amount,note"),
        ("in/good.csv", 2, '1,"x ""q""",1.5,XNA'),
        ("in/good.csv", 3, "2,NA,,None"),
        ("in/good.csv", 4, '3,"a, b",2,"NA"'),
        ("in/good.csv", 5, "4,c"),
        ("in/broken.csv", 1, "a,b"),
        ("in/broken.csv", 2, "1,2,3"),
        ("in/readme.txt", 1, "not a table"),
    ]
    uploads = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    out = tempfile.mkdtemp(prefix="csv-ingest-")
    status = {r["file_name"]: r for r in convert_uploads(spark, uploads, out).collect()}
    assert set(status) == {"in/good.csv", "in/broken.csv"}
    assert status["in/good.csv"]["status"] == "converted"
    assert status["in/good.csv"]["n_rows"] == 4 and status["in/good.csv"]["n_columns"] == 4
    assert status["in/broken.csv"]["status"] == "error" and status["in/broken.csv"]["n_rows"] is None
    table = spark.read.parquet(f"{out}/tables/in/good.parquet")
    assert [f.dataType.simpleString() for f in table.schema.fields] == ["bigint", "string", "double", "string"]
    rows = {r["id"]: r for r in table.collect()}
    assert rows[1]["name"] == 'x "q"' and rows[1]["note"] == "XNA"
    assert rows[2]["name"] is None and rows[2]["amount"] is None and rows[2]["note"] is None
    assert rows[3]["name"] == "a, b" and rows[3]["note"] is None
    assert rows[4]["amount"] is None and rows[4]["note"] is None
    errors = spark.read.parquet(f"{out}/errors").collect()
    assert [r["file_name"] for r in errors] == ["in/broken.csv"]


def test_odd_lines_stay_in_their_file(spark, tmp_path):
    long = "z" * 140_000
    rows = [  # made up: codes that look like Java numbers, a carriage return inside a line, a very long field
        ("a/x.csv", 1, "id,code"),
        ("a/x.csv", 2, "1,12D"),
        ("a/x.csv", 3, "2,7F"),
        ("b/x.csv", 1, "id,text"),
        ("b/x.csv", 2, '3,"one ""quoted"", with\rreturn"'),
        ("b/x.csv", 3, f",{long}"),
    ]
    uploads = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    status = convert_uploads(spark, uploads, str(tmp_path))
    assert {r["status"] for r in status.collect()} == {"converted"}
    first = spark.read.parquet(f"{tmp_path}/tables/a/x.parquet")
    assert sorted(map(tuple, first.collect())) == [(1, "12D"), (2, "7F")]
    second = {r["id"]: r["text"] for r in spark.read.parquet(f"{tmp_path}/tables/b/x.parquet").collect()}
    assert second == {3: 'one "quoted", with\rreturn', None: long}


def test_writing_a_file_reads_no_other_files_lines(spark, tmp_path):
    tasks = []  # run by each conversion; the lines lie in 16 partitions
    for n in (2, 8):
        rows = [(f"{k}.csv", line_no, line) for k in range(n) for line_no, line in enumerate(["id,name", "1,a", "2,b"], 1)]
        uploads = spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(16)
        group = f"csv-{n}"
        spark.sparkContext.setJobGroup(group, group)
        convert_uploads(spark, uploads, f"{tmp_path}/{n}")
        tracker = spark.sparkContext.statusTracker()
        stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
        tasks.append(sum(info.numTasks for s in set(stages) if (info := tracker.getStageInfo(s)) and info.numCompletedTasks))
    assert tasks[1] - tasks[0] < 6 * 16
