"""Converting uploaded CSV text into typed Parquet tables.

The upload table holds one row per line: ``file_name, line_no, line``. Only
files whose name ends in ``.csv`` are converted; line 1 is the header.

* Fields are split at commas outside double quotes; quoted fields lose their
  outer quotes and a doubled quote becomes one.
* An empty field, ``NA``, ``N/A``, ``NaN``, ``null`` or ``None`` is null,
  quoted or not; ``XNA`` stays text.
* A column whose non-null values all parse as integers is BIGINT, else DOUBLE
  when all parse as numbers, else STRING; an all-null column is STRING.
* A data line with more fields than the header fails its whole file; fewer
  fields are padded with nulls. A failed file gets an error row and the rest
  carry on.

Parsing, type inference and the status table are Spark aggregates over all
files at once. The parsed lines are stored by file, and writing then issues one
job per converted file, since every file has its own schema; each job reads
only the lines of its file.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.session import run_dir

# Field texts read as missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")

STATUS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_columns", T.IntegerType()),
])


# A field behind its comma: quoted (with doubled quotes inside, up to the end if never closed) or plain.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*|\z)|[^,]*)'
_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)"?([^,]*)\z'
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def split_csv_line(line: Column) -> Column:
    """The fields of one line, unquoted."""
    unquoted = lambda x: F.concat(F.replace(F.regexp_extract(x, _QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(x, _QUOTED, 2))
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(fields, lambda x: F.when(x.startswith('"'), unquoted(x)).otherwise(x))


def parse_lines(uploads: DataFrame) -> DataFrame:
    """``file_name, line_no, fields`` for the lines of ``.csv`` files."""
    return (
        uploads.filter(F.col("file_name").endswith(".csv"))
        .select("file_name", "line_no", split_csv_line(F.col("line")).alias("fields"))
    )


def null_token(v: Column) -> Column:
    """``v``, null where it reads as a missing value."""
    return F.when(v.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(v)


def infer_layout(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per file the status row, and per converted file and column its name and type."""
    header = parsed.filter(F.col("line_no") == 1).select(
        "file_name", F.col("fields").alias("header"), F.size("fields").alias("n_columns")
    )
    data = parsed.filter(F.col("line_no") > 1)
    per_file = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.size("fields")).alias("max_fields")
    )
    files = parsed.select("file_name").distinct()
    status = (
        files.join(header, "file_name", "left")
        .join(per_file, "file_name", "left")
        .select(
            "file_name",
            F.when(F.col("header").isNull(), F.lit("no header line"))
            .when(F.coalesce(F.col("max_fields"), F.lit(0)) > F.col("n_columns"),
                  F.concat(F.lit("a line has "), F.col("max_fields").cast("string"),
                           F.lit(" fields but the header has "), F.col("n_columns").cast("string")))
            .alias("error"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.col("n_columns").cast("int").alias("n_columns"),
        )
    )
    cells = data.select("file_name", F.posexplode("fields").alias("idx", "raw")).select(
        "file_name", "idx", null_token(F.col("raw")).alias("value")
    )
    trimmed = F.trim(F.col("value"))
    is_int = trimmed.rlike(r"^[+-]?[0-9]+$") & F.expr("try_cast(trim(value) AS BIGINT)").isNotNull()
    is_num = trimmed.rlike(NUMBER)
    types = cells.filter(F.col("value").isNotNull()).groupBy("file_name", "idx").agg(
        F.bool_and(is_int).alias("all_int"), F.bool_and(is_num).alias("all_num")
    )
    columns = (
        header.select("file_name", F.posexplode("header").alias("idx", "name"))
        .join(types, ["file_name", "idx"], "left")
        .select(
            "file_name", "idx", "name",
            F.when(F.col("all_int"), F.lit("bigint")).when(F.col("all_num"), F.lit("double"))
            .otherwise(F.lit("string")).alias("type"),
        )
    )
    return status, columns


def _unique_names(names: list[str]) -> list[str]:
    out: list[str] = []
    seen: set[str] = set()
    for i, n in enumerate(names):
        base = n.strip() if n and n.strip() else f"_c{i}"
        name = base
        k = 1
        while name.lower() in seen:
            name = f"{base}_{k}"
            k += 1
        seen.add(name.lower())
        out.append(name)
    return out


def stem(file_name: str) -> str:
    """The file's path without its ending, so that files of one name in two folders stay apart."""
    return file_name.removesuffix(".csv").split("://", 1)[-1].strip("/")


def _store_by_file(parsed: DataFrame, folder: str) -> None:
    """Write the lines of each file to a folder of its own; a large file is shared by several tasks."""
    lines = parsed.select(F.sha2("file_name", 256).alias("file"), "line_no", "fields").repartitionByRange("file", "line_no")
    lines.sortWithinPartitions("file", "line_no").write.partitionBy("file").parquet(folder)


def convert_uploads(spark: SparkSession, uploads: DataFrame, out_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Convert every ``.csv`` file of ``uploads`` under ``out_dir``.

    Writes ``<tables_dir>/<stem>.parquet`` per converted file (``tables_dir``
    defaults to ``<out_dir>/tables``) and ``<out_dir>/errors`` (file_name,
    error); returns the status table.
    """
    tables_dir = tables_dir or f"{out_dir}/tables"
    parsed = parse_lines(uploads).persist()
    status, columns = infer_layout(parsed)
    status = status.persist()
    status.filter(F.col("error").isNotNull()).select("file_name", "error") \
        .write.mode("overwrite").parquet(f"{out_dir}/errors")
    good = [r["file_name"] for r in status.filter(F.col("error").isNull()).select("file_name").collect()]
    layout: dict[str, list[tuple[int, str, str]]] = {}
    for r in columns.filter(F.col("file_name").isin(good)).collect() if good else []:
        layout.setdefault(r["file_name"], []).append((int(r["idx"]), r["name"], r["type"]))
    by_file = run_dir(spark, "csv_lines")
    if good:
        _store_by_file(parsed, by_file)
    schema = parsed.select("line_no", "fields").schema
    for f in good:
        cols = sorted(layout.get(f, []))
        names = _unique_names([n for _, n, _ in cols])
        exprs = []
        for (i, _, t), name in zip(cols, names):
            v = null_token(F.try_element_at(F.col("fields"), F.lit(i + 1)))
            v = F.trim(v) if t != "string" else v
            exprs.append(v.cast(t).alias(name))
        lines = spark.read.schema(schema).parquet(f"{by_file}/file={hashlib.sha256(f.encode()).hexdigest()}")
        table = lines.filter(F.col("line_no") > 1).orderBy("line_no").select(*exprs)
        table.write.mode("overwrite").parquet(f"{tables_dir}/{stem(f)}.parquet")
    result = status.select(
        "file_name",
        F.when(F.col("error").isNull(), F.lit("converted")).otherwise(F.lit("error")).alias("status"),
        F.when(F.col("error").isNull(), F.col("n_rows")).cast("bigint").alias("n_rows"),
        F.when(F.col("error").isNull(), F.col("n_columns")).cast("int").alias("n_columns"),
    )
    result.write.mode("overwrite").parquet(f"{out_dir}/status")
    parsed.unpersist()
    status.unpersist()
    return spark.read.schema(STATUS_SCHEMA).parquet(f"{out_dir}/status")
