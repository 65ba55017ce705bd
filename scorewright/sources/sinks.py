"""Writing stage tables and reports.

Stage tables are Parquet, replaced on every run. Reports are small CSV files
with one header row, written by one task (they are a handful of rows), with
doubled quotes inside quoted fields and nulls as empty fields, and doubles in
Java's shortest round-trip form.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorewright.session import run_dir

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""'}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with ``df`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (default: a new folder under the shared
    checkpoint root) and read it back: later jobs plan against a short lineage
    and a lost executor re-reads files instead of recomputing."""
    if path is None:
        # A fresh folder under the shared checkpoint root; written once, then
        # read back (a reliable RDD checkpoint would compute the plan twice).
        path = run_dir(df.sparkSession, "stage_tables", uuid.uuid4().hex)
    return write_parquet(df, path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small report as one CSV file with a header."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
