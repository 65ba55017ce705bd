"""Ingest jobs: converting uploaded CSV files into typed tables, and loading them into the bureau table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators.quality import latest_versions
from scorewright.session import new_version, run_dir
from scorewright.sources import bureau_uploads
from scorewright.sources import tables as tb
from scorewright.sources.csv_ingest import convert_uploads, infer_layout
from scorewright.sources.sinks import write_parquet

log = logging.getLogger(__name__)


def csv_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One status row per uploaded ``.csv`` file; converted files are written
    as Parquet tables named by their stem, failures are recorded and skipped."""
    uploads = tb.read_table(spark, base, tb.CSV_UPLOADS)
    return convert_uploads(spark, uploads, run_dir(spark, "csv_ingest"))


def load_bureau_uploads(spark: SparkSession, base: str) -> DataFrame:
    """The latest bureau credits, updated by the uploaded extracts.

    Writes ``failed_files`` (files that can't be read as a whole), ``quarantine``
    (lines that can't be loaded, with the reason) and, last, ``bureau``, which has
    the columns that the bureau rollup reads. They replace those of the last run
    over ``base`` (see :func:`scorewright.session.latest_version`).
    """
    root = new_version(spark, "load_bureau_uploads", base)
    lines = write_parquet(bureau_uploads.upload_lines(tb.read_table(spark, base, tb.CSV_UPLOADS)), f"{root}/lines")
    status, _ = infer_layout(lines)
    files = write_parquet(status.select("file_name", "error"), f"{root}/files")
    failed = write_parquet(files.where("error is not null"), f"{root}/failed_files")
    log.info("uploaded files that failed as a whole: %d", failed.count())
    credits = bureau_uploads.read_credits(lines, files.where("error is null"))
    credits.where("reason is not null").select("file_name", "line_no", "line", "reason").write.parquet(f"{root}/quarantine")
    stored = latest_versions(tb.read_table(spark, base, tb.BUREAU), "SK_ID_BUREAU", "loaded_at")
    return write_parquet(bureau_uploads.merge_credits(stored, credits), f"{root}/bureau")
