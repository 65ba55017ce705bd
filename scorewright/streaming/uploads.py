"""Convert uploaded CSV files as they arrive, each exactly once.

Upload lines stream in; a file's lines arrive together. Each micro-batch
drops files already handled (the ledger is the status rows of earlier
batches), converts the rest as the batch converter does and writes its status
rows under its own batch folder, so a replayed batch rewrites the same rows
and a restart never converts a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.session import list_dirs
from scorewright.sources.csv_ingest import STATUS_SCHEMA, convert_uploads
from scorewright.streaming.sources import run_available, table_stream


def _status(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    batches = [d for d in list_dirs(spark, f"{root}/batches") if d.startswith("batch=")]
    if before is not None:
        batches = [d for d in batches if int(d.split("=", 1)[1]) < before]
    paths = [f"{root}/batches/{d}/status" for d in batches]
    if not paths:
        return spark.createDataFrame([], STATUS_SCHEMA)
    return spark.read.schema(STATUS_SCHEMA).parquet(*paths)


def convert_arriving_uploads(spark: SparkSession, folder: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    stream = table_stream(spark, folder, "csv_uploads", max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        handled = _status(spark, out_dir, before=batch_id).select("file_name")
        fresh = batch.join(handled, "file_name", "left_anti")
        convert_uploads(spark, fresh, f"{out_dir}/batches/batch={batch_id}", tables_dir=f"{out_dir}/tables")

    run_available(stream.writeStream.foreachBatch(step), f"{out_dir}/checkpoint")
    return _status(spark, out_dir).dropDuplicates(["file_name"])
