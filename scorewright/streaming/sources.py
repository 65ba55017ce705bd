"""Stream sources over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.sources.tables import nan_to_null


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear in ``folder``, with the table's stored schema.

    Files named ``<name>*.parquet`` count, and so do the part files in folders named like that.
    """
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return nan_to_null(reader.parquet(path))


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, however long it takes, then stop (restartable from ``checkpoint``)."""
    stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
