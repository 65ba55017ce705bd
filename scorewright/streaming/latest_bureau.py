"""Keep the latest version of every bureau credit while bureau rows stream in.

Each micro-batch reduces its rows to the newest per ``SK_ID_BUREAU`` with
``max_by`` (exact repeats collapse), merges them with the stored rows of the
same ids, and upserts the winners. An older version arriving after a newer
one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators.quality import latest_versions
from scorewright.streaming.keyed_table import KeyedTable

COMPACT_EVERY = 20  # versions between compacted snapshots
from scorewright.streaming.sources import run_available, table_stream

ID = "SK_ID_BUREAU"
VERSION_COL = "loaded_at"


def upsert_latest(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    incoming = latest_versions(batch, ID, VERSION_COL)
    current = table.read(before=batch_id).join(incoming.select(ID), ID, "left_semi")
    merged = latest_versions(current.unionByName(incoming), ID, VERSION_COL)
    table.write(merged, batch_id)
    table.maybe_compact(batch_id, COMPACT_EVERY)


def maintain_latest_bureau(spark: SparkSession, folder: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over what is in ``folder`` and return the kept table."""
    stream = table_stream(spark, folder, "bureau", max_files_per_trigger)
    table = KeyedTable(spark, f"{out_dir}/table", [ID], stream.schema)
    run_available(stream.writeStream.foreachBatch(lambda df, i: upsert_latest(table, df, i)),
                  f"{out_dir}/checkpoint")
    return table.read()
